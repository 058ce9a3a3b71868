"""Parsing, validation and type casting for the flat subscriber extract."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.sqltext import (
    to_literal_list,
    matching_condition_names,
    no_condition_matches,
    quoted,
)
from staywise.operators.ordering import top_n_per_key
from staywise.schema import EXTRACT_FIELDS, KNOWN_VALUES, MONEY_TYPE

VERSION_COLUMNS = ("delivered_at", "row_id")

# The warehouse restricts these columns to their allowed values; the other string columns are free text.
_CATEGORICAL_COLUMNS = (
    "gender",
    "partner",
    "dependents",
    "phone_service",
    "internet_service",
    "contract",
    "paperless_billing",
    "churn",
)

# Rounding to cents depends only on the third decimal place, so later digits are not captured.
_AMOUNT_PATTERN = r"\A *(-?[0-9]{1,7}(?![0-9])(?:\.[0-9]{1,3})?)[0-9]* *\z"
_MONTHS_PATTERN = r"\A *([0-9]{1,9}) *\z"
_FLAG_PATTERN = r"\A *([01]) *\z"
_NUMBER_FORMATS = {
    "senior_citizen": (_FLAG_PATTERN, "int"),
    "tenure": (_MONTHS_PATTERN, "int"),
    "monthly_charges": (_AMOUNT_PATTERN, MONEY_TYPE),
    "total_charges": (_AMOUNT_PATTERN, MONEY_TYPE),
}

# One RFC 4180 field. The possessive quantifiers keep matching linear on lines of any length.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_RECORD_PATTERN = (
    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(EXTRACT_FIELDS) - 1}}}\z"
)


class FieldRule(NamedTuple):
    """SQL expressions for one extract field: its typed value and its missing and invalid conditions."""

    field: str
    value: str
    missing: str
    invalid: str
    required: bool = True


def _build_field_rule(column: str, field: str) -> FieldRule:
    is_empty = f"coalesce({field}, '') = ''"
    if column in _NUMBER_FORMATS:
        pattern, dtype = _NUMBER_FORMATS[column]
        value = f"try_cast(regexp_extract({field}, {quoted(pattern)}) AS {dtype})"
        if column == "total_charges":
            return FieldRule(
                field,
                value,
                f"{value} IS NULL",
                f"coalesce({value} < 0, false)",
                required=False,
            )
        return FieldRule(
            field, value, is_empty, f"NOT ({is_empty}) AND coalesce({value} < 0, true)"
        )
    if column in _CATEGORICAL_COLUMNS:
        return FieldRule(
            field,
            field,
            is_empty,
            f"NOT ({is_empty}) AND {field} NOT IN ({to_literal_list(KNOWN_VALUES[column])})",
        )
    return FieldRule(field, field, is_empty, "false")


FIELD_RULES = {
    column: _build_field_rule(column, field) for column, field in EXTRACT_FIELDS.items()
}


def split_valid(extract_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the extract into valid rows, cast and renamed for the warehouse, and invalid rows with ``broken_rules``."""
    violations = {
        f"{rule.field} missing": rule.missing
        for rule in FIELD_RULES.values()
        if rule.required
    }
    violations |= {
        f"{rule.field} invalid": rule.invalid for rule in FIELD_RULES.values()
    }
    if "damaged_line" in extract_df.columns:
        violations["line damaged"] = "damaged_line IS NOT NULL"
    is_valid = no_condition_matches(violations.values())
    valid_df = extract_df.where(is_valid).selectExpr(
        *(f"{rule.value} AS {column}" for column, rule in FIELD_RULES.items()),
        "CAST(churn = 'Yes' AS int) AS churn_flag",
        "row_id",
        "delivered_at",
    )
    return valid_df, extract_df.where(~is_valid).withColumn(
        "broken_rules", matching_condition_names(violations)
    )


def get_latest_records(valid_df: DataFrame) -> DataFrame:
    """Return the latest record for each customer by ``delivered_at``, breaking ties by highest ``row_id``."""
    return top_n_per_key(
        valid_df, ["customer_id"], [F.desc(column) for column in VERSION_COLUMNS]
    )


def count_rule_violations(extract_df: DataFrame) -> DataFrame:
    """Count the checked, missing and invalid values of every field in a single scan."""
    counts_sql = ", ".join(
        f"named_struct('field', '{rule.field}', 'checked', count(*), "
        f"'missing', count_if({rule.missing}), 'invalid', count_if({rule.invalid}))"
        for rule in FIELD_RULES.values()
    )
    return extract_df.selectExpr(f"array({counts_sql}) AS tallies").selectExpr(
        "inline(tallies)"
    )


def duplicate_ids(extract_df: DataFrame) -> DataFrame:
    """Return duplicate customer ids with their row counts and distinct version counts."""
    versions_df = (
        extract_df.where(F.col("customerid") != "")
        .groupBy(*EXTRACT_FIELDS.values())
        .agg(
            F.count("*").alias("copies"),
            F.min("delivered_at").alias("first"),
            F.max("delivered_at").alias("last"),
        )
    )
    id_counts_df = versions_df.groupBy(F.col("customerid").alias("customer_id")).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.min("first").alias("first_delivered_at"),
        F.max("last").alias("last_delivered_at"),
    )
    return id_counts_df.where(F.col("row_count") > 1)


def blank_totals(subscribers_df: DataFrame) -> DataFrame:
    """Return one row with the count of null ``total_charges`` and whether all have zero tenure (never billed)."""
    return subscribers_df.selectExpr(
        "count(*) AS customers",
        "count_if(total_charges IS NULL) AS blank_totals",
        "count_if(total_charges IS NULL AND tenure != 0) AS blank_after_billing",
        "count_if(total_charges IS NULL AND tenure != 0) = 0 AS all_tenure_zero",
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each raw CSV ``line``, adding its ``status`` and, for a record, its 21 string fields.

    The status is 'blank', 'malformed', 'header' or 'record'. Quoting is validated strictly because
    ``from_csv`` tolerates stray and unclosed quotes and would accept a malformed line as a record.
    """
    text = F.regexp_replace("line", r"\A\ufeff|\r\z", "")
    cells = F.regexp_extract_all(
        F.concat("text", F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    tokenized_df = lines_df.withColumn("text", text).withColumn(
        "cells", F.when(F.col("text").rlike(_CSV_RECORD_PATTERN), cells)
    )
    status = (
        F.when(F.col("text") == "", "blank")
        .when(F.col("cells").isNull(), "malformed")
        .when(F.expr(_unquote_sql("cells[0]")) == "customerID", "header")
        .otherwise("record")
    )
    field_exprs = (
        f"IF(status = 'record' AND cells[{i}] NOT IN ('', '\"\"'), {_unquote_sql(f'cells[{i}]')}, NULL) AS {field}"
        for i, field in enumerate(EXTRACT_FIELDS.values())
    )
    return tokenized_df.withColumn("status", status).selectExpr(
        *lines_df.columns, "status", *field_exprs
    )


def _unquote_sql(cell: str) -> str:
    return f"""IF(startswith({cell}, '"'), replace(substr({cell}, 2, length({cell}) - 2), '""', '"'), {cell})"""
