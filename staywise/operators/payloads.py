"""Parsing JSON batch bodies into typed, validated customer entries."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.sqltext import matching_condition_names
from staywise.operators import requests
from staywise.operators.batch_json import NUMBER_TYPE, read_elements
from staywise.schema import REQUEST_TYPES
from staywise.session import get_shuffle_partition_count

ENTRY_KEY = ("batch_id", "entry_no")

_ELEMENTS_DDL = (
    "array<struct<raw: string, fields: array<string>, mistyped: array<string>>>"
)
_ELEMENT_ARROW_TYPE = pa.struct(
    {
        "raw": pa.string(),
        "fields": pa.list_(pa.string()),
        "mistyped": pa.list_(pa.string()),
    }
)


def parse_batches(batches_df: DataFrame) -> DataFrame:
    """Parse batches into one row per element, with ``entry_no``, ``status``, ``reasons`` and the request fields.

    A body without a non-empty "customers" array produces one row with ``entry_no`` 0 and status 'bad_batch'.
    Other rows are either 'valid', with missing fields filled in, or 'rejected'. Invalid rows have null
    fields and keep their JSON in ``raw``.
    """
    # Batch size is unbounded, so repartition by entry to spread a large batch across all tasks.
    validated_df = _validate_elements(
        _explode_elements(batches_df).repartition(
            get_shuffle_partition_count(batches_df.sparkSession), *ENTRY_KEY
        )
    )
    is_valid = F.col("status") == "valid"
    typed_df = validated_df.withColumns(
        {
            field: F.when(is_valid, F.col(field).cast(dtype))
            for field, dtype in REQUEST_TYPES.items()
        }
    )
    return requests.complete(typed_df).selectExpr(
        *ENTRY_KEY,
        "status",
        *(f"IF(status = 'valid', {field}, NULL) AS {field}" for field in REQUEST_TYPES),
        "reasons",
        "CASE status WHEN 'bad_batch' THEN bad_body WHEN 'rejected' THEN element.raw END AS raw",
    )


def get_quarantined_entries(entries_df: DataFrame) -> DataFrame:
    """Return the bad batches and rejected entries from parsed rows, with their reasons and raw JSON."""
    return entries_df.where("status != 'valid'").selectExpr(
        *ENTRY_KEY, "status", "reasons", "raw"
    )


def _explode_elements(batches_df: DataFrame) -> DataFrame:
    def parse_bodies(bodies: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([read_elements(body.as_py())], pa.list_(_ELEMENT_ARROW_TYPE))
                for body in bodies
            ]
        )

    # Mark the UDF nondeterministic so Catalyst does not inline it into every expression that reads its result.
    customers = F.arrow_udf(parse_bodies, _ELEMENTS_DDL).asNondeterministic()(
        F.make_valid_utf8("body")
    )
    parsed_df = batches_df.withColumn("customers", customers).selectExpr(
        "batch_id",
        "customers",
        "customers IS NOT NULL AS well_formed",
        "IF(array_size(customers) > 0, NULL, body) AS bad_body",
    )
    exploded_df = parsed_df.selectExpr(
        "*", "posexplode_outer(customers) AS (place, element)"
    ).drop("customers")
    return exploded_df.withColumn("entry_no", F.expr("coalesce(place + 1, 0)")).drop(
        "place"
    )


def _validate_elements(elements_df: DataFrame) -> DataFrame:
    """Extract and validate each field against its declared type, without rounding, and add ``reasons`` and ``status``."""
    field_exprs, violations = [], {}
    for i, (field, dtype) in enumerate(REQUEST_TYPES.items()):
        field_exprs.append(
            f"CAST(element.fields[{i}] AS {dtype if dtype == 'string' else NUMBER_TYPE}) AS {field}"
        )
        conditions = [
            f"array_contains(element.mistyped, '{field}')",
            requests.INVALID_CONDITIONS.get(field, "false"),
        ]
        if dtype != "string":
            conditions.append(
                f"{field} IS NOT NULL AND try_cast({field} AS {dtype}) IS NULL"
            )
        if dtype == "int":
            conditions.append(f"{field} % 1 != 0")
        violations[field] = " OR ".join(conditions)
    reasons = (
        F.when(~F.col("well_formed"), F.lit(["malformed JSON"]))
        .when(F.col("entry_no") == 0, F.lit(["no customers"]))
        .when(F.col("element.fields").isNull(), F.lit(["not an object"]))
        .otherwise(matching_condition_names(violations))
    )
    return (
        elements_df.selectExpr("*", *field_exprs)
        .withColumn("reasons", reasons)
        .withColumn(
            "status",
            F.expr(
                "IF(entry_no = 0, 'bad_batch', IF(size(reasons) = 0, 'valid', 'rejected'))"
            ),
        )
    )
