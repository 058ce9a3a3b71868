"""Validate, fill in and repair the customer profiles that agents and systems submit for scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.sqltext import (
    to_literal_list,
    matching_condition_names,
    no_condition_matches,
)
from staywise.schema import ADDONS, KNOWN_VALUES, MONEY_TYPE, PROFILE_TYPES

MAX_TENURE = 120
MAX_MONTHLY_CHARGES = 500

# Default values for fields omitted from a request.
DEFAULTS = {
    "gender": "Female",
    "senior_citizen": 0,
    "partner": "No",
    "dependents": "No",
    "phone_service": "Yes",
    "multiple_lines": "No",
    "internet_service": "Fiber optic",
    **dict.fromkeys(ADDONS, "No"),
    "contract": "Month-to-month",
    "paperless_billing": "Yes",
    "payment_method": "Electronic check",
}

# Field -> the SQL condition under which it is invalid. Null means that an optional field was omitted.
INVALID_CONDITIONS = {
    **{
        field: f"{field} NOT IN ({to_literal_list(KNOWN_VALUES[field])})"
        for field in PROFILE_TYPES
        if field in KNOWN_VALUES
    },
    "senior_citizen": "senior_citizen NOT IN (0, 1)",
    "tenure": f"tenure IS NULL OR tenure < 0 OR tenure > {MAX_TENURE}",
    "monthly_charges": f"monthly_charges IS NULL OR monthly_charges < 0 OR monthly_charges > {MAX_MONTHLY_CHARGES}",
    "total_charges": "total_charges < 0",
}


def validate(requests_df: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``errors``, the sorted names of the invalid fields."""
    return requests_df.withColumns(
        {
            "accepted": no_condition_matches(INVALID_CONDITIONS.values()),
            "errors": matching_condition_names(INVALID_CONDITIONS),
        }
    )


def split_accepted(requests_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return accepted requests with missing values filled, and rejected requests unchanged with their ``errors``."""
    validated_df = validate(requests_df)
    return complete(
        validated_df.where("accepted").drop("accepted", "errors")
    ), validated_df.where("NOT accepted").drop("accepted")


def complete(accepted_df: DataFrame) -> DataFrame:
    """Fill in defaults and impute a missing total as monthly charges times tenure, flagged by ``total_estimated``."""
    return accepted_df.fillna(DEFAULTS).withColumns(
        {
            "total_charges": F.expr(
                f"coalesce(total_charges, CAST(monthly_charges * tenure AS {MONEY_TYPE}))"
            ),
            "total_estimated": F.col("total_charges").isNull(),
        }
    )


def repair_services(requests_df: DataFrame) -> DataFrame:
    """Make add-ons and phone lines consistent with the base products, and count the changes in ``changed_fields``."""
    repair_exprs = {
        "multiple_lines": "IF(phone_service = 'No', 'No phone service', multiple_lines)",
        **{
            addon: f"CASE WHEN internet_service = 'No' THEN 'No internet service' WHEN {addon} = 'Yes' THEN 'Yes' "
            "ELSE 'No' END"
            for addon in ADDONS
        },
    }
    changed_count_sql = " + ".join(
        f"IF({field} <=> {sql}, 0, 1)" for field, sql in repair_exprs.items()
    )
    return requests_df.withColumns(
        {
            name: F.expr(sql)
            for name, sql in (
                repair_exprs | {"changed_fields": changed_count_sql}
            ).items()
        }
    )
