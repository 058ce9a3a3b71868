"""The single source of feature definitions, shared by training and scoring."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.sqltext import to_literal_list, quoted
from staywise.schema import (
    ADDONS,
    MANUAL_PAYMENTS,
    MODEL_INPUTS,
    MONEY_TYPE,
    NUMERIC_INPUTS,
    PROTECTION_ADDONS,
)

NEW_CUSTOMER_RISK = "tenure < 6 AND contract = 'Month-to-month' AND tech_support = 'No'"
TENURE_GROUPS = ("0-12", "13-24", "25-48", "49+")
LABEL_COLUMNS = ("churn", "churn_flag")

# Rationale for each derived feature.
FEATURE_RATIONALE = {
    "total_services": "Every add-on held is one more thing to replace when changing provider.",
    "protection_services": "Security, backup, device cover and support bind customers more than streaming does.",
    "avg_monthly_spend_ratio": "What the customer has usually paid, as opposed to what they pay today.",
    "charge_trend_delta": "A bill above the customer's own average points to a recent price rise.",
    "contract_ord": "Keeps the order of commitment lengths, which separate indicators would lose.",
    "tenure_group": "Risk falls steeply after the first year rather than in a straight line.",
    "tenure_group_ord": "The lifecycle stage as a number, for models that profit from its order.",
    "new_customer_risk_flag": "Hands linear models the combination of new, uncommitted and unsupported.",
    "manual_payment_flag": "Paying by check means deciding anew each month whether to stay.",
    "no_protection_flag": "An internet customer with no cover has nothing to soften a first bad experience.",
    "is_fiber": "The dearest product meets the highest expectations.",
}

# The characters with the Unicode White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def engineer_features(
    profiles_df: DataFrame, passthrough_cols: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the 14 numeric and 16 categorical features.

    Missing or unparseable numbers are imputed with 0. That is the correct total for a customer who
    has not been billed yet, whereas mean imputation would make them look like a long-standing customer.
    """
    numeric_types = {
        "tenure": "int",
        "senior_citizen": "int",
        "monthly_charges": MONEY_TYPE,
        "total_charges": MONEY_TYPE,
    }
    cleaning_exprs = {
        name: f"coalesce(try_cast({name} AS {dtype}), CAST(0 AS {dtype}))"
        for name, dtype in numeric_types.items()
    }
    # Scale to integer ten-thousandths of a dollar before dividing: doubles represent those exactly, so rint is exact.
    intermediate_exprs = {
        "protection_services": _count_addons_sql(PROTECTION_ADDONS),
        "tenure_group_ord": "CASE WHEN tenure > 48 THEN 3 WHEN tenure > 24 THEN 2 WHEN tenure > 12 THEN 1 ELSE 0 END",
        "usual_bill": (
            "rint(CAST(IF(tenure = 0, monthly_charges, total_charges) * 10000 AS bigint) / greatest(tenure, 1))"
        ),
    }
    derived_exprs = {
        "monthly_charges": "CAST(monthly_charges AS double)",
        "total_charges": "CAST(total_charges AS double)",
        "total_services": f"protection_services + {_count_addons_sql(name for name in ADDONS if name not in PROTECTION_ADDONS)}",
        "avg_monthly_spend_ratio": "usual_bill / 10000",
        "charge_trend_delta": "(CAST(monthly_charges * 10000 AS bigint) - usual_bill) / 10000",
        "contract_ord": "CASE contract WHEN 'One year' THEN 1 WHEN 'Two year' THEN 2 ELSE 0 END",
        "new_customer_risk_flag": f"IF({NEW_CUSTOMER_RISK}, 1, 0)",
        "manual_payment_flag": f"IF(payment_method IN ({to_literal_list(MANUAL_PAYMENTS)}), 1, 0)",
        "no_protection_flag": "IF(internet_service != 'No' AND protection_services = 0, 1, 0)",
        "is_fiber": "IF(internet_service = 'Fiber optic', 1, 0)",
        "tenure_group": f"IF(tenure < 0, 'nan', array({to_literal_list(TENURE_GROUPS)})[tenure_group_ord])",
    }
    for exprs in (cleaning_exprs, intermediate_exprs):
        profiles_df = profiles_df.withColumns(
            {name: F.expr(sql) for name, sql in exprs.items()}
        )
    feature_exprs = (
        f"{derived_exprs[name]} AS {name}" if name in derived_exprs else name
        for name in MODEL_INPUTS
    )
    return profiles_df.selectExpr(*passthrough_cols, *feature_exprs)


def to_decimal_sql(value: str) -> str:
    """Build SQL that converts a numeric feature to a decimal, much faster than casting the double directly."""
    return f"CAST(CAST(rint({value} * 1e4) AS bigint) * 0.0001 AS decimal(14,4))"


def validate_features(features_df: DataFrame) -> DataFrame:
    """Return the rows unchanged, raising on a leaked label column, a null feature or an out-of-range add-on count.

    Row checks are evaluated lazily, so validation needs no extra scan.
    """
    leaked_cols = [column for column in LABEL_COLUMNS if column in features_df.columns]
    if leaked_cols:
        raise ValueError(
            f"The label must not be a model input: {', '.join(leaked_cols)}."
        )
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in MODEL_INPUTS)
    is_valid = F.expr(f"{not_null_sql} AND total_services BETWEEN 0 AND {len(ADDONS)}")
    error_message = F.concat(
        F.lit("Null or out-of-range model input for customer "), "customer_id"
    )
    return features_df.withColumn(
        "customer_id",
        F.when(is_valid, F.col("customer_id")).otherwise(F.raise_error(error_message)),
    )


def audit_features(features_df: DataFrame) -> DataFrame:
    """Return one row per feature with its type, null count, range and, if derived, its rationale."""
    stats_exprs = []
    for name in MODEL_INPUTS:
        feature_type, numeric_sql = (
            ("numeric", name) if name in NUMERIC_INPUTS else ("text", "NULL")
        )
        rationale = (
            quoted(FEATURE_RATIONALE[name]) if name in FEATURE_RATIONALE else "NULL"
        )
        stats_exprs.append(
            f"named_struct('feature', '{name}', 'kind', '{feature_type}', 'checked', count(*), "
            f"'nulls', count(*) - count({name}), 'min_value', min(CAST({numeric_sql} AS double)), "
            f"'max_value', max(CAST({numeric_sql} AS double)), 'rationale', CAST({rationale} AS string))"
        )
    return features_df.selectExpr(
        f"array({', '.join(stats_exprs)}) AS entries"
    ).selectExpr("inline(entries)")


def _count_addons_sql(addons: Iterable[str]) -> str:
    """Build SQL that counts the add-ons equal to 'Yes'. Short-circuiting limits trimming to the rare padded values."""
    return " + ".join(
        f"IF({addon} = 'Yes' OR contains({addon}, 'Yes') AND btrim({addon}, {quoted(_WHITE_SPACE)}) = 'Yes', 1, 0)"
        for addon in addons
    )
