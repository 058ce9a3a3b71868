"""Column names, types and expected values of the subscriber data."""

from collections.abc import Iterable

MONEY_TYPE = "decimal(10,2)"

PROTECTION_ADDONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
)
ADDONS = (*PROTECTION_ADDONS, "streaming_tv", "streaming_movies")

# Subscriber profile fields, in extract column order.
PROFILE_TYPES = {
    "gender": "string",
    "senior_citizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    **dict.fromkeys(ADDONS, "string"),
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": MONEY_TYPE,
    "total_charges": MONEY_TYPE,
}
REQUEST_TYPES = {"customer_id": "string", **PROFILE_TYPES}
VIEW_TYPES = {**REQUEST_TYPES, "churn": "string", "churn_flag": "int"}
VIEW_COLUMNS = tuple(VIEW_TYPES)

# Warehouse column name -> extract field name.
EXTRACT_FIELDS = {
    column: column.replace("_", "") for column in (*REQUEST_TYPES, "churn")
}

WAREHOUSE_COLUMNS = {
    "customers": (
        "customer_id",
        "gender",
        "senior_citizen",
        "partner",
        "dependents",
        "tenure",
    ),
    "accounts": (
        "customer_id",
        "contract",
        "paperless_billing",
        "payment_method",
        "monthly_charges",
        "total_charges",
    ),
    "services": (
        "customer_id",
        "phone_service",
        "multiple_lines",
        "internet_service",
        *ADDONS,
    ),
    "churn_status": ("customer_id", "churn", "churn_flag"),
}

# Expected values of each categorical field.
YES_NO = ("Yes", "No")
MANUAL_PAYMENTS = ("Electronic check", "Mailed check")
KNOWN_VALUES = {
    "gender": ("Male", "Female"),
    "partner": YES_NO,
    "dependents": YES_NO,
    "phone_service": YES_NO,
    "multiple_lines": (*YES_NO, "No phone service"),
    "internet_service": ("DSL", "Fiber optic", "No"),
    **dict.fromkeys(ADDONS, (*YES_NO, "No internet service")),
    "contract": ("Month-to-month", "One year", "Two year"),
    "paperless_billing": YES_NO,
    "payment_method": (
        *MANUAL_PAYMENTS,
        "Bank transfer (automatic)",
        "Credit card (automatic)",
    ),
    "churn": YES_NO,
}

# Model inputs, in feature matrix order.
FLAG_INPUTS = (
    "senior_citizen",
    "new_customer_risk_flag",
    "manual_payment_flag",
    "no_protection_flag",
    "is_fiber",
)
NUMERIC_INPUTS = (
    "tenure",
    "monthly_charges",
    "total_charges",
    "total_services",
    "protection_services",
    "avg_monthly_spend_ratio",
    "charge_trend_delta",
    "contract_ord",
    "tenure_group_ord",
    *FLAG_INPUTS,
)
TEXT_INPUTS = (
    "gender",
    "partner",
    "dependents",
    "phone_service",
    "paperless_billing",
    "multiple_lines",
    "internet_service",
    *ADDONS,
    "payment_method",
    "contract",
    "tenure_group",
)
MODEL_INPUTS = NUMERIC_INPUTS + TEXT_INPUTS


def _build_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} {VIEW_TYPES[column]}" for column in columns)


EXTRACT_RECORD_SCHEMA = ", ".join(
    f"{field} string" for field in EXTRACT_FIELDS.values()
)

_OUTCOME_TYPE = (
    f"struct<tn bigint, fp bigint, fn bigint, tp bigint, annual_value {MONEY_TYPE}>"
)

TABLE_SCHEMAS = {
    **{table: _build_ddl(columns) for table, columns in WAREHOUSE_COLUMNS.items()},
    "subscriber_extract": f"row_id bigint, delivered_at timestamp, {EXTRACT_RECORD_SCHEMA}",
    "extract_lines": "line_id bigint, file_name string, line string",
    "status_updates": "update_id bigint, customer_id string, recorded_at timestamp, kind string, churn string",
    "score_requests": f"request_id bigint, requested_at timestamp, {_build_ddl(REQUEST_TYPES)}",
    "batch_payloads": "batch_id bigint, submitted_at timestamp, body string",
    "backtest_scores": (
        f"customer_id string, model_name string, fold int, score double, churn_flag int, monthly_charges {MONEY_TYPE}"
    ),
    "model_features": "feature string, weight double, phrase string, concept string",
    "model_metadata": (
        "model_name string, deployed boolean, decision_threshold double, intercept double, settings string, "
        f"trained_rows bigint, test_rows bigint, roc_auc double, pr_auc double, at_threshold {_OUTCOME_TYPE}, "
        f"at_default {_OUTCOME_TYPE}, economics struct<offer_cost {MONEY_TYPE}, save_rate double, horizon_months int>"
    ),
    "model_trees": (
        "tree_id bigint, nodes array<struct<feature string, threshold double, left_child int, right_child int, "
        "cover double, churn_share double>>"
    ),
}
