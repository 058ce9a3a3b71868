"""DuckDB SQL queries for scoring and request handling."""

from staywise.plans.shared_sql import (
    RECOMMENDED_ACTION,
    ADDONS,
    DECISION_COLUMNS,
    SUBSCRIBERS,
    decisions_sql,
    model_inputs_sql,
)

_REQUESTS = "(SELECT DISTINCT * FROM score_requests)"
_VALID_CONDITIONS = {
    "tenure": "coalesce(tenure, -1) BETWEEN 0 AND 120",
    "monthly_charges": "coalesce(monthly_charges, -1) BETWEEN 0 AND 500",
    "total_charges": "total_charges >= 0",
    "senior_citizen": "senior_citizen BETWEEN 0 AND 1",
    "gender": "gender IN ('Male', 'Female')",
    **{
        field: f"{field} IN ('Yes', 'No')"
        for field in ("partner", "dependents", "phone_service", "paperless_billing")
    },
    "multiple_lines": "multiple_lines IN ('Yes', 'No', 'No phone service')",
    "internet_service": "internet_service IN ('DSL', 'Fiber optic', 'No')",
    **{addon: f"{addon} IN ('Yes', 'No', 'No internet service')" for addon in ADDONS},
    "contract": "contract IN ('Month-to-month', 'One year', 'Two year')",
    "payment_method": (
        "payment_method IN ('Electronic check', 'Mailed check', 'Bank transfer (automatic)', 'Credit card (automatic)')"
    ),
}
_ERRORS = ", ".join(
    f"if(NOT ({_VALID_CONDITIONS[field]}), ['{field}'], [])"
    for field in _VALID_CONDITIONS
)
_FLAGGED_CUSTOMERS = f"""(
    FROM {decisions_sql(SUBSCRIBERS, "customer_id")}
    WHERE flagged_for_outreach AND customer_id NOT IN (SELECT customer_id FROM churn_status WHERE churn_flag = 1))"""

SCORE_BOOK = f"SELECT customer_id, {DECISION_COLUMNS} FROM {decisions_sql(SUBSCRIBERS, 'customer_id')}"

RETENTION_ACTIONS = f"SELECT customer_id, {RECOMMENDED_ACTION} AS recommended_action FROM {model_inputs_sql(SUBSCRIBERS)}"

CALL_LIST = f"""
SELECT customer_id, row_number() OVER (ORDER BY points * monthly_charges DESC, customer_id) AS priority,
       churn_probability, (points * 12 * monthly_charges)::DOUBLE / 10000 AS expected_loss, recommended_action
FROM {_FLAGGED_CUSTOMERS}"""

OUTREACH_VALUE_BY_ACTION = f"""
SELECT recommended_action, count(*) AS customers, (35 * count(*))::DOUBLE AS offer_cost,
       sum(12 * monthly_charges)::DOUBLE AS annual_revenue_at_risk,
       sum(points * 12 * monthly_charges)::DOUBLE * 0.3 / 10000 AS expected_saved,
       expected_saved - offer_cost AS net_value
FROM {_FLAGGED_CUSTOMERS} GROUP BY 1"""

VALIDATE_REQUESTS = f"""
SELECT request_id, len(errors) = 0 AS accepted, errors
FROM (SELECT request_id, list_sort(flatten([{_ERRORS}])) AS errors FROM {_REQUESTS})"""

ACCEPTED_REQUESTS = f"""
SELECT * REPLACE (
           coalesce(gender, 'Female') AS gender, coalesce(senior_citizen, 0) AS senior_citizen,
           coalesce(phone_service, 'Yes') AS phone_service, coalesce(paperless_billing, 'Yes') AS paperless_billing,
           coalesce(partner, 'No') AS partner, coalesce(dependents, 'No') AS dependents,
           {", ".join(f"coalesce({field}, 'No') AS {field}" for field in ("multiple_lines", *ADDONS))},
           coalesce(internet_service, 'Fiber optic') AS internet_service,
           coalesce(contract, 'Month-to-month') AS contract,
           coalesce(payment_method, 'Electronic check') AS payment_method,
           coalesce(total_charges, monthly_charges * tenure)::DECIMAL(10, 2) AS total_charges),
       requests.total_charges IS NULL AS total_estimated
FROM {_REQUESTS} requests SEMI JOIN (FROM ({VALIDATE_REQUESTS}) WHERE accepted) USING (request_id)"""

COMPLETE_REQUESTS = f"SELECT * EXCLUDE (requested_at) FROM ({ACCEPTED_REQUESTS})"

_REPAIRS = {
    "multiple_lines": "if(r.phone_service = 'No', 'No phone service', r.multiple_lines)",
    **{
        addon: f"if(r.internet_service = 'No', 'No internet service', if(r.{addon} = 'Yes', 'Yes', 'No'))"
        for addon in ADDONS
    },
}

REPAIR_REQUEST_SERVICES = f"""
SELECT request_id, {", ".join(f"{expr} AS {field}" for field, expr in _REPAIRS.items())},
       {" + ".join(f"(r.{field} IS DISTINCT FROM {expr})::INT" for field, expr in _REPAIRS.items())} AS changed_fields
FROM {_REQUESTS} r"""
