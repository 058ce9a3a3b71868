"""DuckDB SQL fragments shared by the ``_sql`` modules.

The statements are written independently of the Spark code, including their column lists, so that the tests
compare two separate implementations of each query.
"""

ADDONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
PROFILE_COLUMNS = (
    "gender, senior_citizen, partner, dependents, tenure, phone_service, multiple_lines, internet_service, "
    f"{', '.join(ADDONS)}, contract, paperless_billing, payment_method, monthly_charges, total_charges"
)
NUMERIC_INPUTS = (
    "tenure, monthly_charges, total_charges, total_services, protection_services, avg_monthly_spend_ratio, "
    "charge_trend_delta, contract_ord, tenure_group_ord, senior_citizen, new_customer_risk_flag, "
    "manual_payment_flag, no_protection_flag, is_fiber"
).split(", ")
TEXT_INPUTS = (
    "gender, partner, dependents, phone_service, paperless_billing, multiple_lines, internet_service, "
    f"{', '.join(ADDONS)}, payment_method, contract, tenure_group"
).split(", ")

SUBSCRIBERS = "(SELECT * FROM customers JOIN accounts USING (customer_id) JOIN services USING (customer_id))"
LABELLED = f"""(
    SELECT customer_id, {PROFILE_COLUMNS}, churn, churn_flag FROM {SUBSCRIBERS} JOIN churn_status USING (customer_id))"""

CHURNED_COUNT = "count(*) FILTER (churn_flag = 1)"
CHURNED_MRR = "sum(CASE WHEN churn_flag = 1 THEN monthly_charges ELSE 0 END)"


def rounded_ratio_sql(
    numerator: str, denominator: str, digits: int, even: bool = False
) -> str:
    """Build SQL for an exact ratio, rounded half up or half to even. The denominator must be non-negative."""
    dividend = f"(abs({numerator})::DECIMAL(28, 4) * 10000)::HUGEINT * {10**digits}"
    divisor = f"nullif((({denominator})::DECIMAL(28, 4) * 10000)::HUGEINT, 0)"
    quotient = f"({dividend}) // {divisor}"
    doubled_remainder = f"2 * (({dividend}) % {divisor})"
    round_up_on_tie = f"({quotient}) % 2 = 1" if even else "true"
    increment = f"({doubled_remainder} > {divisor} OR {doubled_remainder} = {divisor} AND {round_up_on_tie})::INT"
    return f"((sign({numerator}) * ({quotient} + {increment}))::DOUBLE / {10**digits})"


def churn_pct(digits: int = 2, even: bool = False) -> str:
    """Build SQL for a group's churn rate as a percentage."""
    return rounded_ratio_sql(f"100 * {CHURNED_COUNT}", "count(*)", digits, even)


def model_inputs_sql(profiles: str) -> str:
    """Build SQL that adds the derived model inputs to a relation. Monetary columns stay decimal."""
    addon_flags = [
        f"regexp_full_match({addon}, '[\\pZ\\t-\\r\\x85]*Yes[\\pZ\\t-\\r\\x85]*')::INT"
        for addon in ADDONS
    ]
    avg_monthly_spend = rounded_ratio_sql(
        "coalesce(total_charges, 0)", "greatest(tenure, 1)", 4, even=True
    )
    return f"""(
    SELECT * REPLACE (coalesce(total_charges, 0) AS total_charges),
           {" + ".join(addon_flags)} AS total_services,
           {" + ".join(addon_flags[:4])} AS protection_services,
           (CASE WHEN tenure = 0 THEN monthly_charges ELSE {avg_monthly_spend} END)::DECIMAL(16, 4) AS avg_monthly_spend_ratio,
           monthly_charges - avg_monthly_spend_ratio AS charge_trend_delta,
           (contract = 'One year')::INT + 2 * (contract = 'Two year')::INT AS contract_ord,
           (tenure > 12)::INT + (tenure > 24)::INT + (tenure > 48)::INT AS tenure_group_ord,
           CASE WHEN tenure > 48 THEN '49+' WHEN tenure > 24 THEN '25-48' WHEN tenure > 12 THEN '13-24'
                WHEN tenure >= 0 THEN '0-12' ELSE 'nan' END AS tenure_group,
           (tenure < 6 AND contract = 'Month-to-month' AND tech_support = 'No')::INT AS new_customer_risk_flag,
           (payment_method IN ('Electronic check', 'Mailed check'))::INT AS manual_payment_flag,
           (internet_service <> 'No' AND protection_services = 0)::INT AS no_protection_flag,
           (internet_service = 'Fiber optic')::INT AS is_fiber
    FROM {profiles})"""


def feature_values_sql(inputs: str, key: str) -> str:
    """Build SQL that unpivots numeric inputs and active one-hot indicators into (key, feature, value) rows."""
    names = [f"'{name}'" for name in NUMERIC_INPUTS] + [
        f"'{name}_' || {name}" for name in TEXT_INPUTS
    ]
    values = [f"{name}::DOUBLE" for name in NUMERIC_INPUTS] + ["1"] * len(TEXT_INPUTS)
    return f"""(
    SELECT {key}, unnest([{", ".join(names)}]) AS feature, unnest([{", ".join(values)}]) AS value FROM {inputs})"""


RECOMMENDED_ACTION = """CASE WHEN contract = 'Month-to-month' AND tenure < 12 THEN 'contract_offer'
    WHEN tech_support = 'No' AND internet_service <> 'No' THEN 'free_tech_support'
    WHEN payment_method IN ('Electronic check', 'Mailed check') THEN 'autopay_credit'
    WHEN internet_service = 'Fiber optic' AND monthly_charges > 80 THEN 'fiber_plan_review'
    WHEN total_services <= 1 THEN 'free_addon' ELSE 'courtesy_call' END"""

DECISION_COLUMNS = "churn_probability, risk_level, risk_score, flagged_for_outreach, revenue_at_risk_annual, recommended_action"


def decisions_sql(profiles: str, key: str) -> str:
    """Build SQL that adds the deployed forest's decision columns. ``points`` is the probability times 10,000."""
    return f"""(
    WITH RECURSIVE inputs AS MATERIALIZED {model_inputs_sql(profiles)},
    known AS MATERIALIZED {feature_values_sql("inputs", key)},
    nodes AS MATERIALIZED (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true) FROM model_trees),
    walk AS (
        SELECT {key}, tree_id, 0 AS node FROM (SELECT {key}, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id
                                               FROM inputs)
        UNION ALL
        SELECT {key}, tree_id, CASE WHEN coalesce(value, 0) <= threshold THEN left_child ELSE right_child END
        FROM walk JOIN nodes USING (tree_id, node) LEFT JOIN known USING ({key}, feature)
        WHERE left_child IS NOT NULL),
    votes AS (
        SELECT {key}, round(avg(churn_share) * 10000)::INT AS points
        FROM walk JOIN nodes USING (tree_id, node) GROUP BY 1)
    SELECT *, points / 10000 AS churn_probability,
           CASE WHEN points >= 3100 THEN 'High' WHEN points >= 1860 THEN 'Medium' ELSE 'Low' END AS risk_level,
           {rounded_ratio_sql("points", "100", 0, even=True)}::INT AS risk_score,
           points >= 3100 AS flagged_for_outreach,
           (12 * monthly_charges)::DOUBLE AS revenue_at_risk_annual,
           {RECOMMENDED_ACTION} AS recommended_action
    FROM inputs JOIN votes USING ({key}))"""
