"""DuckDB SQL queries for exploratory statistics."""

from staywise.plans.shared_sql import (
    CHURNED_COUNT,
    CHURNED_MRR,
    LABELLED,
    NUMERIC_INPUTS,
    churn_pct,
    model_inputs_sql,
    rounded_ratio_sql,
)

_LABELLED_FEATURES = model_inputs_sql(LABELLED)
_VARIABLES = [*NUMERIC_INPUTS, "churn_flag"]
_ATTRIBUTES = (
    "contract internet_service payment_method tech_support online_security paperless_billing dependents partner "
    "senior_citizen"
).split()
_TENURE_RANGES = {
    "0_12": "0 AND 12",
    "13_24": "13 AND 24",
    "25_48": "25 AND 48",
    "49_plus": "49 AND 2147483647",
}
_UNPIVOTED_FEATURES = f"""(
    SELECT customer_id, churn_flag, unnest({_VARIABLES}) AS feature,
           unnest([{", ".join(f"{name}::DECIMAL(18, 4)" for name in _VARIABLES)}]) AS value
    FROM {_LABELLED_FEATURES})"""


def _mean_sql(expr: str, condition: str, digits: int) -> str:
    return rounded_ratio_sql(
        f"sum({expr}) FILTER ({condition})",
        f"count(*) FILTER ({condition})",
        digits,
        even=True,
    )


def _correlation_sql(left: str, right: str) -> str:
    return f"CASE WHEN min({left}) < max({left}) AND min({right}) < max({right}) THEN corr({left}, {right}) END"


EDA_REPORT = f"""
WITH overall AS (
    SELECT count(*) AS customers, {CHURNED_COUNT} AS churned, {churn_pct(even=True)} AS churn_rate_pct,
           sum(monthly_charges)::DOUBLE AS mrr_total, coalesce({CHURNED_MRR}, 0)::DOUBLE AS mrr_at_risk,
           coalesce(12 * {CHURNED_MRR}, 0)::DOUBLE AS annualised_at_risk,
           {_mean_sql("tenure", "churn_flag = 1", 1)} AS avg_tenure_churned,
           {_mean_sql("tenure", "churn_flag <> 1", 1)} AS avg_tenure_retained,
           count(*) - count(total_charges) AS missing_total_charges,
           coalesce(bool_and(tenure = 0) FILTER (total_charges IS NULL), true) AS missing_all_tenure_zero,
           count(*) FILTER (tenure = 0) AS zero_tenure_customers,
           count(*) FILTER (monthly_charges <= 0) AS non_positive_charges
    FROM {LABELLED}),
worst AS (
    SELECT contract AS worst_contract, tenure_group AS worst_tenure_group, {churn_pct(1, even=True)} AS worst_churn_pct,
           count(*) AS worst_customers
    FROM {_LABELLED_FEATURES} WHERE tenure >= 0 GROUP BY 1, 2 ORDER BY {CHURNED_COUNT} / count(*) DESC, 1, 2 LIMIT 1)
SELECT * FROM overall POSITIONAL JOIN worst"""

CLASS_BALANCE = f"""
SELECT *, customers / sum(customers) OVER () AS share, sum(customers) OVER () / customers / 2 AS balanced_weight,
       if(churn_flag = 0, 1, sum(customers * (1 - churn_flag)) OVER () / customers) AS ratio_weight
FROM (SELECT (churn_flag = 1)::INT AS churn_flag, count(*) AS customers FROM {LABELLED} GROUP BY 1)"""

NUMERIC_HISTOGRAMS = f"""
WITH cents AS (
    FROM (SELECT churn, unnest(['tenure', 'monthly_charges', 'total_charges']) AS attribute,
                 (100 * unnest([tenure, monthly_charges, total_charges]))::BIGINT AS x FROM {LABELLED})
    WHERE x IS NOT NULL),
bins AS (
    SELECT attribute, churn, min(x) - if(min(x) = max(x), 50, 0) AS lo, max(x) + if(min(x) = max(x), 50, 0) AS hi,
           unnest(range(1, 31))::INT AS bin
    FROM cents GROUP BY 1, 2)
SELECT bins.attribute, bins.churn, bin, (lo + (hi - lo) * (bin - 1) / 30) / 100 AS bin_low,
       (lo + (hi - lo) * bin / 30) / 100 AS bin_high, count(x) AS customers
FROM bins LEFT JOIN cents ON cents.attribute = bins.attribute AND cents.churn = bins.churn
     AND 30 * (x - lo) >= (bin - 1) * (hi - lo) AND (bin = 30 OR 30 * (x - lo) < bin * (hi - lo))
GROUP BY ALL"""

CHURN_BY_CATEGORY = " UNION ALL ".join(
    f"""SELECT '{name}' AS attribute, {name}::VARCHAR AS value, count(*) AS customers,
               {churn_pct(even=True)} AS churn_rate_pct,
               {CHURNED_COUNT} / count(*) > (SELECT {CHURNED_COUNT} / count(*) FROM {LABELLED}) AS above_average
        FROM {LABELLED} GROUP BY 2""" for name in _ATTRIBUTES
)

CHURN_BY_PRODUCT_DEPTH = f"""
SELECT total_services, count(*) AS customers, {CHURNED_COUNT} AS churned, {churn_pct(even=True)} AS churn_rate_pct
FROM {_LABELLED_FEATURES} GROUP BY 1"""

REVENUE_LOST_BY_CONTRACT = f"""
SELECT contract, count(*) AS churned, sum(monthly_charges)::DOUBLE AS mrr_at_risk
FROM {LABELLED} WHERE churn_flag = 1 GROUP BY 1"""

CORRELATION_MATRIX = f"""
WITH long AS {_UNPIVOTED_FEATURES},
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, {_correlation_sql("a.value", "b.value")} AS r
    FROM long a JOIN long b USING (customer_id) GROUP BY 1, 2)
SELECT * FROM (SELECT *, unnest({_VARIABLES}) AS feature_b FROM (SELECT unnest({_VARIABLES}) AS feature_a))
LEFT JOIN measured USING (feature_a, feature_b)"""

COLLINEAR_PAIRS = f"""
SELECT feature_a, feature_b, round(r, 3) AS r FROM ({CORRELATION_MATRIX}) matrix
WHERE abs(matrix.r) > 0.8 AND list_position({NUMERIC_INPUTS}, feature_a) < list_position({NUMERIC_INPUTS}, feature_b)"""

FEATURE_CLASS_SEPARATION = f"""
WITH measured AS (
    SELECT feature, {_mean_sql("value", "churn_flag = 1", 3)} AS churned_mean,
           {_mean_sql("value", "churn_flag <> 1", 3)} AS retained_mean,
           round({_correlation_sql("value", "churn_flag")}, 3) AS r_with_churn
    FROM {_UNPIVOTED_FEATURES} GROUP BY 1)
SELECT *, (row_number() OVER (ORDER BY abs(r_with_churn) DESC NULLS LAST, feature))::INT AS strength_rank
FROM (SELECT unnest({NUMERIC_INPUTS}) AS feature) LEFT JOIN measured USING (feature)"""

RISK_FLAG_LIFT = f"""
SELECT new_customer_risk_flag, count(*) AS customers, {CHURNED_COUNT} AS churned, {churn_pct(1, even=True)} AS churn_rate_pct
FROM {_LABELLED_FEATURES} GROUP BY 1"""

_TENURE_CHURN_RATES = (
    f"{_mean_sql('if(churn_flag = 1, 100, 0)', f'tenure BETWEEN {bounds}', 1)} AS churn_pct_{bucket}"
    for bucket, bounds in _TENURE_RANGES.items()
)

CONTRACT_TENURE_PIVOT = f"""
SELECT contract, {", ".join(_TENURE_CHURN_RATES)},
       {", ".join(f"count(*) FILTER (tenure BETWEEN {bounds}) AS customers_{bucket}" for bucket, bounds in _TENURE_RANGES.items())}
FROM {LABELLED} WHERE tenure >= 0 GROUP BY 1"""
