"""DuckDB SQL queries for the business churn reports."""

from staywise.plans.shared_sql import (
    ADDONS,
    CHURNED_COUNT,
    CHURNED_MRR,
    LABELLED,
    churn_pct,
    rounded_ratio_sql,
)

_LABELLED_ACCOUNTS = "accounts JOIN churn_status USING (customer_id)"
_CHURN_RATE = f"{churn_pct()} AS churn_rate_pct"
_MRR_AT_RISK = f"{CHURNED_MRR}::DOUBLE AS mrr_at_risk"
_MEAN_MONTHLY_CHARGES = rounded_ratio_sql("sum(monthly_charges)", "count(*)", 2)
_MEAN_TENURE = rounded_ratio_sql("sum(tenure)", "count(*)", 1)

OVERALL_CHURN = f"SELECT count(*) AS total_customers, {CHURNED_COUNT} AS churned_customers, {_CHURN_RATE} FROM churn_status"

REVENUE_LOST = f"""
SELECT count(*) AS churned_customers, sum(monthly_charges)::DOUBLE AS monthly_revenue_lost,
       sum(12 * monthly_charges)::DOUBLE AS annualised_revenue_lost, {_MEAN_MONTHLY_CHARGES} AS avg_monthly_charge_of_churner
FROM {_LABELLED_ACCOUNTS} WHERE churn_flag = 1"""

CHURN_BY_CONTRACT = f"""
SELECT contract, count(*) AS customers, {CHURNED_COUNT} AS churned, {_CHURN_RATE}, {_MRR_AT_RISK} FROM {_LABELLED_ACCOUNTS} GROUP BY 1"""

CHURN_BY_INTERNET_SERVICE = f"""
SELECT internet_service, count(*) AS customers, {_CHURN_RATE}, {_MEAN_MONTHLY_CHARGES} AS avg_monthly_charge
FROM {_LABELLED_ACCOUNTS} JOIN services USING (customer_id) GROUP BY 1"""

TENURE_BY_OUTCOME = f"""
SELECT churn, count(*) AS customers, {_MEAN_TENURE} AS avg_tenure_months, min(tenure) AS min_tenure,
       max(tenure) AS max_tenure, {_MEAN_MONTHLY_CHARGES} AS avg_monthly_charges,
       {rounded_ratio_sql("coalesce(sum(total_charges), 0)", "count(*)", 2)} AS avg_total_charges
FROM {_LABELLED_ACCOUNTS} JOIN customers USING (customer_id) GROUP BY 1"""

CHURN_BY_PAYMENT_METHOD = f"SELECT payment_method, count(*) AS customers, {_CHURN_RATE} FROM {_LABELLED_ACCOUNTS} GROUP BY 1"

RISKIEST_PAYMENT_SEGMENTS = f"""
FROM (SELECT contract, payment_method, count(*) AS customers, {_CHURN_RATE}, {_MRR_AT_RISK} FROM {_LABELLED_ACCOUNTS} GROUP BY 1, 2)
WHERE customers >= 100 ORDER BY churn_rate_pct DESC, 1, 2 LIMIT 5"""

CHURN_BY_TECH_SUPPORT = f"""
SELECT tech_support, count(*) AS customers, {_CHURN_RATE}
FROM services JOIN churn_status USING (customer_id) WHERE internet_service <> 'No' GROUP BY 1"""

HEADLINE_SEGMENT = f"""
SELECT count(*) AS customers, sum((churn_flag = 1)::INT)::BIGINT AS churned, {_CHURN_RATE}, {_MRR_AT_RISK}
FROM {LABELLED} WHERE tenure < 6 AND (contract, tech_support) = ('Month-to-month', 'No')"""

CHURN_BY_ADDON_COUNT = f"""
SELECT len([addon FOR addon IN [{", ".join(ADDONS)}] IF addon = 'Yes'])::INT AS total_services,
       count(*) AS customers, {_CHURN_RATE}, {_MEAN_MONTHLY_CHARGES} AS avg_monthly_charge
FROM {_LABELLED_ACCOUNTS} JOIN services USING (customer_id) GROUP BY 1"""

CHURN_BY_TENURE_GROUP = f"""
SELECT ['00-12', '13-24', '25-48', '49+'][1 + len([edge FOR edge IN [12, 24, 48] IF tenure > edge])] || ' months'
           AS tenure_group,
       count(*) AS customers, {CHURNED_COUNT} AS churned, {_CHURN_RATE}
FROM customers JOIN churn_status USING (customer_id) GROUP BY 1"""

CHURN_BY_CHARGE_BAND = f"""
SELECT ['A. under $35', 'B. $35-60', 'C. $60-85', 'D. $85-105', 'E. $105+']
           [1 + len([edge FOR edge IN [35, 60, 85, 105] IF monthly_charges >= edge])] AS charge_band,
       count(*) AS customers, {_CHURN_RATE}, {_MEAN_TENURE} AS avg_tenure
FROM {_LABELLED_ACCOUNTS} JOIN customers USING (customer_id) GROUP BY 1"""

CHURN_BY_HOUSEHOLD = f"""
SELECT if(senior_citizen = 1, 'Senior', 'Non-senior') AS segment, partner, dependents, count(*) AS customers, {_CHURN_RATE}
FROM customers JOIN churn_status USING (customer_id) GROUP BY 1, 2, 3 HAVING count(*) >= 100"""

TOP_REVENUE_SEGMENTS = f"""
SELECT contract, internet_service, count(*) AS customers, {_CHURN_RATE}, {_MRR_AT_RISK},
       {rounded_ratio_sql(f"100 * {CHURNED_MRR}", "any_value(all_at_risk)", 1)} AS pct_of_total_mrr_at_risk
FROM (SELECT *, {CHURNED_MRR} OVER () AS all_at_risk FROM {_LABELLED_ACCOUNTS}) JOIN services USING (customer_id)
GROUP BY 1, 2 ORDER BY mrr_at_risk DESC, 1, 2 LIMIT 6"""

DATA_QUALITY_GATE = """
WITH people AS (
    SELECT count(*) AS row_count, count(*) - count(DISTINCT customer_id) AS duplicate_ids,
           count(*) FILTER (tenure <> 0 AND monthly_charges IS NOT NULL AND total_charges IS NULL) AS unexplained_nulls,
           count(*) FILTER (tenure = 0) AS zero_tenure_customers,
           count(*) - count(internet_service) AS customers_missing_services
    FROM customers LEFT JOIN accounts USING (customer_id) LEFT JOIN services USING (customer_id)),
bills AS (
    SELECT count(*) - count(total_charges) AS null_total_charges,
           count(*) FILTER (monthly_charges <= 0) AS non_positive_charges
    FROM accounts)
SELECT row_count, duplicate_ids, null_total_charges, unexplained_nulls, zero_tenure_customers, non_positive_charges,
       customers_missing_services
FROM people POSITIONAL JOIN bills"""

_SECTIONS = (
    ("overall_churn", "VP of Retention", OVERALL_CHURN),
    ("revenue_lost", "Finance", REVENUE_LOST),
    ("churn_by_contract", "VP of Retention", CHURN_BY_CONTRACT),
    ("churn_by_internet_service", "VP of Retention", CHURN_BY_INTERNET_SERVICE),
    ("tenure_by_outcome", "Analyst", TENURE_BY_OUTCOME),
    ("churn_by_payment_method", "VP of Retention", CHURN_BY_PAYMENT_METHOD),
    ("riskiest_payment_segments", "Retention Agents", RISKIEST_PAYMENT_SEGMENTS),
    ("churn_by_tech_support", "VP of Retention", CHURN_BY_TECH_SUPPORT),
    ("headline_segment", "VP of Retention", HEADLINE_SEGMENT),
    ("churn_by_addon_count", "Analyst", CHURN_BY_ADDON_COUNT),
    ("churn_by_tenure_group", "Analyst", CHURN_BY_TENURE_GROUP),
    ("churn_by_charge_band", "Analyst", CHURN_BY_CHARGE_BAND),
    ("churn_by_household", "VP of Retention", CHURN_BY_HOUSEHOLD),
    ("top_revenue_segments", "Finance", TOP_REVENUE_SEGMENTS),
    ("data_quality_gate", "IT / Engineering", DATA_QUALITY_GATE),
)

BUSINESS_REPORT = " UNION ALL ".join(
    f"""SELECT 'Q{number:02d}' AS query_id, '{name}' AS query_name, '{owner}' AS owner, count(*) AS n_rows
        FROM ({query})"""
    for number, (name, owner, query) in enumerate(_SECTIONS, 1)
)
