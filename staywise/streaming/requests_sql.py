"""DuckDB SQL reference queries for the final results of the request streams."""

from staywise.plans.scoring_sql import ACCEPTED_REQUESTS
from staywise.plans.shared_sql import DECISION_COLUMNS, decisions_sql

_SCORED = decisions_sql(f"({ACCEPTED_REQUESTS})", "request_id")

STREAM_SCORE_REQUESTS = (
    f"SELECT request_id, customer_id, requested_at, {DECISION_COLUMNS} FROM {_SCORED}"
)

STREAM_LATEST_RISK = f"""
SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS requests, request_id, requested_at, churn_probability,
       risk_level
FROM {_SCORED} WHERE customer_id <> ''
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1"""

STREAM_DAILY_SUMMARY = f"""
SELECT make_timestamp(epoch_us(logged.requested_at))::DATE AS request_day, count(points) AS scored,
       count(*) - count(points) AS rejected, count(*) FILTER (flagged_for_outreach) AS flagged_for_outreach,
       count(*) FILTER (risk_level = 'High') AS high_risk, count(*) FILTER (risk_level = 'Medium') AS medium_risk,
       count(*) FILTER (risk_level = 'Low') AS low_risk,
       sum(if(flagged_for_outreach, 12 * monthly_charges, 0))::DOUBLE AS annual_revenue_at_risk
FROM (SELECT DISTINCT request_id, requested_at FROM score_requests) logged LEFT JOIN {_SCORED} USING (request_id)
GROUP BY 1"""
