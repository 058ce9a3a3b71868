"""DuckDB SQL reference queries for the final results of the warehouse streams."""

from staywise.plans.shared_sql import CHURNED_COUNT, CHURNED_MRR, churn_pct
from staywise.plans.warehouse_sql import LATEST_VALID_ROWS, RELABEL_CHURN_STATUS

STREAM_LOAD_EXTRACT = LATEST_VALID_ROWS

STREAM_CHURN_BY_CONTRACT = f"""
SELECT contract, count(*) AS customers, {CHURNED_COUNT} AS churned, {churn_pct()} AS churn_rate_pct,
       {CHURNED_MRR}::DOUBLE AS mrr_at_risk
FROM accounts JOIN ({RELABEL_CHURN_STATUS}) USING (customer_id) GROUP BY 1"""
