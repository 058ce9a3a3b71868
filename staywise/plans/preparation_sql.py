"""DuckDB SQL queries for feature engineering and encoding."""

from staywise.plans.shared_sql import (
    LABELLED,
    NUMERIC_INPUTS,
    SUBSCRIBERS,
    TEXT_INPUTS,
    feature_values_sql,
    model_inputs_sql,
)

_MONEY_COLUMNS = (
    "monthly_charges",
    "total_charges",
    "avg_monthly_spend_ratio",
    "charge_trend_delta",
)
_INPUT_EXPRS = (
    f"{name}::DOUBLE AS {name}" if name in _MONEY_COLUMNS else name
    for name in NUMERIC_INPUTS + TEXT_INPUTS
)

ENGINEER_FEATURES = f"SELECT customer_id, {', '.join(_INPUT_EXPRS)} FROM {model_inputs_sql(SUBSCRIBERS)}"

FIT_MATRIX_COLUMNS = f"""
WITH book AS {model_inputs_sql(LABELLED)},
levels AS (SELECT DISTINCT unnest({TEXT_INPUTS}) AS input, unnest([{", ".join(TEXT_INPUTS)}]) AS level FROM book),
layout AS (
    SELECT feature AS input, feature, coalesce(avg(value), 0) AS center,
           if(min(value) < max(value), stddev_pop(value), 1) AS spread
    FROM (SELECT unnest({NUMERIC_INPUTS}) AS feature)
    LEFT JOIN {feature_values_sql("book", "customer_id")} USING (feature) GROUP BY 1, 2
    UNION ALL
    SELECT input, input || '_' || level, 0, 1 FROM levels
    QUALIFY count(*) OVER (PARTITION BY input) <> 2 OR level = max(level) OVER (PARTITION BY input))
SELECT (row_number() OVER (ORDER BY list_position({NUMERIC_INPUTS + TEXT_INPUTS}, input), feature) - 1)::INT AS slot,
       feature, center, spread
FROM layout"""

ENCODE_MODEL_MATRIX = f"""
WITH everyone AS {model_inputs_sql(SUBSCRIBERS)}, fitted AS ({FIT_MATRIX_COLUMNS}),
entries AS (SELECT customer_id, unnest((SELECT list(feature) FROM fitted)) AS feature FROM everyone)
SELECT customer_id, customer_id IN (SELECT customer_id FROM churn_status) AS labelled,
       list((coalesce(value, 0) - center) / spread ORDER BY slot) AS features
FROM entries JOIN fitted USING (feature)
LEFT JOIN {feature_values_sql("everyone", "customer_id")} USING (customer_id, feature)
GROUP BY customer_id"""
