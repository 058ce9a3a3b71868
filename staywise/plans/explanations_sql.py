"""DuckDB SQL query for the linear model's Shapley values."""

from staywise.plans.shared_sql import SUBSCRIBERS, feature_values_sql, model_inputs_sql

LINEAR_SHAPLEY_VALUES = f"""
WITH everyone AS {model_inputs_sql(SUBSCRIBERS)},
entries AS (SELECT customer_id, unnest((SELECT list(feature) FROM model_features)) AS feature FROM everyone)
SELECT customer_id, feature, coalesce(value, 0) AS feature_value,
       weight * (feature_value - avg(feature_value) OVER (PARTITION BY feature)) AS impact
FROM entries JOIN model_features USING (feature)
LEFT JOIN {feature_values_sql("everyone", "customer_id")} USING (customer_id, feature)"""
