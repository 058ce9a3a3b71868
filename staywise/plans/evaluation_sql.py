"""DuckDB SQL queries for model evaluation."""

from staywise.plans.shared_sql import (
    CHURNED_COUNT,
    LABELLED,
    decisions_sql,
    rounded_ratio_sql,
)

_VALID_SCORES = (
    "(FROM backtest_scores WHERE NOT isnan(score) AND score >= 0 AND score <= 1)"
)
_CONFUSION_COUNTS = """count(*) FILTER (score < threshold AND churn_flag <> 1) AS tn,
    count(*) FILTER (score >= threshold AND churn_flag <> 1) AS fp,
    count(*) FILTER (score < threshold AND churn_flag = 1) AS fn,
    count(*) FILTER (score >= threshold AND churn_flag = 1) AS tp"""
_PROFIT = "sum(CASE WHEN score < threshold THEN 0 WHEN churn_flag = 1 THEN 3.6 * monthly_charges - 35 ELSE -35 END)"
_METRIC_FRACTIONS = {
    "accuracy": ("tp + tn", "tn + fp + fn + tp"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("tp + tp", "tp + tp + fp + fn"),
}
_ROUNDED_METRICS = ", ".join(
    f'coalesce({rounded_ratio_sql(*_METRIC_FRACTIONS[name], 4, even=True)}, 0) AS "{name}"'
    for name in _METRIC_FRACTIONS
)
_FOLD_METRICS = ("roc_auc", "recall", "precision", "f1")


def _metrics_sql(*names: str) -> str:
    return ", ".join(
        f'coalesce(({_METRIC_FRACTIONS[name][0]}) / nullif({_METRIC_FRACTIONS[name][1]}, 0), 0) AS "{name}"'
        for name in names
    )


def _ranking_metrics_sql(scores: str, keys: str) -> str:
    """Build a subquery for ROC-AUC (rank-sum formula) and average precision (mean precision at each positive)."""
    return f"""(
    SELECT {keys}, count(*) AS scored,
           (avg(mid_rank) FILTER (churn_flag = 1) - ({CHURNED_COUNT} + 1) / 2) / nullif(count(*) - {CHURNED_COUNT}, 0) AS roc_auc,
           avg(hit_rate) FILTER (churn_flag = 1) AS pr_auc
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                 avg((churn_flag = 1)::INT) OVER (PARTITION BY {keys} ORDER BY score DESC) AS hit_rate
          FROM {scores} WINDOW rising AS (PARTITION BY {keys} ORDER BY score))
    GROUP BY {keys})"""


THRESHOLD_METRICS = f"""
SELECT *, {_ROUNDED_METRICS}
FROM (SELECT model_name, fold, {_CONFUSION_COUNTS} FROM (SELECT *, 0.5 AS threshold FROM {_VALID_SCORES}) GROUP BY 1, 2)"""

RANKING_METRICS = "SELECT * FROM " + _ranking_metrics_sql(
    f"(SELECT *, if(fold = 0, 'test', 'train') AS split FROM {_VALID_SCORES})",
    "model_name, split",
)

ROC_CURVE = f"""
WITH steps AS (
    SELECT model_name, score, {CHURNED_COUNT} AS hits, count(*) - {CHURNED_COUNT} AS misses
    FROM {_VALID_SCORES} WHERE fold = 0 GROUP BY 1, 2
    UNION ALL
    SELECT DISTINCT model_name, NULL, 0, 0 FROM {_VALID_SCORES} WHERE fold = 0)
SELECT model_name, row_number() OVER falling - 1 AS point_no, score AS threshold,
       sum(misses) OVER falling / nullif(sum(misses) OVER (PARTITION BY model_name), 0) AS fpr,
       sum(hits) OVER falling / nullif(sum(hits) OVER (PARTITION BY model_name), 0) AS tpr
FROM steps WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC NULLS FIRST)"""

THRESHOLD_CURVE = f"""
WITH tried AS (SELECT *, unnest(range(5, 96))::INT AS threshold_pct FROM {_VALID_SCORES} WHERE fold <> 0)
SELECT model_name, threshold_pct, tp + fp AS flagged, {_metrics_sql("recall", "precision", "f1")}, expected_profit
FROM (SELECT model_name, threshold_pct, {_CONFUSION_COUNTS}, {_PROFIT}::DOUBLE AS expected_profit
      FROM (SELECT *, threshold_pct / 100 AS threshold FROM tried) GROUP BY 1, 2)"""

PICK_THRESHOLD = f"""
SELECT model_name, threshold_pct / 100 AS decision_threshold, 6 * threshold_pct / 1000 AS medium_floor, flagged, recall,
       "precision", expected_profit
FROM ({THRESHOLD_CURVE})
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY expected_profit DESC, threshold_pct) = 1"""

COMPARE_THRESHOLDS = f"""
WITH points AS (
    SELECT model_name, unnest(['default', 'business']) AS operating_point,
           unnest([0.5, decision_threshold]) AS threshold
    FROM ({PICK_THRESHOLD}))
SELECT * EXCLUDE (profit), {_ROUNDED_METRICS}, {rounded_ratio_sql("profit", "1", 2, even=True)} AS annual_value,
       {rounded_ratio_sql("profit * 500000", "tn + fp + fn + tp", 2, even=True)} AS projected_value
FROM (SELECT model_name, operating_point, threshold, {_CONFUSION_COUNTS}, {_PROFIT} AS profit
      FROM {_VALID_SCORES} JOIN points USING (model_name) WHERE fold = 0 GROUP BY 1, 2, 3)"""

RISK_BAND_PROFILE = f"""
SELECT model_name,
       CASE WHEN score >= decision_threshold THEN 'High' WHEN score >= medium_floor THEN 'Medium' ELSE 'Low' END
           AS risk_level,
       count(*) AS customers, {CHURNED_COUNT} AS churned, {CHURNED_COUNT} / count(*) AS churn_rate,
       sum(12 * monthly_charges)::DOUBLE AS annual_revenue
FROM {_VALID_SCORES} JOIN ({PICK_THRESHOLD}) USING (model_name) WHERE fold = 0 GROUP BY 1, 2"""

MODEL_COMPARISON = f"""
WITH folds AS (
    SELECT model_name, fold, {_metrics_sql(*_METRIC_FRACTIONS)}, roc_auc, pr_auc
    FROM ({THRESHOLD_METRICS}) JOIN {_ranking_metrics_sql(_VALID_SCORES, "model_name, fold")} USING (model_name, fold)),
models AS (
    SELECT model_name,
           {", ".join(f'avg("{name}") FILTER (fold <> 0) AS cv_{name}' for name in _FOLD_METRICS)},
           {", ".join(f'min("{name}") FILTER (fold = 0) AS "{name}"' for name in (*_METRIC_FRACTIONS, "roc_auc", "pr_auc"))}
    FROM folds GROUP BY 1)
SELECT *, (row_number() OVER (ORDER BY round(cv_roc_auc, 4) DESC NULLS LAST, model_name))::INT AS cv_rank,
       cv_rank <= 2 AS shortlisted
FROM models"""

EVALUATE_DEPLOYED_MODEL = f"""
WITH judged AS (
    SELECT churn_flag, monthly_charges, points AS score, unnest(['default', 'business']) AS operating_point,
           unnest([5000, 3100]) AS threshold
    FROM {decisions_sql(LABELLED, "customer_id")})
SELECT operating_point, tn, fp, fn, tp, {_metrics_sql("precision", "recall")}, roc_auc, annual_value,
       coalesce(recall >= 0.80 AND roc_auc >= 0.83, false) AS meets_targets
FROM (SELECT operating_point, {_CONFUSION_COUNTS}, {_PROFIT}::DOUBLE AS annual_value FROM judged GROUP BY 1)
JOIN {_ranking_metrics_sql("judged", "operating_point")} USING (operating_point)"""

MODEL_REPORT = f"""
WITH points AS MATERIALIZED ({COMPARE_THRESHOLDS})
SELECT m.model_name, (row_number() OVER (ORDER BY round(m.roc_auc, 4) DESC NULLS LAST, m.model_name))::INT AS test_rank,
       m.model_name IN (SELECT model_name FROM model_metadata WHERE deployed) AS deployed,
       m.shortlisted, m.cv_roc_auc, m.roc_auc, m.recall, m."precision", m.f1, chosen.decision_threshold,
       business.recall AS business_recall, business."precision" AS business_precision, business.annual_value,
       business.projected_value, business.tp - usual.tp AS extra_churners_caught,
       business.fp - usual.fp AS extra_false_alarms
FROM ({MODEL_COMPARISON}) m
LEFT JOIN ({PICK_THRESHOLD}) chosen ON chosen.model_name = m.model_name
LEFT JOIN points business ON business.model_name = m.model_name AND business.operating_point = 'business'
LEFT JOIN points usual ON usual.model_name = m.model_name AND usual.operating_point = 'default'"""
