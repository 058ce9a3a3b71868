"""Classification metrics computed from ``score`` and ``churn_flag``, grouped by columns such as the model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.functions.measures import churner_count, customer_count, is_churner
from staywise.functions.ratios import divide_half_even, ratio_or_zero
from staywise.operators.ordering import add_running_totals
from staywise.settings import DEFAULT_THRESHOLD_PCT, TEST_FOLD

SHORTLIST_SIZE = 2
CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
RATES = {
    "accuracy": ("tp + tn", "tp + tn + fp + fn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
METRICS = (*RATES, "roc_auc", "pr_auc")
FOLD_METRICS = ("roc_auc", "recall", "precision", "f1")

# The error in each class's distribution is at most 1 / (2 * QUANTILES) + 1 / ACCURACY = 0.0003,
# so the error in the estimated ROC-AUC is at most 0.0006.
SKETCH_QUANTILES = 2_500
SKETCH_ACCURACY = 10_000


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows whose score is a valid probability: not null, not NaN, and within 0..1."""
    return scores.where("score BETWEEN 0 AND 1")


def class_counts() -> list[Column]:
    """Return aggregate expressions that count ``churners`` and ``retained``."""
    return [
        churner_count().alias("churners"),
        (customer_count() - churner_count()).alias("retained"),
    ]


def confusion_cells(flag_condition: str) -> list[Column]:
    """Return aggregates that sum class counts into tn, fp, fn and tp, given the SQL for a positive prediction."""
    return [
        F.expr(f"sum(IF({flag_condition}, 0, retained)) AS tn"),
        F.expr(f"sum(IF({flag_condition}, retained, 0)) AS fp"),
        F.expr(f"sum(IF({flag_condition}, 0, churners)) AS fn"),
        F.expr(f"sum(IF({flag_condition}, churners, 0)) AS tp"),
    ]


def rates(*names: str) -> list[Column]:
    """Compute the named rates from the confusion matrix columns, unrounded; a zero denominator gives 0."""
    return [ratio_or_zero(*map(F.expr, RATES[name])).alias(name) for name in names]


def rounded_rates() -> list[Column]:
    """Compute all four rates with exact half-even rounding to 4 decimals; a zero denominator gives 0."""
    return [
        F.coalesce(divide_half_even(*map(F.expr, terms), 4), F.lit(0.0)).alias(name)
        for name, terms in RATES.items()
    ]


def threshold_metrics(
    scores: DataFrame,
    group_cols: Sequence[str],
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Compute each group's confusion matrix and rounded rates at the given threshold."""
    counts_df = scores.groupBy(
        *group_cols, (F.col("score") >= threshold_pct / 100).alias("flagged")
    ).agg(*class_counts())
    return (
        counts_df.groupBy(*group_cols)
        .agg(*confusion_cells("flagged"))
        .select("*", *rounded_rates())
    )


def cumulative_counts_by_score(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and distinct score, with cumulative class counts in descending score order."""
    counts_df = scores.groupBy(*group_cols, "score").agg(
        *class_counts(), F.lit(1).alias("steps")
    )
    return add_running_totals(
        counts_df, group_cols, [F.desc("score")], ["churners", "retained", "steps"]
    )


def accumulate_bounded_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add running and total class counts by descending ``score`` using a plain window; group size must be bounded."""
    window = Window.partitionBy(*group_cols)
    totals = {
        f"total_{name}": F.sum(name).over(window) for name in ("churners", "retained")
    }
    running_totals = {
        f"running_{name}": F.sum(name).over(window.orderBy(F.desc("score")))
        for name in ("churners", "retained")
    }
    return counts_df.withColumns(totals | running_totals)


def roc_auc() -> Column:
    """Aggregate cumulative counts into ROC-AUC: the share of correctly ranked churner-retained pairs; ties count half."""
    concordant_pairs = "sum(retained * (running_churners - churners / 2))"
    return F.expr(
        f"try_divide({concordant_pairs}, CAST(sum(churners) AS double) * sum(retained)) AS roc_auc"
    )


def average_precision() -> Column:
    """Aggregate cumulative counts into average precision: precision at each threshold, weighted by the recall gain."""
    weighted_precision = (
        "sum(churners * (running_churners / (running_churners + running_retained)))"
    )
    return F.expr(f"try_divide({weighted_precision}, sum(churners)) AS pr_auc")


def compute_metrics(
    scores: DataFrame,
    group_cols: Sequence[str],
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Compute each group's row count, confusion matrix and all six metrics, exact and unrounded."""
    metrics_df = (
        cumulative_counts_by_score(scores, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(churners + retained) AS scored"),
            *confusion_cells(f"score >= {threshold_pct} / 100"),
            roc_auc(),
            average_precision(),
        )
    )
    return metrics_df.select(
        *group_cols, "scored", *CONFUSION_CELLS, *rates(*RATES), "roc_auc", "pr_auc"
    )


def roc_curve(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return every point of each group's ROC curve, numbered from the origin."""
    with_origin_df = cumulative_counts_by_score(scores, group_cols).selectExpr(
        "*",
        "explode(IF(running_steps = 1, array(0L, 1L), array(running_steps))) AS point_no",
    )
    return with_origin_df.selectExpr(
        *group_cols,
        "point_no",
        "IF(point_no > 0, score, NULL) AS threshold",
        "try_divide(IF(point_no > 0, running_retained, 0), total_retained) AS fpr",
        "try_divide(IF(point_no > 0, running_churners, 0), total_churners) AS tpr",
    )


def approx_roc_auc(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate ROC-AUC to within 0.001 in a single scan that shuffles only a quantile sketch per class.

    Evenly spaced quantiles approximate each class's score distribution. Unlike fixed-width bins,
    they adapt to clustered or tied scores.
    """
    percentiles_sql = f"array({', '.join(f'{(i + 0.5) / SKETCH_QUANTILES}D' for i in range(SKETCH_QUANTILES))})"
    quantiles_df = scores.groupBy(
        *group_cols, is_churner().cast("int").alias("churn_flag")
    ).agg(
        customer_count().alias("size"),
        F.expr(
            f"percentile_approx(score, {percentiles_sql}, {SKETCH_ACCURACY}) AS quantiles"
        ),
    )
    counts_df = (
        quantiles_df.select(
            *group_cols, "churn_flag", "size", F.explode("quantiles").alias("score")
        )
        .groupBy(*group_cols, "score")
        .agg(
            *class_counts(),
            F.expr("max(size * churn_flag) AS all_churners"),
            F.expr("max(size * (1 - churn_flag)) AS all_retained"),
        )
    )
    auc_df = (
        accumulate_bounded_counts(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(F.max("all_churners"), F.max("all_retained"), roc_auc())
    )
    return auc_df.toDF(*group_cols, "churners", "retained", "roc_auc")


def summarize_fold_metrics(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's mean cross-validation metrics (``cv_...``) and its test set metrics."""
    return (
        compute_metrics(scores, [*group_cols, "fold"])
        .groupBy(*group_cols)
        .agg(
            *(
                F.expr(f"avg({name}) FILTER (WHERE fold != {TEST_FOLD}) AS cv_{name}")
                for name in FOLD_METRICS
            ),
            *(
                F.expr(f"max({name}) FILTER (WHERE fold = {TEST_FOLD}) AS {name}")
                for name in METRICS
            ),
        )
    )


def compare_models(scores: DataFrame) -> DataFrame:
    """Run ``summarize_fold_metrics`` per model, rank by cross-validated ROC-AUC and shortlist the top two."""
    rank_window = Window.orderBy(
        F.round("cv_roc_auc", 4).desc_nulls_last(), "model_name"
    )
    ranked_df = summarize_fold_metrics(scores, ["model_name"]).withColumn(
        "cv_rank", F.row_number().over(rank_window)
    )
    return ranked_df.withColumn("shortlisted", F.col("cv_rank") <= SHORTLIST_SIZE)


def format_model_comparison(comparison_df: DataFrame) -> DataFrame:
    """Format a model comparison for display: round to 4 decimals and sort by descending test ROC-AUC."""
    rounded_cols = {
        name: F.bround(name, 4).cast("decimal(5,4)")
        for name, dtype in comparison_df.dtypes
        if dtype == "double"
    }
    return comparison_df.orderBy(
        F.desc_nulls_last("roc_auc"), "model_name"
    ).withColumns(rounded_cols)
