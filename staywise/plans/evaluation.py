"""Model evaluation: backtests from the ``backtest_scores`` table, and the serving model against current labels.

In a backtest, fold 0 holds the test rows and the other folds hold out-of-fold scores of training rows.
Scores that are not valid probabilities are ignored.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.models.store import load_serving_model
from staywise.operators import evaluation, thresholds
from staywise.operators.features import engineer_features
from staywise.operators.splits import split_from_fold
from staywise.operators.warehouse import Warehouse
from staywise.plans.profiling import DASHBOARD
from staywise.session import run_in_parallel, with_runtime_defaults
from staywise.settings import TEST_FOLD
from staywise.sources.releases import publish
from staywise.sources.scratch import materialize
from staywise.sources.tables import read_if_present, read_table


def threshold_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per model and fold at threshold 0.5."""
    return evaluation.threshold_metrics(
        _read_backtest_scores(spark, source), ["model_name", "fold"]
    )


def ranking_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's exact ROC-AUC and average precision on the train and test splits."""
    scores = _read_backtest_scores(spark, source).withColumn("split", split_from_fold())
    keys = ["model_name", "split"]
    return evaluation.compute_metrics(scores, keys).select(
        *keys, "scored", "roc_auc", "pr_auc"
    )


def approximate_roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each model's ROC-AUC over all its rows to within 0.001, without sorting the scores."""
    return evaluation.approx_roc_auc(
        _read_backtest_scores(spark, source), ["model_name"]
    )


def roc_curve(spark: SparkSession, source: str) -> DataFrame:
    """Return all points of each model's ROC curve on the test set."""
    return _test_roc_curve(_read_backtest_scores(spark, source))


@with_runtime_defaults
def threshold_curve(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each model's recall, precision and expected profit at the thresholds 0.05 to 0.95 as CSV."""
    curve = materialize(
        thresholds.threshold_curve(_read_backtest_scores(spark, source))
    )
    with publish(spark, output) as release:
        release.write_csv(
            "threshold_curve", curve.orderBy("model_name", "threshold_pct")
        )
    return curve


def pick_threshold(spark: SparkSession, source: str) -> DataFrame:
    """Select each model's most profitable outreach threshold and Medium risk lower bound, excluding test rows."""
    return thresholds.pick_threshold(_read_backtest_scores(spark, source))


def compare_thresholds(spark: SparkSession, source: str) -> DataFrame:
    """Compare the selected threshold with 0.5 on the test set, projecting profit to 500,000 subscribers."""
    return thresholds.compare_thresholds(_read_backtest_scores(spark, source))


def risk_band_profile(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate customer count, churn and revenue by model and risk band on the test set."""
    return thresholds.risk_band_profile(_read_backtest_scores(spark, source))


@with_runtime_defaults
def model_comparison(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank the models by cross-validated ROC-AUC, shortlist two, and publish the comparison as CSV."""
    comparison = materialize(
        evaluation.compare_models(_read_backtest_scores(spark, source))
    )
    with publish(spark, output) as release:
        release.write_csv(
            "model_comparison", evaluation.format_model_comparison(comparison)
        )
    return comparison


@with_runtime_defaults
def model_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dashboard: str | None = None,
) -> DataFrame:
    """Evaluate all models, publish their comparison, curves and thresholds, and return one row per model.

    The rows, ordered by test ROC-AUC, are also written to the ``model_comparison`` section of the dashboard
    document at ``dashboard`` (defaults to ``output``). Other sections are left unchanged.
    """
    scores = _read_backtest_scores(spark, source)
    with publish(spark, output) as release:

        def write_evaluation(
            name: str, evaluator: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            return release.write_table(name, evaluator(scores))

        evaluators = {
            "model_comparison": evaluation.compare_models,
            "compare_thresholds": thresholds.compare_thresholds,
            "threshold_curve": thresholds.threshold_curve,
            "pick_threshold": thresholds.pick_threshold,
            "roc_curve": _test_roc_curve,
        }
        comparison, operating_points, _, best_thresholds, _ = run_in_parallel(
            spark, [partial(write_evaluation, *item) for item in evaluators.items()]
        )
        metadata = read_if_present(spark, source, "model_metadata")
        report = release.write_table(
            "model_report",
            thresholds.model_report(
                comparison, best_thresholds, operating_points, metadata
            ),
        )
        if dashboard is None:
            release.update_document(
                DASHBOARD, model_comparison=report.orderBy("test_rank")
            )
    if dashboard is not None:
        with publish(spark, dashboard) as release:
            release.update_document(
                DASHBOARD, model_comparison=report.orderBy("test_rank")
            )
    return report


def evaluate_deployed_model(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Score labelled customers with the serving model and check it against the recall and ROC-AUC targets."""
    serving_model = load_serving_model(spark, source, model, explained=False)
    features = engineer_features(
        Warehouse.read(spark, source).spread().customer_360(), ["churn_flag"]
    )
    scores = serving_model.decide(features).withColumnRenamed(
        "churn_probability", "score"
    )
    return thresholds.check_targets(scores, serving_model.threshold_pct)


def _read_backtest_scores(spark: SparkSession, source: str) -> DataFrame:
    return evaluation.filter_valid_scores(read_table(spark, source, "backtest_scores"))


def _test_roc_curve(scores: DataFrame) -> DataFrame:
    return evaluation.roc_curve(
        scores.where(F.col("fold") == TEST_FOLD), ["model_name"]
    )
