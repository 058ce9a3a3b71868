"""Exploratory statistics for labelled customers, and the JSON documents that the dashboard reads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.operators import profiling
from staywise.operators.warehouse import Warehouse
from staywise.plans.explanations import global_importance
from staywise.session import run_in_parallel, with_runtime_defaults
from staywise.sources.releases import publish
from staywise.sources.scratch import materialize, stage

DASHBOARD = "dashboard_feed"
DASHBOARD_KPIS = (
    "churn_rate_pct",
    "customers",
    "mrr_at_risk",
    "avg_tenure_churned",
    "avg_tenure_retained",
    "worst_churn_pct",
)
DASHBOARD_FACTORS = 8

_QUALITY_FIGURES = (
    "missing_total_charges",
    "missing_all_tenure_zero",
    "zero_tenure_customers",
    "non_positive_charges",
)
_DOCUMENT_TABLES = (
    "churn_by_category",
    "churn_by_addon_count",
    "target_correlation",
    "collinear_pairs",
)


@with_runtime_defaults
def eda_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Profile labelled customers, publish ``eda_stats.json`` and the chart tables, and return the summary row.

    Duplicate IDs are checked by ``data_quality_gate``; the warehouse's keys are unique.
    """
    customers = stage(_read_repartitioned_customers(spark, source))
    shared_dfs = [profiling.segment_cells(customers), profiling.correlations(customers)]
    segment_stats, correlations = run_in_parallel(
        spark, [partial(materialize, df) for df in shared_dfs]
    )
    overview = profiling.overview(segment_stats)
    with publish(spark, output) as release:
        tables = release.write_tables(
            {
                "churn_by_category": profiling.churn_by_category(customers),
                "churn_by_addon_count": profiling.churn_by(
                    customers, "total_services"
                ).orderBy("total_services"),
                "target_correlation": profiling.class_separation(customers),
                "collinear_pairs": profiling.collinear_pairs(correlations),
                "correlation_matrix": profiling.full_matrix(correlations),
                "class_balance": profiling.class_balance(segment_stats),
                "histograms": profiling.histograms(customers),
                "segment_pivot": profiling.contract_tenure_pivot(segment_stats),
                "revenue_lost_by_contract": profiling.revenue_lost_by_contract(
                    segment_stats
                ),
            }
        )
        summary_sections = _build_summary_sections(overview.first().asDict())
        release.write_document(
            "eda_stats",
            summary_sections | {name: tables[name] for name in _DOCUMENT_TABLES},
        )
    return overview


@with_runtime_defaults
def dashboard_feed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Publish ``dashboard_feed.json``: six KPIs, churn by contract and the model's most important features."""
    segment_stats = materialize(_cells(spark, source))
    kpis = ", ".join(
        f"'{name}', coalesce(CAST({name} AS double), 0)" for name in DASHBOARD_KPIS
    )
    top_features = global_importance(spark, source, model).where(
        F.col("importance_rank") <= DASHBOARD_FACTORS
    )
    feed = (
        profiling.overview(segment_stats)
        .selectExpr(
            "'kpi' AS section", f"stack({len(DASHBOARD_KPIS)}, {kpis}) AS (item, value)"
        )
        .union(
            profiling.contract_rates(segment_stats).selectExpr(
                "'contract'", "contract", "churn_rate_pct"
            )
        )
        .union(top_features.selectExpr("'driver'", "label", "mean_abs_impact"))
    )
    with publish(spark, output) as release:
        feed = release.write_table("dashboard_feed", feed)
        release.update_document(DASHBOARD, feed=feed)
    return feed


def class_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return each class's size, share and training weights. The retained share is the no-churn baseline accuracy."""
    return profiling.class_balance(_cells(spark, source))


def numeric_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute 30-bin histograms of tenure, monthly charges and total charges for each churn outcome."""
    customers = Warehouse.read(spark, source).customer_360()
    return profiling.histograms(
        materialize(
            customers.selectExpr(
                "churn", "tenure", "monthly_charges", "total_charges AS billed"
            )
        )
    )


def churn_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Compute the churn rate for each value of nine account attributes, flagging rates above the overall average."""
    return profiling.churn_by_category(Warehouse.read(spark, source).customer_360())


def churn_by_product_depth(spark: SparkSession, source: str) -> DataFrame:
    """Compute churn by the models' add-on count feature, which also counts whitespace-padded values."""
    return profiling.churn_by(
        _read_labelled_customers(spark, source), "total_services"
    ).orderBy("total_services")


def revenue_lost_by_contract(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly revenue lost to churn per contract type, in descending order."""
    return profiling.revenue_lost_by_contract(_cells(spark, source))


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute Pearson's r for all 225 ordered pairs of numeric features and the label; null for constant columns."""
    return profiling.full_matrix(
        profiling.correlations(_read_repartitioned_customers(spark, source))
    )


def collinear_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return the pairs of numeric features whose absolute correlation exceeds 0.8."""
    return profiling.collinear_pairs(
        profiling.correlations(_read_repartitioned_customers(spark, source))
    )


def feature_class_separation(spark: SparkSession, source: str) -> DataFrame:
    """Rank numeric features by absolute correlation with churn and report their per-class means."""
    return profiling.class_separation(_read_repartitioned_customers(spark, source))


def risk_flag_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compare churn for customers with and without the new-customer risk flag."""
    return profiling.churn_by(
        _read_labelled_customers(spark, source), "new_customer_risk_flag", digits=1
    )


def contract_tenure_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Pivot churn rate and customer count by contract and tenure group."""
    return profiling.contract_tenure_pivot(_cells(spark, source))


def _build_summary_sections(metrics: dict) -> dict:
    """Group the flat summary metrics into the document's three sections."""
    data_quality = {"rows": metrics["customers"]}
    overall, worst_segment = {}, {}
    for name, value in metrics.items():
        if name in _QUALITY_FIGURES:
            data_quality[name] = value
        elif name.startswith("worst_"):
            worst_segment[name.removeprefix("worst_")] = value
        else:
            overall[name] = value
    return {
        "data_quality": data_quality,
        "overall": overall,
        "worst_segment": worst_segment,
    }


def _read_labelled_customers(spark: SparkSession, source: str) -> DataFrame:
    return profiling.labelled_book(Warehouse.read(spark, source).customer_360())


def _cells(spark: SparkSession, source: str) -> DataFrame:
    return profiling.segment_cells(_read_labelled_customers(spark, source))


def _read_repartitioned_customers(spark: SparkSession, source: str) -> DataFrame:
    return profiling.labelled_book(
        Warehouse.read(spark, source).spread().customer_360()
    )
