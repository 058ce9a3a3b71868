"""Business queries, run individually or together as a published report."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from staywise.operators import business
from staywise.operators import warehouse as checks
from staywise.operators.warehouse import Warehouse
from staywise.session import run_in_parallel, create_local_df, with_runtime_defaults
from staywise.sources.releases import Release, publish
from staywise.sources.scratch import materialize


class ReportSection(NamedTuple):
    """A report section: its owner, the business question and the query that answers it."""

    owner: str
    text: str
    answer: Callable[[Warehouse], DataFrame]


QUESTIONS = {
    "Q01": ReportSection(
        "VP of Retention", "What share of subscribers has left?", business.overall_churn
    ),
    "Q02": ReportSection(
        "Finance", "How much recurring revenue went with them?", business.revenue_lost
    ),
    "Q03": ReportSection(
        "VP of Retention",
        "How does churn differ by contract?",
        business.churn_by_contract,
    ),
    "Q04": ReportSection(
        "VP of Retention",
        "Which internet product loses most?",
        business.churn_by_internet_service,
    ),
    "Q05": ReportSection(
        "Analyst",
        "How do leavers' tenure and bills compare?",
        business.tenure_by_outcome,
    ),
    "Q06": ReportSection(
        "VP of Retention",
        "How does churn differ by way of paying?",
        business.churn_by_payment_method,
    ),
    "Q07": ReportSection(
        "Retention Agents",
        "Which segments should be called first?",
        business.riskiest_payment_segments,
    ),
    "Q08": ReportSection(
        "VP of Retention",
        "Do supported customers stay longer?",
        business.churn_by_tech_support,
    ),
    "Q09": ReportSection(
        "VP of Retention",
        "How exposed are new, unsupported customers?",
        business.headline_segment,
    ),
    "Q10": ReportSection(
        "Analyst", "Do more add-ons go with less churn?", business.churn_by_addon_count
    ),
    "Q11": ReportSection(
        "Analyst", "At what stage do customers leave?", business.churn_by_tenure_group
    ),
    "Q12": ReportSection(
        "Analyst",
        "How does churn move with the size of the bill?",
        business.churn_by_charge_band,
    ),
    "Q13": ReportSection(
        "VP of Retention",
        "Which kinds of household leave?",
        business.churn_by_household,
    ),
    "Q14": ReportSection(
        "Finance",
        "Where is the revenue at risk concentrated?",
        business.top_revenue_segments,
    ),
    "Q15": ReportSection(
        "IT / Engineering", "Can these figures be trusted?", checks.data_quality_gate
    ),
}


@with_runtime_defaults
def business_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run all fifteen queries, publish their result tables and ``report.md``, and return the report index.

    The warehouse is joined once for the whole run, so each query only scans a few columns.
    """
    warehouse = Warehouse.read(spark, source).joined_once()
    with publish(spark, output) as release:
        sections = run_in_parallel(
            spark,
            [partial(_publish_answer, release, warehouse, key) for key in QUESTIONS],
        )
        release.write_text(
            "report.md",
            chain(["# Churn business report\n"], *(lines for _, lines in sections)),
        )
        index_rows = [
            (key, question.answer.__name__, question.owner, row_count)
            for (key, question), (row_count, _) in zip(QUESTIONS.items(), sections)
        ]
        index_df = create_local_df(
            spark,
            index_rows,
            "query_id string, query_name string, owner string, n_rows bigint",
        )
        return release.write_table("report_index", index_df.coalesce(1))


def overall_churn(spark: SparkSession, source: str) -> DataFrame:
    """Return the subscriber count and overall churn rate."""
    return business.overall_churn(Warehouse.read(spark, source))


def revenue_lost(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly and annual recurring revenue lost to churn."""
    return business.revenue_lost(Warehouse.read(spark, source))


def churn_by_contract(spark: SparkSession, source: str) -> DataFrame:
    """Return churn and monthly revenue at risk by contract type, highest churn first."""
    return business.churn_by_contract(Warehouse.read(spark, source))


def churn_by_internet_service(spark: SparkSession, source: str) -> DataFrame:
    """Return churn and average charges by internet service, highest churn first."""
    return business.churn_by_internet_service(Warehouse.read(spark, source))


def tenure_by_outcome(spark: SparkSession, source: str) -> DataFrame:
    """Compare tenure and charges between churned and retained customers."""
    return business.tenure_by_outcome(Warehouse.read(spark, source))


def churn_by_payment_method(spark: SparkSession, source: str) -> DataFrame:
    """Return churn by payment method, highest churn first."""
    return business.churn_by_payment_method(Warehouse.read(spark, source))


def riskiest_payment_segments(spark: SparkSession, source: str) -> DataFrame:
    """Return the five highest-churn contract and payment segments with at least 100 customers."""
    return business.riskiest_payment_segments(Warehouse.read(spark, source))


def churn_by_tech_support(spark: SparkSession, source: str) -> DataFrame:
    """Return churn for internet subscribers with and without tech support."""
    return business.churn_by_tech_support(Warehouse.read(spark, source))


def headline_segment(spark: SparkSession, source: str) -> DataFrame:
    """Return churn and revenue at risk for month-to-month customers with tenure under six months and no tech support."""
    return business.headline_segment(Warehouse.read(spark, source))


def churn_by_addon_count(spark: SparkSession, source: str) -> DataFrame:
    """Return churn and average charges by number of add-ons."""
    return business.churn_by_addon_count(Warehouse.read(spark, source))


def churn_by_tenure_group(spark: SparkSession, source: str) -> DataFrame:
    """Return churn by tenure group."""
    return business.churn_by_tenure_group(Warehouse.read(spark, source))


def churn_by_charge_band(spark: SparkSession, source: str) -> DataFrame:
    """Return churn and average tenure by monthly charge band."""
    return business.churn_by_charge_band(Warehouse.read(spark, source))


def churn_by_household(spark: SparkSession, source: str) -> DataFrame:
    """Return churn by senior citizen, partner and dependents status, for groups of at least 100 customers."""
    return business.churn_by_household(Warehouse.read(spark, source))


def top_revenue_segments(spark: SparkSession, source: str) -> DataFrame:
    """Return the top six contract and internet segments by monthly revenue at risk, with their share of the total."""
    return business.top_revenue_segments(Warehouse.read(spark, source))


def data_quality_gate(spark: SparkSession, source: str) -> DataFrame:
    """Return seven data quality counts that indicate whether the warehouse is ready for modelling."""
    return checks.data_quality_gate(Warehouse.read(spark, source))


def _publish_answer(
    release: Release, warehouse: Warehouse, key: str
) -> tuple[int, Iterator[str]]:
    """Write one query's result table and return its row count and a lazy iterator over its Markdown lines."""
    question = QUESTIONS[key]
    table_name = question.answer.__name__
    result_df = materialize(question.answer(warehouse))
    row_count = release.write_table(table_name, result_df).count()
    heading = f"\n## {key}: {question.text}\n\nOwner: {question.owner}. Table: `{table_name}`.\n\n"
    rows = chain(
        [result_df.columns, ["---"] * len(result_df.columns)],
        result_df.toLocalIterator(),
    )
    return row_count, chain([heading], map(_table_line, rows))


def _table_line(cells: Iterable) -> str:
    escaped_cells = (
        "" if cell is None else " ".join(str(cell).splitlines()).replace("|", "\\|")
        for cell in cells
    )
    return f"| {' | '.join(escaped_cells)} |\n"
