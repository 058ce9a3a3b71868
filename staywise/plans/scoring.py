"""Churn scoring for subscribers and incoming requests, and outreach lists for the retention team.

``model`` is the output path of a training job; it defaults to the deployed forest in ``source``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.hashing import random_bits
from staywise.functions.measures import is_churner
from staywise.functions.playbook import recommended_action
from staywise.models import deployed
from staywise.models.store import can_explain, load_serving_model
from staywise.operators import payloads, requests, scoring
from staywise.operators.features import engineer_features
from staywise.operators.ordering import top_n_per_key
from staywise.operators.payloads import ENTRY_KEY
from staywise.operators.reasons import FACTOR_COLUMNS, FACTOR_LIST_TYPE
from staywise.operators.scoring import DECISION_COLUMNS
from staywise.operators.warehouse import Warehouse
from staywise.schema import ADDONS, PROFILE_TYPES
from staywise.session import create_local_df, with_runtime_defaults
from staywise.sources.deliveries import read_batches
from staywise.sources.releases import publish
from staywise.sources.scratch import materialize
from staywise.sources.tables import read_table

_PUBLISHED_ONLY = ("advice", "model_name", "decision_threshold")
_BRIEFING = (
    "model_name string, customer_id string, deployed boolean, decision_threshold double, churn_probability double, "
    f"risk_level string, explanations_enabled boolean, risk_factors {FACTOR_LIST_TYPE}, protective_factors {FACTOR_LIST_TYPE}, "
    "recommended_action string, advice string"
)


@with_runtime_defaults
def score_book(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Publish every subscriber's churn probability, risk band, revenue at risk and recommended action."""
    decisions = _score_subscribers(
        spark, source, model, Warehouse.read(spark, source).spread().subscribers()
    )
    with publish(spark, output) as release:
        scored_subscribers = release.write_table(
            "scored_book",
            decisions.select("customer_id", *DECISION_COLUMNS, *_PUBLISHED_ONLY),
        )
    return scored_subscribers.drop(*_PUBLISHED_ONLY)


@with_runtime_defaults
def agent_briefings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish every subscriber's risk, explanations and advice for each stored model (forest and linear).

    Names, thresholds and the intercept come from ``model_metadata``. If the feature dictionary is missing, empty or
    incomplete, scores and advice are still published, with ``explanations_enabled`` false and no factors.
    """
    features = materialize(
        engineer_features(Warehouse.read(spark, source).spread().subscribers())
    )
    briefings = create_local_df(spark, [], _BRIEFING)
    for model, is_deployed in deployed.load_models_with_metadata(
        spark, source, features
    ):
        decisions = model.decide_with_reasons(features).withColumn(
            "deployed", F.lit(is_deployed)
        )
        briefings = briefings.union(decisions.select(*briefings.columns))
    with publish(spark, output) as release:
        return release.write_table("agent_briefings", briefings)


def retention_actions(spark: SparkSession, source: str) -> DataFrame:
    """Return each subscriber's recommended retention action, which depends on the profile, not the score."""
    features = engineer_features(Warehouse.read(spark, source).subscribers())
    return features.select(
        "customer_id", recommended_action().alias("recommended_action")
    )


def playbook_evidence(spark: SparkSession, source: str) -> DataFrame:
    """Return each action's advice text and the observed churn among the labelled customers it applies to."""
    return scoring.summarize_churn_by_action(
        engineer_features(Warehouse.read(spark, source).customer_360(), ["churn_flag"])
    )


@with_runtime_defaults
def call_list(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Publish all flagged subscribers who have not churned, ranked by expected revenue loss."""
    calls = scoring.call_list(_get_flagged_customers(spark, source, model))
    with publish(spark, output) as release:
        return release.write_table("call_list", scoring.with_advice(calls)).drop(
            "advice"
        )


def outreach_value_by_action(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compute the call list's outreach cost and expected return for each recommended action."""
    return scoring.outreach_value_by_action(
        _get_flagged_customers(spark, source, model)
    )


def demo_profiles(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Sample one real profile per risk band, without its customer ID, for training retention agents."""
    decisions = _score_subscribers(
        spark, source, model, Warehouse.read(spark, source).spread().subscribers()
    )
    samples = top_n_per_key(
        decisions, ["risk_level"], [random_bits("customer_id", "demo"), "customer_id"]
    )
    profile_exprs = (
        f"CAST({field} AS {data_type})" for field, data_type in PROFILE_TYPES.items()
    )
    return samples.selectExpr(
        "risk_level", "churn_probability", "recommended_action", *profile_exprs
    )


@with_runtime_defaults
def validate_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate each logged request, list its invalid fields, and write rejected requests to ``quarantine``."""
    validation_results = requests.validate(read_table(spark, source, "score_requests"))
    with publish(spark, output) as release:
        release.write_table(
            "quarantine",
            validation_results.where("NOT accepted").drop("accepted").distinct(),
        )
    return validation_results.select("request_id", "accepted", "errors").distinct()


def complete_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated accepted requests, with defaults applied and missing total charges estimated."""
    accepted, _ = requests.split_accepted(read_table(spark, source, "score_requests"))
    return accepted.drop("requested_at").distinct()


def repair_request_services(spark: SparkSession, source: str) -> DataFrame:
    """Make each logged request's phone lines and add-ons consistent with its phone and internet services."""
    repaired = requests.repair_services(read_table(spark, source, "score_requests"))
    return repaired.selectExpr(
        "request_id", "multiple_lines", *ADDONS, "changed_fields"
    ).distinct()


@with_runtime_defaults
def parse_batch_payloads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse JSON batches into typed, validated entries, and write invalid batches and entries to ``quarantine``."""
    entries = _read_batch_entries(spark, source)
    with publish(spark, output) as release:
        release.write_table("quarantine", payloads.get_quarantined_entries(entries))
    return entries.drop("reasons", "raw")


def batch_summary(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Summarize each batch: counts by risk band, rejected entries, and annual revenue at risk for flagged entries."""
    entries = _read_batch_entries(spark, source)
    decisions = load_serving_model(spark, source, model, explained=False).decide(
        _build_entry_features(entries)
    )
    return scoring.batch_summary(entries, decisions)


@with_runtime_defaults
def nightly_batch_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
    explain: bool = True,
) -> DataFrame:
    """Score and explain every valid entry of the batches in ``source`` (a table or JSON files).

    Publishes ``scored_entries``, ``batch_summary`` and ``quarantine`` together. If ``explain`` is false, or
    the model's feature dictionary is missing, empty or incomplete, scores and actions are published with empty
    factor lists and ``explanations_enabled`` false. The published entries also include ``advice``.
    """
    serving_model = load_serving_model(
        spark, source, model, explained=explain and can_explain(spark, model or source)
    )
    entries = _read_batch_entries(spark, source)
    columns = (
        *ENTRY_KEY,
        "customer_id",
        *DECISION_COLUMNS,
        "decision_threshold",
        *FACTOR_COLUMNS,
    )
    with publish(spark, output) as release:
        decisions = serving_model.decide_with_reasons(_build_entry_features(entries))
        scored_entries = release.write_table(
            "scored_entries",
            decisions.selectExpr(*columns, "advice", "explanations_enabled"),
        )
        release.write_tables(
            {
                "batch_summary": scoring.batch_summary(entries, scored_entries),
                "quarantine": payloads.get_quarantined_entries(entries),
            }
        )
    return scored_entries.selectExpr(*columns)


def _score_subscribers(
    spark: SparkSession, source: str, model: str | None, subscribers: DataFrame
) -> DataFrame:
    return load_serving_model(spark, source, model, explained=False).decide(
        engineer_features(subscribers)
    )


def _get_flagged_customers(
    spark: SparkSession, source: str, model: str | None
) -> DataFrame:
    warehouse = Warehouse.read(spark, source).spread()
    active_subscribers = warehouse.subscribers().join(
        warehouse["churn_status"].where(is_churner()), "customer_id", "left_anti"
    )
    return _score_subscribers(spark, source, model, active_subscribers).where(
        F.col("flagged_for_outreach")
    )


def _read_batch_entries(spark: SparkSession, source: str) -> DataFrame:
    return materialize(payloads.parse_batches(read_batches(spark, source)))


def _build_entry_features(entries: DataFrame) -> DataFrame:
    return engineer_features(
        entries.where("status = 'valid'"), (*ENTRY_KEY, "customer_id")
    )
