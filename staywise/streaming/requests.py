"""Streaming jobs that score individual requests as they arrive in ``score_requests``.

Requests are deduplicated by ID without a watermark, so each is counted once no matter how late it
arrives. When restarted with the same ``output``, each job resumes from its checkpoint. See ``runner.run`` for
``every``.

A k-NN model (``NeighbourVote``) scores by joining with the labelled customers, which a stream cannot do. It is served
by a feeder query, which scores each micro-batch as a batch job and stages the decisions in ``output/_votes`` for the
main stream. Its neighbour searches write checkpoints; enable ``spark.cleaner.referenceTracking.cleanCheckpoints``
to clean them up while it runs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staywise.models.base import ChurnModel
from staywise.models.knn import NeighbourVote
from staywise.models.store import load_serving_model
from staywise.operators.features import engineer_features
from staywise.operators.requests import complete, validate
from staywise.operators.scoring import DECISION_COLUMNS, risk_band_aggregates, decide
from staywise.schema import PROFILE_TYPES
from staywise.session import get_shuffle_partition_count, with_runtime_defaults
from staywise.sources import files, scratch
from staywise.sources.releases import publish
from staywise.sources.tables import read_or_empty, stream_table
from staywise.sources.upserts import upsert
from staywise.streaming.runner import BYTES_PER_BATCH, run

_REQUEST = ("request_id", "customer_id", "requested_at")


@with_runtime_defaults
def stream_score_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
    every: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Append each request to the ``requests`` table, partitioned by ``outcome``.

    The 'scored' partition holds accepted requests with their decisions. The 'quarantine' partition holds rejected
    requests with their ``errors`` and the original profile in ``as_sent``.
    """
    output = output or scratch.new_scratch_path(spark, "output")
    outcome_expr = "IF(accepted, 'scored', 'quarantine') AS outcome"
    decisions_df, feeder = _build_decision_stream(
        spark, source, output, "requests", model, bytes_per_batch
    )
    decisions_df = decisions_df.selectExpr("*", outcome_expr).drop("accepted")
    # The file sink keeps a commit log, so a batch replayed after a restart is not written twice.
    table_path = files.join(output, "requests.parquet")
    writer = (
        decisions_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", table_path)
    )
    run(output, "requests", writer, every, feeder)
    written_df = spark.read.schema(decisions_df.schema).parquet(table_path)
    return written_df.where("outcome = 'scored'").select(*_REQUEST, *DECISION_COLUMNS)


@with_runtime_defaults
def stream_latest_risk(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
    every: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain ``latest_risk`` with each customer's accepted request count and latest score."""
    output = output or scratch.new_scratch_path(spark, "output")
    predicate = "accepted AND customer_id != ''"
    decisions_df, feeder = _build_decision_stream(
        spark, source, output, "latest_risk", model, bytes_per_batch, predicate
    )
    # Both aggregates are partially computed before the shuffle, so the agents' test account does not cause skew.
    latest_risk_df = (
        decisions_df.groupBy("customer_id")
        .agg(
            F.count("*").alias("requests"),
            F.expr(
                "max(struct(requested_at, request_id, churn_probability, risk_level)) AS latest"
            ),
        )
        .selectExpr("*", "latest.*")
        .select(
            "customer_id",
            "requests",
            "request_id",
            "requested_at",
            "churn_probability",
            "risk_level",
        )
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # A customer's row changes only when their request count grows, so the count serves as the version column.
        # Spark cannot cache a batch that still reports its state's ordering; coalescing clears that property.
        with scratch.cached(
            batch_df.coalesce(get_shuffle_partition_count(spark))
        ) as cached_df:
            upsert(
                cached_df.sparkSession,
                output,
                {"latest_risk": cached_df},
                {"latest_risk": "customer_id"},
                ["requests"],
            )

    run(
        output,
        "latest_risk",
        latest_risk_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        every,
        feeder,
    )
    return read_or_empty(spark, output, "latest_risk", latest_risk_df.schema)


@with_runtime_defaults
def stream_daily_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
    every: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain ``daily_summary`` with request counts by risk band, rejections and revenue at risk per UTC day."""
    output = output or scratch.new_scratch_path(spark, "output")
    utc_day_expr = "date_from_unix_date(CAST(floor(unix_seconds(requested_at) / 86400) AS int)) AS request_day"
    decisions_df, feeder = _build_decision_stream(
        spark, source, output, "daily_summary", model, bytes_per_batch
    )
    summary_df = decisions_df.groupBy(F.expr(utc_day_expr)).agg(
        *risk_band_aggregates("NOT accepted")
    )

    def publish_summary(batch_df: DataFrame, _batch_id: int) -> None:
        with publish(batch_df.sparkSession, output) as release:
            release.write_table("daily_summary", batch_df)

    run(
        output,
        "daily_summary",
        summary_df.writeStream.outputMode("complete").foreachBatch(publish_summary),
        every,
        feeder,
    )
    return read_or_empty(spark, output, "daily_summary", summary_df.schema)


def _build_decision_stream(
    spark: SparkSession,
    source: str,
    output: str,
    name: str,
    model: str | None,
    bytes_per_batch: int,
    wanted: str = "true",
) -> tuple[DataFrame, DataStreamWriter | None]:
    """Return a deduplicated decision stream for requests matching ``wanted``, and its feeder if one is needed.

    The source is scanned once. See ``_with_decisions`` for the output columns.
    """
    serving_model = load_serving_model(spark, source, model, explained=False)
    requests_df = validate(
        stream_table(spark, source, "score_requests", bytes_per_batch)
    ).where(wanted)
    if not isinstance(serving_model.classifier, NeighbourVote):
        return (
            _with_decisions(
                requests_df.dropDuplicates(["request_id"]), serving_model.decide
            ),
            None,
        )

    def add_placeholder_decisions(features_df: DataFrame) -> DataFrame:
        return decide(
            features_df.withColumn("churn_probability", F.lit(0.0)),
            serving_model.name,
            serving_model.threshold_pct,
        )

    reader = spark.readStream.schema(
        _with_decisions(requests_df, add_placeholder_decisions).schema
    )
    # The braces make the path a glob, so the directory does not have to exist yet.
    staged_df = reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(
        files.join(output, "_votes", f"{{{name}}}")
    )
    return staged_df.dropDuplicates(["request_id"]), _feeder(
        requests_df, serving_model, files.join(output, "_votes", name)
    )


def _feeder(
    requests_df: DataFrame, serving_model: ChurnModel, staging_path: str
) -> DataStreamWriter:
    """Build a writer that appends requests and their decisions to ``staging_path``.

    A replayed batch writes duplicates, which the downstream query drops.
    """

    def score_accepted(features_df: DataFrame) -> DataFrame:
        rejected_df = features_df.where("NOT accepted")
        return serving_model.decide(features_df.where("accepted")).unionByName(
            rejected_df, allowMissingColumns=True
        )

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch.cached(batch_df.dropDuplicates(["request_id"])) as deduplicated_df:
            _with_decisions(deduplicated_df, score_accepted).write.mode(
                "append"
            ).parquet(staging_path)

    return requests_df.writeStream.foreachBatch(append_batch)


def _with_decisions(
    requests_df: DataFrame, decision_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return validated requests with a decision if ``accepted``, otherwise with ``errors`` and the ``as_sent`` profile."""
    # Rejected requests go through the model with a null profile, to avoid branching the stream and reading it twice.
    masked_columns = {
        field: F.when(F.col("accepted"), F.col(field)) for field in PROFILE_TYPES
    }
    original_profile = {"as_sent": F.when(~F.col("accepted"), F.struct(*PROFILE_TYPES))}
    passthrough_columns = (*_REQUEST, "accepted", "errors", "as_sent")
    decisions_df = decision_fn(
        engineer_features(
            complete(requests_df.withColumns(original_profile | masked_columns)),
            passthrough_columns,
        )
    )
    return decisions_df.selectExpr(
        *passthrough_columns,
        *(f"IF(accepted, {name}, NULL) AS {name}" for name in DECISION_COLUMNS),
    )
