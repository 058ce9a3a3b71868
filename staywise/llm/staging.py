"""Checkpointing, sampling and tiling helpers for corpus jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.hashing import random_fraction
from staywise.sources.scratch import stage

MAX_BROADCAST_KEYS = 1_000_000

# Spark's default batch sizes assume small rows. Thousands of documents per batch would use hundreds of megabytes per
# task, much of it off-heap, and neither the JVM nor a Python worker releases that memory.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_small_batches(spark: SparkSession) -> None:
    """Apply the ``SMALL_BATCH_CONF`` settings that are not already set on the session."""
    for key, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory and immediately clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return stage(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``MAX_BROADCAST_KEYS`` rows."""
    keys = checkpoint_and_free_shuffles(keys)
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def sample_labels(
    labels: DataFrame, id_column: str, label_column: str, sample_size: int
) -> DataFrame:
    """Return ``doc_id`` and boolean ``label`` for a deterministic sample of at most ``sample_size`` documents.

    Rows with a null id or label are dropped. A document with conflicting labels counts as positive.
    """
    valid_labels = (
        labels.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.col(label_column).cast("boolean").alias("label"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample_key = random_fraction("doc_id", "labelled sample")
    # Prefilter to keep the final merge of each partition's top rows small, regardless of the partition count.
    prefiltered = valid_labels.where(
        sample_key * valid_labels.count() < 2 * sample_size + 100
    )
    return checkpoint_and_free_shuffles(
        prefiltered.orderBy(sample_key, "doc_id").limit(sample_size)
    )


def replicate_to_tiles(
    rows: DataFrame, slice_id: Column, num_partner_slices: Column
) -> DataFrame:
    """Replicate each row to the tiles that pair its ``slice`` with each of the first ``num_partner_slices`` slices.

    A tile is keyed by its two slices, ``low`` and ``high``. It stays small regardless of the size of the sliced group.
    """
    sliced = rows.withColumn("slice", slice_id)
    paired = sliced.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partner_slices - 1))
    )
    return paired.withColumns(
        {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
    ).drop("partner")
