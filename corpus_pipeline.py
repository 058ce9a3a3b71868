"""Corpus pipeline from raw documents to token ids: quality filter, near-deduplication, redaction, mixing and BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables, and
processes the full output of the previous stage. All stages but the last preserve their input columns, regardless of
name. Empty input produces empty output. Ids are expected to be unique; each stage documents how it handles null or
duplicate ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm import bpe
from staywise.llm.mixing import mix_sources
from staywise.llm.near_duplicates import near_duplicates
from staywise.llm.quality import resample_by_importance
from staywise.llm.queries import cycling_weights
from staywise.llm.secret_scan import redact_secrets
from staywise.llm.staging import (
    broadcast_if_small,
    checkpoint_and_free_shuffles,
    use_small_batches,
)
from staywise.operators.ordering import top_n_per_key
from staywise.session import repartition_for_parallelism
from staywise.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by importance resampling based on the ``labels`` table.

    Rows with the same id (including null) are kept or dropped together. Null or empty text has neutral quality.
    """
    use_small_batches(spark)
    decisions = resample_by_importance(docs, read_table(spark, sf_dir, "labels"))
    return _join_by_id(
        docs, decisions.where(~F.col("kept")).select("doc_id"), "anti"
    ).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents with no words or a null id are not clustered and are always kept. Rows with the same id and text are
    deduplicated.
    """
    use_small_batches(spark)
    id_stats = (
        near_duplicates(docs)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    )
    flagged_ids = checkpoint_and_free_shuffles(
        id_stats.where(~F.col("kept") | (F.col("rows") > 1))
    )
    deduped = _join_by_id(docs, flagged_ids.select("doc_id"), "anti")
    duplicate_ids = flagged_ids.where("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicates = _join_by_id(docs, duplicate_ids, "semi")
        deduped = deduped.union(
            top_n_per_key(
                duplicates,
                ["document.doc_id", "document.text"],
                [F.to_json("document")],
            )
        )
    return deduped.select("document.*")


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext and encoded secrets with a placeholder and recompute ``n_chars``. No rows are dropped."""
    use_small_batches(spark)
    return docs.withColumn("text", redact_secrets("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit zero to three copies of each document according to the source mix. Documents with no words are dropped.

    Text is never truncated: the document that crosses a source's quota is included if at least half of it fits.
    Rows with the same id (including null) get the same number of copies.
    """
    use_small_batches(spark)
    usage = mix_sources(docs, cycling_weights).usage().where("taken > 0")
    copy_counts = usage.select(
        "doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")
    )
    return _join_by_id(docs, copy_counts, "inner").select(
        F.inline(F.array_repeat("document", F.col("copies")))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``. Null text has no tokens."""
    use_small_batches(spark)
    encoded = docs.select(
        "doc_id", "source", bpe.encode("text", bpe.Vocabulary.load()).alias("token_ids")
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_documents),
    ("mix", mix_documents),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_free_shuffles(
            stage(spark, repartition_for_parallelism(docs), sf_dir)
        )
    return docs


def _join_by_id(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Null-safe join on ``doc_id``. Documents are wrapped in a ``document`` struct to avoid column name collisions."""
    join_condition = F.col("document.doc_id").eqNullSafe(F.col("doc_id"))
    return docs.select(F.struct("*").alias("document")).join(
        broadcast_if_small(lookup), join_condition, how
    )
