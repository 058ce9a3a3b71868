"""Report queries that run each corpus operator on a full source table with production settings."""

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm import bpe
from staywise.llm.arrays import Ragged, pieces, apply_in_chunks
from staywise.llm.chat import ChatTemplate, format_conversations, decode_conversations
from staywise.llm.mixing import Source, mix_sources
from staywise.llm.near_duplicates import near_duplicates
from staywise.llm.passages import remove_repeated_passages
from staywise.llm.quality import resample_by_importance
from staywise.llm.search import top_inner_products
from staywise.llm.secret_scan import ACCESS, ASSIGN, HEX, find_secrets
from staywise.llm.similar_vectors import near_duplicate_vectors
from staywise.llm.toxicity import fit_toxicity
from staywise.llm.vectors import is_finite
from staywise.session import repartition_for_parallelism
from staywise.sources.tables import read_table

QUANTISATION_STEPS = 1024
QUERY_SAMPLE_INTERVAL = 100
TOXICITY_THRESHOLD = 0.3
DIGESTS_PER_BATCH = 4096

_CHAT_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Quantise the embeddings and return the top 10 neighbours of every 100th one by integer inner product."""
    quantised = F.transform(
        "embedding",
        lambda component: F.floor(QUANTISATION_STEPS * component.cast("double")),
    )
    vectors = read_table(spark, source, "embeddings").where(
        is_finite(F.col("embedding"))
    )
    vectors = vectors.select("vec_id", quantised.alias("embedding"))
    return top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document statistics from removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_passages(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_selection(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's importance weight, targeting the positive examples, and whether it was sampled."""
    return resample_by_importance(
        _read_documents(spark, source), read_table(spark, source, "labels")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words taken from each document in a corpus-sized mix weighted by ``cycling_weights``."""
    usage = mix_sources(_read_documents(spark, source), cycling_weights).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def cycling_weights(sources: list[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [1 + index % 3 for index in range(len(sources))]


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.75."""
    return near_duplicates(_read_documents(spark, source))


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    encoded = _read_documents(spark, source).select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        apply_in_chunks(_hash_token_ids, "string", "ids").alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, decode them from their token ids and masks, and hash the decoded output.

    One digest covers every turn's role and text, each followed by a newline; the other, all text under the loss mask.
    """
    template = ChatTemplate(bpe.Vocabulary.load())
    sequences = format_conversations(turns, template)
    single_part_digests = _decode_chat_texts(
        sequences.where("NOT in_parts"), template
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    parts = _decode_chat_texts(sequences.where("in_parts"), template).repartition(
        "conv_id"
    )
    return single_part_digests.union(
        parts.sortWithinPartitions("conv_id", "part").mapInArrow(
            _digest_parts, _CHAT_DIGESTS_SCHEMA
        )
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding 25% of the labels out of training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = _read_documents(spark, source)
    model = fit_toxicity(
        documents, read_table(spark, source, "labels").where(~is_held_out)
    )
    return documents.select(
        "doc_id", model.score("text", TOXICITY_THRESHOLD).alias("toxicity")
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.to_json("toxicity.offending").alias("offending_sentences"),
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus the spans of plaintext and encoded ones."""
    findings = _read_documents(spark, source).select(
        "doc_id", find_secrets("text").alias("all")
    )
    findings = findings.withColumn(
        "plain", F.filter("all", lambda finding: F.size(finding.encodings) == 0)
    )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column,
                lambda finding: F.concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    digest = F.sha2(format_spans("plain"), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_findings, (ASSIGN, ACCESS, HEX)),
        digest,
        format_spans("all").alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.95 and its connected component."""
    return near_duplicate_vectors(read_table(spark, source, "embeddings"))


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, source, "documents"))


def _hash_token_ids(ids: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(row.astype("<u4")).hexdigest() for row in Ragged.of(ids)],
        pa.string(),
    )


def _decode_chat_texts(sequences: DataFrame, template: ChatTemplate) -> DataFrame:
    lines = F.transform(
        "turns",
        lambda turn: F.concat_ws(
            "\n", F.coalesce(turn.role, F.lit("")), turn.text, F.lit("")
        ),
    )
    return decode_conversations(sequences, template).select(
        F.col("conv_id").cast("long"),
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        "loss_text",
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation incrementally, one part at a time. Input must be sorted by conversation and part."""
    parts = (part for chunk in pieces(batches, "lines") for part in chunk.to_pylist())
    digests = itertools.starmap(
        _digest_conversation, itertools.groupby(parts, lambda part: part["conv_id"])
    )
    for rows in itertools.batched(digests, DIGESTS_PER_BATCH):
        batch = pa.RecordBatch.from_pylist(list(rows))
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hasher.update(part["lines"].encode())
        loss_hasher.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hasher.hexdigest(),
        "formatted_chars": formatted_chars,
    }
