"""Mix sources according to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into blocks
with a fixed word count. Slots are assigned to sources by mapping the van der Corput sequence through the sources'
cumulative shares, so any contiguous range of slots closely matches the overall proportions. A source's n-th slot
is filled with its n-th block.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.hashing import random_bits
from staywise.llm.arrays import lengths_to_offsets
from staywise.llm.staging import checkpoint_and_free_shuffles
from staywise.llm.words import WORD_PATTERN
from staywise.operators.ordering import add_running_totals
from staywise.session import create_local_df, get_shuffle_partition_count
from staywise.settings import SEED
from staywise.sources.scratch import collect_bounded

MAX_SOURCES = 1_000_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """The read plan for a data mix.

    ``documents`` has one row per document: ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
    ``pieces`` lists the word ranges to read, in ``slot`` and ``offset`` order. Each row covers the words from
    ``start`` to ``end`` (exclusive) of ``doc_id`` and records its ``source`` and ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the documents with ``taken``, the number of words each contributes to the mix, including repeats."""
        word_counts = self.pieces.groupBy(F.col("doc_id").alias("taken_id")).agg(
            F.sum(F.expr("end - start")).alias("taken")
        )
        joined = self.documents.join(
            word_counts, F.col("doc_id").eqNullSafe(F.col("taken_id")), "left"
        )
        return joined.drop("taken_id").fillna({"taken": 0})


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = SEED,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated to the sources by weight.

    ``weights`` is either a mapping from source to weight (0 if absent), or a function that takes the list of sources,
    sorted by code point with null last, and returns their weights. Each source is read at most ``max_epochs`` times,
    and any shortfall is redistributed to the others. Every source meets its target to the nearest word, so only its
    last block may be partial. The plan is deterministic given the ids, sizes and seed. Raises an error if there are
    more than ``MAX_SOURCES`` sources.

    Null or empty text has size 0 and is never sampled. Null is a valid source and a valid id. Rows are deduplicated
    by id, keeping the largest. Other columns are ignored, and empty input produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = F.coalesce(
        F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    row = F.struct(
        word_count.alias("size"), F.col(source_column).cast("string").alias("source")
    )
    doc_sizes = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), row.alias("row")
    )
    doc_sizes = checkpoint_and_free_shuffles(
        doc_sizes.groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.*")
    )

    totals = dict(
        collect_bounded(doc_sizes.groupBy("source").sum("size"), MAX_SOURCES, "sources")
    )
    names = sorted(totals, key=lambda name: (name is None, name))
    sizes = [totals[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_targets(
        budget * Fraction(sum(sizes)),
        source_weights,
        [max_epochs * size for size in sizes],
    )
    quotas = [round(target) for target in targets]
    rows = zip(names, range(len(names)), sizes, map(float, targets), quotas)
    sources = create_local_df(
        spark,
        rows,
        "name string, source_no long, source_size long, target double, quota long",
    )
    documents = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )

    slots = interleave_blocks(spark, [-(-quota // block_words) for quota in quotas])
    pieces = _split_into_blocks(documents, block_words, seed).join(
        slots, ["source_no", "block"]
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        pieces.select("slot", "offset", "source", "epoch", "doc_id", "start", "end"),
    )


def allocate_capped_targets(
    total: Fraction | float, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each allocation and redistributing the excess until none exceeds its cap."""
    if len(weights) != len(caps) or not all(
        0 <= weight < math.inf for weight in weights
    ):
        raise ValueError("Every source needs a finite weight of at least 0.")
    nonzero_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(caps)
    remaining = Fraction(total)
    remaining_weight = sum(nonzero_weights.values())
    for source in sorted(
        nonzero_weights, key=lambda source: caps[source] / nonzero_weights[source]
    ):
        targets[source] = min(
            Fraction(caps[source]),
            remaining * nonzero_weights[source] / remaining_weight,
        )
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - nonzero_weights[source]
    return targets


def interleave_blocks(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Interleave ``block_counts[s]`` blocks per source ``s``. Returns zero-based ``slot``, ``source_no`` and ``block``.

    Scaled by a power of two, the van der Corput points are a permutation of the integers below it. Each source is
    assigned one of those integers per block, and unassigned points are skipped. A slot's rank within its source has
    a closed form, so ranking needs no shuffle regardless of source size.
    """
    bounds = lengths_to_offsets(np.array(block_counts, np.int64))
    num_bits = max(0, int(bounds[-1]) - 1).bit_length()

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = batch["id"].to_numpy()
            points = sum(
                (
                    ((indices >> bit) & 1) << (num_bits - 1 - bit)
                    for bit in range(num_bits)
                ),
                np.zeros_like(indices),
            )
            indices, points = indices[points < bounds[-1]], points[points < bounds[-1]]
            source = np.searchsorted(bounds, points, "right") - 1
            limits = bounds[-1], bounds[source + 1], bounds[source]
            slot, upper_count, lower_count = (
                _count_earlier_points_below(indices, points, limit, num_bits)
                for limit in limits
            )
            yield pa.record_batch(
                {"slot": slot, "source_no": source, "block": upper_count - lower_count}
            )

    index_df = spark.range(
        0, 1 << num_bits, numPartitions=get_shuffle_partition_count(spark)
    )
    return index_df.mapInArrow(assign_slots, "slot long, source_no long, block long")


def _count_earlier_points_below(
    indices: np.ndarray, points: np.ndarray, limit: np.ndarray, num_bits: int
) -> np.ndarray:
    """For each sequence index, count the earlier indices whose point is below ``limit``.

    The earlier indices that first differ from it at a given bit have evenly spaced points.
    """
    count = np.zeros_like(indices)
    for bit in range(num_bits):
        spacing = 1 << (num_bits - bit)
        count += ((indices >> bit) & 1) * (
            (limit - points % (spacing // 2) + spacing - 1) // spacing
        )
    return count


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents into the word ranges that make up each ``block`` of each source's stream."""
    eligible_docs = documents.where("size > 0 AND quota > 0")
    epochs = _explode_range(F.lit(0), F.expr("(quota - 1) div source_size")).alias(
        "epoch"
    )
    doc_epochs = eligible_docs.select(
        "source_no", "source", "quota", "doc_id", "size", epochs
    )
    sort_keys = [
        "epoch",
        random_bits(F.struct("doc_id", "epoch"), "mix", seed),
        "doc_id",
    ]
    with_totals = add_running_totals(doc_epochs, ["source_no"], sort_keys, ["size"])
    doc_ranges = with_totals.withColumns(
        {
            "first": F.expr("running_size - size"),
            "last": F.least("running_size", "quota"),
        }
    )
    blocks = _explode_range(
        F.expr(f"first div {block_words}"), F.expr(f"(last - 1) div {block_words}")
    )
    block_start = F.col("block") * block_words
    start = F.greatest("first", block_start)
    end = F.least("last", block_start + block_words)
    bounds = {
        "offset": start - block_start,
        "start": start - F.col("first"),
        "end": end - F.col("first"),
    }
    return (
        doc_ranges.where("first < last").withColumn("block", blocks).withColumns(bounds)
    )


def _explode_range(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first.cast("long"), last))
