"""Exact substring deduplication across documents using a distributed suffix array.

Sorting every suffix would shuffle many times the corpus size, so suffixes that cannot have a match are
pruned first:

1. Hash-partition the documents into blocks and aggregate anchor counts across blocks. A window whose anchor
   occurs in only one document cannot appear in any other document.
2. Shuffle the text around each remaining anchor to that anchor's bucket and sort its suffixes. Equal windows
   become adjacent, and all but those in the earliest document are sent back to their blocks as duplicates.
3. To avoid skew, sort and deduplicate the windows of frequent anchors within each block first. One suffix per
   distinct window is then shuffled to a bucket chosen by hashing the whole window.

Hashes are used only for partitioning. Windows are compared byte for byte.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.anchors import (
    MAX_WINDOW_BYTES,
    MIN_WINDOW_BYTES,
    RUN_DTYPE,
    find_anchor_runs,
    build_run_records,
)
from staywise.llm.arrays import (
    Ragged,
    run_start_mask,
    build_list_array,
    lengths_to_offsets,
    pack_by_group,
    runs,
    slices,
    spread,
    build_struct_array,
)
from staywise.llm.suffix_sort import sort_suffixes
from staywise.llm.words import sliding_uint64, hash_spans
from staywise.session import get_parallelism

SUFFIX_BATCH_SIZE = 1 << 16
ROW_OVERHEAD_BYTES = 32

_CODEC = "zstd"
_KEY_COUNTS_SCHEMA = (
    "bucket long, keys binary, counts binary, shared binary, block long"
)
_REPEATED_KEYS_SCHEMA = "block long, keys binary, frequent binary"
_EXCERPTS_SCHEMA = "bucket long, keys binary, documents binary, runs binary, text binary, held binary, block long"
_MATCHES_SCHEMA = "block long, later binary, held binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 4 << 20,
    frequent_from: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (end exclusive),
    the ``kept`` bytes, and their decoded ``text``, with U+FFFD replacing truncated characters. Matches are found
    in the original input, may overlap and never span documents. ``block_bytes`` (text size per task) and
    ``frequent_from`` (the count at which an anchor is treated as a hot key) affect only partitioning.

    Null text is treated as empty. Duplicates within a document, or between rows that share an id, are kept. Rows
    with a null id are never matched. Other columns are ignored, and empty input produces empty output.
    """
    if not MIN_WINDOW_BYTES <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must be between {MIN_WINDOW_BYTES} and {MAX_WINDOW_BYTES}."
        )
    text_bytes = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), text_bytes.alias("text")
    )
    total_bytes = (
        texts.select(F.sum(F.length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    num_blocks = max(
        get_parallelism(docs.sparkSession), math.ceil(total_bytes / block_bytes)
    )
    tasks = _PassageDedupTasks(min_bytes, num_blocks, frequent_from)

    # All three consumers of blocks reuse the same shuffle.
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(num_blocks))
    ).groupBy("block")
    anchor_counts = blocks.applyInArrow(
        lambda block: tasks.count_anchors(block), _KEY_COUNTS_SCHEMA
    )
    repeated_keys = anchor_counts.groupBy("bucket").applyInArrow(
        lambda bucket: tasks.repeated_anchors(bucket), _REPEATED_KEYS_SCHEMA
    )
    excerpts = blocks.cogroup(repeated_keys.groupBy("block")).applyInArrow(
        lambda left, right: tasks.excerpts(left, right), _EXCERPTS_SCHEMA
    )
    matches = excerpts.groupBy("bucket").applyInArrow(
        lambda bucket: tasks.later_windows(bucket), _MATCHES_SCHEMA
    )
    result = blocks.cogroup(matches.groupBy("block")).applyInArrow(
        lambda left, right: tasks.remove(left, right), _RESULT_SCHEMA
    )
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


@dataclass(frozen=True)
class _Block:
    """A block's concatenated texts, in an order that is deterministic across stages and task retries."""

    number: int
    ids: pa.ChunkedArray
    texts: Ragged

    @classmethod
    def of(cls, table: pa.Table) -> "_Block":
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(table["block"][0].as_py(), table["doc_id"], Ragged.of(table["text"]))

    @property
    def identified(self) -> Ragged:
        """The texts with a non-null id, which sort first."""
        offsets = self.texts.offsets[: len(self.ids) - self.ids.null_count + 1]
        return Ragged(self.texts.values[: offsets[-1]], offsets)

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ids.drop_null().to_numpy()[self.texts.row_at(positions)]

    def signed(self, table: pa.Table) -> pa.Table:
        return table.append_column("block", pa.array(np.full(len(table), self.number)))


@dataclass(frozen=True)
class _PassageDedupTasks:
    """Per-task logic for each stage. A key packs the bucket into its high 32 bits and a hash into its low 32."""

    window: int
    buckets: int
    frequent_from: int

    def count_anchors(self, table: pa.Table) -> pa.Table:
        """Count each anchor in a block and flag those in multiple documents, returning one row per bucket."""
        block = _Block.of(table)
        anchor_runs, hashes = find_anchor_runs(block.identified, self.window)
        keys = self._keys(hashes)
        order = np.argsort(keys)
        group_starts, counts = runs(run_start_mask(keys[order]))
        doc_ids = block.documents_at(anchor_runs["start"])[order]
        is_shared = np.minimum.reduceat(doc_ids, group_starts) != np.maximum.reduceat(
            doc_ids, group_starts
        )
        keys = keys[order[group_starts]]
        columns = {
            "keys": keys.astype(np.uint32),
            "counts": counts.astype(np.int32),
            "shared": is_shared,
        }
        return block.signed(pack_by_group("bucket", keys >> 32, **columns))

    def repeated_anchors(self, anchor_counts: pa.Table) -> pa.Table:
        """Return, per block, this bucket's anchors that occur in multiple documents and their frequent subset."""
        keys = Ragged.of(anchor_counts["keys"], np.uint32)
        _, anchor_indices, block_counts = np.unique(
            keys.values, return_inverse=True, return_counts=True
        )
        is_repeated = (block_counts[anchor_indices] > 1) | Ragged.of(
            anchor_counts["shared"], bool
        ).values
        total_counts = np.bincount(
            anchor_indices, Ragged.of(anchor_counts["counts"], np.int32).values
        )
        full_keys = Ragged(
            keys.values.astype(np.int64) | anchor_counts["bucket"][0].as_py() << 32,
            keys.offsets,
        )
        repeated_keys = full_keys.where(is_repeated)
        frequent_keys = full_keys.where(
            is_repeated & (total_counts[anchor_indices] >= self.frequent_from)
        )
        result = pa.table(
            {
                "block": anchor_counts["block"],
                "keys": repeated_keys.to_binary(),
                "frequent": frequent_keys.to_binary(),
            }
        )
        return result.filter(repeated_keys.lengths > 0)

    def excerpts(self, table: pa.Table, repeated_keys: pa.Table) -> pa.Table:
        """Extract the text of the candidate windows to sort, returning one row per bucket.

        Runs of frequent anchors are deferred to the final stage, passed through in the first row's ``held`` column.
        """
        block = _Block.of(table)
        anchor_runs, hashes = find_anchor_runs(block.identified, self.window)
        keys = self._keys(hashes)
        is_frequent = _is_in_packed_keys(keys, repeated_keys["frequent"])
        deferred_runs = anchor_runs[is_frequent]
        should_shuffle = _is_in_packed_keys(keys, repeated_keys["keys"]) & ~is_frequent
        representatives = [
            positions[positions == earliest]
            for positions, earliest in self._local_copies(block, deferred_runs)
        ]
        representatives = np.concatenate([np.empty(0, np.int64), *representatives])
        anchor_runs = np.concatenate(
            [anchor_runs[should_shuffle], build_run_records(representatives, 1)]
        )
        keys = np.concatenate(
            [
                keys[should_shuffle],
                self._keys(
                    hash_spans(block.texts.values, representatives, self.window)
                ),
            ]
        )

        order = np.argsort(keys >> 32, kind="stable")
        anchor_runs = anchor_runs[order]
        keys = keys[order]
        doc_ids = block.documents_at(anchor_runs["start"])
        rows = pack_by_group(
            "bucket",
            keys >> 32,
            keys=keys.astype(np.uint32),
            documents=doc_ids,
            runs=anchor_runs,
        )
        runs_by_bucket = Ragged.of(rows["runs"], RUN_DTYPE)
        excerpts = (
            block.texts.values[
                spread(bucket_runs["start"], self._bytes_of(bucket_runs))
            ]
            for bucket_runs in runs_by_bucket
        )
        # Excerpts dominate this shuffle and are too dissimilar for Spark's shuffle codec to compress well.
        compressed = [
            pa.compress(excerpt, _CODEC, asbytes=True) for excerpt in excerpts
        ]
        deferred_payloads = [
            b"" if row else deferred_runs.tobytes() for row in range(len(rows))
        ]
        rows = rows.append_column("text", pa.array(compressed, pa.binary()))
        return block.signed(
            rows.append_column("held", pa.array(deferred_payloads, pa.binary()))
        )

    def later_windows(self, excerpts: pa.Table) -> pa.Table:
        """Sort a bucket's suffixes and return, per block, the windows that also occur in an earlier document."""
        runs_by_block = Ragged.of(excerpts["runs"], RUN_DTYPE)
        anchor_runs = runs_by_block.values
        text_offsets = lengths_to_offsets(self._bytes_of(runs_by_block.values))
        compressed = zip(
            excerpts["text"].to_pylist(), np.diff(text_offsets[runs_by_block.offsets])
        )
        text = np.concatenate(
            [
                np.frombuffer(pa.decompress(payload, size, _CODEC), np.uint8)
                for payload, size in compressed
            ]
        )
        keys = Ragged.of(excerpts["keys"], np.uint32).values.astype(np.int64)
        doc_ids = Ragged.of(excerpts["documents"], np.int64).values
        is_duplicate = Ragged(np.zeros(len(text), bool), text_offsets)

        key_order = np.argsort(keys)
        key_bounds = np.append(
            np.flatnonzero(run_start_mask(keys[key_order])), len(keys)
        )
        for anchor_slice in slices(
            lengths_to_offsets(anchor_runs["windows"][key_order])[key_bounds],
            SUFFIX_BATCH_SIZE,
        ):
            batch = key_order[
                key_bounds[anchor_slice.start] : key_bounds[anchor_slice.stop]
            ]
            run_indices = np.repeat(batch, anchor_runs["windows"][batch])
            window_offsets = spread(0, anchor_runs["windows"][batch])
            starts = is_duplicate.offsets[run_indices] + window_offsets
            # Equal windows have the same anchor at the same offset, so use that pair as the initial sort bucket.
            buckets = (
                (keys[run_indices] << 16)
                + anchor_runs["lead"][run_indices]
                - window_offsets
            )
            order, is_run_start = sort_suffixes(text, starts, buckets, self.window)
            window_doc_ids = doc_ids[run_indices[order]]
            is_duplicate.values[starts[order]] = window_doc_ids > _min_per_run(
                window_doc_ids, is_run_start
            )

        starts, ends = _mask_to_ranges(is_duplicate.values)
        run_indices = is_duplicate.row_at(starts)
        duplicate_runs = build_run_records(
            anchor_runs["start"][run_indices]
            + starts
            - is_duplicate.offsets[run_indices],
            ends - starts,
        )
        duplicate_runs = Ragged(
            duplicate_runs, np.searchsorted(run_indices, runs_by_block.offsets)
        )
        return pa.table(
            {
                "block": excerpts["block"],
                "later": duplicate_runs.to_binary(),
                "held": excerpts["held"],
            }
        )

    def remove(self, table: pa.Table, matches: pa.Table) -> pa.Table:
        """Remove the matched windows, and the duplicates among the deferred windows, from a block's texts."""
        block = _Block.of(table)
        texts = block.texts
        duplicate_runs = Ragged.of(matches["later"], RUN_DTYPE).values
        duplicate_runs = duplicate_runs[np.argsort(duplicate_runs["start"])]
        is_duplicate = _ranges_to_mask(
            duplicate_runs["start"],
            duplicate_runs["start"] + duplicate_runs["windows"],
            len(texts.values),
        )
        for positions, earliest in self._local_copies(
            block, Ragged.of(matches["held"], RUN_DTYPE).values
        ):
            is_duplicate[positions] = is_duplicate[earliest] | (
                block.documents_at(positions) > block.documents_at(earliest)
            )

        starts, ends = _mask_to_ranges(is_duplicate)
        ends += self.window - 1
        is_range_start = run_start_mask(texts.row_at(starts))
        is_range_start[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_range_start]
        ends = ends[np.roll(is_range_start, -1)]
        doc_starts = texts.offsets[texts.row_at(starts)]
        range_offsets = np.searchsorted(starts, texts.offsets)
        removed = build_list_array(
            build_struct_array(start=starts - doc_starts, end=ends - doc_starts),
            range_offsets,
        )
        deduplicated = texts.values[~_ranges_to_mask(starts, ends, len(texts.values))]
        deduplicated = Ragged(
            deduplicated,
            texts.offsets - lengths_to_offsets(ends - starts)[range_offsets],
        )
        return pa.table(
            {
                "doc_id": block.ids,
                "n_bytes": texts.lengths,
                "removed": removed,
                "kept": deduplicated.to_binary(),
            }
        )

    def _local_copies(
        self, block: _Block, deferred_runs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of deferred window positions, with each window's first occurrence within its batch."""
        for batch in slices(
            lengths_to_offsets(deferred_runs["windows"]), 8 * SUFFIX_BATCH_SIZE
        ):
            starts = spread(
                deferred_runs["start"][batch], deferred_runs["windows"][batch]
            )
            buckets = sliding_uint64(block.texts.values)[starts]
            order, is_run_start = sort_suffixes(
                block.texts.values, starts, buckets, self.window
            )
            yield starts[order], _min_per_run(starts[order], is_run_start)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def _bytes_of(self, anchor_runs: np.ndarray) -> np.ndarray:
        return anchor_runs["windows"].astype(np.int64) + self.window - 1


def _is_in_packed_keys(keys: np.ndarray, packed_keys: pa.ChunkedArray) -> np.ndarray:
    return pc.is_in(keys, pa.array(Ragged.of(packed_keys, np.int64).values)).to_numpy(
        zero_copy_only=False
    )


def _min_per_run(values: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    run_starts, run_lengths = runs(is_run_start)
    return np.repeat(np.minimum.reduceat(values, run_starts), run_lengths)


def _mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask that is True inside the given ranges, which must be sorted and non-overlapping."""
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=size
    )
    return np.repeat(np.arange(len(segment_lengths)) % 2 == 1, segment_lengths)
