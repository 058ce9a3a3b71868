"""Detect near-duplicate documents with a multi-index Hamming join on MinHash signatures.

Documents with identical shingle sets are deduplicated to one representative. Representatives that share an index key
form a bucket, and every pair within the signature radius shares at least one bucket. Each bucket is processed in two
passes, so that the cost of a large cluster of near-duplicates is linear in its size:

1. Compare every member with the bucket's hub (its smallest id). This connects most of a cluster.
2. Compare the remaining cross-component pairs in tiles of bounded size. No other pair can change the result.

A candidate pair within the radius becomes an edge only if its full shingle sets meet the similarity threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.hashing import mix, random_bits
from staywise.llm.arrays import (
    Ragged,
    run_start_mask,
    distinct,
    lengths_to_offsets,
    pack_by_group,
    apply_in_chunks,
    runs,
    slices,
    spread,
)
from staywise.llm.components import connected_components
from staywise.llm.signatures import (
    KEY_CHUNK_MASK,
    SKETCH_SCHEMA,
    SignatureScheme,
    shingle_sets,
    sketch,
)
from staywise.llm.staging import (
    broadcast_if_small,
    replicate_to_tiles,
    checkpoint_and_free_shuffles,
)
from staywise.session import get_parallelism

KEYS_PER_SHARD = 1_000_000
SIGNATURE_BATCH_SIZE = 4096
PAIR_BATCH_SIZE = 1 << 15


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    min_percent: int = 75,
    scheme: SignatureScheme = SignatureScheme(),
    tile_rows: int = 256,
) -> DataFrame:
    """Transitively cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component)
    and ``kept`` (whether the two ids are equal). There are no false positives. With the default scheme, the false
    negative rate is about two per million at exactly 75% similarity and negligible at 80%. For a lower threshold,
    choose a scheme based on its ``miss_probability``.

    Rows with no words, null text or a null id are never matched and are kept. Rows with the same id share their
    edges, and each appears in the output. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    sketch_column = apply_in_chunks(
        lambda column: sketch(shingle_sets(column, shingle_words), scheme),
        SKETCH_SCHEMA,
        "text",
    )
    sketches = checkpoint_and_free_shuffles(
        texts.select("doc_id", sketch_column.alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    valid_sketches = sketches.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    nodes = checkpoint_and_free_shuffles(
        valid_sketches.groupBy("digest", "n_shingles", "signature", "parity").agg(
            F.min("doc_id").alias("node")
        )
    )

    join = _HammingJoin(scheme, shingle_words, min_percent)
    hub_edges = _assign_bucket_hubs(_find_bucket_members(join, nodes))
    components = connected_components(
        _find_similar_pairs(join, _build_hub_tiles(hub_edges, nodes), texts)
    )
    cross_edges = _find_similar_pairs(
        join,
        _build_cross_component_tiles(hub_edges, components, nodes, tile_rows),
        texts,
    )
    if not cross_edges.isEmpty():
        components = connected_components(components.union(cross_edges))

    labelled = sketches.join(
        nodes.select("digest", "node").join(components, "node", "left"),
        "digest",
        "left",
    )
    component = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")
    )
    is_canonical = component.eqNullSafe(F.col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def _find_bucket_members(join: "_HammingJoin", nodes: DataFrame) -> DataFrame:
    """Return ``key`` and ``node`` for the index keys shared by multiple nodes."""
    num_keys = nodes.count() * join.scheme.keys_per_signature
    num_shards = max(
        get_parallelism(nodes.sparkSession), math.ceil(num_keys / KEYS_PER_SHARD)
    )
    schema = "shard long, keys binary, nodes binary, shared binary"
    postings = nodes.select("node", "signature").mapInArrow(
        lambda batches: join.post(batches, num_shards), schema
    )
    return checkpoint_and_free_shuffles(
        postings.groupBy("shard").applyInArrow(_find_shared_keys, "key long, node long")
    )


def _find_similar_pairs(
    join: "_HammingJoin", tiles: DataFrame, texts: DataFrame
) -> DataFrame:
    """Find the tiles' candidate pairs within the Hamming radius and verify them against their full shingle sets."""
    candidates = checkpoint_and_free_shuffles(
        tiles.mapInArrow(join.close_pairs, "one long, other long").distinct()
    )
    if candidates.isEmpty():
        return candidates
    candidate_ids = broadcast_if_small(
        candidates.select(F.explode(F.array("one", "other")).alias("doc_id")).distinct()
    )
    shingles = checkpoint_and_free_shuffles(
        texts.join(candidate_ids, "doc_id", "semi").withColumn(
            "text", apply_in_chunks(join.sets, "binary", "text")
        )
    )
    shingle_pairs = candidates.join(shingles.toDF("other", "those"), "other").join(
        shingles.toDF("one", "these"), "one"
    )
    compared = shingle_pairs.withColumn(
        "similar", apply_in_chunks(join.similar, "boolean", F.struct("these", "those"))
    )
    return checkpoint_and_free_shuffles(
        compared.where("similar").select("one", "other")
    )


def _assign_bucket_hubs(members: DataFrame) -> DataFrame:
    """Return ``key``, ``node`` and ``hub`` for every bucket member except the hub itself."""
    hubs = members.groupBy("key").agg(F.min("node").alias("hub"))
    return checkpoint_and_free_shuffles(
        members.join(hubs, "key").where(F.col("node") != F.col("hub"))
    )


def _member_struct(component_column: str) -> Column:
    return F.struct(
        "node",
        F.col(component_column).alias("component"),
        "n_shingles",
        "signature",
        "parity",
    )


def _build_hub_tiles(hub_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build one tile for each distinct (member, hub) pair."""
    singletons = nodes.select("node", F.array(_member_struct("node")))
    pairs = hub_edges.select("node", "hub").distinct()
    enriched = pairs.join(singletons.toDF("node", "these"), "node").join(
        singletons.toDF("hub", "those"), "hub"
    )
    return enriched.select(F.lit(0).cast("long").alias("chunk"), "these", "those")


def _build_cross_component_tiles(
    hub_edges: DataFrame, components: DataFrame, nodes: DataFrame, tile_rows: int
) -> DataFrame:
    """Build tiles covering each bucket's cross-component pairs, skipping pairs within its largest component."""
    members = hub_edges.join(components, "node", "left")
    members = members.select(
        "key", "node", F.coalesce("component", "node").alias("component")
    )
    sizes = members.groupBy("key", "component").count()
    largest = F.max(F.struct("count", "component"))
    buckets = sizes.groupBy("key").agg(
        largest["component"].alias("major"),
        F.ceil(largest["count"] / tile_rows).alias("major_slices"),
        F.ceil((F.sum("count") - largest["count"]) / tile_rows).alias("minor_slices"),
    )
    candidates = members.join(
        checkpoint_and_free_shuffles(buckets.where("minor_slices > 0")), "key"
    ).join(nodes, "node")

    is_major = F.col("component") == F.col("major")
    minor_slices = F.col("minor_slices")
    major_slices = F.col("major_slices")
    salt = random_bits("node", "tile")
    slice_id = F.when(is_major, minor_slices + F.pmod(salt, major_slices)).otherwise(
        F.pmod(salt, minor_slices)
    )
    replicated = replicate_to_tiles(
        candidates,
        slice_id,
        F.when(is_major, minor_slices).otherwise(minor_slices + major_slices),
    )
    member = _member_struct("component")
    left, right = (
        F.collect_list(F.when(F.col("slice") == F.col(side), member))
        for side in ("low", "high")
    )
    tiles = replicated.groupBy("key", "low", "high").agg(
        left.alias("these"), right.alias("those")
    )
    return tiles.select(
        F.col("key").bitwiseAND(KEY_CHUNK_MASK).alias("chunk"), "these", "those"
    )


@dataclass(frozen=True)
class _Side:
    """One join side of a batch of tiles, with the members of all tiles flattened into arrays."""

    offsets: np.ndarray
    nodes: np.ndarray
    components: np.ndarray
    sizes: np.ndarray
    signatures: np.ndarray
    parities: np.ndarray

    @classmethod
    def of(cls, tiles: pa.ListArray) -> "_Side":
        *numeric_fields, signatures, parities = tiles.flatten().flatten()
        bitmaps = (Ragged.of(field, np.uint64) for field in (signatures, parities))
        matrices = (
            rows.values.reshape(len(rows), rows.lengths.max(initial=0))
            for rows in bitmaps
        )
        return cls(
            lengths_to_offsets(tiles.value_lengths().to_numpy()),
            *(field.to_numpy() for field in numeric_fields),
            *matrices,
        )


@dataclass(frozen=True)
class _HammingJoin:
    """Executor-side steps of the Hamming join."""

    scheme: SignatureScheme
    shingle_words: int
    min_percent: int

    def post(
        self, batches: Iterator[pa.RecordBatch], num_shards: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack index postings by shard. Keys repeated within a batch are known to be shared and can go to any shard."""
        for batch in batches:
            for start in range(0, len(batch), SIGNATURE_BATCH_SIZE):
                sub_batch = batch.slice(start, SIGNATURE_BATCH_SIZE)
                signatures = Ragged.of(
                    sub_batch["signature"], np.uint64
                ).values.reshape(len(sub_batch), -1)
                keys = self.scheme.index_keys(signatures).ravel()
                order = np.argsort(keys)
                keys = keys[order]
                nodes = sub_batch["node"].to_numpy()[
                    order // self.scheme.keys_per_signature
                ]
                is_first = run_start_mask(keys)
                is_shared = ~(is_first & np.roll(is_first, -1))
                shard_ids = (
                    np.where(is_first, keys, mix(keys + nodes.astype(np.uint64))) >> 32
                ) * num_shards >> 32
                order = np.argsort(shard_ids, kind="stable")
                columns = {
                    "keys": keys[order],
                    "nodes": nodes[order],
                    "shared": is_shared[order],
                }
                yield from pack_by_group(
                    "shard", shard_ids[order], **columns
                ).to_batches()

    def close_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each tile's cross-component pairs whose signatures are within the Hamming radius."""
        for batch in batches:
            left = _Side.of(batch["these"])
            right = _Side.of(batch["those"])
            tile_idx = np.repeat(np.arange(len(batch)), np.diff(left.offsets))
            pair_counts = np.diff(right.offsets)[tile_idx]
            chunks = batch["chunk"].to_numpy()[tile_idx]
            for row_slice in (
                slices(lengths_to_offsets(pair_counts), PAIR_BATCH_SIZE)
                if pair_counts.any()
                else ()
            ):
                left_idx = np.repeat(
                    np.arange(row_slice.start, row_slice.stop), pair_counts[row_slice]
                )
                right_idx = spread(
                    right.offsets[tile_idx[row_slice]], pair_counts[row_slice]
                )
                left_idx, right_idx = self._possible(left, right, left_idx, right_idx)
                errors = self.scheme.errors_by_chunk(
                    left.signatures[left_idx], right.signatures[right_idx]
                )
                # A pair that also collides in an earlier chunk is emitted from that chunk's bucket instead.
                first_collision = (errors <= self.scheme.chunk_errors).argmax(axis=1)
                is_candidate = (errors.sum(axis=1) <= self.scheme.radius) & (
                    first_collision >= chunks[left_idx]
                )
                endpoints = (
                    left.nodes[left_idx[is_candidate]],
                    right.nodes[right_idx[is_candidate]],
                )
                yield pa.record_batch(
                    {"one": np.minimum(*endpoints), "other": np.maximum(*endpoints)}
                )

    def sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's full shingle set, serialized as binary."""
        return pa.array(
            (row.tobytes() for row in shingle_sets(texts, self.shingle_words)),
            pa.binary(),
        )

    def similar(self, pairs: pa.StructArray) -> pa.Array:
        """Return whether each pair of serialized shingle sets meets the Jaccard similarity threshold."""
        left, right = (Ragged.of(side, np.uint64) for side in pairs.flatten())
        union_sizes = np.array(
            [len(distinct(np.concatenate(pair))) for pair in zip(left, right)]
        )
        return pa.array(
            100 * (left.lengths + right.lengths - union_sizes)
            >= self.min_percent * union_sizes
        )

    def _possible(
        self, left: _Side, right: _Side, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prune pairs that are already connected, or whose sizes or parities rule out meeting the threshold."""
        total_sizes = left.sizes[left_idx] + right.sizes[right_idx]
        max_diff = total_sizes * (100 - self.min_percent) // (100 + self.min_percent)
        is_cross_component = left.components[left_idx] != right.components[right_idx]
        size_matches = np.flatnonzero(
            is_cross_component
            & (np.abs(left.sizes[left_idx] - right.sizes[right_idx]) <= max_diff)
        )
        parity_diff = np.bitwise_count(
            left.parities[left_idx[size_matches]]
            ^ right.parities[right_idx[size_matches]]
        ).sum(axis=1)
        candidates = size_matches[parity_diff <= max_diff[size_matches]]
        return left_idx[candidates], right_idx[candidates]


def _find_shared_keys(shard: pa.Table) -> pa.Table:
    keys = Ragged.of(shard["keys"], np.int64).values
    order = np.argsort(keys)
    key_counts = runs(run_start_mask(keys[order]))[1]
    shared_idx = order[
        np.repeat(key_counts > 1, key_counts)
        | Ragged.of(shard["shared"], bool).values[order]
    ]
    return pa.table(
        {
            "key": keys[shared_idx],
            "node": Ragged.of(shard["nodes"], np.int64).values[shared_idx],
        }
    )
