"""Find near-duplicate embeddings by counting collisions in one-dimensional projections (Huang et al., 2015).

Similar vectors have similar random projections. In each of many sorted projections, a vector collides with all
vectors inside a window centred on its own value. Only pairs with enough collisions are verified.

Counting requires both vectors to be in the same task, so vectors are partitioned into cells (LSH buckets) of bounded
size by the signs of additional projections. This is repeated for several hashing rounds (``dealings``), and a pair is
processed in the first round where it shares a cell. The target recall sets the round count and collision threshold.

Only sketches with one byte per projection are partitioned, and identical vectors are deduplicated by digest. A full
vector is re-read and shuffled only if its sketch is part of a candidate pair, so the shuffle size for all other
vectors is independent of their dimension.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from staywise.functions.hashing import random_int_below
from staywise.functions.matrices import to_list_array
from staywise.llm.arrays import Ragged, apply_in_chunks, build_struct_array
from staywise.llm.collisions import Block, Windows, trim_block
from staywise.llm.components import connected_components, merge_labels
from staywise.llm.staging import (
    broadcast_if_small,
    replicate_to_tiles,
    checkpoint_and_free_shuffles,
)
from staywise.llm.vectors import directions, is_finite, to_padded_matrix, max_dimension
from staywise.session import get_shuffle_partition_count
from staywise.settings import SEED

# Window half-width, in standard deviations of the projected distance of a pair exactly at the threshold.
WINDOW_DEVIATIONS = 2.0
QUERY_BATCH_SIZE = 256

# Projections are quantized to one byte. This scale covers four standard deviations on either side of zero.
STEPS_PER_UNIT = 32

# A cell with many more candidates than this is verified by several tasks even if it fits into one. Each slice adds
# another copy of the cell's vectors, so beyond a few slices it is only split further based on row count.
CANDIDATES_PER_TILE = 1 << 15
MAX_SLICES_FOR_WORK = 8

_SCREENED_SCHEMA = "node long, dealing int, candidates long"


@dataclass(frozen=True)
class CollisionPlan:
    """LSH parameters for partitioning vectors into cells and counting their collisions."""

    min_cosine: float
    projections: int
    min_collisions: int
    cell_bits: int
    dealings: int

    @classmethod
    def calibrated(
        cls, min_cosine: float, recall: float, projections: int, num_cells: float
    ) -> "CollisionPlan":
        """Return the cheapest plan that finds a pair exactly at ``min_cosine`` with probability ``recall``."""
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("The cosine and the recall must lie between 0 and 1.")
        stage_recall = math.sqrt(recall)
        p_hit = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        pmf = [
            math.comb(projections, n) * p_hit**n * (1 - p_hit) ** (projections - n)
            for n in range(projections + 1)
        ]
        min_collisions = max(
            n for n in range(projections + 1) if n == 0 or sum(pmf[n:]) >= stage_recall
        )
        bits = math.ceil(math.log2(max(num_cells, 1)))
        p_same_cell = (1 - math.acos(min_cosine) / math.pi) ** bits
        num_rounds = (
            math.ceil(math.log1p(-stage_recall) / math.log1p(-p_same_cell))
            if bits
            else 1
        )
        return cls(min_cosine, projections, min_collisions, bits, num_rounds)

    def sketch(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's ``cells`` (one per hashing round) and ``places`` (quantized projections)."""
        unit_vectors = directions(to_padded_matrix(vectors, max_dimension(vectors)))
        signs = _project(unit_vectors, self.dealings * self.cell_bits, SEED + 1) > 0
        cells = signs.reshape(len(unit_vectors), self.dealings, self.cell_bits) @ (
            1 << np.arange(self.cell_bits)
        )
        quantized = Ragged(
            self.places_of(unit_vectors).ravel(),
            np.arange(len(unit_vectors) + 1) * self.projections,
        )
        return build_struct_array(
            cells=to_list_array(cells), places=quantized.to_binary()
        )

    def places_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project and quantize to int8. No collision is lost: windows round up and clipping only reduces distances."""
        return (
            np.floor(_project(unit_vectors, self.projections, SEED) * STEPS_PER_UNIT)
            .clip(-128, 127)
            .astype(np.int8)
        )

    def screen_tile(self, tile: pa.Table) -> pa.Table:
        """Return ``node``, ``dealing`` and the ``candidates`` count for rows with candidates, using only sketches."""
        counts = np.zeros(len(tile), np.int64)
        for rows, columns, mask in self._candidates(tile):
            counts[rows] += mask.sum(axis=1)
            counts[columns] += mask.sum(axis=0)
        return (
            tile.select(["node", "dealing"])
            .append_column("candidates", [counts])
            .filter(counts > 0)
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Verify candidates and return each linked node's link count and component representative within the tile."""
        unit_vectors = directions(
            to_padded_matrix(tile["vector"], max_dimension(tile["vector"]))
        )
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        labels = np.arange(len(tile))
        for rows, columns, is_linked in self._candidates(tile):
            is_linked &= unit_vectors[rows] @ unit_vectors[columns].T >= self.min_cosine
            link_counts[rows] += is_linked @ copies[columns]
            link_counts[columns] += copies[rows] @ is_linked
            left, right = np.nonzero(is_linked)
            labels = merge_labels(labels, rows[left], columns[right])
        return pa.table(
            {"node": nodes, "links": link_counts, "partner": nodes[labels]}
        ).filter(link_counts > 0)

    def _candidates(self, tile: pa.Table) -> Iterator[Block]:
        """Yield (rows, columns, mask) blocks of pairs with enough collisions and no shared cell in earlier rounds."""
        quantized = Ragged.of(tile["places"], np.int8).values
        earlier_cells = Ragged.of(tile["earlier_cells"]).values
        round_index, low, high = (
            tile[name][0].as_py() for name in ("dealing", "low", "high")
        )
        slice_rows = (
            np.flatnonzero(tile["slice"].to_numpy() == slice_id)
            for slice_id in (low, high)
        )
        for block in self._colliding(
            quantized.reshape(len(tile), self.projections), *slice_rows
        ):
            rows, columns, mask = trim_block(*block)
            for cells in earlier_cells.reshape(len(tile), round_index).T:
                mask &= cells[rows, None] != cells[columns]
            yield trim_block(rows, columns, mask)

    def _colliding(
        self, quantized: np.ndarray, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[Block]:
        """Yield a (rows, columns, mask) block of the pairs with enough collisions for each batch of queries."""
        half_width = math.ceil(
            WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.min_cosine) * STEPS_PER_UNIT
        )
        windows = Windows.around(quantized[targets], half_width)
        is_self_join = np.array_equal(queries, targets)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            query_batch = queries[start : start + QUERY_BATCH_SIZE]
            num_targets = start + len(query_batch) if is_self_join else len(targets)
            rows, columns, mask = windows.colliding(
                quantized[query_batch], self.min_collisions, num_targets
            )
            rows = query_batch[rows]
            columns = targets[columns]
            yield rows, columns, (
                mask & (rows[:, None] > columns) if is_self_join else mask
            )


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.999,
    projections: int = 32,
    cell_rows: int = 2048,
) -> DataFrame:
    """Transitively group vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is its own). There are
    no false positives. A pair exactly at the threshold is found with probability ``recall``, a more similar pair with
    higher probability, and identical vectors always. A cell with more than twice ``cell_rows`` distinct vectors is
    split into tiles; links are counted within each tile and never materialized as an edge list.

    Rows with a null id, and vectors that are null, zero or contain null or non-finite components, have no links
    and are kept. Shorter vectors are zero-padded. A duplicate row counts as another copy of its vector. Other columns
    are ignored, and empty input produces empty output.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("node"),
        F.col(vector_column).alias("vector"),
    )
    plan = CollisionPlan.calibrated(
        min_cosine, recall, projections, vectors.count() / cell_rows
    )
    sketch = apply_in_chunks(
        plan.sketch, "cells array<long>, places binary", F.coalesce("vector", F.array())
    )
    sketched = checkpoint_and_free_shuffles(
        _with_digests(rows).select("node", "digest", sketch.alias("sketch"))
    )
    by_digest = sketched.dropna().groupBy("digest")
    nodes = by_digest.agg(
        F.min(F.struct("node", "sketch")).alias("first"), F.count("*").alias("copies")
    )
    nodes = checkpoint_and_free_shuffles(
        nodes.select("digest", "copies", "first.node", "first.sketch.*")
    )

    slices_by_size = F.ceil(F.count("*") / (2 * cell_rows))
    sketches = nodes.select(
        "node",
        "cells",
        "places",
        F.explode(F.lit(list(range(plan.dealings)))).alias("dealing"),
    )
    screened = _group_into_tiles(sketches, slices_by_size).applyInArrow(
        lambda tile: plan.screen_tile(tile), _SCREENED_SCHEMA
    )
    candidates = broadcast_if_small(
        screened.groupBy("node", "dealing").agg(F.sum("candidates").alias("candidates"))
    )

    candidate_vectors = _with_digests(
        rows.join(candidates, "node", "semi")
    ).dropDuplicates(["node", "digest"])
    enriched = checkpoint_and_free_shuffles(
        candidate_vectors.join(nodes.join(candidates, "node"), ["node", "digest"]).drop(
            "digest"
        )
    )
    slices_by_work = F.least(
        F.ceil(F.sqrt(F.sum("candidates") / CANDIDATES_PER_TILE)),
        F.lit(MAX_SLICES_FOR_WORK),
    )
    tiles = _group_into_tiles(enriched, F.greatest(slices_by_size, slices_by_work))
    verified = checkpoint_and_free_shuffles(
        tiles.applyInArrow(
            lambda tile: plan.link_tile(tile), "node long, links long, partner long"
        )
    )
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(verified.select("node", "partner"))
    linked = (
        nodes.join(link_counts, "node", "left")
        .where("copies > 1 OR links > 0")
        .join(components, "node", "left")
    )
    assignments = sketched.select(F.col("node").alias("vec_id"), "digest").join(
        linked, "digest", "left"
    )
    component = F.coalesce("component", "node", "vec_id")
    return assignments.select(
        "vec_id",
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
        ).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_digests(rows: DataFrame) -> DataFrame:
    """Add a 128-bit ``digest`` of the vector. Both are set to null for rows with a null id or an invalid vector."""
    vector = F.col("vector")
    is_valid = (
        F.col("node").isNotNull()
        & is_finite(vector)
        & F.exists(vector, lambda component: component != 0)
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(half), vector).alias(half) for half in ("upper", "lower"))
    )
    return rows.withColumn("vector", F.when(is_valid, vector)).withColumn(
        "digest", F.when(vector.isNotNull(), digest)
    )


def _group_into_tiles(nodes: DataFrame, num_slices: Column) -> GroupedData:
    """Group nodes by hashing round, cell and slice pair. ``num_slices`` is an aggregate evaluated per cell."""
    cell_columns = {
        "cell": F.col("cells")[F.col("dealing")],
        "earlier_cells": F.slice("cells", 1, F.col("dealing")),
    }
    bucketed = nodes.withColumns(cell_columns).drop("cells")
    slice_counts = bucketed.groupBy("dealing", "cell").agg(num_slices.alias("slices"))
    with_slices = bucketed.join(
        broadcast_if_small(slice_counts.where("slices > 1")),
        ["dealing", "cell"],
        "left",
    ).fillna({"slices": 1})
    tiled = replicate_to_tiles(
        with_slices, random_int_below(F.col("slices"), "node", "tile"), F.col("slices")
    )
    tile_keys = "dealing", "cell", "low", "high"
    return tiled.repartition(
        get_shuffle_partition_count(nodes.sparkSession), *tile_keys
    ).groupBy(*tile_keys)


def _project(unit_vectors: np.ndarray, num_projections: int, seed: int) -> np.ndarray:
    """Apply Gaussian random projections. Their leading coefficients do not depend on the vector dimension."""
    return unit_vectors @ np.random.default_rng(seed).standard_normal(
        (unit_vectors.shape[1], num_projections)
    )
