"""Level-wise training of multiple trees at once, using one distributed histogram aggregation per level.

A histogram has a cell for each bin of each candidate column of each open node, and three sums per cell: target,
weight and size. A node's value is its target divided by its weight; both sides of a split must meet a minimum size.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD

from staywise.functions.hashing import mix, random_bits
from staywise.functions.matrices import to_matrix
from staywise.functions.measures import is_churner
from staywise.models.base import TrainingSet
from staywise.models.blocks import cached_blocks
from staywise.models.trees import LEAF, Tree
from staywise.operators.background import sample_points
from staywise.session import get_parallelism

MAX_BINS = 32
EDGE_SAMPLE_ROWS = 10_000
BLOCK_CELLS = 4_000_000
MAX_BLOCK_ROWS = 32_000
MAX_TASK_BLOCKS = 32

# Up to this depth, routing uses byte arithmetic on whole columns; deeper levels use per-row node lookups.
TOP_LEVELS = 7

_BUNDLE_PATTERNS = 256
_BUNDLE_COLUMNS = 64
_JOINT_PLACES = 64
_NEVER_RIGHT = 255
_SMALLEST_WEIGHT = 2.0**-20


class BinnedDataset(NamedTuple):
    """Blocks of random row keys, labels and bundled bin indices (see ``BinCodes``), plus upper bin edges per column."""

    blocks: RDD
    edges: list[np.ndarray]

    @property
    def bins(self) -> np.ndarray:
        return np.array([len(edges) + 1 for edges in self.edges])


@contextmanager
def binned(
    training: TrainingSet, bins: int = MAX_BINS, edge_sample: int = EDGE_SAMPLE_ROWS
) -> Iterator[BinnedDataset]:
    """Bin and cache all training rows, with at most ``bins`` bins per column. Bin edges are estimated from a sample."""
    block_rows = max(BLOCK_CELLS // training.width, 1)
    sample = sample_points(
        training.rows, min(edge_sample, max(block_rows, 8 * bins)), "bin edges"
    )
    edges = [_compute_bin_edges(column, bins) for column in sample.T]

    def batch_to_block(batch: pa.RecordBatch) -> tuple:
        codes = [
            np.searchsorted(*pair).astype(np.uint8)
            for pair in zip(edges, to_matrix(batch["features"]).T)
        ]
        return (
            batch[0].to_numpy().view(np.uint64),
            batch[1].to_numpy(zero_copy_only=False),
            bundle_columns(codes),
        )

    key = random_bits("customer_id", "trees")
    df = training.rows.select(key.alias("key"), is_churner().alias("label"), "features")
    block_rows = min(block_rows, MAX_BLOCK_ROWS)
    if training.side_by_side > 1:
        # Launching a task costs as much as aggregating several blocks, so limit each pass to its share of the cores.
        cores_per_fit = get_parallelism(training.spark) / training.side_by_side
        df = df.coalesce(
            math.ceil(
                max(
                    cores_per_fit, training.sizes.total / (block_rows * MAX_TASK_BLOCKS)
                )
            )
        )
    with cached_blocks(df, batch_to_block, block_rows) as blocks:
        yield BinnedDataset(blocks, edges)


def bundle_columns(columns: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Dictionary-encode runs of binned columns as distinct patterns (patterns x columns) and a pattern ID per row."""
    bundles, pending_columns, pattern_ids = [], [], np.zeros(len(columns[0]), np.intp)

    def flush_bundle() -> None:
        row_idx = np.zeros(pattern_ids.max() + 1, np.intp)
        row_idx[pattern_ids] = np.arange(len(pattern_ids))
        bundles.append(
            (
                np.column_stack([column[row_idx] for column in pending_columns]),
                pattern_ids.astype(np.uint8),
            )
        )

    for column in columns:
        joint_ids = pattern_ids * (int(column.max()) + 1) + column
        if (
            len(pending_columns) == _BUNDLE_COLUMNS
            or np.count_nonzero(np.bincount(joint_ids)) > _BUNDLE_PATTERNS
        ):
            flush_bundle()
            pending_columns, joint_ids = [], column
        pending_columns.append(column)
        pattern_ids = (np.cumsum(np.bincount(joint_ids) > 0) - 1)[joint_ids]
    flush_bundle()
    return bundles


class BinCodes:
    """A block's bin indices during one pass.

    Most columns are indicators, so adjacent columns have few distinct patterns. Each row is therefore stored and
    aggregated once per column bundle, and only the per-pattern sums are expanded into histogram cells.
    """

    def __init__(self, bundles: list[tuple[np.ndarray, np.ndarray]], bins: np.ndarray):
        self.bundles = [
            (patterns, pattern_ids.astype(np.intp)) for patterns, pattern_ids in bundles
        ]
        self.columns = [
            (column, pattern_ids)
            for patterns, pattern_ids in bundles
            for column in patterns.T
        ]
        self.bins = bins
        self.rows = len(bundles[0][1])
        self.unbundled = {}

    def column(self, index: int) -> np.ndarray:
        if index not in self.unbundled:
            column, pattern_ids = self.columns[index]
            decoded = pattern_ids.tobytes().translate(column.tobytes().ljust(256))
            self.unbundled[index] = np.frombuffer(decoded, np.uint8)
        return self.unbundled[index]

    @cached_property
    def matrix(self) -> np.ndarray:
        """Decoded bin indices, with shape (rows, columns)."""
        return np.hstack(
            [
                patterns.take(pattern_ids, axis=0)
                for patterns, pattern_ids in self.bundles
            ]
        )

    def histogram(
        self, places: np.ndarray, count: int, values: np.ndarray
    ) -> np.ndarray:
        """Sum ``values`` into a (groups, cells) histogram covering all columns.

        ``places`` holds each row's group index. Rows in group ``count`` are excluded.
        """
        offsets, parts = places * _BUNDLE_PATTERNS, []
        for (_, pattern_ids), cells in zip(self.bundles, self._cells):
            sums = np.zeros((count + 1, _BUNDLE_PATTERNS), values.dtype)
            np.add.at(sums.ravel(), offsets + pattern_ids, values)
            pattern_sums = np.ascontiguousarray(sums[:count, : len(cells)].T)
            parts.append((cells.T @ pattern_sums.view(float)).view(values.dtype))
        return np.vstack(parts).T

    def histograms(
        self, places: Sequence[np.ndarray], counts: Sequence[int], values: np.ndarray
    ) -> list[np.ndarray]:
        """Compute a ``histogram`` for each grouping of all rows. Low-cardinality groupings are aggregated in pairs."""
        results = {}
        pending = sorted(range(len(counts)), key=counts.__getitem__)
        while pending:
            largest = pending.pop()
            group_ids = places[largest].astype(np.intp)
            if pending and counts[largest] * counts[pending[0]] <= _JOINT_PLACES:
                smallest = pending.pop(0)
                sums = self.histogram(
                    group_ids * counts[smallest] + places[smallest],
                    counts[largest] * counts[smallest],
                    values,
                )
                sums = sums.reshape(counts[largest], counts[smallest], -1)
                results[largest], results[smallest] = sums.sum(axis=1), sums.sum(axis=0)
            else:
                results[largest] = self.histogram(group_ids, counts[largest], values)
        return [results[index] for index in range(len(counts))]

    @cached_property
    def _cells(self) -> list[np.ndarray]:
        """A (patterns, cells) indicator matrix per bundle, with 1 where the pattern falls into the cell."""
        indicators, bins = [], self.bins
        for patterns, _ in self.bundles:
            widths, bins = np.split(bins, [patterns.shape[1]])
            indicators.append(np.zeros((len(patterns), widths.sum())))
            np.put_along_axis(
                indicators[-1], np.cumsum(widths) - widths + patterns, 1, axis=1
            )
        return indicators


def uniform_draws(keys: np.ndarray, draw_idx: int) -> np.ndarray:
    """Return each row's ``draw_idx``-th uniform draw from [0, 1), deterministic per key regardless of partitioning."""
    return (mix(keys + draw_idx * 0x9E3779B97F4A7C15 % 2**64) >> 11).view(
        np.int64
    ) * 2.0**-53


def round_for_exact_sum(values: np.ndarray) -> np.ndarray:
    """Round to binary fixed-point precision so that sums are exact and order-independent."""
    return np.rint(values / _SMALLEST_WEIGHT) * _SMALLEST_WEIGHT


class RoutingTable(NamedTuple):
    """The splits a task needs to route rows. A right child follows its sibling, and a leaf is its own left child."""

    column: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: int

    def places(self, tree: int, codes: BinCodes) -> tuple[np.ndarray, np.ndarray]:
        """Return leaf IDs of one tree, including every non-empty leaf, and each row's index into that array."""
        if self.depth > TOP_LEVELS:
            return np.unique(self.leaves(tree, codes), return_inverse=True)
        frontier = []
        frontier_idx = self._descend(tree, TOP_LEVELS, codes, frontier)
        return np.array(frontier, np.intp), np.broadcast_to(frontier_idx, codes.rows)

    def leaves(self, tree: int, codes: BinCodes) -> np.ndarray:
        """Return each row's leaf ID in the given tree."""
        frontier = []
        frontier_idx = self._descend(tree, TOP_LEVELS, codes, frontier)
        leaves = np.array(frontier, np.intp).take(
            np.broadcast_to(frontier_idx, codes.rows)
        )
        if self.depth > TOP_LEVELS:
            rows = np.arange(codes.rows)
            nodes = leaves
            width = len(codes.bins)
            while len(active := np.flatnonzero(self.cut.take(nodes) != _NEVER_RIGHT)):
                rows = rows.take(active)
                nodes = nodes.take(active)
                for _ in range(3):
                    goes_right = codes.matrix.take(
                        rows * width + self.column.take(nodes)
                    ) > self.cut.take(nodes)
                    nodes = np.add(self.left.take(nodes), goes_right, dtype=np.intp)
                leaves[rows] = nodes
        return leaves

    def _descend(
        self, node: int, levels: int, codes: BinCodes, frontier: list[int]
    ) -> np.ndarray:
        """Descend up to ``levels`` from ``node``, add the end nodes to ``frontier`` and return each row's index in it."""
        if not levels or self.cut[node] == _NEVER_RIGHT:
            frontier.append(node)
            return np.uint8(len(frontier) - 1)
        left = self._descend(self.left[node], levels - 1, codes, frontier)
        right = self._descend(self.left[node] + 1, levels - 1, codes, frontier)
        return left + (right - left) * (
            codes.column(self.column[node]) > self.cut[node]
        ).view(np.uint8)


@dataclass
class Grove:
    """Trees trained together. Roots come first; ``open`` lists the deepest level's splittable nodes, ordered by tree."""

    routes: RoutingTable
    tree: np.ndarray
    parent: np.ndarray
    sums: np.ndarray
    open: np.ndarray
    max_depth: np.ndarray
    min_size: np.ndarray
    penalty: np.ndarray

    @classmethod
    def planted(
        cls, max_depth: np.ndarray, min_size: np.ndarray, penalty: np.ndarray
    ) -> "Grove":
        """Initialise one root per entry of the hyperparameter arrays. ``penalty`` is added to every node's weight."""
        roots = np.arange(len(max_depth))
        parent = roots.astype(np.int32)
        sums = np.zeros((2, len(roots)))
        return cls(
            _build_leaf_routes(roots, 0),
            roots,
            parent,
            sums,
            roots,
            max_depth,
            min_size,
            penalty,
        )

    def routes_to(self, nodes: np.ndarray) -> tuple[RoutingTable, np.ndarray]:
        """Return a routing table pruned to the splits above the open ``nodes`` (roots first), and their indices in it."""
        level, splits = nodes, [nodes[:0]]
        for _ in range(self.routes.depth):
            splits.append(level := np.unique(self.parent[level]))
        ancestors = np.concatenate(splits)
        column, cut, left = (field[ancestors] for field in self.routes[:3])
        node_ids = np.sort(np.concatenate([level, left, left + 1]))
        routes = _build_leaf_routes(np.arange(len(node_ids)), self.routes.depth)
        internal = node_ids.searchsorted(ancestors)
        routes.column[internal], routes.cut[internal], routes.left[internal] = (
            column,
            cut,
            node_ids.searchsorted(left),
        )
        return routes, node_ids.searchsorted(nodes)

    def best_splits(
        self,
        nodes: np.ndarray,
        columns: np.ndarray,
        bins: np.ndarray,
        histogram: np.ndarray,
    ) -> tuple:
        """Return the nodes with positive gain, with each best split's column, cut and three sums per side.

        ``columns`` has one row of candidate columns for each of the open ``nodes``.
        """
        widths = bins[columns].ravel()
        offsets = np.cumsum(widths) - widths
        cells = np.flatnonzero(histogram[2])
        candidate = np.repeat(np.arange(len(widths)), widths)[cells]
        prefix_sums = np.cumsum(np.pad(histogram[:, cells], ((0, 0), (1, 0))), axis=1)
        boundary_sums = prefix_sums[
            :, np.searchsorted(cells, np.append(offsets, widths.sum()))
        ]
        totals = np.diff(boundary_sums)[:, :: columns.shape[1]]
        self.sums[:, nodes] = totals[:2]

        split_idx = np.flatnonzero(candidate[:-1] == candidate[1:])
        node_idx = candidate[split_idx] // columns.shape[1]
        tree = self.tree[nodes][node_idx]
        left = prefix_sums[:, split_idx + 1] - boundary_sums[:, candidate[split_idx]]
        right = totals[:, node_idx] - left
        score = _score(left, self.penalty[tree]) + _score(right, self.penalty[tree])
        parent_score = _score(totals, self.penalty[self.tree[nodes]])[node_idx]
        meets_min_size = np.minimum(left[2], right[2]) >= self.min_size[tree]
        valid = np.flatnonzero(meets_min_size & (score > parent_score * (1 + 1e-12)))

        max_scores = np.zeros(len(nodes))
        np.maximum.at(max_scores, node_idx[valid], score[valid])
        best = valid[score[valid] == max_scores[node_idx[valid]]]
        best = best[np.diff(node_idx[best], prepend=-1) > 0]
        best_candidate = candidate[split_idx[best]]
        cut = (cells[split_idx[best]] + cells[split_idx[best] + 1] - 1) // 2 - offsets[
            best_candidate
        ]
        return (
            nodes[node_idx[best]],
            columns.ravel()[best_candidate],
            cut,
            left[:, best].T,
            right[:, best].T,
        )

    def split(
        self,
        nodes: np.ndarray,
        column: np.ndarray,
        cut: np.ndarray,
        *child_sums: np.ndarray,
    ) -> None:
        """Add a level from the result of ``best_splits``. New nodes are open unless too deep or too small to split."""
        children = len(self.tree) + np.arange(2 * len(nodes))
        level = _build_leaf_routes(children, self.routes.depth + 1)
        self.routes = RoutingTable(
            *map(np.concatenate, zip(self.routes[:3], level[:3])), level.depth
        )
        self.routes.column[nodes], self.routes.cut[nodes], self.routes.left[nodes] = (
            column,
            cut,
            children[::2],
        )
        tree = np.repeat(self.tree[nodes], 2)
        sums = np.stack(child_sums, axis=1).reshape(-1, 3).T
        self.tree, self.sums = np.concatenate([self.tree, tree]), np.hstack(
            [self.sums, sums[:2]]
        )
        self.parent = np.concatenate([self.parent, np.repeat(nodes, 2)], dtype=np.int32)
        self.open = children[
            (self.max_depth[tree] > level.depth) & (sums[2] >= 2 * self.min_size[tree])
        ]

    def values(self) -> np.ndarray:
        """Return each node's target divided by its regularised weight."""
        return self.sums[0] / np.maximum(
            self.sums[1] + self.penalty[self.tree], _SMALLEST_WEIGHT
        )

    def harvest(self, edges: list[np.ndarray], values: np.ndarray) -> list[Tree]:
        """Build the final trees, converting bin indices to thresholds and using node weights as covers."""
        column, cut, left, depth = self.routes
        internal = np.flatnonzero(cut != _NEVER_RIGHT)
        threshold = np.zeros(len(cut))
        cover = np.maximum(self.sums[1], _SMALLEST_WEIGHT)
        threshold[internal] = np.concatenate(edges)[
            np.cumsum([0, *map(len, edges)])[column[internal]] + cut[internal]
        ]
        for _ in range(depth):
            cover[internal] = cover[left[internal]] + cover[left[internal] + 1]

        order = np.argsort(self.tree, kind="stable")
        sizes = np.bincount(self.tree)
        local_idx = np.argsort(order) - (np.cumsum(sizes) - sizes)[self.tree]
        children = np.full((2, len(cut)), LEAF, np.int32)
        children[:, internal] = local_idx[left[internal]], local_idx[left[internal] + 1]
        fields = column, threshold, *children, cover, values
        return [
            Tree(*(field[nodes] for field in fields))
            for nodes in np.split(order, np.cumsum(sizes)[:-1])
        ]


def _build_leaf_routes(nodes: np.ndarray, depth: int) -> RoutingTable:
    cuts = np.full(len(nodes), _NEVER_RIGHT, np.uint8)
    return RoutingTable(
        np.zeros(len(nodes), np.int32), cuts, nodes.astype(np.int32), depth
    )


def _score(sums: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Compute the split score to maximise. It ranks splits by Gini impurity for churn rates, by loss for gradients."""
    return np.square(sums[0]) / np.maximum(sums[1] + penalty, _SMALLEST_WEIGHT)


def _compute_bin_edges(sample: np.ndarray, bins: int) -> np.ndarray:
    values, counts = np.unique(sample, return_counts=True)
    if len(values) == 1:
        # Allow splits on an indicator that is too rare to appear in the sample.
        return values + 0.5
    midpoints = (values[:-1] + values[1:]) / 2
    quantile = np.cumsum(counts[:-1]) * bins // len(sample)
    return (
        midpoints
        if len(values) <= bins
        else midpoints[np.diff(quantile, prepend=0) > 0]
    )
