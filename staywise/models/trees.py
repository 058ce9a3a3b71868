"""Scoring and explaining with a tree ensemble that is stored as a table with one row per tree."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.matrices import apply_to_features, sigmoid
from staywise.operators.background import Background
from staywise.sources.releases import Release
from staywise.sources.scratch import materialize_and_cleanup

LEAF = -1

# Trees are loaded and broadcast in groups of about this many nodes (roughly 200 MB).
NODES_PER_GROUP = 5_000_000

# With at least this many rows per node, evaluating every split of a small tree on whole columns
# is faster than traversing it per row.
ROWS_PER_COMPARED_NODE = 50

# Gauss-Legendre points and weights, keyed by point count; n points suffice for a path with 2n features.
_QUADRATURE = {
    num_points: np.polynomial.legendre.leggauss(num_points)
    for num_points in range(1, 33)
}


class Tree(NamedTuple):
    """A decision tree stored as arrays indexed by node, with the root at index 0.

    A row goes left if its value is at most the threshold. Methods are vectorised over a batch passed as
    ``columns``, the transposed feature matrix of shape (features, rows).
    """

    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    def expected(self) -> float:
        """Return the cover-weighted mean of the leaf values."""
        is_leaf = self.left == LEAF
        return np.average(self.value[is_leaf], weights=self.cover[is_leaf])

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        if len(self.left) <= min(256, columns.shape[1] // ROWS_PER_COMPARED_NODE):
            return self.value.take(
                np.broadcast_to(self._leaves_below(0, columns), columns.shape[1])
            )
        is_leaf = self.left == LEAF
        node_ids = np.arange(len(self.left))
        next_node = np.column_stack(
            [np.where(is_leaf, node_ids, side) for side in (self.left, self.right)]
        ).ravel()
        rows = np.arange(columns.shape[1])
        flat = columns.ravel()
        nodes = np.zeros_like(rows)
        offsets = self.slot.astype(np.intp) * len(rows)
        level = node_ids[:1]
        while len(level := level[~is_leaf[level]]):
            nodes = next_node.take(
                2 * nodes
                + (flat.take(offsets.take(nodes) + rows) > self.threshold.take(nodes))
            )
            level = np.concatenate([self.left[level], self.right[level]])
        return self.value.take(nodes)

    def _leaves_below(self, node: int, columns: np.ndarray) -> np.ndarray:
        """Return the uint8 index of the leaf each row reaches from ``node``. Intermediate overflow cancels out."""
        if self.left[node] == LEAF:
            return np.array([node], np.uint8)
        left = self._leaves_below(self.left[node], columns)
        right = self._leaves_below(self.right[node], columns)
        leaf_ids = (columns[self.slot[node]] > self.threshold[node]).view(np.uint8)
        leaf_ids *= right - left
        leaf_ids += left
        return leaf_ids

    def add_shapley_values(self, columns: np.ndarray, impacts: np.ndarray) -> None:
        """Add this tree's exact path-dependent Shapley values (Lundberg et al., 2020) to ``impacts``.

        A leaf's contribution depends only on which features of a row satisfy the splits on its path. This is
        tracked as a bitmask with one bit per feature, so each leaf's values are computed per mask and looked up.
        """
        stack = [(0, {}, np.zeros(columns.shape[1], np.intp))]
        while stack:
            node, cover_ratios, mismatch_masks = stack.pop()
            if self.left[node] != LEAF:
                slot = self.slot[node]
                bit = 1 << [*cover_ratios, slot].index(slot)
                goes_right = (columns[slot] > self.threshold[node]) * bit
                for child, mismatch in (
                    (self.left[node], goes_right),
                    (self.right[node], bit - goes_right),
                ):
                    ratio = (
                        cover_ratios.get(slot, 1.0)
                        * self.cover[child]
                        / self.cover[node]
                    )
                    stack.append(
                        (child, cover_ratios | {slot: ratio}, mismatch_masks | mismatch)
                    )
            elif cover_ratios:
                if 1 << len(cover_ratios) <= len(mismatch_masks):
                    masks = np.arange(1 << len(cover_ratios))
                    mask_indices = mismatch_masks
                else:
                    masks, mask_indices = np.unique(mismatch_masks, return_inverse=True)
                for slot, lookup in zip(
                    cover_ratios,
                    self.value[node]
                    * _leaf_shapley(list(cover_ratios.values()), masks),
                ):
                    impacts[slot] += lookup.take(mask_indices, mode="wrap")


@dataclass(frozen=True)
class TreeEnsemble:
    """A forest (leaf values average to the churn probability) or ``boosted`` trees (they sum to its log-odds)."""

    trees: tuple[Tree, ...]
    boosted: bool = False

    @classmethod
    def from_table(cls, trees: DataFrame, boosted: bool = False) -> "TreeEnsemble":
        """Load rows of ``tree_id`` and ``nodes``: structs of slot, threshold, left, right, cover and value.

        A leaf has -1 for both children. No field may be null.
        """
        num_nodes = trees.agg(F.sum(F.size("nodes"))).first()[0] or 0
        if not num_nodes:
            raise ValueError("An ensemble must have at least one tree.")
        num_batches = math.ceil(num_nodes / NODES_PER_GROUP)
        batches = [
            trees.where(F.pmod(F.xxhash64("tree_id"), num_batches) == i).toArrow()
            for i in range(num_batches)
        ]
        node_lists = pa.concat_tables(batches).sort_by("tree_id")["nodes"]
        return cls(
            tuple(
                Tree(*(field.to_numpy() for field in tree.values.flatten()))
                for tree in node_lists
            ),
            boosted,
        )

    @classmethod
    def load(cls, release: Release) -> "TreeEnsemble":
        return cls.from_table(
            release.read_table("trees"), release.read_json("classifier")["boosted"]
        )

    def save(self, release: Release) -> None:
        nodes = pa.StructArray.from_arrays(
            list(map(np.concatenate, zip(*self.trees))), Tree._fields
        )
        offsets = np.cumsum(
            [0, *(len(tree.value) for tree in self.trees)], dtype=np.int32
        )
        table = pa.table(
            {
                "tree_id": np.arange(len(self.trees)),
                "nodes": pa.ListArray.from_arrays(offsets, nodes),
            }
        )
        release.write_table("trees", release.spark.createDataFrame(table))
        release.write_json("classifier", {"boosted": self.boosted})

    @property
    def _divisor(self) -> int:
        return 1 if self.boosted else len(self.trees)

    @property
    def _probability(self) -> "_Sum":
        return _Sum(
            "double",
            _add_tree_predictions,
            self._divisor,
            sigmoid if self.boosted else np.asarray,
        )

    @property
    def _impacts(self) -> "_Sum":
        return _Sum(
            "array<double>", _add_shapley_values, self._divisor, _remove_rounding_noise
        )

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        return self._probability.complete(self.trees, matrix)

    def shapley_values(self, matrix: np.ndarray) -> np.ndarray:
        return self._impacts.complete(self.trees, matrix)

    def score(self, rows: DataFrame) -> DataFrame:
        return self._with_sums(rows, churn_probability=self._probability)

    def explain(
        self, rows: DataFrame, background: Background | None = None
    ) -> DataFrame:
        """Add scores and Shapley values. ``background`` is unused, as node covers record the training distribution."""
        base_value = float(sum(tree.expected() for tree in self.trees)) / self._divisor
        explained_df = self._with_sums(
            rows, churn_probability=self._probability, impacts=self._impacts
        )
        return explained_df.withColumn("base_value", F.lit(base_value))

    def _with_sums(self, rows: DataFrame, **aggregations: "_Sum") -> DataFrame:
        """Accumulate the sums one tree group at a time. Results are bit-identical for any grouping.

        Rows are materialised between groups so that only one group is broadcast at a time. Streaming
        DataFrames need all groups at once.
        """
        groups = self._groups()

        def apply_tree_group(trees: list[Tree], rows: DataFrame) -> DataFrame:
            is_first = trees is groups[0]
            is_last = trees is groups[-1]
            columns = {}
            for name, agg in aggregations.items():
                step = partial(agg.complete if is_last else agg.add, trees)
                columns[name] = apply_to_features(
                    rows.sparkSession, step, agg.returns, *([] if is_first else [name])
                )
            return rows.withColumns(columns)

        for trees in groups[:-1]:
            rows = (
                apply_tree_group(trees, rows)
                if rows.isStreaming
                else materialize_and_cleanup(partial(apply_tree_group, trees, rows))
            )
        return apply_tree_group(groups[-1], rows)

    def _groups(self) -> list[list[Tree]]:
        """Group consecutive trees up to ``NODES_PER_GROUP`` nodes in total; a larger tree gets its own group."""
        groups, remaining_capacity = [], 0
        for tree in self.trees:
            if len(tree.value) > remaining_capacity:
                groups.append([])
                remaining_capacity = NODES_PER_GROUP
            groups[-1].append(tree)
            remaining_capacity -= len(tree.value)
        return groups


@dataclass(frozen=True)
class _Sum:
    """An aggregation that sums over all trees, divides by ``divisor`` and applies the ``finish`` transform."""

    returns: str
    add: Callable[..., np.ndarray]
    divisor: int
    finish: Callable[[np.ndarray], np.ndarray]

    def complete(
        self,
        trees: Sequence[Tree],
        matrix: np.ndarray,
        earlier: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        return self.finish(self.add(trees, matrix, earlier) / self.divisor)


def _add_tree_predictions(
    trees: Sequence[Tree], matrix: np.ndarray, earlier: np.ndarray | float = 0.0
) -> np.ndarray:
    columns = np.ascontiguousarray(matrix.T)
    return sum((tree.predict(columns) for tree in trees), earlier)


def _add_shapley_values(
    trees: Sequence[Tree], matrix: np.ndarray, earlier: np.ndarray | float = 0.0
) -> np.ndarray:
    columns = np.ascontiguousarray(matrix.T)
    impacts = np.full(columns.shape, np.transpose(earlier))
    for tree in trees:
        tree.add_shapley_values(columns, impacts)
    return impacts.T


def _remove_rounding_noise(impacts: np.ndarray) -> np.ndarray:
    """Remove floating-point noise that could give zero a sign or break a tie between interchangeable features."""
    return impacts.round(13) + 0.0


def _leaf_shapley(cover_ratios: list[float], masks: np.ndarray) -> np.ndarray:
    """Return the Shapley values of reaching one leaf, with shape (features, masks).

    A set bit means the row fails a split on that feature. If each feature is known with probability t, it
    scales the path weight by ``(1 - t) * ratio + t * (1 - bit)``. A Shapley value is the partial derivative
    of the product for that feature, integrated over t (Owen, 1972). The derivative is a polynomial, so
    quadrature gives the exact integral.
    """
    num_points = (len(cover_ratios) + 1) // 2
    points, weights = _QUADRATURE.get(num_points) or np.polynomial.legendre.leggauss(
        num_points
    )
    ratio = np.array(cover_ratios)[:, None]
    slope = 1 - (masks >> np.arange(len(cover_ratios))[:, None] & 1) - ratio
    factors = ratio + (points[:, None, None] + 1) / 2 * slope
    return slope * (
        weights[:, None, None] / 2 * factors.prod(axis=1, keepdims=True) / factors
    ).sum(axis=0)
