"""Class-balanced random forests. Each pass over the data adds one level to a whole batch of trees."""

import math
import threading
from functools import partial

import numpy as np

from staywise.models.base import TrainingSet
from staywise.models.blocks import total
from staywise.models.growing import (
    TOP_LEVELS,
    BinnedDataset,
    BinCodes,
    Grove,
    RoutingTable,
    binned,
    round_for_exact_sum,
    uniform_draws,
)
from staywise.models.trees import Tree, TreeEnsemble
from staywise.session import run_in_parallel
from staywise.settings import SEED

TREES_PER_GROVE = 100

# A level is split across several passes if its histogram could exceed this many bins.
MAX_CELLS = 4_000_000

# From this many rows per node in a block, counting all feature bundles is faster than gathering the sampled features.
ROWS_PER_FULL_HISTOGRAM = 200

# Hyperparameter search fits many forests concurrently, so limit the number of histograms in flight.
_PASSES_IN_FLIGHT = threading.BoundedSemaphore(8)

# Poisson(1) CDF, used to draw the number of times a row appears in a bootstrap sample.
_POISSON = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(15)])

# A block's three counts are bit-packed into the 53-bit significand of a double, so one scatter-add accumulates them
# all. These are their bit offsets, and the packed increments for a churner and a retained customer sampled k times.
_SHIFTS = np.array([[0], [19], [38]])
_AMOUNTS = np.array(
    [(k << shift) + ((k > 0) << 38) for k in range(16) for shift in (0, 19)], float
)


def fit_forest(
    training: TrainingSet,
    trees: int = 500,
    max_depth: int | None = 8,
    min_leaf_rows: int = 10,
    columns: str | float = "sqrt",
) -> TreeEnsemble:
    """Fit a random forest on bootstrap samples. Each leaf predicts its weighted churn rate.

    ``columns`` is the fraction of features sampled per split, or 'sqrt'. If ``max_depth`` is None, nodes are split
    until they are pure or no split leaves ``min_leaf_rows`` distinct rows in each child. The result is deterministic
    for the same input rows on any cluster.
    """
    max_features = max(
        1,
        (
            math.isqrt(training.width)
            if columns == "sqrt"
            else int(columns * training.width)
        ),
    )
    class_weights = round_for_exact_sum(
        training.sizes.total / (2 * np.array(training.sizes))
    )

    def fit_tree_batch(first_tree: int) -> list[Tree]:
        batch_size = min(TREES_PER_GROVE, trees - first_tree)
        tree_params = math.inf if max_depth is None else max_depth, min_leaf_rows, 0
        grove = Grove.planted(*(np.full(batch_size, param) for param in tree_params))
        return _grow_trees(dataset, grove, first_tree, max_features, class_weights)

    with binned(training) as dataset:
        tree_batches = run_in_parallel(
            training.spark,
            [
                partial(fit_tree_batch, start)
                for start in range(0, trees, TREES_PER_GROVE)
            ],
        )
    return TreeEnsemble(tuple(tree for batch in tree_batches for tree in batch))


def _grow_trees(
    rows: BinnedDataset,
    grove: Grove,
    first_tree: int,
    max_features: int,
    class_weights: np.ndarray,
) -> list[Tree]:
    rng = np.random.default_rng([SEED, first_tree])
    bins = rows.bins
    weight_matrix = np.array([[class_weights[0], 0, 0], [*class_weights, 0], [0, 0, 1]])
    nodes_per_pass = max(MAX_CELLS // bins.sum(), 1)
    while len(grove.open):
        splits = []
        for nodes in np.split(
            grove.open, range(nodes_per_pass, len(grove.open), nodes_per_pass)
        ):
            columns = (
                rng.random((len(nodes), len(bins)), np.float32)
                .argsort(axis=1)[:, :max_features]
                .astype(np.int32)
            )
            with _PASSES_IN_FLIGHT:
                histogram = _aggregate_histograms(
                    rows,
                    *grove.routes_to(nodes),
                    grove.tree[nodes] + first_tree,
                    columns,
                )
            splits.append(
                grove.best_splits(nodes, columns, bins, weight_matrix @ histogram)
            )
        grove.split(*map(np.concatenate, zip(*splits)))
        churner_weights, total_weights = grove.sums[:, grove.open]
        grove.open = grove.open[
            (churner_weights > 0) & (churner_weights < total_weights)
        ]
    return grove.harvest(rows.edges, grove.values())


def _aggregate_histograms(
    rows: BinnedDataset,
    routes: RoutingTable,
    nodes: np.ndarray,
    trees: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Aggregate the nodes' histograms over all rows.

    Trees with no depth limit take thousands of passes, so each pass destroys its broadcast variable.
    """
    broadcast_args = rows.blocks.context.broadcast(
        (tuple(routes), nodes, trees, columns, rows.bins)
    )

    def compute_histograms(block: tuple) -> np.ndarray:
        route_fields, *histogram_args = broadcast_args.value
        return _compute_block_histograms(
            RoutingTable(*route_fields), *histogram_args, block
        )

    try:
        return total(rows.blocks, compute_histograms, _add_counts)
    finally:
        broadcast_args.destroy()


def _compute_block_histograms(
    routes: RoutingTable,
    nodes: np.ndarray,
    trees: np.ndarray,
    columns: np.ndarray,
    bins: np.ndarray,
    block: tuple,
) -> np.ndarray:
    """Count the sampled churners, sampled retained customers and distinct rows in each node's histogram bins."""
    keys, is_churner, bundles = block
    bin_codes = BinCodes(bundles, bins)
    ends = np.cumsum(bins[columns]).reshape(columns.shape)
    starts = ends - bins[columns]
    counts = np.zeros((3, ends[-1, -1]), np.int32)
    slot_by_node = np.full(len(routes.left), -1)
    slot_by_node[nodes] = np.arange(len(nodes))
    for root, (tree_idx, first_slot, num_nodes) in enumerate(
        zip(*np.unique(trees, return_index=True, return_counts=True))
    ):
        draws = uniform_draws(keys, int(tree_idx))
        sample_counts = np.zeros(len(keys), np.uint8)
        for cdf_value in _POISSON[_POISSON < draws.max()]:
            sample_counts += (draws > cdf_value).view(np.uint8)
        leaves = routes.leaves(root, bin_codes)
        node_slice = slice(first_slot, first_slot + num_nodes)
        low = starts[first_slot, 0]
        high = ends[first_slot + num_nodes - 1, -1]
        if routes.depth <= TOP_LEVELS and num_nodes * ROWS_PER_FULL_HISTOGRAM <= len(
            keys
        ):
            row_slots = np.where(
                slot_by_node < 0, num_nodes, slot_by_node - first_slot
            ).take(leaves)
            histogram = bin_codes.histogram(
                row_slots, num_nodes, _AMOUNTS.take(2 * sample_counts + ~is_churner)
            )
            feature_offsets = (
                np.arange(num_nodes)[:, None] * bins.sum()
                + (np.cumsum(bins) - bins)[columns[node_slice]]
            )
            bin_indices = np.arange(low, high) + np.repeat(
                feature_offsets - starts[node_slice], bins[columns[node_slice]].ravel()
            )
            counts[:, low:high] = (
                histogram.take(bin_indices).astype(np.int64) >> _SHIFTS & 2**19 - 1
            )
            continue
        row_slots = slot_by_node.take(leaves)
        sampled_rows = np.flatnonzero((sample_counts > 0) & (row_slots >= 0))
        row_slots = row_slots.take(sampled_rows)
        bin_indices = starts.take(row_slots, 0) + bin_codes.matrix.take(
            sampled_rows[:, None] * len(bins) + columns.take(row_slots, 0)
        )
        bin_indices = (
            bin_indices + (~is_churner[sampled_rows, None] * (high - low) - low)
        ).ravel()
        sample_counts = np.repeat(
            sample_counts.take(sampled_rows).astype(np.float64), columns.shape[1]
        )
        counts[:2, low:high] = np.bincount(
            bin_indices, sample_counts, 2 * (high - low)
        ).reshape(2, -1)
        counts[2, low:high] = (
            np.bincount(bin_indices, minlength=2 * (high - low))
            .reshape(2, -1)
            .sum(axis=0)
        )
    return counts.astype(np.min_scalar_type(counts.max()))


def _add_counts(these: np.ndarray, those: np.ndarray) -> np.ndarray:
    return np.add(these, those, dtype=np.int64)
