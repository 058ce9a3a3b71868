"""Tests for the number of tasks and scatter-add operations per pass over binned rows."""

from dataclasses import replace

import numpy as np
import pytest

from staywise.models import boosting, growing
from staywise.models.growing import BinCodes, binned, bundle_columns
from staywise.session import get_parallelism
from tests.test_trees import get_tree_depth, make_noisy_dataset, make_training_set


def test_concurrent_fits_share_cores_with_bounded_partition_size(spark, monkeypatch):
    training_set = replace(
        make_training_set(spark, *make_noisy_dataset(640), partitions=6),
        side_by_side=get_parallelism(spark),
    )
    with binned(training_set) as binned_rows:
        assert binned_rows.blocks.getNumPartitions() == 1
    monkeypatch.setattr(growing, "MAX_BLOCK_ROWS", 10)
    with binned(training_set) as binned_rows:
        assert (
            binned_rows.blocks.getNumPartitions() == 2
            and binned_rows.blocks.map(lambda block: len(block[0])).sum() == 640
        )


def test_histograms_for_four_levels_are_computed_in_two_scatter_adds(monkeypatch):
    rng = np.random.default_rng(0)
    node_counts = [9, 5, 3, 2]
    histogram_calls = []
    columns = list(rng.integers(20, size=(3, 500)).astype(np.uint8))
    codes = BinCodes(bundle_columns(columns), np.full(3, 20))
    weights = rng.integers(9, size=500) * (1 + 2j)
    node_ids_by_level = [rng.integers(num_nodes, size=500) for num_nodes in node_counts]
    original_histogram = codes.histogram
    monkeypatch.setattr(
        codes,
        "histogram",
        lambda *args: histogram_calls.append(args) or original_histogram(*args),
    )
    for node_ids, num_nodes, actual in zip(
        node_ids_by_level,
        node_counts,
        codes.histograms(node_ids_by_level, node_counts, weights),
    ):
        one_hot_bins = np.hstack(
            [column[:, None] == np.arange(20) for column in columns]
        )
        assert np.array_equal(
            actual,
            ((node_ids == np.arange(num_nodes)[:, None]) * weights) @ one_hot_bins,
        )
    assert len(histogram_calls) == 2


def test_deep_boosted_tree_leaf_values_match_assigned_rows(spark):
    matrix, labels = make_noisy_dataset(800)
    params = {
        "trees": 1,
        "max_depth": 10,
        "learning_rate": 1,
        "row_share": 1,
        "leaf_penalty": 0,
    }
    (tree,) = boosting.fit_boosted(
        make_training_set(spark, matrix, labels), **params
    ).trees
    weights = np.where(labels, (~labels).sum() / labels.sum(), 1)
    predictions = tree.predict(np.ascontiguousarray(matrix.T))
    assert get_tree_depth(tree) > growing.TOP_LEVELS + 1
    for leaf_value in np.unique(predictions):
        assert leaf_value == pytest.approx(
            4 * np.average(labels - 0.5, weights=weights * (predictions == leaf_value)),
            abs=1e-4,
        )
