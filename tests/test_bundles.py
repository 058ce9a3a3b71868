"""Tests for storing bin indices as feature bundles and building histograms from them."""

import numpy as np

from staywise.models.growing import BinCodes, bundle_columns


def test_bundling_reduces_column_count_and_preserves_histograms():
    rng = np.random.default_rng(0)
    indicators = rng.integers(70, size=(2000, 1)) == np.arange(70)
    matrix = np.hstack([rng.integers(32, size=(2000, 2)), indicators]).astype(np.uint8)
    bin_counts = np.array([32] * 2 + [2] * 70)
    node_ids = rng.integers(3, size=2000)
    weights = rng.integers(9, size=2000)
    bundles = bundle_columns(list(matrix.T))
    codes = BinCodes(bundles, bin_counts)
    assert len(bundles) <= 4 and np.array_equal(codes.matrix, matrix)
    for node_id, actual in enumerate(
        codes.histogram(node_ids, 2, weights.astype(float))
    ):
        expected = [
            np.bincount(column, weights * (node_ids == node_id), num_bins)
            for column, num_bins in zip(matrix.T, bin_counts)
        ]
        assert np.array_equal(actual, np.concatenate(expected))
