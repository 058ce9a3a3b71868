"""Tests for the storage and shuffle footprint of nearest-neighbour search."""

import numpy as np
import pyarrow as pa
import pytest

from staywise.functions.matrices import pack_rows, unpack_rows
from staywise.operators import cells
from staywise.operators.neighbours import NeighbourIndex
from tests.support import get_query_plan
from tests.test_neighbours import make_points_df, make_skewed_points


@pytest.mark.parametrize("width", [1, 16, 17, 67])
def test_packed_rows_round_trip(width):
    matrix = np.random.default_rng(0).choice([0, 1, 0, 1, -1, 1e-300, 0.1], (50, width))
    packed = pack_rows(matrix)
    assert np.array_equal(unpack_rows(packed[7:20]), matrix[7:20])
    assert np.array_equal(
        unpack_rows(pa.chunked_array([packed[:9], packed[9:]])), matrix
    )


def test_points_are_packed_and_neighbours_are_shuffled_as_one_list_per_key(spark):
    points_df = make_points_df(
        spark, np.pad(make_skewed_points(300), ((0, 0), (0, 60)))
    )
    index = NeighbourIndex.build(points_df, 3, cell_rows=20)
    assert (
        index.levels
        and index.points.selectExpr("max(length(features))").first()[0] <= 72
    )
    neighbours_df = index.search(points_df.union(points_df), "customer_id")
    assert (
        "Window" not in get_query_plan(neighbours_df)
        and neighbours_df.count() == 3 * 300
    )


@pytest.mark.parametrize("points", [6, 255, 5000])
def test_initial_radius_tightly_bounds_k_nearest_neighbours(points):
    distances = np.random.default_rng(0).random((50, points))
    candidate_counts = (
        distances <= cells._kth_smallest_upper_bound(distances, 6)[:, None]
    ).sum(axis=1)
    assert candidate_counts.min() >= 6 and candidate_counts.mean() < 7
