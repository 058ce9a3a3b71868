"""Tests comparing nearest-neighbour search, voting, oversampling and clustering with brute-force results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from staywise.functions.matrices import squared_distances, to_list_array
from staywise.operators import background, neighbours
from staywise.operators.neighbours import NeighbourIndex
from staywise.operators.splits import count_classes
from staywise.plans import training
from tests.support import (
    assert_same_rows,
    write_warehouse,
    collect_rows,
    make_subscriber,
)


def make_points_df(spark, points: np.ndarray, **columns):
    ids = [f"{i:06d}" for i in range(len(points))]
    return spark.createDataFrame(
        pa.table({"customer_id": ids, "features": to_list_array(points), **columns})
    )


def make_skewed_points(num_points: int) -> np.ndarray:
    """Generate numeric and binary features with many ties, a third of the rows identical, and one extreme outlier."""
    rng = np.random.default_rng(3)
    points = np.column_stack(
        [rng.normal(size=(num_points, 2)).round(1), rng.integers(0, 2, (num_points, 4))]
    )
    points[::3] = points[0]
    points[1] = 1e4
    return points


def brute_force_neighbours(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    norm: int = 2,
    skip_self: bool = False,
):
    for query_id, query in enumerate(queries):
        distances = np.linalg.norm(points - query, norm, axis=1)
        order = np.argsort(distances.round(6), kind="stable")
        nearest = (order[order != query_id] if skip_self else order)[:k]
        yield nearest, distances[nearest]


def assert_same_neighbours(actual_df, expected) -> None:
    assert_same_rows(
        collect_rows(actual_df),
        [
            {"customer_id": f"{query_id:06d}", "neighbour_id": f"{neighbour_id:06d}"}
            | {"distance": float(distance), "neighbour_rank": rank}
            for query_id, nearest in enumerate(expected)
            for rank, (neighbour_id, distance) in enumerate(zip(*nearest), 1)
        ],
    )


@pytest.mark.parametrize("norm", [1, 2])
@pytest.mark.parametrize(("cell_rows", "levels"), [(4096, 0), (40, 1)])
def test_search_is_exact(spark, norm, cell_rows, levels):
    points = make_skewed_points(1500)
    points_df = make_points_df(spark, points)
    index = NeighbourIndex.build(points_df, 7, cell_rows)
    assert len(index.levels) == levels
    neighbours_df = index.search(points_df, "customer_id", skip_self=True, norm=norm)
    assert_same_neighbours(
        neighbours_df, brute_force_neighbours(points, points, 7, norm, skip_self=True)
    )


def test_search_is_exact_with_multiple_levels_and_blocks(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(neighbours, "FANOUT", 4)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 200)
    points = make_skewed_points(3000)
    queries = np.vstack([points[:600], points[:300] + 0.3, [[-50.0] * 6]])
    index = NeighbourIndex.build(make_points_df(spark, points), 5, cell_rows=25)
    assert len(index.levels) >= 2
    assert index.points.groupBy("cell").count().agg({"count": "max"}).first()[0] <= 100
    assert_same_neighbours(
        index.search(make_points_df(spark, queries), "customer_id"),
        brute_force_neighbours(queries, points, 5),
    )


def test_knn_uses_only_exact_matches_when_present_and_breaks_ties_by_lowest_id(
    spark, tmp_path
):
    large_group = [
        make_subscriber(f"twin{i:02d}", "Yes" if i < 5 else "No") for i in range(60)
    ]
    small_group = [
        make_subscriber("one", "Yes", tenure=2),
        make_subscriber("two", "No", tenure=2),
    ]
    unlabelled = [
        make_subscriber("like the crowd", None),
        make_subscriber("like the pair", None, tenure=2),
    ]
    scores_df = training.knn_churn_scores(
        spark, write_warehouse(tmp_path, large_group + small_group + unlabelled)
    )
    assert sorted(map(tuple, scores_df.collect())) == [
        ("like the crowd", 0.2, "twin00"),
        ("like the pair", 0.5, "one"),
    ]


def test_knn_returns_no_scores_without_labels(spark, tmp_path):
    assert (
        training.knn_churn_scores(
            spark, write_warehouse(tmp_path, [make_subscriber("a", None)])
        ).count()
        == 0
    )


def lloyd_inertia(matrix: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = matrix[[rng.integers(len(matrix))]]
    while len(centroids) < 25:
        min_sq_distances = squared_distances(matrix, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(matrix, p=min_sq_distances / min_sq_distances.sum())]
        )
    for _ in range(50):
        assignments = squared_distances(matrix, centroids).argmin(axis=1)
        centroids = np.array(
            [
                matrix[assignments == cluster_id].mean(axis=0)
                for cluster_id in np.unique(assignments)
            ]
        )
    return squared_distances(matrix, centroids).min(axis=1).sum()


@pytest.mark.parametrize("distinct", [1, 7, 25, 26])
def test_cluster_count_is_capped_by_distinct_rows(spark, distinct):
    points = np.repeat(1.7 ** np.arange(distinct)[:, None] / 10, 3, axis=0)
    clusters = background.fit_kmeans(make_points_df(spark, points))
    assert len(clusters) == min(distinct, 25)
    assert sum(cluster.customers for cluster in clusters) == len(points)


def test_clustering_repartitions_oversized_partition(spark, monkeypatch):
    monkeypatch.setattr(background, "MAX_TASK_ENTRIES", 600)
    repartitioned_df = background._repartition_if_oversized(
        make_points_df(spark, make_skewed_points(1500)).coalesce(1)
    )
    partition_sizes = [
        row["count"]
        for row in repartitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1500 and max(partition_sizes) <= 100
