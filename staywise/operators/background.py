"""Small background datasets that summarise the customer base and serve as baselines for score explanations."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staywise.functions.matrices import apply_to_features, squared_distances, to_matrix
from staywise.operators.ordering import draw_sample
from staywise.session import get_parallelism
from staywise.settings import SEED

SAMPLE_SIZE = 300
CENTRES = 25
SETTLED_GAIN = 0.002
MAX_REPAIRS = 100

# KMeans caches a task's rows as one block of dense vectors; this many entries take about 150 MB.
MAX_TASK_ENTRIES = 16_000_000


class Background(NamedTuple):
    """A small set of feature vectors with weights that sum to 1."""

    points: np.ndarray
    weights: np.ndarray

    @classmethod
    def evenly(cls, points: np.ndarray) -> "Background":
        return cls(points, np.full(len(points), 1 / max(len(points), 1)))

    @property
    def mean(self) -> np.ndarray:
        return self.weights @ self.points


class Cluster(NamedTuple):
    """A cluster's row count, within-cluster sum of squared distances and centre."""

    customers: int
    inertia: float
    centre: list[float]


def sample_points(matrix: DataFrame, size: int, purpose: str) -> np.ndarray:
    """Return the ``features`` of a seeded sample of customers."""
    sample_df = draw_sample(
        matrix.select("customer_id", "features"), "customer_id", size, purpose
    )
    points = sample_df.toArrow()["features"]
    return to_matrix(points) if len(points) else np.empty((0, 0))


def sampled_background(matrix: DataFrame) -> Background:
    """Build a background from a random sample of 300 customers."""
    return Background.evenly(sample_points(matrix, SAMPLE_SIZE, "background"))


def mean_background(matrix: DataFrame, num_features: int) -> Background:
    """Build a background from the mean feature vector; for a linear model this is equivalent to using all rows."""
    mean_exprs = ", ".join(
        f"coalesce(avg(features[{slot}]), 0)" for slot in range(num_features)
    )
    return Background.evenly(
        np.array(matrix.selectExpr(f"array({mean_exprs})").first())
    )


def clustered_background(matrix: DataFrame) -> Background:
    """Build a background from 25 k-means centres, weighted by cluster size."""
    sizes, _, centres = zip(*fit_kmeans(matrix))
    return Background(np.array(centres), np.array(sizes) / sum(sizes))


def fit_kmeans(matrix: DataFrame, k: int = CENTRES) -> list[Cluster]:
    """Fit k-means to convergence and return k non-empty clusters, or fewer if there are fewer distinct rows.

    Spark's KMeans may return empty clusters or too few centres. The pass that computes cluster statistics
    therefore also reseeds missing centres from the rows farthest from their centre, until all k converge.
    """
    if matrix.isEmpty():
        return []
    matrix = _repartition_if_oversized(matrix.select("features"))
    vectors_df = matrix.select(array_to_vector("features").alias("features"))
    centres = np.array(
        KMeans(k=k, initSteps=3, maxIter=20, seed=SEED).fit(vectors_df).clusterCenters()
    )
    for _ in range(MAX_REPAIRS):
        stats = _collect_cluster_stats(matrix, centres)
        farthest_points = sorted(
            (row.farthest for row in stats if row.farthest.squared_distance > 1e-20),
            reverse=True,
        )
        new_centres = [row.features for row in farthest_points[: k - len(stats)]]
        gain = sum(
            row.customers * np.square(row.mean.toArray() - centres[row.nearest]).sum()
            for row in stats
        )
        if not new_centres and (
            not farthest_points
            or gain <= SETTLED_GAIN * sum(row.inertia for row in stats)
        ):
            return [
                Cluster(row.customers, row.inertia, centres[row.nearest].tolist())
                for row in stats
            ]
        centres = np.array([*(row.mean.toArray() for row in stats), *new_centres])
    raise RuntimeError(f"k-means has not settled after {MAX_REPAIRS} further passes.")


def _repartition_if_oversized(matrix: DataFrame) -> DataFrame:
    """Repartition if any partition is too large, since partitions are sized before encoding widens the rows."""
    partition_sizes_df = matrix.groupBy(F.spark_partition_id()).agg(
        F.sum(F.size("features")).alias("entries")
    )
    max_entries, total_entries = partition_sizes_df.agg(
        F.max("entries"), F.sum("entries")
    ).first()
    if max_entries <= MAX_TASK_ENTRIES:
        return matrix
    # Round-robin partitioning is only approximately even, so target half the limit.
    return matrix.repartition(
        max(
            math.ceil(2 * total_entries / MAX_TASK_ENTRIES),
            get_parallelism(matrix.sparkSession),
        )
    )


def _collect_cluster_stats(matrix: DataFrame, centres: np.ndarray) -> list[Row]:
    def assign_clusters(rows: np.ndarray) -> np.ndarray:
        nearest = squared_distances(rows, centres).argmin(axis=1)
        return np.column_stack(
            [nearest, np.square(rows - centres[nearest]).sum(axis=1)]
        )

    assigned_df = matrix.select(
        "features",
        apply_to_features(matrix.sparkSession, assign_clusters, "array<double>").alias(
            "match"
        ),
    )
    stats_df = assigned_df.groupBy(F.expr("CAST(match[0] AS int) AS nearest")).agg(
        F.count("*").alias("customers"),
        F.expr("sum(match[1]) AS inertia"),
        Summarizer.mean(array_to_vector("features")).alias("mean"),
        F.expr("max(struct(match[1] AS squared_distance, features)) AS farthest"),
    )
    return sorted(stats_df.collect(), key=lambda row: row.nearest)
