"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step consists of a per-node minimum, which Spark partially aggregates, and a join, whose skewed partitions Spark
splits when one node has most of the edges. A node's neighbours are never collected in a single task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.staging import checkpoint_and_free_shuffles


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable node id. Component roots are omitted.

    ``input_edges`` has two columns of node ids. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = input_edges.toDF("one", "other").where(F.col("one") != F.col("other"))
    edges = checkpoint_and_free_shuffles(
        valid_edges.select(F.greatest("one", "other"), F.least("one", "other"))
        .toDF("high", "low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_and_free_shuffles(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of connected rows within one task. ``labels`` maps each row to the first row of its set."""
    labels = labels.copy()
    while len(unmerged := np.flatnonzero(labels[left] != labels[right])):
        roots = labels[left[unmerged]], labels[right[unmerged]]
        left = np.maximum(*roots)
        right = np.minimum(*roots)
        np.minimum.at(labels, left, right)
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(_min_neighbours(edges, "high"), "high")
        .select(source_node, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = (
        edges.select("high", F.lit(True))
        .union(edges.select("low", F.lit(False)))
        .toDF("node", "points")
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.where(F.col("points") & (F.col("edges") > 1)).count() == 0
