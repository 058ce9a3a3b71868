"""Tests for neighbour indexing and feature scaling without expensive per-row operations."""

import math
from fractions import Fraction
from statistics import mean, pvariance

import numpy as np

from staywise.operators import neighbours
from staywise.operators.encoding import InputSummary
from staywise.operators.neighbours import NeighbourIndex
from staywise.schema import NUMERIC_INPUTS, TEXT_INPUTS
from tests.test_neighbours import (
    assert_same_neighbours,
    brute_force_neighbours,
    make_points_df,
)


def test_index_stores_points_in_batches(spark):
    index = NeighbourIndex.build(
        make_points_df(spark, np.random.default_rng(0).normal(size=(2000, 3))),
        5,
        cell_rows=200,
    )
    assert index.parcels.count() <= 20 and index.points.count() == 2000


def test_duplicate_points_across_batches_are_pruned_to_lowest_ids(
    spark, configured, monkeypatch
):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(neighbours, "SPLIT_ROWS", 50)
    points = np.zeros((1000, 2))
    points[::25] = np.random.default_rng(0).normal(size=(40, 2))
    index = NeighbourIndex.build(
        make_points_df(spark, points).sortWithinPartitions(
            "customer_id", ascending=False
        ),
        3,
        8,
    )
    assert len(index.levels) == 2 and index.points.count() <= 48
    neighbours_df = index.search(
        make_points_df(spark, points[:60]), "customer_id", skip_self=True
    )
    assert_same_neighbours(
        neighbours_df, brute_force_neighbours(points[:60], points, 3, skip_self=True)
    )


def test_scaling_is_exact_for_extreme_values(spark):
    values = ["99999999.9999", "-2147483648", "-1234.5678"]
    value_expr = f"array({', '.join(f'{value}D' for value in values)})[id % 3]"
    input_exprs = [f"{value_expr} AS {name}" for name in NUMERIC_INPUTS] + [
        f"'No' AS {name}" for name in TEXT_INPUTS
    ]
    df = spark.range(0, 150_000, 1, 1).selectExpr(
        "int(id % 2) AS churn_flag", *input_exprs
    )
    column = InputSummary.of(df).fit_encoder().columns[0]
    exact_values = list(map(Fraction, values))
    assert (column.center, column.spread) == (
        float(mean(exact_values)),
        math.sqrt(pvariance(exact_values)),
    )
