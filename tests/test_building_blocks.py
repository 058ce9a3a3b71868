"""Tests for exact rounding, SQL literals, distributed row numbering and the quantile sketch."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staywise.functions.ratios import divide_half_even, half_up
from staywise.functions.sqltext import double, quoted
from staywise.operators import evaluation
from staywise.operators.ordering import (
    add_random_row_numbers,
    add_row_numbers,
    add_running_totals,
)
from staywise.plans.evaluation import approximate_roc_auc
from staywise.session import run_in_parallel
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import collect_by_key, pairwise_auc, read_parquet_rows


def test_quotients_are_rounded_from_their_exact_value(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-60, 61)
        for denominator in (-8, 3, 8, 40, 200)
    ]
    pairs += [(5 * 10**14 + offset, 10**17) for offset in (-1, 0, 1)]
    columns = F.col("top"), F.col("bottom")
    df = spark.createDataFrame([*pairs, (1, 0)], "top bigint, bottom bigint")
    *results, zero_division_row = df.select(
        half_up(*columns, 2), divide_half_even(*columns, 2)
    ).collect()
    assert tuple(zero_division_row) == (None, None)
    for pair, (half_up_result, half_even_result) in zip(pairs, results):
        exact = Fraction(*pair)
        assert (
            half_up_result
            == math.copysign(math.floor(abs(exact) * 100 + Fraction(1, 2)), exact) / 100
        )
        assert half_even_result == float(round(exact, 2))


def test_sql_literals_round_trip(spark):
    strings = [*EDGE_CASE_STRINGS, "';--", "\\'", "\0", "a\nb", "%_"]
    numbers = [0.1 + 0.2, -1e-300, 1e22]
    assert (
        list(
            spark.range(1)
            .selectExpr(*map(quoted, strings), *map(double, numbers))
            .first()
        )
        == strings + numbers
    )


def test_running_totals_span_partitions_and_reset_per_group(spark, like_a_cluster):
    key_expr = "IF(id % 3 = 0, 'hot', CAST(id % 40 AS string)) AS key"
    df = spark.range(3000).selectExpr("id", key_expr, "id % 7 AS amount")
    result = (
        add_running_totals(df, ["key"], [F.desc("id")], ["amount"])
        .toPandas()
        .sort_values("id", ascending=False)
    )
    assert len(result) == 3000
    assert (result.running_amount == result.groupby("key").amount.cumsum()).all()
    assert (result.total_amount == result.groupby("key").amount.transform("sum")).all()


def test_row_numbers_are_consecutive_with_skewed_sort_key(spark, like_a_cluster):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 5, id % 11) AS loss")
    result = add_row_numbers(df, [F.desc("loss"), "id"], "priority").toPandas()
    assert list(
        result.sort_values(["loss", "id"], ascending=[False, True]).priority
    ) == list(range(1, 3001))


def test_random_row_numbers_are_independent_of_partition_count(spark):
    small_result, large_result = (
        collect_by_key(
            add_random_row_numbers(spark.range(500), [], "id", "draw", size), "id"
        )
        for size in (1, 10**12)
    )
    assert small_result == large_result
    assert sorted(row["draw"] for row in small_result.values()) == list(range(1, 501))


def test_approx_auc_stays_within_error_bound_for_clustered_and_tied_scores(spark):
    rng = np.random.default_rng(5)
    labels = (rng.random(120_000) < 0.25).astype(int)
    signal = 1 / (1 + np.exp(-rng.normal(labels)))
    scores_by_model = {
        "smooth": signal,
        "bunched": 0.5 + signal * 1e-10,
        "tied": signal.round(1),
        "one third tied": np.where(rng.random(len(labels)) < 1 / 3, 0.6, signal),
        "constant": np.zeros(len(labels)),
    }
    table = pa.concat_tables(
        pa.table(
            {
                "model": [name] * len(labels),
                "score": scores_by_model[name],
                "churn_flag": labels,
            }
        )
        for name in scores_by_model
    )
    estimates = collect_by_key(
        evaluation.approx_roc_auc(
            spark.createDataFrame(table).repartition(16), ["model"]
        ),
        "model",
    )
    for name, scores in scores_by_model.items():
        assert estimates[name]["roc_auc"] == pytest.approx(
            pairwise_auc(labels, scores), abs=0.0006
        )


def test_approx_auc_matches_exact_auc_on_backtest(spark, medium):
    backtest_rows = read_parquet_rows(medium, "backtest_scores")
    valid_rows = [
        row
        for row in backtest_rows
        if row["score"] is not None and 0 <= row["score"] <= 1
    ]
    estimates = collect_by_key(approximate_roc_auc(spark, medium), "model_name")
    assert set(estimates) == {row["model_name"] for row in valid_rows}
    for name, estimate in estimates.items():
        labels, scores = zip(
            *(
                (row["churn_flag"], row["score"])
                for row in valid_rows
                if row["model_name"] == name
            )
        )
        assert (estimate["churners"], estimate["retained"]) == (
            sum(labels),
            labels.count(0),
        )
        assert estimate["roc_auc"] == pytest.approx(
            pairwise_auc(labels, scores), abs=0.001
        )


def test_approx_auc_is_null_for_single_class(spark):
    df = spark.createDataFrame(
        [("m", 0.3, 0)], "model string, score double, churn_flag int"
    )
    assert tuple(evaluation.approx_roc_auc(df, ["model"]).first()) == ("m", 0, 1, None)


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(
        spark, [spark.range(size).count for size in range(12)]
    ) == list(range(12))
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [spark.range(1).count, lambda: 1 / 0])
