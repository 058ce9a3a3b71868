"""Estimate Shapley values for a black-box model by sampling feature permutations.

Each permutation starts from a background row and substitutes the customer's values one feature at a time;
each change in score is attributed to that feature (Strumbelj and Kononenko, 2014). The last step equals the
customer's row, so the impacts are exactly additive. Every permutation is also evaluated in reverse
(antithetic sampling), which cancels the error from all pairwise feature interactions.

Each customer uses ``starts`` background rows rather than all of them, drawn by systematic sampling over
their cumulative weights. Sampling is seeded by the feature values, so identical inputs get identical explanations.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.functions.hashing import mix, random_fraction
from staywise.functions.matrices import (
    MatrixFunction,
    in_chunks,
    apply_to_features,
    squared_distances,
)
from staywise.operators.background import Background, sample_points
from staywise.session import create_local_df, repartition_for_parallelism
from staywise.settings import SEED
from staywise.sources.scratch import materialize

CANDIDATE_ROWS = 1_000
BACKGROUND_SIZE = 6
DRAWS_PER_CUSTOMER = 6

# A permutation generates up to one intermediate row per feature; this caps their total entries held in memory.
_MAX_ENTRIES_PER_BATCH = 8_000_000


def select_background(
    sample: np.ndarray, predict: MatrixFunction, background_size: int = BACKGROUND_SIZE
) -> Background:
    """Select a small subset of rows that represents the sample's feature values and scores.

    Rows are selected greedily to match the sample's mean similarity to every row (kernel herding).
    """
    vectors = np.column_stack([sample, predict(sample)])
    vectors = (vectors - vectors.mean(axis=0)) / np.maximum(vectors.std(axis=0), 1e-12)
    vectors[:, -1] *= np.sqrt(sample.shape[1]) / 2
    distances = squared_distances(vectors, vectors)
    similarity = np.exp(-distances / max(distances.mean(), 1e-12))
    selected = []
    for _ in range(background_size):
        selected.append(
            (
                similarity.mean(axis=1)
                - similarity[:, selected].sum(axis=1) / (len(selected) + 1)
            ).argmax()
        )
    return Background.evenly(sample[selected])


def explain_with_local_model(
    rows: DataFrame,
    predict: MatrixFunction,
    background: Background,
    starts: int = DRAWS_PER_CUSTOMER,
) -> DataFrame:
    """Add ``impacts`` and ``base_value`` for a model given as a function from a feature matrix to scores."""
    estimate = partial(
        _estimate_shapley_values, predict=predict, background=background, starts=starts
    )
    background_scores = predict(background.points)
    compute_impacts = partial(
        in_chunks,
        estimate,
        rows=max(_MAX_ENTRIES_PER_BATCH // background.points.shape[1] ** 2, 1),
    )

    def compute_base_values(matrix: np.ndarray) -> np.ndarray:
        return (
            _sample_background_weights(matrix, background, starts) @ background_scores
        )

    return rows.withColumns(
        {
            "impacts": apply_to_features(
                rows.sparkSession, compute_impacts, "array<double>"
            ),
            "base_value": apply_to_features(
                rows.sparkSession, compute_base_values, "double"
            ),
        }
    )


def explain_with_distributed_model(
    rows: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    background: Background,
    starts: int = DRAWS_PER_CUSTOMER,
) -> DataFrame:
    """Add ``impacts`` and ``base_value`` for a model whose scoring is itself a Spark job.

    Each permutation step becomes a row, ``score`` adds its ``churn_probability``, and a window over each
    permutation computes the marginal contributions. Steps that leave the features unchanged are skipped.
    """
    bounds = _scale_cumulative_weights(background, starts).tolist()
    permutation_rows = [
        (
            permutation_id,
            bounds[point_idx],
            bounds[point_idx + 1],
            baseline.tolist(),
            order.tolist(),
            order.argsort().tolist(),
        )
        for permutation_id, (point_idx, baseline, order) in enumerate(
            _iter_permutations(background)
        )
    ]
    schema = "walk int, low double, high double, start array<double>, slots array<int>, step_of array<int>"
    permutations = (
        create_local_df(rows.sparkSession, permutation_rows, schema)
        .selectExpr("collect_list(struct(*))")
        .scalar()
    )
    keyed_df = materialize(
        rows.withColumn("explained_row", F.monotonically_increasing_id())
    )
    steps_df = (
        keyed_df.select(
            "explained_row", F.col("features").alias("own"), permutations.alias("walks")
        )
        .select(
            "explained_row",
            "own",
            random_fraction("own", "starts").alias("draw"),
            F.inline("walks"),
        )
        .withColumn(
            "weight", F.expr(f"(floor(high + draw) - floor(low + draw)) / {2 * starts}")
        )
        .where("weight > 0")
        .selectExpr("*", "posexplode(concat(array(-1), slots)) AS (step, slot)")
        .where("step = 0 OR get(own, slot) != get(start, slot)")
        .withColumn(
            "features",
            F.expr(
                "transform(own, (value, at) -> IF(step_of[at] < step, value, start[at]))"
            ),
        )
        .select("explained_row", "walk", "weight", "step", "slot", "features")
    )
    previous_score = F.lag("churn_probability", 1, 0.0).over(
        Window.partitionBy("explained_row", "walk").orderBy("step")
    )
    contributions_df = (
        score(steps_df)
        .drop("features")
        .repartition("explained_row")
        .withColumn(
            "credit", F.col("weight") * (F.col("churn_probability") - previous_score)
        )
        .groupBy("explained_row", "slot")
        .agg(F.sum("credit").alias("credit"))
        .groupBy("explained_row")
        .agg(F.expr("map_from_entries(collect_list(struct(slot, credit))) AS credits"))
    )
    impacts_sql = f"transform(sequence(0, {background.points.shape[1] - 1}), slot -> coalesce(credits[slot], 0)) AS impacts"
    return keyed_df.join(contributions_df, "explained_row").selectExpr(
        *rows.columns, impacts_sql, "credits[-1] AS base_value"
    )


def explain_population(
    matrix: DataFrame,
    predict: MatrixFunction,
    num_features: int,
    background_size: int = BACKGROUND_SIZE,
    candidate_rows: int = CANDIDATE_ROWS,
) -> DataFrame:
    """Add ``impacts`` and ``base_value``, using the whole population as the background.

    Permutations start from a few representative rows. Over the whole population each feature's exact
    impacts average 0, so the mean estimate is purely sampling bias from those rows. Shifting it into
    ``base_value`` removes the bias, preserves each row's sum, and makes ``base_value`` the exact mean score.
    """
    sample = sample_points(matrix, candidate_rows, "background")
    background = select_background(
        sample if len(sample) else np.zeros((1, num_features)), predict, background_size
    )
    explained_df = materialize(
        explain_with_local_model(
            repartition_for_parallelism(matrix), predict, background, background_size
        )
    )
    bias = explained_df.selectExpr(
        f"array({', '.join(f'avg(impacts[{slot}])' for slot in range(num_features))})"
    ).scalar()
    corrected_cols = {
        "impacts": F.expr("zip_with(impacts, bias, (impact, error) -> impact - error)"),
        "base_value": F.expr(
            "aggregate(bias, base_value, (total, error) -> total + error)"
        ),
    }
    return (
        explained_df.withColumn("bias", bias).withColumns(corrected_cols).drop("bias")
    )


def _scale_cumulative_weights(background: Background, starts: int) -> np.ndarray:
    """Return the cumulative weights, scaled so that the sampling interval is 1."""
    return (np.append(0, np.cumsum(background.weights)) * starts).round(9)


def _sample_background_weights(
    matrix: np.ndarray, background: Background, starts: int
) -> np.ndarray:
    """Return the fraction of each row's draws that selected each background point, with shape (rows, points)."""
    row_hashes = mix(
        np.ascontiguousarray(matrix).view(np.uint64)
        + np.arange(matrix.shape[1], dtype=np.uint64)
    ).sum(axis=1)
    return (
        np.diff(
            np.floor(
                _scale_cumulative_weights(background, starts)
                + (row_hashes[:, None] >> 32) / 2**32
            )
        )
        / starts
    )


def _iter_permutations(
    background: Background,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (background index, background row, feature order) for each permutation; the same for every customer."""
    rng = np.random.default_rng(SEED)
    for point_idx, baseline in enumerate(background.points):
        order = rng.permutation(len(baseline))
        yield point_idx, baseline, order
        yield point_idx, baseline, order[::-1]


def _estimate_shapley_values(
    matrix: np.ndarray, predict: MatrixFunction, background: Background, starts: int
) -> np.ndarray:
    columns = np.ascontiguousarray(matrix.T)
    impacts = np.zeros_like(columns)
    weights = _sample_background_weights(matrix, background, starts).T / 2
    for point_idx, baseline, order in _iter_permutations(background):
        # Score all steps of the permutation in one call, with the baseline row first.
        steps, row_indices = np.nonzero(
            (columns[order] != baseline[order, None]) & (weights[point_idx] > 0)
        )
        step_offsets = steps.searchsorted(np.arange(len(order) + 1))
        step_inputs = np.empty((len(baseline), len(row_indices) + 1))
        for slot, start in zip(order, step_offsets):
            step_inputs[slot, : start + 1] = baseline[slot]
            columns[slot].take(
                row_indices[start:], out=step_inputs[slot, start + 1 :], mode="wrap"
            )
        scores = predict(step_inputs.T)
        previous_scores = np.full(len(matrix), scores[0])
        for slot, start, end in zip(order, step_offsets, step_offsets[1:]):
            changed_rows = row_indices[start:end]
            current_scores = scores[start + 1 : end + 1]
            impacts[slot, changed_rows] += weights[point_idx, changed_rows] * (
                current_scores - previous_scores[changed_rows]
            )
            previous_scores[changed_rows] = current_scores
    return impacts.T
