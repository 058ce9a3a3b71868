"""Class-weighted logistic regression with an L2 penalty.

The feature matrix has collinear and rare columns, on which Spark ML's L-BFGS takes hundreds of passes and with
a weak penalty still stops short of the optimum. Newton's method converges in about ten, and each pass is shared
by all penalties in a hyperparameter search. Rows and Hessians are both sparse: a Hessian only has entries for
co-occurring columns, so an input with thousands of distinct values needs thousands of entries, not millions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.hashing import random_fraction
from staywise.functions.matrices import apply_to_features, sigmoid, to_matrix
from staywise.functions.sqltext import double, double_array
from staywise.models.base import TrainingSet
from staywise.models.blocks import cached_blocks, total
from staywise.operators.background import Background
from staywise.sources.releases import Release

BLOCK_ROWS = 1024
MAX_PASSES = 100
STEP_TOLERANCE = 1e-3
SOLVER_TOLERANCE = 1e-7

# Size of the class-balanced sample used to warm-start Newton's method on datasets several times larger.
# The solver still runs to convergence on the full dataset, but needs fewer passes over it.
STARTING_ROWS = 100_000

# Per-model loss, gradient and sparse Hessian values, followed by the flat indices of those values.
Derivatives = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LinearModel:
    """Models the log-odds of churn as a weighted sum of the features."""

    coefficients: np.ndarray
    intercept: float

    @classmethod
    def load(cls, release: Release) -> "LinearModel":
        params = release.read_json("classifier")
        return cls(np.array(params["coefficients"]), params["intercept"])

    def save(self, release: Release) -> None:
        release.write_json(
            "classifier",
            {"coefficients": self.coefficients.tolist(), "intercept": self.intercept},
        )

    def score(self, rows: DataFrame) -> DataFrame:
        weights = double_array(self.coefficients)
        terms = f"zip_with(sparse.slots, sparse.values, (slot, value) -> value * {weights}[slot])"
        log_odds = f"aggregate({terms}, {double(self.intercept)}, (total, term) -> total + term)"
        return rows.selectExpr("*", f"1 / (1 + exp(-{log_odds})) AS churn_probability")

    def explain(self, rows: DataFrame, background: Background) -> DataFrame:
        """Score rows and add Shapley values in log-odds: weight * (value - background mean) for each feature."""
        weights = double_array(self.coefficients)
        means = double_array(background.mean)
        impacts = f"transform(features, (value, slot) -> {weights}[slot] * (value - {means}[slot]))"
        base_value = double(self.intercept + self.coefficients @ background.mean)
        return self.score(rows).selectExpr(
            "*", f"{impacts} AS impacts", f"{base_value} AS base_value"
        )


def fit_logistic(training: TrainingSet, c: float = 1.0) -> LinearModel:
    """Minimise half the squared coefficients plus ``c`` times the balanced log loss; the intercept is unpenalised."""
    return fit_logistic_path(training, [{"c": c}])[0]


def fit_logistic_path(
    training: TrainingSet, settings: Sequence[dict]
) -> list[LinearModel]:
    """Fit one model per value of ``c``, as in ``fit_logistic``, sharing each pass over the data."""
    penalties = np.append(np.ones(training.width), 0) / np.array(
        [[params["c"]] for params in settings]
    )
    df, start = training.balanced(), np.zeros_like(penalties)
    if training.sizes.total >= 4 * STARTING_ROWS:
        sample_rate = F.least(
            F.col("weight") * STARTING_ROWS / training.sizes.total, F.lit(1.0)
        )
        sample_df = df.where(random_fraction("customer_id", "start") < sample_rate)
        start = _minimise(
            sample_df.withColumn("weight", F.col("weight") / sample_rate),
            penalties,
            start,
        )
    return [
        LinearModel(weights[:-1], float(weights[-1]))
        for weights in _minimise(df, penalties, start)
    ]


def score_logistic_path(rows: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Add a ``scores`` array column with each model's churn probability."""
    coefficients = np.column_stack([model.coefficients for model in models])
    intercepts = np.array([model.intercept for model in models])

    def predict_proba(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return sigmoid(
            sum(
                (
                    value[:, None] * coefficients[idx]
                    for value, idx in zip(values.T, indices.T)
                ),
                intercepts,
            )
        )

    scores = apply_to_features(
        rows.sparkSession,
        predict_proba,
        "array<double>",
        "sparse.slots",
        features="sparse.values",
    )
    return rows.withColumn("scores", scores)


def _minimise(rows: DataFrame, penalties: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Return the optimal weights (intercept last) for each row of ``penalties``."""
    weights = start.copy()
    steps = np.zeros_like(penalties)
    best_objective = np.full(len(penalties), np.inf)
    active = np.arange(len(penalties))
    to_block = partial(_batch_to_block, penalties.shape[1] - 1)
    with cached_blocks(
        rows.select("sparse.*", "label", "weight"), to_block, BLOCK_ROWS
    ) as blocks:
        for _ in range(MAX_PASSES):
            current, ridge = weights[active], penalties[active]
            loss, gradient, hessian, flat_idx = total(
                blocks, partial(_compute_derivatives, current), _add_derivatives
            )
            objective = loss + (ridge * np.square(current)).sum(axis=1) / 2
            overshot = (objective > best_objective[active] * (1 + 1e-12))[:, None]
            step = np.where(
                overshot,
                steps[active] / 2,
                _solve_newton_steps(
                    hessian, flat_idx, ridge, gradient + ridge * current
                ),
            )
            weights[active] += np.where(overshot, step, -step)
            steps[active], best_objective[active] = step, np.minimum(
                objective, best_objective[active]
            )
            active = active[np.abs(step).max(axis=1) > STEP_TOLERANCE]
            if not len(active):
                return weights
    raise RuntimeError(
        f"The logistic regression has not converged after {MAX_PASSES} passes."
    )


def _batch_to_block(width: int, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the batch's used columns (including the intercept), block-local indices, values, labels and weights."""
    indices = np.column_stack([to_matrix(batch["slots"]), np.full(len(batch), width)])
    used_columns, local_idx = np.unique(indices, return_inverse=True)
    values = np.column_stack([to_matrix(batch["values"]), np.ones(len(batch))])
    local_idx = local_idx.astype(np.min_scalar_type(len(used_columns)))
    return (
        used_columns,
        local_idx,
        values,
        batch["label"].to_numpy(),
        batch["weight"].to_numpy(),
    )


def _compute_derivatives(
    weights: np.ndarray, block: tuple[np.ndarray, ...]
) -> Derivatives:
    used_columns, local_idx, values, label, sample_weight = block
    matrix = np.zeros((len(label), len(used_columns)))
    np.put_along_axis(matrix, local_idx, values, axis=1)
    nonzero_mask = (matrix != 0).astype(np.float32)
    row_idx, col_idx = np.nonzero(nonzero_mask.T @ nonzero_mask)

    log_odds = weights[:, used_columns] @ matrix.T
    probabilities = sigmoid(log_odds)
    gradient = np.zeros_like(weights)
    gradient[:, used_columns] = (sample_weight * (probabilities - label)) @ matrix
    scaled = (
        matrix * scale[:, None]
        for scale in np.sqrt(sample_weight * probabilities * (1 - probabilities))
    )
    hessian = np.array([(rows.T @ rows)[row_idx, col_idx] for rows in scaled])
    loss = (np.logaddexp(0, log_odds) - label * log_odds) @ sample_weight
    return (
        loss,
        gradient,
        hessian,
        used_columns[row_idx] * weights.shape[1] + used_columns[col_idx],
    )


def _add_derivatives(these: Derivatives, those: Derivatives) -> Derivatives:
    if np.array_equal(these[3], those[3]):
        return these[0] + those[0], these[1] + those[1], these[2] + those[2], these[3]
    flat_idx = np.concatenate([these[3], those[3]])
    order = np.argsort(flat_idx, kind="stable")
    group_starts = np.flatnonzero(np.diff(flat_idx[order], prepend=-1))
    hessian = np.add.reduceat(
        np.hstack([these[2], those[2]])[:, order], group_starts, axis=1
    )
    return (
        these[0] + those[0],
        these[1] + those[1],
        hessian,
        flat_idx[order[group_starts]],
    )


def _solve_newton_steps(
    hessian: np.ndarray, flat_idx: np.ndarray, ridge: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for each model's Newton step using conjugate gradients with a Jacobi (diagonal) preconditioner."""
    row, column = np.divmod(flat_idx, gradient.shape[1])
    row_starts = np.flatnonzero(np.diff(row, prepend=-1))
    diagonal = ridge.copy()
    diagonal[:, row[row == column]] += hessian[:, row == column]

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.maximum(
            (left * right).sum(axis=1, keepdims=True), np.finfo(float).tiny
        )

    step = np.zeros_like(gradient)
    residual = gradient.copy()
    direction = gradient / diagonal
    sq_norm = dot(residual, direction)
    tolerance = sq_norm * SOLVER_TOLERANCE**2
    for _ in range(20 * gradient.shape[1]):
        if (sq_norm <= tolerance + np.finfo(float).tiny).all():
            break
        hessian_product = ridge * direction
        hessian_product[:, row[row_starts]] += np.add.reduceat(
            hessian * direction[:, column], row_starts, axis=1
        )
        step_size = sq_norm / dot(direction, hessian_product) * (sq_norm > tolerance)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        prev_sq_norm = sq_norm
        sq_norm = dot(residual, residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return step
