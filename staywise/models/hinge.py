"""Linear support vector classifiers on mapped features that are too wide to materialize.

The feature map dominates the cost of a pass, so passes are few and shared by all fits. The hinge loss is smoothed
over a shrinking interval, which lets Newton's method minimise it (Chapelle, 2007). Only rows within that interval
contribute to the Hessian.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staywise.functions.matrices import (
    MatrixFunction,
    pack_rows,
    to_matrix,
    unpack_rows,
)
from staywise.models.blocks import cached_blocks, total

BLOCK_ROWS = 2048
MAX_PASSES = 200

# Per stage: the smoothing half-width, and the relative improvement in the objective below which the stage ends.
STAGES = ((2.0, 1.0), (0.5, 1e-2), (0.1, 1e-4), (0.02, 1e-6))

# Each pass also evaluates the loss at these fractions of the last step, so an overshoot can be backtracked immediately.
_LINE_SEARCH_STEPS = np.append(0.5 ** np.arange(8), 0)


class _FitState:
    """Optimiser state for one model: its weights (intercept last) and its most recent step."""

    def __init__(self, held_out: float, size: int):
        self.held_out, self.stage = held_out, 0
        self.weights = np.zeros(size)
        self.step = np.zeros(size)

    def advance(
        self, losses: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        candidates = self.weights - np.outer(1 - _LINE_SEARCH_STEPS, self.step)
        objectives = losses + np.square(candidates[:, :-1]).sum(axis=1) / 2
        if objectives[0] > objectives[-1] * (1 + 1e-12):
            best = objectives[:-1].argmin()
            self.weights, self.step = (
                candidates[best],
                self.step * _LINE_SEARCH_STEPS[best],
            )
            return
        objective_gradient = gradient + np.append(self.weights[:-1], 0)
        # The intercept is unpenalised; its 1 on the diagonal keeps the step finite when the smoothing interval has no rows.
        self.step = -np.linalg.solve(
            hessian + np.eye(len(objective_gradient)), objective_gradient
        )
        self.weights = self.weights + self.step
        if -objective_gradient @ self.step / 2 <= STAGES[self.stage][1] * max(
            objectives[0], 1
        ):
            self.stage, self.step = self.stage + 1, np.zeros_like(objective_gradient)


def fit_hinge(
    rows: DataFrame,
    describe: MatrixFunction,
    basis: np.ndarray,
    c: float,
    folds: Sequence[int] = (),
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise half the squared weights plus ``c`` times the weighted hinge loss on ``describe(features) @ basis``.

    ``rows`` must also have ``label``, ``weight`` and ``fold`` columns. The first model is fitted on all rows, then one
    with each of ``folds`` held out. Returns the models' coefficients for ``describe(features)`` and their intercepts.
    """
    basis = np.pad(basis, (0, 1))
    basis[-1, -1] = 1
    fits = [_FitState(held_out, basis.shape[1]) for held_out in (np.nan, *folds)]
    with cached_blocks(
        rows.select("features", "label", "weight", "fold"), _batch_to_block, BLOCK_ROWS
    ) as blocks:
        for _ in range(MAX_PASSES):
            if not (active := [fit for fit in fits if fit.stage < len(STAGES)]):
                fitted = np.array([basis @ fit.weights for fit in fits])
                return fitted[:, :-1], fitted[:, -1]
            models = [
                (
                    fit.held_out,
                    STAGES[fit.stage][0],
                    basis @ fit.weights,
                    basis @ fit.step,
                )
                for fit in active
            ]
            sums = total(
                blocks,
                partial(_compute_derivatives, describe, models),
                _add_derivatives,
            )
            for fit, (losses, gradient, hessian) in zip(active, sums):
                fit.advance(
                    c * losses, c * gradient @ basis, c * basis.T @ hessian @ basis
                )
    raise RuntimeError(
        f"The support vector classifier has not converged after {MAX_PASSES} passes."
    )


def _batch_to_block(batch: pa.RecordBatch) -> tuple:
    signs = (2 * batch["label"].to_numpy() - 1).astype(np.int8)
    return (
        pack_rows(to_matrix(batch["features"])),
        signs,
        batch["weight"].to_numpy(),
        batch["fold"].to_numpy(),
    )


def _compute_derivatives(
    describe: MatrixFunction, models: list[tuple], block: tuple
) -> list[tuple]:
    """Compute each model's line search losses, and its gradient and Hessian at the current weights."""
    packed, signs, weights, folds = block
    design_matrix = np.column_stack(
        [describe(unpack_rows(packed)), np.ones(len(signs))]
    )
    held_out, smoothing, coefficients, steps = map(np.array, zip(*models))
    train_weights, smoothing = (
        weights * (folds != held_out[:, None]),
        smoothing[:, None],
    )
    slacks = 1 - signs * (coefficients @ design_matrix.T)
    margin_deltas = signs * (steps @ design_matrix.T)

    def compute_loss(slack: np.ndarray) -> np.ndarray:
        smoothing_term = np.square(np.maximum(smoothing - np.abs(slack), 0)) / (
            4 * smoothing
        )
        return (train_weights * (np.maximum(slack, 0) + smoothing_term)).sum(axis=1)

    losses = np.column_stack(
        [
            compute_loss(slacks + (1 - fraction) * margin_deltas)
            for fraction in _LINE_SEARCH_STEPS
        ]
    )
    gradients = (
        -(train_weights * signs * np.clip((slacks + smoothing) / (2 * smoothing), 0, 1))
        @ design_matrix
    )
    curvatures = train_weights * (np.abs(slacks) < smoothing) / (2 * smoothing)
    scaled = (
        design_matrix[curvature > 0] * np.sqrt(curvature[curvature > 0, None])
        for curvature in curvatures
    )
    return list(zip(losses, gradients, (rows.T @ rows for rows in scaled)))


def _add_derivatives(these: list[tuple], those: list[tuple]) -> list[tuple]:
    return [tuple(map(np.add, *pair)) for pair in zip(these, those)]
