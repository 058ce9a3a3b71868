"""A support vector classifier with an RBF kernel and calibrated probabilities.

The full kernel matrix is quadratic in the row count. Each row is instead mapped to its similarities to a
fixed number of landmark rows (the Nystroem method; Williams and Seeger, 2001), and a linear classifier is
fitted to the mapped features. These are many times larger than the input, so they are only materialized for
small datasets, which are fitted with Spark ML. For large datasets they are recomputed once per pass and shared
by the main model and the calibration models.
"""

from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.ml.classification import LinearSVC, LinearSVCModel, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.matrices import (
    in_chunks,
    apply_to_features,
    sigmoid,
    squared_distances,
)
from staywise.models.base import TrainingSet, to_spark_ml_input
from staywise.models.hinge import fit_hinge
from staywise.operators.background import Background, sample_points
from staywise.operators.shapley import explain_with_local_model
from staywise.session import run_in_parallel
from staywise.sources.releases import Release
from staywise.sources.scratch import materialize

LANDMARKS = 256
TOLERANCE = 1e-3

# Mapped features are materialized up to this many entries (32 MB).
MAX_STORED_ENTRIES = 4_000_000

_FLATTEST_LINK = 1e-3


@dataclass(frozen=True)
class KernelSvm:
    """An SVM whose margin is a weighted sum of kernel values, mapped to a probability by an increasing logistic link."""

    landmarks: np.ndarray
    gamma: float
    coefficients: np.ndarray
    intercept: float
    link_slope: float = 1.0
    link_offset: float = 0.0

    @classmethod
    def load(cls, release: Release) -> "KernelSvm":
        params = release.read_json("classifier")
        return cls(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in params.items()
            }
        )

    def save(self, release: Release) -> None:
        release.write_json(
            "classifier",
            {name: np.asarray(value).tolist() for name, value in asdict(self).items()},
        )

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        sums = in_chunks(
            lambda chunk: _rbf_kernel(chunk, self.landmarks, self.gamma)
            @ self.coefficients,
            matrix,
            512,
        )
        # Floating-point error depends on a row's position in its batch, so round to give identical rows equal scores.
        return (sums + self.intercept).round(9)

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        return sigmoid(self.link_slope * self.margins(matrix) + self.link_offset)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``margin`` (positive values indicate churn) and ``churn_probability`` columns."""
        log_odds = F.col("margin") * self.link_slope + self.link_offset
        margins_df = rows.withColumn(
            "margin", apply_to_features(rows.sparkSession, self.margins, "double")
        )
        return margins_df.withColumn("churn_probability", 1 / (1 + F.exp(-log_odds)))

    def explain(self, rows: DataFrame, background: Background) -> DataFrame:
        return explain_with_local_model(
            self.score(rows), self.probabilities, background
        )


def fit_svm(
    training: TrainingSet,
    c: float = 1.0,
    gamma: float | None = None,
    calibrate: bool = True,
    landmark_rows: int = LANDMARKS,
) -> KernelSvm:
    """Fit an SVM with balanced class weights. ``gamma`` defaults to 1 / (columns * variance of all matrix entries).

    Calibration fits an unweighted logistic link to out-of-fold margins, using the ``fold`` column (Platt, 1999).
    A hyperparameter search can skip it with ``calibrate=False``, since it does not affect ranking. All rows are
    used for training; more ``landmark_rows`` improve the kernel approximation, at proportional cost.
    """
    if gamma is None:
        variance = (
            training.rows.selectExpr("explode(features) AS entry")
            .agg(F.var_pop("entry"))
            .first()[0]
        )
        gamma = 1 / (training.width * variance) if variance else 1.0
    landmarks = sample_points(training.rows, landmark_rows, "landmarks")
    eigenvalues, eigenvectors = np.linalg.eigh(_rbf_kernel(landmarks, landmarks, gamma))
    above_cutoff = eigenvalues > 1e-8 * eigenvalues.max()
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    fit = (
        _fit_materialized
        if training.sizes.total * whitening.shape[1] <= MAX_STORED_ENTRIES
        else _fit_in_passes
    )
    return fit(training, landmarks, gamma, whitening, c, calibrate)


def _fit_in_passes(
    training: TrainingSet,
    landmarks: np.ndarray,
    gamma: float,
    whitening: np.ndarray,
    c: float,
    calibrate: bool,
) -> KernelSvm:
    df = training.balanced()
    map_features = partial(_rbf_kernel, landmarks=landmarks, gamma=gamma)
    folds = (
        sorted(row.fold for row in df.select("fold").distinct().collect())
        if calibrate
        else []
    )
    coefficients, intercepts = fit_hinge(df, map_features, whitening, c, folds)
    svm = KernelSvm(landmarks, gamma, coefficients[0], float(intercepts[0]))
    if not calibrate:
        return svm

    def compute_oof_margins(matrix: np.ndarray, fold: np.ndarray) -> np.ndarray:
        margins = (
            in_chunks(lambda chunk: map_features(chunk) @ coefficients.T, matrix, 512)
            + intercepts
        )
        return np.take_along_axis(
            margins, 1 + np.searchsorted(folds, fold)[:, None], axis=1
        )

    margins_df = df.withColumn(
        "features",
        apply_to_features(training.spark, compute_oof_margins, "array<double>", "fold"),
    )
    return _calibrate(
        svm,
        materialize(margins_df.select("features", "label", "weight")),
        training.sizes.total,
    )


def _fit_materialized(
    training: TrainingSet,
    landmarks: np.ndarray,
    gamma: float,
    whitening: np.ndarray,
    c: float,
    calibrate: bool,
) -> KernelSvm:
    def map_features(rows: np.ndarray) -> np.ndarray:
        return _rbf_kernel(rows, landmarks, gamma) @ whitening

    mapped_col = apply_to_features(training.spark, map_features, "array<double>")
    mapped_df = materialize(
        to_spark_ml_input(
            training.balanced().withColumn("features", mapped_col),
            whitening.shape[1],
            "fold",
        )
    )
    fold_weights = (
        dict(mapped_df.groupBy("fold").sum("weight").collect()) if calibrate else {}
    )
    total = training.sizes.total
    fold_fits = [
        partial(_held_out_margins, mapped_df, fold, c * (total - weight))
        for fold, weight in fold_weights.items()
    ]
    model, *margin_dfs = run_in_parallel(
        training.spark, [partial(_fit_linear, mapped_df, c * total), *fold_fits]
    )
    svm = KernelSvm(
        landmarks, gamma, whitening @ model.coefficients.toArray(), model.intercept
    )
    return (
        _calibrate(svm, reduce(DataFrame.union, margin_dfs), total)
        if calibrate
        else svm
    )


def _rbf_kernel(rows: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    exponents = squared_distances(rows, landmarks)
    exponents *= -gamma
    return np.exp(exponents, out=exponents)


def _fit_linear(lifted: DataFrame, loss_weight: float) -> LinearSVCModel:
    # Spark averages the hinge loss, so regParam is 1 / (C * sum of weights).
    estimator = LinearSVC(
        featuresCol="vector",
        weightCol="weight",
        regParam=1 / loss_weight,
        standardization=False,
        tol=TOLERANCE,
    )
    return estimator.fit(lifted)


def _held_out_margins(lifted: DataFrame, fold: int, loss_weight: float) -> DataFrame:
    model = _fit_linear(lifted.where(F.col("fold") != fold), loss_weight)
    margin = F.slice(vector_to_array("rawPrediction"), 2, 1)
    return model.transform(lifted.where(F.col("fold") == fold)).select(
        margin.alias("features"), "label", "weight"
    )


def _calibrate(svm: KernelSvm, margins_df: DataFrame, rows: int) -> KernelSvm:
    # An L2 penalty of 1 / rows keeps the slope finite when the margins perfectly separate the classes.
    link = LogisticRegression(featuresCol="vector", regParam=1 / rows).fit(
        to_spark_ml_input(margins_df, 1)
    )
    return replace(
        svm,
        link_slope=max(float(link.coefficients[0]), _FLATTEST_LINK),
        link_offset=link.intercept,
    )
