"""Tests for jointly fitting, scoring and ranking all candidates in a hyperparameter search."""

import numpy as np
import pytest

from staywise.models import logistic
from staywise.models.base import TrainingSet
from tests.support import fit_reference_logistic_regression
from tests.test_trees import make_noisy_dataset, make_training_set


def test_warm_start_from_sample_converges_to_full_data_optimum(spark, monkeypatch):
    monkeypatch.setattr(logistic, "STARTING_ROWS", 200)
    matrix, labels = make_noisy_dataset(1000)
    base_set = make_training_set(spark, matrix, labels)
    c_values = (0.01, 10.0)
    df = base_set.rows.selectExpr(
        "*", "named_struct('slots', sequence(0, 5), 'values', features) AS sparse"
    )
    models = logistic.fit_logistic_path(
        TrainingSet(df, base_set.sizes, base_set.width), [{"c": c} for c in c_values]
    )
    scored_pdf = logistic.score_logistic_path(df, models).toPandas()
    for c, scores in zip(c_values, np.stack(scored_pdf.scores).T):
        reference_predict = fit_reference_logistic_regression(
            matrix, labels.astype(int), c
        )
        assert np.allclose(
            scores, reference_predict(np.stack(scored_pdf.features)), rtol=1e-4
        )
