"""Tests for SVM training when the kernel features are too large to materialize."""

import numpy as np
import pytest

from staywise.models import svm
from staywise.models.base import TrainingSet
from tests.test_trees import make_noisy_dataset, make_training_set


def test_multi_pass_fit_materializes_only_margins_and_reaches_baseline_objective(
    spark, monkeypatch
):
    matrix, labels = make_noisy_dataset(400)
    base_set = make_training_set(spark, matrix, labels)
    df = base_set.rows.selectExpr("*", "pmod(hash(customer_id), 2) + 1 AS fold")
    training_set = TrainingSet(df, base_set.sizes, base_set.width)
    widths = []
    original_materialize = svm.materialize
    baseline_model = svm.fit_svm(training_set, landmark_rows=30)

    def materialize_spy(input_df):
        widths.append(len(input_df.first()[0]))
        return original_materialize(input_df)

    def compute_objective(model) -> float:
        weights = len(labels) / 2 / np.where(labels, *base_set.sizes)
        kernel = svm._rbf_kernel(model.landmarks, model.landmarks, model.gamma)
        loss = weights @ np.maximum(1 - (2 * labels - 1) * model.margins(matrix), 0)
        return loss + model.coefficients @ kernel @ model.coefficients / 2

    monkeypatch.setattr(svm, "MAX_STORED_ENTRIES", 0)
    monkeypatch.setattr(svm, "materialize", materialize_spy)
    multi_pass_model = svm.fit_svm(training_set, landmark_rows=30)
    assert widths == [1] and compute_objective(multi_pass_model) <= compute_objective(
        baseline_model
    ) * (1 + svm.TOLERANCE)
    assert multi_pass_model.probabilities(matrix).mean() == pytest.approx(
        labels.mean(), abs=0.03
    )
