"""Tests for individual models: convergence, holdout accuracy, reloading and explanations."""

import numpy as np
import pytest
from staywise.plans import training
from tests.support import write_warehouse, make_subscriber


def test_logistic_regression_converges_on_separable_rows_with_an_outlier(
    spark, tmp_path
):
    subscribers = [
        make_subscriber(f"c{i}", "Yes" if i < 3 else "No", tenure=i) for i in range(40)
    ]
    subscribers.append(make_subscriber("outlier", monthly_charges="99999999.99"))
    scores = dict(
        training.train_logistic_regression(
            spark, write_warehouse(tmp_path, subscribers), c=100.0
        ).collect()
    )
    assert scores["c0"] > 0.95 and scores["c39"] < 0.01


@pytest.mark.parametrize(
    "job", [training.train_logistic_regression, training.train_random_forest]
)
def test_training_on_single_class_raises_clear_error(spark, tmp_path, job):
    with pytest.raises(ValueError, match="needs both classes"):
        job(
            spark,
            write_warehouse(tmp_path, [make_subscriber(f"c{i}") for i in range(9)]),
        )
