"""Tests for cross-validation, hyperparameter search, model selection and the end-to-end pipeline."""

import inspect
import json

import numpy as np
import pandas as pd
import pytest

from staywise.cli import JOBS
from staywise.models.families import FAMILIES, LOGISTIC
from staywise.schema import NUMERIC_INPUTS, TEXT_INPUTS
from tests.support import pairwise_auc

FAST_SETTINGS = {"ensemble_scale": 0.01, "trials": 2}


def to_pandas_by_customer(df) -> pd.DataFrame:
    return df.toPandas().set_index("customer_id").sort_index()


def compute_split_auc(rows: pd.DataFrame, split: str) -> float:
    return pairwise_auc(
        rows.churn_flag[rows.split == split],
        rows.churn_probability[rows.split == split],
    )


def encode_features(train_rows: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    columns = [
        (rows[name] - train_rows[name].mean()) / train_rows[name].std(ddof=0)
        for name in NUMERIC_INPUTS
    ]
    for name in TEXT_INPUTS:
        levels = sorted(set(train_rows[name]))
        columns += [rows[name] == level for level in levels[len(levels) == 2 :]]
    return np.column_stack(columns)


def test_sampled_hyperparameters_are_unique_deterministic_and_resizable():
    for family in FAMILIES.values():
        param_sets = family.draw_settings()
        assert param_sets == family.draw_settings() and len(
            {str(params) for params in param_sets}
        ) == len(param_sets)
    assert [len(family.draw_settings()) for family in FAMILIES.values()] == [
        15,
        15,
        15,
        12,
        8,
    ]
    assert np.allclose(LOGISTIC.space["c"], np.logspace(-3, 2, 20))
    assert FAMILIES["forest"].resized(0.1).space["trees"] == [30, 50]


def test_every_job_defaults_to_full_size_ensembles():
    jobs = [
        job
        for job in JOBS.values()
        if "ensemble_scale" in inspect.signature(job).parameters
    ]
    assert [
        inspect.signature(job).parameters["ensemble_scale"].default for job in jobs
    ] == [1] * 5
    assert all(family.resized(1.0) == family for family in FAMILIES.values())
