"""Tests for cleanup of temporary data written during training and scoring."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import Broadcast

from staywise.models import boosting, forest, trees
from staywise.sources.scratch import (
    materialize_and_cleanup,
    materialize,
    get_checkpoint_dir,
    short_lived_shuffles,
    stage,
)
from tests.test_trees import make_noisy_dataset, make_training_set


def list_scratch_paths(spark) -> set[Path]:
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    return {*checkpoint_dir.rglob("rdd-*"), *checkpoint_dir.glob("stage-*")}


def test_failed_step_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    paths_before = list_scratch_paths(spark)

    def failing_step():
        materialize_and_cleanup(lambda: stage(existing_df))
        raise ValueError

    with pytest.raises(ValueError):
        materialize_and_cleanup(failing_step)
    assert not list_scratch_paths(spark) - paths_before and existing_df.count() == 3


def test_tree_group_broadcast_is_destroyed_after_partial_sums_are_written(
    spark, monkeypatch
):
    matrix, labels = make_noisy_dataset(100)
    training_set = make_training_set(spark, matrix, labels)
    destroy_calls = []
    original_destroy = Broadcast.destroy
    model = forest.fit_forest(training_set, trees=3, max_depth=1)
    monkeypatch.setattr(trees, "NODES_PER_GROUP", 1)
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: destroy_calls.append(original_destroy(broadcast)),
    )
    scores = [row.churn_probability for row in model.score(training_set.rows).collect()]
    assert len(destroy_calls) == 2 and sorted(scores) == sorted(
        model.probabilities(matrix)
    )


def test_boosting_search_retains_only_latest_checkpoint(spark, monkeypatch):
    training_set = make_training_set(spark, *make_noisy_dataset(100))
    param_sets = [{"trees": 8, "max_depth": 1}] * 2
    paths_before = list_scratch_paths(spark)
    checkpoint_counts = []
    original_total = boosting.total

    def total_spy(*args):
        sums = original_total(*args)
        checkpoint_counts.append(len(list_scratch_paths(spark) - paths_before))
        return sums

    monkeypatch.setattr(boosting, "total", total_spy)
    monkeypatch.setattr(boosting, "ROUNDS_PER_UPDATE", 1)
    monkeypatch.setattr(boosting, "UPDATES_PER_CHECKPOINT", 1)
    boosting.fit_boosted_together(training_set, param_sets)
    assert (max(checkpoint_counts), len(list_scratch_paths(spark) - paths_before)) == (
        2,
        0,
    )


def test_shuffle_cleanup_is_enabled_only_inside_context_manager(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with short_lived_shuffles(session):
        assert (
            session.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
            == "true"
        )
    assert session.conf.getAll == original_conf
