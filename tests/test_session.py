"""Tests that the library preserves the caller's SparkSession configuration."""

from pathlib import Path

import pytest

from staywise.plans import business
from staywise.session import RUNTIME_DEFAULTS, with_runtime_defaults
from staywise.streaming.requests import stream_daily_summary

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture
def callers(spark):
    """Yield the session with the library's runtime defaults unset."""
    original_conf = {
        key: spark.conf.get(key) for key in (*RUNTIME_DEFAULTS, SHUFFLE_PARTITIONS_KEY)
    }
    for key in original_conf:
        spark.conf.unset(key)
    yield spark
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_query_leaves_config_unchanged(callers, small):
    original_conf = callers.conf.getAll
    assert business.overall_churn(callers, small).count() == 1
    assert callers.conf.getAll == original_conf


def test_failing_job_respects_and_restores_caller_config(callers):
    callers.conf.set(SHUFFLE_PARTITIONS_KEY, "3")
    original_conf, job_conf = callers.conf.getAll, {}

    @with_runtime_defaults
    def failing_job(session):
        job_conf.update(session.conf.getAll)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        failing_job(callers)
    assert (job_conf[SHUFFLE_PARTITIONS_KEY], job_conf[HUGE_METHOD_LIMIT_KEY]) == (
        "3",
        RUNTIME_DEFAULTS[HUGE_METHOD_LIMIT_KEY],
    )
    assert callers.conf.getAll == original_conf


def test_stream_uses_rocksdb_state_store_and_restores_config(callers, small, tmp_path):
    original_conf = callers.conf.getAll
    assert stream_daily_summary(callers, small, str(tmp_path)).count()
    assert (
        "RocksDBStateStoreProvider"
        in Path(tmp_path, "_progress", "daily_summary", "offsets", "0").read_text()
    )
    assert callers.conf.getAll == original_conf
