import os
from pathlib import Path

import pytest

from staywise.session import build_session


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path to a dataset of about 1,000 subscribers."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return the path to a dataset of about 10,000 subscribers, enough for meaningful holdout accuracy."""
    return _get_data_dir("sf0.01")


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def configure(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configured):
    """Disable automatic broadcast joins and shuffle partition coalescing to mimic query plans for large tables."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
