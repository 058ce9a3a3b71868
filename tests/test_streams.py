"""A stream's final tables must not depend on input batching, ordering, duplicates or interruptions."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from staywise.sources.tables import has_table, read_table
from staywise.streaming import requests as request_streams
from staywise.streaming import requests_sql, warehouse_sql
from staywise.streaming import warehouse as warehouse_streams
from tests import awkward
from tests.support import (
    make_extract_row,
    append_to_table,
    get_query_plan,
    update,
)

STREAMS = [
    (
        request_streams.stream_score_requests,
        "score_requests",
        requests_sql.STREAM_SCORE_REQUESTS,
    ),
    (
        request_streams.stream_latest_risk,
        "score_requests",
        requests_sql.STREAM_LATEST_RISK,
    ),
    (
        request_streams.stream_daily_summary,
        "score_requests",
        requests_sql.STREAM_DAILY_SUMMARY,
    ),
    (
        warehouse_streams.stream_load_extract,
        "subscriber_extract",
        warehouse_sql.STREAM_LOAD_EXTRACT,
    ),
    (
        warehouse_streams.stream_churn_by_contract,
        "status_updates",
        warehouse_sql.STREAM_CHURN_BY_CONTRACT,
    ),
]


@pytest.fixture(scope="module")
def whole(spark, small, tmp_path_factory):
    return awkward.build(tmp_path_factory.mktemp("whole"), small)


def read_quarantine(spark, output: str):
    if has_table(spark, output, "requests"):
        return (
            read_table(spark, output, "requests")
            .where("outcome = 'quarantine'")
            .select("*", "as_sent.*")
        )
    return read_table(spark, output, "quarantine")


def test_requests_are_read_once_and_deduplicated_before_scoring(spark, small, tmp_path):
    decisions_df, _ = request_streams._build_decision_stream(
        spark, small, str(tmp_path), "requests", None, 1 << 30
    )
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_query_plan(decisions_df), re.MULTILINE
    )
    assert (
        operators.count("StreamingRelation") == operators.count("ArrowEvalPython") == 1
    )
    assert operators.index("StreamingDeduplicate") < operators.index("ArrowEvalPython")


def test_long_running_stream_ingests_new_files_until_stopped(spark, tmp_path):
    source = append_to_table(
        tmp_path / "source", "subscriber_extract", [make_extract_row(1, "a")]
    )
    output = str(tmp_path / "output")

    def wait_for_customer_count(expected: int) -> None:
        deadline = time.monotonic() + 120
        while (
            not has_table(spark, output, "customers")
            or read_table(spark, output, "customers").count() != expected
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            warehouse_streams.stream_load_extract,
            spark,
            source,
            output,
            every="1 second",
        )
        try:
            wait_for_customer_count(1)
            append_to_table(
                tmp_path / "late", "subscriber_extract", [make_extract_row(2, "b")]
            )
            (new_file,) = (tmp_path / "late").glob("*/part-*")
            new_file.rename(
                Path(source) / "subscriber_extract.parquet" / "late.parquet"
            )
            wait_for_customer_count(2)
        finally:
            for query in spark.streams.active[:1]:
                query.processAllAvailable()
                query.stop()
        assert future.result().count() == 2
    assert not spark.streams.active
