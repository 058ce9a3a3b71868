"""Tests for briefings, summaries, reports and text generated from stored model metadata."""

import numpy as np
import pytest

from staywise.functions.playbook import PLAYBOOK
from staywise.plans import evaluation, profiling, training
from staywise.sources.releases import require_current
from staywise.sources.tables import read_table
from tests.support import at, collect_rows

ADVICE_BY_ACTION = {play.action: play.advice for play in PLAYBOOK}


def make_metadata(name: str, threshold: float = 0.31, **fields) -> dict:
    return {
        "model_name": name,
        "deployed": name == "forest",
        "decision_threshold": threshold,
        **fields,
    }


def feature(name: str, phrase: str | None = None, concept: str | None = None) -> dict:
    return {"feature": name, "weight": 0.0, "phrase": phrase, "concept": concept}


def test_model_report_and_feed_share_dashboard_document(spark, small, tmp_path):
    dashboard_path = str(tmp_path / "dashboard")
    output_path = str(tmp_path / "report")
    report = collect_rows(
        evaluation.model_report(spark, small, output_path, dashboard_path).orderBy(
            "test_rank"
        )
    )
    assert require_current(spark, dashboard_path).read_json("dashboard_feed") == {
        "model_comparison": report
    }
    assert [row["model_name"] for row in report if row["deployed"]] == ["forest"]
    assert read_table(spark, output_path, "threshold_curve").count() == 5 * 91

    feed_df = profiling.dashboard_feed(spark, small, dashboard_path)
    document = require_current(spark, dashboard_path).read_json("dashboard_feed")
    assert (
        document["model_comparison"] == report
        and len(document["feed"]) == feed_df.count()
    )
