"""Tests for the physical plan properties that let queries scale to large datasets."""

import re

import pytest

from staywise.operators import extract
from staywise.plans import business, evaluation, profiling, scoring
from staywise.sources.tables import read_table
from tests.support import get_query_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small):
    plan = get_query_plan(business.headline_segment(spark, small))
    for pushed_filter in (
        "LessThan(tenure,6)",
        "EqualTo(contract,Month-to-month)",
        "EqualTo(tech_support,No)",
    ):
        assert pushed_filter in plan
    assert "ReadSchema: struct<customer_id:string,tech_support:string>" in plan


def test_unused_model_inputs_are_not_read(spark, small):
    assert "streaming_tv" not in get_query_plan(profiling.risk_flag_lift(spark, small))


@pytest.mark.parametrize(
    "query", [evaluation.pick_threshold, evaluation.approximate_roc_auc]
)
def test_query_uses_single_scan(spark, small, query):
    assert get_plan_operators(query(spark, small)).count("Scan") == 1


@pytest.mark.parametrize("query", [business.data_quality_gate])
def test_integrity_checks_avoid_joins(spark, small, query):
    assert not [
        name for name in get_plan_operators(query(spark, small)) if "Join" in name
    ]


def test_deduplication_applies_window_group_limit_before_shuffle(spark, small):
    valid_df, _ = extract.split_valid(read_table(spark, small, "subscriber_extract"))
    operators = get_plan_operators(extract.get_latest_records(valid_df))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_filtering_on_a_score_does_not_run_the_model_twice(spark, small):
    assert (
        get_plan_operators(scoring.outreach_value_by_action(spark, small)).count(
            "ArrowEvalPython"
        )
        == 1
    )
