"""Tests for the published output and rerun behavior of warehouse jobs and reports."""

import os
from pathlib import Path

import pytest
from staywise.plans import business, evaluation, profiling, scoring
from staywise.schema import EXTRACT_FIELDS
from staywise.sources.releases import require_current
from staywise.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    make_extract_row,
    collect_by_key,
    write_deployed_model,
    write_warehouse,
    collect_rows,
    make_subscriber,
    update,
)


def make_csv_line(customer_id: str, **fields: str) -> str:
    row = make_extract_row(0, customer_id, **fields)
    return ",".join(row[field] for field in EXTRACT_FIELDS.values())


def test_business_report_contains_each_query_result_in_order(spark, medium, tmp_path):
    business.business_report(spark, medium, str(tmp_path))
    sections = (
        Path(require_current(spark, str(tmp_path)).path("report.md"))
        .read_text()
        .split("\n## ")[1:]
    )
    for section, (key, question) in zip(
        sections, business.QUESTIONS.items(), strict=True
    ):
        name = question.answer.__name__
        expected_rows = collect_rows(getattr(business, name)(spark, medium))
        assert_same_rows(
            collect_rows(read_table(spark, str(tmp_path), name)), expected_rows
        )
        assert (
            section.startswith(f"{key}: {question.text}") and question.owner in section
        )
        first_cells = [
            line.split(" | ")[0][2:]
            for line in section.splitlines()
            if line.startswith("| ")
        ][2:]
        assert first_cells == [str(next(iter(row.values()))) for row in expected_rows]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (business.churn_by_contract, "churn_rate_pct"),
        (business.churn_by_household, "churn_rate_pct"),
        (business.riskiest_payment_segments, "churn_rate_pct"),
        (business.top_revenue_segments, "mrr_at_risk"),
    ],
)
def test_query_results_are_sorted_by_risk_descending(spark, medium, query, column):
    values = [row[column] for row in query(spark, medium).collect()]
    assert values == sorted(values, reverse=True)


def test_eda_report_matches_profiling_queries(spark, small, tmp_path):
    summary = profiling.eda_report(spark, small, str(tmp_path)).first()
    document = require_current(spark, str(tmp_path)).read_json("eda_stats")
    assert document["overall"]["mrr_at_risk"] == summary.mrr_at_risk
    assert (
        document["data_quality"]["missing_total_charges"]
        == summary.missing_total_charges
    )
    assert document["worst_segment"]["churn_pct"] == summary.worst_churn_pct
    sections = {
        "churn_by_category": profiling.churn_by_category,
        "churn_by_addon_count": profiling.churn_by_product_depth,
        "target_correlation": profiling.feature_class_separation,
        "collinear_pairs": profiling.collinear_pairs,
    }
    for name, query in sections.items():
        assert_same_rows(document[name], collect_rows(query(spark, small)))
    tables = {
        "histograms": profiling.numeric_histograms,
        "segment_pivot": profiling.contract_tenure_pivot,
    }
    for name, query in tables.items():
        assert_same_rows(
            collect_rows(read_table(spark, str(tmp_path), name)),
            collect_rows(query(spark, small)),
        )


def test_model_comparison_csv_has_four_decimal_auc_sorted_descending(
    spark, medium, tmp_path
):
    evaluation.model_comparison(spark, medium, str(tmp_path))
    aucs = [
        row["roc_auc"]
        for row in read_csv_rows(
            require_current(spark, str(tmp_path)), "model_comparison"
        )
    ]
    assert (
        len(aucs) == 5
        and aucs == sorted(aucs, reverse=True)
        and {len(auc) for auc in aucs} == {6}
    )


def test_demo_profile_scores_match_batch_scoring(spark, small, tmp_path):
    profiles = collect_by_key(scoring.demo_profiles(spark, small), "risk_level")
    assert set(profiles) == {"High", "Medium", "Low"}
    write_warehouse(
        tmp_path,
        [make_subscriber(level, **profile) for level, profile in profiles.items()],
    )
    for row in scoring.score_book(
        spark, write_deployed_model(tmp_path, small)
    ).collect():
        assert row.risk_level == row.customer_id
        assert row.churn_probability == profiles[row.risk_level]["churn_probability"]
