"""Tests for a dataset with a high-cardinality, free-text payment method column."""

from pathlib import Path

import numpy as np
import pytest

from staywise.plans import business, profiling, training
from staywise.sources.releases import require_current
from tests.support import write_warehouse, pairwise_auc, make_subscriber


def write_warehouse_with_spellings(
    directory, num_customers: int, num_spellings: int
) -> tuple[str, dict[str, int]]:
    rng = np.random.default_rng(0)
    tenures = rng.integers(72, size=num_customers)
    labels = {
        f"c{i}": int(label)
        for i, label in enumerate(
            rng.logistic(size=num_customers) < (20 - tenures) / 12
        )
    }
    subscribers = [
        make_subscriber(
            customer_id,
            "Yes" if label else "No",
            tenure=int(tenures[i]),
            payment_method=f"way {i % num_spellings}",
        )
        for i, (customer_id, label) in enumerate(labels.items())
    ]
    return (
        write_warehouse(
            directory,
            [*subscribers, make_subscriber("new", None, payment_method="unseen")],
        ),
        labels,
    )


@pytest.fixture(scope="module")
def wide(spark, tmp_path_factory):
    return write_warehouse_with_spellings(
        tmp_path_factory.mktemp("wide"), 20_000, 20_000
    )


def test_reports_include_every_category(spark, wide, tmp_path):
    business.business_report(spark, wide[0], str(tmp_path))
    assert (
        Path(require_current(spark, str(tmp_path)).path("report.md"))
        .read_text()
        .count("| way ")
        == 20_000
    )
    profiling.eda_report(spark, wide[0], str(tmp_path))
    categories = require_current(spark, str(tmp_path)).read_json("eda_stats")[
        "churn_by_category"
    ]
    assert sum(row["attribute"] == "payment_method" for row in categories) == 20_000


def test_logistic_regression_handles_high_cardinality_feature(spark, wide):
    scores = dict(training.train_logistic_regression(spark, wide[0]).collect())
    assert (
        pairwise_auc(
            list(wide[1].values()), [scores[customer_id] for customer_id in wide[1]]
        )
        > 0.85
        and 0 < scores["new"] < 1
    )
