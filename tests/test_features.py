"""Tests for feature engineering, the train/test split and the encoder."""

import math
from collections import Counter

import numpy as np
import pytest

from staywise.operators import features, splits
from staywise.schema import ADDONS
from staywise.sources.tables import read_table
from tests.support import make_subscriber

NEW_CUSTOMER = {"tenure": 5, "contract": "Month-to-month", "tech_support": "No"}

EXAMPLES = {
    "never billed": (
        {"tenure": 0, "total_charges": None, "monthly_charges": "31.40"},
        {
            "total_charges": 0.0,
            "avg_monthly_spend_ratio": 31.4,
            "charge_trend_delta": 0.0,
        },
    ),
    "price rise": (
        {"monthly_charges": "72.00"},
        {"avg_monthly_spend_ratio": 50.0, "charge_trend_delta": 22.0},
    ),
    "tie to even, down": (
        {"tenure": 8, "total_charges": "0.01"},
        {"avg_monthly_spend_ratio": 0.0012},
    ),
    "tie to even, up": (
        {"tenure": 8, "total_charges": "0.03"},
        {"avg_monthly_spend_ratio": 0.0038},
    ),
    "all add-ons": (
        dict.fromkeys(ADDONS, "Yes"),
        {"total_services": 6, "protection_services": 4, "no_protection_flag": 0},
    ),
    "padded add-on": (
        {"streaming_tv": "\N{NO-BREAK SPACE}Yes\t", "online_backup": "yes"},
        {"total_services": 1, "protection_services": 0, "no_protection_flag": 1},
    ),
    "no internet": (
        {"internet_service": "No", **dict.fromkeys(ADDONS, "No internet service")},
        {"total_services": 0, "no_protection_flag": 0},
    ),
    "newcomer": (NEW_CUSTOMER, {"new_customer_risk_flag": 1, "contract_ord": 0}),
    "six months in": (NEW_CUSTOMER | {"tenure": 6}, {"new_customer_risk_flag": 0}),
    "bound": (
        NEW_CUSTOMER | {"contract": "Two year"},
        {"new_customer_risk_flag": 0, "contract_ord": 2},
    ),
    "supported": (
        NEW_CUSTOMER | {"tech_support": "Yes"},
        {"new_customer_risk_flag": 0},
    ),
    "end of year one": (
        {"tenure": 12},
        {"tenure_group": "0-12", "tenure_group_ord": 0},
    ),
    "negative tenure": (
        {"tenure": -2},
        {
            "tenure_group": "nan",
            "tenure_group_ord": 0,
            "avg_monthly_spend_ratio": 1000.0,
        },
    ),
}


def test_unparseable_numbers_default_to_zero(spark):
    profile_df = spark.createDataFrame(
        [make_subscriber("text", tenure="soon", total_charges=" ")]
    )
    row = features.engineer_features(profile_df).first()
    assert (row.tenure, row.total_charges, row.avg_monthly_spend_ratio) == (
        0,
        0.0,
        50.0,
    )


@pytest.mark.parametrize(
    ("churners", "retained"),
    [(0, 0), (1, 0), (0, 7), (3, 4), (13, 8), (40_003, 130_001)],
)
def test_split_and_folds_are_exactly_stratified(spark, churners, retained):
    total = churners + retained
    df = spark.range(total).selectExpr(
        "string(id) AS customer_id", f"IF(id < {churners}, 1, 0) AS churn_flag"
    )
    folds_df = splits.assign_folds(df, splits.count_classes(df))
    count_rows = folds_df.groupBy("fold", "churn_flag").count().collect()
    counts = Counter({(fold, label): count for fold, label, count in count_rows})
    assert counts.total() == total
    assert counts[0, 0] + counts[0, 1] == math.ceil(total / 5)
    assert abs(counts[0, 1] - math.ceil(total / 5) * churners / max(total, 1)) <= 0.5
    for labels in ([0], [1], [0, 1]):
        fold_sizes = [
            sum(counts[fold, label] for label in labels) for fold in range(1, 6)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1
