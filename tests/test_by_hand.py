"""Tests for business rule edge cases, with hand-computed expected values."""

from staywise.plans import business, evaluation
from tests.support import append_to_table, write_warehouse, make_subscriber


def book(directory, *groups: tuple[int, int, dict]) -> str:
    """Write a warehouse of subscriber groups, each given as (size, churner count, field overrides)."""
    subscribers = (
        make_subscriber(
            f"c{group_id}-{i}", "Yes" if i < num_churners else "No", **fields
        )
        for group_id, (size, num_churners, fields) in enumerate(groups)
        for i in range(size)
    )
    return write_warehouse(directory, list(subscribers))


def write_backtest_scores(directory, *rows: tuple[int, float, int, str]) -> str:
    columns = (
        "customer_id",
        "model_name",
        "fold",
        "score",
        "churn_flag",
        "monthly_charges",
    )
    return append_to_table(
        directory,
        "backtest_scores",
        [dict(zip(columns, (f"c{i}", "m", *row))) for i, row in enumerate(rows)],
    )


def test_top_segments_require_100_customers_and_break_ties_by_name(spark, tmp_path):
    counts_by_method = {
        "small": (99, 99),
        "a": (100, 90),
        "b": (100, 80),
        "c": (100, 70),
        "d": (100, 60),
    }
    counts_by_method |= {"tied later": (100, 50), "tied earlier": (200, 100)}
    source = book(
        tmp_path,
        *(
            (*counts, {"payment_method": method})
            for method, counts in counts_by_method.items()
        ),
    )
    actual = (
        business.riskiest_payment_segments(spark, source)
        .select("payment_method", "churn_rate_pct")
        .collect()
    )
    assert actual == [("a", 90), ("b", 80), ("c", 70), ("d", 60), ("tied earlier", 50)]


def test_charge_band_lower_bounds_are_inclusive(spark, tmp_path):
    charges = ["34.99", "35.00", "59.99", "60.00", "84.99", "85.00", "104.99", "105.00"]
    source = book(
        tmp_path,
        *((1, i % 2, {"monthly_charges": charge}) for i, charge in enumerate(charges)),
    )
    bands = sorted(business.churn_by_charge_band(spark, source).collect())
    assert [(row.customers, row.churn_rate_pct) for row in bands] == [
        (1, 0),
        (2, 50),
        (2, 50),
        (2, 50),
        (1, 100),
    ]


def test_household_segments_require_100_customers(spark, tmp_path):
    source = book(
        tmp_path,
        (99, 99, {"senior_citizen": 1}),
        (100, 1, {}),
        (300, 200, {"dependents": "Yes"}),
    )
    actual = [
        (row.customers, row.churn_rate_pct)
        for row in business.churn_by_household(spark, source).collect()
    ]
    assert actual == [(300, 66.67), (100, 1)]


def test_revenue_share_denominator_includes_segments_outside_top_six(spark, tmp_path):
    churners_by_contract = {"a": 6, "b": 5, "c": 3, "d": 2, "e": 2, "g": 1, "f": 1}
    source = book(
        tmp_path,
        *(
            (6, count, {"contract": contract})
            for contract, count in churners_by_contract.items()
        ),
    )
    actual = [
        (row.contract, row.mrr_at_risk, row[-1])
        for row in business.top_revenue_segments(spark, source).collect()
    ]
    assert actual == [
        ("a", 300, 30),
        ("b", 250, 25),
        ("c", 150, 15),
        ("d", 100, 10),
        ("e", 100, 10),
        ("f", 50, 5),
    ]


def test_profit_ties_select_lowest_threshold_and_holdout_is_evaluation_only(
    spark, tmp_path
):
    # Profit is 360 + 180 - 3 * 35 for thresholds up to 0.20, 470 from 0.21 to 0.40, and 325 above that.
    train_rows = [(1, 0.9, 1, "100.00"), (2, 0.4, 1, "50.00"), (3, 0.2, 0, "80.00")]
    test_rows = [(0, 0.21, 1, "20.00"), (0, 0.5, 0, "70.00"), (0, 0.2099, 1, "400.00")]
    source = write_backtest_scores(tmp_path, *train_rows, *test_rows)
    assert evaluation.pick_threshold(spark, source).collect() == [
        ("m", 0.21, 0.126, 2, 1.0, 1.0, 470.0)
    ]
    comparison_df = evaluation.compare_thresholds(spark, source).orderBy(
        "operating_point"
    )
    assert comparison_df.select(
        "threshold", "tn", "fp", "fn", "tp", "annual_value", "projected_value"
    ).collect() == [
        (0.21, 0, 1, 1, 1, 2.0, 333_333.33),
        (0.5, 0, 1, 2, 0, -35.0, -5_833_333.33),
    ]
