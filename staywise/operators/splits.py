"""Build a reproducible, exactly stratified hold-out set and cross-validation folds."""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.measures import churner_count, customer_count, is_churner
from staywise.operators.ordering import add_random_row_numbers
from staywise.settings import NUM_FOLDS, SEED, TEST_FOLD, TEST_FRACTION


class ClassSizes(NamedTuple):
    """Row counts per class."""

    churners: int
    retained: int

    @property
    def total(self) -> int:
        return self.churners + self.retained


def count_classes(rows: DataFrame) -> ClassSizes:
    """Count churned and retained customers."""
    churners, total = rows.agg(churner_count(), customer_count()).first()
    return ClassSizes(churners, total - churners)


def assign_folds(
    rows: DataFrame, class_sizes: ClassSizes, seed: int = SEED
) -> DataFrame:
    """Add ``split`` and ``fold``: 0 for the 20% of customers held out for testing, otherwise 1 to 5.

    Each class is ordered by a hash of the customer id. Its first rows are held out, and the rest are
    assigned to folds round-robin. Assignment of churners continues where the retained class ended, so
    fold sizes differ by at most one row, both per class and overall.
    """
    test_size = math.ceil(class_sizes.total * TEST_FRACTION)
    test_churners = round(
        Fraction(test_size * class_sizes.churners, max(class_sizes.total, 1))
    )
    test_retained = test_size - test_churners
    numbered_df = add_random_row_numbers(
        rows.withColumn("churner", is_churner()),
        ["churner"],
        "customer_id",
        "draw_no",
        class_sizes.total,
        seed,
    )
    train_rank_sql = f"draw_no - IF(churner, {test_churners}, {test_retained})"
    train_index_sql = (
        f"{train_rank_sql} - 1 + IF(churner, {class_sizes.retained - test_retained}, 0)"
    )
    folds_df = numbered_df.withColumn(
        "fold",
        F.expr(
            f"CAST(IF({train_rank_sql} <= 0, {TEST_FOLD}, ({train_index_sql}) % {NUM_FOLDS} + 1) AS int)"
        ),
    )
    return folds_df.withColumn("split", split_from_fold()).selectExpr(
        *rows.columns, "split", "fold"
    )


def split_from_fold() -> Column:
    """Return 'test' for fold 0, otherwise 'train'."""
    return F.expr(f"IF(fold = {TEST_FOLD}, 'test', 'train')")


def summarize_splits(rows: DataFrame) -> DataFrame:
    """Return the row counts, churn rate and retained-to-churner ratio for each split."""
    counts_df = rows.groupBy("split").agg(
        customer_count().alias("customers"), churner_count().alias("churned")
    )
    return counts_df.selectExpr(
        "*",
        "churned / customers AS churn_rate",
        "try_divide(customers - churned, churned) AS retained_per_churner",
    )
