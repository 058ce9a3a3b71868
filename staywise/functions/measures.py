"""Aggregate expressions shared by reports, over rows with ``churn_flag`` and ``monthly_charges``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions.ratios import half_up

Rounding = Callable[[Column, Column, int], Column]


def is_churner() -> Column:
    """Return true when ``churn_flag`` is 1; any other value, including null, counts as retained."""
    return F.expr("churn_flag <=> 1")


def customer_count() -> Column:
    """Count all rows."""
    return F.expr("count(*)")


def churner_count() -> Column:
    """Count churned customers."""
    return F.count_if(is_churner())


def churn_rate_pct(digits: int = 2, rounding: Rounding = half_up) -> Column:
    """Return the churn rate as a percentage."""
    return rounding(churner_count() * 100, customer_count(), digits)


def churner_charges() -> Column:
    """Sum the monthly charges of churned customers as an exact decimal; 0 for a group with no churners."""
    return F.sum(F.when(is_churner(), F.col("monthly_charges")).otherwise(0))


def mean(value: Column | str, digits: int) -> Column:
    """Return the mean over all rows, rounded half up."""
    return half_up(F.sum(value), customer_count(), digits)
