"""Column expressions for risk bands and outreach profit."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.schema import MONEY_TYPE
from staywise.settings import (
    HORIZON_MONTHS,
    MEDIUM_THRESHOLD_RATIO,
    OFFER_COST,
    SAVE_RATE,
)


def medium_floor(threshold_pct: Column) -> Column:
    """Return the lower bound of the Medium band. It scales with the threshold, so the three bands stay ordered."""
    return (
        F.round(threshold_pct * F.lit(MEDIUM_THRESHOLD_RATIO) * 10).cast("int") / 1000
    )


def risk_level(probability: Column, threshold_pct: Column) -> Column:
    """Return 'High' at or above the outreach threshold, 'Medium' for the watch list band below it, else 'Low'."""
    return (
        F.when(probability >= threshold_pct / 100, "High")
        .when(probability >= medium_floor(threshold_pct), "Medium")
        .otherwise("Low")
    )


def annual_revenue() -> Column:
    """Return a customer's revenue over ``HORIZON_MONTHS`` as an exact decimal."""
    return F.col("monthly_charges").cast(MONEY_TYPE) * HORIZON_MONTHS


def outreach_profit(churner_charges: Column, contacted_count: Column) -> Column:
    """Compute exact profit: revenue retained from contacted churners minus the offer cost for everyone contacted."""
    retained_revenue = churner_charges.cast("decimal(24,2)") * F.lit(
        HORIZON_MONTHS * SAVE_RATE
    )
    return retained_revenue - contacted_count * OFFER_COST
