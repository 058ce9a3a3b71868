"""Standard business queries on churn and revenue.

Each query joins only the tables it needs and aggregates before sorting. Strings are grouped without
normalisation, and metrics are rounded half up from their exact value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.measures import (
    churn_rate_pct,
    churner_charges,
    churner_count,
    customer_count,
    is_churner,
    mean,
)
from staywise.functions.ratios import half_up
from staywise.operators.features import NEW_CUSTOMER_RISK
from staywise.operators.warehouse import Warehouse
from staywise.schema import ADDONS

MIN_SEGMENT_SIZE = 100


def _customers_agg() -> Column:
    return customer_count().alias("customers")


def _churned_agg() -> Column:
    return churner_count().alias("churned")


def _churn_rate_agg() -> Column:
    return churn_rate_pct().alias("churn_rate_pct")


def _mrr_at_risk_agg() -> Column:
    return churner_charges().cast("double").alias("mrr_at_risk")


def _avg_monthly_charge_agg() -> Column:
    return mean("monthly_charges", 2).alias("avg_monthly_charge")


def _aggregate_and_sort_by_churn(
    rows: DataFrame, keys: list[str], *measures: Column
) -> DataFrame:
    return rows.groupBy(*keys).agg(*measures).orderBy(F.desc("churn_rate_pct"), *keys)


def overall_churn(warehouse: Warehouse) -> DataFrame:
    """Return the labelled customer count, churner count and churn rate."""
    return warehouse["churn_status"].agg(
        customer_count().alias("total_customers"),
        churner_count().alias("churned_customers"),
        _churn_rate_agg(),
    )


def revenue_lost(warehouse: Warehouse) -> DataFrame:
    """Return the monthly and annualised recurring revenue lost to churn, and the churners' average monthly charge."""
    churners_df = warehouse.join("accounts", "churn_status").where(is_churner())
    return churners_df.agg(
        customer_count().alias("churned_customers"),
        F.sum("monthly_charges").cast("double").alias("monthly_revenue_lost"),
        (F.sum("monthly_charges") * 12).cast("double").alias("annualised_revenue_lost"),
        mean("monthly_charges", 2).alias("avg_monthly_charge_of_churner"),
    )


def churn_by_contract(warehouse: Warehouse) -> DataFrame:
    """Return churn and monthly revenue at risk by contract type."""
    joined_df = warehouse.join("accounts", "churn_status")
    return _aggregate_and_sort_by_churn(
        joined_df,
        ["contract"],
        _customers_agg(),
        _churned_agg(),
        _churn_rate_agg(),
        _mrr_at_risk_agg(),
    )


def churn_by_internet_service(warehouse: Warehouse) -> DataFrame:
    """Return the churn rate and average monthly charge by internet service."""
    joined_df = warehouse.join("services", "accounts", "churn_status")
    return _aggregate_and_sort_by_churn(
        joined_df,
        ["internet_service"],
        _customers_agg(),
        _churn_rate_agg(),
        _avg_monthly_charge_agg(),
    )


def tenure_by_outcome(warehouse: Warehouse) -> DataFrame:
    """Return tenure and charge statistics by churn outcome. Null total charges count as 0."""
    grouped = warehouse.join("customers", "accounts", "churn_status").groupBy("churn")
    return grouped.agg(
        _customers_agg(),
        mean("tenure", 1).alias("avg_tenure_months"),
        F.min("tenure").alias("min_tenure"),
        F.max("tenure").alias("max_tenure"),
        mean("monthly_charges", 2).alias("avg_monthly_charges"),
        mean(F.coalesce("total_charges", F.lit(0)), 2).alias("avg_total_charges"),
    )


def churn_by_payment_method(warehouse: Warehouse) -> DataFrame:
    """Return the churn rate by payment method; spelling variants form separate groups."""
    return _aggregate_and_sort_by_churn(
        warehouse.join("accounts", "churn_status"),
        ["payment_method"],
        _customers_agg(),
        _churn_rate_agg(),
    )


def riskiest_payment_segments(warehouse: Warehouse, top: int = 5) -> DataFrame:
    """Return the highest-churn contract and payment method segments with at least ``MIN_SEGMENT_SIZE`` customers."""
    keys = ["contract", "payment_method"]
    grouped = warehouse.join("accounts", "churn_status").groupBy(*keys)
    segments_df = grouped.agg(_customers_agg(), _churn_rate_agg(), _mrr_at_risk_agg())
    return (
        segments_df.where(F.col("customers") >= MIN_SEGMENT_SIZE)
        .orderBy(F.desc("churn_rate_pct"), *keys)
        .limit(top)
    )


def churn_by_tech_support(warehouse: Warehouse) -> DataFrame:
    """Return the churn rate by tech support status for internet customers, as only they are eligible for it."""
    internet_customers_df = warehouse.join("services", "churn_status").where(
        F.col("internet_service") != "No"
    )
    return _aggregate_and_sort_by_churn(
        internet_customers_df, ["tech_support"], _customers_agg(), _churn_rate_agg()
    )


def headline_segment(warehouse: Warehouse) -> DataFrame:
    """Return churn metrics for new month-to-month customers without tech support; null if the segment is empty."""
    segment_df = warehouse.customer_360().where(NEW_CUSTOMER_RISK)
    return segment_df.agg(
        _customers_agg(),
        F.sum(is_churner().cast("int")).alias("churned"),
        _churn_rate_agg(),
        _mrr_at_risk_agg(),
    )


def churn_by_addon_count(warehouse: Warehouse) -> DataFrame:
    """Return the churn rate and average monthly charge by the number of add-ons that are exactly 'Yes'."""
    addon_count = F.expr(
        " + ".join(f"CAST({addon} <=> 'Yes' AS int)" for addon in ADDONS)
    )
    grouped = warehouse.join("services", "accounts", "churn_status").groupBy(
        addon_count.alias("total_services")
    )
    return grouped.agg(
        _customers_agg(), _churn_rate_agg(), _avg_monthly_charge_agg()
    ).orderBy("total_services")


def churn_by_tenure_group(warehouse: Warehouse) -> DataFrame:
    """Return churn by tenure group."""
    tenure = F.col("tenure")
    tenure_group = (
        F.when(tenure <= 12, "00-12 months")
        .when(tenure <= 24, "13-24 months")
        .when(tenure <= 48, "25-48 months")
        .otherwise("49+ months")
    )
    grouped = warehouse.join("customers", "churn_status").groupBy(
        tenure_group.alias("tenure_group")
    )
    return grouped.agg(_customers_agg(), _churned_agg(), _churn_rate_agg()).orderBy(
        "tenure_group"
    )


def churn_by_charge_band(warehouse: Warehouse) -> DataFrame:
    """Return the churn rate and average tenure by monthly charge band; lower bounds are inclusive."""
    monthly_charges = F.col("monthly_charges")
    charge_band = (
        F.when(monthly_charges < 35, "A. under $35")
        .when(monthly_charges < 60, "B. $35-60")
        .when(monthly_charges < 85, "C. $60-85")
        .when(monthly_charges < 105, "D. $85-105")
        .otherwise("E. $105+")
    )
    grouped = warehouse.join("customers", "accounts", "churn_status").groupBy(
        charge_band.alias("charge_band")
    )
    return grouped.agg(
        _customers_agg(), _churn_rate_agg(), mean("tenure", 1).alias("avg_tenure")
    ).orderBy("charge_band")


def churn_by_household(warehouse: Warehouse) -> DataFrame:
    """Return the churn rate by senior status, partner and dependents, excluding groups too small to be reliable."""
    senior_status = F.when(F.col("senior_citizen") == 1, "Senior").otherwise(
        "Non-senior"
    )
    joined_df = warehouse.join("customers", "churn_status").withColumn(
        "segment", senior_status
    )
    households_df = _aggregate_and_sort_by_churn(
        joined_df,
        ["segment", "partner", "dependents"],
        _customers_agg(),
        _churn_rate_agg(),
    )
    return households_df.where(F.col("customers") >= MIN_SEGMENT_SIZE)


def top_revenue_segments(warehouse: Warehouse, top: int = 6) -> DataFrame:
    """Return the contract and internet segments with the most revenue at risk, and their share of the total.

    The total also includes churners who have no services row and so belong to no segment.
    """
    keys = ["contract", "internet_service"]
    total = (
        warehouse.join("accounts", "churn_status")
        .where(is_churner())
        .agg(F.sum("monthly_charges"))
        .scalar()
    )
    grouped = warehouse.join("services", "accounts", "churn_status").groupBy(*keys)
    segments_df = grouped.agg(
        _customers_agg(), _churn_rate_agg(), churner_charges().alias("at_risk")
    ).withColumn("total", total)
    shares_df = segments_df.select(
        *keys,
        "customers",
        "churn_rate_pct",
        F.col("at_risk").cast("double").alias("mrr_at_risk"),
        half_up(F.col("at_risk") * 100, F.col("total"), 1).alias(
            "pct_of_total_mrr_at_risk"
        ),
    )
    return shares_df.orderBy(F.desc("mrr_at_risk"), *keys).limit(top)
