"""Warehouse maintenance: upserting deliveries, applying label updates and erasing customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.hashing import random_int_below
from staywise.functions.sqltext import matching_condition_names
from staywise.operators.ordering import top_n_per_key
from staywise.operators.warehouse import Warehouse
from staywise.schema import WAREHOUSE_COLUMNS

UPDATE_ORDER = ("recorded_at", "update_id")
LOOKUP_SALTS = 4096


def delete_customers(warehouse: Warehouse, customers_df: DataFrame) -> Warehouse:
    """Return the warehouse with the given customers removed from every table."""
    ids_df = customers_df.select("customer_id")
    return Warehouse(
        {
            name: df.join(ids_df, "customer_id", "left_anti")
            for name, df in warehouse.tables.items()
        }
    )


def merge(warehouse: Warehouse, incoming_df: DataFrame) -> Warehouse:
    """Upsert ``incoming_df`` (one wide row per customer) into all four tables."""
    if dict(incoming_df.dtypes)["row_id"] != "bigint":
        # A record's position in a CSV file is not comparable with the row versions of a stream.
        incoming_df = incoming_df.withColumn("row_id", F.lit(None).cast("bigint"))
    unaffected = delete_customers(warehouse, incoming_df)
    upserts = Warehouse.from_view(incoming_df, warehouse.versions)
    return Warehouse(
        {
            name: unaffected[name].unionByName(upserts[name])
            for name in WAREHOUSE_COLUMNS
        }
    )


def classify_changes(warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
    """Classify each incoming customer by merge outcome: 'inserted', 'updated' or 'unchanged'."""
    joined_df, is_unchanged = incoming_df, F.lit(True)
    for name, columns in WAREHOUSE_COLUMNS.items():
        existing_df = warehouse[name].select(
            "customer_id", F.struct(*columns[1:]).alias(name)
        )
        joined_df = joined_df.join(existing_df, "customer_id", "left")
        is_unchanged &= F.col(name).eqNullSafe(F.struct(*columns[1:]))
    change_type = (
        F.when(F.col("customers").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return joined_df.select("customer_id", change_type.alias("change"))


def get_latest_label_updates(
    updates_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return each known customer's latest label or revocation. ``churn`` and ``churn_flag`` are null if revoked."""
    label_updates_df = updates_df.where(
        "kind = 'revoke' OR (kind = 'label' AND churn IN ('Yes', 'No'))"
    )
    latest_df = top_n_per_key(
        label_updates_df, ["customer_id"], [F.desc(column) for column in UPDATE_ORDER]
    )
    return latest_df.join(customers_df, "customer_id", "left_semi").selectExpr(
        "customer_id",
        "IF(kind = 'label', churn, NULL) AS churn",
        "IF(kind = 'label', CAST(churn = 'Yes' AS int), NULL) AS churn_flag",
        *UPDATE_ORDER,
    )


def apply_label_updates(
    warehouse: Warehouse, latest_updates_df: DataFrame
) -> DataFrame:
    """Return the label table with the latest updates applied and the ``update_id`` of each changed row.

    In a versioned warehouse a new label inherits its customer's version, so an older delivery cannot overwrite it.
    """
    unaffected_df = warehouse["churn_status"].join(
        latest_updates_df, "customer_id", "left_anti"
    )
    relabelled_df = latest_updates_df.where(F.col("churn").isNotNull()).drop(
        "recorded_at"
    )
    if warehouse.versions:
        relabelled_df = relabelled_df.join(
            warehouse["customers"].select("customer_id", *warehouse.versions),
            "customer_id",
        )
    return unaffected_df.unionByName(relabelled_df, allowMissingColumns=True)


def get_rejected_updates(updates_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return updates with an unknown customer, kind or label, deduplicated by ``update_id``, with their ``reasons``."""
    # Look up each id once per salt and join back on both, which spreads a hot or null join key over many tasks.
    salted_df = updates_df.withColumn(
        "salt", random_int_below(LOOKUP_SALTS, "update_id", "lookup")
    )
    unmatched_df = (
        salted_df.select("customer_id", "salt")
        .distinct()
        .join(customers_df, "customer_id", "left_anti")
    )
    reasons = matching_condition_names(
        {
            "unknown customer": "customer_id IS NULL OR stranger",
            "unknown kind": "coalesce(kind, '') NOT IN ('label', 'revoke', 'erase')",
            "unknown label": "kind = 'label' AND coalesce(churn, '') NOT IN ('Yes', 'No')",
        }
    )
    flagged_df = salted_df.join(
        unmatched_df.withColumn("stranger", F.lit(True)),
        ["customer_id", "salt"],
        "left",
    )
    rejected_df = flagged_df.select(
        *updates_df.columns, reasons.alias("reasons")
    ).where(F.size("reasons") > 0)
    return rejected_df.dropDuplicates(["update_id"])


def get_customers_to_erase(updates_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return the known customers that have at least one erasure request."""
    erasure_requests_df = (
        updates_df.where(F.col("kind") == "erase").select("customer_id").distinct()
    )
    return customers_df.select("customer_id").join(
        erasure_requests_df, "customer_id", "left_semi"
    )


def delete_raw_customer_rows(
    rows: DataFrame, id_column: str, customers_df: DataFrame
) -> DataFrame:
    """Remove the given customers' raw rows, ignoring case and surrounding spaces when matching ids."""
    erased_ids_df = customers_df.select(
        F.upper(F.trim("customer_id")).alias("erased_id")
    )
    return rows.join(
        erased_ids_df, F.upper(F.trim(id_column)) == F.col("erased_id"), "left_anti"
    )
