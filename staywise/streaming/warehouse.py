"""Streaming jobs that update the warehouse and its churn metrics as deliveries and label updates arrive.

Both jobs upsert by source timestamp, so duplicates, stale late-arriving rows and replayed batches have no
effect. When restarted with the same ``output``, each resumes from its checkpoint. See ``runner.run`` for
``every``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.ratios import half_up
from staywise.operators.extract import VERSION_COLUMNS, get_latest_records, split_valid
from staywise.operators.maintenance import UPDATE_ORDER, get_latest_label_updates
from staywise.operators.ordering import top_n_per_key
from staywise.operators.warehouse import CHILD_TABLES, Warehouse
from staywise.schema import TABLE_SCHEMAS, VIEW_COLUMNS, WAREHOUSE_COLUMNS
from staywise.session import create_local_df, with_runtime_defaults
from staywise.sources import files, scratch
from staywise.sources.releases import pin_current_release, find_current, publish
from staywise.sources.scratch import broadcast_if_small, cached
from staywise.sources.tables import read_table, read_tables, stream_table
from staywise.sources.upserts import upsert
from staywise.streaming.runner import BYTES_PER_BATCH, run

_FIGURES = ("customers", "churned", "mrr_at_risk")


@with_runtime_defaults
def stream_load_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Upsert each delivery's valid rows into the warehouse at ``output``, and its invalid rows into ``quarantine``.

    The tables are updated atomically. Any other job can use ``output`` as its source and, while the stream is
    stopped, merge, relabel or erase in place; a revoked label or erased customer reappears if delivered again.
    Returns the warehouse view, with the ``row_id`` and ``delivered_at`` of each customer's latest row.
    """
    output = output or scratch.new_scratch_path(spark, "output")
    extract_stream = stream_table(spark, source, "subscriber_extract", bytes_per_batch)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        valid_df, invalid_df = split_valid(batch_df)
        with cached(batch_df), cached(get_latest_records(valid_df)) as latest_df:
            tables = Warehouse.from_view(latest_df, VERSION_COLUMNS).tables
            keys = dict.fromkeys(tables, "customer_id") | {"quarantine": "row_id"}
            upsert(
                batch_df.sparkSession,
                output,
                tables | {"quarantine": invalid_df},
                keys,
                VERSION_COLUMNS,
            )

    run(
        output,
        "warehouse",
        extract_stream.writeStream.foreachBatch(upsert_batch),
        every,
    )
    if find_current(spark, output) is None:
        upsert_batch(create_local_df(spark, [], TABLE_SCHEMAS["subscriber_extract"]), 0)
    stored_tables = read_tables(spark, output, *WAREHOUSE_COLUMNS)
    tables_to_join = stored_tables | {
        name: stored_tables[name].drop(*VERSION_COLUMNS) for name in CHILD_TABLES
    }
    return (
        Warehouse(tables_to_join)
        .join(*WAREHOUSE_COLUMNS)
        .selectExpr(*VIEW_COLUMNS, "row_id", "delivered_at")
    )


@with_runtime_defaults
def stream_churn_by_contract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    warehouse: str | None = None,
    every: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Incrementally maintain ``churn_by_contract`` as ``status_updates`` sets, corrects and revokes labels.

    The warehouse (in ``source`` by default) is read from the snapshot pinned when the stream first started; later
    releases are ignored. For each updated customer, the stream stores the delta between their latest label and the
    snapshot's. Each batch adjusts the totals by the change in those deltas, and commits both atomically.
    """
    output = output or scratch.new_scratch_path(spark, "output")
    snapshot = Warehouse.read(
        spark, _pin_initial_snapshot(spark, warehouse or source, output)
    )
    state_path = files.join(output, "differences")

    def apply_updates(updates_df: DataFrame, _batch_id: int) -> None:
        with cached(updates_df), cached(
            updates_df.select("customer_id").distinct()
        ) as customer_ids_df:
            _upsert_deltas_and_totals(
                snapshot, updates_df, broadcast_if_small(customer_ids_df), state_path
            )
        metrics_df = (
            read_table(spark, state_path, "totals")
            .where("customers > 0")
            .select(
                "contract",
                "customers",
                "churned",
                half_up(F.col("churned") * 100, F.col("customers"), 2).alias(
                    "churn_rate_pct"
                ),
                F.col("mrr_at_risk").cast("double"),
            )
        )
        with publish(spark, output) as release:
            release.write_table("churn_by_contract", metrics_df)

    updates_stream = stream_table(spark, source, "status_updates", bytes_per_batch)
    run(
        output,
        "churn_by_contract",
        updates_stream.writeStream.foreachBatch(apply_updates),
        every,
    )
    if find_current(spark, output) is None:
        apply_updates(create_local_df(spark, [], TABLE_SCHEMAS["status_updates"]), 0)
    return read_table(spark, output, "churn_by_contract")


def _pin_initial_snapshot(spark: SparkSession, warehouse: str, output: str) -> str:
    """Return the path of the warehouse snapshot pinned on the first run, which is recorded next to the checkpoint."""
    metadata_path = files.join(output, "_progress", "warehouse")
    if find_current(spark, metadata_path) is None:
        with publish(spark, metadata_path) as release:
            release.write_json(
                "warehouse",
                files.qualify_path(spark, pin_current_release(spark, warehouse)),
            )
    return find_current(spark, metadata_path).read_json("warehouse")


def _upsert_deltas_and_totals(
    snapshot: Warehouse,
    updates_df: DataFrame,
    customer_ids_df: DataFrame,
    state_path: str,
) -> None:
    """Upsert the deltas for updates newer than the stored state, along with the resulting totals."""
    spark = updates_df.sparkSession
    affected = snapshot.restricted_to(customer_ids_df)
    relabelled_df = (
        get_latest_label_updates(updates_df, affected["customers"])
        .join(affected["accounts"], "customer_id")
        .join(
            affected["churn_status"].selectExpr(
                "customer_id", "churn_flag AS old_flag"
            ),
            "customer_id",
            "left",
        )
    )
    incoming_df = _with_deltas(relabelled_df).select(
        "customer_id", "contract", *_FIGURES, *UPDATE_ORDER
    )
    if previous := find_current(spark, state_path):
        stored_deltas_df, totals_df = read_tables(
            spark, state_path, "differences", "totals"
        ).values()
    else:
        labelled_df = snapshot.join("accounts", "churn_status").withColumn(
            "old_flag", F.lit(None).cast("int")
        )
        stored_deltas_df = incoming_df.limit(0)
        totals_df = _with_deltas(labelled_df)

    existing_df = stored_deltas_df.join(
        customer_ids_df, "customer_id", "left_semi"
    ).select(*incoming_df.columns)
    with cached(
        top_n_per_key(
            existing_df.union(incoming_df),
            ["customer_id"],
            list(map(F.desc, UPDATE_ORDER)),
        )
    ) as latest_df:
        retractions_df = existing_df.select(
            "contract", *(-F.col(metric) for metric in _FIGURES)
        )
        contributions_df = (
            totals_df.select("contract", *_FIGURES)
            .union(retractions_df)
            .union(latest_df.select("contract", *_FIGURES))
        )
        # Release names increase monotonically, so the release that rows were computed from serves as their version.
        based_on = F.lit(previous.name if previous else "")
        tables = {
            "differences": latest_df,
            "totals": _aggregate_totals(contributions_df),
        }
        versioned_tables = {
            name: df.withColumn("based_on", based_on) for name, df in tables.items()
        }
        upsert(
            spark,
            state_path,
            versioned_tables,
            {"differences": "customer_id", "totals": "contract"},
            ["based_on"],
        )


def _with_deltas(accounts: DataFrame) -> DataFrame:
    """Add each account's metric deltas for the change from ``old_flag`` to ``churn_flag``. Null means unlabelled."""
    churn_delta_expr = "IF(churn_flag = 1, 1L, 0L) - IF(old_flag = 1, 1L, 0L)"
    return accounts.selectExpr(
        "*",
        "IF(churn_flag IS NULL, 0L, 1L) - IF(old_flag IS NULL, 0L, 1L) AS customers",
        f"{churn_delta_expr} AS churned",
        f"CAST({churn_delta_expr} AS int) * monthly_charges AS mrr_at_risk",
    )


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    totals_df = rows.groupBy("contract").agg(
        *(F.sum(metric).alias(metric) for metric in _FIGURES)
    )
    return totals_df.withColumn(
        "mrr_at_risk", F.col("mrr_at_risk").cast("decimal(24,2)")
    )
