"""The four subscriber tables, the views over them and their integrity checks."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.ratios import half_up
from staywise.operators.extract import VERSION_COLUMNS
from staywise.schema import VIEW_COLUMNS, WAREHOUSE_COLUMNS
from staywise.sources.scratch import stage
from staywise.sources.tables import read_tables

PROFILE_TABLES = ("customers", "accounts", "services")
CHILD_TABLES = ("accounts", "services", "churn_status")


@dataclass(frozen=True)
class Warehouse:
    """The ``customers``, ``accounts``, ``services`` and ``churn_status`` tables, each keyed by ``customer_id``."""

    tables: dict[str, DataFrame]
    prejoined: DataFrame | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, source: str, with_versions: bool = False
    ) -> "Warehouse":
        """Read the tables. ``with_versions`` keeps the row version columns written by a streaming load, if present."""
        tables = read_tables(
            spark, source, *WAREHOUSE_COLUMNS, declared=not with_versions
        )
        version_cols = cls(tables).versions if with_versions else ()
        return cls(
            {
                name: tables[name].selectExpr(*columns, *version_cols)
                for name, columns in WAREHOUSE_COLUMNS.items()
            }
        )

    @classmethod
    def from_view(
        cls, view_df: DataFrame, version_cols: Sequence[str] = ()
    ) -> "Warehouse":
        """Normalise wide subscriber rows into the four tables, including ``version_cols`` in each."""
        return cls(
            {
                name: view_df.selectExpr(*columns, *version_cols)
                for name, columns in WAREHOUSE_COLUMNS.items()
            }
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def versions(self) -> tuple[str, ...]:
        """The version columns if all tables have them, otherwise an empty tuple."""
        is_versioned = all(
            set(VERSION_COLUMNS) <= set(df.columns) for df in self.tables.values()
        )
        return VERSION_COLUMNS if is_versioned else ()

    def join(self, *table_names: str) -> DataFrame:
        """Inner join the named tables on ``customer_id``."""
        if self.prejoined is None or "churn_status" not in table_names:
            return reduce(
                lambda left, right: left.join(right, "customer_id"),
                (self[name] for name in table_names),
            )
        columns = [
            column for name in table_names for column in WAREHOUSE_COLUMNS[name][1:]
        ]
        return self.prejoined.where(
            " AND ".join(f"in_{name}" for name in table_names)
        ).selectExpr("customer_id", *columns)

    def restricted_to(self, ids_df: DataFrame) -> "Warehouse":
        """Filter every table to the customers in ``ids_df``."""
        return Warehouse(
            {
                name: df.join(ids_df, "customer_id", "left_semi")
                for name, df in self.tables.items()
            }
        )

    def joined_once(self) -> "Warehouse":
        """Pre-join the tables for repeated queries, so that each ``join`` with ``churn_status`` is just a scan."""
        joined_df = self["churn_status"].withColumn("in_churn_status", F.lit(True))
        for name in PROFILE_TABLES:
            joined_df = joined_df.join(
                self[name].withColumn(f"in_{name}", F.lit(True)), "customer_id", "left"
            )
        return Warehouse(self.tables, stage(joined_df))

    def spread(self) -> "Warehouse":
        """Hint sort-merge joins so that expensive per-row work downstream uses all cores.

        Small tables would otherwise use a broadcast join, leaving all the work to the task that reads a file.
        """
        return Warehouse({name: df.hint("merge") for name, df in self.tables.items()})

    def subscribers(self) -> DataFrame:
        """Return all customers with a full profile, labelled or not."""
        return self.join(*PROFILE_TABLES)

    def customer_360(self) -> DataFrame:
        """Return the 22-column view of customers with a full profile and a churn label."""
        return self.join(*WAREHOUSE_COLUMNS).selectExpr(*VIEW_COLUMNS)

    def create_views(self) -> None:
        """Register the four tables and ``customer_360`` as temporary views."""
        for name, df in (self.tables | {"customer_360": self.customer_360()}).items():
            df.createOrReplaceTempView(name)


def build_integrity_report(warehouse: Warehouse) -> DataFrame:
    """Return a one-row report of row counts, duplicate keys, orphaned child rows, null totals and the churn rate."""
    counts_df = _count_rows_per_customer(
        warehouse,
        {
            "customers": {},
            "accounts": {"null_totals": "total_charges IS NULL"},
            "services": {},
            "churn_status": {"churned": "churn_flag = 1"},
        },
    )
    count_exprs = {
        **{f"{name}_rows": name for name in WAREHOUSE_COLUMNS},
        "view_rows": f"IF(least({', '.join(WAREHOUSE_COLUMNS)}) > 0, 1, 0)",
        "duplicate_ids": "greatest(customers - 1, 0)",
        **{f"orphan_{name}": f"IF(customers = 0, {name}, 0)" for name in CHILD_TABLES},
        "null_total_charges": "null_totals",
    }
    churn_rate = half_up(F.sum("churned") * 100, F.sum("churn_status"), 2)
    return counts_df.agg(
        *_build_sum_exprs(count_exprs), churn_rate.alias("churn_rate_pct")
    )


def data_quality_gate(warehouse: Warehouse) -> DataFrame:
    """Return one row of seven data quality counts that indicate whether the warehouse is ready for modelling."""
    counts_df = _count_rows_per_customer(
        warehouse,
        {
            "customers": {"never_billed": "tenure = 0"},
            "accounts": {
                "null_totals": "total_charges IS NULL",
                "free": "monthly_charges <= 0",
            },
            "services": {},
        },
    )
    count_exprs = {
        "row_count": "customers",
        "duplicate_ids": "greatest(customers - 1, 0)",
        "null_total_charges": "null_totals",
        "unexplained_nulls": "IF(customers > never_billed, null_totals, 0)",
        "zero_tenure_customers": "never_billed",
        "non_positive_charges": "free",
        "customers_missing_services": "IF(services = 0, customers, 0)",
    }
    return counts_df.agg(*_build_sum_exprs(count_exprs))


def _count_rows_per_customer(
    warehouse: Warehouse, conditions_by_table: dict[str, dict[str, str]]
) -> DataFrame:
    """Count each table's rows, and the rows matching each condition, per customer id.

    Uses a single shuffle of narrow rows instead of one join per check.
    """
    flags_by_table = {
        table: {table: "true", **conditions}
        for table, conditions in conditions_by_table.items()
    }
    flag_dfs = [
        warehouse[table].selectExpr(
            "customer_id",
            *(
                f"CAST({condition} AS int) AS {name}"
                for name, condition in flags.items()
            ),
        )
        for table, flags in flags_by_table.items()
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), flag_dfs
    )
    return union_df.groupBy("customer_id").agg(
        *_build_sum_exprs(
            {name: name for flags in flags_by_table.values() for name in flags}
        )
    )


def _build_sum_exprs(exprs: dict[str, str]) -> list:
    return [F.expr(f"coalesce(sum({sql}), 0) AS {name}") for name, sql in exprs.items()]
