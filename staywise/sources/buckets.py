"""Parquet tables bucketed by join key to avoid shuffles.

Spark stores bucketing metadata only in its catalog. These tables are path-based, so they are temporarily
registered as external tables while being written or opened.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staywise.functions.sqltext import quoted
from staywise.sources import files

ROWS_PER_BUCKET = 5_000_000
MIN_BUCKETS = 32
MAX_BUCKETS = 65_536


def choose_bucket_count(row_count: int) -> int:
    """Return a power-of-two bucket count, or 0 if the table is so small that bucketing would only limit parallelism."""
    buckets = 1 << (row_count // ROWS_PER_BUCKET).bit_length()
    return min(buckets, MAX_BUCKETS) if buckets >= MIN_BUCKETS else 0


def write_bucketed(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write one sorted file per bucket to a new directory."""
    with _temporary_table(rows.sparkSession) as table_name:
        writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(
            table_name, "parquet", path=files.qualify_path(rows.sparkSession, path)
        )


def read_bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """Read a table written by ``write_bucketed``."""
    schema_ddl = spark.read.parquet(path).schema.toDDL()
    location = quoted(files.qualify_path(spark, path))
    with _temporary_table(spark) as table_name:
        bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION {location}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"staywise_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # Dropping an external table does not delete its data files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
