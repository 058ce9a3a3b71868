"""Table readers. A source is either a directory of ``<name>.parquet`` tables or a job's output location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staywise.schema import TABLE_SCHEMAS
from staywise.sources import files
from staywise.sources.releases import find_current, split_release
from staywise.sources.upserts import is_upserted, read_upserted


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether ``read_table`` would find the table."""
    artifact, (base_dir, _) = f"{name}.parquet", split_release(source)
    return (
        files.exists(spark, files.join(base_dir, artifact))
        or find_current(spark, source, artifact) is not None
    )


def get_bucket_count(spark: SparkSession, source: str, name: str) -> int:
    """Return the stored table's bucket count, or 0 if it is not bucketed."""
    release = find_current(spark, source, f"{name}.parquet")
    return (
        release.read_json(f"{name}.buckets")["buckets"]
        if release and release.has(f"{name}.buckets.json")
        else 0
    )


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a single table from ``source``."""
    return read_tables(spark, source, name)[name]


def read_or_empty(
    spark: SparkSession, source: str, name: str, schema: StructType
) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if the stream has not published it yet."""
    return (
        read_table(spark, source, name)
        if has_table(spark, source, name)
        else spark.createDataFrame([], schema)
    )


def read_if_present(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an optional table, or return an empty DataFrame with its declared schema if it is missing."""
    return read_or_empty(spark, source, name, StructType.fromDDL(TABLE_SCHEMAS[name]))


def read_tables(
    spark: SparkSession, source: str, *names: str, declared: bool = True
) -> dict[str, DataFrame]:
    """Read a consistent snapshot of tables, each from the latest release containing it or else the base directory.

    If ``declared`` is false, published tables are read with all their stored columns instead of the declared schema.
    """
    current_release = find_current(spark, source)

    def read_from_snapshot(name: str) -> DataFrame:
        artifact = f"{name}.parquet"
        schema = TABLE_SCHEMAS.get(name)
        release = current_release and find_current(
            spark, current_release.folder, artifact
        )
        if release is None:
            return spark.read.load(
                files.join(split_release(source)[0], artifact), "parquet", schema
            )
        if is_upserted(release):
            return read_upserted(release, name)
        return release.read_table(name, schema if declared else None)

    return {name: read_from_snapshot(name) for name in names}


def stream_table(
    spark: SparkSession, source: str, name: str, max_bytes_per_batch: int
) -> DataFrame:
    """Read a table in ``source`` as a file stream using its declared schema."""
    # Spark's file stream source requires a directory or a glob. The braces make this a glob, so a single file works too.
    path = files.join(source, f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(path)
    )
