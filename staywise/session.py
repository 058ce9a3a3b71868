"""Spark session configuration and parallelism helpers."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from typing import Concatenate, ParamSpec, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

P = ParamSpec("P")
T = TypeVar("T")

CONCURRENT_JOBS = 16

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On a caller-provided session, these apply only while a job runs and never override existing settings.
RUNTIME_DEFAULTS = {
    # Whole-stage codegen for wide subscriber rows can exceed the JVM's JIT method size limit and run
    # interpreted. Above this size, Spark falls back to generating smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Duplicates can arrive at any time, so request IDs never expire from streaming state. RocksDB keeps them off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("staywise").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> list[str]:
    """Apply any ``RUNTIME_DEFAULTS`` not already set on the session and return the applied keys.

    Local sessions also default to one shuffle partition per core, since streams open a state store per partition.
    """
    local_defaults = (
        {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
        if is_local(spark)
        else {}
    )
    missing = {
        key: value
        for key, value in (RUNTIME_DEFAULTS | local_defaults).items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    return list(missing)


def with_runtime_defaults(
    job: Callable[Concatenate[SparkSession, P], T],
) -> Callable[Concatenate[SparkSession, P], T]:
    """Wrap a job to call ``apply_runtime_defaults`` and restore the session config afterwards, even on failure."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: P.args, **kwargs: P.kwargs) -> T:
        applied_keys = apply_runtime_defaults(spark)
        try:
            return job(spark, *args, **kwargs)
        finally:
            for key in applied_keys:
                spark.conf.unset(key)

    return wrapper


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's job group and scheduler pool. On failure, tasks that have
    not started are cancelled.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def get_parallelism(spark: SparkSession) -> int:
    """Return Spark's default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return an explicit partition count for small but compute-heavy data that AQE would otherwise coalesce."""
    return (
        get_parallelism(spark)
        if is_local(spark)
        else max(
            get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    )


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame if its partition count would leave at least half of the cores idle."""
    parallelism = get_parallelism(rows.sparkSession)
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() <= parallelism // 2
        else rows
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
