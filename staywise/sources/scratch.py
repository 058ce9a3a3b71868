"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staywise.session import is_local
from staywise.sources import files

MAX_BROADCAST_ROWS = 100_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _CleanupScope(threading.local):
    """Thread-local cleanup callbacks for the innermost ``materialize_and_cleanup`` call.

    A copy that is pickled with a model starts empty.
    """

    cleanup: ExitStack | None = None

    def __reduce__(self):
        return type(self), ()


_CLEANUP_SCOPE = _CleanupScope()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    # This race is benign: each thread sets a valid directory. A lock can't be pickled with the models that call this.
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or _get_app_scratch_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return files.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and order."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    register_cleanup(_remove_checkpoint, checkpointed_df)
    return checkpointed_df


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet. Prefer this to a checkpoint when readers benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path, compression=compression)
    files.remove_at_exit(rows.sparkSession, path)
    register_cleanup(files.remove, rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then clean up the tables and broadcasts it created in this thread."""
    outer_cleanup = _CLEANUP_SCOPE.cleanup
    with ExitStack() as cleanup:
        _CLEANUP_SCOPE.cleanup = cleanup
        try:
            result_df = compute()
        finally:
            _CLEANUP_SCOPE.cleanup = outer_cleanup
        return materialize(result_df)


def register_cleanup(callback: Callable[..., None], *args) -> None:
    """Register ``callback`` to run after the enclosing ``materialize_and_cleanup``, if any, writes its result."""
    if _CLEANUP_SCOPE.cleanup is not None:
        _CLEANUP_SCOPE.cleanup.callback(callback, *args)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, default to deleting shuffle files when each query ends instead of waiting for driver GC."""
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Unlike a checkpoint, this leaves no files behind in a stream."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow, materialized join input and add a broadcast hint if it is small. Larger inputs are shuffled."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def collect_bounded(rows: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect a small DataFrame, such as a model table, raising ``ValueError`` if it exceeds ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"There are more than {limit:,} {what}.")
    return collected


def _remove_checkpoint(kept: DataFrame) -> None:
    files.remove(
        kept.sparkSession,
        kept._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )


def _get_app_scratch_dir(spark: SparkSession) -> str:
    scratch_dir = tempfile.mkdtemp(prefix="staywise-")
    files.remove_at_exit(spark, scratch_dir)
    return scratch_dir
