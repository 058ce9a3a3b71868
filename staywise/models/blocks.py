"""Training data cached as NumPy blocks, for iterative algorithms that make hundreds of passes.

Each DataFrame pass would repeat query planning and row conversion. Here a pass is one small job: each task aggregates
statistics over its blocks, and ``treeReduce`` merges the partial results. Lost blocks are recomputed from lineage.
"""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

T = TypeVar("T")

SUMS_PER_REDUCER = 32


@contextmanager
def cached_blocks(
    rows: DataFrame, prepare: Callable[[pa.RecordBatch], tuple], block_rows: int
) -> Iterator[RDD]:
    """Yield a persisted RDD of array tuples, each built by ``prepare`` from at most ``block_rows`` rows."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, block_rows):
            yield pa.record_batch({"block": [pickle.dumps(prepare(batch))]})

    blocks = rows.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def total(blocks: RDD, measure: Callable[[tuple], T], add: Callable[[T, T], T]) -> T:
    """Map ``measure`` over the blocks and tree-reduce with ``add``, scaling the depth to the partition count."""
    depth = 1
    while SUMS_PER_REDUCER**depth < blocks.getNumPartitions():
        depth += 1
    return blocks.map(measure).treeReduce(add, depth)


def _rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of size ``rows``. The last batch may be smaller."""
    pending, remaining = [], rows
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*pending, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            pending = []
            remaining = rows
        pending.append(batch)
        remaining -= len(batch)
    if remaining < rows:
        yield pa.concat_batches(pending)
