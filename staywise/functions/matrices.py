"""Conversions between ``array<double>`` columns and numpy matrices, one Arrow batch at a time."""

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from staywise.sources.scratch import register_cleanup

MatrixFunction = Callable[[np.ndarray], np.ndarray]


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty column of equal-length arrays as a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Losslessly encode each row as bytes: its width, two flag bits per entry, and all values other than 0 and 1.

    Most entries are indicator features, so a row shrinks to a quarter of its size and Spark moves it as one value.
    """
    num_rows, width = matrix.shape
    is_one = matrix == 1
    is_non_binary = (matrix != 0) & ~is_one
    bitmaps = np.packbits(np.hstack([is_one, is_non_binary]), axis=1)
    headers = np.zeros((num_rows, _header_word_count(width)), np.uint64)
    headers.view(np.uint32)[:, 0] = width
    headers.view(np.uint8)[:, 4 : 4 + bitmaps.shape[1]] = bitmaps
    keep_mask = np.hstack([np.ones(headers.shape, bool), is_non_binary])
    words = np.hstack([headers, np.ascontiguousarray(matrix, float).view(np.uint64)])[
        keep_mask
    ]
    offsets = np.append(0, 8 * np.cumsum(keep_mask.sum(axis=1))).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(words)]
    )


def unpack_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a non-empty column of equal-width rows from ``pack_rows`` into a matrix."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    words = np.frombuffer(data, np.uint64, (offsets[-1] - offsets[0]) // 8, offsets[0])
    width = int(words[:1].view(np.uint32)[0])
    header_indices = (offsets[:-1, None] - offsets[0]) // 8 + np.arange(
        _header_word_count(width)
    )
    flags = np.unpackbits(
        words[header_indices].view(np.uint8)[:, 4:], axis=1, count=2 * width
    ).view(bool)
    matrix = flags[:, :width].astype(float)
    matrix[flags[:, width:]] = np.delete(words, header_indices.ravel()).view(float)
    return matrix


def in_chunks(function: MatrixFunction, matrix: np.ndarray, rows: int) -> np.ndarray:
    """Apply a function to ``rows`` rows at a time, bounding memory when its temporaries far exceed its input."""
    return np.concatenate(
        [
            function(matrix[start : start + rows])
            for start in range(0, len(matrix), rows)
        ]
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on large positive or negative inputs."""
    return np.exp(-np.logaddexp(0, -log_odds))


def distance_factors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product is the squared Euclidean distances between rows of ``left`` and ``right``."""
    return (
        np.column_stack([left, np.square(left).sum(axis=1), np.ones(len(left))]),
        np.vstack([-2 * right.T, np.ones(len(right)), np.square(right).sum(axis=1)]),
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two small matrices."""
    return np.maximum(np.matmul(*distance_factors(left, right)), 0)


def apply_to_features(
    spark: SparkSession,
    function: Callable[..., np.ndarray],
    return_type: str,
    *extra_cols: str,
    features: str = "features"
) -> Column:
    """Apply a vectorised function to ``features`` and any ``extra_cols``, returning a scalar or an array per row.

    The function captures a fitted model, whose size is bounded by its hyperparameters, and is broadcast
    once rather than serialised with every task.
    """
    broadcast_function = spark.sparkContext.broadcast(_PickleByValue(function))
    register_cleanup(broadcast_function.destroy)

    def apply(*columns: pa.Array) -> pa.Array:
        inputs = (
            (
                column.to_numpy()
                if pa.types.is_primitive(column.type)
                else to_matrix(column)
            )
            for column in columns
        )
        result = broadcast_function.value(*inputs)
        return to_list_array(result) if result.ndim == 2 else pa.array(result)

    # Mark as nondeterministic, or Catalyst inlines the UDF into every filter on its result and runs the model twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(features, *extra_cols)


def _header_word_count(width: int) -> int:
    return (32 + 2 * width + 63) // 64


class _PickleByValue:
    """Serialise a function by value. Broadcasts use plain pickle, which would try to import it on the executor."""

    def __init__(self, function: MatrixFunction):
        self.function = function

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.function),)
