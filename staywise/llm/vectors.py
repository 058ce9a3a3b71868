"""Spark and NumPy helpers for embedding columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.llm.arrays import Ragged


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and contains no null, NaN or infinite values. Never returns null."""
    all_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return F.coalesce(all_finite, F.lit(False))


def max_dimension(*columns: pa.ChunkedArray) -> int:
    """Return the largest vector dimension across the columns, with a minimum of 1."""
    return max(int(Ragged.of(column).lengths.max(initial=1)) for column in columns)


def to_padded_matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``dimension`` columns."""
    vectors = Ragged.of(column)
    matrix = np.zeros((len(vectors), dimension), vectors.values.dtype)
    matrix[np.arange(dimension) < vectors.lengths[:, None]] = vectors.values
    return matrix


def directions(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in double precision, avoiding overflow. Zero rows stay zero."""
    matrix = matrix.astype(np.float64)
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
