"""Conversions between Arrow and numpy for variable-length values, in bounded-size chunks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Ragged:
    """A ragged array stored as flat values and offsets: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> "Ragged":
        """Create a view of a null-free column of numeric lists, or of strings or binaries interpreted as ``dtype``."""
        column = whole(column)
        offsets = _arrow_offsets(column)
        if _is_list(column.type):
            return cls(
                column.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]
            )
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        return cls(data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end]
            for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at ``positions``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[rows]
        return Ragged(
            self.values[spread(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def to_binary(self) -> pa.BinaryArray:
        """Convert each row to raw bytes, which Spark can move without per-element processing."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array with one list per row."""
        return build_list_array(pa.array(self.values), self.offsets)


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as a single contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def build_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack_by_group(name: str, group_keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per group, with each column's values packed as raw bytes. ``group_keys`` must be sorted."""
    group_starts = np.flatnonzero(run_start_mask(group_keys))
    offsets = np.append(group_starts, len(group_keys))
    packed_columns = {
        field: Ragged(values, offsets).to_binary() for field, values in columns.items()
    }
    return pa.table({name: group_keys[group_starts].astype(np.int64), **packed_columns})


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges ``[start, start + length)`` into one concatenated integer array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs marked by ``is_run_start``."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on integers."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` values each. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` of ``column`` each. An oversized row gets its own chunk."""
    return (
        batch[rows]
        for batch in batches
        for rows in slices(_byte_offsets(batch[column]), CHUNK_BYTES)
    )


def apply_in_chunks(
    function: Callable[[pa.Array], pa.Array], return_type: str, column: Column | str
) -> Column:
    """Apply a vectorised function to a column in chunks to bound the memory used by its temporaries."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            function(batch[rows])
            for batch in batches
            for rows in slices(_byte_offsets(batch), CHUNK_BYTES)
        )

    # Mark as nondeterministic, or Catalyst inlines the UDF into every use of its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def _is_list(data_type: pa.DataType) -> bool:
    return pa.types.is_list(data_type) or pa.types.is_large_list(data_type)


def _arrow_offsets(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros(1, np.int64)
    is_large = pa.types.is_large_list(column.type) or column.type in (
        pa.large_string(),
        pa.large_binary(),
    )
    offsets = np.frombuffer(
        column.buffers()[1],
        np.int64 if is_large else np.int32,
        column.offset + len(column) + 1,
    )
    return offsets[column.offset :].astype(np.int64)


def _byte_offsets(column: pa.Array) -> np.ndarray:
    """Return the cumulative byte size of a column's rows, recursing into nested types."""
    if pa.types.is_struct(column.type):
        return sum(map(_byte_offsets, column.flatten()))
    if pa.types.is_primitive(column.type):
        return np.arange(len(column) + 1) * max(1, column.type.bit_width // 8)
    offsets = _arrow_offsets(column)
    if not _is_list(column.type):
        return offsets
    if pa.types.is_primitive(column.type.value_type):
        return offsets * max(1, column.type.value_type.bit_width // 8)
    return _byte_offsets(column.values)[offsets]
