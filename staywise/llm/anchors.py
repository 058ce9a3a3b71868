"""Content-defined anchor sampling, which guarantees an anchor in every text window of a given length.

A window's anchor is the substring, just over half the window length, that starts or ends with the window's
lowest-hashing 8-byte k-mer (a mod-minimizer; Groot Koerkamp and Pibiri, 2024). It depends only on the window's
content, so identical windows have identical anchors at the same offset. Adjacent windows usually share an anchor:
about 14 consecutive windows for a window size of 50 bytes.
"""

import numpy as np

from staywise.llm.arrays import Ragged, run_start_mask, distinct
from staywise.llm.words import sliding_uint64, hash_spans

MIN_WINDOW_BYTES = 9
MAX_WINDOW_BYTES = 4096

# A run of consecutive windows sharing an anchor: start position, window count, and anchor offset in the first window.
RUN_DTYPE = np.dtype([("start", "<i4"), ("windows", "<i2"), ("lead", "<i2")])

# Process windows in chunks small enough that positions fit in the low 16 bits of a hash.
_CHUNK_BYTES = (1 << 16) - MAX_WINDOW_BYTES


def find_anchor_runs(texts: Ragged, window_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return runs of windows that share an anchor, and the anchor hashes. Windows spanning texts are excluded."""
    num_candidates = (window_bytes - 7) // 2
    num_windows = max(0, len(texts.values) - window_bytes + 1)
    kmers = sliding_uint64(texts.values)
    anchors = np.empty(num_windows, np.int32)
    for start in range(0, num_windows, _CHUNK_BYTES):
        stop = min(start + _CHUNK_BYTES, num_windows)
        anchors[start:stop] = start + _anchor_positions(
            kmers[start : stop + 2 * num_candidates - 1], num_candidates
        )

    start_limits = np.maximum(texts.offsets[:-1], texts.offsets[1:] - window_bytes + 1)
    bounds = distinct(
        np.concatenate(
            [np.flatnonzero(run_start_mask(anchors)), texts.offsets, start_limits]
        ).clip(max=num_windows)
    )
    valid_indices = np.flatnonzero(
        bounds[:-1] < start_limits[texts.row_at(bounds[:-1])]
    )
    starts = bounds[valid_indices]
    runs = build_run_records(
        starts, bounds[valid_indices + 1] - starts, anchors[starts] - starts
    )
    return runs, hash_spans(texts.values, anchors[starts], num_candidates + 8)


def build_run_records(
    starts: np.ndarray,
    window_counts: np.ndarray | int,
    anchor_offsets: np.ndarray | int = 0,
) -> np.ndarray:
    """Build a structured array of ``RUN_DTYPE`` records."""
    records = np.empty(len(starts), RUN_DTYPE)
    records["start"], records["windows"], records["lead"] = (
        starts,
        window_counts,
        anchor_offsets,
    )
    return records


def _anchor_positions(kmers: np.ndarray, num_candidates: int) -> np.ndarray:
    positions = np.arange(len(kmers), dtype=np.int32)
    minimizers = (((kmers + 1) * 0x9E3779B97F4A7C15) >> 49).astype(
        np.int32
    ) << 16 | positions
    span = 1
    while span < 2 * num_candidates:
        step = min(span, 2 * num_candidates - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    minimizers &= 0xFFFF
    return minimizers - (
        minimizers - positions[: len(minimizers)] >= num_candidates
    ) * np.int32(num_candidates)
