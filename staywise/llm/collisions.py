"""Count window collisions on sorted projections, 64 pairs at a time.

Positions on a projection are signed bytes, which allows a counting sort. Each prefix of a sorted projection is stored
as a bitset of its points, and a window is the difference of two prefixes. The per-pair counters are bit-sliced
(O'Neil and Quass, 1997): one bitset per binary digit.
"""

from dataclasses import dataclass

import numpy as np

PLACES = 256
WORD_BITS = 64

# Row indices, column indices and a boolean mask over their pairs.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Windows:
    """Bitsets of the points ``outside`` each window, indexed by projection and window centre."""

    outside: np.ndarray

    @classmethod
    def around(cls, positions: np.ndarray, reach: int) -> "Windows":
        """Build windows of radius ``reach``. ``positions`` has one row of signed bytes per point."""
        num_points, num_projections = positions.shape
        word_index, bit_index = np.divmod(np.arange(num_points), WORD_BITS)
        bit_masks = 1 << bit_index.astype(np.uint64)
        num_words = _bitset_word_count(num_points)
        starts, ends = (
            np.clip(np.arange(PLACES) + shift, 0, PLACES)
            for shift in (-reach, reach + 1)
        )
        outside = np.empty((num_projections, PLACES, num_words), np.uint64)
        for bitsets, bins in zip(outside, _steps(positions).T):
            prefixes = np.zeros((PLACES + 1, num_words), np.uint64)
            np.add.at(prefixes.ravel(), (bins + 1) * num_words + word_index, bit_masks)
            np.cumsum(prefixes, axis=0, out=prefixes)
            np.bitwise_or(
                prefixes.take(starts, axis=0), ~prefixes.take(ends, axis=0), out=bitsets
            )
        return cls(outside)

    def colliding(
        self, queries: np.ndarray, min_collisions: int, num_points: int
    ) -> Block:
        """Find the (query, point) pairs that collide in at least ``min_collisions`` windows.

        ``queries`` has one row of positions per query. Only the first ``num_points`` points are considered.
        """
        max_misses = len(self.outside) - min_collisions
        failed = np.zeros((len(queries), _bitset_word_count(num_points)), np.uint64)
        # Each pair's counter starts at max_misses and is decremented on every miss. The pair fails on underflow.
        bit_slices = [
            ~failed if max_misses >> bit & 1 else failed.copy()
            for bit in range(max_misses.bit_length())
        ]
        for outside, centres in zip(
            self.outside[:, :, : _bitset_word_count(num_points)], _steps(queries).T
        ):
            borrow = outside[centres]
            for bit_slice in bit_slices:
                bit_slice ^= borrow
                borrow &= bit_slice
            failed |= borrow
        passed = ~failed
        rows = np.flatnonzero(passed.any(axis=1))
        word_indices = np.flatnonzero(passed.any(axis=0))
        columns = (word_indices[:, None] * WORD_BITS + np.arange(WORD_BITS)).ravel()
        columns = columns[columns < num_points]
        packed = np.ascontiguousarray(passed[np.ix_(rows, word_indices)], "<u8").view(
            np.uint8
        )
        return (
            rows,
            columns,
            np.unpackbits(packed, axis=1, count=len(columns), bitorder="little").view(
                bool
            ),
        )


def trim_block(rows: np.ndarray, columns: np.ndarray, mask: np.ndarray) -> Block:
    """Drop the rows and columns of a block that have no pair set in the mask."""
    used_rows = mask.any(axis=1)
    used_columns = mask.any(axis=0)
    return (
        rows[used_rows],
        columns[used_columns],
        mask[used_rows].compress(used_columns, axis=1),
    )


def _steps(positions: np.ndarray) -> np.ndarray:
    return positions.astype(np.intp) + PLACES // 2


def _bitset_word_count(num_bits: int) -> int:
    return -(-num_bits // WORD_BITS)
