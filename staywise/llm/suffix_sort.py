"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all unresolved groups.

Multikey quicksort orders the suffixes by their first few bytes, which separates most unrelated ones. The remaining
groups share long prefixes and are each sorted with a blind trie. Its nodes store only a branching depth and
a byte, so a common prefix is skipped in one comparison instead of one partitioning step per 64-bit word.
"""

import numpy as np

from staywise.llm.arrays import run_start_mask, runs
from staywise.llm.words import sliding_uint64

SHALLOW_BYTES = 16


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_BYTES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by bucket and then by their first ``depth`` bytes, which must all be in bounds.

    Returns the sort order as indexes into ``starts``, and a mask of the entries that differ from their predecessor.
    """
    words = sliding_uint64(text)
    rng = np.random.default_rng(0)
    order = np.argsort(buckets)
    is_boundary = np.append(run_start_mask(buckets[order]), True)
    prefix_lengths = np.zeros(len(starts), np.int64)
    for limit, partition in (
        (min(shallow_depth, depth), _partition_by_pivot),
        (depth, _partition_by_trie_path),
    ):
        active = np.arange(len(starts))
        while len(
            active := active[
                (prefix_lengths[active] < limit)
                & ~(is_boundary[active] & is_boundary[active + 1])
            ]
        ):
            group_starts, group_sizes = runs(is_boundary[active])
            suffix_ids = order[active]
            offsets = prefix_lengths[active]
            positions = starts[suffix_ids] + offsets
            pivots = np.repeat(
                positions[group_starts + rng.integers(group_sizes)], group_sizes
            )
            branches, matched_bytes = partition(
                words, positions, pivots, depth - offsets
            )
            subgroups = (np.repeat(group_starts, group_sizes) << 32) + branches
            permutation = np.argsort(subgroups, kind="stable")
            order[active], prefix_lengths[active] = (
                suffix_ids[permutation],
                (offsets + matched_bytes)[permutation],
            )
            is_boundary[active] = run_start_mask(subgroups[permutation])
    return order, is_boundary[:-1]


def _partition_by_pivot(
    words: np.ndarray, positions: np.ndarray, pivots: np.ndarray, left: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one three-way quicksort partition on the next eight bytes. Only suffixes equal to the pivot advance."""
    width = np.minimum(left, 8)
    excess_bits = (64 - 8 * width).astype(np.uint64)
    key = words[positions].byteswap() >> excess_bits
    pivot = words[pivots].byteswap() >> excess_bits
    return (key > pivot).astype(np.int64) - (key < pivot), np.where(
        key == pivot, width, 0
    )


def _partition_by_trie_path(
    words: np.ndarray, positions: np.ndarray, leaves: np.ndarray, left: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one root-to-leaf path of each group's blind trie and number its branches from left to right.

    A suffix branches off where it first differs from the leaf. Suffixes on the same branch form a subtrie, whose
    own path is built next; those that match the leaf are assigned to branch 0.
    """
    lcp = _common_prefix_lengths(words, positions, leaves, left)
    suffix_byte, leaf_byte = (
        (words[offsets + lcp] & 0xFF).astype(np.int64)
        for offsets in (positions, leaves)
    )
    height = left - lcp
    branches = np.where(
        height > 0,
        np.where(suffix_byte < leaf_byte, -height, height) * 256 + suffix_byte,
        0,
    )
    return branches, np.minimum(lcp + 1, left)


def _common_prefix_lengths(
    words: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    lcp = limits.copy()
    pending = np.flatnonzero(starts_a != starts_b)
    offset = 0
    while len(pending):
        difference = (
            words[starts_a[pending] + offset] ^ words[starts_b[pending] + offset]
        )
        differs = difference != 0
        lowest_bit = difference[differs] & -difference[differs]
        lcp[pending[differs]] = (
            offset + np.bitwise_count(lowest_bit - 1).astype(np.int64) // 8
        )
        offset += 8
        pending = pending[~differs & (limits[pending] > offset)]
    return np.minimum(lcp, limits)
