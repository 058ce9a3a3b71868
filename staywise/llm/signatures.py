"""Text shingle sets and the compact sketches used for candidate generation."""

import hashlib
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from staywise.functions.hashing import mix
from staywise.llm.arrays import (
    Ragged,
    distinct,
    lengths_to_offsets,
    spread,
    build_struct_array,
)
from staywise.llm.words import hash_words, classify_whitespace
from staywise.settings import SEED

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, parity binary"
PARITY_BITS = 1024
SHINGLE_BATCH_SIZE = 1024

# The low bits of an index key store the index of its source chunk.
KEY_CHUNK_MASK = 0xFF


@dataclass(frozen=True)
class SignatureScheme:
    """A b-bit MinHash signature (Li and König, 2010), chunked for multi-index hashing (Norouzi et al., 2012).

    By the pigeonhole principle, two signatures that differ in at most ``radius`` symbols have a chunk in which they
    differ in at most ``chunk_errors``. Masking every combination of that many symbols in every chunk therefore
    guarantees a shared index key.
    """

    chunks: int = 40
    chunk_symbols: int = 5
    chunk_errors: int = 1
    symbol_bits: int = 12

    def __post_init__(self) -> None:
        if (
            self.chunk_symbols * self.symbol_bits > 64
            or not 0 < self.chunks <= KEY_CHUNK_MASK + 1
        ):
            raise ValueError("A signature has 1 to 256 chunks of at most 64 bits.")
        if not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError("A chunk must have more symbols than errors.")

    @property
    def symbols(self) -> int:
        """The number of hash functions."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The Hamming distance, in symbols, up to which all pairs are found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        """The number of index keys per document."""
        return self.chunks * math.comb(self.chunk_symbols, self.chunk_errors)

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that sets with this Jaccard similarity have signatures more than ``radius`` apart."""
        p_diff = (1 - similarity) * (1 - 2.0**-self.symbol_bits)
        distances = range(self.radius + 1, self.symbols + 1)
        return sum(
            math.comb(self.symbols, n) * p_diff**n * (1 - p_diff) ** (self.symbols - n)
            for n in distances
        )

    def sign(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures: one row per set, with one packed integer per chunk."""
        multipliers = (
            np.random.default_rng(SEED).integers(
                1 << 32, size=(self.symbols, 1), dtype=np.uint32
            )
            | 1
        )
        min_hashes = np.full(
            (len(sets), self.symbols), np.iinfo(np.uint32).max, np.uint32
        )
        for row_min_hashes, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[
                    start : start + SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                np.minimum(row_min_hashes, permuted.min(axis=1), out=row_min_hashes)
        symbols = mix(min_hashes.astype(np.uint64)) >> (64 - self.symbol_bits)
        return (
            symbols.reshape(-1, self.chunks, self.chunk_symbols) << self._shifts
        ).sum(axis=2)

    def index_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row per signature, with a key for each chunk and each combination of masked symbols."""
        mask_combinations = itertools.combinations(
            self._symbol_masks.tolist(), self.chunk_errors
        )
        wildcard_masks = np.array(
            [sum(combination) for combination in mask_combinations], np.uint64
        )
        chunk_ids = np.arange(self.chunks, dtype=np.uint64)[:, None]
        hashed = mix(mix(signatures[:, :, None] | wildcard_masks) + wildcard_masks)
        return (hashed & ~np.uint64(KEY_CHUNK_MASK) | chunk_ids).reshape(
            len(signatures), self.keys_per_signature
        )

    def errors_by_chunk(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the differing symbols in each chunk for pairs of signatures."""
        difference = left ^ right
        return sum(
            ((difference & mask) != 0).view(np.uint8) for mask in self._symbol_masks
        )

    @property
    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_symbols, dtype=np.uint64) * self.symbol_bits

    @property
    def _symbol_masks(self) -> np.ndarray:
        return np.uint64((1 << self.symbol_bits) - 1) << self._shifts


def shingle_sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after lowercasing ASCII letters.

    A text shorter than ``shingle_words`` yields a single shingle of all its words. A text without words yields none.
    """
    texts = Ragged.of(column)
    lowercased = Ragged(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )
    words = hash_words(lowercased, classify_whitespace(texts.values))
    # Zero-pad between texts so that a short text's shingle does not include words from the next text.
    starts = lengths_to_offsets(words.lengths + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[spread(starts[:-1], words.lengths)] = words.values
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        shingles = (
            shingles * 0x9E3779B97F4A7C15 + padded[offset : offset + len(shingles)]
        )
    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    return [
        distinct(row)
        for row in Ragged(
            mix(shingles[spread(starts[:-1], counts)]), lengths_to_offsets(counts)
        )
    ]


def sketch(sets: list[np.ndarray], scheme: SignatureScheme) -> pa.StructArray:
    """Build a ``SKETCH_SCHEMA`` struct for each set: its size, content digest, signature and parity bitmap.

    The parity bitmap records whether each of ``PARITY_BITS`` hash buckets contains an odd number of shingles. The
    Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    bucket_counts = (
        np.bincount((row % PARITY_BITS).astype(np.int64), minlength=PARITY_BITS)
        for row in sets
    )
    return build_struct_array(
        n_shingles=pa.array(map(len, sets), pa.int64()),
        digest=pa.array(
            (hashlib.sha256(row).digest()[:16] for row in sets), pa.binary()
        ),
        signature=pa.array((row.tobytes() for row in scheme.sign(sets)), pa.binary()),
        parity=pa.array(
            (
                np.packbits(counts.astype(np.uint8) & 1).tobytes()
                for counts in bucket_counts
            ),
            pa.binary(),
        ),
    )
