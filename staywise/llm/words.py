"""Vectorized tokenization and word hashing for batches of UTF-8 texts."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions.hashing import mix
from staywise.llm.arrays import Ragged, lengths_to_offsets, spread

SPACE, LETTER, MARK = 0, 1, 2

# For word counts and shingling, a word is any run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WHITESPACE_CLASS_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else LETTER for byte in range(256)
)
_CHAR_CLASS_TABLE = bytes(
    (
        MARK
        if char_class == LETTER and byte < 128 and not chr(byte).isalnum()
        else char_class
    )
    for byte, char_class in enumerate(_WHITESPACE_CLASS_TABLE)
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in concatenated texts. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def sanitize_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def classify_whitespace(data: np.ndarray) -> np.ndarray:
    """Classify each byte as ``SPACE`` if it is ASCII whitespace and ``LETTER`` otherwise."""
    return np.frombuffer(data.tobytes().translate(_WHITESPACE_CLASS_TABLE), np.uint8)


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Classify each byte of valid UTF-8 as whitespace, alphanumeric or punctuation."""
    char_classes = np.frombuffer(bytearray(data).translate(_CHAR_CLASS_TABLE), np.uint8)
    # Treat U+0080 to U+00BF and U+2000 to U+203F as non-ASCII punctuation: quotes, dashes and inverted marks.
    latin1_starts = np.flatnonzero(data == 0xC2)
    general_punct_starts = np.flatnonzero(data == 0xE2)
    char_classes[latin1_starts[:, None] + np.arange(2)] = MARK
    char_classes[
        general_punct_starts[data[general_punct_starts + 1] == 0x80, None]
        + np.arange(3)
    ] = MARK
    return char_classes


def find_spans(char_classes: np.ndarray, text_offsets: np.ndarray) -> Spans:
    """Find the maximal runs of a single character class within each text, excluding ``SPACE`` runs."""
    is_boundary = np.ones(len(char_classes) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    non_space_runs = np.flatnonzero(char_classes[boundaries[:-1]])
    starts = boundaries[non_space_runs]
    return Spans(
        starts,
        boundaries[non_space_runs + 1] - starts,
        np.searchsorted(starts, text_offsets),
    )


def hash_words(texts: Ragged, char_classes: np.ndarray) -> Ragged:
    """Return the 64-bit hashes of each text's words, in order."""
    words = find_spans(char_classes, texts.offsets)
    return Ragged(hash_spans(texts.values, words.starts, words.lengths), words.offsets)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    chunks = sliding_uint64(data)
    lengths = np.broadcast_to(lengths, starts.shape)
    hashes = mix(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * spread(1, tail_counts)
    tail_chunks = chunks[np.repeat(starts[long_spans], tail_counts) + tail_offsets]
    tail_chunks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_spans], tail_counts) - tail_offsets, 8)
    ]
    hashes[long_spans] += np.add.reduceat(
        mix(tail_chunks ^ mix(tail_offsets.astype(np.uint64))),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes
