r"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Splits match the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``,
vectorized over a whole batch. Letter and number classes follow Unicode 16.0, as in the tokenizers library.
"""

import re
import unicodedata
from collections.abc import Collection, Iterator

import numpy as np

from staywise.llm.arrays import Ragged, spread

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)

# Letter and number code points added in Unicode 15.1 and 16.0. unicodedata only covers them all from Python 3.14.
_RECENT_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
    11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0
    2EBF0-2EE5D
"""
_RECENT_NUMBERS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA
"""


def word_offsets(texts: Ragged, special_tokens: Collection[bytes] = ()) -> np.ndarray:
    """Return word start offsets in valid UTF-8 texts, plus the final end offset. Each special token is one word."""
    data = texts.values
    char_classes = _classify_bytes(texts.values)
    special_starts, special_ends = _find_special_tokens(texts, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[np.concatenate([texts.offsets, special_starts, special_ends])] = (
        True
    )
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, it becomes the word's prefix.
    last_whitespace = np.flatnonzero(
        is_boundary[1:] & ~is_hard_boundary[1:] & (char_classes == _SPACE)
    )
    is_boundary[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(contraction)] = (
            False,
            True,
        )

    is_boundary[spread(special_starts + 1, special_ends - special_starts - 1)] = False
    return np.flatnonzero(is_boundary)


def _expand_code_point_ranges(ranges: str) -> Iterator[str]:
    for bounds in (entry.split("-") for entry in ranges.split()):
        yield from map(chr, range(int(bounds[0], 16), int(bounds[-1], 16) + 1))


_RECENT_CHAR_CLASSES = dict.fromkeys(
    _expand_code_point_ranges(_RECENT_LETTERS), _LETTER
)
_RECENT_CHAR_CLASSES |= dict.fromkeys(
    _expand_code_point_ranges(_RECENT_NUMBERS), _NUMBER
)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category == "Z" or character in "\t\n\v\f\r\x85":
        return _SPACE
    return {"L": _LETTER, "N": _NUMBER}.get(
        category, _RECENT_CHAR_CLASSES.get(character, _OTHER)
    )


_ASCII_CHAR_CLASSES = bytes(_classify_char(chr(byte)) for byte in range(128)).ljust(
    256, b"\0"
)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    class_lookup = np.array(
        [_classify_char(chr(code_point)) for code_point in unique_code_points], np.uint8
    )
    char_classes[non_ascii] = class_lookup[inverse][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return char_classes


def _find_special_tokens(
    texts: Ragged, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end offsets of the leftmost-longest special token matches within each text."""
    data, spans = texts.values.tobytes(), []
    if any(token in data for token in special_tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        bounds = zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
        spans = [
            match.span()
            for start, end in bounds
            for match in pattern.finditer(data, start, end)
        ]
    return np.array(spans, np.int64).reshape(-1, 2).T
