"""Decode one layer of encoding in a text and map decoded spans back to their source offsets.

Decoded bytes are represented as Latin-1 text so that decoders can be chained in any order.
"""

import binascii
import bz2
import lzma
import re
import sys
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from html.entities import html5
from typing import NamedTuple

Span = tuple[int, int]
Locator = Callable[[int, int], Span]

MAX_INFLATED_BYTES = 16 << 20

_PERCENT = re.compile(r"%[0-9A-Fa-f]{2}")
_PERCENT_OR_PLUS = re.compile(rf"{_PERCENT.pattern}|\+")
# String escapes and HTML entities, then full-width and invisible characters, either literal or as UTF-8 bytes.
_UNICODE = re.compile(
    r"""\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|\\u\{[0-9A-Fa-f]{1,6}\}|\\["'/\\]|%u[0-9A-Fa-f]{4}"""
    r"|&#[xX][0-9A-Fa-f]{1,6};|&#[0-9]{1,7};|&[A-Za-z]{2,8};"
    r"|\xef[\xbc\xbd][\x80-\xbf]|\xe2\x80[\x8b-\x8d]|[\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
)
_UNICODE_LEAD = re.compile(r"[\\%&\xe2\xef\u200b-\u200d\u2060\ufeff\uff01-\uff5e]")
_LINE_BREAK = re.compile(r"\r?\n")
# Standard or URL-safe alphabet; lines of 60+ characters may wrap. The shortest secret encodes to 16 characters.
_BASE64 = re.compile(
    r"[\w+/-][\w+/-]{15,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+", re.ASCII
)
_URL_SAFE = str.maketrans("-_", "+/")
# Magic bytes of the supported compression formats.
_COMPRESSED = re.compile(
    r"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00"
)
_DECOMPRESSORS = {
    "\x1f": ("gzip", lambda: zlib.decompressobj(zlib.MAX_WBITS | 16)),
    "x": ("zlib", zlib.decompressobj),
    "B": ("bzip2", bz2.BZ2Decompressor),
    "\xfd": ("xz", lambda: lzma.LZMADecompressor(memlimit=8 * MAX_INFLATED_BYTES)),
}
_MEANINGFUL = re.compile(
    rf"(?:[ -~]|[\xe2\xef][\x80-\xbf]{{2}}){{12}}|{_COMPRESSED.pattern}"
)


class DecodedSegment(NamedTuple):
    """A decoded text segment. ``locate`` maps spans to the source; ``complete`` is false if it hit the size limit."""

    encoding: str
    text: str
    locate: Locator
    complete: bool = True


def unwrap(text: str) -> Iterator[DecodedSegment]:
    """Yield every segment produced by decoding one layer of encoding in ``text``."""
    if "%" in text:
        for start, end in _find_matching_lines(_PERCENT, text):
            yield DecodedSegment(
                "url", *_replace_matches(text, start, end, _PERCENT, _unquote)
            )
            if "+" in text[start:end]:
                yield DecodedSegment(
                    "url",
                    *_replace_matches(text, start, end, _PERCENT_OR_PLUS, _unquote),
                )
    if _UNICODE_LEAD.search(text):
        for start, end in _find_matching_lines(_UNICODE, text):
            yield DecodedSegment(
                "unicode", *_replace_matches(text, start, end, _UNICODE, _unescape)
            )
    for match in _BASE64.finditer(text):
        yield from _decode_base64(text, *match.span())
    yield from _decompress_streams(text)


def _find_matching_lines(pattern: re.Pattern, text: str) -> Iterator[Span]:
    end = 0
    while match := pattern.search(text, end):
        end = text.find("\n", match.end()) % (len(text) + 1)
        yield text.rfind("\n", 0, match.start()) + 1, end


def _replace_matches(
    text: str, start: int, end: int, pattern: re.Pattern, convert: Callable[[str], str]
) -> tuple[str, Locator]:
    """Replace each match in ``text[start:end]`` with at most one character, or leave it unchanged."""
    parts = []
    decoded_offsets = [0]
    source_offsets = [start]
    for match in pattern.finditer(text, start, end):
        parts.append(text[source_offsets[-1] : match.start()] + convert(match[0]))
        decoded_offsets.append(decoded_offsets[-1] + len(parts[-1]))
        source_offsets.append(match.end())

    def locate(first: int, last: int) -> Span:
        i = bisect_right(decoded_offsets, first) - 1
        j = min(
            bisect_left(decoded_offsets, last), bisect_right(decoded_offsets, last) - 1
        )
        return (
            source_offsets[i] + first - decoded_offsets[i],
            source_offsets[j] + last - decoded_offsets[j],
        )

    return "".join(parts) + text[source_offsets[-1] : end], locate


def _unquote(escape: str) -> str:
    return " " if escape == "+" else chr(int(escape[1:], 16))


def _unescape(escape: str) -> str:
    if not escape.isascii():
        character = escape if len(escape) == 1 else escape.encode("latin-1").decode()
        return (
            ""
            if unicodedata.category(character) == "Cf"
            else unicodedata.normalize("NFKC", character)[:1]
        )
    if len(escape) == 2:
        return escape[1]
    if escape[0] == "&" and escape[1] != "#":
        return html5[escape[1:]][0] if escape[1:] in html5 else escape
    digits = escape[2:].strip("{};")
    code_point = (
        int(digits)
        if escape[0] == "&" and digits.isdigit()
        else int(digits.lstrip("xX"), 16)
    )
    return chr(code_point) if code_point <= sys.maxunicode else escape


def _decode_base64(text: str, start: int, end: int) -> Iterator[DecodedSegment]:
    """Decode a span at all four alignments, since unrelated text in the same alphabet may precede the payload."""
    encoded, locate_in_source = _replace_matches(
        text, start, end, _LINE_BREAK, lambda _: ""
    )
    encoded = encoded.translate(_URL_SAFE)
    for offset in range(4):
        size = len(encoded) - offset
        decoded = binascii.a2b_base64(encoded[offset:] + "A" * (-size % 4))[
            : size * 3 // 4
        ].decode("latin-1")

        def locate(first: int, last: int, offset: int = offset) -> Span:
            return locate_in_source(
                offset + first * 4 // 3, offset + (last * 4 + 2) // 3
            )

        if _MEANINGFUL.search(decoded):
            yield DecodedSegment("base64", decoded, locate)


def _decompress_streams(text: str) -> Iterator[DecodedSegment]:
    """Decompress embedded streams, mapping every span to its whole stream. Truncated streams yield partial output."""
    position, data = 0, None
    while match := _COMPRESSED.search(text, position):
        data = data or memoryview(text.encode("latin-1", "replace"))
        encoding, create_decompressor = _DECOMPRESSORS[match[0][0]]
        decompressor = create_decompressor()
        position = match.end()
        try:
            content = decompressor.decompress(data[match.start() :], MAX_INFLATED_BYTES)
        except (zlib.error, lzma.LZMAError, OSError):
            continue
        span = match.start(), len(text) - len(decompressor.unused_data)
        position = span[1] if decompressor.eof else position
        complete = decompressor.eof or len(content) < MAX_INFLATED_BYTES
        yield DecodedSegment(
            encoding, content.decode("latin-1"), lambda *_, span=span: span, complete
        )
