"""Detect credentials in text, including those nested under multiple layers of encoding.

A worklist starts with the original text. Each layer is scanned, and the results of one more step of URL, Unicode,
base64 or compression decoding are added until no new layers appear. Layers are deduplicated by content and source
span, which prevents cycles. Findings are mapped back to spans of the original text.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.llm.arrays import apply_in_chunks
from staywise.llm.decoding import DecodedSegment, Span, unwrap
from staywise.llm.words import sanitize_utf8

KINDS = ASSIGN, ACCESS, HEX, OPAQUE = "assign", "access", "hex", "opaque"

# Character budget shared by all decoded layers of a text: a fixed allowance plus a multiple of the text length.
DECODING_ALLOWANCE = 32 << 20
DECODING_FACTOR = 64

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
# Maps each kind to its pattern and minimum secret length.
_RULES = {
    ASSIGN: (_ASSIGNMENT, 6),
    ACCESS: (re.compile(r"(?P<secret>AKIA[A-Z0-9]+)"), 20),
    HEX: (re.compile(r"(?P<secret>[0-9a-f][0-9a-f]{23,})"), 24),
}
_FINDINGS = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)
_FINDING = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encodings": pa.list_(pa.string()),
    }
)


class Finding(NamedTuple):
    """A secret's span in code points (end exclusive) and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def find_secrets(text: Column | str) -> Column:
    """Return all secrets in the text as an array of ``Finding`` structs, sorted by start and then ``KINDS`` order.

    Detects assignments to names such as ``password``, access key ids and long hexadecimal strings; spans of
    different kinds may overlap. Content that exceeds the decoding limits is reported as ``opaque``, not skipped.

    Null or empty text has no findings. Rows are scanned independently without a shuffle, so duplicate rows, extra
    columns and empty DataFrames need no special handling.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scan(text) for text in texts.to_pylist()], pa.list_(_FINDING))

    return apply_in_chunks(scan_batch, _FINDINGS, sanitize_utf8(text))


def redact_secrets(text: Column | str, placeholder: str = "[REDACTED]") -> Column:
    """Replace each run of overlapping findings with a placeholder. Nulls and text without findings pass through."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and _replace(text, scan(text), placeholder)
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    return apply_in_chunks(redact_batch, "string", F.make_valid_utf8(text))


def scan(text: str) -> list[Finding]:
    """Return the findings for one text. A span found in several layers is reported with the fewest encodings."""
    layer_by_span: dict[tuple[str, int, int], _Layer] = {}
    for layer, fully_decoded in _iter_decoded_layers(text):
        spans = [
            (kind, *layer.source_span(*span))
            for kind, span in _iter_rule_matches(layer.content.text)
        ]
        for span in spans if fully_decoded else [*spans, (OPAQUE, *layer.extent)]:
            if span not in layer_by_span or layer.depth < layer_by_span[span].depth:
                layer_by_span[span] = layer
    findings = (
        Finding(*span, layer.encodings) for span, layer in layer_by_span.items()
    )
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


@dataclass(frozen=True, eq=False)
class _Layer:
    content: DecodedSegment
    parent: "_Layer | None" = None
    depth: int = 0

    @property
    def extent(self) -> Span:
        return self.source_span(0, len(self.content.text))

    @property
    def encodings(self) -> list[str]:
        return [step.encoding for step in self._steps()][::-1]

    def source_span(self, start: int, end: int) -> Span:
        for step in self._steps():
            start, end = step.locate(start, end)
        return start, end

    def _steps(self) -> Iterator[DecodedSegment]:
        layer = self
        while layer.parent:
            yield layer.content
            layer = layer.parent


def _iter_decoded_layers(text: str) -> Iterator[tuple[_Layer, bool]]:
    """Yield each distinct layer and whether it will be fully decoded. Traversal is depth-first to limit memory use."""
    root = _Layer(DecodedSegment("", text, lambda *span: span))
    yield root, True
    worklist, seen = [(root, unwrap(text))], set()
    budget = DECODING_ALLOWANCE + DECODING_FACTOR * len(text)
    while worklist:
        parent, children = worklist[-1]
        if (content := next(children, None)) is None:
            worklist.pop()
            continue
        layer = _Layer(content, parent, parent.depth + 1)
        dedup_key = layer.extent, len(content.text), hash(content.text)
        if dedup_key not in seen:
            seen.add(dedup_key)
            budget -= len(content.text) + DECODING_FACTOR * layer.depth
            yield layer, content.complete and budget >= 0
            if budget >= 0:
                worklist.append((layer, unwrap(content.text)))


def _iter_rule_matches(text: str) -> Iterator[tuple[str, Span]]:
    for kind, (pattern, min_length) in _RULES.items():
        if kind != ASSIGN or ":" in text or "=" in text:
            yield from (
                (kind, match.span())
                for match in pattern.finditer(text)
                if len(match["secret"]) >= min_length
            )


def _replace(text: str, findings: list[Finding], placeholder: str) -> str:
    clean_segments, position = [], 0
    for finding in findings:
        if finding.start >= position:
            clean_segments.append(text[position : finding.start])
        position = max(position, finding.end)
    return placeholder.join([*clean_segments, text[position:]])
