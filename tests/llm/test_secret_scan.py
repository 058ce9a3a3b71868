"""All credentials in this module are synthetic test data."""

import base64
import bz2
import gzip
import hashlib
import itertools
import lzma
import random
import re
import zlib
from urllib.parse import quote, quote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staywise.llm import queries, secret_scan
from staywise.llm.decoding import DecodedSegment
from staywise.llm.secret_scan import find_secrets, redact_secrets, scan
from tests.llm.support import documents, sort_rows, generate_text, read_table_rows

SECRET = "password=hunter2+x"
FRAGMENTS = [
    *"=:'\" \n%é😀\\",
    "ToKen",
    "to\u212aen",
    "api_key",
    "AKIA",
    "0123456789",
    "abc",
    "%41",
]


def b64(data):
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


ENCODERS = {
    ("url",): lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    ("unicode",): lambda text: "".join(
        f"\\u{ord(character):04x}" for character in text
    ),
    ("base64",): b64,
    ("base64", "gzip"): lambda text: b64(gzip.compress(text.encode(), mtime=0)),
    ("base64", "zlib"): lambda text: base64.urlsafe_b64encode(
        zlib.compress(text.encode())
    ).decode(),
    ("base64", "bzip2"): lambda text: b64(bz2.compress(text.encode())),
}


def find_plaintext_secrets(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_plaintext_findings_match_reference_patterns_and_all_spans_are_in_bounds(parts):
    text = "".join(parts)
    assert [
        finding[:3] for finding in scan(text) if not finding.encodings
    ] == find_plaintext_secrets(text)
    assert all(0 <= finding.start < finding.end <= len(text) for finding in scan(text))


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(depth):
    for layers in itertools.product(ENCODERS, repeat=depth):
        encoded = SECRET
        for layer in reversed(layers):
            encoded = ENCODERS[layer](encoded)
        (finding,) = scan(f"é😀 first\nsee {encoded} then")
        assert (finding.kind, finding.start, finding.encodings) == (
            "assign",
            13,
            list(itertools.chain(*layers)),
        )
        # Base64 padding encodes no data, so the span may exclude it.
        assert 0.85 * len(encoded) <= finding.end - finding.start <= len(encoded)


@pytest.mark.parametrize(
    "hidden",
    [
        quote(quote(SECRET)),
        quote_plus("token = abcdefgh"),
        "pass\u200bword=abcdefg",
        "ｔｏｋｅｎ＝abcdefg",
        "secret&quot;&#58;&#x20;abcdefg",
        r"token\": \"abcdefg",
        quote("ｔｏｋｅｎ=abcdefg"),
        b64(lzma.compress(SECRET.encode() + b" " * 500)).rstrip("="),
    ],
)
def test_reports_exact_span_for_obfuscated_secrets(hidden):
    assert [finding[:3] for finding in scan(f"a %20 b ({hidden}) c")] == [
        ("assign", 9, 9 + len(hidden))
    ]


def test_detects_base64_that_is_line_wrapped_or_adjacent_to_text():
    line_wrapped = base64.encodebytes(
        f"{'. ' * 25}{SECRET} {'. ' * 40}".encode()
    ).decode()
    assert [finding[:3] for finding in scan(line_wrapped)] == [("assign", 66, 92)]
    assert [finding[:3] for finding in scan(f"host/x/{b64(SECRET)}")] == [
        ("assign", 7, 31)
    ]


def test_reports_every_occurrence_of_repeated_blob():
    assert [finding.start for finding in scan(f"{b64(SECRET)} {b64(SECRET)}")] == [
        0,
        25,
    ]


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "unwrap",
        lambda text: iter([DecodedSegment("self", text, lambda *span: span)]),
    )
    assert scan(SECRET) == [("assign", 0, len(SECRET), [])]


def test_depth_has_no_fixed_limit_and_decompression_bomb_is_reported():
    (nested_finding,) = (
        finding
        for finding in scan("token%" + "25" * 300 + "3Dabcdefg")
        if finding.kind == "assign"
    )
    assert nested_finding.encodings == ["url"] * 301
    assert [finding.kind for finding in scan(b64(bz2.compress(b" " * (17 << 20))))] == [
        "opaque"
    ]


def test_edge_case_rows_and_redaction(spark):
    long_text = generate_text(random.Random(0), 400_000)
    texts = [
        None,
        "",
        "token=short 100% clean",
        f"a token={'ab12' * 8} b",
        f"{long_text} {b64(SECRET)}",
        SECRET,
        SECRET,
    ]
    result = documents(spark, enumerate(texts)).select(
        "doc_id", find_secrets("text"), redact_secrets("text")
    )
    _, findings, redacted = zip(*sorted(result.collect()))
    assert list(map(len, findings)) == [0, 0, 0, 2, 1, 1, 1]
    assert list(redacted) == [
        *texts[:3],
        "a [REDACTED] b",
        f"{long_text} [REDACTED]",
        "[REDACTED]",
        "[REDACTED]",
    ]


def test_empty_input(spark):
    assert (
        documents(spark, [])
        .select(find_secrets("text"), redact_secrets("text"))
        .collect()
        == []
    )


def test_report_matches_reference_patterns(spark, medium):
    expected = []
    for doc_id, text in read_table_rows(medium, "documents", "doc_id", "text"):
        findings = find_plaintext_secrets(text)
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = [
            sum(finding[0] == kind for finding in findings)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sort_rows(queries.secret_findings(spark, medium).collect()) == sort_rows(
        expected
    )
