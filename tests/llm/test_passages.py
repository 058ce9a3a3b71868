import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staywise.llm import queries
from staywise.llm.anchors import find_anchor_runs
from staywise.llm.arrays import Ragged
from staywise.llm.passages import remove_repeated_passages
from staywise.llm.suffix_sort import sort_suffixes
from tests.llm.support import documents, sort_rows, generate_text, read_table_rows


def brute_force(rows, window_size=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            min_doc_id_by_window.setdefault(text[start : start + window_size], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[text[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, window_size=50, **options):
    result = remove_repeated_passages(
        documents(spark, rows), window_size, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, window_size))
    return {row.doc_id: row for row in result}


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"a", b"\xff", b"\0", b"a" * 30, b"ab" * 12]), max_size=30
    ),
    st.integers(1, 60),
)
def test_suffix_sort_matches_lexicographic_order(parts, depth):
    text = b"".join(parts)
    starts = np.arange(max(0, len(text) - depth + 1))
    order, is_group_start = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % 2, depth
    )
    sort_keys = [(start % 2, text[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and sort_keys == sorted(sort_keys)
    assert list(is_group_start) == [
        current != previous for previous, current in zip([None, *sort_keys], sort_keys)
    ]


def test_identical_and_adjacent_windows_share_anchors():
    text = generate_text(random.Random(0), 30_000)
    texts = Ragged.of(pa.array([text, "", "short", text[777:]]))
    runs, hashes = find_anchor_runs(texts, 50)
    anchor_by_window = {}
    for (start, n_windows, anchor_offset), anchor_hash in zip(
        runs.tolist(), hashes.tolist()
    ):
        for shift in range(n_windows):
            window = texts.values[start + shift : start + shift + 50].tobytes()
            assert anchor_by_window.setdefault(
                window, (anchor_hash, anchor_offset - shift)
            ) == (anchor_hash, anchor_offset - shift)
    assert runs["windows"].sum() == np.maximum(texts.lengths - 49, 0).sum()
    assert runs["windows"].mean() > 12


@pytest.mark.parametrize(
    "size, frequent_from", [(50, 4096), (50, 5), (50, 1), (9, 20), (200, 3)]
)
def test_shared_passages_match_brute_force(spark, size, frequent_from):
    rng = random.Random(size)
    shared_passages = [generate_text(rng, rng.randint(5, 80)) for _ in range(12)] + [
        "a" * 300,
        "ha " * 90,
    ]

    def generate_fragment():
        return (
            rng.choice(shared_passages)[rng.randint(0, 9) :]
            if rng.random() < 0.6
            else generate_text(rng, 8)
        )

    rows = [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randint(0, 6))))
        for doc_id in range(-20, 180)
    ]
    assert_matches_brute_force(
        spark, rows, size, block_bytes=8000, frequent_from=frequent_from
    )


def test_respects_minimum_length_and_document_boundaries(spark):
    text = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz", k=200))
    rows = [
        (1, text[:100]),
        (2, text[100:]),
        (3, f"[{text[:49]}]"),
        (4, f"<{text[:50]}>"),
    ]
    rows += [(5, text[75:125]), (6, text)]
    results_by_id = assert_matches_brute_force(spark, rows)
    assert [results_by_id[doc_id].text for doc_id in (3, 4, 5)] == [
        rows[2][1],
        "<>",
        rows[4][1],
    ]
    assert list(map(tuple, results_by_id[6].removed)) == [(0, 200)]


def test_edge_case_rows(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 40)
    long_text = generate_text(rng, 120_000)
    rows = [
        (1, None),
        (2, ""),
        (3, passage * 2),
        (3, passage * 2),
        (None, passage),
        (4, passage),
        (4, passage),
    ]
    rows += [
        (5, long_text + "é"),
        (6, long_text[1000:] + "è"),
        (7, "x" * 700_000),
        (8, "x" * 600_000),
    ]
    assert assert_matches_brute_force(spark, rows)[6].text == "\ufffd"


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_report_matches_brute_force(spark, small):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(
            read_table_rows(small, "documents", "doc_id", "text")
        )
    ]
    assert sort_rows(queries.repeated_passages(spark, small).collect()) == sort_rows(
        expected
    )
