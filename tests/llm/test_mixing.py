import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from staywise.llm import queries
from staywise.llm.mixing import allocate_capped_targets, mix_sources, interleave_blocks
from tests.llm.support import create_df, sort_rows, read_table_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_from_capped_sources():
    assert allocate_capped_targets(120, [1, 2, 3], [999, 999, 999]) == [20, 40, 60]
    assert allocate_capped_targets(120, [1, 2, 3], [999, 50, 30]) == [40, 50, 30]
    assert allocate_capped_targets(10, [1, 2, 3, 0], [99, 99, 0, 99]) == [
        Fraction(10, 3),
        Fraction(20, 3),
        0,
        0,
    ]
    with pytest.raises(ValueError):
        allocate_capped_targets(1, [-1], [1])


def test_schedule_follows_van_der_corput_sequence_and_tracks_source_proportions(spark):
    block_counts = [300, 0, 7, 1000, 93]
    points = [int(f"{step:011b}"[::-1], 2) for step in range(2048)]
    sources = [
        int(np.searchsorted(np.cumsum(block_counts), point, "right"))
        for point in points
        if point < sum(block_counts)
    ]
    expected = [
        (slot, source, sources[:slot].count(source))
        for slot, source in enumerate(sources)
    ]
    assert (
        sorted(map(tuple, interleave_blocks(spark, block_counts).collect())) == expected
    )
    assert (
        max(
            abs(block - slot * block_counts[source] / sum(block_counts))
            for slot, source, block in expected
        )
        < 4
    )


def test_fills_blocks_and_reshuffles_each_epoch(spark, like_a_cluster):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 90), rng.choice("aaaaaabbc"))
        for doc_id in range(400)
    ]
    docs_df = create_df(spark, rows, DOCUMENTS_SCHEMA)
    weights = {"a": 1, "b": 2, "c": 9}
    mix = mix_sources(docs_df, weights, block_words=32)
    pieces = sorted(mix.pieces.collect())
    usage = mix.usage().collect()

    words_per_slot = Counter()
    doc_order = defaultdict(dict)
    for piece in pieces:
        assert piece.offset == words_per_slot[piece.slot]
        words_per_slot[piece.slot] += piece.end - piece.start
        doc_order[piece.source, piece.epoch].setdefault(piece.doc_id)
    assert (
        sorted(words_per_slot) == list(range(len(words_per_slot)))
        and sum(num_words != 32 for num_words in words_per_slot.values()) <= 3
    )
    assert list(doc_order["c", 0]) != list(doc_order["c", 1]) and sorted(
        doc_order["c", 0]
    ) == sorted(doc_order["c", 1])
    assert all(row.taken == 3 * row.size for row in usage if row.source == "c")
    assert sum(row.taken for row in usage) == pytest.approx(
        sum(row.size for row in usage), abs=1
    )
    assert (
        sorted(
            mix_sources(
                docs_df.repartition(5), weights, block_words=32
            ).pieces.collect()
        )
        == pieces
    )


def test_handles_edge_case_documents(spark):
    rows = [
        (1, None, "B"),
        (2, " \n", "B"),
        (3, "a\u00a0b c", "a"),
        (3, "a\u00a0b c", "a"),
        (None, "x y z", "é"),
    ]
    rows.append((4, "w " * 300_000, None))
    usage = (
        mix_sources(create_df(spark, rows, DOCUMENTS_SCHEMA), queries.cycling_weights)
        .usage()
        .collect()
    )
    assert sort_rows(usage) == sort_rows(
        [
            (1, "B", 0, 0, 0.0, 0),
            (2, "B", 0, 0, 0.0, 0),
            (3, "a", 2, 2, 6.0, 6),
            (None, "é", 3, 3, 9.0, 9),
            (4, None, 300_000, 300_000, 299_990.0, 299_990),
        ]
    )


def test_empty_input(spark):
    assert (
        mix_sources(create_df(spark, [], DOCUMENTS_SCHEMA), {}).usage().collect() == []
    )


def test_source_mix_report_meets_all_targets(spark, small):
    report = queries.source_mix(spark, small).collect()
    word_counts = {
        doc_id: len(text.encode().split())
        for doc_id, text in read_table_rows(small, "documents", "doc_id", "text")
    }
    assert {row.doc_id: row.size for row in report} == word_counts
    assert all(row.taken <= 3 * row.size for row in report)
    targets = {row.source: row.target for row in report}
    assert sum(targets.values()) == pytest.approx(sum(word_counts.values()))
    for source, target in targets.items():
        assert sum(
            row.taken for row in report if row.source == source
        ) == pytest.approx(target, abs=0.5)
