import itertools
import random

import numpy as np
import pytest

from staywise.llm import queries
from staywise.llm.components import connected_components
from staywise.llm.near_duplicates import near_duplicates
from staywise.llm.signatures import SignatureScheme
from staywise.session import create_local_df
from tests.llm.support import (
    documents,
    sort_rows,
    generate_text,
    find_connected_components,
    read_table_rows,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if left_set
        and 100 * len(left_set & right_set) >= 75 * len(left_set | right_set)
    ]
    components = find_connected_components(shingle_sets, edges)
    return sort_rows(
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    )


def run_near_duplicates(spark, rows, **options):
    return sort_rows(near_duplicates(documents(spark, rows), **options).collect())


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize(
    "scheme",
    [SignatureScheme(), SignatureScheme(8, 16, 2, 1), SignatureScheme(5, 4, 0, 16)],
)
def test_signatures_within_radius_share_an_index_key(scheme):
    rng = np.random.default_rng(0)
    signature = scheme.sign([rng.integers(1 << 63, size=50).astype(np.uint64)])
    for _ in range(200):
        # Worst case: all chunks but one exceed the per-chunk error limit by one.
        errors = np.full(scheme.chunks, scheme.chunk_errors + 1)
        errors[rng.integers(scheme.chunks)] -= 1
        error_positions = [
            rng.permutation(scheme.chunk_symbols)[:count].tolist() for count in errors
        ]
        perturbed = signature ^ np.array(
            [
                sum(1 << scheme.symbol_bits * pos for pos in row)
                for row in error_positions
            ],
            np.uint64,
        )
        assert scheme.errors_by_chunk(signature, perturbed).sum() == scheme.radius
        assert (scheme.index_keys(signature) == scheme.index_keys(perturbed)).sum() == 1


def test_signature_distances_follow_binomial_distribution_assumed_by_miss_probability():
    scheme = SignatureScheme()
    rng = np.random.default_rng(1)
    unions = rng.integers(1 << 63, size=(3000, 80)).astype(np.uint64)
    distances = scheme.errors_by_chunk(
        scheme.sign(list(unions[:, :70])), scheme.sign(list(unions[:, 10:]))
    ).sum(axis=1)
    assert distances.mean() == pytest.approx(
        50, abs=0.5
    ) and distances.std() == pytest.approx(37.5**0.5, abs=0.3)
    assert scheme.miss_probability(0.75) < 3e-6


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    rows = [
        (1, make_numbered_words(0, 104)),
        (2, make_numbered_words(0, 79)),
        (3, make_numbered_words(1000, 1104)),
        (4, make_numbered_words(1000, 1078)),
    ]
    ids = random.Random(0).sample(range(10, 50), 40)
    rows += [
        (doc_id, make_numbered_words(2000 + 10 * step, 2104 + 10 * step))
        for step, doc_id in enumerate(ids)
    ]
    actual = run_near_duplicates(spark, rows)
    assert actual == brute_force(rows)
    assert {row[2] for row in actual} == {1, 3, 4, 10}


def test_finds_duplicates_when_bucket_hubs_have_no_matches(spark):
    """Many earlier, longer documents contain all of each pair's shingles, so they become the hubs of all its buckets."""
    shared_prefix = make_numbered_words(0, 60)
    rows = [
        (
            doc_id,
            f"{shared_prefix} {make_numbered_words(100 * doc_id, 100 * doc_id + 20)}",
        )
        for doc_id in range(1, 60)
    ]
    rows += [(100 + step, make_numbered_words(0, 60 - 3 * step)) for step in range(12)]
    actual = run_near_duplicates(spark, rows, tile_rows=4)
    assert actual == brute_force(rows)
    assert sum(row[2] == 100 for row in actual) == 12


def test_large_groups_of_exact_and_near_duplicates(spark, like_a_cluster):
    rng = random.Random(4)
    words = generate_text(rng, 120).split()
    edited_texts = (
        " ".join(
            word if rng.random() > 0.03 else generate_text(rng, 1) for word in words
        )
        for _ in range(400)
    )
    rows = list(
        enumerate(
            [
                *edited_texts,
                *[generate_text(rng, 30)] * 300,
                *(generate_text(rng, 50) for _ in range(100)),
            ]
        )
    )
    assert run_near_duplicates(spark, rows, tile_rows=32) == brute_force(rows)


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(5), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "Two words"),
        (5, "two\x0bWORDS "),
        (6, "words two"),
        (7, "two"),
    ]
    rows += [
        (8, "É"),
        (9, "é"),
        (10, long_text),
        (-11, long_text[:-5000]),
        (12, "a\u00a0b"),
        (13, "a b"),
        (14, "z" * 500_000),
    ]
    extra_rows = [(None, "two words"), (5, "two words")]
    assert run_near_duplicates(spark, rows + extra_rows) == sort_rows(
        [*brute_force(rows), (None, 1, None, True), (5, 1, 4, False)]
    )


def test_empty_input(spark):
    assert run_near_duplicates(spark, []) == []


def test_connected_components_of_long_shuffled_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(300), 300)
    edges = [
        *itertools.pairwise(path),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    expected = find_connected_components(itertools.chain(*edges), edges)
    actual = connected_components(
        create_local_df(spark, [*edges, (1, None)], "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_report_matches_brute_force(spark, small):
    rows = read_table_rows(small, "documents", "doc_id", "text")
    assert sort_rows(
        queries.near_duplicate_documents(spark, small).collect()
    ) == brute_force(rows)
