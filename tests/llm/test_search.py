import math
import random

import numpy as np
import pytest

from staywise.llm import queries, search
from staywise.llm.search import top_inner_products
from staywise.llm.vectors import directions
from tests.llm.support import create_df, read_table_rows

INTEGERS = "vec_id long, embedding array<long>"
DOUBLES = "vec_id long, embedding array<double>"


def brute_force_search(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        other_rows = (row for row in candidate_rows if row[0] != query_id)
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in other_rows
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def run_search(spark, query_rows, candidate_rows, schema=INTEGERS, **options):
    result = top_inner_products(
        create_df(spark, query_rows, schema),
        create_df(spark, candidate_rows, schema),
        **options
    )
    return sorted(map(tuple, result.collect()))


@pytest.mark.parametrize("dimensions, spread", [(2, 0.0), (3, 2.0), (24, 0.3)])
def test_pruning_across_shards_and_buckets_matches_brute_force(
    spark, dimensions, spread
):
    rng = np.random.default_rng(dimensions)
    matrix = (
        directions(rng.normal(size=(3000, dimensions)))
        * 60
        * rng.lognormal(0, spread, (3000, 1))
    )
    rows = list(enumerate(matrix.astype(int).tolist()))
    assert run_search(
        spark, rows[::40], rows, shard_rows=1100, block_rows=30
    ) == brute_force_search(rows[::40], rows, 10)


def test_ties_zero_vectors_and_negative_scores(spark):
    rng = random.Random(1)
    rows = [(vec_id, [rng.randint(0, 2) for _ in range(3)]) for vec_id in range(900)]
    query_rows = [*rows[:5], (-1, [0, 0, 0]), (-2, [-5, -7, -1])]
    assert run_search(
        spark, query_rows, rows, k=60, shard_rows=50
    ) == brute_force_search(query_rows, rows, 60)


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(
    spark,
):
    rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [2**62, 0]),
        (4, [-(2**62), 0]),
    ]
    actual = run_search(spark, [(0, [2**30 + 1, 1])], rows)
    square = (2**30 + 1) ** 2
    assert [row[2:] for row in actual] == [
        (3, 2**63 - 1),
        (2, square + 2),
        (1, square + 1),
        (4, -(2**63)),
    ]


def test_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [1.0, 1.0, 9.0])]
    edge_cases = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan, 1.0]),
        (8, [math.inf, 0.0]),
        (None, [9.0, 9.0]),
        valid_rows[0],
    ]
    assert run_search(
        spark, valid_rows + edge_cases, valid_rows + edge_cases, DOUBLES
    ) == brute_force_search(valid_rows, valid_rows, 10)


def test_empty_queries_or_candidates(spark):
    assert run_search(spark, [], [(1, [1])]) == run_search(spark, [(1, [1])], []) == []


def test_high_local_threshold_prunes_most_candidate_pairs():
    unit_vectors = directions(np.random.default_rng(0).normal(size=(500, 6)))
    bucket = search._Vectors(np.arange(500), unit_vectors, np.ones(500), unit_vectors)
    pairs = set(
        zip(
            *search._prune_by_coordinates(
                unit_vectors[:50], np.full(50, 0.95), bucket, 10
            )
        )
    )
    assert set(zip(*np.nonzero(unit_vectors[:50] @ unit_vectors.T >= 0.95))) <= pairs
    assert len(pairs) < 0.05 * 50 * 500


def test_report_matches_brute_force(spark, small):
    vectors = read_table_rows(small, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in vectors
    ]
    report = queries.nearest_embeddings(spark, small)
    assert report.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, report.collect())) == brute_force_search(
        [row for row in rows if row[0] % 100 == 0], rows, 10
    )
