import math

import numpy as np
from pyspark.sql import functions as F

from staywise.llm import queries
from staywise.llm.similar_vectors import CollisionPlan, near_duplicate_vectors
from staywise.llm.vectors import directions
from tests.llm.support import (
    create_df,
    sort_rows,
    find_connected_components,
    read_table_rows,
)


def collect_duplicate_groups(spark, rows, **options):
    vectors = create_df(spark, rows, "vec_id long, embedding array<double>")
    return sort_rows(near_duplicate_vectors(vectors, **options).collect())


def brute_force_duplicate_groups(matrix):
    adjacency = directions(matrix) @ directions(matrix).T >= 0.95
    np.fill_diagonal(adjacency, False)
    components = find_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return sort_rows(
        (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
        for vec_id, root in components.items()
    )


def test_oversized_cells_count_each_pair_once(spark, like_a_cluster):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(3, 32))
    loose_cluster = centres[0] + 0.22 * rng.normal(size=(300, 32))
    tight_cluster = centres[1] + 0.01 * rng.normal(size=(300, 32))
    duplicates = np.vstack([tight_cluster[[0] * 100], 7 * tight_cluster[:5]])
    unrelated = rng.normal(size=(300, 32))
    matrix = rng.permutation(
        np.vstack([loose_cluster, tight_cluster, duplicates, unrelated])
    )
    assert collect_duplicate_groups(
        spark, enumerate(matrix.tolist()), cell_rows=70, recall=1 - 1e-9
    ) == brute_force_duplicate_groups(matrix)


def test_meets_recall_at_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = directions(rng.normal(size=(3000, 64)))
    noise = rng.normal(size=(3000, 64))
    orthogonal_vectors = directions(
        noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.95001, 0.94999], [2000, 1000])[:, None]
    matrix = np.vstack(
        [
            base_vectors,
            cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal_vectors,
        ]
    )
    matched_ids = [
        row[0]
        for row in collect_duplicate_groups(
            spark, enumerate(matrix.tolist()), cell_rows=256
        )
        if row[1] and row[0] < 3000
    ]
    assert max(matched_ids) < 2000 and len(matched_ids) >= 0.995 * 2000


def test_collision_counts_prune_unrelated_pairs():
    unit_vectors = directions(np.random.default_rng(2).normal(size=(1000, 64)))
    indices = np.arange(1000)
    plan = CollisionPlan.calibrated(0.95, 0.999, 32, 1)
    assert (
        sum(
            candidate_mask.sum()
            for _, _, candidate_mask in plan._colliding(
                plan.places_of(unit_vectors), indices, indices
            )
        )
        < 50
    )


def test_vectors_without_duplicates(spark):
    assert collect_duplicate_groups(
        spark, enumerate(np.eye(8).tolist())
    ) == brute_force_duplicate_groups(np.eye(8))


def test_edge_case_rows(spark):
    unmatched_rows = [
        (1, None),
        (2, [0.0, 0.0]),
        (3, [0.0, 0.0]),
        (4, [None, 1.0]),
        (5, [math.nan]),
        (6, [math.inf]),
        (7, []),
    ]
    matched_rows = [
        (8, [1e300, 0.0]),
        (9, [1e-300]),
        (10, [1.0, -0.0]),
        (10, [1.0, 0.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in unmatched_rows]
    expected += [(vec_id, 3, 8, vec_id == 8) for vec_id, _ in matched_rows]
    actual = collect_duplicate_groups(
        spark, [*unmatched_rows, *matched_rows, (None, [1.0, 0.0])]
    )
    assert actual == sort_rows([*expected, (None, 0, None, True)])


def test_repeated_rows_count_as_duplicates_and_conflicting_columns_are_ignored(
    spark, like_a_cluster
):
    rows = [(1, [1.0, 0.0])] * 3 + [
        (2, [1.0, 0.1]),
        (2, None),
        (3, [0.0, 1.0]),
        (4, [0.0, 1.0]),
    ]
    conflicting_columns = dict.fromkeys(
        ("node", "digest", "vector", "sketch", "copies"), F.lit("other")
    )
    vectors = create_df(spark, rows, "vec_id long, embedding array<float>").withColumns(
        conflicting_columns
    )
    expected = [(1, 3, 1, True)] * 3 + [
        (2, 3, 1, False),
        (2, 0, 2, True),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert sort_rows(near_duplicate_vectors(vectors).collect()) == sort_rows(expected)


def test_empty_input(spark):
    assert collect_duplicate_groups(spark, []) == []


def test_report_matches_brute_force(spark, small):
    matrix = np.array(
        [
            vector
            for _, vector in sorted(
                read_table_rows(small, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert sort_rows(
        queries.near_duplicate_embeddings(spark, small).collect()
    ) == brute_force_duplicate_groups(matrix)
