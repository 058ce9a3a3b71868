import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from staywise.llm.collisions import Windows, trim_block


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 200),
    st.integers(0, 20),
    st.integers(1, 40),
    st.integers(0, 260),
    st.data(),
)
def test_bitset_collision_counts_match_brute_force(
    num_members, num_queries, num_projections, radius, data
):
    rng = np.random.default_rng(data.draw(st.integers(0, 1000)))
    member_coords, query_coords = (
        rng.integers(-128, 128, (size, num_projections), np.int8)
        for size in (num_members, num_queries)
    )
    min_collisions = data.draw(st.integers(0, num_projections))
    num_candidates = data.draw(st.integers(0, num_members))
    rows, columns, match_mask = trim_block(
        *Windows.around(member_coords, radius).colliding(
            query_coords, min_collisions, num_candidates
        )
    )
    actual = np.zeros((num_queries, num_candidates), bool)
    actual[np.ix_(rows, columns)] = match_mask
    collision_counts = (
        np.abs(query_coords[:, None].astype(int) - member_coords[:num_candidates])
        <= radius
    ).sum(axis=2)
    assert np.array_equal(actual, collision_counts >= min_collisions)
