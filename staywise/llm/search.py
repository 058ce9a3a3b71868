"""Exact top-k inner product search using norm-bucketed retrieval (Teflioudi et al., 2015).

Candidates are partitioned into shards by descending norm. Each query block first searches the shard with the
largest norms to get a score threshold per query. Queries are then routed only to shards whose norms are large
enough to reach that threshold. Within a shard, each bucket of similar norms converts the score threshold to a
local cosine threshold. Above 1 the bucket is skipped; near 1 candidates are pruned on the query's largest
coordinates; otherwise they are pruned by norm alone. The remaining candidates are scored exactly.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from staywise.functions.hashing import random_int_below
from staywise.llm.arrays import run_start_mask, runs, spread
from staywise.llm.staging import checkpoint_and_free_shuffles
from staywise.llm.vectors import directions, is_finite, to_padded_matrix, max_dimension

LENGTH_CLASSES = 256
LENGTH_CLASSES_PER_DOUBLING = 4
BUCKET_LENGTH_RATIO = 0.9
MIN_BUCKET_ROWS = 32
MAX_BUCKET_ROWS = 512
COORDINATE_PRUNING_THRESHOLD = 0.9
FOCUS_COORDINATES = 5
PAIR_BATCH_SIZE = 4096

# Floating-point bounds are relaxed by this tolerance so that rounding never prunes a true top-k result.
_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)

Pairs = tuple[np.ndarray, np.ndarray]


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return each query's top ``k`` candidates, excluding itself: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Ties are broken by the smaller id. If both inputs are integral the score is an exact long that saturates on
    overflow; otherwise it is a double. Each task handles about ``block_rows`` queries and ``shard_rows`` candidates.

    Rows with a null id, a null vector, or null or non-finite components are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    inputs = queries, candidates
    is_integral = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    queries, candidates = (
        checkpoint_and_free_shuffles(
            _prepare_vectors(df, id_column, vector_column, element_type)
        )
        for df in inputs
    )

    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    queries = queries.withColumn(
        "block", random_int_below(num_blocks, "id", "query block")
    )
    cumulative_counts = _cumulative_class_counts(candidates)
    length_class = _length_class(F.col("norm"))
    position = cumulative_counts[length_class + 1] + random_int_below(
        cumulative_counts[length_class] - cumulative_counts[length_class + 1],
        "id",
        "shard",
    )
    shards = candidates.withColumn("shard", F.floor(position / shard_rows))
    shards = shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))
    )

    def search(routed_queries: DataFrame, target_shards: DataFrame) -> DataFrame:
        cogrouped = routed_queries.groupBy("block", "shard").cogroup(
            target_shards.groupBy("block", "shard")
        )
        schema = f"query_id long, vec_id long, score {element_type}"
        return cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, k), schema
        )

    initial_queries = queries.withColumns(
        {"to_beat": F.lit(-math.inf), "shard": F.lit(0).cast("long")}
    )
    initial_matches = checkpoint_and_free_shuffles(
        search(initial_queries, shards.where("shard = 0"))
    )
    remaining_matches = search(
        _route_to_remaining_shards(
            queries, initial_matches, cumulative_counts, k, shard_rows
        ),
        shards.where("shard > 0"),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        initial_matches.union(remaining_matches)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def _prepare_vectors(
    rows: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    vector = F.col(vector_column).cast(f"array<{element_type}>")
    typed = rows.select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    deduplicated = (
        typed.where(F.col("id").isNotNull() & is_finite(F.col("vector")))
        .groupBy("id")
        .agg(F.min("vector"))
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, component: acc + F.pow(component, 2)
    )
    return deduplicated.toDF("id", "vector").withColumn("norm", F.sqrt(squared_norm))


def _length_class(norm: Column) -> Column:
    """Bin a norm on an ascending log scale. Zero and negative values map to the lowest class."""
    scaled = F.log2(norm) * LENGTH_CLASSES_PER_DOUBLING + LENGTH_CLASSES / 2
    return F.least(F.greatest(scaled, F.lit(0)), F.lit(LENGTH_CLASSES - 1)).cast("int")


def _cumulative_class_counts(candidates: DataFrame) -> Column:
    """Return an array literal with the number of candidates at or above each length class."""
    counts = np.zeros(LENGTH_CLASSES + 1, np.int64)
    for length_class, count in (
        candidates.groupBy(_length_class(F.col("norm"))).count().collect()
    ):
        counts[length_class] = count
    return F.expr(
        f"array({', '.join(f'{total}L' for total in counts[::-1].cumsum()[::-1])})"
    )


def _route_to_remaining_shards(
    queries: DataFrame,
    initial_matches: DataFrame,
    cumulative_counts: Column,
    k: int,
    shard_rows: int,
) -> DataFrame:
    """Replicate each query to every remaining shard whose norms may be large enough to reach its top ``k``."""
    kth_score = F.when(F.count("*") == k, F.min("score").cast("double"))
    with_thresholds = queries.join(
        initial_matches.groupBy(F.col("query_id").alias("id")).agg(
            kth_score.alias("kth")
        ),
        "id",
        "left",
    )
    with_thresholds = with_thresholds.withColumn(
        "to_beat", F.coalesce("kth", F.lit(-math.inf))
    ).drop("kth")
    min_norm = F.nanvl(F.try_divide("to_beat", "norm"), F.lit(0.0)) * (1 - _TOLERANCE)
    last_shard = F.floor((cumulative_counts[_length_class(min_norm)] - 1) / shard_rows)
    return with_thresholds.where(last_shard > 0).withColumn(
        "shard", F.explode(F.sequence(F.lit(1).cast("long"), last_shard))
    )


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    components: np.ndarray
    norms: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimension: int) -> "_Vectors":
        matrix = to_padded_matrix(table["vector"], dimension)
        return cls(
            table["id"].to_numpy(), matrix, table["norm"].to_numpy(), directions(matrix)
        )

    def __getitem__(self, rows: slice | np.ndarray) -> "_Vectors":
        return _Vectors(
            self.ids[rows],
            self.components[rows],
            self.norms[rows],
            self.directions[rows],
        )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    dimension = max_dimension(block["vector"], shard["vector"])
    queries = _Vectors.of(block, dimension)
    score_thresholds = block["to_beat"].to_numpy().copy()
    top_k = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.components.dtype),
    )
    for bucket in _split_into_buckets(
        _Vectors.of(shard.sort_by([("norm", "descending")]), dimension)
    ):
        cosines = _required_cosines(score_thresholds, queries.norms * bucket.norms[0])
        if (cosines > 1).all():
            break
        has_high_threshold = cosines >= COORDINATE_PRUNING_THRESHOLD
        for prune, query_mask in (
            (_prune_by_length, ~has_high_threshold),
            (_prune_by_coordinates, has_high_threshold & (cosines <= 1)),
        ):
            for query_indices in np.array_split(
                np.flatnonzero(query_mask), query_mask.sum() // MAX_BUCKET_ROWS + 1
            ):
                rows, columns = prune(
                    queries.directions[query_indices], cosines[query_indices], bucket, k
                )
                top_k = _merge_top_k(
                    top_k,
                    _score_pairs(queries, bucket, query_indices[rows], columns),
                    k,
                )
        group_starts, group_sizes = runs(run_start_mask(top_k[0]))
        kth_indices = group_starts[group_sizes == k] + k - 1
        score_thresholds[top_k[0][kth_indices]] = np.maximum(
            score_thresholds[top_k[0][kth_indices]], top_k[2][kth_indices]
        )
    return pa.table(
        {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _split_into_buckets(vectors: _Vectors) -> Iterator[_Vectors]:
    """Split vectors, already sorted by descending norm, into buckets of similar norm."""
    start = 0
    while start < len(vectors.ids):
        next_norms = vectors.norms[start : start + MAX_BUCKET_ROWS]
        size = max(
            MIN_BUCKET_ROWS,
            int((next_norms >= BUCKET_LENGTH_RATIO * next_norms[0]).sum()),
        )
        yield vectors[start : start + size]
        start += size


def _required_cosines(score_thresholds: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Return each query's cosine threshold for a bucket. ``reach`` is the query norm times the bucket's max norm."""
    with np.errstate(divide="ignore", invalid="ignore"):
        cosines = score_thresholds / reach
    return np.where(np.isnan(cosines), -np.inf, cosines - _TOLERANCE)


def _prune_by_length(
    asking: np.ndarray, cosines: np.ndarray, bucket: _Vectors, k: int
) -> Pairs:
    """Scan the vectors with a large enough norm and return the pairs whose estimated score meets the threshold."""
    relative_norms = (
        bucket.norms / bucket.norms[0]
        if 0 < bucket.norms[0] < np.inf
        else np.zeros(len(bucket.ids))
    )
    scan_limit = int((relative_norms >= cosines.min(initial=np.inf)).sum())
    estimates = (
        asking @ (bucket.directions[:scan_limit] * relative_norms[:scan_limit, None]).T
    )
    # Keep the top k + 1, since one may be a self-match.
    if scan_limit > k and len(unbounded := np.flatnonzero(np.isinf(cosines))):
        cosines[unbounded] = (
            np.partition(estimates[unbounded], -k - 1, axis=1)[:, -k - 1] - _TOLERANCE
        )
    return np.nonzero(estimates >= cosines[:, None])


def _prune_by_coordinates(
    asking: np.ndarray, cosines: np.ndarray, bucket: _Vectors, k: int
) -> Pairs:
    """Return the pairs whose candidate's focus coordinates are within the bounds implied by the cosine threshold."""
    focus_axes = np.argsort(-np.abs(asking), axis=1)[:, :FOCUS_COORDINATES]
    axis_angles = np.arccos(np.take_along_axis(asking, focus_axes, axis=1).clip(-1, 1))
    max_angles = np.arccos(cosines)[:, None] + math.sqrt(_TOLERANCE)
    lower_bounds = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _TOLERANCE
    upper_bounds = np.cos(np.maximum(axis_angles - max_angles, 0)) + _TOLERANCE
    is_feasible = np.ones((len(asking), len(bucket.ids)), bool)
    for axis, low, high in zip(focus_axes.T, lower_bounds.T, upper_bounds.T):
        values = bucket.directions.T[axis]
        is_feasible &= (values >= low[:, None]) & (values <= high[:, None])
    return np.nonzero(is_feasible)


def _score_pairs(
    queries: _Vectors, bucket: _Vectors, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query row indices, candidate ids and exact inner products of the pairs, excluding self-matches."""
    ids_differ = queries.ids[rows] != bucket.ids[columns]
    rows = rows[ids_differ]
    columns = columns[ids_differ]
    scores = np.empty(len(rows), queries.components.dtype)
    for start in range(0, len(rows), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        scores[batch] = np.einsum(
            "ij,ij->i",
            queries.components[rows[batch]],
            bucket.components[columns[batch]],
        )
    if scores.dtype == np.int64:
        for pair in np.flatnonzero(
            queries.norms[rows] * bucket.norms[columns] > _INT64_INFO.max / 2
        ):
            factors = (
                queries.components[rows[pair]].tolist(),
                bucket.components[columns[pair]].tolist(),
            )
            scores[pair] = min(
                max(sum(map(operator.mul, *factors)), _INT64_INFO.min), _INT64_INFO.max
            )
    return rows, bucket.ids[columns], scores


def _merge_top_k(
    top_k: tuple[np.ndarray, ...], new_matches: tuple[np.ndarray, ...], k: int
) -> tuple[np.ndarray, ...]:
    if not len(new_matches[0]):
        return top_k
    rows, ids, scores = map(np.concatenate, zip(top_k, new_matches))
    order = np.lexsort((~ids, scores, rows))[::-1]
    order = order[spread(0, runs(run_start_mask(rows[order]))[1]) < k]
    return rows[order], ids[order], scores[order]
