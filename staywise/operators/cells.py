"""Per-task nearest-neighbour search: process a batch of rows against one cell's splits, bounding boxes or points.

Points are packed into blocks (``parcels``): rows holding many ``points`` of one ``cell``, with their ``size`` and
bounding box. Distances are Euclidean for ``norm`` 2 and Manhattan for ``norm`` 1.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staywise.functions.matrices import (
    distance_factors,
    in_chunks,
    to_list_array,
    to_matrix,
    unpack_rows,
)

# Candidates are found with matrix products before exact distances are computed; the margin covers the numerical error.
_MARGIN = 1e-3
_QUERY_BATCH_SIZE = 64
_MIN_GROUPS = 256
_BOX_DISTANCE_BATCH_SIZE = 128
_UNPACK_BATCH_SIZE = 16_384


def choose_splits(sample: pa.Table, target_cell_size: int, fanout: int) -> pa.Table:
    """Return one row of splits for the sampled cell. Split n moves parent rows above a column threshold to child n."""
    max_samples = max(len(sample) * target_cell_size / sample["size"][0].as_py(), 1)
    # No split separates identical rows, so duplicates alone must not make a cell count as oversized.
    features = unpack_rows(
        _limit_duplicate_points(sample, int(max_samples)).sort_by("neighbour_id")[
            "features"
        ]
    )
    child_ids = np.zeros(len(features), np.int64)
    parents = []
    axes = []
    thresholds = []
    for child in range(1, fanout):
        largest_child = np.bincount(child_ids).argmax()
        members = features[child_ids == largest_child]
        if len(members) <= max_samples:
            break
        axis, threshold = _find_best_split(members)
        child_ids[(child_ids == largest_child) & (features[:, axis] > threshold)] = (
            child
        )
        parents.append(largest_child)
        axes.append(axis)
        thresholds.append(threshold)
    splits = {
        "parents": np.array([parents], np.int64),
        "axes": np.array([axes], np.int64),
        "cuts": np.array([thresholds]),
    }
    return pa.table(
        {
            "cell": sample["cell"][:1],
            **{name: to_list_array(row) for name, row in splits.items()},
        }
    )


def split(points: pa.Table, cuts: dict, fanout: int, copies: int) -> pa.Table:
    """Partition a cell's points into one block per child, keeping the ``copies`` lowest ids among duplicates."""

    def assign_children(packed: pa.ChunkedArray) -> np.ndarray:
        rows = unpack_rows(packed)
        members = [np.arange(len(rows))]
        assignments = np.zeros(len(rows), np.int64)
        for parent, axis, threshold in zip(cuts["parents"], cuts["axes"], cuts["cuts"]):
            is_above = rows[members[parent], axis] > threshold
            members.append(members[parent][is_above])
            members[parent] = members[parent][~is_above]
            assignments[members[-1]] = len(members) - 1
        return assignments

    points = _limit_duplicate_points(points.combine_chunks(), copies)
    child_ids = in_chunks(assign_children, points["features"], _UNPACK_BATCH_SIZE)
    points = points.take(np.argsort(child_ids, kind="stable"))
    child, size = np.unique(child_ids, return_counts=True)
    offsets = np.append(0, np.cumsum(size))
    boxes = (
        _bounding_box(points["features"][start:end])
        for start, end in zip(offsets, offsets[1:])
    )
    low, high = (to_list_array(np.array(bound)) for bound in zip(*boxes))
    cell = cuts["cell"] * fanout + child
    return pa.table(
        {
            "points": _to_list_array(points, offsets),
            "cell": cell,
            "size": size,
            "low": low,
            "high": high,
        }
    )


def explode_points(parcels: pa.Table) -> pa.Table:
    """Explode point blocks into one row per point."""
    return pa.Table.from_struct_array(pc.list_flatten(parcels["points"]))


def route(
    queries: pa.Table, boxes: pa.Table, reach: float, k: int, norm: int
) -> pa.Table:
    """Route each query to the nearest child cell with at least k points, and to all within ``reach`` times its radius.

    The query's ``clearance`` is capped at the distance to the nearest of the other child cells.
    """
    boxes = boxes.sort_by("child")
    distances = _min_box_distances(
        unpack_rows(queries["features"]),
        to_matrix(boxes["low"]),
        to_matrix(boxes["high"]),
        norm,
    )
    visit_mask = (
        distances <= (reach * queries["radius"].to_numpy()[:, None]) ** norm
        if reach
        else np.zeros(distances.shape, bool)
    )
    too_small = boxes["size"].to_numpy() < k
    nearest = np.arange(len(queries)), (
        distances + too_small * (distances.max() + 1) if too_small.any() else distances
    ).argmin(axis=1)
    visit_mask[nearest], distances[nearest] = True, np.inf
    clearance = np.minimum(
        queries["clearance"].to_numpy(), distances.min(axis=1) ** (1 / norm)
    )
    query_idx, box_idx = visit_mask.nonzero()
    return _replace(
        _replace(queries, "clearance", clearance).take(query_idx),
        "cell",
        boxes["child"].to_numpy()[box_idx],
    )


def match(
    queries: pa.Table,
    parcels: pa.Table,
    keep: list[str],
    k: int,
    norm: int,
    resolution: float,
) -> pa.Table:
    """Add up to k nearest ``neighbours`` within each query's radius, and tighten the radius accordingly."""
    cell = _limit_duplicate_points(explode_points(parcels), k).sort_by("neighbour_id")
    rows = unpack_rows(queries["features"])
    points = unpack_rows(cell["features"])
    radius = queries["radius"].to_numpy().copy()
    combined = np.vstack([rows, points])
    # Within a cell many columns are constant and do not contribute to any distance.
    varying = (combined != combined[0]).any(axis=0)
    # Absolute and squared differences are equal for binary columns, so only non-binary columns need a loop.
    non_binary = (
        varying & ~np.isin(combined, (0, 1)).all(axis=0)
        if norm == 1
        else np.zeros_like(varying)
    )
    left, right = distance_factors(
        rows[:, varying & ~non_binary], points[:, varying & ~non_binary]
    )
    matches = []
    for start in range(0, len(rows), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        reduced_distances = left[batch] @ right
        for axis in np.flatnonzero(non_binary):
            reduced_distances += np.abs(rows[batch, axis, None] - points[:, axis])
        if len(points) >= k:
            kth_distance = np.abs(_kth_smallest_upper_bound(reduced_distances, k)) ** (
                1 / norm
            )
            radius[batch] = np.minimum(radius[batch], kth_distance + _MARGIN)
        query_idx, point_idx = np.divmod(
            np.flatnonzero(reduced_distances <= radius[batch, None] ** norm),
            len(points),
        )
        distance = np.linalg.norm(
            rows[start + query_idx] - points[point_idx], norm, axis=1
        )
        order = np.lexsort((np.rint(distance * resolution), query_idx))
        top_k = order[np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k]
        matches.append((start + query_idx[top_k], point_idx[top_k], distance[top_k]))
    query_idx, point_idx, distance = map(np.concatenate, zip(*matches))
    nearest = (
        cell.drop_columns("features")
        .take(point_idx)
        .append_column("distance", pa.array(distance))
    )
    neighbours = _to_list_array(
        nearest, query_idx.searchsorted(np.arange(len(rows) + 1))
    )
    return (
        _replace(queries, "radius", radius)
        .select(keep)
        .append_column("neighbours", neighbours)
    )


def _kth_smallest_upper_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return a close upper bound on each row's k-th smallest value: the k-th smallest of its per-group minima."""
    num_groups = min(max(_MIN_GROUPS, 8 * k), values.shape[1])
    grouped = values[:, : values.shape[1] // num_groups * num_groups].reshape(
        len(values), -1, num_groups
    )
    return np.partition(grouped.min(axis=1), k - 1)[:, k - 1]


def _limit_duplicate_points(points: pa.Table, copies: int) -> pa.Table:
    """Keep at most ``copies`` points per distinct feature vector, preferring the lowest ids."""
    group_ids = (
        points["features"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    keep_mask = np.bincount(group_ids)[group_ids] <= copies
    if keep_mask.all():
        return points
    duplicates = pa.table(
        {
            "kind": group_ids,
            "id": points["neighbour_id"],
            "row": np.arange(len(group_ids)),
        }
    ).filter(~keep_mask)
    row_idx = duplicates.sort_by([("kind", "ascending"), ("id", "ascending")])[
        "row"
    ].to_numpy()
    keep_mask[row_idx] = (
        np.arange(len(row_idx)) - group_ids[row_idx].searchsorted(group_ids[row_idx])
        < copies
    )
    return points.filter(keep_mask)


def _bounding_box(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    low, high = np.inf, -np.inf
    for start in range(0, len(packed), _UNPACK_BATCH_SIZE):
        rows = unpack_rows(
            pa.concat_arrays(packed[start : start + _UNPACK_BATCH_SIZE].chunks)
        )
        low = np.minimum(low, rows.min(axis=0))
        high = np.maximum(high, rows.max(axis=0))
    return low, high


def _to_list_array(rows: pa.Table, offsets: np.ndarray) -> pa.ListArray:
    structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in rows.columns], rows.column_names
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def _find_best_split(points: np.ndarray) -> tuple[int, float]:
    """Return the column and threshold of the mean split that best separates the points across all columns."""
    mean = points.mean(axis=0)
    is_above = (points > mean).astype(float)
    balance = is_above.sum(axis=0) * (len(points) - is_above.sum(axis=0))
    separation = np.square(is_above.T @ (points - mean)).sum(axis=1) / np.maximum(
        balance, 1
    )
    axis = np.where(balance > 0, separation, -1).argmax()
    return axis, mean[axis]


def _min_box_distances(
    rows: np.ndarray, low: np.ndarray, high: np.ndarray, norm: int
) -> np.ndarray:
    """Return the minimum distances to the bounding boxes, raised to the power ``norm``, with shape (rows, boxes)."""
    col_min = rows.min(axis=0)
    col_max = rows.max(axis=0)
    dist_at_min, dist_at_max = (
        np.abs(value - value.clip(low, high)) ** norm for value in (col_min, col_max)
    )
    # Most columns take only two values, so a single matrix product sums their distances.
    two_valued = ((rows == col_min) | (rows == col_max)).all(axis=0)
    is_max = (rows == col_max)[:, two_valued]
    distances = (
        np.hstack([is_max, ~is_max]).astype(float)
        @ np.hstack([dist_at_max[:, two_valued], dist_at_min[:, two_valued]]).T
    )
    for axis in np.flatnonzero(~two_valued):
        values, value_idx = np.unique(rows[:, axis], return_inverse=True)
        bounds = low[:, axis].copy(), high[:, axis].copy()
        lookup = (
            _min_axis_distances(values, *bounds, norm)
            if len(values) <= _BOX_DISTANCE_BATCH_SIZE
            else None
        )
        # Small batches keep the temporary arrays in the CPU cache.
        for start in range(0, len(rows), _BOX_DISTANCE_BATCH_SIZE):
            batch = slice(start, start + _BOX_DISTANCE_BATCH_SIZE)
            distances[batch] += (
                _min_axis_distances(rows[batch, axis], *bounds, norm)
                if lookup is None
                else lookup[value_idx[batch]]
            )
    return distances


def _min_axis_distances(
    values: np.ndarray, low: np.ndarray, high: np.ndarray, norm: int
) -> np.ndarray:
    deltas = np.maximum(values[:, None], low)
    np.minimum(deltas, high, out=deltas)
    deltas -= values[:, None]
    return (np.abs if norm == 1 else np.square)(deltas, out=deltas)


def _replace(table: pa.Table, name: str, values: np.ndarray) -> pa.Table:
    return table.set_column(table.schema.get_field_index(name), name, pa.array(values))
