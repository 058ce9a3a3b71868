"""Nearest-neighbour joins that avoid an all-pairs comparison.

Points are partitioned level by level into cells of a few thousand rows, and each cell's bounding box is
recorded. A query first searches its home cell, which gives a radius guaranteed to contain its k nearest neighbours.
It is then routed only to the other cells whose bounding boxes intersect that radius. Cells, boxes and queries
all stay in DataFrames, and no task holds more than one cell and one block of queries.

Feature vectors are packed as bytes, a cell's points are batched into parcels, and a query's neighbours are stored
as one list. Lists are shuffled only for queries that need to search beyond their home cell.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from staywise.functions.hashing import random_int_below
from staywise.functions.matrices import pack_rows, to_matrix
from staywise.operators import cells
from staywise.sources.scratch import broadcast_if_small, materialize, stage

# The target cell size is CELL_ROWS points; levels are added while any cell exceeds CELL_TOLERANCE times that.
CELL_ROWS = 4096
CELL_TOLERANCE = 4
FANOUT = 256
BLOCK_ROWS = 8192

# Approximate number of packed points partitioned into parcels at a time.
SPLIT_ROWS = 200_000

# Distance resolution for ranking neighbours, in steps per unit: 6 decimals, or finer than double precision.
SIX_DECIMALS = 1e6
UNROUNDED = 2.0**100

# With this slack a returned neighbour is at most 25% farther away than the true neighbour of the same rank.
APPROXIMATE = 0.25

Kernel = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class NeighbourIndex:
    """Spatial index of points batched into parcels (see ``cells``), with each ``cell``'s child bounding boxes per level."""

    parcels: DataFrame
    levels: list[DataFrame]
    k: int

    @classmethod
    def build(
        cls, rows: DataFrame, k: int, cell_rows: int = CELL_ROWS
    ) -> "NeighbourIndex":
        """Index rows of ``customer_id`` and ``features``; any other columns are returned with each neighbour.

        Ties are broken by lowest id, so only the first k + 1 duplicates of a point can be returned as neighbours. Each
        level drops the rest within every batch it partitions, which shrinks cells that cannot be split.
        """
        rows = rows.withColumnRenamed("customer_id", "neighbour_id")
        cell_rows = max(cell_rows, 2 * (k + 1))
        split_fn = partial(cells.split, fanout=FANOUT, copies=k + 1)
        row_count = rows.count()
        if row_count <= CELL_TOLERANCE * cell_rows:
            no_splits = {"cell": 0, "parents": [], "axes": [], "cuts": []}
            return cls(materialize(_partition_root(rows, no_splits, split_fn)), [], k)

        def split_block(block: pa.Table, cuts: pa.Table) -> pa.Table:
            return split_fn(cells.explode_points(block), cuts.to_pylist()[0])

        sample_df = pack_features(
            _sample_cells(
                rows.selectExpr("*", "0L AS cell", f"{row_count}L AS size"), 0
            )
        )
        (root_splits,) = _compute_splits(sample_df, cell_rows).collect()
        parcels_df = materialize(
            _partition_root(
                rows.coalesce(math.ceil(row_count / BLOCK_ROWS)),
                root_splits.asDict(),
                split_fn,
            )
        )
        levels = [materialize(_compute_bounding_boxes(parcels_df))]
        while levels[-1].agg(F.max("size")).first()[0] > CELL_TOLERANCE * cell_rows:
            points_df = _explode_points(parcels_df).join(
                broadcast_if_small(levels[-1].selectExpr("child AS cell", "size")),
                "cell",
            )
            splits_df = _compute_splits(
                _sample_cells(points_df, len(levels)), cell_rows
            )
            load = F.sum("size") / max(SPLIT_ROWS, cell_rows)
            parcels_df = materialize(
                _apply_kernel_by_cell(
                    parcels_df,
                    splits_df,
                    split_block,
                    parcels_df.schema,
                    at_root=False,
                    load=load,
                )
            )
            levels.append(materialize(_compute_bounding_boxes(parcels_df)))
        return cls(parcels_df, levels, k)

    @property
    def points(self) -> DataFrame:
        """One row per indexed point, with its ``cell``."""
        return _explode_points(self.parcels)

    def search(
        self,
        rows: DataFrame,
        key: str,
        skip_self: bool = False,
        slack: float = 0.0,
        norm: int = 2,
        resolution: float = SIX_DECIMALS,
    ) -> DataFrame:
        """Return each row's k nearest neighbours, with ``distance`` and ``neighbour_rank``.

        Distances are compared at ``resolution``, with ties broken by lowest id. The search is exact unless
        ``slack`` allows pruning cells that could contain only slightly nearer points. ``norm`` is 2 for
        Euclidean and 1 for Manhattan distance.
        """
        search_k = self.k + skip_self
        route_fn = partial(cells.route, k=search_k, norm=norm)
        match_fn = partial(
            self._match,
            kernel=partial(cells.match, k=search_k, norm=norm, resolution=resolution),
        )
        initial_bounds = (
            f"CAST('Infinity' AS double) AS {name}" for name in ("radius", "clearance")
        )
        queries_df = pack_features(
            rows.selectExpr(key, "features", "0L AS cell", *initial_bounds)
        )
        if self.levels:
            radius_scale = 1 / (1 + slack)
            matches_df = match_fn(
                self._descend(queries_df, partial(route_fn, reach=0)),
                queries_df.columns,
            )
            is_cross_cell = F.col("clearance") <= F.col("radius") * radius_scale * (
                1 + 1e-9
            )
            home_matches_df = stage(
                matches_df.withColumns(
                    {
                        "leaves": is_cross_cell,
                        "features": F.when(is_cross_cell, F.col("features")),
                    }
                ),
                "zstd",
            )
            cross_cell_df = (
                home_matches_df.where("leaves")
                .drop("neighbours", "leaves")
                .withColumnRenamed("cell", "home")
            )
            routed_df = self._descend(
                cross_cell_df.withColumn("cell", F.lit(0).cast("long")),
                partial(route_fn, reach=radius_scale),
            )
            # Rows with the same key share one neighbour list, so any duplicate key forces all lists through the merge.
            has_unique_keys = (
                home_matches_df.groupBy(key).count().where("count > 1").isEmpty()
            )
            is_complete = ~F.col("leaves") & F.lit(has_unique_keys)
            partial_df = (
                home_matches_df.where(~is_complete)
                .select(key, "neighbours")
                .union(match_fn(routed_df.where("cell != home"), [key]))
            )
            neighbours_df = (
                home_matches_df.where(is_complete)
                .select(key, "neighbours")
                .union(_merge_neighbours(partial_df, key, resolution))
            )
        else:
            neighbours_df = _merge_neighbours(
                match_fn(queries_df, [key]), key, resolution
            )
        candidates = (
            F.filter("neighbours", lambda x: x.neighbour_id != F.col(key))
            if skip_self
            else "neighbours"
        )
        ranked_df = neighbours_df.select(
            key, F.posexplode(F.slice(candidates, 1, self.k)).alias("place", "found")
        )
        return ranked_df.selectExpr(key, "found.*", "place + 1 AS neighbour_rank")

    def _descend(self, queries_df: DataFrame, route_fn: Kernel) -> DataFrame:
        for depth, boxes_df in enumerate(self.levels):
            queries_df = _apply_kernel_by_cell(
                materialize(queries_df) if depth else queries_df,
                boxes_df,
                route_fn,
                queries_df.schema,
                depth == 0,
            )
        return queries_df

    def _match(
        self, queries_df: DataFrame, keep: list[str], kernel: Callable[..., pa.Table]
    ) -> DataFrame:
        neighbour_schema = StructType(
            [*self.points.drop("features", "cell").schema]
        ).add("distance", "double")
        schema = StructType(
            [
                *queries_df.select(keep).schema,
                StructField("neighbours", ArrayType(neighbour_schema)),
            ]
        )
        routed_df = materialize(queries_df) if self.levels else queries_df
        return _apply_kernel_by_cell(
            routed_df,
            self.parcels,
            partial(kernel, keep=keep),
            schema,
            at_root=not self.levels,
        )


def pack_features(rows: DataFrame) -> DataFrame:
    """Pack ``features`` into bytes (see ``pack_rows``). The index accepts packed or unpacked points and queries."""
    if dict(rows.dtypes)["features"] == "binary":
        return rows
    # Mark the UDF nondeterministic so Catalyst does not inline it into every expression that reads its result.
    return rows.withColumn(
        "features", F.arrow_udf(_pack_array, "binary").asNondeterministic()("features")
    )


def _pack_array(features: pa.Array) -> pa.Array:
    return (
        pack_rows(to_matrix(features))
        if pa.types.is_nested(features.type)
        else features
    )


def _explode_points(parcels_df: DataFrame) -> DataFrame:
    return parcels_df.selectExpr("inline(points)", "cell")


def _sample_cells(points: DataFrame, level: int) -> DataFrame:
    """Sample about ``BLOCK_ROWS`` points per cell for choosing splits; ``size`` is the cell's point count."""
    return points.where(
        random_int_below(F.col("size"), "neighbour_id", f"level {level}") < BLOCK_ROWS
    )


def _partition_root(
    rows: DataFrame, cuts: dict, split_fn: Callable[[pa.Table, dict], pa.Table]
) -> DataFrame:
    """Pack the rows and partition them into the root's child cells without a shuffle."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                batch.drop_columns("features").append_column(
                    "features", _pack_array(batch["features"])
                )
            )
            if sum(map(len, buffer)) >= SPLIT_ROWS:
                yield from split_fn(pa.Table.from_batches(buffer), cuts).to_batches()
                buffer = []
        if buffer:
            yield from split_fn(pa.Table.from_batches(buffer), cuts).to_batches()

    point_schema = StructType([*rows.drop("features").schema]).add("features", "binary")
    metadata_schema = StructType.fromDDL(
        "cell long, size long, low array<double>, high array<double>"
    )
    return rows.mapInArrow(
        partition_batches,
        StructType(
            [StructField("points", ArrayType(point_schema)), *metadata_schema]
        ).toNullable(),
    )


def _compute_splits(sample_df: DataFrame, cell_rows: int) -> DataFrame:
    def choose_cell_splits(cell_sample: pa.Table) -> pa.Table:
        return cells.choose_splits(cell_sample, cell_rows, FANOUT)

    schema = "cell long, parents array<long>, axes array<long>, cuts array<double>"
    return sample_df.groupBy("cell").applyInArrow(choose_cell_splits, schema)


def _merge_neighbours(
    neighbours_df: DataFrame, key: str, resolution: float
) -> DataFrame:
    """Merge each key's ``neighbours`` lists into one, sorted by ascending distance."""
    flattened = F.flatten(F.collect_list("neighbours"))
    sortable = F.transform(
        flattened,
        lambda x: F.struct(
            F.rint(x.distance * resolution), x.neighbour_id, x.alias("found")
        ),
    )
    return (
        neighbours_df.where("size(neighbours) > 0")
        .groupBy(key)
        .agg(F.sort_array(sortable)["found"].alias("neighbours"))
    )


def _apply_kernel_by_cell(
    rows: DataFrame,
    cell_data_df: DataFrame,
    kernel: Kernel,
    schema: StructType,
    at_root: bool,
    load: Column | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each block of a cell's rows, cogrouped with that cell's rows in ``cell_data_df``.

    The data per cell is bounded: ``FANOUT`` splits or bounding boxes, or the points of a leaf cell.
    A cell's rows are hash-partitioned into blocks by their first column, so a hot cell is spread
    over many tasks. ``load`` is the aggregate giving the block count, by default one per ``BLOCK_ROWS`` rows.
    The root has a single cell, so its data is broadcast to avoid a shuffle.
    """
    if at_root:
        root_broadcast = rows.sparkSession.sparkContext.broadcast(
            cell_data_df.toArrow()
        )

        def apply_to_root(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(root_broadcast.value):
                    yield from kernel(
                        pa.table(batch), root_broadcast.value
                    ).to_batches()

        return rows.mapInArrow(apply_to_root, schema.toNullable())

    def apply_to_cell(block: pa.Table, cell_data: pa.Table) -> pa.Table:
        return kernel(block.drop_columns("block"), cell_data.drop_columns("block"))

    load = F.count("*") / BLOCK_ROWS if load is None else load
    block_counts_df = broadcast_if_small(
        rows.groupBy("cell").agg(F.ceil(load).alias("blocks"))
    )
    block_id = random_int_below(F.col("blocks"), rows.columns[0], "block").alias(
        "block"
    )
    salted_df = rows.join(block_counts_df, "cell").select(*rows.columns, block_id)
    replicated_df = cell_data_df.join(block_counts_df, "cell").selectExpr(
        *cell_data_df.columns, "explode(sequence(0, blocks - 1)) AS block"
    )
    # Splits share lineage with the rows they are cogrouped with; toDF assigns new column ids to avoid ambiguity.
    cogrouped = salted_df.groupBy("cell", "block").cogroup(
        replicated_df.toDF(*replicated_df.columns).groupBy("cell", "block")
    )
    return cogrouped.applyInArrow(apply_to_cell, schema.toNullable())


def _compute_bounding_boxes(parcels_df: DataFrame) -> DataFrame:
    child_boxes_df = parcels_df.groupBy(F.col("cell").alias("child")).agg(
        F.sum("size").alias("size"),
        vector_to_array(Summarizer.min(array_to_vector("low"))).alias("low"),
        vector_to_array(Summarizer.max(array_to_vector("high"))).alias("high"),
    )
    return child_boxes_df.selectExpr(f"child DIV {FANOUT} AS cell", "*")
