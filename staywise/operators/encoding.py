"""Encode model inputs as a feature matrix: standardised numeric columns, then one-hot encoded categorical columns."""

import itertools
import math
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staywise.functions.measures import churner_count, customer_count
from staywise.functions.sqltext import double, to_literal_list, quoted
from staywise.operators.features import engineer_features
from staywise.operators.splits import ClassSizes
from staywise.operators.warehouse import Warehouse
from staywise.schema import FLAG_INPUTS, NUMERIC_INPUTS, TEXT_INPUTS
from staywise.session import run_in_parallel, create_local_df
from staywise.sources.releases import Release
from staywise.sources.scratch import collect_bounded, materialize

# Cardinality is capped because every category becomes a column of the model, which is broadcast.
MAX_TEXT_VALUES = 1_000_000

# Inputs with up to this many categories use inline comparisons; higher-cardinality inputs use a lookup join.
MAX_INLINE_VALUES = 64

# Scaled by 10**4, an input has 14 digits. Products of its 7-digit halves, summed over 2**16 rows, still fit a bigint.
_FIXED_POINT_SCALE = 10**4
_SPLIT_BASE = 10**7
_RUN_BITS = 16


class MatrixColumn(NamedTuple):
    """A numeric input (``level`` is None) or the one-hot indicator for one level of a categorical input."""

    name: str
    source: str | None
    level: str | None = None
    center: float = 0.0
    spread: float = 1.0

    @property
    def is_numeric(self) -> bool:
        return self.source in NUMERIC_INPUTS

    @property
    def is_indicator(self) -> bool:
        return self.source in TEXT_INPUTS

    @property
    def shown_at_zero(self) -> bool:
        """Whether a value of 0 should be shown to an agent. For flags and indicators it only means 'not applicable'."""
        return self.is_numeric and self.source not in FLAG_INPUTS

    def sql(self) -> str:
        if self.is_numeric:
            return f"({self.source} - {double(self.center)}) / {double(self.spread)}"
        return (
            f"CAST({self.source} <=> {quoted(self.level)} AS double)"
            if self.source
            else "0D"
        )


class _ColumnGroup(NamedTuple):
    """The consecutive matrix columns of one input, starting at slot ``first``. At most one is non-zero per row."""

    first: int
    columns: tuple[MatrixColumn, ...]

    @property
    def looked_up(self) -> bool:
        return self.columns[0].is_indicator and len(self.columns) > MAX_INLINE_VALUES

    @property
    def place(self) -> str:
        """SQL expression for the index of the row's category within the group, or -1 if there is no match."""
        if self.looked_up:
            return f"coalesce(place_{self.first}, -1)"
        levels = to_literal_list(column.level for column in self.columns)
        return f"(int(coalesce(array_position(array({levels}), {self.columns[0].source}), 0)) - 1)"

    @property
    def entry(self) -> tuple[str, str]:
        """SQL expressions for the slot and value of the input's sparse entry."""
        if self.columns[0].is_indicator:
            return (
                f"{self.first} + greatest({self.place}, 0)",
                f"double({self.place} >= 0)",
            )
        return str(self.first), self.columns[0].sql()

    def join_places(self, rows: DataFrame) -> DataFrame:
        source = self.columns[0].source
        levels = (column.level for column in self.columns)
        lookup_df = create_local_df(
            rows.sparkSession,
            enumerate(levels),
            f"place_{self.first} int, {source} string",
        )
        return rows.join(F.broadcast(lookup_df), source, "left")


@dataclass(frozen=True)
class Encoder:
    """The layout and scaling of a feature matrix. Unseen categories are encoded as all zeros."""

    columns: tuple[MatrixColumn, ...]

    @classmethod
    def unscaled(cls, names: Iterable[str]) -> "Encoder":
        """Build an unscaled encoder from a stored model's feature names: numeric inputs or ``<text input>_<value>``."""
        return cls(tuple(map(_parse_matrix_column, names)))

    @classmethod
    def load(cls, release: Release) -> "Encoder":
        return cls(
            tuple(MatrixColumn(**column) for column in release.read_json("encoder"))
        )

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    def encode(self, inputs_df: DataFrame) -> DataFrame:
        """Add dense and sparse feature vectors; Spark prunes whichever column is not read.

        ``features`` is the dense array. ``sparse`` has ``slots`` and ``values``, with one entry per input
        regardless of its cardinality.
        """
        by_source = itertools.groupby(
            enumerate(self.columns), lambda entry: entry[1].source
        )
        groups = [
            _ColumnGroup(slots[0], columns)
            for slots, columns in (zip(*entries) for _, entries in by_source)
        ]
        df, array_exprs = inputs_df, []
        for needs_lookup, adjacent_groups in itertools.groupby(
            groups, lambda group: group.looked_up
        ):
            if not needs_lookup:
                array_exprs.append(
                    f"array({', '.join(column.sql() for group in adjacent_groups for column in group.columns)})"
                )
                continue
            for group in adjacent_groups:
                df = group.join_places(df)
                array_exprs.append(
                    f"transform(array_repeat(0, {len(group.columns)}), (zero, at) -> double(at = {group.place}))"
                )
        dense_expr = (
            array_exprs[0]
            if len(array_exprs) == 1
            else f"concat({', '.join(array_exprs)})"
        )
        slots, values = (
            ", ".join(terms) for terms in zip(*(group.entry for group in groups))
        )
        sparse_expr = (
            f"named_struct('slots', array({slots}), 'values', array({values}))"
        )
        return df.selectExpr(
            *inputs_df.columns, f"{dense_expr} AS features", f"{sparse_expr} AS sparse"
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the slot, name and scaling parameters of each matrix column."""
        rows = [
            (slot, column.name, column.center, column.spread)
            for slot, column in enumerate(self.columns)
        ]
        return create_local_df(
            spark, rows, "slot int, feature string, center double, spread double"
        )

    def save(self, release: Release) -> None:
        release.write_json("encoder", [column._asdict() for column in self.columns])
        release.write_json("feature_names", self.names)


@dataclass(frozen=True)
class InputSummary:
    """Exact sums and observed categories per fold, sufficient to fit an encoder on any subset of folds.

    Cross-validation can therefore refit its six encoders without rescanning the data, and the same
    rows produce a bit-identical encoder regardless of partitioning.
    """

    sums: list[Row]
    values: list[Row]

    @classmethod
    def of(cls, inputs_df: DataFrame) -> "InputSummary":
        """Summarise labelled model inputs; without a ``fold`` column they are treated as a single fold."""
        df = (
            inputs_df
            if "fold" in inputs_df.columns
            else inputs_df.withColumn("fold", F.lit(1))
        )
        exploded_df = df.selectExpr(
            "fold", f"posexplode(array({', '.join(TEXT_INPUTS)})) AS (place, level)"
        )
        levels_df = exploded_df.groupBy("place", "level").agg(
            F.expr("bit_or(shiftleft(1L, fold)) AS folds")
        )
        error_message = "different text values, too many to give each a matrix column"
        tasks = [
            _exact_sums(df).collect,
            partial(
                collect_bounded, levels_df.dropna(), MAX_TEXT_VALUES, error_message
            ),
        ]
        return cls(*run_in_parallel(inputs_df.sparkSession, tasks))

    def without_fold(self, fold: int) -> "InputSummary":
        sums = [row for row in self.sums if row.fold != fold]
        fold_mask = sum(1 << row.fold for row in sums)
        return InputSummary(sums, [row for row in self.values if row.folds & fold_mask])

    def class_sizes(self) -> ClassSizes:
        churners = sum(row.churners for row in self.sums)
        return ClassSizes(churners, sum(row.size for row in self.sums) - churners)

    def fit_encoder(self) -> Encoder:
        """Fit an encoder that scales by mean and population standard deviation and one-hot encodes categories.

        An input with exactly two categories gets a single indicator.
        """
        count = max(self.class_sizes().total, 1)
        columns = []
        for index, name in enumerate(NUMERIC_INPUTS):
            mean = sum(Fraction(row.totals[index]) for row in self.sums) / (
                count * _FIXED_POINT_SCALE
            )
            variance = (
                sum(Fraction(row.squares[index]) for row in self.sums)
                / (count * _FIXED_POINT_SCALE**2)
                - mean**2
            )
            columns.append(
                MatrixColumn(
                    name, name, center=float(mean), spread=math.sqrt(variance) or 1.0
                )
            )
        for index, name in enumerate(TEXT_INPUTS):
            levels = sorted({row.level for row in self.values if row.place == index})
            encoded_levels = levels[1:] if len(levels) == 2 else levels
            columns.extend(
                MatrixColumn(f"{name}_{level}", name, level) for level in encoded_levels
            )
        return Encoder(tuple(columns))


class EncodedDataset(NamedTuple):
    """Encoded rows with ``customer_id``, ``labelled`` and ``churn_flag``, plus their encoder and class sizes."""

    rows: DataFrame
    encoder: Encoder
    sizes: ClassSizes


def encode_subscribers(warehouse: Warehouse) -> EncodedDataset:
    """Fit an encoder on the labelled subscribers and apply it to all subscribers."""
    warehouse = warehouse.spread()
    subscribers_df = warehouse.subscribers().join(
        warehouse["churn_status"], "customer_id", "left"
    )
    inputs_df = materialize(
        engineer_features(subscribers_df, ("customer_id", "churn_flag"))
    )
    inputs_df = inputs_df.withColumn("labelled", F.col("churn_flag").isNotNull())
    summary = InputSummary.of(inputs_df.where("labelled"))
    encoder = summary.fit_encoder()
    encoded_df = encoder.encode(inputs_df).select(
        "customer_id", "labelled", "churn_flag", "features", "sparse"
    )
    return EncodedDataset(encoded_df, encoder, summary.class_sizes())


def _exact_sums(rows: DataFrame) -> DataFrame:
    """Return per-fold class sizes, and fixed-point sums (``totals``) and sums of ``squares`` of the numeric inputs.

    High-precision decimals are slow, so batches of rows are pre-aggregated as integers and only those
    partial sums are added as decimals.
    """
    scaled_exprs = (
        f"CAST(rint({name} * {_FIXED_POINT_SCALE}D) AS bigint) AS {name}"
        for name in NUMERIC_INPUTS
    )
    scaled_df = rows.selectExpr(
        "fold",
        "churn_flag",
        f"monotonically_increasing_id() >> {_RUN_BITS} AS run",
        *scaled_exprs,
    )
    partial_aggs, totals, squares = [], [], []
    for name in NUMERIC_INPUTS:
        upper = f"({name} DIV {_SPLIT_BASE})"
        lower = f"({name} % {_SPLIT_BASE})"
        terms = name, f"{upper} * {upper}", f"{upper} * {lower}", f"{lower} * {lower}"
        partial_aggs += [
            F.expr(f"sum({term}) AS {name}_{index}") for index, term in enumerate(terms)
        ]
        total, high, cross, low = (
            f"sum(CAST({name}_{index} AS decimal(28,0)))" for index in range(len(terms))
        )
        totals.append(total)
        squares.append(
            f"({high} * {_SPLIT_BASE} + 2 * {cross}) * {_SPLIT_BASE} + {low}"
        )
    partial_sums_df = scaled_df.groupBy("fold", "run").agg(
        customer_count().alias("size"), churner_count().alias("churners"), *partial_aggs
    )
    return partial_sums_df.groupBy("fold").agg(
        F.sum("size").alias("size"),
        F.sum("churners").alias("churners"),
        F.expr(f"array({', '.join(totals)}) AS totals"),
        F.expr(f"array({', '.join(squares)}) AS squares"),
    )


def _parse_matrix_column(name: str) -> MatrixColumn:
    if name in NUMERIC_INPUTS:
        return MatrixColumn(name, name)
    source = next(
        (source for source in TEXT_INPUTS if name.startswith(f"{source}_")), None
    )
    return MatrixColumn(name, source, name.removeprefix(f"{source}_"))
