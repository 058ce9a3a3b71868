"""Row numbering and running totals over groups of any size.

A window function processes a whole group in one task. Here each group is partitioned into ordered slices instead:
each slice is summed independently, and only the slice subtotals are combined in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.functions.hashing import random_bits
from staywise.settings import SEED
from staywise.sources.scratch import materialize

ROWS_PER_SLICE = 50_000
MAX_SLICE_BITS = 18


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark applies the limit before the shuffle, so hot keys cause no skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).where(F.col("_place") <= n).drop("_place")
    )


def add_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``running_<name>`` and ``total_<name>`` for each value column. ``order_by`` must have no ties."""
    # Range boundaries are resampled on every evaluation, so materialize to keep slice assignments stable.
    sliced_df = materialize(
        rows.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    return _accumulate_slices(sliced_df, group_cols, order_by, value_cols)


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1."""
    return _running_count_to_row_number(
        add_running_totals(rows.withColumn("_one", F.lit(1)), [], order_by, ["_one"]),
        output_col,
    )


def add_random_row_numbers(
    rows: DataFrame,
    group_cols: Sequence[str],
    key: str,
    output_col: str,
    row_count: int,
    seed: int = SEED,
) -> DataFrame:
    """Number each group's rows from 1 in a pseudorandom order determined only by ``key``, ``output_col`` and ``seed``.

    The leading bits of a hash give balanced slices without sampling. ``row_count`` is used only to size them.
    """
    slice_bits = min((row_count // ROWS_PER_SLICE).bit_length() + 1, MAX_SLICE_BITS)
    key_hash = random_bits(key, output_col, seed)
    sliced_df = rows.withColumns(
        {"_one": F.lit(1), "_slice": F.shiftright(key_hash, 64 - slice_bits)}
    )
    return _running_count_to_row_number(
        _accumulate_slices(sliced_df, group_cols, [key_hash, key], ["_one"]), output_col
    )


def draw_sample(
    rows: DataFrame, key: str, size: int, salt: str, seed: int = SEED
) -> DataFrame:
    """Return a uniform, reproducible sample of up to ``size`` rows, numbered from 1 in ``sample_no``."""
    order_by = [random_bits(key, salt, seed), key]
    sample_df = rows.orderBy(*order_by).limit(size)
    return sample_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("sample_no"), "*"
    )


def _accumulate_slices(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    subtotals_df = sliced_df.groupBy(*group_cols, "_slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = subtotals_df.select(
        *group_cols,
        "_slice",
        *(
            (F.sum(name).over(group_window.orderBy("_slice")) - F.col(name)).alias(
                f"running_{name}"
            )
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols),
    )
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(running_window)
        for name in value_cols
    }
    return (
        sliced_df.join(offsets_df, [*group_cols, "_slice"])
        .withColumns(running_totals)
        .drop("_slice")
    )


def _running_count_to_row_number(
    running_counts_df: DataFrame, output_col: str
) -> DataFrame:
    return running_counts_df.withColumnRenamed("running__one", output_col).drop(
        "_one", "total__one"
    )
