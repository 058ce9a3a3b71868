"""Derive reason codes and feature rankings from Shapley values.

Explained rows contain the model inputs and the arrays ``features`` and ``impacts``, with one entry per
matrix column. Reason codes are selected within each row to avoid exploding and shuffling the impacts.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.functions.ratios import round_double
from staywise.functions.sqltext import to_literal_list
from staywise.operators.encoding import Encoder, MatrixColumn
from staywise.operators.features import to_decimal_sql
from staywise.operators.wording import FeatureLabel

FACTORS_PER_DIRECTION = 3
TOP_N_FEATURES = 15
MIN_BAR_SCALE = 0.01
FACTOR_COLUMNS = ("risk_factors", "protective_factors")
FACTOR_LIST_TYPE = (
    "array<struct<feature:string,label:string,impact:double,value:string>>"
)


def explode_impacts(explained_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Explode the impacts into one row per customer and matrix column."""
    zipped_sql = (
        f"arrays_zip(array({to_literal_list(encoder.names)}), features, impacts)"
    )
    return explained_df.selectExpr(
        "customer_id",
        f"inline({zipped_sql}) AS (feature, feature_value, impact)",
        "base_value",
    )


def with_factors(
    explained_df: DataFrame, encoder: Encoder, labels: Sequence[FeatureLabel]
) -> DataFrame:
    """Add up to three ``risk_factors`` and three ``protective_factors``, by descending absolute impact.

    Inactive indicators and flags are excluded, since a product the customer doesn't have is not actionable.
    Among columns that share a concept, only the one with the largest absolute impact is reported.
    """
    num_features = len(encoder.columns)
    tie_order = sorted(range(num_features), key=encoder.names.__getitem__, reverse=True)
    slot_sql = f"array({', '.join(map(str, tie_order))})[key % {num_features}]"
    factor_cols = {}
    for name, comparison in zip(FACTOR_COLUMNS, (">", "<")):
        filtered_keys_sql = f"filter(keys, key -> key >= {num_features} AND impacts[{slot_sql}] {comparison} 0)"
        top_slots_sql = f"transform(slice({filtered_keys_sql}, 1, {FACTORS_PER_DIRECTION}), key -> {slot_sql})"
        factor_cols[name] = F.expr(
            f"transform({top_slots_sql}, slot -> {_factor_struct_sql(encoder, labels)})"
        )
    return (
        explained_df.withColumn(
            "keys", _top_key_per_concept(encoder, labels, tie_order)
        )
        .withColumns(factor_cols)
        .drop("keys")
    )


def with_empty_factors(scored_df: DataFrame) -> DataFrame:
    """Add empty factor arrays for scores that are returned without an explanation."""
    return scored_df.withColumns(
        dict.fromkeys(FACTOR_COLUMNS, F.array().cast(FACTOR_LIST_TYPE))
    )


def top_risk_feature(encoder: Encoder) -> Column:
    """Return the name of the feature with the row's largest positive impact, or null if none is positive."""
    top_feature_sql = f"element_at(array({to_literal_list(encoder.names)}), CAST(array_position(impacts, array_max(impacts)) AS int))"
    return F.expr(
        f"IF(array_max(impacts) > 0, {top_feature_sql}, NULL) AS top_risk_feature"
    )


def explode_factors(customers_df: DataFrame) -> DataFrame:
    """Return one row per factor, with ``bar_pct`` scaled relative to the customer's strongest factor."""
    top_impacts_sql = ", ".join(
        f"abs(get({name}, 0).impact)" for name in FACTOR_COLUMNS
    )
    unpivoted_df = customers_df.selectExpr(
        "customer_id",
        f"greatest({MIN_BAR_SCALE}D, {top_impacts_sql}) AS full_bar",
        "stack(2, 'risk', risk_factors, 'protective', protective_factors) AS (direction, factors)",
    )
    return unpivoted_df.selectExpr(
        "*", "posexplode(factors) AS (place, factor)"
    ).selectExpr(
        "customer_id",
        "direction",
        "place + 1 AS factor_rank",
        "factor.*",
        "abs(factor.impact) / full_bar * 100 AS bar_pct",
    )


def compute_mean_abs_impacts(
    explained_df: DataFrame, encoder: Encoder, labels: Sequence[FeatureLabel]
) -> DataFrame:
    """Compute the mean absolute impact and customer count for each matrix column."""
    mean_impacts_df = (
        explained_df.selectExpr("posexplode_outer(impacts) AS (slot, impact)")
        .groupBy("slot")
        .agg(
            F.count("*").alias("customers"),
            F.avg(F.abs("impact")).alias("mean_abs_impact"),
        )
    )
    return mean_impacts_df.selectExpr(
        "*",
        f"array({to_literal_list(encoder.names)})[slot] AS feature",
        f"array({to_literal_list(entry.label for entry in labels)})[slot] AS label",
    )


def rank_feature_importance(
    mean_impacts_df: DataFrame, top_n: int = TOP_N_FEATURES
) -> DataFrame:
    """Rank the top labels from ``compute_mean_abs_impacts``, taking the maximum over columns that share a label."""
    label_impacts_df = mean_impacts_df.groupBy("label").agg(
        F.max("mean_abs_impact").alias("mean_abs_impact")
    )
    return _top_n_by_impact(label_impacts_df, "label", "importance_rank", top_n).select(
        "importance_rank",
        "label",
        F.round("mean_abs_impact", 4).alias("mean_abs_impact"),
    )


def get_summary_plot_points(
    explained_df: DataFrame, mean_impacts_df: DataFrame, top_n: int = TOP_N_FEATURES
) -> DataFrame:
    """Return each customer's value and impact for the top features, for use in a summary plot."""
    ranked_df = _top_n_by_impact(mean_impacts_df, "feature", "feature_rank", top_n)
    top_features = ranked_df.selectExpr(
        "collect_list(struct(slot, feature, feature_rank, label))"
    ).scalar()
    points_df = explained_df.withColumn("chosen", top_features).selectExpr(
        "customer_id", "features", "impacts", "inline(chosen)"
    )
    return points_df.select(
        "customer_id",
        "feature",
        "feature_rank",
        "label",
        F.expr("features[slot] AS feature_value"),
        round_double(F.expr("impacts[slot]"), 6).alias("impact"),
    )


def _top_n_by_impact(
    mean_impacts_df: DataFrame, name_col: str, rank_col: str, top_n: int
) -> DataFrame:
    # Round so that equal impacts tie regardless of floating-point summation order.
    window = Window.orderBy(F.round("mean_abs_impact", 12).desc(), name_col)
    return mean_impacts_df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= top_n
    )


def _top_key_per_concept(
    encoder: Encoder, labels: Sequence[FeatureLabel], tie_order: list[int]
) -> Column:
    """Return the sort key of each concept's highest-impact column, in descending order.

    A key is ``magnitude * num_features + position in tie_order``, with the impact magnitude in units of 1e-12.
    The packed integer orders by magnitude and then by name, and sorts several times faster than a struct.
    """
    num_features = len(tie_order)
    keys_by_concept = defaultdict(list)
    for position, slot in enumerate(tie_order):
        magnitude_sql = f"CAST(least(rint(abs(impacts[{slot}]) * 1e12), {2**62 // num_features}D) AS bigint)"
        key_sql = f"IF({_is_active_sql(encoder.columns[slot], slot)}, {magnitude_sql} * {num_features} + {position}, 0)"
        concept = labels[slot].concept
        keys_by_concept[slot if concept is None else concept].append(key_sql)
    max_keys_sql = ", ".join(
        f"greatest({', '.join(keys)}, 0)" for keys in keys_by_concept.values()
    )
    return F.expr(f"reverse(sort_array(array({max_keys_sql})))")


def _factor_struct_sql(encoder: Encoder, labels: Sequence[FeatureLabel]) -> str:
    """Build SQL for the factor struct at index ``slot``. Its value is the unscaled input, or 'yes' for an indicator."""
    numeric_cases = [
        f"WHEN {slot} THEN {column.source}"
        for slot, column in enumerate(encoder.columns)
        if column.is_numeric
    ]
    value_sql = (
        to_decimal_sql(f"(CASE slot {' '.join(numeric_cases)} END)")
        if numeric_cases
        else "NULL"
    )
    return f"""named_struct(
        'feature', array({to_literal_list(encoder.names)})[slot],
        'label', array({to_literal_list(entry.label for entry in labels)})[slot],
        'impact', rint(impacts[slot] * 1e4) / 1e4 + 0D,
        'value', coalesce(CAST(bround({value_sql}, 2) AS string), 'yes'))"""


def _is_active_sql(column: MatrixColumn, slot: int) -> str:
    """Build a SQL predicate for whether the column is reportable. Flags use the raw input, since scaling shifts 0."""
    if column.is_numeric:
        return "true" if column.shown_at_zero else f"{column.source} != 0"
    return f"features[{slot}] != 0"
