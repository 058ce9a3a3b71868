"""Load the models stored in the ``model_trees`` and ``model_features`` tables and described by ``model_metadata``."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.sqltext import to_literal_list
from staywise.models.base import ChurnModel
from staywise.models.logistic import LinearModel
from staywise.models.trees import TreeEnsemble
from staywise.operators.background import mean_background
from staywise.operators.encoding import MAX_TEXT_VALUES, Encoder
from staywise.operators.wording import Dictionary
from staywise.schema import NUMERIC_INPUTS
from staywise.settings import DEPLOYED_THRESHOLD_PCT
from staywise.sources.scratch import collect_bounded
from staywise.sources.tables import read_if_present, read_table

# The ``model_name`` values of the two stored models in ``model_metadata``.
FOREST, LINEAR = "forest", "logistic"


def load_forest(spark: SparkSession, source: str) -> ChurnModel:
    """Load the deployed forest for scoring only, encoding just the features used in its splits."""
    trees_df = read_table(spark, source, "model_trees")
    return _build_forest_model(
        trees_df, _collect_split_features(trees_df) or list(NUMERIC_INPUTS[:1])
    )


def load_explainable_forest(spark: SparkSession, source: str) -> ChurnModel:
    """Load the deployed forest with all features in the feature dictionary, including their labels and concepts."""
    dictionary = Dictionary.read(spark, source)
    if not dictionary.entries:
        raise ValueError(
            f"Explanations need the dictionary model_features, which is absent or empty in {source}."
        )
    forest = _build_forest_model(
        read_table(spark, source, "model_trees"), list(dictionary.entries)
    )
    return replace(forest, wording=dictionary.wording(forest.encoder))


def load_linear_model(
    spark: SparkSession, source: str, customers_df: DataFrame, intercept: float = 0.0
) -> ChurnModel:
    """Load the linear model from the feature dictionary's log-odds weights.

    Explanations use the mean of ``customers_df`` as the baseline. An empty dictionary gives an intercept-only model.
    """
    dictionary = Dictionary.read(spark, source)
    if not dictionary.entries:
        return ChurnModel(
            LINEAR,
            Encoder.unscaled(NUMERIC_INPUTS[:1]),
            LinearModel(np.zeros(1), intercept),
        )
    encoder = Encoder.unscaled(dictionary.entries)
    classifier = LinearModel(
        np.array([entry.weight for entry in dictionary.entries.values()]), intercept
    )
    background = mean_background(encoder.encode(customers_df), len(encoder.columns))
    return ChurnModel(
        LINEAR,
        encoder,
        classifier,
        wording=dictionary.wording(encoder),
        background=background,
    )


def explainable_models(spark: SparkSession, source: str) -> list[str]:
    """List the stored models that support explanations. The forest needs all its split features in the dictionary."""
    known_features = Dictionary.read(spark, source).entries.keys()
    if not known_features:
        return []
    trees_df = read_if_present(spark, source, "model_trees")
    return (
        [LINEAR, FOREST]
        if set(_collect_split_features(trees_df)) <= known_features
        and not trees_df.isEmpty()
        else [LINEAR]
    )


def load_models_with_metadata(
    spark: SparkSession, source: str, customers_df: DataFrame
) -> list[tuple[ChurnModel, bool]]:
    """Return ``(model, is_deployed)`` pairs, taking each name, threshold and intercept from ``model_metadata``."""
    metadata_df = read_table(spark, source, "model_metadata").where(
        F.col("model_name").isin(FOREST, LINEAR)
    )
    model_config_df = metadata_df.select(
        "model_name", "deployed", "decision_threshold", "intercept"
    )
    models = []
    for name, is_deployed, threshold, intercept in sorted(
        model_config_df.dropDuplicates(["model_name"]).collect()
    ):
        if name == LINEAR:
            model = load_linear_model(spark, source, customers_df, intercept or 0.0)
        elif FOREST in explainable_models(spark, source):
            model = load_explainable_forest(spark, source)
        else:
            model = load_forest(spark, source)
        models.append(
            (
                replace(model, name=name, threshold_pct=round(100 * threshold)),
                is_deployed,
            )
        )
    return models


def _collect_split_features(trees_df: DataFrame) -> list[str]:
    split_features_df = (
        trees_df.selectExpr("explode(nodes.feature) AS feature").dropna().distinct()
    )
    return sorted(
        row.feature
        for row in collect_bounded(
            split_features_df, MAX_TEXT_VALUES, "features in the forest"
        )
    )


def _build_forest_model(trees_df: DataFrame, features: list[str]) -> ChurnModel:
    position_expr = (
        f"coalesce(array_position(array({to_literal_list(features)}), n.feature), 1)"
    )
    error_expr = "raise_error(concat('The forest splits on a feature that model_features lacks: ', n.feature))"
    node_expr = (
        f"struct(IF({position_expr} > 0, {position_expr} - 1, {error_expr}), coalesce(n.threshold, 0), "
        "coalesce(n.left_child, -1), coalesce(n.right_child, -1), n.cover, coalesce(n.churn_share, 0))"
    )
    ensemble = TreeEnsemble.from_table(
        trees_df.withColumn("nodes", F.expr(f"transform(nodes, n -> {node_expr})"))
    )
    return ChurnModel(
        "deployed forest", Encoder.unscaled(features), ensemble, DEPLOYED_THRESHOLD_PCT
    )
