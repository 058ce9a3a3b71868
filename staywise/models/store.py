"""Save a trained model with its encoder, and load it for scoring."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from staywise.models import deployed
from staywise.models.base import ChurnModel
from staywise.models.families import FAMILIES
from staywise.operators.background import Background
from staywise.operators.encoding import Encoder
from staywise.operators.wording import (
    Dictionary,
    load_feature_labels,
    save_encoder_with_labels,
)
from staywise.sources.releases import Release, require_current, find_current


def save_model(
    release: Release,
    model: ChurnModel,
    training_rows: DataFrame,
    dictionary: Dictionary,
) -> None:
    """Save the classifier, encoder and threshold, plus the feature labels and background data for explanations."""
    build_background = FAMILIES[model.name].background
    background = (
        [part.tolist() for part in build_background(training_rows)]
        if build_background
        else None
    )
    save_encoder_with_labels(release, model.encoder, dictionary)
    model.classifier.save(release)
    release.write_json(
        "model", {"family": model.name, "threshold_pct": model.threshold_pct}
    )
    release.write_json("background", background)


def load_model(spark: SparkSession, location: str) -> ChurnModel:
    """Load the latest model published to ``location`` by a training job."""
    release = require_current(spark, location)
    metadata = release.read_json("model")
    background = release.read_json("background")
    encoder = Encoder.load(release)
    return ChurnModel(
        name=metadata["family"],
        encoder=encoder,
        classifier=FAMILIES[metadata["family"]].load(release),
        threshold_pct=metadata["threshold_pct"],
        wording=load_feature_labels(release),
        background=background and Background(*map(np.array, background)),
    )


def load_serving_model(
    spark: SparkSession, source: str, location: str | None, explained: bool
) -> ChurnModel:
    """Load the scoring model from ``location``, defaulting to the deployed forest in ``source``.

    ``location`` is either a training job's output or another directory containing the deployed model's tables.
    """
    location = location or source
    if release := find_current(spark, location, "model.json"):
        model = load_model(spark, release.folder)
        return model if explained else replace(model, wording=None)
    return (
        deployed.load_explainable_forest(spark, location)
        if explained
        else deployed.load_forest(spark, location)
    )


def can_explain(spark: SparkSession, location: str) -> bool:
    """Return whether the model at ``location`` has feature labels. A deployed forest needs a complete dictionary."""
    if release := find_current(spark, location, "model.json"):
        return release.has("wording.json")
    return deployed.FOREST in deployed.explainable_models(spark, location)
