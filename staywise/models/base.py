"""Interfaces and data classes shared by all model families."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.measures import is_churner
from staywise.operators import reasons
from staywise.operators.background import Background
from staywise.operators.encoding import Encoder
from staywise.operators.scoring import decide
from staywise.operators.splits import ClassSizes
from staywise.operators.wording import FeatureLabel
from staywise.settings import DEFAULT_THRESHOLD_PCT


class Classifier(Protocol):
    """A fitted model that operates on the output of ``Encoder.encode``."""

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``churn_probability``."""

    def explain(self, rows: DataFrame, background: Background | None) -> DataFrame:
        """Add ``churn_probability``, the Shapley values ``impacts`` and their ``base_value``."""


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training rows (``customer_id``, ``churn_flag``, ``features``, ``sparse``) and their class counts.

    ``side_by_side`` is the number of training sets that are fitted concurrently and share the available cores.
    """

    rows: DataFrame
    sizes: ClassSizes
    width: int
    side_by_side: int = 1

    def __post_init__(self) -> None:
        if min(self.sizes) == 0:
            raise ValueError(
                f"Training needs both classes, but the rows hold {self.sizes.churners} churners "
                f"and {self.sizes.retained} retained customers."
            )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def balanced(self) -> DataFrame:
        """Return the rows with ``label`` and a ``weight`` that gives both classes equal total weight."""
        churner_weight, retained_weight = (
            self.sizes.total / (2 * size) for size in self.sizes
        )
        weight = F.when(is_churner(), churner_weight).otherwise(retained_weight)
        return self.rows.withColumns(
            {"label": is_churner().cast("double"), "weight": weight}
        )


@dataclass(frozen=True)
class ChurnModel:
    """A classifier packaged for serving with its encoder, outreach threshold, feature labels and background data."""

    name: str
    encoder: Encoder
    classifier: Classifier
    threshold_pct: int = DEFAULT_THRESHOLD_PCT
    wording: tuple[FeatureLabel, ...] | None = None
    background: Background | None = None

    def score(self, input_df: DataFrame) -> DataFrame:
        """Add the unrounded ``churn_probability`` to model inputs."""
        return self.classifier.score(self.encoder.encode(input_df))

    def explain(self, input_df: DataFrame) -> DataFrame:
        """Add ``churn_probability``, ``features``, ``impacts`` and ``base_value`` to model inputs."""
        return self.classifier.explain(self.encoder.encode(input_df), self.background)

    def decide(self, input_df: DataFrame) -> DataFrame:
        """Add the rounded probability, risk band, revenue at risk and recommended action."""
        return decide(self.score(input_df), self.name, self.threshold_pct)

    def decide_with_reasons(self, input_df: DataFrame) -> DataFrame:
        """Like ``decide``, but also add ``explanations_enabled`` and factor lists (empty if ``wording`` is None)."""
        flagged_df = input_df.withColumn(
            "explanations_enabled", F.lit(self.wording is not None)
        )
        if self.wording is None:
            return reasons.with_empty_factors(self.decide(flagged_df))
        explained_df = reasons.with_factors(
            self.explain(flagged_df), self.encoder, self.wording
        )
        return decide(explained_df, self.name, self.threshold_pct)


def to_spark_ml_input(
    weighted_df: DataFrame, num_features: int, *keep: str
) -> DataFrame:
    """Convert weighted rows to Spark ML input. The metadata avoids extra passes to count classes and features."""
    return weighted_df.select(
        array_to_vector("features").alias(
            "vector", metadata={"ml_attr": {"num_attrs": num_features}}
        ),
        F.col("label").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        ),
        "weight",
        *keep,
    )
