"""Single-model training jobs. Each job publishes its model and encoder for use with ``load_model``.

Model explanations use the feature descriptions in the source's ``model_features`` table, if it exists.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staywise.models.base import ChurnModel, TrainingSet
from staywise.models.families import BOOSTED, FOREST, LOGISTIC, SVM, Family
from staywise.models.knn import NeighbourVote
from staywise.models.store import save_model
from staywise.models.study import Study
from staywise.models.svm import LANDMARKS
from staywise.operators import evaluation
from staywise.operators.encoding import encode_subscribers
from staywise.operators.warehouse import Warehouse
from staywise.operators.wording import Dictionary
from staywise.session import run_in_parallel, with_runtime_defaults
from staywise.sources.releases import publish
from staywise.sources.scratch import materialize


@with_runtime_defaults
def train_logistic_regression(
    spark: SparkSession, source: str, output: str | None = None, c: float = 1.0
) -> DataFrame:
    """Fit the class-weighted logistic regression baseline on all labelled rows and score every subscriber."""
    matrix, encoder, sizes = encode_subscribers(Warehouse.read(spark, source))
    training = TrainingSet(matrix.where("labelled"), sizes, len(encoder.columns))
    classifier = LOGISTIC.fit(training, c=c)
    dictionary = Dictionary.read(spark, source)
    with publish(spark, output) as release:
        save_model(
            release,
            ChurnModel(LOGISTIC.name, encoder, classifier),
            training.rows,
            dictionary,
        )
    return classifier.score(matrix).select("customer_id", "churn_probability")


@with_runtime_defaults
def train_random_forest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trees: int = 500,
    max_depth: int = 8,
    min_leaf_rows: int = 10,
) -> DataFrame:
    """Fit a class-weighted random forest on the training set and score the training and test sets."""
    settings = {"trees": trees, "max_depth": max_depth, "min_leaf_rows": min_leaf_rows}
    return _train_and_test(spark, source, output, FOREST, settings)


@with_runtime_defaults
def train_boosted_trees(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trees: int = 400,
    max_depth: int = 4,
    learning_rate: float = 0.05,
) -> DataFrame:
    """Fit boosted trees on the training set, upweighting churners, and score the training and test sets."""
    settings = {"trees": trees, "max_depth": max_depth, "learning_rate": learning_rate}
    return _train_and_test(spark, source, output, BOOSTED, settings)


@with_runtime_defaults
def train_kernel_svm(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    c: float = 1.0,
    landmark_rows: int = LANDMARKS,
) -> DataFrame:
    """Fit an RBF-kernel SVM on the training set and return a margin and calibrated probability for every row.

    The kernel is approximated using each row's similarity to ``landmark_rows`` sampled rows.
    """
    return _train_and_test(
        spark, source, output, SVM, {"c": c, "landmark_rows": landmark_rows}
    )


@with_runtime_defaults
def knn_churn_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score unlabelled customers by an exact k-NN vote of their 25 nearest labelled neighbours."""
    matrix = encode_subscribers(Warehouse.read(spark, source)).rows
    return NeighbourVote(matrix.where("labelled")).votes(
        matrix.where("NOT labelled"), "customer_id"
    )


def _train_and_test(
    spark: SparkSession, source: str, output: str | None, family: Family, settings: dict
) -> DataFrame:
    """Fit on the training set, publish the model and its ``test_metrics.json``, and return all scores."""
    fold = Study.of(Warehouse.read(spark, source).customer_360()).final
    model = ChurnModel(family.name, fold.encoder, family.fit(fold.training, **settings))

    def score_and_evaluate() -> DataFrame:
        scored_df = materialize(
            model.classifier.score(fold.matrix).drop(
                "fold", "monthly_charges", "features", "sparse"
            )
        )
        test_df = scored_df.where("split = 'test'").withColumnRenamed(
            "churn_probability", "score"
        )
        release.write_json(
            "test_metrics",
            evaluation.compute_metrics(test_df, ["split"]).first().asDict(),
        )
        return scored_df

    with publish(spark, output) as release:
        save = partial(
            save_model,
            release,
            model,
            fold.training.rows,
            Dictionary.read(spark, source),
        )
        return run_in_parallel(spark, [score_and_evaluate, save])[0]
