"""Test the tree learners against hand-computed results and a reference boosting implementation."""

import numpy as np
import pytest

from staywise.models import boosting, forest, trees
from staywise.models.base import TrainingSet
from staywise.models.families import BOOSTED, FOREST
from staywise.models.growing import BinCodes, Grove, bundle_columns
from staywise.models.trees import LEAF, TreeEnsemble
from staywise.operators.splits import ClassSizes
from staywise.session import create_local_df
from staywise.sources.releases import publish


def make_training_set(
    spark, features: np.ndarray, labels: np.ndarray, partitions: int = 2
) -> TrainingSet:
    rows = [
        (f"c{i}", int(label), row)
        for i, (label, row) in enumerate(zip(labels, features.tolist()))
    ]
    df = create_local_df(
        spark, rows, "customer_id string, churn_flag int, features array<double>"
    )
    class_sizes = ClassSizes(int(labels.sum()), int((~labels).sum()))
    return TrainingSet(df.repartition(partitions), class_sizes, features.shape[1])


def make_noisy_dataset(rows: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    features = rng.integers([30, 30, 30, 9, 2, 2], size=(rows, 6)).astype(float)
    log_odds = (
        (features[:, 0] - 20) / 6
        + 2 * features[:, 4] * features[:, 5]
        - (features[:, 3] > 5)
    )
    return features, rng.logistic(size=rows) < log_odds


def get_tree_depth(tree, node: int = 0) -> int:
    if tree.left[node] == LEAF:
        return 0
    return 1 + max(
        get_tree_depth(tree, tree.left[node]), get_tree_depth(tree, tree.right[node])
    )


def test_candidates_and_search_spaces_use_full_size_ensembles():
    assert FOREST.candidate == {"trees": 400, "max_depth": None, "min_leaf_rows": 3}
    assert boosting.BoostingParams(**BOOSTED.candidate)[:5] == (400, 4, 0.05, 0.9, 0.8)
    assert FOREST.space["trees"] == [300, 500] and BOOSTED.space["trees"] == [
        300,
        500,
        800,
    ]


def test_boosted_stumps_match_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(boosting, "UPDATES_PER_CHECKPOINT", 1)
    features, labels = make_noisy_dataset(500)
    weights = np.where(labels, (~labels).sum() / labels.sum(), 1)
    log_odds = np.zeros(len(labels))
    splits = [
        column <= value for column in features.T for value in np.unique(column)[:-1]
    ]
    for _ in range(20):
        probs = 1 / (1 + np.exp(-log_odds))
        residual, hessian = weights * (labels - probs), weights * probs * (1 - probs)
        gains = [
            sum(
                residual[side].sum() ** 2 / (hessian[side].sum() + 2)
                for side in (mask, ~mask)
            )
            for mask in splits
        ]
        for side in (splits[np.argmax(gains)], ~splits[np.argmax(gains)]):
            log_odds[side] += 0.3 * residual[side].sum() / (hessian[side].sum() + 2)

    params = boosting.BoostingParams(
        20, 1, 0.3, row_share=1, columns=1, min_child_weight=0, leaf_penalty=2
    )
    model = boosting.fit_boosted(
        make_training_set(spark, features, labels), **params._asdict()
    )
    assert np.allclose(
        model.probabilities(features), 1 / (1 + np.exp(-log_odds)), atol=1e-5
    )


def test_leaf_values_in_overlapping_rounds_are_newton_steps_on_current_loss(spark):
    features, labels = make_noisy_dataset(800)
    model = boosting.fit_boosted(
        make_training_set(spark, features, labels),
        trees=12,
        learning_rate=0.5,
        row_share=1,
    )
    weights = np.where(labels, (~labels).sum() / labels.sum(), 1)
    log_odds = np.zeros(len(labels))
    assert [get_tree_depth(tree) for tree in model.trees] == [4] * 12
    for tree in model.trees:
        probs = 1 / (1 + np.exp(-log_odds))
        steps = tree.predict(np.ascontiguousarray(features.T))
        residual = weights * (labels - probs)
        hessian = weights * probs * (1 - probs)
        leaf_ids = tree._replace(value=np.arange(len(tree.value))).predict(
            np.ascontiguousarray(features.T)
        )
        expected = (
            0.5 * np.bincount(leaf_ids, residual) / (np.bincount(leaf_ids, hessian) + 1)
        )
        assert np.allclose(steps, expected[leaf_ids], atol=1e-4)
        log_odds += steps


def test_training_is_independent_of_partitioning_and_batching(spark, monkeypatch):
    features, labels = make_noisy_dataset(600)
    single_partition = make_training_set(spark, features, labels, 1)
    multi_partition = make_training_set(spark, features, labels, 5)
    batched_models = boosting.fit_boosted_together(
        multi_partition, [{"trees": 4, "max_depth": 6}, {"trees": 11, "max_depth": 2}]
    )
    standalone_model = boosting.fit_boosted(single_partition, trees=11, max_depth=2)
    assert [len(model.trees) for model in batched_models] == [4, 11]
    assert np.array_equal(
        batched_models[1].probabilities(features),
        standalone_model.probabilities(features),
    )

    expected = forest.fit_forest(single_partition, trees=5, max_depth=3).probabilities(
        features
    )
    monkeypatch.setattr(forest, "MAX_CELLS", 1000)
    assert np.array_equal(
        forest.fit_forest(multi_partition, trees=5, max_depth=3).probabilities(
            features
        ),
        expected,
    )


def test_forest_leaf_values_match_class_weighted_churn_rate(spark):
    # Churners have a class weight of 4: 100 churned vs. 1500 retained gives 4/19, and 300 vs. 100 gives 12/13.
    features = np.repeat([[0.0], [0.0], [1.0], [1.0]], [100, 1500, 300, 100], axis=0)
    labels = np.repeat([True, False, True, False], [100, 1500, 300, 100])
    model = forest.fit_forest(make_training_set(spark, features, labels), trees=150)
    assert (
        len(model.trees) == 150 and len({tree.value[1] for tree in model.trees}) > 100
    )
    assert np.allclose(
        model.probabilities(np.array([[0.0], [1.0]])), [4 / 19, 12 / 13], atol=0.005
    )


def test_forest_without_max_depth_is_limited_only_by_leaf_size_on_large_dataset(spark):
    training_set = make_training_set(spark, *make_noisy_dataset(40_000))
    fine_tree, coarse_tree = (
        forest.fit_forest(training_set, 1, None, min_leaf_rows, 1.0).trees[0]
        for min_leaf_rows in (1, 3)
    )
    assert (
        len(fine_tree.value) > 1.3 * len(coarse_tree.value)
        and get_tree_depth(fine_tree) > 16
    )


@pytest.mark.parametrize("boosted", [False, True])
def test_ensemble_exceeding_broadcast_limit_is_loaded_and_applied_in_groups(
    spark, monkeypatch, tmp_path, boosted
):
    features, labels = make_noisy_dataset(200)
    model = forest.fit_forest(
        make_training_set(spark, features, labels), trees=6, max_depth=2
    )
    ensemble = TreeEnsemble(model.trees, boosted)
    with publish(spark, str(tmp_path / "model")) as release:
        ensemble.save(release)
        df = release.write_table(
            "rows",
            create_local_df(
                spark, enumerate(features), "row int, features array<double>"
            ),
        )

    monkeypatch.setattr(trees, "NODES_PER_GROUP", 14)
    loaded = TreeEnsemble.load(release)
    assert len(loaded._groups()) > 1
    explanations = loaded.explain(df).orderBy("row").collect()
    assert [row.churn_probability for row in explanations] == ensemble.probabilities(
        features
    ).tolist()
    assert [row.impacts for row in explanations] == ensemble.shapley_values(
        features
    ).tolist()

    stream_df = loaded.score(
        spark.readStream.schema(df.schema).parquet(release.path("rows.parquet"))
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(tmp_path / "scores")).awaitTermination()
    streamed_rows = (
        spark.read.parquet(str(tmp_path / "scores")).orderBy("row").collect()
    )
    assert [row.churn_probability for row in streamed_rows] == ensemble.probabilities(
        features
    ).tolist()


def test_bundled_and_sampled_column_histograms_produce_same_forest(spark, monkeypatch):
    features, labels = make_noisy_dataset(600)
    training_set = make_training_set(spark, features, labels)
    scores = []
    for row_threshold in (0, 10**6):
        monkeypatch.setattr(forest, "ROWS_PER_FULL_HISTOGRAM", row_threshold)
        scores.append(
            forest.fit_forest(training_set, trees=5, max_depth=4).probabilities(
                features
            )
        )
    assert np.array_equal(*scores)


def test_routes_include_only_ancestor_splits_of_requested_nodes():
    grove = Grove.planted(*(np.full(2, limit) for limit in (np.inf, 1, 0)))
    for column in range(9):
        num_open = len(grove.open)
        grove.split(
            grove.open,
            np.full(num_open, column),
            np.zeros(num_open),
            *np.full((2, num_open, 3), 2),
        )
    routes, nodes = grove.routes_to(grove.open[[512, 700]])
    bits = [
        (np.arange(512) >> shift & 1).astype(np.uint8) for shift in range(8, -1, -1)
    ]
    leaf_ids = routes.leaves(0, BinCodes(bundle_columns(bits), np.full(9, 2)))
    assert len(routes.left) <= 37 and [
        list(np.flatnonzero(leaf_ids == node)) for node in nodes
    ] == [[0], [188]]


def test_columnwise_prediction_matches_rowwise_traversal(monkeypatch):
    rng = np.random.default_rng(0)
    nodes = np.arange(255)
    children = (np.where(nodes < 127, 2 * nodes + offset, LEAF) for offset in (2, 1))
    tree = trees.Tree(
        rng.integers(9, size=255),
        rng.normal(size=255).round(1),
        *children,
        nodes,
        nodes / 255,
    )
    columns = rng.normal(size=(9, 500)).round(1)
    predictions = []
    for row_threshold in (1, 10**6):
        monkeypatch.setattr(trees, "ROWS_PER_COMPARED_NODE", row_threshold)
        predictions.append(tree.predict(columns))
    assert np.array_equal(*predictions)
