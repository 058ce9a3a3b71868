"""Gradient-boosted trees for log loss, with second-order updates (Chen and Guestrin, 2016).

Boosting runs many small sequential passes, and two optimizations reduce their number. All configurations in a
hyperparameter search share each pass. Rounds are also pipelined: a pass adds a level to the trees of several
consecutive rounds and completes the oldest, so a fit takes one pass per round instead of one per level. As a result,
a tree's upper splits use gradients that are a few rounds stale, while its leaf values always use current gradients.
"""

import itertools
from collections.abc import Sequence
from contextlib import closing
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from staywise.functions.matrices import apply_to_features, sigmoid
from staywise.models.base import TrainingSet
from staywise.models.blocks import total
from staywise.models.growing import (
    BinCodes,
    Grove,
    RoutingTable,
    binned,
    round_for_exact_sum,
    uniform_draws,
)
from staywise.models.trees import TreeEnsemble
from staywise.settings import SEED
from staywise.sources import files
from staywise.sources.scratch import get_checkpoint_dir

# Completed rounds are applied to the cached log-odds in batches. Periodic checkpoints truncate the RDD lineage.
ROUNDS_PER_UPDATE = 8
UPDATES_PER_CHECKPOINT = 16


class BoostingParams(NamedTuple):
    """Hyperparameters for one model. ``row_share`` and ``columns`` are the per-tree subsampling fractions."""

    trees: int = 400
    max_depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.9
    columns: float = 0.8
    min_child_weight: float = 1.0
    leaf_penalty: float = 1.0


class _RoundSnapshot(NamedTuple):
    """The state of a round sent to tasks, including each tree's model index and the nodes still open for splitting."""

    number: int
    fits: np.ndarray
    routes: RoutingTable
    values: np.ndarray
    open: np.ndarray
    open_trees: np.ndarray


class _Round:
    """A boosting round, with one tree for each model that has not yet reached its tree count."""

    def __init__(self, round_number: int, settings: BoostingParams, num_features: int):
        """Initialize the round. Each field of ``settings`` is an array with one entry per model."""
        self.number = round_number
        self.fits = np.flatnonzero(settings.trees > round_number)
        active_params = BoostingParams(*(field[self.fits] for field in settings))
        self.grove = Grove.planted(
            active_params.max_depth,
            active_params.min_child_weight,
            active_params.leaf_penalty,
        )
        self.rates = active_params.learning_rate
        self.column_order = np.random.default_rng([SEED, round_number]).permutation(
            num_features
        )
        self.columns_shown = np.maximum(active_params.columns * num_features, 1).astype(
            int
        )

    def step(self) -> _RoundSnapshot:
        grove = self.grove
        values = grove.values() * self.rates[grove.tree]
        return _RoundSnapshot(
            self.number,
            self.fits,
            grove.routes,
            values,
            grove.open,
            grove.tree[grove.open],
        )

    def advance(
        self, leaf_sums: np.ndarray, histogram: np.ndarray, bins: np.ndarray
    ) -> None:
        """Refresh the leaf sums of unfinished trees and split their open nodes on the sampled features."""
        grove = self.grove
        bin_counts = bins[self.column_order]
        bin_indices = np.arange(bins.sum()) + np.repeat(
            np.cumsum(bins)[self.column_order] - np.cumsum(bin_counts), bin_counts
        )
        is_sampled = (
            np.repeat(np.arange(len(bins)), bin_counts)
            < self.columns_shown[grove.tree[grove.open], None]
        )
        sums = (histogram[:, :, bin_indices] * is_sampled).reshape(2, -1)[[0, 1, 1]]
        grove.sums = np.where(
            np.isin(grove.tree, grove.tree[grove.open]), leaf_sums, grove.sums
        )
        grove.split(
            *grove.best_splits(
                grove.open, np.tile(self.column_order, (len(grove.open), 1)), bins, sums
            )
        )


def fit_boosted(training: TrainingSet, **settings) -> TreeEnsemble:
    """Fit boosted trees with the given ``BoostingParams`` settings, giving both classes equal total weight."""
    return fit_boosted_together(training, [settings])[0]


def fit_boosted_together(
    training: TrainingSet, settings: Sequence[dict]
) -> list[TreeEnsemble]:
    """Fit one model per configuration in shared passes. Results match separate ``fit_boosted`` calls."""
    params = BoostingParams(
        *map(np.array, zip(*(BoostingParams(**config) for config in settings)))
    )
    churner_weight = training.sizes.retained / training.sizes.churners
    get_checkpoint_dir(training.spark)
    rounds: list[_Round] = []
    with binned(training) as dataset, closing(
        _LogOddsCache(training.spark, dataset.blocks, len(settings))
    ) as cache:
        bins = dataset.bins
        for round_number in itertools.count():
            if round_number < params.trees.max():
                rounds.append(_Round(round_number, params, training.width))
            uncached_rounds = rounds[cache.rounds :]
            if not (
                active_rounds := [
                    round_ for round_ in uncached_rounds if len(round_.grove.open)
                ]
            ):
                break
            steps = [round_.step() for round_ in uncached_rounds]
            if (
                num_finished := active_rounds[0].number - cache.rounds
            ) >= ROUNDS_PER_UPDATE:
                cache.add(steps[:num_finished], bins)
                steps = steps[num_finished:]
            compute_sums = partial(
                _compute_gradient_sums, steps, params.row_share, churner_weight, bins
            )
            for round_, sums in zip(
                active_rounds, total(cache.blocks, compute_sums, _add_sums)
            ):
                round_.advance(*sums, bins)

    trees_by_round = [
        dict(
            zip(round_.fits, round_.grove.harvest(dataset.edges, round_.step().values))
        )
        for round_ in rounds
    ]
    trees_by_model = (
        (round_trees[model_idx] for round_trees in trees_by_round[:num_trees])
        for model_idx, num_trees in enumerate(params.trees)
    )
    return [
        TreeEnsemble(tuple(model_trees), boosted=True) for model_trees in trees_by_model
    ]


def score_boosted_together(
    rows: DataFrame, models: Sequence[TreeEnsemble]
) -> DataFrame:
    """Add ``scores``, an array with one churn probability per model."""

    def predict_probabilities(matrix: np.ndarray) -> np.ndarray:
        return np.column_stack([model.probabilities(matrix) for model in models])

    return rows.withColumn(
        "scores",
        apply_to_features(rows.sparkSession, predict_probabilities, "array<double>"),
    )


class _LogOddsCache:
    """Cached blocks with each row's log-odds for every model after the first ``rounds`` rounds.

    Checkpoints store one value per row and model, so only the latest complete checkpoint is retained.
    """

    def __init__(self, spark: SparkSession, blocks: RDD, fits: int):
        self.spark, self.checkpoint = spark, None
        self.blocks = blocks.map(
            lambda block: (*block, np.zeros((fits, len(block[0]))))
        )
        self.rounds, self.updates, self.cached = 0, 0, []

    def add(self, steps: list[_RoundSnapshot], bins: np.ndarray) -> None:
        self._note_checkpoint()
        self.blocks = self.blocks.map(
            partial(_update_block_log_odds, steps, bins)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        self.rounds, self.updates = self.rounds + len(steps), self.updates + 1
        if self.updates % UPDATES_PER_CHECKPOINT == 0:
            self.blocks.checkpoint()
        # Keep the previous RDD persisted, because the next pass needs it to materialize the new one.
        self.cached.append(self.blocks)
        if len(self.cached) > 2:
            self.cached.pop(0).unpersist()

    def close(self) -> None:
        for blocks in self.cached:
            blocks.unpersist()
        self._note_checkpoint()
        self._replace_checkpoint(None)

    def _note_checkpoint(self) -> None:
        if checkpoint_path := self.blocks.getCheckpointFile():
            self._replace_checkpoint(checkpoint_path)

    def _replace_checkpoint(self, new_path: str | None) -> None:
        if self.checkpoint:
            files.remove(self.spark, self.checkpoint)
        self.checkpoint = new_path


def _update_block_log_odds(
    steps: list[_RoundSnapshot], bins: np.ndarray, block: tuple
) -> tuple:
    """Return the block with the predictions of the finished trees in ``steps`` added to its log-odds."""
    keys, is_churner, bundles, log_odds = block
    return (
        keys,
        is_churner,
        bundles,
        _add_finished_trees(steps, BinCodes(bundles, bins), log_odds),
    )


def _add_finished_trees(
    steps: list[_RoundSnapshot], bin_codes: BinCodes, log_odds: np.ndarray
) -> np.ndarray:
    log_odds = log_odds.copy()
    for step in steps:
        for tree_idx, model_idx in enumerate(step.fits):
            if tree_idx not in step.open_trees:
                leaves, leaf_indices = step.routes.places(tree_idx, bin_codes)
                log_odds[model_idx] += step.values[leaves].take(leaf_indices)
    return log_odds


def _compute_gradient_sums(
    steps: list[_RoundSnapshot],
    row_shares: np.ndarray,
    churner_weight: float,
    bins: np.ndarray,
    block: tuple,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sum residuals and Hessians for each active round, per leaf and per histogram bin of each open node."""
    keys, is_churner, bundles, log_odds = block
    bin_codes = BinCodes(bundles, bins)
    log_odds = _add_finished_trees(steps, bin_codes, log_odds)
    weights = np.array([1.0, churner_weight]).take(is_churner)
    active_steps = [step for step in steps if len(step.open)]
    draws = [uniform_draws(keys, step.number) for step in active_steps]
    node_histograms = [
        np.zeros((len(step.values), bins.sum()), complex) for step in active_steps
    ]
    active_trees = [
        (step.fits[tree_idx], step_idx, tree_idx)
        for step_idx, step in enumerate(active_steps)
        for tree_idx in np.unique(step.open_trees)
    ]

    # Pack the residual and Hessian into one complex number so a single scatter-add accumulates both.
    gradient_pairs = np.empty(len(keys), complex)
    for model_idx, model_trees in itertools.groupby(
        sorted(active_trees), lambda entry: entry[0]
    ):
        probs = sigmoid(log_odds[model_idx])
        gradient_pairs.real, gradient_pairs.imag = round_for_exact_sum(
            weights * (is_churner - probs)
        ), round_for_exact_sum(weights * probs * (1 - probs))
        targets, row_slots = [], []
        for _, step_idx, tree_idx in model_trees:
            leaves, leaf_indices = active_steps[step_idx].routes.places(
                tree_idx, bin_codes
            )
            targets.append((node_histograms[step_idx], leaves))
            # Rows outside the tree's subsample go to slot 0, which is discarded.
            row_slots.append(
                (leaf_indices + 1) * (draws[step_idx] < row_shares[model_idx])
            )
        slot_counts = [len(leaves) + 1 for _, leaves in targets]
        for (sums, leaves), histogram in zip(
            targets, bin_codes.histograms(row_slots, slot_counts, gradient_pairs)
        ):
            sums[leaves] = histogram[1:]
    return [
        tuple(
            np.stack([packed.real, packed.imag])
            for packed in (sums[:, : bins[0]].sum(axis=1), sums[step.open])
        )
        for step, sums in zip(active_steps, node_histograms)
    ]


def _add_sums(these: list[tuple], those: list[tuple]) -> list[tuple]:
    return [tuple(map(np.add, *pair)) for pair in zip(these, those)]
