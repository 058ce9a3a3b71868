"""Registry of the five model families: fit and load functions, candidate hyperparameters and search spaces."""

import itertools
import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from staywise.models.base import Classifier, TrainingSet
from staywise.models.boosting import (
    fit_boosted,
    fit_boosted_together,
    score_boosted_together,
)
from staywise.models.forest import fit_forest
from staywise.models.knn import NeighbourVote, fit_knn
from staywise.models.logistic import (
    LinearModel,
    fit_logistic,
    fit_logistic_path,
    score_logistic_path,
)
from staywise.models.svm import KernelSvm, fit_svm
from staywise.models.trees import TreeEnsemble
from staywise.operators.background import (
    Background,
    clustered_background,
    sampled_background,
)
from staywise.settings import SEED
from staywise.sources.releases import Release

TRIALS = 15


@dataclass(frozen=True)
class Family:
    """A model family. ``fit_together`` and ``score_together`` are set if configurations can be batched in one run."""

    name: str
    fit: Callable[..., Classifier]
    load: Callable[[Release], Classifier]
    candidate: dict
    space: dict[str, Sequence]
    fit_together: Callable[[TrainingSet, Sequence[dict]], list[Classifier]] | None = (
        None
    )
    score_together: Callable[[DataFrame, Sequence[Classifier]], DataFrame] | None = None
    while_searching: dict = field(default_factory=dict)
    background: Callable[[DataFrame], Background] | None = None

    def draw_settings(self, num_trials: int = TRIALS, seed: int = SEED) -> list[dict]:
        """Sample up to ``num_trials`` configurations from the search space without replacement."""
        grid = [
            dict(zip(self.space, values))
            for values in itertools.product(*self.space.values())
        ]
        return random.Random(seed).sample(grid, min(num_trials, len(grid)))

    def resized(self, ensemble_scale: float) -> "Family":
        """Return the family with all tree counts scaled by ``ensemble_scale``."""
        if "trees" not in self.space:
            return self
        tree_counts = sorted(
            {math.ceil(num_trees * ensemble_scale) for num_trees in self.space["trees"]}
        )
        candidate = self.candidate | {
            "trees": math.ceil(self.candidate["trees"] * ensemble_scale)
        }
        return replace(
            self, candidate=candidate, space=self.space | {"trees": tree_counts}
        )


LOGISTIC = Family(
    "logistic",
    fit_logistic,
    LinearModel.load,
    candidate={"c": 1.0},
    space={"c": [10 ** (-3 + 5 * step / 19) for step in range(20)]},
    fit_together=fit_logistic_path,
    score_together=score_logistic_path,
    background=sampled_background,
)
FOREST = Family(
    "forest",
    fit_forest,
    TreeEnsemble.load,
    candidate={"trees": 400, "max_depth": None, "min_leaf_rows": 3},
    space={
        "trees": [300, 500],
        "max_depth": [6, 8, 12, None],
        "min_leaf_rows": [1, 3, 5, 10],
        "columns": ["sqrt", 0.4, 0.6],
    },
)
BOOSTED = Family(
    "boosted",
    fit_boosted,
    TreeEnsemble.load,
    candidate={"trees": 400},
    space={
        "trees": [300, 500, 800],
        "max_depth": [3, 4, 5, 6],
        "learning_rate": [0.02, 0.05, 0.1],
        "row_share": [0.7, 0.85, 1.0],
        "columns": [0.6, 0.8, 1.0],
        "min_child_weight": [1, 3, 6],
        "leaf_penalty": [0.5, 1.0, 3.0],
    },
    fit_together=fit_boosted_together,
    score_together=score_boosted_together,
)
SVM = Family(
    "svm",
    fit_svm,
    KernelSvm.load,
    candidate={"c": 1.0},
    space={"c": [0.5, 1.0, 3.0, 10.0], "gamma": [None, 0.05, 0.1]},
    while_searching={"calibrate": False},
    background=clustered_background,
)
KNN = Family(
    "knn",
    fit_knn,
    NeighbourVote.load,
    candidate={"k": 25},
    space={"k": [15, 25, 40, 60], "norm": [1, 2]},
    background=clustered_background,
)

FAMILIES = {family.name: family for family in (LOGISTIC, FOREST, BOOSTED, SVM, KNN)}
