"""Distance-weighted k-nearest neighbours classification over labelled customers."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.models.base import TrainingSet
from staywise.operators.background import Background
from staywise.operators.neighbours import NeighbourIndex
from staywise.operators.shapley import explain_with_distributed_model
from staywise.sources.releases import Release
from staywise.sources.scratch import materialize

DEFAULT_NEIGHBOURS = 25


@dataclass(frozen=True)
class NeighbourVote:
    """A k-NN classifier. The model consists of the labelled rows, so it is kept as a DataFrame and scores via a join."""

    voters: DataFrame
    k: int = DEFAULT_NEIGHBOURS
    norm: int = 2

    @classmethod
    def load(cls, release: Release) -> "NeighbourVote":
        return cls(release.read_table("voters"), **release.read_json("classifier"))

    def save(self, release: Release) -> None:
        release.write_table(
            "voters", self.voters.select("customer_id", "churn_flag", "features")
        )
        release.write_json("classifier", {"k": self.k, "norm": self.norm})

    @cached_property
    def index(self) -> NeighbourIndex:
        return NeighbourIndex.build(
            self.voters.select("customer_id", "churn_flag", "features"), self.k
        )

    def votes(self, rows: DataFrame, key_col: str) -> DataFrame:
        """Return ``churn_probability`` and ``nearest_id`` for each value of ``key_col``.

        Neighbours are weighted by inverse distance. If any are at distance 0, only those count, with equal weights.
        """
        exact_match_sql = "try_divide(count_if(distance = 0 AND churn_flag = 1), count_if(distance = 0))"
        weighted_sql = "sum(try_divide(IF(churn_flag = 1, 1, 0), distance)) / sum(try_divide(1, distance))"
        neighbours_df = self.index.search(rows, key_col, norm=self.norm)
        return neighbours_df.groupBy(key_col).agg(
            F.expr(f"coalesce({exact_match_sql}, {weighted_sql}) AS churn_probability"),
            F.min_by("neighbour_id", "neighbour_rank").alias("nearest_id"),
        )

    def score(self, rows: DataFrame) -> DataFrame:
        keyed_df = materialize(
            rows.withColumn("scored_row", F.monotonically_increasing_id())
        )
        return keyed_df.join(self.votes(keyed_df, "scored_row"), "scored_row").drop(
            "scored_row", "nearest_id"
        )

    def explain(self, rows: DataFrame, background: Background) -> DataFrame:
        return explain_with_distributed_model(self.score(rows), self.score, background)


def fit_knn(
    training: TrainingSet, k: int = DEFAULT_NEIGHBOURS, norm: int = 2
) -> NeighbourVote:
    """Build a k-NN classifier from the training rows. ``norm`` is 2 for Euclidean and 1 for Manhattan distance."""
    return NeighbourVote(training.rows, k, norm)
