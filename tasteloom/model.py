"""The factor model produced by every trainer and used by every scoring job."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tasteloom.session import run_concurrently
from tasteloom.sources.storage import create_small_df, spool
from tasteloom.sources.tables import SCHEMAS

# Fallback rank for a model with no vectors to infer it from.
RANK_OF_EMPTY_MODEL = 8


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor vectors of length `rank`, whose dot product is the score.

    `users` has the columns (user_id, features) and `movies` has (movie_id, features).
    A newly trained model also records the amount of training data for each vector.
    """

    users: DataFrame
    movies: DataFrame
    rank: int

    @staticmethod
    def empty(spark: SparkSession) -> "FactorModel":
        """Return a model with no users or movies."""
        factor_dfs = (
            create_small_df(spark, [], SCHEMAS[f"{side}_factors"])
            for side in ("user", "movie")
        )
        return FactorModel(*factor_dfs, RANK_OF_EMPTY_MODEL)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "FactorModel":
        """Return a model with `transform` applied to both factor tables."""
        return FactorModel(transform(self.users), transform(self.movies), self.rank)

    def materialized(self) -> "FactorModel":
        """Return the model with both factor tables materialized and their lineage truncated."""
        jobs = (partial(spool, df) for df in (self.users, self.movies))
        return FactorModel(*run_concurrently(self.users.sparkSession, *jobs), self.rank)


def union_sides(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union a per-user and a per-movie table into one table keyed by (side, id)."""

    def add_side_key(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnRenamed(f"{side}_id", "id").select(
            lit(side).alias("side"), "*"
        )

    return add_side_key(users, "user").unionByName(add_side_key(movies, "movie"))
