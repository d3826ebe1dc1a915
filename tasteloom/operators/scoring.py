"""Score (user_id, movie_id) pairs with a model and report why any pairs cannot be scored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tasteloom.functions.vectors import dot
from tasteloom.model import FactorModel
from tasteloom.operators.joins import LookupTable, lookup_join
from tasteloom.operators.matrix import PAIR_KEYS, aggregate_pairs_by_user
from tasteloom.sources.storage import create_small_df

# Scoring status of a pair, as (status, user_missing, movie_missing).
STATUSES = (
    ("scored", False, False),
    ("unknown_user", True, False),
    ("unknown_movie", False, True),
    ("both_unknown", True, True),
)


class Scorer:
    """Scores multiple DataFrames with one model, measuring the model's size only once."""

    def __init__(self, model: FactorModel):
        self._users = LookupTable(_user_vectors(model), "user_id")
        self._movies = LookupTable(_movie_vectors(model), "movie_id")
        self._score = _score(model)

    def score(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add an unclipped `score` to (user_id, movie_id) rows using skew-tolerant joins.

        Rows that the model cannot score are dropped, or get a null score if `how` is "left".
        Users are joined first to avoid shuffling vectors along with the rows.
        """
        with_vectors = self._movies.join(self._users.join(df, how), how)
        return with_vectors.select(*df.columns, self._score)


def score_rows(df: DataFrame, model: FactorModel, how: str = "inner") -> DataFrame:
    """Score a single DataFrame. See `Scorer.score`."""
    return Scorer(model).score(df, how)


def score_cells(cells: DataFrame, model: FactorModel) -> DataFrame:
    """Add `score` to rows with no remaining user skew, dropping those that cannot be scored.

    The join is not salted, so downstream per-user operations can reuse its partitioning.
    """
    with_users = cells.join(_user_vectors(model), "user_id")
    with_vectors = lookup_join(with_users, _movie_vectors(model), "movie_id")
    return with_vectors.select(*cells.columns, _score(model))


def unscored_pairs(df: DataFrame, model: FactorModel) -> DataFrame:
    """Return the distinct unscorable pairs with their `user_missing` and `movie_missing` flags."""
    pairs = _flag_missing_factors(df, model).filter(
        col("user_missing") | col("movie_missing")
    )
    return pairs.drop("rating_rows")


def prediction_coverage(df: DataFrame, model: FactorModel) -> DataFrame:
    """Count rows, pairs, users and movies per scoring status, including statuses with no rows."""
    flag_columns = ["user_missing", "movie_missing"]
    counts = (
        _flag_missing_factors(df, model)
        .groupBy(*flag_columns)
        .agg(
            F.sum("rating_rows").alias("rating_rows"),
            count("*").alias("pair_count"),
            count_distinct("user_id").alias("user_count"),
            count_distinct("movie_id").alias("movie_count"),
        )
    )
    schema = "status STRING, user_missing BOOLEAN, movie_missing BOOLEAN"
    statuses = create_small_df(df.sparkSession, STATUSES, schema)
    return statuses.join(counts, flag_columns, "left").drop(*flag_columns).fillna(0)


def _user_vectors(model: FactorModel) -> DataFrame:
    return model.users.selectExpr("user_id", "features AS user_vector")


def _movie_vectors(model: FactorModel) -> DataFrame:
    return model.movies.selectExpr("movie_id", "features AS movie_vector")


def _score(model: FactorModel) -> Column:
    return dot("user_vector", "movie_vector", model.rank).alias("score")


def _flag_missing_factors(df: DataFrame, model: FactorModel) -> DataFrame:
    pairs = aggregate_pairs_by_user(df.dropna(subset=PAIR_KEYS))
    users = model.users.select("user_id", lit(False).alias("user_missing"))
    movies = model.movies.select("movie_id", lit(False).alias("movie_missing"))
    flagged_pairs = lookup_join(
        pairs.join(users, "user_id", "left"), movies, "movie_id", "left"
    )
    return flagged_pairs.select(
        *PAIR_KEYS, "rating_rows", "user_missing", "movie_missing"
    ).fillna(True)
