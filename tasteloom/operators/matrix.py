"""The sparse user-by-movie rating matrix. A pair without a row is an unrated cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    isnotnull,
    sort_array,
    struct,
)

from tasteloom.model import union_sides
from tasteloom.operators.ordering import with_row_number
from tasteloom.operators.skew import KeyProfile, preaggregate_hot_users, profile_keys
from tasteloom.session import task_count

PAIR_KEYS = ["user_id", "movie_id"]

# How much each star adds to the confidence that a user prefers a movie.
CONFIDENCE_PER_STAR = 400.0


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the (user_id, movie_id, rating) rows that contain no nulls."""
    return ratings.select(*PAIR_KEYS, "rating").filter(
        isnotnull("user_id") & isnotnull("movie_id") & isnotnull("rating")
    )


def filter_implicit_feedback(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a rating >= 0. A negative rating would reduce confidence."""
    return ratings.filter(
        isnotnull("user_id") & isnotnull("movie_id") & (col("rating") >= 0)
    )


def by_user(rows: DataFrame, row_count: float = 0) -> DataFrame:
    """Repartition by user, sized for `row_count`. Spark skips the shuffle if it is redundant."""
    return rows.repartition(task_count(rows.sparkSession, row_count), "user_id")


def rating_stats_by_user(
    ratings: DataFrame, keys: Sequence[str], key_profile: KeyProfile | None = None
) -> DataFrame:
    """Repartition the output of `preaggregate_hot_users` by user into bounded-size partitions."""
    key_profile = key_profile or profile_keys(ratings, "user_id")
    return by_user(
        preaggregate_hot_users(ratings, keys, key_profile), key_profile.total_load
    )


def aggregate_pairs_by_user(
    ratings: DataFrame, key_profile: KeyProfile | None = None
) -> DataFrame:
    """Return one (user_id, movie_id, rating_rows, mean_rating) row per pair, partitioned by user.

    Downstream joins, windows and aggregations by user need no further shuffle.
    """
    rating_count = F.sum("rating_rows")
    return (
        rating_stats_by_user(ratings, PAIR_KEYS, key_profile)
        .groupBy(*PAIR_KEYS)
        .agg(
            rating_count.alias("rating_rows"),
            (F.sum("rating_sum") / rating_count).alias("mean_rating"),
        )
    )


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return one row per user with the rated movie ids in ascending order and their mean ratings.

    Pairs are averaged first, so no user's array is longer than the number of movies.
    """
    cells = sort_array(collect_list(struct("movie_id", "mean_rating")))
    user_rows = (
        aggregate_pairs_by_user(filter_valid_ratings(ratings))
        .groupBy("user_id")
        .agg(cells.alias("cells"))
    )
    return user_rows.select(
        "user_id",
        col("cells.movie_id").alias("movie_ids"),
        col("cells.mean_rating").alias("mean_ratings"),
    )


def matrix_positions(ratings: DataFrame) -> DataFrame:
    """Assign zero-based row indices to users and column indices to movies, in id order."""
    valid_ratings = filter_valid_ratings(ratings)
    ids = union_sides(
        valid_ratings.select("user_id").distinct(),
        valid_ratings.select("movie_id").distinct(),
    )
    numbered = with_row_number(ids, ["id"], "position", within=["side"])
    return numbered.select("side", "id", (col("position") - 1).alias("matrix_position"))


def with_preference_and_confidence(
    cells: DataFrame, alpha: float = CONFIDENCE_PER_STAR
) -> DataFrame:
    """Derive `preference` and `confidence` from `mean_rating`. Preference is 1 if it is positive."""
    rating = col("mean_rating")
    return cells.withColumns(
        {"preference": (rating > 0).cast("double"), "confidence": 1 + alpha * rating}
    )


def preference_confidence(
    ratings: DataFrame, alpha: float = CONFIDENCE_PER_STAR
) -> DataFrame:
    """Build the implicit-feedback matrix. An unrated cell has preference 0 and confidence 1."""
    cells = (
        filter_implicit_feedback(ratings)
        .groupBy(*PAIR_KEYS)
        .agg(avg("rating").alias("mean_rating"))
    )
    return with_preference_and_confidence(cells, alpha)


def ratings_by_relevance(ratings: DataFrame) -> DataFrame:
    """Number valid ratings globally by user id descending, rating descending, then movie id."""
    order_by = [desc("user_id"), desc("rating"), "movie_id"]
    return with_row_number(filter_valid_ratings(ratings), order_by, "place").select(
        "place", *PAIR_KEYS, "rating"
    )
