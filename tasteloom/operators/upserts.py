"""Compute the changes a delivery makes to a table, so that upserts are idempotent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, zeroifnull

from tasteloom.operators.joins import narrowed
from tasteloom.operators.matrix import PAIR_KEYS
from tasteloom.sources.storage import spool

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

# Versions of a row are compared on these columns in order; the greatest is kept. Nulls sort lowest.
RATING_PRECEDENCE = ("rated_at", "delivered", "rating")
MOVIE_PRECEDENCE = ("delivered_on", "line_id", "title", "genres")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Build the initial merge target from the latest rating of each user-movie pair."""
    valid_ratings = ratings.dropna(subset=[*PAIR_KEYS, "rating"])
    latest = _deduplicate_by_precedence(
        valid_ratings, PAIR_KEYS, ("rated_at", "rating")
    )
    return latest.select(*PAIR_KEYS, "rating", "rated_at", lit(KEPT).alias("outcome"))


def rating_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the rows to upsert into `target`, the result of `current_ratings` or earlier merges.

    Conflicts are resolved by latest timestamp, then delivered over original, then highest rating.
    `outcome` records the net change to the pair since the table was created.
    """
    changes = _filter_upserts(
        target.withColumn("delivered", col("outcome") != KEPT),
        source.withColumn("delivered", lit(True)),
        PAIR_KEYS,
        RATING_PRECEDENCE,
    )
    outcome = when(col("before.outcome") != INSERTED, UPDATED).otherwise(INSERTED)
    return changes.select(*PAIR_KEYS, "rating", "rated_at", outcome.alias("outcome"))


def current_catalogue(movies: DataFrame) -> DataFrame:
    """Add null lineage columns for tracking the delivery line that last updated each movie."""
    return movies.withColumns(
        {"delivered_on": lit(None).cast("date"), "line_id": lit(None).cast("bigint")}
    )


def catalogue_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return each movie's latest delivered row, if it is new or supersedes the row in `target`."""
    changes = _filter_upserts(target, source, ["movie_id"], MOVIE_PRECEDENCE)
    return changes.select(*target.columns)


def catalogue_outcomes(merged: DataFrame, movies: DataFrame) -> DataFrame:
    """Label each merged movie as inserted, updated or kept relative to the original catalogue."""
    values = struct("title", "genres")
    original = movies.select("movie_id", values.alias("original"))
    outcome = (
        when(isnull("original"), INSERTED)
        .when(values.eqNullSafe(col("original")), KEPT)
        .otherwise(UPDATED)
    )
    return merged.join(original, "movie_id", "left").select(
        "movie_id", "title", "genres", outcome.alias("outcome")
    )


def merge_user_vectors(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge the newly solved vectors in `source` into `target`, labelling each row's outcome."""
    outcome = (
        when(isnull("features"), KEPT)
        .when(isnull("stored"), INSERTED)
        .otherwise(UPDATED)
    )
    return source.join(
        target.withColumnRenamed("features", "stored"), "user_id", "full"
    ).select(
        "user_id",
        zeroifnull("rating_rows").alias("rating_rows"),
        coalesce("features", "stored").alias("features"),
        outcome.alias("outcome"),
    )


def _deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the highest-precedence row per key. Aggregating reduces hot keys before the shuffle."""
    max_version = F.max(struct(*precedence)).alias("winner")
    return df.groupBy(*keys).agg(max_version).select(*keys, "winner.*")


def _filter_upserts(
    target: DataFrame, source: DataFrame, keys: list[str], precedence: Sequence[str]
) -> DataFrame:
    """Return deduplicated source rows that are new or outrank the target row, added as `before`."""
    deduplicated = spool(_deduplicate_by_precedence(source, keys, precedence))
    target = narrowed(target, deduplicated.select(*keys))
    existing = target.select(*keys, struct(*target.drop(*keys).columns).alias("before"))
    existing_precedence = struct(*(f"before.{column}" for column in precedence))
    joined = deduplicated.join(existing, keys, "left")
    return joined.filter(isnull("before") | (struct(*precedence) > existing_precedence))
