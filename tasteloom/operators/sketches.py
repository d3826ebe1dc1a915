"""Approximate aggregates that shuffle fixed-size mergeable sketches instead of raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    date_format,
    explode,
    get,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from tasteloom.operators.catalogue import genre_users
from tasteloom.operators.joins import lookup_join
from tasteloom.operators.ordering import with_row_number
from tasteloom.sources.storage import materialize

# A theta sketch of 2^14 entries is exact up to that many distinct values, and has a standard
# error of 0.8% above that. Its estimate is unaffected by input order or duplicates.
LOG2_SKETCH_ENTRIES = 14

# A KLL sketch of this size has a rank error of at most 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# Per-partition sketches are first merged in this many groups, so no single task merges them all.
MERGE_GROUPS = 64


def dataset_counts(ratings: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct users, movies and pairs, per month and overall.

    The overall row, labelled 'all', merges the monthly sketches to avoid rescanning the ratings.
    """
    sketch_inputs = {
        "user_count": col("user_id"),
        "movie_count": col("movie_id"),
        "pair_count": xxhash64("user_id", "movie_id"),
    }
    month = trunc(col("rated_at").cast("date"), "month")
    with_month = ratings.dropna(subset=["user_id", "movie_id"]).withColumn(
        "month", month
    )
    monthly_sketches = _group_for_partial_merge(with_month, "month").agg(
        count("*").alias("rating_rows"),
        *(
            theta_sketch_agg(column, LOG2_SKETCH_ENTRIES).alias(name)
            for name, column in sketch_inputs.items()
        ),
    )
    periods = array_compact(array(date_format("month", "yyyy-MM"), lit("all")))
    # A zero-count placeholder keeps the 'all' period in the result when there are no ratings.
    placeholder = ratings.sparkSession.sql(
        "SELECT 'all' AS period_label, 0L AS rating_rows"
    )
    return (
        monthly_sketches.withColumn("period_label", explode(periods))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("period_label")
        .agg(
            F.sum("rating_rows").alias("rating_rows"),
            *(
                theta_sketch_estimate(theta_union_agg(name, LOG2_SKETCH_ENTRIES)).alias(
                    name
                )
                for name in sketch_inputs
            ),
        )
    )


def genre_audience_overlap(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate the number of users shared by each pair of genres.

    A genre paired with itself gives its total audience. Each audience is aggregated into one
    sketch first, so the self-join is over sketches rather than users.
    """
    audiences = materialize(
        _group_for_partial_merge(genre_users(movies, ratings), "genre")
        .agg(theta_sketch_agg("user_id", LOG2_SKETCH_ENTRIES).alias("audience"))
        .groupBy("genre")
        .agg(theta_union_agg("audience", LOG2_SKETCH_ENTRIES).alias("audience"))
    )
    numbered = with_row_number(audiences, ["genre"], "number")
    genres_a = numbered.toDF("genre_a", "audience_a", "number")
    genres_b = numbered.toDF("genre_b", "audience_b", "number").withColumn(
        "number", explode(sequence(lit(1), "number"))
    )
    shared_users = theta_sketch_estimate(theta_intersection("audience_a", "audience_b"))
    pairs = lookup_join(genres_b, genres_a, "number")
    return pairs.select("genre_a", "genre_b", shared_users.alias("shared_users"))


def error_quantiles(predictions: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate quantiles of the absolute error between rating and score."""
    abs_error = F.abs(col("rating") - col("score"))
    partial_sketches = _group_for_partial_merge(predictions).agg(
        count("*").alias("rows"),
        kll_sketch_agg_double(abs_error, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = partial_sketches.agg(
        zeroifnull(F.sum("rows")).alias("scored_rows"),
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    probabilities = lit([level / 100 for level in percentiles])
    quantile = get(kll_sketch_get_quantile_double("sketch", probabilities), "index")
    levels = posexplode(lit(list(percentiles))).alias("index", "percent_level")
    return merged.select("*", levels).select(
        "percent_level",
        "scored_rows",
        when(col("scored_rows") > 0, quantile).alias("abs_error"),
    )


def most_rated_movies(ratings: DataFrame, min_share: float) -> DataFrame:
    """Return the movies that account for at least `min_share` of the rating rows.

    Each task shuffles one count per movie, which is exact and costs no more than a sketch.
    """
    ratings_by_movie = ratings.dropna(subset="movie_id").groupBy("movie_id")
    counts = materialize(ratings_by_movie.agg(count("*").alias("estimated_rows")))
    total_rows = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.filter(col("estimated_rows") / total_rows >= min_share)


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group", *keys
    )
