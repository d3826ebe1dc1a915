"""Jobs that prepare ratings for training and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tasteloom.operators import favourites, matrix, splits, traits
from tasteloom.plans.inputs import read_triples
from tasteloom.sources.storage import output_folder
from tasteloom.sources.stored import StoredTable
from tasteloom.sources.tables import read_table


def split_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = splits.SPLIT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Split the ratings 6:2:2 by user-movie pair and write them partitioned by split."""
    table = StoredTable(spark, f"{output_folder(spark, output_dir)}/split_ratings")
    split_df = splits.with_split(read_triples(spark, data_dir), seed=seed)
    return table.replace(split_df, partition_by="split_name")


def holdout_cold_start(
    spark: SparkSession, data_dir: str, *, seed: int = splits.SPLIT_SEED
) -> DataFrame:
    """List the held-out pairs, flagging those whose user or movie is not in the training set."""
    return splits.cold_start_report(read_triples(spark, data_dir), seed)


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-by-movie matrix of mean ratings, one sparse row per user."""
    return matrix.rating_matrix(read_table(spark, data_dir, "ratings"))


def matrix_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the sparse user and movie ids to contiguous row and column indices."""
    return matrix.matrix_positions(read_table(spark, data_dir, "ratings"))


def preference_confidence(
    spark: SparkSession, data_dir: str, *, alpha: float = matrix.CONFIDENCE_PER_STAR
) -> DataFrame:
    """Convert ratings to preference and confidence values for implicit-feedback training."""
    return matrix.preference_confidence(read_table(spark, data_dir, "ratings"), alpha)


def ratings_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating a global rank, ordered by user and then by ground-truth relevance."""
    return matrix.ratings_by_relevance(read_table(spark, data_dir, "ratings"))


def user_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive user traits from ratings: top genre, rounded mean, first year and time of day."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return traits.derive_viewing_traits(ratings, movies)


def append_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new users to the training ratings, giving their favourites the maximum rating."""
    triples = read_triples(spark, data_dir)
    requests = favourites.from_new_users(
        read_table(spark, data_dir, "favourite_requests")
    )
    matched = favourites.match_favourites(
        requests, read_table(spark, data_dir, "movies")
    )
    new_users = favourites.new_users(triples, matched)
    return triples.unionByName(new_users.ratings, allowMissingColumns=True)
