"""Jobs that profile and validate a dataset before training."""

from pyspark.sql import DataFrame, SparkSession

from tasteloom.operators import catalogue, exploration, quality
from tasteloom.sources.storage import output_folder
from tasteloom.sources.stored import publish_all
from tasteloom.sources.tables import read_table, table_path

INPUT_TABLES = ("ratings", "movies", "movie_links", "movie_tags")


def exploration_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the exploratory analysis tables and return a one-row summary."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    report_tables = exploration.explore(ratings, movies)
    return publish_all(report_tables, output_folder(spark, output_dir))["summary"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored data type and non-null count of every column in the four input tables."""
    raw_tables = {
        name: spark.read.parquet(table_path(data_dir, name)) for name in INPUT_TABLES
    }
    return quality.column_profile(raw_tables)


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicates, invalid ratings and unknown movies in the input tables."""
    return quality.validate_tables(
        *(read_table(spark, data_dir, name) for name in INPUT_TABLES)
    )


def null_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows with a null rating."""
    return exploration.null_ratings(read_table(spark, data_dir, "ratings"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each distinct rating value."""
    return exploration.rating_histogram(read_table(spark, data_dir, "ratings"))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of the ratings."""
    return exploration.rating_summary(read_table(spark, data_dir, "ratings"))


def user_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating count, count the users with exactly and at least that many ratings."""
    return exploration.user_activity_distribution(
        read_table(spark, data_dir, "ratings")
    )


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and distinct raters per rated movie, including movies not in the catalogue."""
    counts = exploration.ratings_per_movie(read_table(spark, data_dir, "ratings"))
    return catalogue.with_titles(counts, read_table(spark, data_dir, "movies"))


def single_rater_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies rated by exactly one user."""
    return exploration.single_rater_movies(read_table(spark, data_dir, "ratings"))


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogue movies with no ratings, for which a model cannot learn factors."""
    movies = read_table(spark, data_dir, "movies")
    ratings = read_table(spark, data_dir, "ratings")
    return catalogue.unrated_movies(movies, ratings)


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalogue's genre lists into one row per movie and genre, for use in joins."""
    return catalogue.movie_genres(read_table(spark, data_dir, "movies"))


def genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogue movies for each genre combination."""
    return catalogue.genre_combinations(read_table(spark, data_dir, "movies"))


def movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank individual genres by movie count."""
    return catalogue.movies_per_genre(read_table(spark, data_dir, "movies"))


def genre_rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rating coverage, distinct raters and mean rating for each genre."""
    movies = read_table(spark, data_dir, "movies")
    ratings = read_table(spark, data_dir, "ratings")
    return catalogue.genre_rating_coverage(movies, ratings)


def movie_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalogue movie with its external ids and rating and tag statistics."""
    ratings, movies, links, tags = (
        read_table(spark, data_dir, name) for name in INPUT_TABLES
    )
    return catalogue.movie_overview(movies, links, ratings, tags)
