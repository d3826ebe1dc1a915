"""Catalogue queries: genre statistics and coverage by ratings and tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    min_by,
    struct,
    try_divide,
)

from tasteloom.functions.text import split_genres, normalize_tag
from tasteloom.operators.joins import lookup_join
from tasteloom.operators.ordering import with_row_number


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add a `title` column after `movie_id`. It is null for movies not in the catalogue."""
    columns = list(df.columns)
    columns.insert(columns.index("movie_id") + 1, "title")
    titles_df = movies.select("movie_id", "title")
    return lookup_join(df, titles_df, "movie_id", "left", costly_facts=True).select(
        *columns
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return one (movie_id, genre) row for each distinct genre of each movie."""
    genres = array_distinct(split_genres("genres"))
    return movies.select("movie_id", explode(genres).alias("genre"))


def genre_combinations(movies: DataFrame) -> DataFrame:
    """Count movies per distinct non-null `genres` string."""
    return (
        movies.dropna(subset="genres")
        .groupBy("genres")
        .agg(count("*").alias("movie_count"))
    )


def movies_per_genre(movies: DataFrame) -> DataFrame:
    """Count the occurrences of each genre and rank genres by descending count."""
    genres_df = movies.select(explode(split_genres("genres")).alias("genre"))
    counts_df = genres_df.groupBy("genre").agg(count("*").alias("movie_count"))
    return with_row_number(counts_df, [desc("movie_count"), "genre"], "place").select(
        "genre", "movie_count", col("place").cast("int")
    )


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the id and title of each catalogue movie with no matching row in `ratings`."""
    rated_ids_df = ratings.select("movie_id").distinct()
    return movies.join(rated_ids_df, "movie_id", "left_anti").select(
        "movie_id", "title"
    )


def genre_users(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return (genre, user_id) per genre of each rating with a non-null user, keeping duplicates."""
    pairs = ratings.select("user_id", "movie_id").dropna()
    return lookup_join(pairs, movie_genres(movies), "movie_id").select(
        "genre", "user_id"
    )


def genre_rating_coverage(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count rated and unrated movies, ratings and distinct raters per genre, with mean rating."""
    genre_stats_df = (
        movie_genres(movies)
        .join(_aggregate_ratings(ratings), "movie_id", "left")
        .groupBy("genre")
        .agg(
            count("rating_rows").alias("rated_movies"),
            count_if(isnull("rating_rows")).alias("unrated_movies"),
            F.sum("rating_rows").alias("rating_rows"),
            try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("mean_rating"),
        )
    )
    rater_counts_df = (
        genre_users(movies, ratings)
        .groupBy("genre")
        .agg(count_distinct("user_id").alias("raters"))
    )
    return (
        genre_stats_df.join(rater_counts_df, "genre", "left")
        .fillna(0, ["rating_rows", "raters"])
        .select(
            "genre",
            "rated_movies",
            "unrated_movies",
            "rating_rows",
            "raters",
            "mean_rating",
        )
    )


def movie_overview(
    movies: DataFrame, links: DataFrame, ratings: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return one row per catalogue movie, aggregating ratings and tags by movie before joining."""
    return (
        movies.join(links, "movie_id", "left")
        .join(_aggregate_ratings(ratings), "movie_id", "left")
        .join(_aggregate_tags(tags), "movie_id", "left")
        .select(
            "movie_id",
            "title",
            "imdb_id",
            "tmdb_id",
            "rating_count",
            try_divide("rating_sum", "rating_count").alias("mean_rating"),
            "tag_count",
            "top_tag",
        )
        .fillna(0, ["rating_count", "tag_count"])
    )


def _aggregate_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        count("*").alias("rating_rows"),
        count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    )


def _aggregate_tags(tags: DataFrame) -> DataFrame:
    normalized_df = tags.select(
        "movie_id", normalize_tag("tag_text").alias("tag")
    ).dropna()
    tag_counts_df = normalized_df.groupBy("movie_id", "tag").agg(
        count("*").alias("uses")
    )
    return tag_counts_df.groupBy("movie_id").agg(
        F.sum("uses").alias("tag_count"),
        min_by("tag", struct(-col("uses"), "tag")).alias("top_tag"),
    )
