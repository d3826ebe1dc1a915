"""Find similar movies by the cosine similarity of their factor vectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sqrt

from tasteloom.functions.vectors import divide_vector, dot, max_abs
from tasteloom.model import FactorModel
from tasteloom.operators.favourites import askers
from tasteloom.operators.recommend import movie_vectors_with_titles
from tasteloom.operators.top_lists import best_movies, top_movies_by_favourites
from tasteloom.sources.storage import materialize

# Similarities equal to this many decimals are treated as tied, and the smaller ID ranks first.
COSINE_DECIMALS = 9


def normalize_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Scale `features` to unit length, dropping zero vectors because they have no direction.

    Dividing by the largest absolute value first prevents overflow and underflow when squaring.
    """
    rescaled = divide_vector("features", "scale", rank)
    return (
        vectors.withColumn("scale", max_abs("features"))
        .filter(col("scale") > 0)
        .withColumn("features", rescaled)
        .withColumn("scale", sqrt(dot("features", "features", rank)))
        .withColumn("features", rescaled)
        .drop("scale")
    )


def similar_movies(model: FactorModel, count: int) -> DataFrame:
    """Return each movie's nearest neighbours as (source_id, place, movie_id, similarity)."""
    movies = materialize(normalize_vectors(model.movies, model.rank))
    queries = movies.withColumnRenamed("movie_id", "source_id")
    self_pairs = movies.select(col("movie_id").alias("source_id"), "movie_id")
    neighbours = best_movies(
        queries, "source_id", movies, model.rank, count, self_pairs, COSINE_DECIMALS
    )
    return neighbours.withColumnRenamed("score", "similarity")


def similar_to_favourites(
    requests: DataFrame, model: FactorModel, movies: DataFrame, count: int
) -> DataFrame:
    """For each request, return the non-favourite movies most similar to any of its favourites."""
    movie_vectors = normalize_vectors(
        movie_vectors_with_titles(model, movies), model.rank
    )
    neighbours = top_movies_by_favourites(
        askers(requests), movie_vectors, model.rank, count, COSINE_DECIMALS
    )
    return neighbours.withColumnRenamed("score", "similarity")
