"""Approximate jobs that trade a documented amount of accuracy for lower compute cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tasteloom.operators import neighbours, ranking_quality, sketches, top_lists
from tasteloom.operators.catalogue import with_titles
from tasteloom.operators.recommend import LIST_LENGTH, rated_pairs
from tasteloom.plans.evaluation import score_rated_pairs
from tasteloom.plans.inputs import read_catalogue_and_model
from tasteloom.sources.models import load_model
from tasteloom.sources.tables import read_table


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, movie and pair counts per month and overall, within about 1%."""
    return sketches.dataset_counts(read_table(spark, data_dir, "ratings"))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate genre audiences and pairwise overlaps, within about 1% of the larger audience."""
    movies = read_table(spark, data_dir, "movies")
    ratings = read_table(spark, data_dir, "ratings")
    return sketches.genre_audience_overlap(movies, ratings)


def approx_error_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percent_levels: Sequence[int] = (25, 50, 75, 90, 99),
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate percentiles of the model's absolute error, within a rank error of 0.1%."""
    scored = score_rated_pairs(spark, data_dir, model_dir=model_dir)
    return sketches.error_quantiles(scored, percent_levels)


def approx_most_rated_movies(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find movies that account for at least `min_share` of all ratings, with estimated counts."""
    heavy_hitters = sketches.most_rated_movies(
        read_table(spark, data_dir, "ratings"), min_share
    )
    return with_titles(heavy_hitters, read_table(spark, data_dir, "movies"))


def approx_global_ndcg(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 1e-4,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate the model's global NDCG to within `tolerance`, without ranking every score."""
    scored = score_rated_pairs(spark, data_dir, model_dir=model_dir)
    return ranking_quality.approx_global_ndcg(scored, tolerance)


def approx_recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = LIST_LENGTH,
    depth: int = top_lists.SHORTLIST_DEPTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend each user's approximate top unrated movies, scoring only a candidate set."""
    _, model = read_catalogue_and_model(spark, data_dir, model_dir)
    rated = rated_pairs(read_table(spark, data_dir, "ratings"))
    return top_lists.approx_top_movies(model, count, rated, depth)


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Find each user's approximate nearest neighbours, without comparing all pairs."""
    model = load_model(spark, model_dir or data_dir)
    return neighbours.find_nearest_users(model.users, model.rank, count)
