"""Shared helpers for reading and building job inputs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tasteloom.model import FactorModel
from tasteloom.operators.implicit import Feedback
from tasteloom.operators.matrix import CONFIDENCE_PER_STAR, filter_valid_ratings
from tasteloom.operators.recommend import filter_to_catalogue
from tasteloom.sources.models import load_model
from tasteloom.sources.storage import create_small_df
from tasteloom.sources.tables import SCHEMAS, read_table


def read_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings that have a non-null user id, movie id and rating."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def read_feedback(
    spark: SparkSession, data_dir: str, alpha: float = CONFIDENCE_PER_STAR
) -> Feedback:
    """Read the ratings as an implicit-feedback matrix."""
    return Feedback.of(read_table(spark, data_dir, "ratings"), alpha)


def read_catalogue_and_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[DataFrame, FactorModel]:
    """Return the catalogue and the saved model filtered to catalogue movies."""
    movies = read_table(spark, data_dir, "movies")
    return movies, filter_to_catalogue(load_model(spark, model_dir or data_dir), movies)


def build_requests(
    spark: SparkSession, title_fragments: Sequence[str], user_ids: Iterable[int | None]
) -> DataFrame:
    """Build one request per user with the given title fragments; a None id means a new user."""
    rows = [
        (request_id, user_id, list(title_fragments), None)
        for request_id, user_id in enumerate(user_ids, start=1)
    ]
    return create_small_df(spark, rows, SCHEMAS["favourite_requests"])
