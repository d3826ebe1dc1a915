"""Streaming job that serves recommendation requests as they arrive."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from tasteloom.operators.recommend import KnownUserRecommender
from tasteloom.sources.models import load_model
from tasteloom.sources.storage import output_folder
from tasteloom.sources.stored import StoredTable
from tasteloom.sources.tables import read_table, stream_table
from tasteloom.streaming.copies import deduplicate_stream
from tasteloom.streaming.runner import UpsertStream, run_streams


def stream_request_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    batch_bytes: int | None = None,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate requests by ID and answer each with recommendations or the reason there are none."""
    movies_df = read_table(spark, data_dir, "movies")
    model = load_model(spark, model_dir or data_dir)
    requests_df = stream_table(spark, data_dir, "favourite_requests", batch_bytes).drop(
        "requested_at"
    )
    deduplicated_df = deduplicate_stream(requests_df, ["request_id"])
    table = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/answers", ["request_id"]
    )
    with closing(KnownUserRecommender(model, movies_df)) as recommender:
        return run_streams(
            UpsertStream(deduplicated_df, table, recommender.answers, large_state=True),
            interval=interval,
        )
