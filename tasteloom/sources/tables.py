"""Schemas and readers for the tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "movie_links": "movie_id BIGINT, imdb_id STRING, tmdb_id BIGINT",
    "movie_tags": "user_id BIGINT, movie_id BIGINT, tag_text STRING, tagged_at TIMESTAMP_NTZ",
    "favourite_requests": (
        "request_id BIGINT, user_id BIGINT, fragments ARRAY<STRING>, requested_at TIMESTAMP_NTZ"
    ),
    "user_factors": "user_id BIGINT, features ARRAY<DOUBLE>",
    "movie_factors": "movie_id BIGINT, features ARRAY<DOUBLE>",
    "delivery_lines": "line_id BIGINT, delivered_on DATE, file_name STRING, line_text STRING",
    "user_details": (
        "user_id BIGINT, age_band STRING, country STRING, occupation STRING,"
        " liked_genres ARRAY<STRING>"
    ),
}

STREAM_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with about `batch_bytes` per micro-batch."""
    batch_bytes = (
        batch_bytes or STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Use a glob so that a single file also matches; a plain path must be a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
