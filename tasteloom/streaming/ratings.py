"""Streaming jobs that maintain tables from incoming ratings.

These jobs accept arbitrarily late data, so they set no watermark. Rerun a job with the same
`output_dir` to resume from its checkpoint; `batch_bytes` limits the input size of a micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
)

from tasteloom.operators import explicit, matrix
from tasteloom.operators.als.least_squares import (
    aggregate_normal_equations,
    solve_normal_equations,
)
from tasteloom.operators.als.trainer import Objective
from tasteloom.operators.errors import squared_error
from tasteloom.operators.joins import lookup_join
from tasteloom.operators.matrix import PAIR_KEYS
from tasteloom.operators.scoring import Scorer
from tasteloom.sources import deliveries
from tasteloom.sources.models import load_model
from tasteloom.sources.storage import output_folder
from tasteloom.sources.stored import StoredTable
from tasteloom.sources.tables import stream_table
from tasteloom.streaming.copies import deduplicate_stream
from tasteloom.streaming.runner import UpsertStream, AccumulatingStream, run_streams


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int | None = None,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest delivered rating for each user-movie pair and quarantine rejected lines."""
    output_path = output_folder(spark, output_dir)
    parsed = deliveries.parse_rating_lines(
        stream_table(spark, data_dir, "delivery_lines", batch_bytes)
    )
    latest_rating = F.max(struct("rated_at", "rating"))
    latest_df = (
        parsed.accepted.groupBy(*PAIR_KEYS)
        .agg(latest_rating.alias("latest"), count("*").alias("line_count"))
        .select(*PAIR_KEYS, "latest.rating", "latest.rated_at", "line_count")
    )
    return run_streams(
        UpsertStream(
            latest_df,
            StoredTable(spark, f"{output_path}/latest_ratings", PAIR_KEYS),
            large_state=True,
        ),
        UpsertStream(
            parsed.rejected,
            StoredTable(spark, f"{output_path}/rejected_lines", ["line_id"]),
        ),
        interval=interval,
    )


def stream_movie_rating_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int | None = None,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each movie's rating count, mean rating and latest rating timestamp."""
    totals_df = (
        stream_table(spark, data_dir, "ratings", batch_bytes)
        .dropna(subset="movie_id")
        .groupBy("movie_id")
        .agg(
            count("*").alias("rating_rows"),
            count_if(isnull("rating")).alias("null_ratings"),
            avg("rating").alias("mean_rating"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
    table = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/movie_totals", ["movie_id"]
    )
    return run_streams(UpsertStream(totals_df, table), interval=interval)


def stream_rating_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int | None = None,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the implicit-feedback matrix, counting duplicate rows only once."""
    ratings_df = matrix.filter_implicit_feedback(
        stream_table(spark, data_dir, "ratings", batch_bytes)
    )
    # Normalize -0.0 to 0.0: the state store compares keys bytewise and would treat them as distinct.
    ratings_df = ratings_df.withColumn("rating", F.abs("rating"))
    cells_df = (
        deduplicate_stream(ratings_df, ratings_df.columns)
        .groupBy(*PAIR_KEYS)
        .agg(count("*").alias("distinct_rows"), avg("rating").alias("mean_rating"))
    )
    table = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/matrix_cells", PAIR_KEYS
    )
    stream = UpsertStream(
        matrix.with_preference_and_confidence(cells_df), table, large_state=True
    )
    return run_streams(stream, interval=interval)


def stream_user_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    batch_bytes: int | None = None,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute explicit-feedback user vectors as ratings arrive, holding the movie vectors fixed.

    The per-user state is the normal equations, whose size is independent of the rating count. It
    is only valid for one set of movie vectors, so a new model needs a new `output_dir`.
    """
    model = load_model(spark, model_dir or data_dir)
    ratings_df = matrix.filter_valid_ratings(
        stream_table(spark, data_dir, "ratings", batch_bytes)
    )
    cells_df = ratings_df.select(
        *PAIR_KEYS, lit(1.0).alias("weight"), col("rating").alias("target")
    )
    equations_df = aggregate_normal_equations(
        lookup_join(cells_df, model.movies, "movie_id"), "user_id", model.rank
    )

    def solve_user_vectors(updated_df: DataFrame) -> DataFrame:
        objective = Objective(model.rank, explicit.REG)
        return explicit.with_row_counts(
            solve_normal_equations(updated_df, objective, model.movies)
        )

    table = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/user_vectors", ["user_id"]
    )
    return run_streams(
        UpsertStream(equations_df, table, solve_user_vectors, large_state=True),
        interval=interval,
    )


def stream_daily_model_error(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    batch_bytes: int | None = None,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track the model's daily coverage and RMSE. Late rows count toward their event date.

    Each micro-batch is scored as a batch job so that skewed user keys can be salted, and its
    daily totals are added to the stored totals.
    """
    scorer = Scorer(load_model(spark, model_dir or data_dir))
    table = StoredTable(spark, f"{output_folder(spark, output_dir)}/daily_error")
    sum_columns = ["rating_rows", "scored_rows", "squared_error"]

    def merge_daily_totals(batch_df: DataFrame) -> DataFrame:
        metrics_df = scorer.score(batch_df, "left").select(
            col("rated_at").cast("date").alias("rated_on"),
            lit(1).alias("rating_rows"),
            isnotnull("score").cast("int").alias("scored_rows"),
            squared_error().alias("squared_error"),
        )
        if table.exists():
            metrics_df = metrics_df.unionByName(table.read().drop("rmse"))
        daily_df = metrics_df.groupBy("rated_on").agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )
        return daily_df.withColumn(
            "rmse", sqrt(try_divide("squared_error", "scored_rows"))
        )

    ratings_df = stream_table(spark, data_dir, "ratings", batch_bytes).dropna()
    stream = AccumulatingStream(ratings_df, table, merge_daily_totals)
    return run_streams(stream, interval=interval).drop("squared_error")
