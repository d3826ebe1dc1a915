"""Evaluate a retrained model against the stored model on the most recent ratings."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date

from tasteloom.model import FactorModel
from tasteloom.operators.ordering import with_running_total
from tasteloom.operators.scoring import score_rows
from tasteloom.sources.storage import scratch_scope, spool


def time_cutoff(ratings: DataFrame, percentile: int) -> datetime | None:
    """Return the nearest-rank `percentile` of `rated_at`, or None if there are no timestamps.

    Daily counts locate the cutoff day first, so only that day's timestamps need sorting.
    """
    timestamps = ratings.select("rated_at", to_date("rated_at").alias("day")).dropna()
    with scratch_scope():
        daily_counts = spool(timestamps.groupBy("day").count())
        (total,) = daily_counts.agg(F.sum("count")).first()
        if not total:
            return None
        day, rank_in_day = _find_value_at_rank(
            daily_counts, "day", -(-total * percentile // 100)
        )
        timestamp_counts = (
            timestamps.filter(col("day") == day).groupBy("rated_at").count()
        )
        return _find_value_at_rank(timestamp_counts, "rated_at", rank_in_day)[0]


def is_later_than(cutoff: datetime | None) -> Column:
    """Return whether `rated_at` is after the cutoff; false if either is null."""
    cutoff_ts = lit(cutoff and cutoff.isoformat()).cast("timestamp_ntz")
    return coalesce(col("rated_at") > cutoff_ts, lit(False))


def compare_models(
    ratings: DataFrame, models: Mapping[str, FactorModel]
) -> dict[str, tuple[int, int, float | None]]:
    """Return each model's scored row count, the count scored by all, and its RMSE on the latter."""
    for name, model in models.items():
        ratings = score_rows(ratings, model, "left").withColumnRenamed("score", name)
    scored_by_all = " AND ".join(f"{name} IS NOT NULL" for name in models)
    metric_exprs = (
        f"struct(count({name}), count_if({scored_by_all}),"
        f" sqrt(avg(pow(rating - {name}, 2)) FILTER (WHERE {scored_by_all})))"
        for name in models
    )
    return dict(zip(models, map(tuple, ratings.selectExpr(*metric_exprs).first())))


def _find_value_at_rank(
    counts: DataFrame, column: str, target_rank: int
) -> tuple[object, int]:
    """Return the first value whose running count reaches `target_rank`, and the rank within it."""
    cumulative_counts = with_running_total(counts, [column], "count", "so_far")
    row = cumulative_counts.filter(col("so_far") >= target_rank).orderBy(column).first()
    return row[column], target_rank - (row.so_far - row["count"])
