"""Error metrics for model scores against ratings. The error over zero rows is null, never 0."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    rpad,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from tasteloom.model import FactorModel
from tasteloom.operators.matrix import PAIR_KEYS
from tasteloom.operators.scoring import score_cells
from tasteloom.operators.skew import preaggregate_hot_users


def squared_error() -> Column:
    """Return the squared difference between the `rating` and `score` columns."""
    residual = col("rating") - col("score")
    return residual * residual


def rmse(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the scored row count, MSE and RMSE, overall or per group."""
    metrics_df = scored_df.groupBy(*group_cols).agg(
        F.count("score").alias("scored_rows"), avg(squared_error()).alias("mse")
    )
    return metrics_df.withColumn("rmse", sqrt("mse"))


def error_by_activity(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute error metrics by power-of-ten buckets of user and movie scored row counts.

    Both windows have bounded partitions: a hot user has one row per movie, and a movie has one
    row per user bucket.
    """
    row_count = col("rating_rows")
    score = col("score")
    residual = col("rating_sum") / row_count - score
    movie_band_stats_df = (
        score_cells(preaggregate_hot_users(ratings, PAIR_KEYS), model)
        .withColumn(
            "user_band",
            _floor_power_of_ten(F.sum(row_count).over(Window.partitionBy("user_id"))),
        )
        .groupBy("movie_id", "user_band")
        .agg(
            F.sum(row_count).alias("rating_rows"),
            F.sum("rating_sum").alias("ratings"),
            F.sum(row_count * score).alias("scores"),
            F.sum(col("scatter") + row_count * residual * residual).alias("errors"),
        )
    )
    movie_band = _floor_power_of_ten(
        F.sum(row_count).over(Window.partitionBy("movie_id"))
    )
    return (
        movie_band_stats_df.withColumn("movie_band", movie_band)
        .groupBy("user_band", "movie_band")
        .agg(
            F.sum(row_count).alias("scored_rows"),
            (F.sum("ratings") / F.sum(row_count)).alias("mean_rating"),
            (F.sum("scores") / F.sum(row_count)).alias("mean_score"),
            sqrt(F.sum("errors") / F.sum(row_count)).alias("rmse"),
        )
    )


def compare_with_baselines(scored_df: DataFrame) -> DataFrame:
    """Compute the RMSE of the model, the global mean, and leave-one-out user and movie means.

    Excluding a row from a mean of n rows scales its deviation by n / (n - 1), so the errors can
    be derived from group variances without joining the means back to the rows. Singleton groups
    fall back to the global mean.
    """
    stats_df = scored_df.groupingSets([["user_id"], ["movie_id"], []], *PAIR_KEYS).agg(
        F.count("*").alias("rows"),
        avg("rating").alias("mean"),
        var_pop("rating").alias("variance"),
        avg(squared_error()).alias("mse"),
    )
    n_rows = col("rows")

    def global_stat(column: str) -> Column:
        return F.max(when(isnull("user_id") & isnull("movie_id"), col(column)))

    def leave_one_out_mse(id_column: str) -> Column:
        group_sse = (
            col("variance") * n_rows * (n_rows / greatest(n_rows - 1, lit(1))) ** 2
        )
        multi_row_sse = F.sum(when(isnotnull(id_column), group_sse))
        singleton = when(isnotnull(id_column) & (n_rows == 1), col("mean"))
        singleton_sse = F.count(singleton) * (
            var_pop(singleton) + (avg(singleton) - global_stat("mean")) ** 2
        )
        return (multi_row_sse + zeroifnull(singleton_sse)) / global_stat("rows")

    mse_by_predictor = {
        "model": global_stat("mse"),
        "global_mean": global_stat("variance"),
        "user_mean": leave_one_out_mse("user_id"),
        "movie_mean": leave_one_out_mse("movie_id"),
    }
    results = (
        struct(
            lit(predictor).alias("predictor"),
            zeroifnull(global_stat("rows")).alias("scored_rows"),
            sqrt(mse).alias("rmse"),
        )
        for predictor, mse in mse_by_predictor.items()
    )
    return stats_df.agg(array(*results).alias("results")).select(inline("results"))


def _floor_power_of_ten(count: Column) -> Column:
    """Round `count` down to a power of ten, using its digit count to avoid log10 rounding."""
    return rpad(lit("1"), length(count.cast("string")), "0").cast("bigint")
