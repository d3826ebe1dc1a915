"""Detect hot keys and mitigate data skew so that no single key overloads a task."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    lit,
    struct,
    var_pop,
    when,
)

from tasteloom.session import task_count
from tasteloom.sources.storage import create_small_df

# Number of salt buckets per task. A key is hot if its load exceeds one bucket.
SALT_BUCKETS_PER_TASK = 4

# Fraction of rows sampled to detect hot keys. Sampling affects only how work is distributed,
# never which rows are processed.
PROBE_FRACTION = 0.01


class KeyProfile(NamedTuple):
    """A table's hot keys (see `find_hot_keys`) and its estimated total load."""

    hot: DataFrame | None
    total_load: float


class PartitionedRows(NamedTuple):
    """A DataFrame partitioned by key, and its partition count."""

    rows: DataFrame
    tasks: int


def find_hot_keys(
    df: DataFrame, key: str, load_column: str | None = None
) -> DataFrame | None:
    """Return (key, _pieces) for keys that need multiple salt buckets, or None if there are none.

    A key's load is its row count, or its sum of `load_column` if given. Each hot key exceeds one
    bucket, so there are fewer hot keys than buckets and the result has a broadcast hint.
    """
    return profile_keys(df, key, load_column).hot


def profile_keys(df: DataFrame, key: str, load_column: str | None = None) -> KeyProfile:
    """Profile keys in one pass, collecting only the hot keys and total load to the driver."""
    spark = df.sparkSession
    num_buckets = SALT_BUCKETS_PER_TASK * task_count(spark)
    if load_column is None:
        loads = df.select(key, lit(1).alias("load")).sample(PROBE_FRACTION, seed=0)
    else:
        loads = df.select(key, col(load_column).alias("load"))
    key_loads = loads.groupBy(key).agg(F.sum("load").alias("load"))
    # The subquery reuses the shuffle of `key_loads`.
    is_hot = col("load") * num_buckets > key_loads.select(F.sum("load")).scalar()
    flagged_keys = key_loads.select(
        "load", when(is_hot, struct(key, "load")).alias("hot")
    )
    ((observed_load, hot_key_loads),) = flagged_keys.agg(
        F.sum("load"), collect_list("hot")
    ).collect()
    hot_keys = [
        (value, math.ceil(key_load * num_buckets / observed_load))
        for value, key_load in hot_key_loads
    ]
    schema = f"{key} {df.schema[key].dataType.simpleString()}, _pieces BIGINT"
    total_load = (observed_load or 0) / (1 if load_column else PROBE_FRACTION)
    return KeyProfile(
        broadcast(create_small_df(spark, hot_keys, schema)) if hot_keys else None,
        total_load,
    )


def repartition_by_key(
    df: DataFrame, key: str, preaggregate: Callable[[DataFrame], DataFrame]
) -> PartitionedRows:
    """Repartition by key into partitions of bounded size, pre-aggregating rows with hot keys."""
    hot_keys, total_load = profile_keys(df, key)
    if hot_keys is not None:
        aggregated = preaggregate(df.join(hot_keys, key, "left_semi"))
        df = df.join(hot_keys, key, "left_anti").unionByName(aggregated)
    num_partitions = task_count(df.sparkSession, total_load)
    return PartitionedRows(df.repartition(num_partitions, key), num_partitions)


def preaggregate_hot_users(
    ratings: DataFrame, keys: Sequence[str], key_profile: KeyProfile | None = None
) -> DataFrame:
    """Return partial aggregates (keys, rating_rows, rating_sum, scatter), safe to shuffle by user.

    A hot user's rows are aggregated by `keys`, leaving about one row per movie. Aggregating the
    other users' rows would cost a shuffle for little reduction, so each becomes a single-row
    aggregate. `scatter` is the sum of squared deviations from the group mean. Pass an existing
    `key_profile` of the user IDs to avoid an extra scan.
    """

    def to_single_row_aggregates(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *keys, "1L AS rating_rows", "rating AS rating_sum", "0D AS scatter"
        )

    hot_users = key_profile.hot if key_profile else find_hot_keys(ratings, "user_id")
    if hot_users is None:
        return to_single_row_aggregates(ratings)
    aggregated = (
        ratings.join(hot_users, "user_id", "left_semi")
        .groupBy(*keys)
        .agg(count("*"), F.sum("rating"), var_pop("rating") * count("rating"))
    )
    return to_single_row_aggregates(
        ratings.join(hot_users, "user_id", "left_anti")
    ).union(aggregated)
