"""Curriculum data mixing: time-varying weights control how much of each source is used and when.

A source's schedule lists its weights at evenly spaced knots from the start to the end of training,
with linear interpolation between them. Its integral sets the source's share of the mix. Its
cumulative integral is the demand for the source's words, which is inverted to schedule documents.

This module uses only built-in Spark functions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tasteloom.llm.expressions import let, word_count
from tasteloom.operators.ordering import with_row_number
from tasteloom.session import task_count
from tasteloom.sources.storage import spool

RANGES_PER_TASK = 8
PLAN_COLUMNS = ("size", "source_size", "target", "taken", "moments")


def build_ramped_schedules(
    docs: DataFrame, means: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Build linear schedules with equal initial weights and mean weights that cycle over `means`.

    Means are assigned to sources in code point order, with nulls last.
    """
    ranked_sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "turn"
    )
    mean_weight = lit([float(value) for value in means])[(col("turn") - 1) % len(means)]
    start_weight = lit(float(min(means)))
    return ranked_sources.select(
        "source", array(start_weight, 2 * mean_weight - start_weight).alias("weights")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
    size: Column | None = None,
    keep_columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Add `PLAN_COLUMNS` to each (doc_id, text, source) row, overwriting any that already exist.

    `schedules` has one (source, weights) row per source. The mix is `share` times the corpus size,
    measured in words or by `size`. Each source's `target` is capped at `max_epochs` times its size,
    and any shortfall is redistributed to the other sources by weight. A source is read repeatedly
    in a seeded order, and a whole document is sampled if its midpoint falls within the target, so a
    source misses its target by at most half a document. `moments` lists the training progress
    (0 to 1) at which each occurrence of a document is scheduled, and `taken` is their total size.

    Only `keep_columns` are shuffled and returned, so omit the text if only the plan is needed.

    Null is treated as a separate source. A source with no schedule, or with a null or negative
    weight, is not sampled. Null texts and texts without words have size 0 and are never sampled.
    Duplicate rows and rows with a null id are separate documents. Empty input gives empty output.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    # `stretch` is a range bucket of the read order. It spreads a source of any size over all tasks.
    bucket_bits = (RANGES_PER_TASK * task_count(docs.sparkSession)).bit_length()
    bucketed_docs = docs.select(
        struct(*keep_columns).alias("row"),
        _source_key().alias("key"),
        greatest(word_count() if size is None else size.cast("bigint"), lit(0)).alias(
            "size"
        ),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("stretch", shiftright("draw", 64 - bucket_bits))

    bucket_sizes = spool(
        bucketed_docs.groupBy("key", "stretch").agg(F.sum("size").alias("size"))
    )
    sources = _with_targets(bucket_sizes, schedules, share, max_epochs)
    bucket_offsets = bucket_sizes.select(
        "key", "stretch", _preceding_size_sum(["key"], "stretch").alias("start")
    )
    docs_with_offsets = bucketed_docs.withColumn(
        "before", _preceding_size_sum(["key", "stretch"], "draw")
    ).join(bucket_offsets.join(sources, "key"), ["key", "stretch"])

    first_midpoint = col("start") + col("before") + col("size") / 2
    epochs = sequence(lit(0), lit(math.ceil(max_epochs) - 1))
    midpoints = transform(
        epochs, lambda epoch: first_midpoint + epoch * col("source_size")
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    plan = docs_with_offsets.withColumn(
        "moments",
        transform(
            sampled_midpoints,
            lambda midpoint: _invert_cumulative_demand(midpoint / col("target")),
        ),
    ).withColumn("taken", col("size") * F.size("moments"))
    row = col("row")
    for name in PLAN_COLUMNS:
        row = row.withField(name, col(name))
    return plan.select(row.alias("row")).select("row.*")


def sort_in_training_order(plan: DataFrame) -> DataFrame:
    """Return one row per sampled occurrence of a document, range-sorted by `moment` and doc_id."""
    return _explode_moments(plan).orderBy("moment", "doc_id")


def with_training_positions(plan: DataFrame) -> DataFrame:
    """Like `sort_in_training_order`, but add each row's 1-based `position` in that order."""
    return with_row_number(
        _explode_moments(plan).drop("position"), ["moment", "doc_id"], "position"
    )


def _explode_moments(plan: DataFrame) -> DataFrame:
    return plan.withColumn("moment", explode("moments")).drop("moments")


def _source_key() -> Column:
    """Encode the source as a non-null join key so that joins and windows share one shuffle."""
    return coalesce(concat(lit("="), "source"), lit(""))


def _preceding_size_sum(partition_by: list[str], order_by: str) -> Column:
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(running_window) - col("size")


def _with_targets(
    bucket_sizes: DataFrame, schedules: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, `weights`, `demand` (their cumulative integral) and `target`."""
    raw_weights = col("weights").cast("array<double>")
    is_valid = (F.size(raw_weights) > 0) & forall(
        raw_weights, lambda weight: weight >= 0
    )
    weights = when(
        F.size(raw_weights) == 1, concat(raw_weights, raw_weights)
    ).otherwise(raw_weights)
    integral_sql = """transform(weights, (_, knot) -> aggregate(
        slice(weights, 1, knot + 1), -(weights[0] + weights[knot]) / 2, (area, w) -> area + w))"""
    demand_curves = (
        schedules.filter(is_valid)
        .groupBy(_source_key().alias("key"))
        .agg(F.max(weights).alias("weights"))
        .withColumn("demand", expr(integral_sql))
        .withColumn("mean", element_at("demand", -1) / (F.size("weights") - 1))
    )
    source_sizes = bucket_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = spool(source_sizes.join(demand_curves, "key", "left").fillna(0, "mean"))
    cap = col("source_size") * float(max_epochs)
    level = _solve_water_filling(sources, share, cap)
    return sources.withColumn("target", least(cap, col("mean") * level))


def _solve_water_filling(sources: DataFrame, share: float, cap: Column) -> float:
    """Return the allocation per unit of weight at which the capped sources add up to the mix size.

    Each iteration redistributes the remaining budget among unsaturated sources, until no further
    source reaches its cap.
    """
    level = 0.0
    while True:
        is_saturated = cap <= col("mean") * level
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            when(is_saturated, cap).otherwise(0)
        )
        unsaturated_weight = F.sum(when(~is_saturated, col("mean")))
        (next_level,) = sources.agg(
            try_divide(remaining_budget, unsaturated_weight)
        ).first()
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the progress at which demand (piecewise quadratic) reaches `fraction` of its total."""
    weights = col("weights")
    demand = col("demand")
    num_segments = F.size(weights) - 1
    target_demand = fraction * demand[num_segments]

    def solve_segment(knot: Column) -> Column:
        residual = target_demand - demand[knot]
        start_weight = weights[knot]
        slope = weights[knot + 1] - start_weight
        weight_at_target = sqrt(
            greatest(start_weight * start_weight + 2 * slope * residual, lit(0.0))
        )
        return (
            knot
            + coalesce(
                try_divide(2 * residual, start_weight + weight_at_target), lit(0)
            )
        ) / num_segments

    completed_segments = F.filter(
        F.slice(demand, 2, num_segments - 1), lambda area: area <= target_demand
    )
    return let(F.size(completed_segments), solve_segment)
