"""Global row numbers and running totals, without moving all rows to a single partition.

The table is range-partitioned by the sort order. Each partition is numbered or summed
independently, then offset by the total of the preceding partitions.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType

from tasteloom.functions.names import quoted_columns
from tasteloom.sources.storage import spool

Order = Sequence[Column | str]


def top_n_per_key(df: DataFrame, key: str, order_by: Order, count: int) -> DataFrame:
    """Return the first `count` rows for each key, with the row number in `place`.

    Spark also applies the limit before the shuffle, which reduces skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number in the given order. Ties get consecutive numbers.

    `within` names low-cardinality grouping columns. Numbering restarts at 1 in each group.
    """
    partitioned = _range_partition(df, order_by, within)
    offsets = _partition_offsets(
        partitioned, within, total=F.count("*"), origin=F.min("_row") - 1
    )
    row_number = col("_offset") + col("_row")
    return _apply_offsets(partitioned, offsets, within, row_number.alias(output_col))


def with_running_total(
    df: DataFrame,
    order_by: Order,
    count: str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total of the integer column `count` in the given order.

    `within` names low-cardinality grouping columns. The total restarts at 0 in each group.
    """
    partitioned = _range_partition(df, order_by, within)
    offsets = _partition_offsets(partitioned, within, total=F.sum(count), origin=lit(0))
    cumulative_window = (
        Window.partitionBy("_range", *within)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = col("_offset") + F.sum(count).over(cumulative_window)
    return _apply_offsets(partitioned, offsets, within, running_total.alias(output_col))


def _apply_offsets(
    partitioned: DataFrame,
    offsets: DataFrame,
    within: Sequence[str],
    output_expr: Column,
) -> DataFrame:
    columns = quoted_columns(partitioned.drop("_range", "_row"))
    return partitioned.join(offsets, ["_range", *within]).select(*columns, output_expr)


def _range_partition(
    df: DataFrame, order_by: Order, within: Sequence[str]
) -> DataFrame:
    """Range-partition, sort and materialize, since recomputing could sample different boundaries.

    The source partition id breaks ties, so heavily duplicated rows can span several partitions.
    """
    partitioned = (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*within, *order_by, "_source")
        .sortWithinPartitions(*within, *order_by)
    )
    id_columns = [
        spark_partition_id().alias("_range"),
        monotonically_increasing_id().alias("_row"),
    ]
    return spool(partitioned.select(*quoted_columns(df), *id_columns))


def _partition_offsets(
    partitioned: DataFrame, within: Sequence[str], total: Column, origin: Column
) -> DataFrame:
    """Compute each partition's offset: the `total` of preceding partitions minus its `origin`.

    The row count is at most the number of partitions plus groups, so it is safe to collect.
    """
    totals = partitioned.groupBy("_range", *within).agg(origin, total.alias("_offset"))
    running_totals = Counter()
    offsets = []
    for partition_id, *group, start, subtotal in sorted(
        totals.collect(), key=lambda row: row[0]
    ):
        offsets.append((partition_id, *group, running_totals[tuple(group)] - start))
        running_totals[tuple(group)] += subtotal
    schema = totals.select("_range", *within, "_offset").schema
    offsets_json = lit(json.dumps([dict(zip(schema.names, row)) for row in offsets]))
    one_row = partitioned.sparkSession.range(1, numPartitions=1)
    return broadcast(one_row.select(inline(from_json(offsets_json, ArrayType(schema)))))
