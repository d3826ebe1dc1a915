"""A global index of archived captures by URL key and time, merged from locally sorted runs.

Each task sorts its captures into a run and splits it at shared range bounds. Whole segments are
shuffled, and each key range merges one segment per run with a loser tree, so nothing is sorted
twice. The sort key includes the timestamp, so the captures of one URL can span multiple ranges.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    trim,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tasteloom.llm.sampling import sample_bottom_k
from tasteloom.operators.joins import lookup_join
from tasteloom.session import task_count
from tasteloom.sources.storage import keeps_only_result, create_small_df, spool

CAPTURES_PER_RANGE = 100_000

# Range bounds are sampled. They affect where a capture is merged, never its position in the index.
SAMPLES_PER_RANGE = 16
MAX_SAMPLES = 1_000_000

OFFSET_SCHEMA = "key_range BIGINT, before BIGINT, carried BIGINT"


def url_key(url: Column) -> Column:
    """Build a SURT-style key: `https://www.Example.org/a/?y&x#top` becomes `org,example)/a?x&y`.

    Ignores scheme, user info, `www`, default port, fragment, case, a trailing slash and query
    parameter order. Non-URL strings are only lowercased, and null becomes an empty string.
    """
    # Escape NUL bytes, which would collide with the sort key's separator.
    normalized_url = lower(trim(regexp_replace(coalesce(url, lit("")), r"\x00", "%00")))
    url_pattern = r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]+)(:\d+)?([^?#]*)\??([^#]*)"
    host, port, path, query = (
        regexp_extract(normalized_url, url_pattern, group) for group in range(1, 5)
    )
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        when(query != "", "?").otherwise(""),
        array_join(sort_array(split(query, "&")), "&"),
    )
    return when(host != "", key).otherwise(normalized_url)


@keeps_only_result
def capture_histories(
    captures: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Index `warc.read_archives` rows, adding or replacing `url_key`, `position`, `capture_number`.

    `position` is the 1-based global row number, ordered by `url_key`, time, page id and archive
    location, nulls first. `capture_number` is the 1-based row number within a URL key. Each merge
    holds about `range_captures` rows. Duplicate rows get consecutive numbers, and empty input
    produces empty output.
    """
    keyed_df = captures.drop("payload", "position", "capture_number")
    keyed_df = keyed_df.withColumn("url_key", url_key(col("url")))
    entries_df = spool(
        keyed_df.select(_sort_key().alias("key"), struct("*").alias("capture"))
    )
    merged_df = spool(
        _merge_segments(
            _build_sorted_segments(
                entries_df, _sample_range_bounds(entries_df, range_captures)
            )
        )
    )

    capture_offset = when(col("number") == col("place"), col("carried")).otherwise(0)
    return lookup_join(
        merged_df, _compute_range_offsets(merged_df), "key_range"
    ).select(
        "capture.*",
        (col("before") + col("place")).alias("position"),
        (capture_offset + col("number")).alias("capture_number"),
    )


def loser_tree_merge[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs with one comparison per tree level. Ties go to the earlier run.

    The runs are the leaves. Each internal node stores the loser of its comparison, so the next
    item from the winning run is only compared along the path from its leaf to the root.
    """
    num_runs = len(runs)
    iterators = [iter(run) for run in runs]

    def next_entry(run: int) -> tuple:
        for item in iterators[run]:
            return False, item, run
        return (True,)

    winners = [None] * num_runs + [next_entry(run) for run in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if runs else (True,)
    while not winner[0]:
        _, item, run = winner
        yield item
        winner = next_entry(run)
        node = (num_runs + run) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2


def _sort_key() -> Column:
    """Build a binary key that sorts identically in Spark and Python."""

    def to_sortable_hex(number: Column) -> Column:
        unsigned = number.bitwiseXOR(lit(-(2**63)))
        return coalesce(lpad(F.hex(unsigned), 16, "0"), lit(""))

    timestamp = unix_micros("captured_at")
    page_id = col("page_id")
    offset = col("offset")
    fields = (
        "url_key",
        to_sortable_hex(timestamp),
        to_sortable_hex(page_id),
        substring("archive", -16, 16),
    )
    return concat_ws("\0", *fields, to_sortable_hex(offset)).cast("binary")


def _sample_range_bounds(entries_df: DataFrame, range_captures: int) -> list[bytes]:
    num_rows = entries_df.count()
    num_ranges = max(
        task_count(entries_df.sparkSession), math.ceil(num_rows / range_captures)
    )
    sample_size = min(SAMPLES_PER_RANGE * num_ranges, MAX_SAMPLES)
    sample_df = sample_bottom_k(
        entries_df.select("key"), xxhash64("key"), sample_size, num_rows
    )
    sample_keys = sorted(bytes(key) for (key,) in sample_df.collect())
    step = max(1, len(sample_keys) // num_ranges)
    return sample_keys[step::step]


def _build_sorted_segments(
    entries_df: DataFrame, range_bounds: list[bytes]
) -> DataFrame:
    """Sort each partition and split it into one (key_range, entries) row per range and batch."""
    broadcast_bounds = entries_df.sparkSession.sparkContext.broadcast(
        np.array(range_bounds, object)
    )
    schema = entries_df.selectExpr(
        "0L AS key_range", "array(struct(*)) AS entries"
    ).schema

    def split_by_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            range_ids = np.searchsorted(
                broadcast_bounds.value, batch["key"].to_numpy(zero_copy_only=False)
            )
            unique_range_ids, starts = np.unique(range_ids, return_index=True)
            offsets = pa.array([*starts, len(batch)], pa.int32())
            segments = pa.ListArray.from_arrays(offsets, batch.to_struct_array())
            yield pa.record_batch({"key_range": unique_range_ids, "entries": segments})

    return entries_df.sortWithinPartitions("key").mapInArrow(split_by_range, schema)


def _merge_segments(segments_df: DataFrame) -> DataFrame:
    """Merge each range's segments into sorted (key_range, is_last, place, number, capture) rows.

    `place` is the 1-based row number within the range, and `number` within the range and URL key.
    """
    position_exprs = ("false AS is_last", "0L AS place", "0L AS number")
    template_df = segments_df.selectExpr(
        "key_range", *position_exprs, "entries[0].capture AS capture"
    )
    schema = template_df.schema.toNullable()

    def merge_range(key_range: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        runs = table["entries"].combine_chunks()
        entries = runs.flatten()
        keys = entries.field("key").to_pylist()
        run_ends = runs.value_lengths().to_numpy().cumsum()
        indexed_runs = [
            zip(keys[start:end], range(start, end))
            for start, end in pairwise([0, *run_ends.tolist()])
        ]
        captures = entries.field("capture").take(
            [row for _, row in loser_tree_merge(indexed_runs)]
        )

        positions = np.arange(1, len(captures) + 1)
        url_ids = captures.field("url_key").dictionary_encode().indices.to_numpy()
        position_columns = [
            positions == len(positions),
            positions,
            positions - np.searchsorted(url_ids, url_ids),
        ]
        columns = [pa.repeat(key_range[0], len(positions)), *position_columns, captures]
        return pa.table(columns, names=schema.names).cast(to_arrow_schema(schema))

    repartitioned_df = segments_df.repartition(
        task_count(segments_df.sparkSession), "key_range"
    )
    return repartitioned_df.groupBy("key_range").applyInArrow(merge_range, schema)


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Count the captures preceding each range: overall (`before`) and of its first URL (`carried`).

    Only the first and last capture of each range are needed, so two rows per range are collected.
    """
    boundary_df = merged_df.where("place = 1 OR is_last")
    boundary_df = boundary_df.select(
        "key_range", "place", "is_last", "number", "capture.url_key"
    )
    offsets = []
    position_offset = 0
    current_key = None
    capture_offset = 0
    for key_range, position, is_last, capture_number, key in sorted(
        boundary_df.collect()
    ):
        if key != current_key:
            current_key, capture_offset = key, 0
        if position == 1:
            offsets.append((key_range, position_offset, capture_offset))
        if is_last:
            position_offset = position_offset + position
            capture_offset = capture_offset + capture_number
    return create_small_df(merged_df.sparkSession, offsets, OFFSET_SCHEMA)
