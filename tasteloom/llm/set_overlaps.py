"""Exact overlap computations on full shingle sets, in bounded-size tiles of documents.

Input rows are (anchor, tile, doc_id, text, text_hash). A tile is the group of rows with the same
(anchor, tile) key, and a cell is the group of tiles with the same anchor.
"""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteloom.llm.superminhash import with_shingle_sets
from tasteloom.llm.union_find import find_local_roots
from tasteloom.session import task_count

SHINGLES_PER_PRODUCT = 2048
ROWS_PER_BATCH = 10_000

SHINGLE_COUNTS_SCHEMA = (
    "anchor BIGINT, share BIGINT,"
    " tally ARRAY<STRUCT<shingle: BIGINT, holder: BIGINT, holders: BIGINT>>"
)


def verified_roots(tiles: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Assign each document the `root` of its connected component of verified pairs in its tile.

    Returns (anchor, tile, doc_id, text_hash, n_shingles, root).
    """
    input_cols = ["anchor", "tile", "doc_id", "text_hash"]
    output_cols = [*input_cols, "n_shingles", "root"]

    def shingle_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, sets in with_shingle_sets(batches, width):
            yield from zip(*(batch[name].to_pylist() for name in input_cols), sets)

    def assign_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(shingle_rows(batches), itemgetter(0, 1)):
            anchors, tile_ids, ids, hashes, sets = zip(*rows)
            roots = find_local_roots(len(sets), *_find_similar_pairs(sets, least))
            yield from zip(
                anchors, tile_ids, ids, hashes, map(len, sets), (ids[i] for i in roots)
            )

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(assign_roots(batches), ROWS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*rows)], names=output_cols
            )

    return (
        tiles.repartition(task_count(tiles.sparkSession), "anchor", "tile")
        .sortWithinPartitions("anchor", "tile", "doc_id")
        .mapInArrow(
            verify_partition, ", ".join(f"{name} BIGINT" for name in output_cols)
        )
    )


def count_exclusive_shingles(tiles: DataFrame, width: int) -> DataFrame:
    """Count the shingles unique to each (anchor, text_hash) within its cell, as `private`.

    Each tile pre-aggregates its shingle counts and hash-partitions them into as many shards as its
    cell has `tiles`. Shards are merged across tiles, so a common shingle is shuffled once per tile.
    """

    def aggregate_tile(rows: pa.Table) -> pa.Table:
        sets = [
            s for _, chunk in with_shingle_sets(rows.to_batches(), width) for s in chunk
        ]
        shingles = np.concatenate(sets).view(np.int64)
        text_hashes = np.repeat(rows["text_hash"].to_numpy(), list(map(len, sets)))
        counts = _merge_shingle_counts(
            {
                "shingle": shingles,
                "holder": text_hashes,
                "holders": np.ones_like(text_hashes),
            }
        )
        shards = counts["shingle"].to_numpy() % rows["tiles"][0].as_py()
        shard_ids, sizes = np.unique(shards, return_counts=True)
        entries = counts.take(shards.argsort()).to_struct_array().combine_chunks()
        shard_counts = pa.ListArray.from_arrays(
            pa.array([0, *sizes.cumsum()], pa.int32()), entries
        )
        anchors = pa.repeat(rows["anchor"][0], len(shard_ids))
        return pa.table({"anchor": anchors, "share": shard_ids, "tally": shard_counts})

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        merged = _merge_shingle_counts(
            pa.Table.from_struct_array(rows["tally"].combine_chunks().flatten())
        )
        exclusive_owners = merged["holder"].to_numpy()[
            merged["holders"].to_numpy() == 1
        ]
        text_hashes, counts = np.unique(exclusive_owners, return_counts=True)
        anchors = pa.repeat(rows["anchor"][0], len(text_hashes))
        return pa.table(
            {"anchor": anchors, "text_hash": text_hashes, "private": counts}
        )

    return (
        tiles.groupBy("anchor", "tile")
        .applyInArrow(aggregate_tile, SHINGLE_COUNTS_SCHEMA)
        .groupBy("anchor", "share")
        .applyInArrow(
            aggregate_shard, "anchor BIGINT, text_hash BIGINT, private BIGINT"
        )
        .groupBy("anchor", "text_hash")
        .agg(F.sum("private").alias("private"))
    )


def _merge_shingle_counts(counts: pa.Table | dict[str, np.ndarray]) -> pa.Table:
    """Aggregate by shingle to the minimum text hash (`holder`) and document count (`holders`)."""
    groups = pa.table(counts).group_by("shingle", use_threads=False)
    merged = groups.aggregate([("holder", "min"), ("holders", "sum")])
    return merged.rename_columns({"holder_min": "holder", "holders_sum": "holders"})


def _find_similar_pairs(
    sets: Sequence[np.ndarray], least: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs with Jaccard similarity >= `least`, using matrix products over shared shingles."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids, shingles = np.repeat(np.arange(len(sets)), sizes)[order], shingles[order]
    is_duplicate = np.concatenate([[False], shingles[1:] == shingles[:-1]])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    overlap = np.zeros((len(sets), len(sets)))
    for offset in range(0, columns.max(initial=-1) + 1, SHINGLES_PER_PRODUCT):
        start, stop = np.searchsorted(columns, [offset, offset + SHINGLES_PER_PRODUCT])
        incidence = np.zeros((len(sets), columns[stop - 1] - offset + 1), np.float32)
        incidence[set_ids[start:stop], columns[start:stop] - offset] = 1
        overlap += incidence @ incidence.T
    # Cross-multiply overlap / (a + b - overlap) >= p / q to avoid division.
    overlap *= least.numerator + least.denominator
    scaled_sizes = least.numerator * sizes
    return np.nonzero(np.tril(overlap >= scaled_sizes[:, None] + scaled_sizes, -1))
