"""Best-fit bin packing of documents into training sequences, with source and cluster limits."""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, xxhash64

from tasteloom.llm.expressions import word_count
from tasteloom.operators.ordering import with_row_number
from tasteloom.session import task_count
from tasteloom.sources.storage import keeps_only_result, spool

CAPACITY = 2048
MAX_PIECES_PER_SOURCE = 8
WINDOW = 4096

PACKED_SCHEMA = (
    "doc_id BIGINT, source STRING, cluster BIGINT, doc_size BIGINT, piece_start BIGINT,"
    " piece_size BIGINT, sequence_id BIGINT, sequence_offset BIGINT, sequence_size BIGINT"
)


def prepare_packing_items(docs: DataFrame) -> DataFrame:
    """Add each document's `size` in words and a `cluster` id shared by identical texts.

    Token counts and near-duplicate component ids can be used for these columns instead.
    """
    return docs.withColumns({"size": word_count(), "cluster": xxhash64("text")})


@keeps_only_result
def pack(
    items: DataFrame,
    capacity: int = CAPACITY,
    most_per_source: int = MAX_PIECES_PER_SOURCE,
    window: int = WINDOW,
    order: str | None = None,
) -> DataFrame:
    """Pack (doc_id, size, source, cluster) rows into sequences no longer than `capacity`.

    Only documents longer than a sequence are split, into full-length pieces and a remainder. A
    sequence holds at most one piece per duplicate `cluster` (a numeric id) and `most_per_source`
    pieces per source. The result has one row per piece and follows `PACKED_SCHEMA`.

    Pieces are packed `window` at a time, which bounds task size regardless of skew. Windows and
    their sequence ids follow the `order` column, so packing preserves a curriculum. The default
    order is a hash of doc_id, which spreads sources and duplicates evenly. Sequence ids have gaps.

    A null source or cluster is unconstrained. A size that is null or below 1 produces one empty
    piece, which fits anywhere. Duplicate rows and rows with a null id are all packed. Equal-sized
    pieces are packed in order, and ties go to the earliest sequence. Other columns are ignored.
    """
    if min(capacity, most_per_source, window) < 1:
        raise ValueError("capacity, most_per_source and window must be positive")
    size = greatest(col("size").cast("bigint"), lit(0))
    docs = items.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        col("cluster").cast("bigint"),
        size.alias("doc_size"),
        (xxhash64("doc_id") if order is None else col(order)).alias("turn"),
    )
    piece_starts = expr(f"explode(sequence(0, greatest(doc_size - 1, 0), {capacity}))")
    pieces = spool(docs).withColumn("piece_start", piece_starts)
    pieces = pieces.withColumn(
        "piece_size", expr(f"least(doc_size - piece_start, {capacity})")
    )
    piece_columns = [name for name in pieces.columns if name != "turn"]
    numbered_pieces = with_row_number(
        pieces, ["turn", *piece_columns], "position"
    ).drop("turn")

    def pack_window(table: pa.Table) -> pa.Table:
        table = _sort_for_packing(table)
        sizes = table["piece_size"].to_pylist()
        bin_ids, offsets = pack_best_fit(
            sizes,
            _encode_bitmasks(table["source"]),
            _encode_bitmasks(table["cluster"]),
            capacity,
            most_per_source,
        )
        sequence_columns = {
            "sequence_id": table["window"].to_numpy() * window + bin_ids,
            "sequence_offset": offsets,
            "sequence_size": np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids],
        }
        return pa.table(
            {name: table[name] for name in piece_columns} | sequence_columns
        )

    return (
        numbered_pieces.withColumn("window", expr(f"(position - 1) DIV {window}"))
        .repartition(task_count(items.sparkSession), "window")
        .groupBy("window")
        .applyInArrow(pack_window, PACKED_SCHEMA)
    )


@dataclass
class _Bin:
    """Bitmasks of a sequence's contents. `sources[n]` marks the sources with more than n pieces."""

    sources: list[int]
    clusters: int = 0

    def admits(self, source_mask: int, cluster_mask: int) -> bool:
        return not (self.sources[-1] & source_mask or self.clusters & cluster_mask)

    def add(self, source_mask: int, cluster_mask: int) -> None:
        self.clusters |= cluster_mask
        for level, level_mask in enumerate(self.sources):
            self.sources[level], source_mask = (
                level_mask | source_mask,
                level_mask & source_mask,
            )


def pack_best_fit(
    sizes: list[int],
    source_masks: list[int],
    cluster_masks: list[int],
    capacity: int,
    most_per_source: int,
) -> tuple[list[int], list[int]]:
    """Return each piece's bin id and offset in input order, given its source and cluster bitmasks.

    Bins are kept sorted by remaining capacity. The search starts at the fullest bin that fits the
    piece and continues until one also satisfies the source and cluster constraints.
    """
    bins: list[_Bin] = []
    bins_by_free_space: list[tuple[int, int]] = []
    bin_ids, offsets = [], []
    for size, source_mask, cluster_mask in zip(sizes, source_masks, cluster_masks):
        if size == 0:
            source_mask = cluster_mask = 0
        for index in range(
            bisect_left(bins_by_free_space, (size, 0)), len(bins_by_free_space)
        ):
            if bins[bins_by_free_space[index][1]].admits(source_mask, cluster_mask):
                free_space, bin_id = bins_by_free_space.pop(index)
                break
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append(_Bin([0] * most_per_source))
        bins[bin_id].add(source_mask, cluster_mask)
        insort(bins_by_free_space, (free_space - size, bin_id))
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
    return bin_ids, offsets


def _sort_for_packing(table: pa.Table) -> pa.Table:
    """Sort pieces with the largest duplicate cluster first, then by descending size.

    Each piece of that cluster needs its own bin. Sorting by size alone would open those bins when
    few pieces remain to fill them.
    """
    modes = pc.mode(table["cluster"]).to_pylist()
    largest_cluster = pa.array(
        [mode["mode"] for mode in modes if mode["count"] > 1], pa.int64()
    )
    flagged = table.append_column("leads", pc.is_in(table["cluster"], largest_cluster))
    desc, asc = "descending", "ascending"
    return flagged.sort_by([("leads", desc), ("piece_size", desc), ("position", asc)])


def _encode_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Map each distinct value in a window to its own bit to avoid collisions, and nulls to 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]
