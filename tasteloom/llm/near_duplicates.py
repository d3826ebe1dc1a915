"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets are deduplicated first. Each band bucket is then assigned to
its anchor, the document with the smallest id. Buckets with the same anchor form a cell, so a text
is shuffled once per cell rather than once per band. Each task compares the full shingle sets in a
tile (a size-bounded partition of a cell) and returns one root per member instead of pairs.

A large cell is split into tiles, with the anchor replicated to each. This alone connects a cluster
of close copies of any size. If some members remain disconnected from the anchor, cell-wide shingle
counts prune those with too many exclusive shingles to match, such as pages that only share
boilerplate. Only the rest are compared tile by tile, so candidates are never dropped or capped.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tasteloom.functions.arrays import as_vectors
from tasteloom.llm.set_overlaps import count_exclusive_shingles, verified_roots
from tasteloom.llm.superminhash import (
    band_keys,
    choose_band_width,
    compute_signatures,
    with_shingle_sets,
)
from tasteloom.llm.union_find import find_distributed_roots
from tasteloom.operators.joins import LookupTable, lookup_join, salted_join
from tasteloom.operators.ordering import top_n_per_key
from tasteloom.sources.storage import keeps_only_result, spool

# A member's load is its shingle count plus this overhead, which also bounds the members per tile.
MEMBER_LOAD = 512
TILE_LOAD = 2**19


@keeps_only_result
def duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, tile_load: int = TILE_LOAD
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    Two documents match if the Jaccard similarity of their `width`-word shingle sets is at least
    `threshold`. `component_id` is the smallest id in the connected component, and that document is
    marked as `kept`. `tile_load` controls how much data a task compares at once.

    Null texts and texts without words have no shingles or matches. Texts are never truncated. Rows
    that share a doc_id are one document, which can match on any of its texts, and all are returned.
    Rows with a null doc_id are dropped, other columns are ignored, and empty input gives no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    sketches = spool(_compute_sketches(texts, width, choose_band_width(threshold)))
    duplicate_digests = spool(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    sketches = spool(
        salted_join(sketches, duplicate_digests, "digest", "left").selectExpr(
            "doc_id", "n_shingles", "buckets", "coalesce(original, doc_id) AS original"
        )
    )

    cells = _assign_cells(
        sketches.filter("doc_id = original AND n_shingles > 0"), tile_load
    )
    members = spool(lookup_join(texts, cells, "doc_id").distinct())
    edges = _build_verified_forest(
        members, width, Fraction(threshold).limit_denominator(), tile_load
    )
    edges = edges.union(sketches.select("doc_id", "original")).toDF("node", "parent")
    roots = find_distributed_roots(edges.filter("node != parent")).withColumnRenamed(
        "node", "doc_id"
    )
    return sketches.join(roots, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Among rows that share a doc_id, the one whose text sorts first is kept. Rows with a null doc_id
    are all kept. Only ids with rows to drop are joined back, so texts are not shuffled as long as
    there are few such ids.
    """
    duplicate_ids = spool(
        duplicate_groups(docs, width, threshold)
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = lookup_join(
        rows, duplicate_ids.select("doc_id"), "doc_id", "left_anti"
    )
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        versions = lookup_join(rows, repeated_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            top_n_per_key(versions, "doc_id", ["row.text"], 1).drop("place")
        )
    return deduplicated.select("row.*")


def _compute_sketches(texts: DataFrame, width: int, slots_per_band: int) -> DataFrame:
    """Compute each text's shingle count, shingle set digest and LSH bucket in every band."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in with_shingle_sets(batches, width):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": as_vectors(
                        band_keys(compute_signatures(shingle_sets), slots_per_band)
                    ),
                }
            )

    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
    return texts.mapInArrow(sketch_batches, schema)


def _assign_cells(sketches: DataFrame, tile_load: int) -> DataFrame:
    """Return `cells`, an array of (anchor, tiles), for each document that shares a bucket."""
    doc_buckets = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = spool(
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("anchor"), count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    members = spool(
        salted_join(doc_buckets, shared_buckets, "bucket").drop("bucket").distinct()
    )
    large_cells = (
        members.groupBy("anchor")
        .agg(_num_partitions(tile_load).alias("tiles"))
        .filter("tiles > 1")
    )
    cell = struct("anchor", coalesce("tiles", lit(1)).alias("tiles"))
    assignments = lookup_join(members, spool(large_cells), "anchor", "left")
    return spool(assignments.groupBy("doc_id").agg(collect_set(cell).alias("cells")))


def _build_verified_forest(
    members: DataFrame, width: int, least: Fraction, tile_load: int
) -> DataFrame:
    """Return (doc_id, root) edges that connect all documents matching within any cell."""
    assignments = members.selectExpr(
        "doc_id", "text", "xxhash64(text) AS text_hash", "inline(cells)"
    )
    anchor_tile_ids = when(
        col("doc_id") == col("anchor"), expr("sequence(0, tiles - 1)")
    )
    initial_tiles = assignments.withColumn(
        "tile", explode(anchor_tile_ids.otherwise(array(_hash_partition_id("tiles"))))
    )
    verified = spool(verified_roots(initial_tiles, width, least))
    forest = verified.select("doc_id", "root")

    verified = verified.withColumn("is_loose", col("root") != col("anchor"))
    unresolved_cells = spool(
        verified.groupBy("anchor")
        .agg(
            expr("min(n_shingles) AS fewest"),
            expr("max(tile) > 0 AND any(is_loose) AS open"),
        )
        .filter("open")
    )
    if unresolved_cells.isEmpty():
        return forest
    cell_lookup = LookupTable(unresolved_cells, "anchor")
    unique_members = cell_lookup.join(verified.filter("doc_id != anchor OR tile = 0"))
    texts = cell_lookup.join(assignments, "left_semi")
    exclusive_counts = count_exclusive_shingles(
        texts.withColumn("tile", _hash_partition_id("tiles")), width
    )
    candidates = unique_members.join(
        exclusive_counts, ["anchor", "text_hash"], "left"
    ).filter(_passes_overlap_bound(least))
    remaining_tiles = _build_remaining_tiles(spool(candidates), texts, tile_load)
    return forest.union(
        verified_roots(remaining_tiles, width, least).select("doc_id", "root")
    )


def _passes_overlap_bound(least: Fraction) -> Column:
    """Check if a member shares enough shingles with its cell to match the smallest feasible set."""
    size, (p, q) = col("n_shingles"), least.as_integer_ratio()
    min_match_size = greatest("fewest", floor(size * p / q))
    return (size - zeroifnull("private")) * (p + q) >= (size + min_match_size) * p


def _build_remaining_tiles(
    candidates: DataFrame, texts: DataFrame, tile_load: int
) -> DataFrame:
    """Build tiles that pair candidates disconnected from their anchor with all others in the cell.

    Disconnected and connected candidates are hash-partitioned separately. Each tile combines two
    partitions, at least one of which holds disconnected candidates.
    """
    is_disconnected = col("is_loose")
    partition_counts = candidates.groupBy("anchor").agg(
        _num_partitions(tile_load, is_disconnected).alias("loose"),
        greatest(_num_partitions(tile_load, ~is_disconnected), lit(1)).alias("united"),
    )
    total_partitions = col("loose") + col("united")
    partition_id = when(is_disconnected, _hash_partition_id("loose")).otherwise(
        col("loose") + _hash_partition_id("united")
    )
    partner_ids = sequence(
        lit(0), when(is_disconnected, total_partitions).otherwise(col("loose")) - 1
    )
    tile_id = F.least(partition_id, "partner") * total_partitions + greatest(
        partition_id, "partner"
    )
    return (
        lookup_join(candidates, partition_counts.filter("loose > 0"), "anchor")
        .join(texts, ["anchor", "doc_id", "text_hash"])
        .withColumn("partner", explode(array_remove(partner_ids, partition_id)))
        .select("anchor", tile_id.alias("tile"), "doc_id", "text", "text_hash")
    )


def _num_partitions(tile_load: int, condition: Column | None = None) -> Column:
    load = col("n_shingles") + MEMBER_LOAD
    return ceil(F.sum(load if condition is None else when(condition, load)) / tile_load)


def _hash_partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("anchor", "doc_id"), col(num_partitions_col))
