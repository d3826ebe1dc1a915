"""Block matrix multiplication of two vector tables without materializing their cross join."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasteloom.functions.arrays import as_matrix, list_parent_indices
from tasteloom.operators.joins import lookup_join
from tasteloom.operators.skew import repartition_by_key
from tasteloom.session import broadcast_limit, task_count
from tasteloom.sources.storage import create_small_df

QUERIES_PER_TILE = 50_000

# Multiplier applied to title bytes when estimating block size, to account for the title index
# that each task builds.
TITLE_WEIGHT = 4


class Vectors(NamedTuple):
    """A block of vectors sorted by ascending ID, so a lower row index means a smaller ID."""

    ids: np.ndarray
    matrix: np.ndarray
    titles: list[str | None] | None = None

    @staticmethod
    def of(table: pa.Table, id_column: str, rank: int) -> "Vectors":
        table = table.sort_by(id_column)
        # Column-major layout lets the matrix be multiplied without conversion.
        matrix = np.asfortranarray(as_matrix(table["features"].combine_chunks(), rank))
        titles = table["title"].to_pylist() if "title" in table.column_names else None
        return Vectors(table[id_column].to_numpy(), matrix, titles)

    @property
    def rank(self) -> int:
        return self.matrix.shape[1]

    def locate(self, id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return (list indices, block row indices) for the listed IDs found in this block."""
        flat_ids = id_lists.flatten().to_numpy()
        positions = self.ids.searchsorted(flat_ids)
        in_block = self.ids.take(positions, mode="clip") == flat_ids
        return list_parent_indices(id_lists)[in_block], positions[in_block]


# Scores batches of query rows against a block of vectors and yields the reduced results.
Kernel = Callable[[Iterable[pa.RecordBatch], Vectors], Iterator[pa.RecordBatch]]


def bucket_for_id(id_column: str, num_buckets: Column | int) -> Column:
    """Hash an ID into one of `num_buckets` buckets."""
    return pmod(xxhash64(id_column), lit(num_buckets))


def explode_buckets(num_buckets: Column | int) -> Column:
    """Replicate each row once per bucket."""
    return explode(sequence(lit(0).cast("bigint"), lit(num_buckets) - 1))


def apply_in_tiles(
    queries: DataFrame,
    items: DataFrame,
    tile_keys: Sequence[str],
    item_id_column: str,
    rank: int,
    kernel: Kernel,
    schema: str,
    row_count: int = 0,
) -> DataFrame:
    """Cogroup queries and item vectors by tile and run a kernel on each tile that has both.

    Tiles are identified by `tile_keys`, and the caller must size them to fit in one task. If
    given, `row_count` (the total for both sides) scales the number of partitions.
    """
    num_partitions = task_count(queries.sparkSession, row_count)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_tile(query_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        if not (query_rows.num_rows and item_rows.num_rows):
            return arrow_schema.empty_table()
        batches = query_rows.drop_columns(list(tile_keys)).to_batches()
        results = kernel(batches, Vectors.of(item_rows, item_id_column, rank))
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in results], arrow_schema
        )

    def group_by_tile(df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides share a source.
        return (
            df.toDF(*df.columns)
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    return (
        group_by_tile(queries)
        .cogroup(group_by_tile(items))
        .applyInArrow(process_tile, schema)
    )


class MovieScan:
    """Scores queries against every row of a (movie_id, features) table with an optional `title`.

    If the movies fit within the broadcast limit, they are broadcast as one block that all runs
    reuse. Otherwise they are split into `shards` that each fit, every query is scored against
    every shard, and the caller merges the per-shard results. With `paired`, shards overlap so
    that any two movies share at least one.
    """

    def __init__(self, movies: DataFrame, rank: int, paired: bool = False):
        self._spark = movies.sparkSession
        self._rank, self._paired = rank, paired
        self._shared: Broadcast | None = None
        columns = ["movie_id", "features"]
        row_bytes = lit(8 * (rank + 1))
        if "title" in movies.columns:
            columns.append("title")
            row_bytes += TITLE_WEIGHT * zeroifnull(octet_length("title"))
        self._movies = movies.select(*columns)
        self.movie_count, total_bytes = movies.agg(count("*"), F.sum(row_bytes)).first()
        self.shards = math.ceil((total_bytes or 0) / broadcast_limit(self._spark))

    def close(self) -> None:
        """Release the broadcast immediately. Scan results must not be evaluated afterwards."""
        if self._shared is not None:
            self._shared.destroy()

    def run(
        self,
        queries: DataFrame,
        key: str,
        kernel: Kernel,
        schema: str,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Apply a kernel to all queries, partitioned and batched by `key`.

        If `excluded` (key, movie_id) pairs are given, each query row gets an `excluded` column
        listing its excluded movies in the current block, or null if there are none.
        """
        if not self.movie_count:
            return create_small_df(self._spark, [], schema)
        if self.shards == 1:
            return self._run_broadcast(queries, key, kernel, schema, excluded)
        return self._run_tiled(queries, key, kernel, schema, excluded)

    def _run_broadcast(
        self,
        queries: DataFrame,
        key: str,
        kernel: Kernel,
        schema: str,
        excluded: DataFrame | None,
    ) -> DataFrame:
        if self._shared is None:
            block = Vectors.of(self._movies.toArrow(), "movie_id", self._rank)
            self._shared = self._spark.sparkContext.broadcast(tuple(block))
        broadcast_block = self._shared
        if excluded is None:
            queries = queries.repartition(task_count(self._spark), key)
        else:
            valid_exclusions = excluded.join(
                broadcast(self._movies), "movie_id", "left_semi"
            )
            valid_exclusions, num_partitions = repartition_by_key(
                valid_exclusions, key, lambda df: df.distinct()
            )
            queries = _with_exclusions(
                queries.repartition(num_partitions, key), valid_exclusions, [key]
            )
        queries = queries.sortWithinPartitions(key)
        return queries.mapInArrow(
            lambda batches: kernel(batches, Vectors(*broadcast_block.value)), schema
        )

    def _run_tiled(
        self,
        queries: DataFrame,
        key: str,
        kernel: Kernel,
        schema: str,
        excluded: DataFrame | None,
    ) -> DataFrame:
        num_slices = max(1, math.ceil(queries.count() / QUERIES_PER_TILE))
        shard_id = bucket_for_id("movie_id", self.shards)
        num_shards = self.shards
        if self._paired:
            shard_id, num_shards = _explode_half_shard_pairs(2 * self.shards)
        movies = self._movies.withColumn("_shard", shard_id).withColumn(
            "_slice", explode_buckets(num_slices)
        )
        queries = queries.withColumn("_slice", bucket_for_id(key, num_slices))
        queries = queries.withColumn("_shard", explode_buckets(num_shards))
        if excluded is not None:
            valid_exclusions = lookup_join(
                excluded, self._movies.select("movie_id"), "movie_id", "left_semi"
            )
            sharded_exclusions = valid_exclusions.withColumn("_shard", shard_id)
            queries = _with_exclusions(queries, sharded_exclusions, [key, "_shard"])
        tile_keys = ["_slice", "_shard"]
        return apply_in_tiles(
            queries, movies, tile_keys, "movie_id", self._rank, kernel, schema
        )


def _explode_half_shard_pairs(num_half_shards: int) -> tuple[Column, int]:
    """Return a column that explodes each movie into its half-shard pairs, and the total pair count."""
    movie_half_shard = bucket_for_id("movie_id", num_half_shards)

    def get_pair_index(other_half_shard: Column) -> Column:
        larger = greatest(movie_half_shard, other_half_shard)
        return shiftright(larger * (larger - 1), 1) + least(
            movie_half_shard, other_half_shard
        )

    other_half_shards = array_remove(
        sequence(lit(0).cast("bigint"), lit(num_half_shards - 1)), movie_half_shard
    )
    return explode(transform(other_half_shards, get_pair_index)), math.comb(
        num_half_shards, 2
    )


def _with_exclusions(
    queries: DataFrame, excluded: DataFrame, keys: list[str]
) -> DataFrame:
    """Join each query to its set of excluded movie IDs, which is bounded by the block size."""
    exclusion_sets = excluded.groupBy(*keys).agg(
        collect_set("movie_id").alias("excluded")
    )
    return queries.join(exclusion_sets, keys, "left")
