"""Approximate nearest neighbour search by Euclidean distance, with one pruned graph per shard.

Distinct vectors are hash-partitioned into shards of bounded size, so clustered or duplicate vectors
cannot cause skew. Queries are sent to every shard in blocks, and the per-shard results are merged.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tasteloom.functions.arrays import as_matrix, as_vectors
from tasteloom.llm.pruned_graph import NO_EDGE, beam_search, build_graph
from tasteloom.operators.joins import lookup_join, salted_join
from tasteloom.operators.ordering import top_n_per_key
from tasteloom.session import task_count
from tasteloom.sources.storage import keeps_only_result, release, spool

SHARD_SIZE = 8192
QUERY_BLOCK = 8192

GRAPH_SCHEMA = (
    "width INT, shard BIGINT, digest STRING, first_id BIGINT,"
    " vector ARRAY<DOUBLE>, edges ARRAY<INT>"
)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index made of three DataFrames, which can be saved as ordinary tables.

    `graphs` has one row per distinct vector; its `edges` are row indices within the shard, ordered
    by `digest`. `members` holds the (digest, vec_id) of every indexed row, and `layout` holds the
    number of `shards` for each vector dimension (`width`).
    """

    graphs: DataFrame
    members: DataFrame
    layout: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        degree: int = 24,
        beam_width: int = 64,
        relaxation: float = 1.2,
        shard_size: int = SHARD_SIZE,
    ) -> Self:
        """Build an index from (vec_id, embedding) rows, ignoring other columns.

        A row is skipped if its id is null, or if its vector is null, all zero, or has a null or
        non-finite component. Rows are deduplicated. Empty input produces an empty index.
        """
        rows = _prepare_embeddings(embeddings)
        distinct_vectors = spool(
            rows.groupBy("width", "digest", "vector").agg(
                F.min("vec_id").alias("first_id")
            )
        )
        layout = _count_partitions_per_width(distinct_vectors, shard_size, "shards")

        def build_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("digest")
            vectors = _to_vector_matrix(shard)
            edges = build_graph(
                _standardize_vectors(vectors, vectors), degree, beam_width, relaxation
            )
            return shard.append_column("edges", as_vectors(edges))

        assigned = lookup_join(distinct_vectors, layout, "width").withColumn(
            "shard", _hash_partition_id("digest", "shards")
        )
        shards = assigned.drop("shards").repartition(
            task_count(rows.sparkSession), "width", "shard"
        )
        graphs = spool(
            shards.groupBy("width", "shard").applyInArrow(build_shard, GRAPH_SCHEMA)
        )
        release(distinct_vectors)
        return cls(graphs, rows.select("digest", "vec_id").distinct(), layout)

    @keeps_only_result
    def search(
        self,
        queries: DataFrame,
        count: int = 10,
        beam_width: int = 128,
        block_size: int = QUERY_BLOCK,
    ) -> DataFrame:
        """Find `count` approximate nearest neighbours per (vec_id, embedding), excluding its own id.

        Returns (query_id, rank, vec_id, score). The score is the exact distance in double
        precision, and ties go to the smaller id. Queries are validated like indexed rows and only
        match vectors of the same dimension. Queries with the same id share one result list.
        """
        valid_queries = spool(_prepare_embeddings(queries).drop("digest").distinct())
        block_counts = _count_partitions_per_width(valid_queries, block_size, "blocks")
        nodes = lookup_join(self.graphs, block_counts, "width").withColumn(
            "block", _explode_partition_ids("blocks")
        )
        probes = lookup_join(
            valid_queries, block_counts.join(self.layout, "width"), "width"
        )
        probes = probes.withColumns(
            {
                "block": _hash_partition_id("vec_id", "blocks"),
                "shard": _explode_partition_ids("shards"),
            }
        )

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, count + 1, max(beam_width, count + 1))

        keys = ("width", "shard", "block")
        num_partitions = task_count(queries.sparkSession)
        inputs = nodes.select(*keys, "digest", "first_id", "vector", "edges"), probes
        left, right = (
            df.repartition(num_partitions, *keys).groupBy(*keys) for df in inputs
        )
        schema = "query_id BIGINT, digest STRING, first_id BIGINT, score DOUBLE"
        candidates = left.cogroup(right).applyInArrow(search_shard, schema)

        # Keep one extra candidate because the self-match is filtered out below.
        nearest = spool(
            top_n_per_key(
                candidates, "query_id", ["score", "first_id"], count + 1
            ).drop("place")
        )
        members = top_n_per_key(self.members, "digest", ["vec_id"], count + 1).drop(
            "place"
        )
        neighbours = salted_join(nearest, members, "digest").filter(
            "vec_id != query_id"
        )
        ranked = top_n_per_key(neighbours, "query_id", ["score", "vec_id"], count)
        return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("vector", lambda value: value != 0)
    valid_rows = rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    hashes = (F.hex(xxhash64(lit(seed), "vector")) for seed in (0, 1))
    return valid_rows.withColumns(
        {"width": size("vector"), "digest": concat_ws("-", *hashes)}
    )


def _count_partitions_per_width(
    df: DataFrame, partition_size: int, output_col: str
) -> DataFrame:
    return spool(
        df.groupBy("width").agg(ceil(F.count("*") / partition_size).alias(output_col))
    )


def _hash_partition_id(key: str, num_partitions_col: str) -> Column:
    return pmod(xxhash64(key), col(num_partitions_col))


def _explode_partition_ids(num_partitions_col: str) -> Column:
    return explode(sequence(lit(0), col(num_partitions_col) - 1))


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return as_matrix(table["vector"].combine_chunks(), table["width"][0].as_py())


def _standardize_vectors(vectors: np.ndarray, shard_vectors: np.ndarray) -> np.ndarray:
    """Centre and scale by the shard's median and spread, returning float32 for graph traversal."""
    centre = np.median(shard_vectors, axis=0)
    scale = np.median(np.abs(shard_vectors - centre).max(axis=1)) or 1.0
    return np.clip((vectors - centre) / scale, -1e15, 1e15).astype(np.float32)


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, beam_width: int
) -> pa.Table:
    """Run a beam search for each query and rerank all of its candidates by exact distance."""
    shard = shard.sort_by("digest")
    block = block.sort_by("vec_id")
    query_indices, node_indices, scores = [], [], []
    if len(shard) and len(block):
        vectors = _to_vector_matrix(shard)
        queries = _to_vector_matrix(block)
        ids = shard["first_id"].to_numpy()
        edges = (
            shard["edges"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)
        )
        beams = beam_search(
            _standardize_vectors(vectors, vectors),
            edges,
            _standardize_vectors(queries, vectors),
            beam_width,
        )
        for query_index, nodes in enumerate(beams):
            nodes = nodes[nodes != NO_EDGE]
            distances = np.sqrt(
                np.square(vectors[nodes] - queries[query_index]).sum(axis=1)
            )
            nearest = np.lexsort((ids[nodes], distances))[:count]
            query_indices += [query_index] * len(nearest)
            node_indices += nodes[nearest].tolist()
            scores += distances[nearest].tolist()
    hits = shard.select(["digest", "first_id"]).take(pa.array(node_indices, pa.int64()))
    hits = hits.append_column(
        "query_id", block["vec_id"].take(pa.array(query_indices, pa.int64()))
    )
    return hits.append_column("score", pa.array(scores, pa.float64()))
