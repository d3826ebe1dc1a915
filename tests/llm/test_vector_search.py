import math

import numpy as np
import pytest
from tasteloom.llm.pruned_graph import robust_prune
from tasteloom.llm.vector_search import GraphIndex
from tests.llm.corpus import make_df_with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_search(
    vectors: dict[int, list[float]], query_ids: list[int]
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        query_vector = vectors[query_id]
        candidates = {
            n: v
            for n, v in vectors.items()
            if n != query_id and len(v) == len(query_vector)
        }
        nearest = sorted(
            (math.dist(query_vector, vector), n) for n, vector in candidates.items()
        )[:10]
        rows += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(nearest, 1)
        ]
    return rows


def assert_high_recall(
    actual: list[tuple], vectors: dict, query_ids: list[int]
) -> None:
    expected = brute_force_search(vectors, query_ids)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, distance in actual:
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    hits = {row[::2] for row in actual} & {row[::2] for row in expected}
    assert len(hits) >= 0.95 * len(expected)


def test_relaxed_pruning_keeps_longer_edges_in_same_direction():
    points = np.array([[0.0], [1.0], [1.1], [10.0], [-2.0]])
    node = np.array([0])
    candidates = np.array([[3, 2, 1, -1, 4]])
    assert robust_prune(points, node, candidates, 4, 1.0).tolist() == [[1, 4, -1, -1]]
    assert robust_prune(points, node, candidates, 4, 1.2).tolist() == [[1, 4, 3, -1]]


def test_recall_across_shards_and_blocks_with_duplicates_and_dense_cluster(spark):
    matrix = np.random.default_rng(0).normal(size=(6000, 32))
    matrix[::3] = matrix[0]
    matrix[1::6] = matrix[1] + 1e-3 * matrix[1::6]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_df_with_conflicting_columns(spark, list(vectors.items()), SCHEMA)
    index = GraphIndex.build(vectors_df, shard_size=1500)
    assert (
        index.members.count() == 6000
        and index.graphs.select("shard").distinct().count() == 3
    )
    neighbours_df = index.search(vectors_df.filter("vec_id % 47 = 0"), block_size=50)
    assert_high_recall(collect_rows(neighbours_df), vectors, list(range(0, 6000, 47)))


def test_handles_ties_few_candidates_and_invalid_rows(spark):
    valid = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [1.0, 0.0],
        5: [3e38, 1.0],
        6: [2.0],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [*valid.items(), (2, valid[2]), (None, [1.0, 1.0]), *enumerate(invalid, 10)]
    vectors_df = make_df_with_conflicting_columns(spark, rows, SCHEMA)
    assert_same_rows(
        collect_rows(GraphIndex.build(vectors_df).search(vectors_df)),
        brute_force_search(valid, list(valid)),
    )


def test_no_vectors(spark):
    index = GraphIndex.build(make_df_with_conflicting_columns(spark, [], SCHEMA))
    assert (
        index.search(
            make_df_with_conflicting_columns(spark, [(1, [1.0])], SCHEMA)
        ).count()
        == 0
    )
