"""Local and distributed union-find, using the smallest id in each component as its root."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from tasteloom.operators.joins import salted_join
from tasteloom.sources.storage import release, spool


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest id in each node's component, given edges `(left[i], right[i])`."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents


def find_distributed_roots(edges: DataFrame) -> DataFrame:
    """Resolve (node, parent) edges with parent < node to (node, root) for every non-root node.

    Each iteration hooks a node to its smallest parent and then jumps to that parent's own smallest
    parent (path halving). The node's other edges become unions one level up. The edge count never
    grows and the joins are salted, so a component of any size is distributed across the cluster.
    """
    edges = spool(edges.select("node", "parent").distinct())
    while True:
        previous_edges = edges
        edges = spool(_hook_and_halve(edges.select("node", "parent")))
        release(previous_edges)
        if not edges.agg(bool_or("moved")).first()[0]:
            return edges.select("node", col("parent").alias("root"))


def _hook_and_halve(edges: DataFrame) -> DataFrame:
    forest = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined = salted_join(edges, forest, "node")
    joined = salted_join(
        joined, forest.toDF("parent", "grandparent"), "parent", "left", probe=edges
    )

    is_union = col("parent") != col("smallest")
    src = when(is_union, col("smallest")).otherwise(col("node"))
    dst = coalesce("grandparent", "parent")
    return (
        joined.filter(src != dst)
        .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("parent"))
        .agg(bool_or(is_union | col("grandparent").isNotNull()).alias("moved"))
    )
