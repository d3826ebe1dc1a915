"""Build and search the robust-pruned neighbour graph of one shard (Subramanya et al., 2019).

A graph is a matrix with one row of out-neighbours per vector, padded with -1. Searches are
vectorized in batches, so each step takes only a few NumPy calls. All distances are squared.
"""

import math

import numpy as np

NO_EDGE = -1
SEARCH_BATCH_SIZE = 128
EXPANSIONS_PER_STEP = 4
ENTRY_POINTS = 32


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph by inserting vectors in order, in batches no larger than the current graph.

    A greedy search finds candidate neighbours for each new vector, pruning keeps up to `degree`
    diverse ones, and reverse edges are added. A row holds up to twice `degree` edges and is pruned
    again on overflow.
    """
    edges = np.full((len(vectors), 2 * degree), NO_EDGE, np.int32)
    num_inserted = 1
    while num_inserted < len(vectors):
        batch_size = min(
            math.ceil(num_inserted / 4), SEARCH_BATCH_SIZE, len(vectors) - num_inserted
        )
        new_nodes = np.arange(num_inserted, num_inserted + batch_size)
        candidates = beam_search(
            vectors[:num_inserted], edges, vectors[new_nodes], beam_width
        )
        edges[new_nodes, :degree] = robust_prune(
            vectors, new_nodes, candidates, degree, alpha
        )
        _add_reverse_edges(vectors, edges, new_nodes, degree, alpha)
        num_inserted += batch_size
    return edges


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the `beam_width` nearest nodes found for each query, nearest first, padded with -1.

    Each search uses the first inserted vectors as entry points and expands the nearest nodes in its
    beam until all of them have been expanded.
    """
    norms = np.einsum("nd,nd->n", vectors, vectors)
    batches = np.array_split(queries, math.ceil(len(queries) / SEARCH_BATCH_SIZE))
    return np.concatenate(
        [
            _beam_search_batch(vectors, norms, edges, batch, beam_width)
            for batch in batches
        ]
    )


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` neighbours from each node's candidates, padded with -1.

    Each step selects the nearest eligible candidate and prunes those that are `alpha` times closer
    to it than to the node. Candidates that are eligible even without this relaxation take priority;
    otherwise a dense cluster would have only internal edges.
    """
    offsets = vectors[candidates] - vectors[nodes, None]
    distances = np.einsum("ncd,ncd->nc", offsets, offsets)
    dot_products = offsets @ offsets.transpose(0, 2, 1)
    rows = np.arange(len(nodes))
    dist_to_selected = np.where(candidates == NO_EDGE, -np.inf, np.inf)
    selected = np.full((len(nodes), degree), NO_EDGE, np.int32)
    for slot in range(min(degree, candidates.shape[1])):
        strict_mask = dist_to_selected > distances
        relaxed_mask = dist_to_selected * alpha**2 > distances
        is_eligible = np.where(
            strict_mask.any(axis=1, keepdims=True), strict_mask, relaxed_mask
        )
        best = np.where(is_eligible, distances, np.inf).argmin(axis=1)
        selected[:, slot] = np.where(
            is_eligible[rows, best], candidates[rows, best], NO_EDGE
        )
        dist_to_best = (
            distances + distances[rows, best, None] - 2 * dot_products[rows, best]
        )
        dist_to_selected = np.minimum(dist_to_selected, dist_to_best)
        dist_to_selected[rows, best] = -np.inf
    return selected


def _beam_search_batch(
    vectors: np.ndarray,
    norms: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    rows = np.arange(len(queries))[:, None]
    nodes = np.full((len(queries), beam_width), NO_EDGE, np.int32)
    distances = np.full(nodes.shape, np.inf)
    unexpanded = np.zeros(nodes.shape, bool)
    # The extra last column is indexed by -1, so padding always counts as visited.
    unvisited = np.ones((len(queries), len(vectors) + 1), bool)
    unvisited[:, NO_EDGE] = False
    entry_points = np.arange(min(ENTRY_POINTS, len(vectors)), dtype=np.int32)
    frontier = [np.tile(entry_points, (len(queries), 1))]
    while frontier:
        unvisited_targets = []
        for targets in frontier:
            unvisited_targets.append(
                np.where(unvisited[rows, targets], targets, NO_EDGE)
            )
            unvisited[rows, targets] = False
        candidates = -np.sort(-np.hstack(unvisited_targets), axis=1)
        candidates = candidates[:, : (candidates != NO_EDGE).sum(axis=1).max()]
        dot_products = (vectors.take(candidates, axis=0) @ queries[:, :, None])[:, :, 0]
        candidate_distances = np.where(
            candidates == NO_EDGE, np.inf, norms[candidates] - 2 * dot_products
        )

        distances = np.hstack([distances, candidate_distances])
        nearest = np.argsort(distances, axis=1)[:, :beam_width]
        distances = distances[rows, nearest]
        nodes = np.hstack([nodes, candidates])[rows, nearest]
        unexpanded = np.hstack([unexpanded, candidates != NO_EDGE])[rows, nearest]

        expand_indices = np.argsort(~unexpanded, axis=1, kind="stable")[
            :, :EXPANSIONS_PER_STEP
        ]
        expanded_nodes, valid_mask = (
            nodes[rows, expand_indices],
            unexpanded[rows, expand_indices],
        )
        unexpanded[rows, expand_indices] = False
        frontier = [
            np.where(is_valid[:, None], edges[node], NO_EDGE)
            for node, is_valid in zip(expanded_nodes.T, valid_mask.T)
            if is_valid.any()
        ]
    return nodes


def _add_reverse_edges(
    vectors: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    source_indices, slots = np.nonzero(edges[new_nodes] != NO_EDGE)
    targets = edges[new_nodes[source_indices], slots]
    order = np.argsort(targets, kind="stable")
    nodes, group_starts, counts = np.unique(
        targets[order], return_index=True, return_counts=True
    )
    out_degrees = (edges[nodes] != NO_EDGE).sum(axis=1)

    row_capacity = edges.shape[1]
    adjacency = np.pad(
        edges[nodes], ((0, 0), (0, counts.max(initial=0))), constant_values=NO_EDGE
    )
    row_indices = np.repeat(np.arange(len(nodes)), counts)
    adjacency[
        row_indices, np.arange(len(order)) + (out_degrees - group_starts)[row_indices]
    ] = new_nodes[source_indices[order]]

    overflow_rows = np.flatnonzero(out_degrees + counts > row_capacity)
    for start in range(0, len(overflow_rows), SEARCH_BATCH_SIZE):
        batch = overflow_rows[start : start + SEARCH_BATCH_SIZE]
        selected = robust_prune(vectors, nodes[batch], adjacency[batch], degree, alpha)
        adjacency[batch] = NO_EDGE
        adjacency[batch, :degree] = selected
    edges[nodes] = adjacency[:, :row_capacity]
