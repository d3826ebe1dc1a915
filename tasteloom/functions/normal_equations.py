"""Batched solvers for many small weighted least-squares problems inside a task.

A cell with weight w, target t and fixed factor vector y adds
w * (x . y)^2 - 2 * t * (x . y) to the loss of the vector x. That is ordinary least squares
on the design row sqrt(w) * y with the right-hand side t / sqrt(w). Rows and matrices in this
module are augmented: their last columns hold the right-hand sides.
"""

from collections.abc import Iterator

import numpy as np

# Batches of roughly these sizes fit in the CPU cache.
CELLS_PER_BATCH = 4096
SYSTEMS_PER_BATCH = 384

PADDING_RATIO = 1.25


def batch_runs_by_size(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket runs of cells by size so that one matrix operation can process many runs.

    Yields (run indices, cell indices) per batch. Cell indices have one row per run, padded
    with -1.
    """
    size_buckets = np.ceil(np.log(sizes) / np.log(PADDING_RATIO))
    for bucket in np.unique(size_buckets):
        bucket_runs = np.flatnonzero(size_buckets == bucket)
        offsets = np.arange(sizes[bucket_runs].max())
        batch_size = max(1, CELLS_PER_BATCH // len(offsets))
        for batch_start in range(0, len(bucket_runs), batch_size):
            runs = bucket_runs[batch_start : batch_start + batch_size]
            yield runs, np.where(
                offsets < sizes[runs, None], starts[runs, None] + offsets, -1
            )


def build_normal_equations(design_rows: np.ndarray, rank: int) -> np.ndarray:
    """Compute [Gram matrix | moments] for each set of design rows in a batch."""
    return design_rows[..., :rank].transpose(0, 2, 1) @ design_rows


def solve_systems(systems: np.ndarray, ridge_penalties: np.ndarray) -> np.ndarray:
    """Solve a batch of ridge-regularized symmetric systems for their first right-hand side.

    Elimination is vectorized across systems, one row at a time. For matrices this small that is
    2-10x faster than `np.linalg.solve`, and the ridge penalty makes pivoting unnecessary.
    """
    size = systems.shape[1]
    augmented = systems[..., : size + 1].transpose(1, 2, 0).copy()
    pivots = np.empty((size, len(systems)))
    for row in range(size):
        augmented[row, row:] -= np.einsum(
            "is,ijs->js", augmented[:row, row] / pivots[:row], augmented[:row, row:]
        )
        pivots[row] = augmented[row, row] + ridge_penalties
    solution = augmented[:, size]
    for row in reversed(range(size)):
        solved_terms = np.einsum(
            "is,is->s", augmented[row, row + 1 : size], solution[row + 1 :]
        )
        solution[row] = (solution[row] - solved_terms) / pivots[row]
    return solution.T


def solve_dual_ridge(
    design_rows: np.ndarray, ridge_penalties: np.ndarray
) -> np.ndarray:
    """Solve ridge regressions with fewer rows than unknowns, which is the case for most users.

    The dual system has one equation per row and gives the same solution at much lower cost.
    """
    designs = design_rows[..., :-1]
    rhs = design_rows[..., -1:]
    # The copy forces a general matrix product, which is faster here than the symmetric routine.
    dual_systems = np.concatenate(
        [designs @ designs.transpose(0, 2, 1).copy(), rhs], axis=2
    )
    return np.einsum(
        "si,sik->sk", solve_systems(dual_systems, ridge_penalties), designs
    )


def upper_triangle_mask(rank: int, sides: int) -> np.ndarray:
    """Return a mask of the system entries to store: those on or above the diagonal."""
    return np.arange(rank + sides) >= np.arange(rank)[:, None]


def pack(systems: np.ndarray) -> np.ndarray:
    """Flatten each system to one row of the entries selected by `upper_triangle_mask`."""
    num_systems, rank, width = systems.shape
    upper_indices = np.flatnonzero(upper_triangle_mask(rank, width - rank))
    return systems.reshape(num_systems, -1).take(upper_indices, axis=1)


def unpack(packed: np.ndarray, rank: int, sides: int) -> np.ndarray:
    """Rebuild full systems from their packed entries."""
    mask = upper_triangle_mask(rank, sides)
    packed_indices = np.where(mask, mask.cumsum().reshape(mask.shape) - 1, 0)
    packed_indices[:, :rank] = np.maximum(
        packed_indices[:, :rank], packed_indices[:, :rank].T
    )
    # Keep the batch axis contiguous in memory to match the access pattern of `solve_systems`.
    return packed.T.copy()[packed_indices].transpose(2, 0, 1)
