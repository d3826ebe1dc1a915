"""Binary blocks of cells that tasks can read without parsing rows. A user never spans blocks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tasteloom.functions.normal_equations import (
    SYSTEMS_PER_BATCH,
    build_normal_equations,
    solve_dual_ridge,
    solve_systems,
    batch_runs_by_size,
)
from tasteloom.operators.als.trainer import Objective
from tasteloom.operators.matrix import PAIR_KEYS
from tasteloom.operators.skew import preaggregate_hot_users

# A Python worker uses a few hundred bytes of memory per cell in the block it is processing.
CELLS_PER_BLOCK = 125_000

# Users with fewer cells than this fraction of the rank are solved in the dual form.
DUAL_SOLVE_RATIO = 0.7

# Block record layouts. All records are ordered by user, and movies are indexed in id order.
USER_DTYPE = np.dtype([("id", "i8"), ("cells", "i8"), ("held_out", "i8")])
CELL_DTYPE = np.dtype([("movie", "i4"), ("weight", "f8"), ("target", "f8")])
RATING_STATS_COLUMNS = ("rating_rows", "rating_sum", "scatter")
HELD_OUT_DTYPE = np.dtype(
    [("movie", "i4"), *((name, "f8") for name in RATING_STATS_COLUMNS)]
)

BLOCK_SCHEMA = (
    "users BINARY, cells BINARY, held_out BINARY,"
    " movies ARRAY<BIGINT>, movie_cells ARRAY<BIGINT>, movie_weights ARRAY<DOUBLE>"
)


def build_user_blocks(
    cells: DataFrame,
    held_out: DataFrame | None,
    movie_ids: np.ndarray,
    num_partitions: int,
) -> DataFrame:
    """Partition cells by user and pack them into blocks with each user's held-out ratings.

    Users that exceed the block size are aggregated by movie, so a block's size depends at most on
    the catalogue size, and never on the number of ratings.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_user(batches):
            if rows["weight"].null_count < len(rows):
                yield _serialize_block(rows, movie_ids)

    if held_out is not None:
        cells = cells.unionByName(
            preaggregate_hot_users(held_out, PAIR_KEYS), allowMissingColumns=True
        )
    partitioned = cells.repartition(num_partitions, "user_id")
    return partitioned.sortWithinPartitions("user_id").mapInArrow(
        pack_blocks, BLOCK_SCHEMA
    )


def read_blocks(
    batches: Iterable[pa.RecordBatch], merge_factor: int = 1
) -> Iterator["UserBlock"]:
    """Yield a partition's blocks, merged to about `merge_factor` times the standard block size."""
    serialized_blocks = (
        {name: batch[name][row].as_buffer() for name in batch.column_names}
        for batch in batches
        for row in range(len(batch))
    )
    min_bytes = (2 * merge_factor - 1) * CELLS_PER_BLOCK // 2 * CELL_DTYPE.itemsize
    for parts in _batch_by_size(
        serialized_blocks, lambda block: len(block["cells"]), min_bytes
    ):
        yield UserBlock(
            {name: b"".join(part[name] for part in parts) for name in parts[0]}
        )


class PaddedBatch(NamedTuple):
    """A batch with one padded row of cells for each user or movie in `owners`.

    For each cell, `others` is its index on the opposite side (movie or user), `roots` is the square
    root of its weight, and `sides` holds its two right-hand sides: target / root and 1 / root.
    `others` is -1 for padding, and `roots` is None if every non-padding cell has weight 1.
    """

    owners: np.ndarray
    others: np.ndarray
    roots: np.ndarray | None
    sides: np.ndarray

    def design_rows(self, padded_factors: np.ndarray, rank: int) -> np.ndarray:
        """Build design matrix rows from the opposite side's factors, as padded by `pad_vectors`."""
        rows = padded_factors.take(self.others, axis=0)
        if self.roots is not None:
            rows *= self.roots
        for rhs_index in range(rows.shape[-1] - rank):
            rows[..., rank + rhs_index] = self.sides[rhs_index]
        return rows


class UserBlock:
    """A deserialized block, preprocessed once for all models trained in the same pass."""

    def __init__(self, buffers: dict[str, bytes]):
        self.users = np.frombuffer(buffers["users"], USER_DTYPE)
        self.held_out = np.frombuffer(buffers.get("held_out", b""), HELD_OUT_DTYPE)
        cells = np.frombuffer(buffers["cells"], CELL_DTYPE)
        self._movies = cells["movie"].astype(np.intp)
        offsets = self.users["cells"].cumsum() - self.users["cells"]
        self.user_weights = np.add.reduceat(cells["weight"], offsets)
        # Append a zero-weight sentinel cell for padding indices to point to.
        self._roots = np.sqrt(np.append(cells["weight"], 0.0))
        self._sides = np.zeros((2, len(self._roots)))
        np.divide(1.0, self._roots, out=self._sides[1], where=self._roots > 0)
        np.multiply(cells["target"], self._sides[1, :-1], out=self._sides[0, :-1])
        runs = batch_runs_by_size(offsets, self.users["cells"])
        self._by_user = [
            self._stack(users, indices, self._movies) for users, indices in runs
        ]

    def by_movie(self, is_popular: np.ndarray) -> tuple[PaddedBatch, list[PaddedBatch]]:
        """Return long-tail movies' individual cells in movie order, and popular movies' batches."""
        users = np.repeat(np.arange(len(self.users)), self.users["cells"])
        # A stable sort of narrow integers is a radix sort, and keeps each movie's users in order.
        sort_keys = self._movies.astype(np.min_scalar_type(len(is_popular)))
        order = np.append(sort_keys.argsort(kind="stable"), -1)
        counts = np.bincount(self._movies, minlength=len(is_popular))
        tail_cells = order[:-1][np.repeat(~is_popular, counts)]
        popular = np.flatnonzero(is_popular & (counts > 0))
        runs = batch_runs_by_size((counts.cumsum() - counts)[popular], counts[popular])
        return (
            self._stack(self._movies[tail_cells], tail_cells, users),
            [
                self._stack(popular[movies], order[cells], users)
                for movies, cells in runs
            ],
        )

    def solve_users(self, movies: np.ndarray, objective: Objective) -> np.ndarray:
        """Solve for each user's optimal factors with all movie factors fixed."""
        penalties = objective.ridges(self.user_weights)
        if not objective.implicit:
            return self._ridge_regressions(movies, penalties)
        # Whitening reduces the regularisation and the all-pairs term to a single ridge penalty.
        regularised_gram = movies.T @ movies / objective.reg + np.eye(objective.rank)
        whitening = np.linalg.inv(np.linalg.cholesky(regularised_gram))
        return self._ridge_regressions(movies @ whitening.T, penalties) @ whitening

    def _ridge_regressions(
        self, movies: np.ndarray, penalties: np.ndarray
    ) -> np.ndarray:
        rank = movies.shape[1]
        padded_factors = pad_vectors(movies, 1)
        user_factors = np.empty((len(penalties), rank))
        primal_batches = []
        for batch in self._by_user:
            if batch.others.shape[1] < DUAL_SOLVE_RATIO * rank:
                rows = batch.design_rows(padded_factors, rank)
                user_factors[batch.owners] = solve_dual_ridge(
                    rows, penalties[batch.owners]
                )
            else:
                primal_batches.append(batch)
        for group in _batch_by_size(
            primal_batches, lambda batch: len(batch.owners), SYSTEMS_PER_BATCH
        ):
            users = np.concatenate([batch.owners for batch in group])
            systems = [
                build_normal_equations(batch.design_rows(padded_factors, rank), rank)
                for batch in group
            ]
            user_factors[users] = solve_systems(
                np.concatenate(systems), penalties[users]
            )
        return user_factors

    def _stack(
        self, owners: np.ndarray, indices: np.ndarray, others: np.ndarray
    ) -> PaddedBatch:
        sqrt_weights = self._roots.take(indices)
        is_valid = indices >= 0
        return PaddedBatch(
            owners,
            np.where(is_valid, others.take(indices), -1),
            None if np.array_equal(sqrt_weights, is_valid) else sqrt_weights[..., None],
            self._sides.take(indices, axis=1),
        )


def pad_vectors(vectors: np.ndarray, num_rhs: int) -> np.ndarray:
    """Pad vectors with `num_rhs` right-hand-side columns, so design rows need no second copy.

    Also appends a row of zeros for the padding indices of a batch to read.
    """
    return np.pad(vectors, ((0, 1), (0, num_rhs))).astype(float, order="C", copy=False)


def _batch_by_size(items: Iterable, size_fn: Callable, min_size: int) -> Iterator[list]:
    """Batch consecutive items until their total size reaches `min_size`."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= min_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def _rebatch_by_user(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split user-sorted rows into blocks, carrying over the last user in case more rows follow."""
    carryover = []
    for group in _batch_by_size(batches, len, CELLS_PER_BLOCK):
        rows = pa.concat_batches(carryover + group)
        user_ids = rows["user_id"].to_numpy()
        is_last = sum(map(len, group)) < CELLS_PER_BLOCK
        split_index = len(rows) if is_last else user_ids.searchsorted(user_ids[-1])
        yield rows[:split_index]
        last_user = rows[split_index:]
        carryover = (
            list(_aggregate_by_movie(last_user))
            if len(last_user) > CELLS_PER_BLOCK
            else [last_user]
        )
    if carryover:
        yield pa.concat_batches(carryover)


def _aggregate_by_movie(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one user's cells, then their held-out statistics, each with one row per movie."""
    masks = {
        ("weight", "target"): rows["weight"].is_valid(),
        RATING_STATS_COLUMNS: rows["weight"].is_null(),
    }
    for value_cols, mask in masks.items():
        if not len(subset := rows.filter(mask)):
            continue
        _, first_rows, movies = np.unique(
            subset["movie_id"], return_index=True, return_inverse=True
        )
        sums = {name: np.bincount(movies, subset[name]) for name in value_cols}
        if value_cols == RATING_STATS_COLUMNS:
            means = sums["rating_sum"] / sums["rating_rows"]
            deltas = (
                np.divide(subset["rating_sum"], subset["rating_rows"]) - means[movies]
            )
            sums["scatter"] += np.bincount(
                movies, np.multiply(subset["rating_rows"], deltas**2)
            )
        columns = dict(zip(subset.column_names, subset.take(first_rows).columns)) | sums
        yield pa.record_batch(columns).cast(rows.schema)


def _serialize_block(rows: pa.RecordBatch, movie_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize one block. Null-weight rows are held out, and kept only if they can be scored."""
    cells, test_rows = rows.filter(rows["weight"].is_valid()), rows.filter(
        rows["weight"].is_null()
    )
    user_ids, cell_counts = np.unique(cells["user_id"], return_counts=True)
    movies = movie_ids.searchsorted(cells["movie_id"])
    is_scorable = np.isin(test_rows["user_id"], user_ids) & np.isin(
        test_rows["movie_id"], movie_ids
    )
    test_rows, held_out = test_rows.filter(is_scorable), b""
    test_counts = np.bincount(
        user_ids.searchsorted(test_rows["user_id"]), minlength=len(user_ids)
    )
    if len(test_rows):
        test_movies = movie_ids.searchsorted(test_rows["movie_id"])
        held_out = _serialize_records(
            HELD_OUT_DTYPE,
            test_movies,
            *(test_rows[name] for name in RATING_STATS_COLUMNS),
        )
    movie_counts = np.bincount(movies)
    present_movies = np.flatnonzero(movie_counts)
    block = {
        "users": _serialize_records(USER_DTYPE, user_ids, cell_counts, test_counts),
        "cells": _serialize_records(
            CELL_DTYPE, movies, cells["weight"], cells["target"]
        ),
        "held_out": held_out,
        "movies": present_movies,
        "movie_cells": movie_counts[present_movies],
        "movie_weights": np.bincount(movies, cells["weight"])[present_movies],
    }
    return pa.RecordBatch.from_pylist([block])


def _serialize_records(dtype: np.dtype, *columns: np.ndarray | pa.Array) -> bytes:
    return np.rec.fromarrays(columns, dtype=dtype).tobytes()
