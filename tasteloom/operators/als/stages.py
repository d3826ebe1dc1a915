"""Executor-side stages of broadcast ALS. Each public function is passed to `mapInArrow`."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from tasteloom.functions.arrays import as_binary_array, as_vectors
from tasteloom.functions.normal_equations import (
    SYSTEMS_PER_BATCH,
    build_normal_equations,
    pack,
    upper_triangle_mask,
    solve_systems,
    batch_runs_by_size,
    unpack,
)
from tasteloom.operators.als.blocks import PaddedBatch, read_blocks, pad_vectors
from tasteloom.operators.als.trainer import Objective

# Contribution types: design matrix rows, their packed sums, or the user Gram matrix.
ROWS = "rows"
SUMS = "sums"
USER_GRAM = "user_gram"

# Number of design rows a shard buffers before aggregating them.
MIN_ROWS_TO_PREAGGREGATE = 20_000

# Each block updates every model's running sums, so coalesce blocks when training several models.
MAX_COALESCED_BLOCKS = 4

CONTRIBUTION_SCHEMA = (
    "shard INT, model BIGINT, kind STRING, movies BINARY, numbers BINARY"
)
SOLUTION_SCHEMA = (
    "shard BIGINT, model BIGINT, vectors BINARY, user_gram BINARY, score_sums BINARY"
)
USER_SCHEMA = "user_id BIGINT, weight DOUBLE, features ARRAY<DOUBLE>"
ERROR_SCHEMA = "model BIGINT, scored_rows BIGINT, error DOUBLE"

Batches = Iterable[pa.RecordBatch]


class MovieLayout(NamedTuple):
    """Sharding and pre-aggregation metadata for movies, which are indexed in id order.

    Shard n solves the movies in the range `bounds[n]:bounds[n + 1]`. `weights` holds each movie's
    total weight. Tasks emit partial sums for movies flagged in `is_busy`, and unaggregated design
    rows for the rest.
    """

    bounds: np.ndarray
    weights: np.ndarray
    is_busy: np.ndarray


def contribute(
    batches: Batches,
    objectives: Sequence[Objective],
    movies: Broadcast,
    layout: MovieLayout,
) -> Iterator[pa.RecordBatch]:
    """Solve a task's user factors for each model and emit their contributions to each shard."""
    builders = [
        _ContributionBuilder(model, objective, layout)
        for model, objective in enumerate(objectives)
    ]
    for block in read_blocks(batches, min(len(objectives), MAX_COALESCED_BLOCKS)):
        tail_cells, hot_batches = block.by_movie(layout.is_busy)
        for builder, objective, vectors in zip(builders, objectives, movies.value):
            yield builder.add_block(
                block.solve_users(vectors, objective), tail_cells, hot_batches
            )
    for builder in builders:
        yield from builder.finish()


def solve_movies(
    batches: Batches, objectives: Sequence[Objective], layout: MovieLayout
) -> Iterator[pa.RecordBatch]:
    """Incrementally aggregate each shard's contributions, then solve its movie factors."""
    shards: dict[tuple[int, int], _MovieShard] = {}
    for batch in batches:
        for shard, model, kind, movie_indices, values in zip(*batch.columns):
            shard, model = shard.as_py(), model.as_py()
            if (shard, model) not in shards:
                weights = layout.weights[
                    layout.bounds[shard] : layout.bounds[shard + 1]
                ]
                shards[shard, model] = _MovieShard(objectives[model], weights)
            movie_indices = np.frombuffer(movie_indices.as_py(), dtype=np.int64)
            values = np.frombuffer(values.as_buffer()).reshape(len(movie_indices), -1)
            shards[shard, model].add(kind.as_py(), movie_indices, values)
    for (shard, model), equations in shards.items():
        solution = {
            name: [array.tobytes()] for name, array in equations.solve().items()
        }
        yield pa.record_batch({"shard": [shard], "model": [model], **solution})


def user_vectors(
    batches: Batches, objective: Objective, movies: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each user's total weight and factor vector, given the movie factors."""
    for block in read_blocks(batches):
        features = as_vectors(block.solve_users(movies.value, objective))
        yield pa.record_batch(
            {
                "user_id": block.users["id"],
                "weight": block.user_weights,
                "features": features,
            }
        )


def held_out_errors(
    batches: Batches, objectives: Sequence[Objective], movies: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each model's sum of squared errors on each block's held-out ratings."""
    for block in read_blocks(batches):
        cells = block.held_out
        counts = block.held_out["rating_rows"]
        user_indices = np.repeat(np.arange(len(block.users)), block.users["held_out"])
        for model, (previous_movies, current_movies) in enumerate(movies.value):
            users = block.solve_users(previous_movies, objectives[model])
            scores = np.einsum(
                "ij,ij->i", users[user_indices], current_movies[cells["movie"]]
            )
            sse = (
                cells["scatter"].sum()
                + counts @ (cells["rating_sum"] / counts - scores) ** 2
            )
            result = {"model": model, "scored_rows": int(counts.sum()), "error": sse}
            yield pa.RecordBatch.from_pylist([result])


class _ContributionBuilder:
    """Builds one task's contributions to the movie normal equations of one model."""

    def __init__(self, model: int, objective: Objective, layout: MovieLayout):
        self._model = model
        self._objective = objective
        self._bounds = layout.bounds
        self._busy = np.flatnonzero(layout.is_busy)
        self._sums = np.zeros((len(self._busy), _packed_entry_count(objective)))
        self._user_gram = np.zeros((objective.rank, objective.rank))

    def add_block(
        self, users: np.ndarray, tail_cells: PaddedBatch, hot_batches: list[PaddedBatch]
    ) -> pa.RecordBatch:
        """Add a block's users to the running sums and return design rows for long-tail movies."""
        rank = self._objective.rank
        padded_users = pad_vectors(users, _rhs_count(self._objective))
        if self._objective.implicit:
            self._user_gram += users.T @ users
        for batch in hot_batches:
            systems = build_normal_equations(
                batch.design_rows(padded_users, rank), rank
            )
            self._sums[self._busy.searchsorted(batch.owners)] += pack(systems)
        return self._addressed(
            ROWS, tail_cells.owners, tail_cells.design_rows(padded_users, rank)
        )

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Emit the task's sums. With implicit feedback, every shard needs the user Gram matrix."""
        yield self._addressed(SUMS, self._busy, self._sums)
        if self._objective.implicit:
            shard_starts = self._bounds[:-1]
            gram_copies = np.tile(self._user_gram.ravel(), (len(shard_starts), 1))
            yield self._addressed(USER_GRAM, shard_starts, gram_copies)

    def _addressed(
        self, kind: str, movies: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        """Partition rows of `values`, already sorted by movie, into one contribution per shard."""
        offsets = movies.searchsorted(self._bounds)
        shards = np.flatnonzero(np.diff(offsets))
        local_indices = movies - np.repeat(self._bounds[:-1], np.diff(offsets))
        return pa.record_batch(
            {
                "shard": shards.astype(np.int32),
                "model": np.full(len(shards), self._model),
                "kind": pa.repeat(pa.scalar(kind, pa.string()), len(shards)),
                "movies": as_binary_array(local_indices, np.unique(offsets)),
                "numbers": as_binary_array(values, np.unique(offsets)),
            }
        )


class _MovieShard:
    """Accumulates and solves the normal equations for a range of movies."""

    def __init__(self, objective: Objective, weights: np.ndarray):
        self._rank = objective.rank
        self._sides = _rhs_count(objective)
        self._is_implicit = objective.implicit
        self._ridges = objective.ridges(weights)
        self._sums = np.zeros((len(weights), _packed_entry_count(objective)))
        self._user_gram = np.zeros((objective.rank, objective.rank))
        self._waiting, self._waiting_rows = [], 0

    def add(self, kind: str, movies: np.ndarray, values: np.ndarray) -> None:
        if kind == ROWS:
            self._waiting.append((movies, values.copy()))
            self._waiting_rows += len(movies)
            if self._waiting_rows >= MIN_ROWS_TO_PREAGGREGATE:
                self._sum_rows()
        elif kind == SUMS:
            self._sums[movies] += values
        else:
            self._user_gram += values.reshape(self._user_gram.shape)

    def _sum_rows(self) -> None:
        movies, rows = map(np.concatenate, zip(*self._waiting))
        self._waiting, self._waiting_rows = [], 0
        order = movies.argsort()
        keys, starts, sizes = np.unique(
            movies[order], return_index=True, return_counts=True
        )
        for runs, cell_indices in batch_runs_by_size(starts, sizes):
            design_matrices = rows.take(order[cell_indices], axis=0)
            design_matrices[cell_indices < 0] = 0
            self._sums[keys[runs]] += pack(
                build_normal_equations(design_matrices, self._rank)
            )

    def solve(self) -> dict[str, np.ndarray]:
        """Solve the factors and derive this shard's partial `ScoreSums` from the same equations."""
        if self._waiting:
            self._sum_rows()
        vectors = np.empty((len(self._sums), self._rank))
        score_sums = np.zeros(3)
        for start in range(0, len(vectors), SYSTEMS_PER_BATCH):
            batch_slice = slice(start, start + SYSTEMS_PER_BATCH)
            systems = unpack(self._sums[batch_slice], self._rank, self._sides)
            systems[..., : self._rank] += self._user_gram
            vectors[batch_slice] = solve_systems(systems, self._ridges[batch_slice])
            if self._is_implicit:
                score_sums += self._score_sums(systems, vectors[batch_slice])
        return {
            "vectors": vectors,
            "user_gram": self._user_gram,
            "score_sums": score_sums,
        }

    def _score_sums(self, systems: np.ndarray, vectors: np.ndarray) -> list[float]:
        """Sum weight * score^2, target * score and score over the cells of a batch of movies.

        A movie's linear system holds the same sums with the user vector in place of the score,
        so multiplying it by the movie vector recovers them.
        """
        products = np.einsum("si,sij->sj", vectors, systems)
        cell_terms = products[:, : self._rank] - vectors @ self._user_gram
        return [np.vdot(cell_terms, vectors), *products[:, self._rank :].sum(axis=0)]


def _rhs_count(objective: Objective) -> int:
    """Count the right-hand sides. Implicit losses need a second for the unweighted score sum."""
    return 2 if objective.implicit else 1


def _packed_entry_count(objective: Objective) -> int:
    return np.count_nonzero(upper_triangle_mask(objective.rank, _rhs_count(objective)))
