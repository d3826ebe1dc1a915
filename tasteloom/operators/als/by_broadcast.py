"""Broadcast ALS for the common case of many users and a catalogue small enough to broadcast.

The matrix cells are partitioned by user once and never shuffled again. Each ALS iteration
(sweep) is then a single Spark job with two stages:

1. Each task solves its user factors against the broadcast movie factors and, in the same pass,
   pre-aggregates those users' contributions to each movie's normal equations.
2. The contributions are shuffled by movie and summed, and the equations are solved.

Shuffle size scales with tasks times movies rather than with the number of ratings, hot movies
are aggregated in parallel across all tasks, and user factors are materialized only when a model
is requested. Multiple models share each pass over the data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt, try_divide

from tasteloom.functions.arrays import as_vectors
from tasteloom.model import FactorModel
from tasteloom.operators.als import stages
from tasteloom.operators.als.blocks import build_user_blocks
from tasteloom.operators.als.trainer import (
    Fit,
    HeldOutError,
    Objective,
    ScoreSums,
    Trainer,
)
from tasteloom.operators.tiles import Vectors
from tasteloom.session import (
    broadcast_limit,
    default_settings,
    task_count,
    worker_limit,
)

# Cap task and shard counts to limit shuffle blocks. Past the caps, each one handles more data.
CELLS_PER_TASK = 16_000_000
MAX_TASKS = 20_000
MAX_SHARDS = 1_000

# Movies with at most this many cells per task skip pre-aggregation; the sums would be larger.
SMALL_CELL_COUNT = 8

# Block and contribution rows are large, so cap Arrow batch size to limit Python worker memory.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

SWEEP_SETTINGS = {
    **BATCH_SETTINGS,
    # Delete shuffle files after each iteration so they do not accumulate.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Partitioning is fixed, so adaptive re-planning between stages would only add overhead.
    "spark.sql.adaptive.enabled": "false",
}


def max_broadcast_movies(
    spark: SparkSession, ranks: Sequence[int], copies: int = 1
) -> int:
    """Return the maximum movie count at which models of these ranks can be processed together.

    `copies` copies of their factors must fit in one broadcast, and their partial sums must fit
    in one Python worker.
    """
    vector_bytes = 8 * copies * sum(ranks)
    sum_bytes = 8 * sum(rank * (rank + 5) // 2 for rank in ranks)
    return min(broadcast_limit(spark) // vector_bytes, worker_limit(spark) // sum_bytes)


@dataclass(frozen=True)
class MatrixFit(Fit):
    """Movie factors indexed by position. User factors are solved from `earlier_movies`."""

    movies: np.ndarray
    earlier_movies: np.ndarray | None = None
    sums: ScoreSums | None = None


class BroadcastTrainer(Trainer):
    """ALS trainer that reuses cached user blocks, which Spark recomputes on executor loss."""

    def __init__(
        self, cells: DataFrame, movie_counts: pa.Table, held_out: DataFrame | None
    ):
        """`movie_counts` holds each movie_id and `count`, an upper bound on its cell count."""
        self._spark = cells.sparkSession
        super().__init__(
            cells, self._spark.createDataFrame(movie_counts.select(["movie_id"]))
        )
        self._ids = np.sort(movie_counts["movie_id"])
        cell_count = np.sum(movie_counts["count"])
        target_tasks = min(math.ceil(cell_count / CELLS_PER_TASK), MAX_TASKS)
        num_partitions = max(target_tasks, task_count(self._spark, cell_count))
        self._blocks = build_user_blocks(
            cells, held_out, self._ids, num_partitions
        ).persist()

        stats_df = self._blocks.selectExpr(
            "inline(arrays_zip(movies, movie_cells, movie_weights))"
        )
        totals = (
            stats_df.groupBy("movies").sum("movie_cells", "movie_weights").toArrow()
        )
        _, cell_counts, weights = (
            column.to_numpy() for column in totals.sort_by("movies")
        )

        # Use a multiple of the core count: one task more than there are cores doubles the runtime.
        cores = self._spark.sparkContext.defaultParallelism
        tasks = cores * max(1, round(target_tasks / cores))
        self._test_input = self._blocks.select("users", "cells", "held_out").coalesce(
            tasks
        )
        self._input = self._test_input.drop("held_out")
        num_shards = min(tasks, len(self._ids), MAX_SHARDS)
        bounds = np.arange(num_shards + 1) * len(self._ids) // num_shards
        self._layout = stages.MovieLayout(
            bounds, weights, cell_counts > SMALL_CELL_COUNT * tasks
        )

    def groups(
        self, objectives: Sequence[Objective], copies: int = 1
    ) -> list[list[Objective]]:
        groups = []
        for objective in objectives:
            if groups and self._fit_together([*groups[-1], objective], copies):
                groups[-1].append(objective)
            else:
                groups.append([objective])
        return groups

    def begin(
        self, objectives: Sequence[Objective], movies: DataFrame
    ) -> list[MatrixFit]:
        max_rank = max(objective.rank for objective in objectives)
        factors_df = movies.select(
            "movie_id", F.slice("features", 1, max_rank).alias("features")
        )
        init = Vectors.of(factors_df.toArrow(), "movie_id", max_rank).matrix
        return [
            MatrixFit(objective, init[:, : objective.rank].copy())
            for objective in objectives
        ]

    def sweep(self, fits: Sequence[MatrixFit]) -> list[MatrixFit]:
        stage_kwargs = {
            "objectives": [fit.objective for fit in fits],
            "layout": self._layout,
        }
        movies_bc = self._spark.sparkContext.broadcast([fit.movies for fit in fits])
        contribute = partial(stages.contribute, movies=movies_bc, **stage_kwargs)
        solve = partial(stages.solve_movies, **stage_kwargs)
        with default_settings(self._spark, SWEEP_SETTINGS):
            solutions = (
                self._input.mapInArrow(contribute, stages.CONTRIBUTION_SCHEMA)
                .repartitionById(len(self._layout.bounds) - 1, "shard")
                .mapInArrow(solve, stages.SOLUTION_SCHEMA)
                .toArrow()
            )
        movies_bc.destroy()
        shards = solutions.sort_by("shard").to_pylist()
        return [
            _merge_solved_shards(
                fit, [shard for shard in shards if shard["model"] == model_idx]
            )
            for model_idx, fit in enumerate(fits)
        ]

    def model(self, fit: MatrixFit) -> FactorModel:
        previous_movies_bc = self._spark.sparkContext.broadcast(fit.earlier_movies)
        solve = partial(
            stages.user_vectors, objective=fit.objective, movies=previous_movies_bc
        )
        users_df = self._input.mapInArrow(solve, stages.USER_SCHEMA)
        movie_table = pa.table(
            [self._ids, self._layout.weights, as_vectors(fit.movies)],
            names=["movie_id", "weight", "features"],
        )
        return FactorModel(
            users_df, self._spark.createDataFrame(movie_table), fit.objective.rank
        )

    def score_sums(self, fit: MatrixFit) -> ScoreSums:
        return fit.sums

    def held_out_errors(self, fits: Sequence[MatrixFit]) -> list[HeldOutError]:
        pending, errors = iter(fits), []
        for objectives in self.groups([fit.objective for fit in fits], copies=2):
            factors = [
                (fit.earlier_movies, fit.movies)
                for fit in islice(pending, len(objectives))
            ]
            movies_bc = self._spark.sparkContext.broadcast(factors)
            evaluate = partial(
                stages.held_out_errors, objectives=objectives, movies=movies_bc
            )
            block_errors_df = self._test_input.mapInArrow(evaluate, stages.ERROR_SCHEMA)
            metrics_df = block_errors_df.groupBy("model").agg(
                F.sum("scored_rows"),
                sqrt(try_divide(F.sum("error"), F.sum("scored_rows"))),
            )
            model_errors = {
                idx: HeldOutError(*metrics) for idx, *metrics in metrics_df.collect()
            }
            movies_bc.destroy()
            errors += [
                model_errors.get(idx, HeldOutError(0, None))
                for idx in range(len(factors))
            ]
        return errors

    def close(self) -> None:
        self._blocks.unpersist()

    def _fit_together(self, objectives: Sequence[Objective], copies: int) -> bool:
        ranks = [objective.rank for objective in objectives]
        return len(self._ids) <= max_broadcast_movies(self._spark, ranks, copies)


def _merge_solved_shards(fit: MatrixFit, shards: list[dict]) -> MatrixFit:
    """Merge one model's solved shards into an updated fit."""
    rank = fit.objective.rank
    movies = np.concatenate(
        [np.frombuffer(shard["vectors"]) for shard in shards]
    ).reshape(-1, rank)
    sums = None
    if fit.objective.implicit:
        user_gram = np.frombuffer(shards[0]["user_gram"]).reshape(rank, rank)
        cell_sums = np.sum(
            [np.frombuffer(shard["score_sums"]) for shard in shards], axis=0
        )
        sums = ScoreSums(user_gram, movies.T @ movies, *cell_sums.tolist())
    return MatrixFit(fit.objective, movies, fit.movies, sums)
