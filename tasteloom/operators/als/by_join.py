"""Sweeps for any number of movies: both sides stay tables, and each half is a join."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteloom.model import FactorModel
from tasteloom.operators.als.least_squares import score_sums, solve_movies, solve_users
from tasteloom.operators.als.trainer import (
    Fit,
    HeldOutError,
    Objective,
    ScoreSums,
    Trainer,
)
from tasteloom.operators.errors import rmse
from tasteloom.operators.scoring import score_rows
from tasteloom.sources.storage import release, spool


@dataclass(frozen=True)
class TableFit(Fit):
    movies: DataFrame
    users: DataFrame | None = None


class JoinTrainer(Trainer):
    """Checkpoints each half of a sweep, so that lineage does not grow with the sweeps."""

    def __init__(
        self, cells: DataFrame, movie_ids: DataFrame, held_out: DataFrame | None
    ):
        super().__init__(cells.persist(), movie_ids)
        self._held_out = held_out
        self._stored = [movie_ids]

    def groups(self, objectives: Sequence[Objective]) -> list[list[Objective]]:
        return [[objective] for objective in objectives]

    def begin(
        self, objectives: Sequence[Objective], movies: DataFrame
    ) -> list[TableFit]:
        return [
            TableFit(
                goal, movies.withColumn("features", F.slice("features", 1, goal.rank))
            )
            for goal in objectives
        ]

    def sweep(self, fits: Sequence[TableFit]) -> list[TableFit]:
        swept = []
        for fit in fits:
            users = spool(solve_users(self.cells, fit.movies, fit.objective))
            movies = spool(solve_movies(self.cells, users, fit.objective))
            self._stored += [users, movies]
            swept.append(TableFit(fit.objective, movies, users))
        return swept

    def discard(self, fits: Sequence[TableFit]) -> None:
        release(*(table for fit in fits for table in (fit.users, fit.movies)))

    def model(self, fit: TableFit) -> FactorModel:
        return FactorModel(fit.users, fit.movies, fit.objective.rank)

    def score_sums(self, fit: TableFit) -> ScoreSums:
        return score_sums(self.cells, self.model(fit))

    def held_out_errors(self, fits: Sequence[TableFit]) -> list[HeldOutError]:
        results = (
            rmse(score_rows(self._held_out, self.model(fit))).first() for fit in fits
        )
        return [HeldOutError(result.scored_rows, result.rmse) for result in results]

    def close(self) -> None:
        self.cells.unpersist()
        release(*self._stored)


class NoOpTrainer(JoinTrainer):
    """Without any cells, every sweep gives the empty model and needs no job."""

    def sweep(self, fits: Sequence[TableFit]) -> list[TableFit]:
        return [
            TableFit(fit.objective, self._empty.movies, self._empty.users)
            for fit in fits
        ]

    def score_sums(self, fit: TableFit) -> ScoreSums:
        no_gram = np.zeros((fit.objective.rank, fit.objective.rank))
        return ScoreSums(no_gram, no_gram, 0.0, 0.0, 0.0)

    def held_out_errors(self, fits: Sequence[TableFit]) -> list[HeldOutError]:
        return [HeldOutError(0, None)] * len(fits)

    @cached_property
    def _empty(self) -> FactorModel:
        empty = FactorModel.empty(self.cells.sparkSession)
        return empty.map(
            lambda side: side.selectExpr(side.columns[0], "0D AS weight", "features")
        )
