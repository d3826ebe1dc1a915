"""Implicit-feedback ALS (Hu, Koren and Volinsky, 2008), whose scores predict preference.

The loss covers every cell of the matrix, rated or not. All unrated cells share the same preference
and confidence, so two Gram matrices account for them and the cost scales only with the ratings.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from tasteloom.functions.draws import uniform_vector
from tasteloom.model import FactorModel
from tasteloom.operators.als import least_squares, open_trainer
from tasteloom.operators.als.least_squares import get_vectors_or_zeros
from tasteloom.operators.als.trainer import Fit, Objective, ScoreSums, Trainer
from tasteloom.operators.explicit import Keep
from tasteloom.operators.matrix import (
    CONFIDENCE_PER_STAR,
    PAIR_KEYS,
    filter_implicit_feedback,
    aggregate_pairs_by_user,
    with_preference_and_confidence,
)
from tasteloom.operators.skew import profile_keys
from tasteloom.sources.storage import materialize, create_small_df, spool

# Default hyperparameters, and the upper bound for randomly initialized factors.
RANK = 20
REG = 20.0
SWEEPS = 14
SEED = 100
INIT_UPPER_BOUND = 0.01

LOSS_SCHEMA = (
    "squared_error DOUBLE, weighted_error DOUBLE, penalty DOUBLE, total_loss DOUBLE"
)


class Feedback(NamedTuple):
    """Training `cells` partitioned by user, and the rated `pairs` including duplicates.

    A cell's weight is its confidence minus the baseline of 1. Ids are read from `pairs` to avoid
    shuffling the ratings. `row_count` is the estimated number of pairs.
    """

    cells: DataFrame
    pairs: DataFrame
    row_count: float = 0

    @staticmethod
    def of(ratings: DataFrame, alpha: float = CONFIDENCE_PER_STAR) -> "Feedback":
        if alpha <= 0:
            raise ValueError(f"alpha must be positive, got {alpha}")
        valid_ratings = filter_implicit_feedback(ratings)
        key_profile = profile_keys(valid_ratings, "user_id")
        cells = with_preference_and_confidence(
            aggregate_pairs_by_user(valid_ratings, key_profile), alpha
        ).select(
            *PAIR_KEYS,
            (alpha * col("mean_rating")).alias("weight"),
            (col("preference") * col("confidence")).alias("target"),
        )
        return Feedback(cells, valid_ratings.select(*PAIR_KEYS), key_profile.total_load)

    @property
    def user_ids(self) -> DataFrame:
        return self.pairs.select("user_id").distinct()

    @property
    def movie_ids(self) -> DataFrame:
        return self.pairs.select("movie_id").distinct()

    def trainer(self, rank: int) -> AbstractContextManager[Trainer]:
        return open_trainer(self.cells, rank, pairs=self.pairs)

    @contextmanager
    def cached(self) -> Iterator["Feedback"]:
        """Yield a copy with the cells cached for reuse. Caching preserves partitioning by user."""
        cells = self.cells.persist()
        try:
            yield Feedback(cells, cells.select(*PAIR_KEYS), self.row_count)
        finally:
            cells.unpersist()


class Losses(NamedTuple):
    """Squared error, confidence-weighted error, L2 penalty and total loss over all cells."""

    squared_error: float
    weighted_error: float
    penalty: float
    total_loss: float


@dataclass(frozen=True)
class PreferredCells:
    """Count and total confidence of cells with preference 1, i.e. an all-zero model's losses."""

    count: int
    confidence: float

    @staticmethod
    def of(cells: DataFrame) -> "PreferredCells":
        totals = cells.agg(count_if(col("weight") > 0), zeroifnull(F.sum("target")))
        return PreferredCells(*totals.first())

    def losses(self, sums: ScoreSums, reg: float) -> Losses:
        """Compute losses by expanding (preference - score)^2, with sum(score^2) = trace(Gu Gm)."""
        sum_squared_scores = float(np.vdot(sums.user_gram, sums.movie_gram))
        squared_error = self.count - 2 * sums.scores + sum_squared_scores
        weighted_error = (
            self.confidence
            - 2 * sums.target_scores
            + sum_squared_scores
            + sums.weighted_squares
        )
        penalty = reg * float(sums.user_gram.trace() + sums.movie_gram.trace())
        return Losses(squared_error, weighted_error, penalty, weighted_error + penalty)


class TrainingRun:
    """A resumable training run that advances one step at a time and records each step's losses.

    Step 0 evaluates `start`, which must have a vector for each of the trainer's ids. To resume,
    pass the model from the last completed step as `start` and the losses so far as `history`.
    """

    def __init__(
        self,
        trainer: Trainer,
        start: FactorModel,
        reg: float = REG,
        history: list[Losses] | None = None,
    ):
        self._trainer = trainer
        self._reg = reg
        self._preferred = PreferredCells.of(trainer.cells)
        (self._fit,) = trainer.begin(
            [Objective(start.rank, reg, implicit=True)], start.movies
        )
        self.history = list(history or [])
        if not self.history:
            self._record(least_squares.score_sums(trainer.cells, start.materialized()))

    @property
    def step(self) -> int:
        """The index of the last completed step."""
        return len(self.history) - 1

    def advance(self) -> None:
        """Run one ALS sweep. Losses are derived from its normal equations, with no extra pass."""
        (self._fit,) = self._trainer.advance([self._fit])
        self._record(self._trainer.score_sums(self._fit))

    def model(self) -> FactorModel:
        """Return the model after the latest call to `advance`."""
        return _model(self._trainer, self._fit)

    def _record(self, sums: ScoreSums) -> None:
        self.history.append(self._preferred.losses(sums, self._reg))


def init_random_model(
    user_ids: DataFrame, movie_ids: DataFrame, rank: int = RANK, seed: int = SEED
) -> FactorModel:
    """Initialize a model with a small random vector for each id."""
    return FactorModel(
        user_ids.withColumn(
            "features", uniform_vector(seed, "user_id", rank, INIT_UPPER_BOUND)
        ),
        movie_ids.withColumn(
            "features", uniform_vector(seed, "movie_id", rank, INIT_UPPER_BOUND)
        ),
        rank,
    )


def init_from_stored_model(
    user_ids: DataFrame, movie_ids: DataFrame, stored_model: FactorModel
) -> FactorModel:
    """Initialize each id with its stored vector, or zeros if missing. Ignore other stored ids."""
    return FactorModel(
        get_vectors_or_zeros(user_ids, stored_model.users, stored_model.rank),
        get_vectors_or_zeros(movie_ids, stored_model.movies, stored_model.rank),
        stored_model.rank,
    )


def fit(
    feedback: Feedback,
    rank: int = RANK,
    reg: float = REG,
    sweeps: int = SWEEPS,
    seed: int = SEED,
    keep: Keep = FactorModel.materialized,
) -> FactorModel:
    """Fit a model from a random initialization."""
    with feedback.trainer(rank) as trainer:
        initial_model = init_random_model(
            trainer.user_ids, trainer.movie_ids, rank, seed
        )
        (fit_result,) = trainer.train(
            [Objective(rank, reg, implicit=True)], initial_model.movies, sweeps
        )
        return keep(_model(trainer, fit_result))


def update_users(
    feedback: Feedback, stored_model: FactorModel, reg: float = REG
) -> DataFrame:
    """Solve for (user_id, features) of each user in `feedback`, with movie factors fixed."""
    movies = materialize(
        get_vectors_or_zeros(feedback.movie_ids, stored_model.movies, stored_model.rank)
    )
    objective = Objective(stored_model.rank, reg, implicit=True)
    users = least_squares.solve_users(
        feedback.cells, movies, objective, feedback.row_count
    )
    return users.drop("weight")


def update_movies(
    feedback: Feedback, stored_model: FactorModel, reg: float = REG
) -> DataFrame:
    """Solve for (movie_id, features) of each movie in `feedback`, with user factors fixed."""
    users = spool(
        get_vectors_or_zeros(feedback.user_ids, stored_model.users, stored_model.rank)
    )
    cells_with_features = feedback.cells.join(users, "user_id")
    normal_equations = least_squares.aggregate_normal_equations(
        cells_with_features, "movie_id", stored_model.rank
    )
    objective = Objective(stored_model.rank, reg, implicit=True)
    return least_squares.solve_normal_equations(
        normal_equations, objective, users
    ).drop("weight")


def compute_losses(
    feedback: Feedback, stored_model: FactorModel, reg: float = REG
) -> DataFrame:
    """Return one row with the user count, movie count and stored model's losses on `feedback`."""
    model = init_from_stored_model(
        feedback.user_ids, feedback.movie_ids, stored_model
    ).materialized()
    cells = spool(feedback.cells)
    losses = PreferredCells.of(cells).losses(
        least_squares.score_sums(cells, model), reg
    )
    row = (model.users.count(), model.movies.count(), *losses)
    schema = f"user_count BIGINT, movie_count BIGINT, {LOSS_SCHEMA}"
    return create_small_df(cells.sparkSession, [row], schema)


def loss_history(spark: SparkSession, history: list[Losses]) -> DataFrame:
    """Return the losses of a training run, one row per step."""
    rows = [(step, *losses) for step, losses in enumerate(history)]
    return create_small_df(spark, rows, f"step INT, {LOSS_SCHEMA}")


def _model(trainer: Trainer, fit_result: Fit) -> FactorModel:
    return trainer.model(fit_result).map(lambda vectors: vectors.drop("weight"))
