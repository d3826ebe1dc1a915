"""Base class and shared types for the broadcast and join-based ALS trainers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tasteloom.model import FactorModel


@dataclass(frozen=True)
class Objective:
    """The loss to minimise. Each matrix cell contributes weight * score^2 - 2 * target * score.

    With explicit feedback, a vector's L2 penalty coefficient is `reg` times the total weight of
    its cells (Zhou et al., 2008). With implicit feedback it is `reg`, and every user-movie pair,
    rated or not, contributes an additional score^2 (Hu, Koren and Volinsky, 2008).
    """

    rank: int
    reg: float
    implicit: bool = False

    def __post_init__(self):
        if self.rank < 1 or self.reg <= 0:
            raise ValueError(
                f"rank and reg must be positive, got {self.rank} and {self.reg}"
            )

    def ridges(self, weights: np.ndarray) -> np.ndarray:
        """Return each vector's L2 penalty coefficient, given the total weight of its cells."""
        return np.full(len(weights), self.reg) if self.implicit else self.reg * weights


class ScoreSums(NamedTuple):
    """Sufficient statistics for computing a model's implicit-feedback losses.

    The Gram matrices cover all user-movie pairs. The sums of weight * score^2, target * score
    and score cover only cells with positive weight.
    """

    user_gram: np.ndarray
    movie_gram: np.ndarray
    weighted_squares: float
    target_scores: float
    scores: float


class HeldOutError(NamedTuple):
    """The number of held-out rows a model can score, and its RMSE (None if there are no rows)."""

    scored_rows: int
    rmse: float | None


@dataclass(frozen=True)
class Fit:
    """Training state of one model. Each trainer extends it with its own factor representation."""

    objective: Objective


class Trainer(ABC):
    """Runs ALS iterations (sweeps) for any number of models on one DataFrame of matrix cells."""

    def __init__(self, cells: DataFrame, movie_ids: DataFrame):
        self.cells = cells
        self.user_ids = cells.select("user_id").distinct()
        self.movie_ids = movie_ids

    @abstractmethod
    def groups(self, objectives: Sequence[Objective]) -> list[list[Objective]]:
        """Split objectives into groups that can be trained together, preserving order."""

    @abstractmethod
    def begin(self, objectives: Sequence[Objective], movies: DataFrame) -> list[Fit]:
        """Initialize a group from one vector per id in `movie_ids`, truncated for lower ranks."""

    @abstractmethod
    def sweep(self, fits: Sequence[Fit]) -> list[Fit]:
        """Run one iteration for a group. The input fits remain valid."""

    @abstractmethod
    def model(self, fit: Fit) -> FactorModel:
        """Return a trained fit's factor vectors, each with the total `weight` of its cells.

        Materialize them before closing the trainer.
        """

    @abstractmethod
    def score_sums(self, fit: Fit) -> ScoreSums:
        """Return the aggregates used to compute the losses of a trained implicit-feedback fit."""

    @abstractmethod
    def held_out_errors(self, fits: Sequence[Fit]) -> list[HeldOutError]:
        """Evaluate any number of trained fits on the trainer's held-out ratings."""

    @abstractmethod
    def close(self) -> None:
        """Release the cached training data."""

    def discard(self, fits: Sequence[Fit]) -> None:
        """Release the storage held by fits that are no longer needed."""

    def advance(self, fits: Sequence[Fit]) -> list[Fit]:
        """Run one iteration for a group and discard its previous state."""
        updated_fits = self.sweep(fits)
        self.discard(fits)
        return updated_fits

    def train(
        self, objectives: Sequence[Objective], movies: DataFrame, sweeps: int
    ) -> list[Fit]:
        """Initialize a group and train it for `sweeps` iterations."""
        validate_sweeps(sweeps)
        fits = self.begin(objectives, movies)
        for _ in range(sweeps):
            fits = self.advance(fits)
        return fits


def validate_sweeps(sweeps: int) -> None:
    if sweeps < 1:
        raise ValueError(f"training needs at least one sweep, got {sweeps}")
