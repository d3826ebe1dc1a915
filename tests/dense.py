"""Brute-force, dense-matrix reference implementations that follow the model definitions directly."""

from collections import defaultdict

import numpy as np

Vectors = dict[int, np.ndarray]


def triples(ratings: list[tuple]) -> list[tuple]:
    return [row[:3] for row in ratings if None not in row[:3]]


def to_vectors(rows: list[tuple]) -> Vectors:
    return {key: np.array(features) for key, features in rows}


def vectors_or_zeros(ids, vectors: Vectors, rank: int = 8) -> Vectors:
    return {key: vectors.get(key, np.zeros(rank)) for key in ids}


def solve_explicit_side(
    rows: list[tuple], fixed_factors: Vectors, reg: float
) -> Vectors:
    """Solve for each ID's vector from (ID, other ID, rating) rows, skipping other IDs with no vector."""
    grouped = defaultdict(list)
    for key, other_key, rating in rows:
        if other_key in fixed_factors:
            grouped[key].append((fixed_factors[other_key], rating))
    solved_factors = {}
    for key, pairs in grouped.items():
        design, ratings = map(np.array, zip(*pairs))
        penalty = reg * len(pairs) * np.eye(design.shape[1])
        solved_factors[key] = np.linalg.solve(
            design.T @ design + penalty, design.T @ ratings
        )
    return solved_factors


def run_explicit_sweeps(rows: list[tuple], movies: Vectors, reg: float, sweeps: int):
    transposed_rows = [(movie, user, rating) for user, movie, rating in rows]
    for _ in range(sweeps):
        users = solve_explicit_side(rows, movies, reg)
        movies = solve_explicit_side(transposed_rows, users, reg)
    return users, movies


def ratings_and_scores(
    rows: list[tuple], users: Vectors, movies: Vectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ratings and predicted scores for rows that have both a user and a movie vector."""
    pairs = [
        (rating, users[u] @ movies[m])
        for u, m, rating in rows
        if u in users and m in movies
    ]
    return tuple(map(np.array, zip(*pairs)))


def rmse(ratings: np.ndarray, scores: np.ndarray) -> float:
    return float(np.sqrt(np.mean((ratings - scores) ** 2)))


def ndcg(ratings: np.ndarray, scores: np.ndarray) -> float:
    ratings, scores = ratings[ratings >= 0], scores[ratings >= 0]
    tie_groups = np.unique(-scores, return_inverse=True)[1]
    gains = np.repeat(
        np.bincount(tie_groups, weights=ratings) / np.bincount(tie_groups),
        np.bincount(tie_groups),
    )
    discounts = 1 / np.log2(np.arange(len(ratings)) + 2)
    return float(gains @ discounts / (np.sort(ratings)[::-1] @ discounts))


def top_k(
    vector: np.ndarray, candidates: Vectors, count: int, decimals: int = 12
) -> list[tuple]:
    """Return (rank, ID, score) for the `count` highest-scoring candidates."""
    scores = [(key, float(vector @ candidate)) for key, candidate in candidates.items()]
    scores.sort(key=lambda pair: (-round(pair[1], decimals), pair[0]))
    return [(rank, *pair) for rank, pair in enumerate(scores[:count], start=1)]


class ImplicitMatrix:
    """Dense preference and confidence matrices covering every user-movie pair, rated or not."""

    def __init__(self, ratings: list[tuple], alpha: float = 400.0, reg: float = 20.0):
        cells = defaultdict(list)
        for user, movie, rating in triples(ratings):
            if rating >= 0:
                cells[user, movie].append(rating)
        self.user_ids, self.movie_ids = (sorted(set(ids)) for ids in zip(*cells))
        means = np.array(
            [
                [np.mean(cells.get((u, m), 0.0)) for m in self.movie_ids]
                for u in self.user_ids
            ]
        )
        self.preference = 1.0 * (means > 0)
        self.confidence = 1 + alpha * means
        self.reg = reg

    def best_users(self, movies: Vectors) -> Vectors:
        fixed_factors = np.array([movies[key] for key in self.movie_ids])
        return dict(
            zip(
                self.user_ids,
                self._minimise(fixed_factors, self.preference, self.confidence),
            )
        )

    def best_movies(self, users: Vectors) -> Vectors:
        fixed_factors = np.array([users[key] for key in self.user_ids])
        solved_factors = self._minimise(
            fixed_factors, self.preference.T, self.confidence.T
        )
        return dict(zip(self.movie_ids, solved_factors))

    def losses(self, users: Vectors, movies: Vectors) -> tuple[float, ...]:
        scores = np.array(
            [[users[u] @ movies[m] for m in self.movie_ids] for u in self.user_ids]
        )
        squared_errors = (self.preference - scores) ** 2
        weighted_error = np.vdot(self.confidence, squared_errors)
        penalty = self.reg * sum(
            vector @ vector for vector in [*users.values(), *movies.values()]
        )
        return squared_errors.sum(), weighted_error, penalty, weighted_error + penalty

    def train(self, users: Vectors, movies: Vectors, sweeps: int):
        """Run ALS and return the user vectors, movie vectors and a (step, *losses) row per step."""
        history = [(0, *self.losses(users, movies))]
        for step in range(1, sweeps + 1):
            users = self.best_users(movies)
            movies = self.best_movies(users)
            history.append((step, *self.losses(users, movies)))
        return users, movies, history

    def _minimise(
        self, fixed_factors: np.ndarray, preference: np.ndarray, confidence: np.ndarray
    ):
        """Solve weighted least squares, encoding the L2 penalty as extra rows with a target of 0."""
        rank = fixed_factors.shape[1]
        for targets, sqrt_weights in zip(preference, np.sqrt(confidence)):
            design = np.vstack(
                [
                    fixed_factors * sqrt_weights[:, None],
                    np.sqrt(self.reg) * np.eye(rank),
                ]
            )
            yield np.linalg.lstsq(
                design, np.append(targets * sqrt_weights, np.zeros(rank))
            )[0]
