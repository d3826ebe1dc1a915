"""Explain implicit-feedback recommendations from the user's history (Hu et al., 2008).

A user's vector is W times the confidence-weighted sum of their liked movies' vectors, where W is
the inverse of their normal equation matrix. Each score thus decomposes into a term per liked movie.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col

from tasteloom.functions.arrays import as_matrix, rebatch_by_key
from tasteloom.functions.normal_equations import batch_runs_by_size
from tasteloom.model import FactorModel
from tasteloom.operators import implicit
from tasteloom.operators.als.least_squares import gram_matrix, solve_users
from tasteloom.operators.als.trainer import Objective
from tasteloom.operators.joins import fits_broadcast, lookup_join
from tasteloom.operators.matrix import by_user
from tasteloom.operators.recommend import rated_pairs
from tasteloom.operators.top_lists import best_movies
from tasteloom.sources.storage import materialize

# Scores and contributions that are equal to this many decimal places are treated as ties.
DECIMALS = 9

EXPLAINED_SCHEMA = (
    "user_id BIGINT, place INT, movie_id BIGINT, score DOUBLE,"
    " because_movie_id BIGINT, contribution DOUBLE"
)


def recommend_with_explanations(
    ratings: DataFrame, model: FactorModel, movies: DataFrame, count: int
) -> DataFrame:
    """Return each user's top unrated catalogue movies, each with its top contributing liked movie.

    User factors are solved against the model's movie factors, restricted to movies with ratings.
    The output columns are (user_id, place, movie_id, score, because_movie_id, contribution).
    """
    feedback = implicit.Feedback.of(ratings)
    rank = model.rank
    objective = Objective(rank, implicit.REG, implicit=True)
    all_factors_df = model.movies.select("movie_id", "features")
    factors_df = materialize(
        all_factors_df.join(feedback.movie_ids, "movie_id", "left_semi")
    )
    liked_df = feedback.cells.filter(col("weight") > 0)

    users_df = solve_users(liked_df, factors_df, objective, feedback.row_count)
    candidates_df = factors_df.join(movies, "movie_id", "left_semi")
    recs_df = best_movies(
        users_df, "user_id", candidates_df, rank, count, rated_pairs(ratings), DECIMALS
    )

    # Co-locate each user's liked and recommended movies by shuffling only their ids. The normal
    # equations are far larger, and cheaper to recompute than to persist and shuffle.
    df = liked_df.unionByName(recs_df, allowMissingColumns=True)
    (user_count,) = feedback.pairs.agg(approx_count_distinct("user_id")).first()
    row_count = feedback.row_count + count * user_count
    if fits_broadcast(factors_df):
        df = by_user(df, row_count).join(broadcast(factors_df), "movie_id")
    else:
        df = by_user(
            lookup_join(df, factors_df, "movie_id", costly_facts=True), row_count
        )
    explain = partial(
        _explain, shared=gram_matrix(factors_df, rank) + objective.reg * np.eye(rank)
    )
    return df.sortWithinPartitions("user_id", "movie_id").mapInArrow(
        explain, EXPLAINED_SCHEMA
    )


def _explain(
    batches: Iterable[pa.RecordBatch], shared: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Append the top contributing liked movie and its contribution to each recommendation.

    `shared` is the regularized Gram matrix common to all users' normal equations.
    """
    rank = len(shared)
    for batch in rebatch_by_key(batches, "user_id"):
        recs = batch.filter(batch["place"].is_valid())
        if not len(recs):
            continue
        liked = batch.filter(batch["place"].is_null())
        user_ids, movie_ids, weights, targets = (
            liked[name].to_numpy()
            for name in ("user_id", "movie_id", "weight", "target")
        )
        liked_factors, rec_factors = (
            as_matrix(rows["features"], rank) for rows in (liked, recs)
        )
        rec_users, rec_starts, rec_counts = np.unique(
            recs["user_id"], return_index=True, return_counts=True
        )
        liked_starts = user_ids.searchsorted(rec_users)
        positions = np.arange(rec_counts.max())
        contributor_ids = np.empty(len(recs), np.int64)
        contributions = np.empty(len(recs))
        for runs, cells in batch_runs_by_size(
            liked_starts, user_ids.searchsorted(rec_users, "right") - liked_starts
        ):
            # Pad shorter recommendation lists by repeating their last movie.
            rec_idx = rec_starts[runs, None] + np.minimum(
                positions, rec_counts[runs, None] - 1
            )
            vectors = liked_factors[cells]
            is_valid = cells >= 0
            systems = (
                vectors * (weights[cells] * is_valid)[..., None]
            ).mT @ vectors + shared
            solutions = np.linalg.solve(systems, rec_factors[rec_idx].mT)
            terms = solutions.mT @ vectors.mT * targets[cells][:, None]
            top_idx = np.where(
                is_valid[:, None], terms.round(DECIMALS), -np.inf
            ).argmax(axis=2)
            contributor_ids[rec_idx] = movie_ids[liked_starts[runs, None] + top_idx]
            contributions[rec_idx] = np.take_along_axis(
                terms, top_idx[..., None], axis=2
            )[..., 0]
        explained = recs.select(["user_id", "place", "movie_id", "score"])
        explained = explained.append_column("because_movie_id", contributor_ids)
        yield explained.append_column("contribution", contributions)
