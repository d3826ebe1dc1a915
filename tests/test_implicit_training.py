from contextlib import nullcontext

import numpy as np
import pytest
from tasteloom.operators.score_matrix import percentile_ranks
from tasteloom.plans import implicit_training as jobs
from tasteloom.plans.inputs import read_feedback
from tasteloom.sources.models import load_model
from tasteloom.sources.storage import HadoopFileSystem
from tests import dense
from tests.sample_data import ZERO_RATER
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    assert_same_vectors,
    collect_rows,
    collect_user_and_movie_vectors,
    stop_at_call,
    collect_vectors_by_id,
    without_broadcasts,
)


@pytest.fixture(scope="module")
def matrix(odd):
    return dense.ImplicitMatrix(odd["ratings"])


@pytest.fixture(scope="module")
def stored(odd, matrix):
    users = dense.vectors_or_zeros(
        matrix.user_ids, dense.to_vectors(odd["user_factors"])
    )
    return users, dense.vectors_or_zeros(
        matrix.movie_ids, dense.to_vectors(odd["movie_factors"])
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_each_factor_update_minimises_dense_loss(
    spark, odd_dir, matrix, stored, broadcast
):
    with nullcontext() if broadcast else without_broadcasts(spark):
        users = collect_vectors_by_id(
            jobs.implicit_user_update(spark, odd_dir), "user_id"
        )
        movies = collect_vectors_by_id(
            jobs.implicit_movie_update(spark, odd_dir), "movie_id"
        )
    assert_same_vectors(users, matrix.best_users(stored[1]))
    assert_same_vectors(movies, matrix.best_movies(stored[0]))
    assert not users[ZERO_RATER].any()


def test_initial_factors_are_independent_and_uniform(spark, medium_dir):
    users, movies = collect_user_and_movie_vectors(
        jobs.implicit_start_factors(spark, medium_dir)
    )
    assert users.keys() & movies.keys()
    factors = np.array([*users.values(), *movies.values()])
    assert factors.shape[1] == 20 and 0 <= factors.min() and factors.max() < 0.01
    assert len(np.unique(factors, axis=0)) == len(factors)
    sampling_error = 1 / np.sqrt(len(factors))
    uniform_quantiles = np.linspace(0, 1, len(factors))[:, None]
    assert (
        np.abs(np.sort(factors, axis=0) / 0.01 - uniform_quantiles).max()
        < 3 * sampling_error
    )
    assert np.abs(np.corrcoef(factors.T) - np.eye(20)).max() < 6 * sampling_error


def test_fit_matches_dense_als_with_same_initial_factors(spark, odd_dir, matrix):
    initial_factors = collect_user_and_movie_vectors(
        jobs.implicit_start_factors(spark, odd_dir)
    )
    *expected, _ = matrix.train(*initial_factors, sweeps=3)
    for factors, expected_factors in zip(
        collect_user_and_movie_vectors(jobs.implicit_fit(spark, odd_dir, sweeps=3)),
        expected,
    ):
        assert_same_vectors(factors, expected_factors)


def test_training_resumes_after_mid_iteration_crash(
    spark, odd_dir, matrix, stored, tmp_path
):
    def run():
        return jobs.implicit_resume_training(
            spark, odd_dir, sweeps=4, output_dir=str(tmp_path)
        )

    with stop_at_call(HadoopFileSystem, "write_text", 3), pytest.raises(SimulatedCrash):
        run()
    # Resuming should write only the two missing checkpoints; a completed run should write none.
    with stop_at_call(HadoopFileSystem, "write_text", 3):
        resumed = collect_rows(run())
    with stop_at_call(HadoopFileSystem, "write_text", 1):
        assert collect_rows(run()) == resumed

    users, movies, expected = matrix.train(*stored, sweeps=4)
    assert_same_rows(resumed, expected)
    model = load_model(spark, f"{tmp_path}/model")
    assert_same_vectors(collect_vectors_by_id(model.users, "user_id"), users)
    assert_same_vectors(collect_vectors_by_id(model.movies, "movie_id"), movies)


def test_losses_match_dense_reference_without_broadcast(spark, odd_dir, matrix, stored):
    with without_broadcasts(spark):
        history = jobs.implicit_resume_training(spark, odd_dir, sweeps=1)
    assert_same_rows(collect_rows(history), matrix.train(*stored, sweeps=1)[2])


def test_empty_matrix_has_zero_loss(spark, empty_dir):
    history = jobs.implicit_resume_training(spark, empty_dir, sweeps=1)
    assert collect_rows(history) == [(0, 0, 0, 0, 0), (1, 0, 0, 0, 0)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_percentile_rank_is_fraction_of_higher_scoring_movies(
    spark, odd, odd_dir, broadcast
):
    users = dense.to_vectors(odd["user_factors"])
    movies = dense.to_vectors(odd["movie_factors"])
    pairs = read_feedback(spark, odd_dir).cells.select("user_id", "movie_id")
    expected = []
    for user, movie in collect_rows(pairs):
        if user in users and movie in movies:
            score = users[user] @ movies[movie]
            percentile_rank = np.mean(
                [users[user] @ vector > score for vector in movies.values()]
            )
            expected.append((user, movie, score, percentile_rank))
        else:
            expected.append((user, movie, None, None))
    with nullcontext() if broadcast else without_broadcasts(spark):
        assert_same_rows(
            collect_rows(percentile_ranks(pairs, load_model(spark, odd_dir))), expected
        )
