import numpy as np
import pytest

from tasteloom.functions.draws import uniform_vector
from tasteloom.operators.als import blocks
from tasteloom.operators.als.trainer import Objective
from tests import dense
from tests.support import (
    assert_same_vectors,
    collect_rows,
    collect_vectors_by_id,
)


def dense_fit(train, rank, reg, iterations, seed):
    movie_ids = train.select("movie_id").distinct()
    initial_factors = movie_ids.withColumn(
        "features", uniform_vector(seed, "movie_id", rank, 1.0)
    )
    return dense.run_explicit_sweeps(
        collect_rows(train),
        collect_vectors_by_id(initial_factors, "movie_id"),
        reg,
        iterations,
    )


def test_unit_weights_skip_scaling_and_padding_has_no_effect():
    users = np.array([(1, 8, 0), (2, 9, 0)], blocks.USER_DTYPE)
    cells = np.array([(n % 9, 1.0, n / 4) for n in range(17)], blocks.CELL_DTYPE)
    block = blocks.UserBlock({"users": users.tobytes(), "cells": cells.tobytes()})
    assert all(batch.roots is None for batch in block.by_movie(np.full(9, True))[1])

    movie_factors = np.random.default_rng(0).random((9, 3))
    ratings = [(1 + (n >= 8), n % 9, n / 4) for n in range(17)]
    user_factors = dict(
        zip((1, 2), block.solve_users(movie_factors, Objective(3, 0.1)))
    )
    assert_same_vectors(
        user_factors,
        dense.solve_explicit_side(ratings, dict(enumerate(movie_factors)), reg=0.1),
    )


@pytest.mark.parametrize(("rank", "reg"), [(0, 0.1), (2, 0.0)])
def test_objective_rejects_zero_rank_or_regularisation(rank, reg):
    with pytest.raises(ValueError, match="must be positive"):
        Objective(rank, reg)
