"""Python worker memory during training does not grow with the number of ratings in a task."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tasteloom.operators.als import blocks, stages
from tasteloom.operators.als.trainer import Objective


def peak_bytes(cell_count: int) -> int:
    indices = np.arange(cell_count)
    ones = np.ones(cell_count)
    ids = {"user_id": indices // 10, "movie_id": indices % 50}
    batches = pa.table({**ids, "weight": ones, "target": ones}).to_batches(10_000)
    serialized = (
        blocks._serialize_block(batch, np.arange(50))
        for batch in blocks._rebatch_by_user(batches)
        if batch
    )
    input_blocks = [block.select(["users", "cells"]) for block in serialized]
    tracemalloc.start()
    try:
        broadcast_movie_factors = SimpleNamespace(value=np.ones((50, 4)))
        user_factor_batches = stages.user_vectors(
            input_blocks, Objective(4, 0.1), broadcast_movie_factors
        )
        assert sum(map(len, user_factor_batches)) == cell_count // 10
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_task_memory_does_not_grow_with_rating_count():
    assert peak_bytes(1_200_000) < 1.25 * peak_bytes(300_000)


def repeated_pairs(row_count: int) -> dict[str, np.ndarray]:
    """Return ID columns for three users, where the second repeatedly rates the same 50 movies."""
    indices = np.arange(row_count)
    return {
        "user_id": np.digitize(indices, [7, row_count - 7]),
        "movie_id": indices % 50,
    }


def build_user_blocks(table: pa.Table) -> list[blocks.UserBlock]:
    batches = filter(len, blocks._rebatch_by_user(table.to_batches(10_000)))
    serialized = (blocks._serialize_block(batch, np.arange(50)) for batch in batches)
    return list(
        blocks.read_blocks(
            block.select(["users", "cells", "held_out"]) for block in serialized
        )
    )


@pytest.mark.parametrize("row_count", [520_000, 2_000_000])
def test_duplicate_pairs_keep_block_size_bounded(row_count):
    ids = repeated_pairs(row_count)
    ratings = np.arange(row_count) % 11 / 2
    user_blocks = build_user_blocks(
        pa.table({**ids, "weight": np.ones(row_count), "target": ratings})
    )
    assert (
        max(block.users["cells"].sum() for block in user_blocks)
        <= 2 * blocks.CELLS_PER_BLOCK
    )
    assert [weight for block in user_blocks for weight in block.user_weights] == [
        7,
        row_count - 14,
        7,
    ]

    movie_factors = np.random.default_rng(0).random((50, 4))
    user_factors = np.concatenate(
        [block.solve_users(movie_factors, Objective(4, 0.1)) for block in user_blocks]
    )
    for user_id, vector in enumerate(user_factors):
        user_mask = ids["user_id"] == user_id
        design = movie_factors[ids["movie_id"][user_mask]]
        gram = design.T @ design + 0.1 * len(design) * np.eye(4)
        assert vector == pytest.approx(
            np.linalg.solve(gram, design.T @ ratings[user_mask]), rel=1e-9
        )


def test_held_out_duplicates_keep_block_size_bounded_and_preserve_squared_error():
    ids = repeated_pairs(1_000_000)
    ratings = np.arange(1_000_000) % 11 / 2
    is_test = np.arange(len(ratings)) % 3 == 0
    ones = np.ones(len(ratings))
    train_columns = {"weight": ones, "target": ratings}
    held_out_stats = {
        "rating_rows": ones.astype(int),
        "rating_sum": ratings,
        "scatter": 0 * ones,
    }
    columns = {
        name: pa.array(values, mask=is_test) for name, values in train_columns.items()
    }
    columns |= {
        name: pa.array(values, mask=~is_test) for name, values in held_out_stats.items()
    }
    (block,) = build_user_blocks(pa.table(ids | columns))
    held_out = block.held_out
    counts = block.held_out["rating_rows"]
    assert len(held_out) <= blocks.CELLS_PER_BLOCK and counts.sum() == is_test.sum()

    residuals = held_out["rating_sum"] / counts - held_out["movie"] / 10
    expected = np.sum((ratings - ids["movie_id"] / 10)[is_test] ** 2)
    assert held_out["scatter"].sum() + counts @ residuals**2 == pytest.approx(
        expected, rel=1e-9
    )
