"""Performance tests that bound scans, shuffles, row counts, broadcasts and scratch tables."""

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from tasteloom.operators.joins import fits_broadcast
from tasteloom.plans import evaluation, implicit_training, recommendations
from tasteloom.sources.tables import read_table, table_path
from tasteloom.streaming import ratings, requests
from tests.sample_data import HOT_USER, arrow_table, write_tables
from tests.support import (
    WRITE_METHODS,
    computed_tables,
    get_final_plan,
    get_plan,
    scratch_tables,
    watching,
    without_broadcasts,
)


@pytest.fixture
def broadcasts(monkeypatch) -> list:
    """Record the values passed to `SparkContext.broadcast` during a test."""
    values, original = [], SparkContext.broadcast
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: values.append(args[1]) or original(*args),
    )
    return values


def max_rows_per_step(spark, action) -> int:
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    prior_executions = status_store.executionsList()
    first_execution_id = (
        prior_executions.last().executionId() + 1 if prior_executions.size() else 0
    )
    action()
    listener_bus.waitUntilEmpty()
    row_counts = []
    for execution_id in range(
        first_execution_id, status_store.executionsList().last().executionId() + 1
    ):
        metrics = status_store.execution(execution_id).get().metrics().mkString(";")
        metric_values = status_store.executionMetrics(execution_id).mkString(
            ";", ";", ";"
        )
        for accumulator_id in re.findall(r"number of output rows,(\d+)", metrics):
            row_counts += re.findall(rf";{accumulator_id} -> ([\d,]+);", metric_values)
    return max(int(count.replace(",", "")) for count in row_counts)


@pytest.mark.parametrize(
    "job",
    [
        recommendations.request_candidates,
        recommendations.recommend_known_users,
        recommendations.recommend_new_users_without_refit,
        recommendations.similar_to_favourites,
        requests.stream_request_recommendations,
    ],
)
def test_requests_matching_every_title_avoid_join_explosion(spark, tmp_path, job):
    request_rows = [
        (n, n % 2 or None, [f"Film {n}" if n % 3 else ""], datetime(2024, 1, 1))
        for n in range(300)
    ]
    tables = {
        "movies": [(n, f"Film {n}", None) for n in range(1000)],
        "movie_factors": [(n, [n % 7 + 1.0, n % 11.0] * 4) for n in range(1000)],
        "user_factors": [(1, [1.0] * 8)],
        "ratings": [(1, 1, 5.0, None)],
        "favourite_requests": request_rows,
    }
    data_dir = write_tables(tmp_path, tables)
    assert (
        max_rows_per_step(spark, lambda: job(spark, data_dir).collect())
        <= 10 * 300 + 1000
    )


@pytest.mark.parametrize(
    ("job", "streamed", "row"),
    [
        (
            requests.stream_request_recommendations,
            "favourite_requests",
            (HOT_USER, ["a"]),
        ),
        (ratings.stream_daily_model_error, "ratings", (1, 4.0)),
    ],
)
def test_micro_batches_reuse_setup_and_clean_up_scratch_tables(
    spark, odd, tmp_path, broadcasts, job, streamed, row
):
    for name in ("movies", "user_factors", "movie_factors"):
        pq.write_table(arrow_table(name, odd[name]), table_path(str(tmp_path), name))
    source_dir = Path(table_path(str(tmp_path), streamed))
    source_dir.mkdir()
    for n in range(10):
        pq.write_table(
            arrow_table(streamed, [(n, *row, datetime(2024, 1, 1))]),
            source_dir / f"{n}.pq",
        )

    scratch_before = scratch_tables(spark)
    scratch_counts = []
    with (
        watching(
            *WRITE_METHODS,
            observe=lambda _: scratch_counts.append(
                len(scratch_tables(spark) - scratch_before)
            ),
        ),
        computed_tables() as tables,
    ):
        job(spark, str(tmp_path), batch_bytes=1)
    assert (
        len(scratch_counts) >= 10
        and max(scratch_counts) <= 1
        and scratch_tables(spark) <= scratch_before
    )
    assert len(tables) - len(scratch_counts) <= 4 and len(broadcasts) <= 1


def test_scoring_with_many_users_probes_the_ratings_once(spark, large_dir):
    with without_broadcasts(spark, limit=900_000), computed_tables() as tables:
        evaluation.model_rmse(spark, large_dir).collect()
    plans = [get_final_plan(table) for table in tables]
    assert (
        len(re.findall(r"FileScan parquet \[user_id#\w+(,movie_id|\])", "".join(plans)))
        == 2
    )


def test_fits_broadcast_skips_scan_when_file_size_exceeds_limit(spark, medium_dir):
    with without_broadcasts(spark), computed_tables() as tables:
        assert not fits_broadcast(
            read_table(spark, medium_dir, "user_factors").drop("user_id")
        )
    assert not tables


@pytest.mark.parametrize(
    "job", ["implicit_fit", "implicit_user_update", "implicit_movie_update"]
)
def test_implicit_training_shuffles_the_ratings_once(spark, odd_dir, job):
    options = {"sweeps": 1} if job == "implicit_fit" else {}
    persisted_plans = []
    with watching(
        (type(spark.range(0)), "persist"),
        observe=lambda df: persisted_plans.append(get_plan(df)),
    ):
        result = getattr(implicit_training, job)(spark, odd_dir, **options)
    (plan,) = persisted_plans or [get_plan(result)]
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(user_id#\w+, \d+\), REPARTITION", plan
            )
        )
        == 1
    )
    # Only rows for the few hot users are pre-aggregated by (user_id, movie_id).
    pair_shuffles = re.findall(r"hashpartitioning\(user_id#\w+, movie_id", plan)
    assert len(pair_shuffles) == plan.count("LeftSemi")
