"""Test query plans for output schemas, pushdown, column pruning, shuffles and skew handling."""

import inspect
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tasteloom import session
from tasteloom.operators import matrix, quality
from tasteloom.operators.skew import preaggregate_hot_users, find_hot_keys
from tasteloom.plans import (
    evaluation,
    exploration,
)
from tasteloom.sources.tables import read_table
from tests.support import assert_plan_scales, assert_same_rows, get_plan, collect_rows

FEATURES_SCHEMA = "features:array<double>"
PAIR_SCHEMA = "user_id:bigint movie_id:bigint"
RECOMMENDATION_SCHEMA = "place:int movie_id:bigint title:string score:double"


@pytest.fixture
def even(spark):
    return spark.range(200_000).selectExpr(
        "id % 20011 AS user_id", "id % 7 AS movie_id", "(id % 10 + 1) / 2 AS rating"
    )


@pytest.fixture
def lopsided(even):
    """Return skewed ratings in which user 0 has a third of the rows."""
    return even.withColumn("user_id", expr("IF(user_id % 3 = 0, 0, user_id)"))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    assert "PushedFilters: [IsNull(rating)]" in get_plan(
        exploration.null_ratings(spark, odd_dir)
    )
    assert "struct<movie_id:bigint>" in get_plan(
        exploration.unrated_movies(spark, odd_dir)
    )
    assert "rated_at" not in get_plan(evaluation.model_rmse(spark, odd_dir))


def test_scoring_with_small_model_avoids_shuffle(spark, odd_dir):
    assert "hashpartitioning" not in get_plan(
        evaluation.score_rated_pairs(spark, odd_dir)
    )


def shuffle_partition_counts(df) -> list[int]:
    return [
        int(n)
        for n in re.findall(r"hashpartitioning\(.*, (\d+)\), [A-Z]", get_plan(df))
    ]


def test_validation_partitions_scale_with_row_count(
    spark, odd_dir, lopsided, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20_000)
    movie_tables = (
        read_table(spark, odd_dir, name)
        for name in ("movies", "movie_links", "movie_tags")
    )
    report = quality.validate_tables(lopsided, *movie_tables)
    assert shuffle_partition_counts(report).count(16) == 2
    results = {name: counts for name, *counts in collect_rows(report)}
    for check, df in (("row", lopsided), ("pair", lopsided.drop("rating"))):
        assert results[f"ratings_repeated_{check}"] == [
            200_000,
            200_000 - df.distinct().count(),
        ]


def test_preaggregates_only_hot_users_and_preserves_totals(even, lopsided):
    assert find_hot_keys(even, "user_id") is None
    assert [row.user_id for row in find_hot_keys(lopsided, "user_id").collect()] == [0]
    preaggregated = preaggregate_hot_users(lopsided, matrix.PAIR_KEYS)
    assert preaggregated.filter("user_id = 0").count() == 7
    totals = preaggregated.groupBy("user_id").sum("rating_rows", "rating_sum")
    expected = lopsided.groupBy("user_id").agg(count("*"), F.sum("rating"))
    assert_same_rows(collect_rows(totals), collect_rows(expected))


def test_plan_check_rejects_cross_joins_and_unpartitioned_windows(even):
    for unscalable_df in (
        even.crossJoin(even),
        even.selectExpr("rank() OVER (ORDER BY rating)"),
    ):
        with pytest.raises(AssertionError):
            assert_plan_scales(unscalable_df)
