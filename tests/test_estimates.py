"""Test that approximate results are within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform, when

from tasteloom.functions import direction_index, selection
from tasteloom.operators import neighbours, sketches, top_lists
from tasteloom.plans import estimates, evaluation, evaluation_sql
from tasteloom.plans.shared_sql import CATALOGUE_FACTORS_CTE
from tasteloom.sources.storage import create_small_df
from tasteloom.sources.tables import SCHEMAS, read_table
from tests import dense
from tests.support import (
    computed_tables,
    count_jobs,
    get_plan,
    collect_rows,
    run_sql,
    session_setting,
    collect_vectors_by_id,
)

EXACT_COUNTS = """
SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
       count(DISTINCT (user_id, movie_id))
FROM (SELECT *, unnest([strftime(rated_at, '%Y-%m'), 'all']) AS period FROM ratings)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND period IS NOT NULL GROUP BY period
"""

EXACT_OVERLAPS = """
WITH audience AS (
    SELECT DISTINCT user_id, unnest(string_split(genres, '|')) AS genre
    FROM ratings JOIN movies USING (movie_id) WHERE user_id IS NOT NULL
),
sets AS (SELECT genre, list(user_id) AS users FROM audience GROUP BY genre)
SELECT a.genre, b.genre, len(list_intersect(a.users, b.users)), greatest(len(a.users), len(b.users))
FROM sets a JOIN sets b ON a.genre <= b.genre
"""


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_dataset_counts(spark, data_dir):
    estimated = sorted(collect_rows(estimates.approx_dataset_counts(spark, data_dir)))
    for row, exact in zip(
        estimated, sorted(collect_rows(run_sql(data_dir, EXACT_COUNTS))), strict=True
    ):
        assert row[:2] == exact[:2]
        assert row[2:] == pytest.approx(exact[2:], rel=0.05, abs=3)


def test_distinct_counts_ignore_duplicates_and_row_order(spark, medium_dir):
    ratings = read_table(spark, medium_dir, "ratings")
    expected = sketches.dataset_counts(ratings).drop("rating_rows")
    actual = sketches.dataset_counts(ratings.union(ratings).repartition(5)).drop(
        "rating_rows"
    )
    assert sorted(collect_rows(expected)) == sorted(collect_rows(actual))


def test_genre_audiences(spark, data_dir):
    estimated = sorted(collect_rows(estimates.approx_genre_audience(spark, data_dir)))
    exact = sorted(collect_rows(run_sql(data_dir, EXACT_OVERLAPS)))
    for row, (*genres, overlap, max_size) in zip(estimated, exact, strict=True):
        assert row == (*genres, pytest.approx(overlap, abs=max(3, 0.05 * max_size)))


def test_error_quantiles(spark, data_dir):
    scored = run_sql(data_dir, evaluation_sql.SCORE_RATED_PAIRS).to_pandas()
    errors = (scored.rating - scored.score).abs()
    rows = sorted(collect_rows(estimates.approx_error_quantiles(spark, data_dir)))
    assert [row[:2] for row in rows] == [
        (level, len(errors)) for level in (25, 50, 75, 90, 99)
    ]
    for level, _, estimate in rows:
        assert 100 * (errors < estimate).mean() <= level + 0.1
        assert 100 * (errors <= estimate).mean() >= level - 0.1


def test_most_rated_movies(spark, data_dir):
    sql = (
        "SELECT movie_id, count(*) FROM ratings WHERE movie_id IS NOT NULL GROUP BY ALL"
    )
    exact = dict(collect_rows(run_sql(data_dir, sql)))
    total = sum(exact.values())
    with computed_tables() as tables:
        estimated = dict(
            collect_rows(
                estimates.approx_most_rated_movies(spark, data_dir).drop("title")
            )
        )
    assert not any("Arrow" in get_plan(table) for table in tables)
    assert estimated.keys() >= {
        movie for movie, count in exact.items() if count >= 0.002 * total
    }
    for movie, count in estimated.items():
        assert exact[movie] >= 0.001 * total >= abs(count - exact[movie])


def test_global_ndcg(spark, data_dir):
    (exact,) = run_sql(data_dir, evaluation_sql.GLOBAL_NDCG).to_pylist()
    expected = (exact["scored_rows"], pytest.approx(exact["ndcg"], abs=1e-4))
    assert collect_rows(estimates.approx_global_ndcg(spark, data_dir)) == [expected]


def test_approx_global_ndcg_runs_fewer_spark_jobs_than_exact(spark, medium_dir):
    approx_jobs = count_jobs(
        spark, lambda: estimates.approx_global_ndcg(spark, medium_dir).collect()
    )
    exact_jobs = count_jobs(
        spark, lambda: evaluation.global_ndcg(spark, medium_dir).collect()
    )
    assert approx_jobs <= 0.6 * exact_jobs


def test_estimates_handle_empty_input(spark, empty_dir):
    assert collect_rows(estimates.approx_dataset_counts(spark, empty_dir)) == [
        ("all", 0, 0, 0, 0)
    ]
    assert collect_rows(estimates.approx_global_ndcg(spark, empty_dir)) == [(0, None)]
    quantiles = estimates.approx_error_quantiles(spark, empty_dir, percent_levels=[50])
    assert collect_rows(quantiles) == [(50, 0, None)]
    assert estimates.approx_genre_audience(spark, empty_dir).isEmpty()
    assert estimates.approx_most_rated_movies(spark, empty_dir).isEmpty()
    assert estimates.approx_recommend_all_users(spark, empty_dir).isEmpty()
    assert estimates.approx_similar_users(spark, empty_dir).isEmpty()


def hit_rate(top_k_df, query_ids, item_ids, scores, decimals):
    """Validate (query, place, item, score) rows against the full score matrix.

    A score of -inf marks an excluded pair. Returns the fraction of rows in the exact top 10,
    including ties.
    """
    pdf = (
        top_k_df.toDF("query", "place", "item", "score")
        .toPandas()
        .sort_values(["query", "place"])
    )
    rows = query_ids.searchsorted(pdf["query"])
    columns = item_ids.searchsorted(pdf.item)
    lengths = np.isfinite(scores).sum(axis=1).clip(max=10)
    assert list(pdf.place) == [
        rank for length in lengths for rank in range(1, length + 1)
    ]
    assert not pdf.duplicated(["query", "item"]).any()
    np.testing.assert_allclose(pdf.score, scores[rows, columns], atol=1e-12)
    order = np.lexsort((pdf.item, -pdf.score.round(decimals), pdf["query"]))
    assert (order == np.arange(len(pdf))).all()
    cutoffs = np.sort(scores, axis=1)[:, -min(10, scores.shape[1])].round(decimals)
    return np.mean(scores[rows, columns].round(decimals) >= cutoffs[rows])


def as_arrays(vectors):
    ids = np.array(sorted(vectors))
    return ids, np.array([vectors[key] for key in ids])


def neighbour_hit_rate(top_k_df, vectors):
    ids, matrix = as_arrays(
        {key: vector for key, vector in vectors.items() if vector.any()}
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = matrix @ matrix.T
    np.fill_diagonal(similarities, -np.inf)
    return hit_rate(top_k_df, ids, ids, similarities, decimals=9)


def test_approx_recommendations_meet_minimum_hit_rate(spark, data_dir):
    user_ids, users = as_arrays(
        dense.to_vectors(collect_rows(run_sql(data_dir, "FROM user_factors")))
    )
    candidates = collect_rows(
        run_sql(data_dir, f"WITH {CATALOGUE_FACTORS_CTE} FROM offered")
    )
    movie_ids, movies = as_arrays(dense.to_vectors(candidates))
    pairs_sql = (
        "FROM ratings JOIN offered USING (movie_id) JOIN user_factors USING (user_id)"
    )
    rated = run_sql(data_dir, f"WITH {CATALOGUE_FACTORS_CTE} {pairs_sql}")
    excluded = user_ids.searchsorted(rated["user_id"]), movie_ids.searchsorted(
        rated["movie_id"]
    )
    scores = users @ movies.T
    scores[excluded] = -np.inf
    top_k_df = estimates.approx_recommend_all_users(spark, data_dir)
    assert hit_rate(top_k_df, user_ids, movie_ids, scores, decimals=12) >= 0.9


def test_index_scores_under_a_quarter_of_all_pairs(medium_dir, monkeypatch):
    users, movies = (
        as_arrays(
            dense.to_vectors(collect_rows(run_sql(medium_dir, f"FROM {side}_factors")))
        )[1]
        for side in ("user", "movie")
    )
    pair_counts = []

    def score_chunks_spy(left, right):
        pair_counts.append(len(left) * len(right))
        return selection.score_chunks(left, right)

    monkeypatch.setattr(direction_index, "score_chunks", score_chunks_spy)
    index = direction_index.DirectionIndex(movies)
    index.best(users, 10, selection.NO_EXCLUSIONS, top_lists.SHORTLIST_DEPTH)
    assert sum(pair_counts) < len(users) * len(movies) / 4


def test_approx_recommendations_differ_from_exhaustive_search(spark, medium_dir):
    def recommend(**options):
        return set(
            collect_rows(
                estimates.approx_recommend_all_users(spark, medium_dir, **options)
            )
        )

    assert recommend() != recommend(depth=10**6)


@pytest.mark.parametrize(("tables", "most"), [("small_dir", 0.75), ("medium_dir", 0.5)])
def test_similar_users_avoids_all_pairs_comparison(
    spark, request, monkeypatch, tables, most
):
    data_dir = request.getfixturevalue(tables)
    search = neighbours._search_regions
    pair_counts = []

    def search_spy(points, *args):
        pair_counts.append(
            points.where("NOT is_member").agg(F.sum("members")).first()[0]
        )
        return search(points, *args)

    monkeypatch.setattr(neighbours, "_search_regions", search_spy)
    vectors = collect_vectors_by_id(
        read_table(spark, data_dir, "user_factors"), "user_id"
    )
    assert (
        neighbour_hit_rate(estimates.approx_similar_users(spark, data_dir), vectors)
        >= 0.9
    )
    assert 0 < sum(pair_counts) < most * len(vectors) ** 2


@pytest.mark.parametrize(
    "job", [estimates.approx_recommend_all_users, estimates.approx_similar_users]
)
def test_top_k_results_are_independent_of_partition_count(spark, medium_dir, job):
    expected = sorted(collect_rows(job(spark, medium_dir)))
    with session_setting(spark, "spark.sql.shuffle.partitions", 50):
        assert sorted(collect_rows(job(spark, medium_dir))) == expected


def test_similar_users(spark, data_dir):
    vectors = collect_vectors_by_id(
        read_table(spark, data_dir, "user_factors"), "user_id"
    )
    assert (
        neighbour_hit_rate(estimates.approx_similar_users(spark, data_dir), vectors)
        >= 0.9
    )


def test_similar_users_with_deep_tree_and_duplicate_vectors(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(neighbours, "MOST_BRANCHES", 6)
    monkeypatch.setattr(neighbours, "ROWS_PER_SLICE", 150)
    users = read_table(spark, medium_dir, "user_factors")
    features = when(col("user_id") % 3 == 0, lit([0.5] * 8)).otherwise(col("features"))
    users = users.withColumn("features", features)
    top_k_df = neighbours.find_nearest_users(users, rank=8, count=10, region_size=100)
    assert neighbour_hit_rate(top_k_df, collect_vectors_by_id(users, "user_id")) >= 0.9


def test_smaller_regions_do_not_increase_shuffled_rows(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_BRANCHES", 6)
    users = read_table(spark, medium_dir, "user_factors")
    search = neighbours._search_regions
    results = []
    monkeypatch.setattr(
        neighbours,
        "_search_regions",
        lambda *args: results.append(search(*args)) or results[-1],
    )
    neighbours.find_nearest_users(users, rank=8, count=10)
    top_k_df = neighbours.find_nearest_users(users, rank=8, count=10, region_size=100)
    assert results[1].count() == results[0].count()
    assert neighbour_hit_rate(top_k_df, collect_vectors_by_id(users, "user_id")) >= 0.9


def test_dense_user_cluster_is_split_into_bounded_regions(spark, medium_dir):
    users = read_table(spark, medium_dir, "user_factors")
    clustered = transform("features", lambda x: 1 + x * 1e-5)
    features = when(users.user_id % 2 == 0, clustered).otherwise(users.features)
    users = users.withColumn("features", features)
    points = neighbours.assign_regions(
        users, rank=8, count=10, reach=0.5, region_size=150
    )
    assert points.agg(F.max("members")).first()[0] <= neighbours.CROWDING_FACTOR * 150


def test_similarity_is_scale_invariant_at_extreme_magnitudes(spark):
    rows = [(1, [1e-200, 0.0]), (2, [1e200, 0.0]), (3, [0.0, 0.0])]
    top_k_df = neighbours.find_nearest_users(
        create_small_df(spark, rows, SCHEMAS["user_factors"]), 2, 10
    )
    assert sorted(collect_rows(top_k_df)) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
