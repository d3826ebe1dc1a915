from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tasteloom import session
from tasteloom.model import FactorModel
from tasteloom.operators import implicit, traits
from tasteloom.operators.matrix import filter_implicit_feedback
from tasteloom.plans import recommendations as jobs
from tasteloom.plans.inputs import read_triples
from tasteloom.plans.shared_sql import FAVOURITES_CTE
from tasteloom.sources.models import load_model
from tasteloom.sources.storage import create_small_df
from tasteloom.sources.stored import StoredTable
from tasteloom.sources.tables import SCHEMAS
from tests import dense
from tests.sample_data import HOT_USER, write_tables
from tests.support import (
    assert_same_rows,
    assert_same_vectors,
    get_plan,
    collect_rows,
    run_sql,
    collect_vectors_by_id,
)


@pytest.fixture(scope="module")
def titles(odd):
    return {movie_id: title for movie_id, title, _ in odd["movies"]}


@pytest.fixture(scope="module")
def favourites(odd_dir):
    movies_by_request = defaultdict(set)
    for request_id, movie_id, _ in collect_rows(
        run_sql(odd_dir, f"WITH {FAVOURITES_CTE} FROM favourites")
    ):
        movies_by_request[request_id].add(movie_id)
    return movies_by_request


@pytest.fixture(scope="module")
def rated(odd):
    movies_by_user = defaultdict(set)
    for user_id, movie_id, *_ in odd["ratings"]:
        movies_by_user[user_id].add(movie_id)
    return movies_by_user


def expected_recommendations(vectors, movies, excluded, titles, count, decimals=12):
    """Return the top (key, place, movie_id, title, score) rows by scoring every candidate movie."""
    return [
        (key, rank, movie_id, titles[movie_id], score)
        for key, vector in vectors.items()
        for rank, movie_id, score in dense.top_k(
            vector,
            {m: movies[m] for m in movies.keys() & titles.keys() - excluded[key]},
            count,
            decimals,
        )
    ]


def load_vectors(spark, output_dir):
    model = load_model(spark, f"{output_dir}/model")
    return collect_vectors_by_id(model.users, "user_id"), collect_vectors_by_id(
        model.movies, "movie_id"
    )


def test_literal_matching_does_not_expand_wildcards(spark, odd, odd_dir, titles):
    expected = {
        (request_id, movie_id)
        for request_id, _, fragments, _ in odd["favourite_requests"]
        for fragment in fragments or []
        for movie_id, title in titles.items()
        if None not in (fragment, title) and fragment in title
    }
    result = jobs.match_favourite_titles(spark, odd_dir, literal=True)
    assert_same_rows(
        collect_rows(result.select("request_id", "movie_id")), list(expected)
    )


def test_wildcard_matching_avoids_catastrophic_backtracking(spark, tmp_path):
    tables = {
        "movies": [(1, "a" * 20_000, None), (2, "a" * 20_000 + "b", None)],
        "favourite_requests": [(1, None, ["a%" * 40 + "b"], None)],
    }
    result = jobs.match_favourite_titles(spark, write_tables(tmp_path, tables))
    assert collect_rows(result.select("movie_id")) == [(2,)]


def test_known_user_recommendations_can_exclude_rated_movies(
    spark, odd, odd_dir, titles, favourites, rated
):
    users = dense.to_vectors(odd["user_factors"])
    user_by_request = {
        request[0]: request[1]
        for request in odd["favourite_requests"]
        if request[1] in users
    }
    vectors = {
        request_id: users[user_id] for request_id, user_id in user_by_request.items()
    }
    excluded = {
        key: favourites[key] | rated[user_id]
        for key, user_id in user_by_request.items()
    }
    expected = expected_recommendations(
        vectors, dense.to_vectors(odd["movie_factors"]), excluded, titles, 3
    )
    result = jobs.recommend_known_users(spark, odd_dir, count=3, exclude_rated=True)
    assert_same_rows(collect_rows(result.drop("user_id")), expected)


def test_new_user_recommendations_are_diverse_and_highly_rated(spark, medium_dir):
    recommendations = jobs.recommend_new_users(spark, medium_dir).toPandas()
    ratings = read_triples(spark, medium_dir).toPandas()
    movie_means = ratings.groupby("movie_id").rating.mean()
    assert recommendations.movie_id.map(movie_means).mean() > ratings.rating.mean()
    movies_by_request = recommendations.groupby("request_id").movie_id.agg(frozenset)
    assert movies_by_request.nunique() > len(movies_by_request) / 2


def test_new_users_without_refit_match_dense_reference(
    spark, odd, odd_dir, titles, favourites
):
    movies = dense.to_vectors(odd["movie_factors"])
    max_rating = max(rating for *_, rating in dense.triples(odd["ratings"]))
    new_user_requests = {
        request[0] for request in odd["favourite_requests"] if request[1] is None
    }
    seed_ratings = [
        (key, movie_id, max_rating)
        for key in new_user_requests
        for movie_id in favourites[key]
    ]
    vectors = dense.solve_explicit_side(seed_ratings, movies, reg=0.05)
    expected = expected_recommendations(
        vectors, movies, favourites, titles, 5, decimals=6
    )
    assert_same_rows(
        collect_rows(jobs.recommend_new_users_without_refit(spark, odd_dir)), expected
    )


@pytest.mark.parametrize(
    ("user_id", "job"),
    [
        (HOT_USER, jobs.recommend_known_users),
        (None, jobs.recommend_new_users_without_refit),
    ],
)
def test_single_user_recommendations_match_batch_results(
    spark, odd, odd_dir, user_id, job
):
    request_id, _, fragments, _ = next(
        r for r in odd["favourite_requests"] if r[1] == user_id
    )
    single_df = jobs.recommend_for_one(
        spark, odd_dir, favourites=fragments, user_id=user_id, count=4
    )
    batch_df = job(spark, odd_dir, count=4).where(col("request_id") == request_id)
    single_rows = collect_rows(single_df)
    assert [rank for rank, *_ in single_rows] == [1, 2, 3, 4]
    assert_same_rows(single_rows, collect_rows(batch_df.select(*single_df.columns)))


def test_new_user_with_unmatched_favourites_raises(spark, odd_dir):
    with pytest.raises(ValueError, match="no title matches"):
        jobs.recommend_for_one(spark, odd_dir, favourites=["no such title"])


def test_new_user_recommendations_are_empty_without_valid_ratings(spark, odd, tmp_path):
    data_dir = write_tables(
        tmp_path, odd | {"ratings": [(1, None, 5.0, None), (1, 2, None, None)]}
    )
    assert jobs.recommend_new_users_without_refit(spark, data_dir).isEmpty()
    assert jobs.recommend_new_users(spark, data_dir, sweeps=1).isEmpty()


def test_published_recommendations_overwrite_previous_run(spark, odd_dir, tmp_path):
    jobs.recommend_all_users(spark, odd_dir, count=5, output_dir=str(tmp_path))
    latest = jobs.recommend_all_users(spark, odd_dir, count=2, output_dir=str(tmp_path))
    published = StoredTable(spark, f"{tmp_path}/user_lists").read()
    assert published.agg(F.max("place")).first()[0] == 2
    assert_same_rows(collect_rows(published), collect_rows(latest))


def test_implicit_recommendations_are_top_unrated_movies_from_saved_model(
    spark, odd_dir, titles, rated, tmp_path
):
    result = jobs.implicit_train_and_recommend(
        spark, odd_dir, sweeps=2, output_dir=str(tmp_path)
    )
    expected = expected_recommendations(
        *load_vectors(spark, tmp_path), rated, titles, 10
    )
    assert_same_rows(collect_rows(result), expected)


def test_derives_traits_from_viewing_history(spark):
    evening = expr("TIMESTAMP_NTZ '2022-05-01 21:00:00'")
    rows = [(1, 10, 5.0), (1, 20, 3.0), (2, 20, 1.0), (2, 99, 1.0), (3, 10, None)]
    ratings = create_small_df(
        spark, rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
    )
    ratings = ratings.withColumn("rated_at", when(col("user_id") == 1, evening))
    movies = create_small_df(
        spark, [(10, "A", "War"), (20, "B", "Noir|Drama")], SCHEMAS["movies"]
    )
    expected = [
        *(
            (1, trait)
            for trait in ("genre:War", "stars:4", "since:2022", "time:evening")
        ),
        *((2, trait) for trait in ("genre:Drama", "stars:1")),
    ]
    assert_same_rows(
        collect_rows(traits.derive_viewing_traits(ratings, movies)), expected
    )


def test_trait_aggregation_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10_000)
    ratings = spark.range(100_000).selectExpr(
        "IF(id < 50000, 0, id % 1000) AS user_id",
        "IF(id % 7 = 0, 10L, 20L) AS movie_id",
        "IF(id % 7 = 0, 5D, 2D) AS rating",
        "make_timestamp_ntz(2021 + id % 3, 5, 1, IF(id % 7 = 0, 3, 21), 0, 0) AS rated_at",
    )
    movies = create_small_df(
        spark, [(10, "A", "War"), (20, "B", "Noir|Drama")], SCHEMAS["movies"]
    )
    result = traits.derive_viewing_traits(ratings, movies)
    shuffles = [
        line for line in get_plan(result).splitlines() if "hashpartitioning" in line
    ]
    assert any(", 16)" in line for line in shuffles) and not any(
        "genre" in s for s in shuffles
    )
    expected_traits = ("genre:Drama", "stars:2", "since:2021", "time:evening")
    assert_same_rows(
        collect_rows(result),
        [(user, trait) for user in range(1000) for trait in expected_traits],
    )


def test_peer_influence_decreases_with_rating_count(spark):
    vectors = [(1, [4.0, 0.0]), (2, [0.0, 4.0]), (3, [1.0, 1.0])]
    users = create_small_df(spark, vectors, SCHEMAS["user_factors"])
    activity = create_small_df(
        spark, [(1, 2), (2, 198), (3, 5)], "user_id BIGINT, rating_rows BIGINT"
    )
    trait_rows = [
        (1, "age:20"),
        (2, "age:20"),
        (2, "age:20"),
        (4, "age:20"),
        (5, "age:90"),
        (None, "x"),
    ]
    user_traits = create_small_df(spark, trait_rows, "user_id BIGINT, trait STRING")
    model = FactorModel(users, users, 2)
    blended = traits.blend_with_peers(model, user_traits, activity, peer_weight=2)
    expected = {1: [3.0, 1.0], 2: [0.02, 3.98], 3: [1.0, 1.0], 4: [2.0, 2.0]}
    assert_same_vectors(
        collect_vectors_by_id(blended.users, "user_id"),
        dense.to_vectors(expected.items()),
    )


def test_supplied_traits_enable_cold_start_recommendations(
    spark, odd_dir, titles, rated, tmp_path
):
    new_user_id, path = 31_337, f"{tmp_path}/traits"
    trait_rows = [(1, "age:20"), (2, "age:20"), (new_user_id, "age:20")]
    create_small_df(spark, trait_rows, "user_id BIGINT, trait STRING").write.parquet(
        path
    )
    result = jobs.recommend_from_user_details(
        spark, odd_dir, traits_path=path, sweeps=2, output_dir=str(tmp_path)
    )
    users, movies = load_vectors(spark, tmp_path)
    assert np.any(users[new_user_id])
    assert_same_rows(
        collect_rows(result), expected_recommendations(users, movies, rated, titles, 10)
    )
