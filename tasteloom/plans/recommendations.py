"""Jobs that generate ranked recommendations for requests, users and movies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tasteloom.model import FactorModel
from tasteloom.operators import (
    explicit,
    implicit,
    recommend,
    similarity,
    top_lists,
    traits,
)
from tasteloom.operators.catalogue import with_titles
from tasteloom.operators.explanations import recommend_with_explanations
from tasteloom.operators.exploration import rows_per_id
from tasteloom.operators.favourites import askers, from_new_users, match_favourites
from tasteloom.operators.matrix import filter_implicit_feedback
from tasteloom.operators.recommend import LIST_LENGTH, NEW_USER_LIST_LENGTH
from tasteloom.plans.inputs import (
    read_catalogue_and_model,
    read_triples,
    build_requests,
)
from tasteloom.sources.models import load_model, model_store
from tasteloom.sources.storage import HadoopFileSystem, output_folder
from tasteloom.sources.stored import publish
from tasteloom.sources.tables import read_table, table_path


def match_favourite_titles(
    spark: SparkSession, data_dir: str, *, literal: bool = False
) -> DataFrame:
    """Resolve the title fragments of every request to catalogue movies.

    Fragments support the SQL LIKE wildcards % and _, unless `literal` is set.
    """
    requests = read_table(spark, data_dir, "favourite_requests")
    movies = read_table(spark, data_dir, "movies")
    return with_titles(match_favourites(requests, movies, literal), movies)


def request_candidates(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Count each request's favourites, its remaining candidates and those the model can score."""
    requests = read_table(spark, data_dir, "favourite_requests")
    movies = read_table(spark, data_dir, "movies")
    model = load_model(spark, model_dir or data_dir)
    return recommend.candidate_counts(requests, model, movies)


def recommend_known_users(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = LIST_LENGTH,
    exclude_rated: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend the top movies for each known-user request, excluding its favourites.

    With `exclude_rated`, movies that the user has already rated are also excluded.
    """
    requests = read_table(spark, data_dir, "favourite_requests").dropna(
        subset="user_id"
    )
    movies = read_table(spark, data_dir, "movies")
    model = load_model(spark, model_dir or data_dir)
    rated = read_table(spark, data_dir, "ratings") if exclude_rated else None
    recs = recommend.KnownUserRecommender(model, movies).lists(requests, count, rated)
    user_recs = recs.join(askers(requests), "request_id")
    return with_titles(
        user_recs.select("request_id", "place", "user_id", "movie_id", "score"), movies
    )


def recommend_known_users_unrated(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend movies for each known-user request, excluding favourites and rated movies."""
    return recommend_known_users(
        spark, data_dir, count=count, exclude_rated=True, model_dir=model_dir
    )


def recommend_new_users(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = NEW_USER_LIST_LENGTH,
    rank: int = explicit.RANK,
    reg: float = explicit.REG,
    sweeps: int = explicit.SWEEPS,
) -> DataFrame:
    """Recommend movies for new users by refitting the model with their favourites added."""
    requests = from_new_users(read_table(spark, data_dir, "favourite_requests"))
    movies = read_table(spark, data_dir, "movies")
    triples = read_triples(spark, data_dir)
    recs = recommend.recommend_for_new_users(
        requests, triples, movies, count, rank, reg, sweeps
    )
    return with_titles(recs, movies)


def recommend_new_users_without_refit(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = NEW_USER_LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend movies for new users from their favourites and the stored movie factors."""
    requests = from_new_users(read_table(spark, data_dir, "favourite_requests"))
    movies = read_table(spark, data_dir, "movies")
    model = load_model(spark, model_dir or data_dir)
    triples = read_triples(spark, data_dir)
    recs = recommend.recommend_for_new_users_without_refit(
        requests, triples, model, movies, count
    )
    return with_titles(recs, movies)


def recommend_for_one(
    spark: SparkSession,
    data_dir: str,
    *,
    favourites: Sequence[str] = (),
    user_id: int | None = None,
    count: int = LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend the top movies for one known user, or for a new user if `user_id` is omitted.

    `favourites` are title fragments. Matching movies are excluded from the results and, for a
    new user, used to infer their preferences.
    """
    movies, model = read_catalogue_and_model(spark, data_dir, model_dir)
    request = build_requests(spark, favourites, [user_id])
    if user_id is not None:
        recs = recommend.KnownUserRecommender(model, movies).lists(request, count)
    elif match_favourites(request, movies).isEmpty():
        raise ValueError(
            f"a new user needs a favourite, but no title matches {list(favourites)}"
        )
    else:
        triples = read_triples(spark, data_dir)
        recs = recommend.recommend_for_new_users_without_refit(
            request, triples, model, movies, count
        )
    return with_titles(recs, movies).drop("request_id").orderBy("place").limit(count)


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = LIST_LENGTH,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish every user's top unrated movies, replacing the previous run's recommendations."""
    model = load_model(spark, model_dir or data_dir)
    return _publish_recommendations(
        spark, data_dir, model, count, output_folder(spark, output_dir)
    )


def implicit_train_and_recommend(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = LIST_LENGTH,
    sweeps: int = implicit.SWEEPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save the implicit-feedback model, and publish every user's top unrated movies."""
    folder = output_folder(spark, output_dir)
    feedback = implicit.Feedback.of(read_table(spark, data_dir, "ratings"))
    model = implicit.fit(feedback, sweeps=sweeps, keep=model_store(spark, folder).save)
    return _publish_recommendations(spark, data_dir, model, count, folder)


def recommend_from_user_details(
    spark: SparkSession,
    data_dir: str,
    *,
    traits_path: str | None = None,
    count: int = LIST_LENGTH,
    sweeps: int = implicit.SWEEPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish recommendations based on each user's viewing history and traits.

    Each user's implicit-feedback factors are blended with those of users who share their traits.
    Traits come from the ratings, from `user_details` if that table exists in `data_dir`, and from
    an optional Parquet table of (user_id, trait) at `traits_path`. Explicitly provided traits also
    cover cold-start users with no history.
    """
    ratings = read_table(spark, data_dir, "ratings")
    user_traits = traits.derive_viewing_traits(
        ratings, read_table(spark, data_dir, "movies")
    )
    if HadoopFileSystem(spark, data_dir).exists(table_path(data_dir, "user_details")):
        user_traits = user_traits.union(
            traits.extract_profile_traits(read_table(spark, data_dir, "user_details"))
        )
    if traits_path:
        user_traits = user_traits.unionByName(
            spark.read.schema(user_traits.schema).parquet(traits_path)
        )
    base_model = implicit.fit(implicit.Feedback.of(ratings), sweeps=sweeps)
    rating_counts = rows_per_id(filter_implicit_feedback(ratings), "user_id")
    folder = output_folder(spark, output_dir)
    blended_model = traits.blend_with_peers(base_model, user_traits, rating_counts)
    model = model_store(spark, folder).save(blended_model)
    return _publish_recommendations(spark, data_dir, model, count, folder)


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Return implicit-feedback recommendations per user, each with its top contributing movie."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return recommend_with_explanations(
        ratings, load_model(spark, model_dir or data_dir), movies, count
    )


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Report how often each catalogue movie is recommended, including those with no exposure."""
    movies, model = read_catalogue_and_model(spark, data_dir, model_dir)
    recs = recommend.recommend_for_all_users(
        model, read_table(spark, data_dir, "ratings"), count
    )
    return recommend.movie_exposure(recs, movies, model.users.count())


def audience_per_movie(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Find the top-scoring users for each movie, excluding those who have already rated it."""
    _, model = read_catalogue_and_model(spark, data_dir, model_dir)
    rated = recommend.rated_pairs(read_table(spark, data_dir, "ratings"))
    return top_lists.best_users(model, count, rated)


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Find the nearest neighbours of every catalogue movie in the model."""
    movies, model = read_catalogue_and_model(spark, data_dir, model_dir)
    neighbours = with_titles(similarity.similar_movies(model, count), movies)
    return neighbours.toDF(
        "movie_id", "place", "similar_movie_id", "similar_title", "similarity"
    )


def similar_to_favourites(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """For each request, find the movies most similar to any one of its favourites."""
    requests = read_table(spark, data_dir, "favourite_requests")
    movies = read_table(spark, data_dir, "movies")
    model = load_model(spark, model_dir or data_dir)
    recs = similarity.similar_to_favourites(requests, model, movies, count)
    return with_titles(recs, movies)


def _publish_recommendations(
    spark: SparkSession, data_dir: str, model: FactorModel, count: int, folder: str
) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    recs = recommend.recommend_for_all_users(
        recommend.filter_to_catalogue(model, movies), ratings, count
    )
    return publish(with_titles(recs, movies), f"{folder}/user_lists")
