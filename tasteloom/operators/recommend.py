"""Generate recommendations for individual requests and for all users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tasteloom.model import FactorModel
from tasteloom.operators import explicit
from tasteloom.operators.als.least_squares import (
    normal_equation_terms,
    solve_normal_equations,
)
from tasteloom.operators.als.trainer import Objective
from tasteloom.operators.favourites import askers, favourite_lists, favourite_totals
from tasteloom.operators.joins import LookupTable, lookup_join
from tasteloom.operators.matrix import PAIR_KEYS
from tasteloom.operators.tiles import MovieScan
from tasteloom.operators.top_lists import best_movies, top_movies_excluding_favourites
from tasteloom.session import run_concurrently, task_count
from tasteloom.sources.storage import materialize, spool

# Default number of recommendations for existing users and for new users.
LIST_LENGTH = 10
NEW_USER_LIST_LENGTH = 5

# Scores from a newly solved user vector are treated as tied if equal to this many decimals.
SOLVED_SCORE_DECIMALS = 6


def filter_to_catalogue(model: FactorModel, movies: DataFrame) -> FactorModel:
    """Restrict the model to catalogue movies, since only those can be recommended."""
    catalogue_factors = model.movies.join(
        movies.select("movie_id"), "movie_id", "left_semi"
    )
    return FactorModel(model.users, catalogue_factors, model.rank)


def movie_vectors_with_titles(model: FactorModel, movies: DataFrame) -> DataFrame:
    """Return (movie_id, features, title) for movies in both the model and the catalogue."""
    vectors = model.movies.select("movie_id", "features")
    return vectors.join(movies.select("movie_id", "title"), "movie_id")


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return all non-null (user_id, movie_id) pairs regardless of rating, keeping duplicates."""
    return ratings.select(*PAIR_KEYS).dropna()


def recommend_for_all_users(
    model: FactorModel, ratings: DataFrame, count: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top unrated movies as (user_id, place, movie_id, score)."""
    rated = rated_pairs(ratings)
    return best_movies(model.users, "user_id", model.movies, model.rank, count, rated)


class KnownUserRecommender:
    """Serves requests for users in a model, which is sized and broadcast only once."""

    def __init__(self, model: FactorModel, movies: DataFrame):
        self._users, self._scan = run_concurrently(
            movies.sparkSession,
            lambda: LookupTable(model.users.select("user_id", "features"), "user_id"),
            lambda: MovieScan(movie_vectors_with_titles(model, movies), model.rank),
        )

    def lists(
        self,
        requests: DataFrame,
        count: int = LIST_LENGTH,
        ratings: DataFrame | None = None,
    ) -> DataFrame:
        """Return (request_id, place, movie_id, score) rows for each request from a known user.

        Favourites are excluded from the results but do not affect scores. Movies the user has
        already rated are excluded only if `ratings` is provided.
        """
        queries = self._users.join(askers(requests))
        if ratings is not None:
            users = requests.select("user_id").distinct()
            rated_by_user = lookup_join(
                rated_pairs(ratings), users, "user_id", "left_semi"
            ).groupBy("user_id")
            histories = spool(
                rated_by_user.agg(collect_set("movie_id").alias("excluded"))
            )
            queries = lookup_join(
                queries, histories, "user_id", "left", costly_facts=True
            )
        return top_movies_excluding_favourites(self._scan, queries, count)

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one (request_id, status, movie_ids) row per request.

        `movie_ids` is empty unless the user is known. The requests are read only once, as
        required for a stateful micro-batch.
        """
        queries = materialize(
            self._users.join(askers(requests), "left", costly_facts=True)
        )
        top_movies = top_movies_excluding_favourites(
            self._scan, queries.dropna(subset="features"), LIST_LENGTH
        )
        ranked_movie_ids = sort_array(collect_list(struct("place", "movie_id")))[
            "movie_id"
        ]
        status = (
            when(isnull("user_id"), "new_user")
            .when(isnotnull("features"), "served")
            .otherwise("unknown_user")
        )
        recommendations = top_movies.groupBy("request_id").agg(
            ranked_movie_ids.alias("listed")
        )
        return queries.join(recommendations, "request_id", "left").select(
            "request_id",
            status.alias("status"),
            coalesce("listed", array()).alias("movie_ids"),
        )

    def close(self) -> None:
        """Release the broadcast immediately. Call only after all results are materialized."""
        self._scan.close()


def recommend_for_new_users(
    requests: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    count: int = NEW_USER_LIST_LENGTH,
    rank: int = explicit.RANK,
    reg: float = explicit.REG,
    iterations: int = explicit.SWEEPS,
) -> DataFrame:
    """Recommend movies by refitting the model with one synthetic user per request.

    Each synthetic user gives the maximum rating to the request's favourites, which are excluded
    from the results. A single fit covers all requests, and only the new users' vectors are kept.
    Their IDs are greater than all existing user IDs and have no meaning outside the fit.
    """
    numbered_requests, (max_user_id, max_rating) = run_concurrently(
        ratings.sparkSession,
        lambda: _with_unique_number(favourite_lists(askers(requests), movies)),
        lambda: ratings.agg(zeroifnull(F.max("user_id")), F.max("rating")).first(),
    )
    new_users = numbered_requests.withColumn("user_id", col("number") + max_user_id + 1)
    synthetic_ratings = new_users.select(
        "user_id", explode("movie_ids").alias("movie_id")
    )
    synthetic_ratings = synthetic_ratings.withColumn(
        "rating", lit(max_rating).cast("double")
    )

    def filter_to_new_users(model: FactorModel) -> FactorModel:
        new_user_factors = model.users.filter(col("user_id") > max_user_id)
        return FactorModel(
            new_user_factors, movie_vectors_with_titles(model, movies), rank
        ).materialized()

    training_ratings = ratings.select(*PAIR_KEYS, "rating").union(
        synthetic_ratings.dropna()
    )
    model = explicit.fit(
        training_ratings, rank, reg, iterations, keep=filter_to_new_users
    )
    queries = new_users.join(model.users, "user_id")
    return top_movies_excluding_favourites(
        MovieScan(model.movies, rank), queries, count
    )


def recommend_for_new_users_without_refit(
    requests: DataFrame,
    ratings: DataFrame,
    model: FactorModel,
    movies: DataFrame,
    count: int = NEW_USER_LIST_LENGTH,
    reg: float = explicit.REG,
) -> DataFrame:
    """Like `recommend_for_new_users`, but fold in the new users against fixed movie factors.

    Every favourite gets the same rating, so a user's normal equations sum per-movie terms.
    """
    (max_rating,) = ratings.agg(F.max("rating")).first()
    movie_vectors = movie_vectors_with_titles(model, movies)
    user_requests = askers(requests)
    with_targets = movie_vectors.withColumns(
        {"weight": lit(1.0), "target": lit(max_rating).cast("double")}
    )
    terms = ["weight", *normal_equation_terms(model.rank)]
    movie_terms = with_targets.dropna(subset="target").withColumn(
        "features", array(*map(expr, terms))
    )
    sums = favourite_totals(user_requests, movie_terms, len(terms)).selectExpr(
        "request_id", "totals[0] AS weight", "slice(totals, 2, size(totals)) AS sums"
    )
    user_vectors = solve_normal_equations(
        sums.filter("weight > 0"), Objective(model.rank, reg), model.movies
    )
    scan = MovieScan(movie_vectors, model.rank)
    queries = user_vectors.join(user_requests, "request_id")
    return top_movies_excluding_favourites(
        scan, queries, count, decimals=SOLVED_SCORE_DECIMALS
    )


def candidate_counts(
    requests: DataFrame, model: FactorModel, movies: DataFrame
) -> DataFrame:
    """Count each request's favourites, candidates (all other movies) and scorable candidates.

    Favourites are counted within tasks and candidates by subtraction, to avoid exploding requests.
    """
    known_movies = model.movies.select("movie_id", lit(1.0).alias("known"))
    flagged_movies = movies.join(known_movies, "movie_id", "left")
    movie_count, known_count = flagged_movies.agg(
        F.count("*"), F.count("known")
    ).first()
    indicators = flagged_movies.withColumn(
        "features", array(lit(1.0), zeroifnull("known"))
    )
    favourite_count, known_favourite_count = (
        zeroifnull(col("totals")[i]).cast("bigint") for i in range(2)
    )

    user_requests = askers(requests)
    known_users = model.users.select("user_id", lit(True).alias("is_known"))
    return (
        lookup_join(user_requests, known_users, "user_id", "left")
        .join(favourite_totals(user_requests, indicators, 2), "request_id", "left")
        .select(
            "request_id",
            "user_id",
            favourite_count.alias("favourites"),
            (movie_count - favourite_count).alias("candidates"),
            when(col("is_known"), known_count - known_favourite_count)
            .otherwise(0)
            .alias("scorable"),
        )
    )


def movie_exposure(
    recommendations: DataFrame, movies: DataFrame, user_count: int
) -> DataFrame:
    """Count how often each catalogue movie is recommended and how often it ranks first."""
    exposure_counts = recommendations.groupBy("movie_id").agg(
        F.count("*").alias("listed_users"),
        count_if(col("place") == 1).alias("first_places"),
    )
    return (
        movies.select("movie_id")
        .join(exposure_counts, "movie_id", "left")
        .fillna(0, ["listed_users", "first_places"])
        .withColumn("user_share", try_divide("listed_users", lit(user_count)))
    )


def _with_unique_number(df: DataFrame) -> DataFrame:
    """Add a small unique `number` to each row, materialized because it is non-deterministic.

    Numbers are interleaved across partitions, so `df` must have at most `task_count` partitions.
    """
    index_in_partition = monotonically_increasing_id() % 2**33
    number = index_in_partition * task_count(df.sparkSession) + spark_partition_id()
    return spool(df.withColumn("number", number))
