"""Compare jobs with their reference SQL on realistic, edge-case and empty tables."""

import pytest

from tasteloom.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    implicit_training,
    implicit_training_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    recommendations,
    recommendations_sql,
)
from tests.support import assert_matches_sql, started_together, without_broadcasts

SQL_BY_JOB = {
    ingestion.parse_rating_triples: ingestion_sql.PARSE_RATING_TRIPLES,
    ingestion.upsert_ratings: ingestion_sql.UPSERT_RATINGS,
    ingestion.upsert_catalogue: ingestion_sql.UPSERT_CATALOGUE,
    exploration.exploration_report: exploration_sql.EXPLORATION_REPORT,
    exploration.validate_tables: exploration_sql.VALIDATE_TABLES,
    exploration.column_profile: exploration_sql.COLUMN_PROFILE,
    exploration.null_ratings: exploration_sql.NULL_RATINGS,
    exploration.rating_histogram: exploration_sql.RATING_HISTOGRAM,
    exploration.rating_summary: exploration_sql.RATING_SUMMARY,
    exploration.user_activity_distribution: exploration_sql.USER_ACTIVITY_DISTRIBUTION,
    exploration.ratings_per_movie: exploration_sql.RATINGS_PER_MOVIE,
    exploration.single_rater_movies: exploration_sql.SINGLE_RATER_MOVIES,
    exploration.unrated_movies: exploration_sql.UNRATED_MOVIES,
    exploration.movie_genres: exploration_sql.MOVIE_GENRES,
    exploration.genre_combinations: exploration_sql.GENRE_COMBINATIONS,
    exploration.movies_per_genre: exploration_sql.MOVIES_PER_GENRE,
    exploration.genre_rating_coverage: exploration_sql.GENRE_RATING_COVERAGE,
    exploration.movie_overview: exploration_sql.MOVIE_OVERVIEW,
    preparation.rating_matrix: preparation_sql.RATING_MATRIX,
    preparation.matrix_positions: preparation_sql.MATRIX_POSITIONS,
    preparation.preference_confidence: preparation_sql.PREFERENCE_CONFIDENCE,
    preparation.ratings_by_relevance: preparation_sql.RATINGS_BY_RELEVANCE,
    preparation.user_traits: preparation_sql.USER_TRAITS,
    preparation.append_new_users: preparation_sql.APPEND_NEW_USERS,
    implicit_training.implicit_loss: implicit_training_sql.IMPLICIT_LOSS,
    evaluation.score_rated_pairs: evaluation_sql.SCORE_RATED_PAIRS,
    evaluation.prediction_coverage: evaluation_sql.PREDICTION_COVERAGE,
    evaluation.unscored_pairs: evaluation_sql.UNSCORED_PAIRS,
    evaluation.model_rmse: evaluation_sql.MODEL_RMSE,
    evaluation.error_by_activity: evaluation_sql.ERROR_BY_ACTIVITY,
    evaluation.model_against_baselines: evaluation_sql.MODEL_AGAINST_BASELINES,
    evaluation.global_ndcg: evaluation_sql.GLOBAL_NDCG,
    evaluation.ndcg_per_user: evaluation_sql.NDCG_PER_USER,
    evaluation.top_ten_true_and_predicted: evaluation_sql.TOP_TEN_TRUE_AND_PREDICTED,
    evaluation.top_ten_precision_recall: evaluation_sql.TOP_TEN_PRECISION_RECALL,
    evaluation.score_matrix_summary: evaluation_sql.SCORE_MATRIX_SUMMARY,
    recommendations.match_favourite_titles: recommendations_sql.MATCH_FAVOURITE_TITLES,
    recommendations.request_candidates: recommendations_sql.REQUEST_CANDIDATES,
    recommendations.recommend_known_users: recommendations_sql.RECOMMEND_KNOWN_USERS,
    recommendations.recommend_known_users_unrated: (
        recommendations_sql.RECOMMEND_KNOWN_USERS_UNRATED
    ),
    recommendations.recommend_all_users: recommendations_sql.RECOMMEND_ALL_USERS,
    recommendations.recommendation_exposure: recommendations_sql.RECOMMENDATION_EXPOSURE,
    recommendations.audience_per_movie: recommendations_sql.AUDIENCE_PER_MOVIE,
    recommendations.similar_movies: recommendations_sql.SIMILAR_MOVIES,
    recommendations.similar_to_favourites: recommendations_sql.SIMILAR_TO_FAVOURITES,
}

JOBS_THAT_BROADCAST = [
    exploration.validate_tables,
    exploration.genre_rating_coverage,
    implicit_training.implicit_loss,
    evaluation.score_rated_pairs,
    evaluation.prediction_coverage,
    evaluation.error_by_activity,
    evaluation.top_ten_precision_recall,
    evaluation.score_matrix_summary,
    recommendations.request_candidates,
    recommendations.recommend_known_users,
    recommendations.recommend_known_users_unrated,
    recommendations.recommend_all_users,
    recommendations.audience_per_movie,
    recommendations.similar_movies,
    recommendations.similar_to_favourites,
]


def start_comparisons(spark, data_dir, jobs):
    def compare(job):
        assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])

    return started_together(compare, jobs)


@pytest.fixture(scope="class", params=["odd_dir", "small_dir", "empty_dir"])
def comparisons(spark, request):
    with start_comparisons(
        spark, request.getfixturevalue(request.param), SQL_BY_JOB
    ) as futures:
        yield futures


@pytest.fixture(scope="class")
def shuffling_comparisons(spark, odd_dir):
    with without_broadcasts(spark), start_comparisons(
        spark, odd_dir, JOBS_THAT_BROADCAST
    ) as futures:
        yield futures


class TestWithDefaultSettings:
    @pytest.mark.parametrize("job", SQL_BY_JOB)
    def test_job_matches_reference_sql(self, comparisons, job):
        comparisons[job].result()


class TestWithTablesTooLargeToBroadcast:
    @pytest.mark.parametrize("job", JOBS_THAT_BROADCAST)
    def test_job_matches_reference_sql(self, shuffling_comparisons, job):
        shuffling_comparisons[job].result()
