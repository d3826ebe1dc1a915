"""Check every job that has reference SQL against hand-computed rows for a small synthetic dataset.

The model scores movies 10, 20 and 30 at 4, 3 and 3 for user 1, and at 0, 2 and 6 for user 2.
"""

from datetime import date, datetime
from math import log2, sqrt

import pytest

from tasteloom.cli import discover_jobs
from tests.sample_data import write_tables
from tests.support import assert_same_rows, collect_rows, started_together
from tests.test_jobs_match_sql import SQL_BY_JOB

DAY = date(2024, 2, 1)
TIME = datetime(2024, 1, 1, 9)
SKY = (10, "Red Sky")
SEA = (20, "Red Sea")
BLUE = (30, "Blue")
TRIPLES = [
    (1, 10, 3.0),
    (1, 10, 3.0),
    (1, 20, 5.0),
    (2, 20, 1.0),
    (3, 10, 4.0),
    (3, 99, 0.0),
]
DIAGONAL = sqrt(0.5)


def padded_vectors(factors_by_id: dict[int, tuple[float, float]]) -> list[tuple]:
    return [(key, [*factors, *[0.0] * 6]) for key, factors in factors_by_id.items()]


def dcg(*gains: float) -> float:
    return sum(
        gain / log2(position + 1) for position, gain in enumerate(gains, start=1)
    )


TABLES = {
    "ratings": [*((*triple, TIME) for triple in TRIPLES), (None, 20, None, None)],
    "movies": [(*SKY, "Drama|War"), (*SEA, "Drama"), (*BLUE, None), (40, None, "")],
    "movie_links": [(10, "0001", 7), (77, "0002", None)],
    "movie_tags": [
        (1, 10, " Slow", TIME),
        (2, 10, "slow", TIME),
        (None, 10, "epic", TIME),
        (1, 99, "x", TIME),
    ],
    "favourite_requests": [
        (1, 1, ["Sky"], TIME),
        (2, None, ["Red", "S_a"], TIME),
        (3, 3, None, TIME),
    ],
    "user_factors": padded_vectors({1: (2, 1), 2: (0, 2)}),
    "movie_factors": padded_vectors({10: (2, 0), 20: (1, 1), 30: (0, 3)}),
    "delivery_lines": [
        (1, DAY, "ratings.csv", "1,20,2.5,1800000000"),
        (2, DAY, "ratings.csv", "cut"),
        (3, DAY, "movies.csv", '30,"Blue, Too",Drama'),
        (4, DAY, "movies.csv", "50,New,"),
    ],
}

EXPECTED = {
    "parse_rating_triples": [(1, True, 1, 20, 2.5), (2, False, None, None, None)],
    "upsert_ratings": [
        (1, 10, 3.0, TIME, "kept"),
        (1, 20, 2.5, datetime(2027, 1, 15, 8), "updated"),
        *((*triple, TIME, "kept") for triple in TRIPLES[3:]),
    ],
    "upsert_catalogue": [
        (*SKY, "Drama|War", "kept"),
        (*SEA, "Drama", "kept"),
        (30, "Blue, Too", "Drama", "updated"),
        (40, None, "", "kept"),
        (50, "New", None, "inserted"),
    ],
    "exploration_report": [([0.0, 1.0, 3.0, 4.0, 5.0], 1, 1, 1, 0, 3, 3, 4, 2, 3, 3)],
    "validate_tables": [
        ("ratings_null_id", 7, 1),
        ("ratings_null_rating", 7, 1),
        ("ratings_off_scale", 7, 1),
        ("ratings_unknown_movie", 7, 1),
        ("ratings_repeated_row", 7, 1),
        ("ratings_repeated_pair", 7, 1),
        ("movies_no_title", 4, 1),
        ("movies_no_genres", 4, 2),
        ("links_unknown_movie", 2, 1),
        ("tags_null_id", 4, 1),
        ("tags_unknown_movie", 4, 1),
        ("tags_repeated_row", 4, 0),
    ],
    "column_profile": [
        ("ratings", "user_id", 1, "bigint", 7, 6),
        ("ratings", "movie_id", 2, "bigint", 7, 7),
        ("ratings", "rating", 3, "double", 7, 6),
        ("ratings", "rated_at", 4, "timestamp", 7, 6),
        ("movies", "movie_id", 1, "bigint", 4, 4),
        ("movies", "title", 2, "string", 4, 3),
        ("movies", "genres", 3, "string", 4, 3),
        ("movie_links", "movie_id", 1, "bigint", 2, 2),
        ("movie_links", "imdb_id", 2, "string", 2, 2),
        ("movie_links", "tmdb_id", 3, "bigint", 2, 1),
        ("movie_tags", "user_id", 1, "bigint", 4, 3),
        ("movie_tags", "movie_id", 2, "bigint", 4, 4),
        ("movie_tags", "tag_text", 3, "string", 4, 4),
        ("movie_tags", "tagged_at", 4, "timestamp", 4, 4),
    ],
    "null_ratings": [(None, 20, None)],
    "rating_histogram": [
        (0.0, 1, 1, 1 / 6),
        (1.0, 2, 1, 1 / 6),
        (3.0, 3, 2, 2 / 6),
        (4.0, 4, 1, 1 / 6),
        (5.0, 5, 1, 1 / 6),
    ],
    "rating_summary": [(6, 16 / 6, sqrt(52 / 15), 0.0, 1.5, 3.0, 3.75, 5.0)],
    "user_activity_distribution": [(1, 1, 3), (2, 1, 2), (3, 1, 1)],
    "ratings_per_movie": [(*SKY, 3, 2), (*SEA, 3, 2), (99, None, 1, 1)],
    "single_rater_movies": [(99, 3, 1)],
    "unrated_movies": [BLUE, (40, None)],
    "movie_genres": [(10, "Drama"), (10, "War"), (20, "Drama"), (40, "")],
    "genre_combinations": [("Drama|War", 1), ("Drama", 1), ("", 1)],
    "movies_per_genre": [("Drama", 2, 1), ("", 1, 2), ("War", 1, 3)],
    "genre_rating_coverage": [
        ("Drama", 2, 0, 6, 3, 16 / 5),
        ("War", 1, 0, 3, 2, 10 / 3),
        ("", 0, 1, 0, 0, None),
    ],
    "movie_overview": [
        (*SKY, "0001", 7, 3, 10 / 3, 3, "slow"),
        (*SEA, None, None, 2, 3.0, 0, None),
        (*BLUE, None, None, 0, None, 0, None),
        (40, None, None, None, 0, None, 0, None),
    ],
    "rating_matrix": [
        (1, [10, 20], [3.0, 5.0]),
        (2, [20], [1.0]),
        (3, [10, 99], [4.0, 0.0]),
    ],
    "matrix_positions": [
        *(("user", *pair) for pair in [(1, 0), (2, 1), (3, 2)]),
        *(("movie", *pair) for pair in [(10, 0), (20, 1), (99, 2)]),
    ],
    "preference_confidence": [
        (1, 10, 3.0, 1.0, 1201.0),
        (1, 20, 5.0, 1.0, 2001.0),
        (2, 20, 1.0, 1.0, 401.0),
        (3, 10, 4.0, 1.0, 1601.0),
        (3, 99, 0.0, 0.0, 1.0),
    ],
    "ratings_by_relevance": [
        (rank, *TRIPLES[i]) for rank, i in enumerate([4, 5, 3, 2, 0, 1], 1)
    ],
    "user_traits": [
        (user_id, trait)
        for user_id, stars in [(1, 4), (2, 1), (3, 2)]
        for trait in (f"stars:{stars}", "since:2024", "time:morning", "genre:Drama")
    ],
    "append_new_users": [
        *((*row, None) for row in TRIPLES),
        (4, 10, 5.0, 2),
        (4, 20, 5.0, 2),
    ],
    "implicit_loss": [
        (3, 3, 15.0, 9 * 1201 + 4 * 2001 + 401 + 1601.0, 20 * 15.0, 21_115.0)
    ],
    "score_rated_pairs": [
        (*row, score) for row, score in zip(TRIPLES, [4.0, 4.0, 3.0, 2.0])
    ],
    "prediction_coverage": [
        ("scored", 4, 3, 2, 2),
        ("unknown_user", 1, 1, 1, 1),
        ("unknown_movie", 0, 0, 0, 0),
        ("both_unknown", 1, 1, 1, 1),
    ],
    "unscored_pairs": [(3, 10, True, False), (3, 99, True, True)],
    "model_rmse": [(4, 7 / 4, sqrt(7 / 4))],
    "error_by_activity": [(1, 1, 4, 3.0, 13 / 4, sqrt(7 / 4))],
    "model_against_baselines": [
        ("model", 4, sqrt(7 / 4)),
        ("global_mean", 4, sqrt(8 / 4)),
        ("user_mean", 4, sqrt(10 / 4)),
        ("movie_mean", 4, sqrt(32 / 4)),
    ],
    "global_ndcg": [
        (4, dcg(3, 3, 5, 1), dcg(5, 3, 3, 1), dcg(3, 3, 5, 1) / dcg(5, 3, 3, 1))
    ],
    "ndcg_per_user": [(1, 3, *[dcg(3, 3, 5) / dcg(5, 3, 3)] * 2), (2, 1, 1.0, 1.0)],
    "top_ten_true_and_predicted": [
        (1, 1, 20, 5.0, 10, 4.0),
        (1, 2, 10, 3.0, 20, 3.0),
        (2, 1, 20, 1.0, 20, 2.0),
    ],
    "top_ten_precision_recall": [(1, 2, 2, 0.2, 1.0), (2, 1, 1, 0.1, 1.0)],
    "score_matrix_summary": [(1, 3, 3.0, 10 / 3, 4.0, 0), (2, 3, 0.0, 8 / 3, 6.0, 2)],
    "match_favourite_titles": [(1, *SKY, 1), (2, *SKY, 1), (2, *SEA, 2)],
    "request_candidates": [(1, 1, 1, 3, 2), (2, None, 2, 2, 0), (3, 3, 0, 4, 0)],
    "recommend_known_users": [(1, 1, 1, *SEA, 3.0), (1, 2, 1, *BLUE, 3.0)],
    "recommend_known_users_unrated": [(1, 1, 1, *BLUE, 3.0)],
    "recommend_all_users": [(1, 1, *BLUE, 3.0), (2, 1, *BLUE, 6.0), (2, 2, *SKY, 0.0)],
    "recommendation_exposure": [
        (10, 1, 0, 0.5),
        (20, 0, 0, 0.0),
        (30, 2, 2, 1.0),
        (40, 0, 0, 0.0),
    ],
    "audience_per_movie": [(10, 1, 2, 0.0), (30, 1, 2, 6.0), (30, 2, 1, 3.0)],
    "similar_movies": [
        (10, 1, *SEA, DIAGONAL),
        (10, 2, *BLUE, 0.0),
        (20, 1, *SKY, DIAGONAL),
        (20, 2, *BLUE, DIAGONAL),
        (30, 1, *SEA, DIAGONAL),
        (30, 2, *SKY, 0.0),
    ],
    "similar_to_favourites": [
        (1, 1, *SEA, DIAGONAL),
        (1, 2, *BLUE, 0.0),
        (2, 1, *BLUE, DIAGONAL),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    with started_together(
        lambda name: collect_rows(discover_jobs()[name](spark, data_dir)), EXPECTED
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", [job.__name__ for job in SQL_BY_JOB])
def test_job_output_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
