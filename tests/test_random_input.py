"""Fuzz test jobs against their reference SQL with synthetic, deliberately unrealistic input."""

import random
from datetime import date, datetime

import pytest

from tasteloom.plans import (
    evaluation,
    exploration,
    ingestion,
    preparation,
    recommendations,
)
from tests.sample_data import write_tables
from tests.test_jobs_match_sql import start_comparisons

TITLE_CHARACTERS = "aaaabbb %%__\\.*^$[](){}|?+&-QE\n\x85é\U0001f3ac"
FIELDS = ["1", "22", "-3", "4.5", "007", "", '"5"', '"6.0"']
LINE_FRAGMENTS = [
    *FIELDS,
    ",",
    '"',
    '""',
    " ",
    "x",
    "\\",
    "-",
    ".",
    "\U0001f3ac",
    str(2**63 - 1),
]

JOBS = [
    recommendations.match_favourite_titles,
    recommendations.request_candidates,
    recommendations.recommend_all_users,
    recommendations.audience_per_movie,
    recommendations.similar_movies,
    recommendations.similar_to_favourites,
    ingestion.parse_rating_triples,
    ingestion.upsert_ratings,
    ingestion.upsert_catalogue,
    exploration.rating_summary,
    exploration.rating_histogram,
    preparation.matrix_positions,
    preparation.ratings_by_relevance,
    evaluation.global_ndcg,
    evaluation.ndcg_per_user,
    evaluation.error_by_activity,
    evaluation.model_against_baselines,
]


def random_tables(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate tables with special characters, full-range int64 IDs and unrounded floats."""

    def random_text(tokens, max_tokens):
        return "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))

    def random_csv_line(num_fields):
        return ",".join(
            rng.choice([*FIELDS, *[random_text(LINE_FRAGMENTS, 4)] * 4])
            for _ in range(num_fields)
        )

    def random_vectors(ids):
        return [(key, [rng.gauss(0, 1) for _ in range(8)]) for key in ids]

    ids = [-(2**63), 2**63 - 1, *(rng.randrange(-(2**63), 2**63) for _ in range(600))]
    user_ids = ids[:300] + ids[:1] * 150
    timestamps = [datetime(1901, 1, 1), datetime(2999, 12, 31, 23, 59, 59)]
    file_specs = [("ratings.csv", 4), ("movies.csv", 3)] * 2000
    return {
        "movies": [(key, random_text(TITLE_CHARACTERS, 30), None) for key in ids],
        "favourite_requests": [
            (
                i,
                None,
                [random_text(TITLE_CHARACTERS, 8), random_text("ab_", 9) + "a"],
                timestamps[0],
            )
            for i in range(300)
        ],
        "ratings": [
            (
                rng.choice(user_ids),
                rng.choice(ids),
                rng.uniform(-1, 100),
                rng.choice(timestamps),
            )
            for _ in range(3002)
        ],
        "user_factors": random_vectors(ids[:280]),
        "movie_factors": random_vectors(ids[:580]),
        "delivery_lines": [
            (i, date(2024, 1, 31), filename, f"{i}{random_csv_line(num_fields)}")
            for i, (filename, num_fields) in enumerate(file_specs)
        ],
    }


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("random"), random_tables(random.Random(5))
    )
    with start_comparisons(spark, data_dir, JOBS) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
