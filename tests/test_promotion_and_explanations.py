import math
from datetime import datetime

import numpy as np

from tasteloom.operators import promotion, traits
from tasteloom.plans.recommendations import explain_recommendations
from tasteloom.sources.storage import create_small_df
from tasteloom.sources.tables import SCHEMAS
from tests import dense
from tests.support import (
    WRITE_METHODS,
    assert_same_rows,
    collect_rows,
    session_setting,
    watching,
    without_broadcasts,
)


def test_time_cutoff_counts_ties_and_ignores_nulls(spark):
    # 02:00-03:00 on this date is a daylight saving gap in the session time zone.
    timestamps = [
        datetime(2023, 3, 11),
        *(datetime(2023, 3, 12, 2, m) for m in (1, 2, 2, 3)),
        None,
    ]
    df = create_small_df(spark, [(ts,) for ts in timestamps], "rated_at TIMESTAMP_NTZ")
    assert [promotion.time_cutoff(df, percent) for percent in (80, 81)] == timestamps[
        3:5
    ]
    assert collect_rows(df.filter(promotion.is_later_than(timestamps[3]))) == [
        (timestamps[4],)
    ]


def test_explanations_report_top_contributing_movie(spark, odd, odd_dir):
    vectors = dense.to_vectors(odd["movie_factors"])
    matrix = dense.ImplicitMatrix([row for row in odd["ratings"] if row[1] in vectors])
    ids = matrix.movie_ids
    movies = np.array([vectors[key] for key in matrix.movie_ids])
    catalogue = {row[0] for row in odd["movies"]}
    rated = {row[:2] for row in odd["ratings"]}

    expected = []
    for user, preference, confidence in zip(
        matrix.user_ids, matrix.preference, matrix.confidence
    ):
        inverse = np.linalg.inv(20 * np.eye(8) + movies.T * confidence @ movies)
        contributions = movies @ inverse @ movies.T * confidence * preference
        candidates = [
            i
            for i, key in enumerate(ids)
            if key in catalogue and (user, key) not in rated
        ]
        candidates.sort(key=lambda i: -round(contributions[i].sum(), 9))
        for rank, i in enumerate(candidates[:10] if preference.any() else [], start=1):
            top_idx = max(
                np.flatnonzero(preference), key=lambda j: round(contributions[i, j], 9)
            )
            expected.append(
                (
                    user,
                    rank,
                    ids[i],
                    contributions[i].sum(),
                    ids[top_idx],
                    contributions[i, top_idx],
                )
            )
    assert_same_rows(collect_rows(explain_recommendations(spark, odd_dir)), expected)


def test_explanations_require_no_per_user_writes_or_broadcast(spark, odd_dir):
    written_dfs = []
    with watching(*WRITE_METHODS, observe=written_dfs.append):
        expected = collect_rows(explain_recommendations(spark, odd_dir))
    assert not [df for df in written_dfs if "user_id" in df.columns]
    with (
        without_broadcasts(spark),
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 3),
    ):
        assert_same_rows(
            collect_rows(explain_recommendations(spark, odd_dir)), expected
        )


def test_profile_traits_are_normalised_and_deduplicated(spark):
    rows = [
        (1, " 25-34 ", "NORLAND", "", ["Drama", None, " drama"]),
        (2, None, None, None, None),
    ]
    result = traits.extract_profile_traits(
        create_small_df(spark, rows, SCHEMAS["user_details"])
    )
    assert collect_rows(result) == [
        (1, "age_band:25-34"),
        (1, "country:norland"),
        (1, "likes:drama"),
    ]
