"""Brute-force DuckDB reference queries for the evaluation jobs."""

from tasteloom.plans.shared_sql import SCORED_CTE, top_ten

_SUBMITTED_CTE = """
submitted AS (
    SELECT user_id, movie_id, user_id NOT IN (SELECT user_id FROM user_factors) AS user_missing,
           movie_id NOT IN (SELECT movie_id FROM movie_factors) AS movie_missing
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
)"""

SCORE_RATED_PAIRS = f"WITH {SCORED_CTE} SELECT * FROM scored"

PREDICTION_COVERAGE = f"""
WITH {_SUBMITTED_CTE}
SELECT status, count(user_id) AS rating_rows,
       count(DISTINCT (user_id, movie_id)) FILTER (user_id IS NOT NULL) AS pair_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count
FROM (
    VALUES ('scored', false, false), ('unknown_user', true, false),
           ('unknown_movie', false, true), ('both_unknown', true, true)
) statuses (status, user_missing, movie_missing)
LEFT JOIN submitted USING (user_missing, movie_missing)
GROUP BY status
"""

UNSCORED_PAIRS = f"""
WITH {_SUBMITTED_CTE} SELECT DISTINCT * FROM submitted WHERE user_missing OR movie_missing
"""

MODEL_RMSE = f"""
WITH {SCORED_CTE}
SELECT count(*) AS scored_rows, avg((rating - score) ^ 2) AS mse, sqrt(mse) AS rmse FROM scored
"""

ERROR_BY_ACTIVITY = f"""
WITH {SCORED_CTE}
SELECT user_band, movie_band, count(*) AS scored_rows, avg(rating) AS mean_rating,
       avg(score) AS mean_score, sqrt(avg((rating - score) ^ 2)) AS rmse
FROM (
    SELECT *, (10 ^ floor(log10(count(*) OVER (PARTITION BY user_id))))::BIGINT AS user_band,
           (10 ^ floor(log10(count(*) OVER (PARTITION BY movie_id))))::BIGINT AS movie_band
    FROM scored
)
GROUP BY ALL
"""

MODEL_AGAINST_BASELINES = f"""
WITH {SCORED_CTE},
predictions AS (
    SELECT rating, score AS model, avg(rating) OVER () AS global_mean,
           (sum(rating) OVER u - rating) / nullif(count(*) OVER u - 1, 0) AS user_mean,
           (sum(rating) OVER m - rating) / nullif(count(*) OVER m - 1, 0) AS movie_mean
    FROM scored WINDOW u AS (PARTITION BY user_id), m AS (PARTITION BY movie_id)
)
""" + "UNION ALL".join(
    f"""
SELECT '{name}' AS predictor, count(*) AS scored_rows,
       sqrt(avg((rating - coalesce({name}, global_mean)) ^ 2)) AS rmse
FROM predictions
""" for name in ("model", "global_mean", "user_mean", "movie_mean")
)

GLOBAL_NDCG = f"""
WITH {SCORED_CTE}
SELECT count(*) AS scored_rows, sum(gain / log2(place + 1)) AS dcg,
       sum(rating / log2(ideal_place + 1)) AS ideal_dcg,
       CASE WHEN ideal_dcg = 0 THEN 0 ELSE dcg / ideal_dcg END AS ndcg
FROM (
    SELECT rating, avg(rating) OVER (PARTITION BY score) AS gain,
           row_number() OVER (ORDER BY score DESC) AS place,
           row_number() OVER (ORDER BY rating DESC) AS ideal_place
    FROM scored WHERE rating >= 0
)
"""

NDCG_PER_USER = f"""
WITH {SCORED_CTE},
placed AS (
    SELECT user_id, rating, avg(rating) OVER (PARTITION BY user_id, score) AS gain,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal_place
    FROM scored WHERE rating >= 0
)
SELECT user_id, count(*) AS scored_rows, coalesce(sum(worth) / nullif(sum(ideal), 0), 0) AS ndcg,
       coalesce(sum(worth) FILTER (place <= 10)
                / nullif(sum(ideal) FILTER (ideal_place <= 10), 0), 0) AS ndcg_at_10
FROM (
    SELECT *, gain / log2(place + 1) AS worth, rating / log2(ideal_place + 1) AS ideal FROM placed
)
GROUP BY user_id
"""

TOP_TEN_TRUE_AND_PREDICTED = f"""
WITH {SCORED_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mean DESC, movie_id) AS by_rating,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS by_score
    FROM (SELECT user_id, movie_id, score, avg(rating) AS mean FROM scored GROUP BY ALL)
)
SELECT t.user_id, t.by_rating::INT AS place, t.movie_id AS true_movie_id, t.mean AS true_rating,
       p.movie_id AS predicted_movie_id, p.score
FROM placed t JOIN placed p ON p.user_id = t.user_id AND p.by_score = t.by_rating
WHERE t.by_rating <= 10
"""

TOP_TEN_PRECISION_RECALL = f"""
WITH liked AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings SEMI JOIN user_factors USING (user_id) SEMI JOIN movie_factors USING (movie_id)
    WHERE rating > 0
),
all_scores AS NOT MATERIALIZED (
    SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS score
    FROM user_factors u, movie_factors m
),
listed AS ({top_ten("all_scores", "user_id", "score", "movie_id")})
SELECT user_id, count(*) AS preferred, count(place) AS hits, hits / 10 AS precision_at_10,
       hits / preferred AS recall_at_10
FROM liked LEFT JOIN listed USING (user_id, movie_id) GROUP BY user_id
"""

SCORE_MATRIX_SUMMARY = """
SELECT user_id, count(score) AS scored_movies, min(score) AS min_score, avg(score) AS mean_score,
       max(score) AS max_score, count(*) FILTER (score < 0.5 OR score > 5) AS off_scale
FROM (
    SELECT user_id, list_dot_product(u.features, m.features) AS score
    FROM user_factors u LEFT JOIN movie_factors m ON true
)
GROUP BY user_id
"""
