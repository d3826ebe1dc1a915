"""DuckDB batch queries equivalent to the final output of the ratings streams."""

from tasteloom.plans.shared_sql import ACCEPTED_RATINGS_CTE

LATEST_DELIVERED_RATINGS = f"""
WITH {ACCEPTED_RATINGS_CTE}
SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS line_count
FROM accepted_ratings
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC
) = 1
"""

MOVIE_RATING_TOTALS = """
SELECT movie_id, count(*) AS rating_rows, count(*) - count(rating) AS null_ratings,
       avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

DISTINCT_RATING_MATRIX = """
SELECT user_id, movie_id, count(*) AS distinct_rows, avg(rating) AS mean_rating,
       (mean_rating > 0)::DOUBLE AS preference, 1 + 400 * mean_rating AS confidence
FROM (SELECT DISTINCT * FROM ratings)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating >= 0
GROUP BY user_id, movie_id
"""

DAILY_MODEL_ERROR = """
SELECT rated_at::DATE AS rated_on, count(*) AS rating_rows, count(score) AS scored_rows,
       sqrt(avg((rating - score) ^ 2)) AS rmse
FROM (
    SELECT r.*, list_dot_product(u.features, m.features) AS score
    FROM ratings r LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN movie_factors m USING (movie_id)
)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
GROUP BY rated_on
"""
