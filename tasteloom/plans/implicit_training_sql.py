"""DuckDB reference query for the implicit-feedback losses, summed over the dense matrix."""

from tasteloom.plans.shared_sql import TRIPLES_CTE

IMPLICIT_LOSS = f"""
WITH {TRIPLES_CTE},
rated AS (SELECT user_id, movie_id, avg(rating) AS r FROM triples WHERE rating >= 0 GROUP BY ALL),
users AS (FROM (SELECT DISTINCT user_id FROM rated) LEFT JOIN user_factors USING (user_id)),
films AS (FROM (SELECT DISTINCT movie_id FROM rated) LEFT JOIN movie_factors USING (movie_id)),
cells AS (
    SELECT 1 + 400 * coalesce(r, 0) AS confidence, (coalesce(r, 0) > 0)::DOUBLE - score AS miss
    FROM (
        SELECT user_id, movie_id, coalesce(list_dot_product(u.features, m.features), 0) AS score
        FROM users u, films m
    ) LEFT JOIN rated USING (user_id, movie_id)
),
sizes AS (
    SELECT coalesce(sum(list_dot_product(features, features)), 0) AS squares
    FROM (FROM users UNION ALL FROM films)
)
SELECT *, weighted_error + penalty AS total_loss
FROM (
    SELECT (SELECT count(*) FROM users) AS user_count, (SELECT count(*) FROM films) AS movie_count,
           coalesce(sum(miss * miss), 0) AS squared_error,
           coalesce(sum(confidence * miss * miss), 0) AS weighted_error,
           20 * (SELECT squares FROM sizes) AS penalty
    FROM cells
)
"""
