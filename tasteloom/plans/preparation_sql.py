"""DuckDB SQL equivalents of the preparation jobs that involve no randomness."""

from tasteloom.plans.shared_sql import FAVOURITES_CTE, TRIPLES_CTE

RATING_MATRIX = f"""
WITH {TRIPLES_CTE}
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids,
       list(mean_rating ORDER BY movie_id) AS mean_ratings
FROM (SELECT user_id, movie_id, avg(rating) AS mean_rating FROM triples GROUP BY ALL)
GROUP BY user_id
"""

MATRIX_POSITIONS = f"""
WITH {TRIPLES_CTE}
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS matrix_position
FROM (SELECT 'user' AS side, user_id AS id FROM triples UNION SELECT 'movie', movie_id FROM triples)
"""

PREFERENCE_CONFIDENCE = f"""
WITH {TRIPLES_CTE}
SELECT user_id, movie_id, avg(rating) AS mean_rating, (mean_rating > 0)::DOUBLE AS preference,
       1 + 400 * mean_rating AS confidence
FROM triples WHERE rating >= 0 GROUP BY user_id, movie_id
"""

RATINGS_BY_RELEVANCE = f"""
WITH {TRIPLES_CTE}
SELECT row_number() OVER (ORDER BY user_id DESC, rating DESC, movie_id) AS place, * FROM triples
"""

USER_TRAITS = """
WITH rated AS (
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
),
by_part AS (
    SELECT user_id, hour(rated_at) // 6 AS part, count(*) AS n
    FROM rated WHERE rated_at IS NOT NULL GROUP BY ALL
),
genres AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies),
by_genre AS (
    SELECT user_id, genre, sum(rating) AS stars FROM rated JOIN genres USING (movie_id) GROUP BY ALL
)
FROM (
    SELECT user_id, 'stars:' || floor(avg(rating) + 0.5)::BIGINT AS trait
    FROM rated GROUP BY user_id
    UNION ALL SELECT user_id, 'since:' || year(min(rated_at)) FROM rated GROUP BY user_id
    UNION ALL
    SELECT user_id, 'genre:' || first(genre ORDER BY stars DESC, genre) FROM by_genre GROUP BY ALL
    UNION ALL
    SELECT user_id, 'time:'
           || ['night', 'morning', 'afternoon', 'evening'][1 + first(part ORDER BY n DESC, part)]
    FROM by_part GROUP BY ALL
)
WHERE trait IS NOT NULL
"""

APPEND_NEW_USERS = f"""
WITH {TRIPLES_CTE}, {FAVOURITES_CTE}
SELECT *, NULL::BIGINT AS request_id FROM triples
UNION ALL
SELECT (SELECT max(user_id) FROM triples) + dense_rank() OVER (ORDER BY request_id), movie_id,
       (SELECT max(rating) FROM triples), request_id
FROM favourites JOIN askers USING (request_id)
WHERE user_id IS NULL AND EXISTS (FROM triples)
"""
