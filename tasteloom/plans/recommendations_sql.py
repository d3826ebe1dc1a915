"""DuckDB SQL equivalents of the stored-model recommendation jobs, using brute-force scoring."""

from tasteloom.plans.shared_sql import (
    FAVOURITES_CTE,
    KNOWN_USER_LISTS_CTE,
    CATALOGUE_FACTORS_CTE,
    top_ten,
)

_UNRATED_SCORES_CTE = f"""{CATALOGUE_FACTORS_CTE},
unrated_scores AS NOT MATERIALIZED (
    SELECT * FROM (
        SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS score
        FROM user_factors u, offered m
    ) ANTI JOIN ratings USING (user_id, movie_id)
)"""

_USER_LISTS_CTE = f"""{_UNRATED_SCORES_CTE},
user_lists AS ({top_ten("unrated_scores", "user_id", "score", "movie_id")})"""

_NONZERO_FACTORS_CTE = f"""{CATALOGUE_FACTORS_CTE},
directed AS (FROM offered WHERE list_dot_product(features, features) > 0)"""

MATCH_FAVOURITE_TITLES = f"""
WITH {FAVOURITES_CTE}
SELECT request_id, movie_id, title, matching_fragments FROM favourites JOIN movies USING (movie_id)
"""

REQUEST_CANDIDATES = f"""
WITH {FAVOURITES_CTE}
SELECT a.request_id, a.user_id, count(f.movie_id) AS favourites,
       count(m.movie_id) FILTER (f.movie_id IS NULL) AS candidates,
       count(v.movie_id) FILTER (f.movie_id IS NULL AND u.user_id IS NOT NULL) AS scorable
FROM askers a LEFT JOIN movies m ON true
LEFT JOIN favourites f ON f.request_id = a.request_id AND f.movie_id = m.movie_id
LEFT JOIN user_factors u ON u.user_id = a.user_id
LEFT JOIN movie_factors v ON v.movie_id = m.movie_id
GROUP BY ALL
"""

RECOMMEND_KNOWN_USERS = f"""
WITH {KNOWN_USER_LISTS_CTE}
SELECT request_id, place, user_id, movie_id, title, score
FROM known_user_lists JOIN movies USING (movie_id)
"""

RECOMMEND_KNOWN_USERS_UNRATED = f"""
WITH {KNOWN_USER_LISTS_CTE},
unrated_scores AS (FROM candidate_scores ANTI JOIN ratings USING (user_id, movie_id))
SELECT request_id, place, user_id, movie_id, title, score
FROM ({top_ten("unrated_scores", "request_id", "score", "movie_id")}) JOIN movies USING (movie_id)
"""

RECOMMEND_ALL_USERS = f"""
WITH {_USER_LISTS_CTE}
SELECT user_id, place, movie_id, title, score
FROM user_lists JOIN movies USING (movie_id)
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {_USER_LISTS_CTE}
SELECT movie_id, count(user_id) AS listed_users, count(*) FILTER (place = 1) AS first_places,
       listed_users / nullif((SELECT count(*) FROM user_factors), 0) AS user_share
FROM movies LEFT JOIN user_lists USING (movie_id) GROUP BY movie_id
"""

AUDIENCE_PER_MOVIE = f"""
WITH {_UNRATED_SCORES_CTE}
SELECT movie_id, place, user_id, score
FROM ({top_ten("unrated_scores", "movie_id", "score", "user_id")})
"""

SIMILAR_MOVIES = f"""
WITH {_NONZERO_FACTORS_CTE},
cosines AS NOT MATERIALIZED (
    SELECT a.movie_id, b.movie_id AS other_id,
           list_cosine_similarity(a.features, b.features) AS similarity
    FROM directed a JOIN directed b ON a.movie_id <> b.movie_id
)
SELECT n.movie_id, place, other_id AS similar_movie_id, title AS similar_title, similarity
FROM ({top_ten("cosines", "movie_id", "round(similarity, 9)", "other_id")}) n
JOIN movies m ON m.movie_id = n.other_id
"""

SIMILAR_TO_FAVOURITES = f"""
WITH {FAVOURITES_CTE}, {_NONZERO_FACTORS_CTE},
closeness AS (
    SELECT request_id, b.movie_id, max(list_cosine_similarity(a.features, b.features)) AS similarity
    FROM favourites JOIN directed a USING (movie_id), directed b
    GROUP BY ALL
),
others AS (FROM closeness ANTI JOIN favourites USING (request_id, movie_id))
SELECT request_id, place, movie_id, title, similarity
FROM ({top_ten("others", "request_id", "round(similarity, 9)", "movie_id")})
JOIN movies USING (movie_id)
"""
