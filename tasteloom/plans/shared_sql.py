"""Common table expressions shared by the DuckDB queries of several jobs."""


def top_ten(source: str, key: str, score: str, tiebreak: str) -> str:
    """Build a query for the top ten rows per key by `score`, with the rank in `place`.

    Pre-filtering on the tenth-highest score avoids a full sort in DuckDB.
    """
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY {key} ORDER BY {score} DESC, {tiebreak}))::INT place
    FROM {source}
    JOIN (SELECT {key}, max({score}, 10)[-1] AS tenth FROM {source} GROUP BY ALL) USING ({key})
    WHERE {score} >= tenth QUALIFY place <= 10
"""


TRIPLES_CTE = """
triples AS (
    SELECT user_id, movie_id, rating FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
)"""

SCORED_CTE = """
scored AS (
    SELECT user_id, movie_id, rating, list_dot_product(u.features, m.features) AS score
    FROM ratings JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
    WHERE rating IS NOT NULL
)"""

CATALOGUE_FACTORS_CTE = """
offered AS (SELECT movie_id, features FROM movie_factors SEMI JOIN movies USING (movie_id))"""

FAVOURITES_CTE = """
askers AS (SELECT DISTINCT request_id, user_id FROM favourite_requests),
favourites AS (
    SELECT request_id, movie_id, count(DISTINCT fragment)::INT AS matching_fragments
    FROM (SELECT request_id, unnest(fragments) AS fragment FROM favourite_requests)
    JOIN movies ON title LIKE '%' || fragment || '%'
    GROUP BY ALL
)"""

KNOWN_USER_LISTS_CTE = f"""{FAVOURITES_CTE}, {CATALOGUE_FACTORS_CTE},
candidate_scores AS (
    FROM (
        SELECT request_id, user_id, movie_id, list_dot_product(u.features, m.features) AS score
        FROM askers JOIN user_factors u USING (user_id), offered m
    ) ANTI JOIN favourites USING (request_id, movie_id)
),
known_user_lists AS ({top_ten("candidate_scores", "request_id", "score", "movie_id")})"""

ACCEPTED_RATINGS_CTE = r"""
rating_fields AS (
    SELECT [regexp_replace(f, '^"(.*)"$', '\1') FOR f IN string_split(line_text, ',')] AS f
    FROM delivery_lines WHERE file_name = 'ratings.csv'
),
accepted_ratings AS (
    SELECT try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
           try_cast(f[3] AS DOUBLE) AS rating,
           make_timestamp(try_cast(f[4] AS BIGINT) * 1000000) AS rated_at
    FROM rating_fields
    WHERE len(f) = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL
      AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
      AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[4], '[0-9]{0,10}')
)"""
