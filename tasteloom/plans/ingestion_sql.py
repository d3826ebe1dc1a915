"""DuckDB reference queries for the ingestion jobs."""

from tasteloom.plans.shared_sql import ACCEPTED_RATINGS_CTE


def csv_fields(file_name: str, count: int) -> str:
    """Build a `fields` CTE that parses a file's lines of `count` fields into unquoted list `f`."""
    pattern = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * count)
    groups = ", ".join(
        f"regexp_extract(line_text, '^{pattern}$', {i + 1})" for i in range(count)
    )
    return f"""
fields AS (
    SELECT line_id, delivered_on,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f
    FROM (
        SELECT *, [{groups}] AS raw
        FROM delivery_lines
        WHERE file_name = '{file_name}' AND regexp_full_match(line_text, '{pattern}')
    )
)"""


def is_id(field: str) -> str:
    """Build a SQL predicate that checks whether a string field is a valid 64-bit integer."""
    return f"(regexp_full_match({field}, '-?[0-9]+') AND try_cast({field} AS BIGINT) IS NOT NULL)"


PARSE_RATING_TRIPLES = rf"""
SELECT line_id,
       len(f) >= 3 AND {is_id("f[1]")} AND {is_id("f[2]")}
           AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?') AS accepted,
       if(accepted, try_cast(f[1] AS BIGINT), NULL) AS user_id,
       if(accepted, try_cast(f[2] AS BIGINT), NULL) AS movie_id,
       if(accepted, try_cast(f[3] AS DOUBLE), NULL) AS rating
FROM (
    SELECT line_id, [trim(piece, ' ') FOR piece IN string_split(line_text, ',')] AS f
    FROM delivery_lines
    WHERE file_name = 'ratings.csv' AND line_text <> 'userId,movieId,rating,timestamp'
)
"""

UPSERT_RATINGS = f"""
WITH {ACCEPTED_RATINGS_CTE},
versions AS (
    SELECT *, false AS delivered FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    UNION ALL SELECT *, true FROM accepted_ratings
)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN bool_and(delivered) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
            WHEN delivered THEN 'updated' ELSE 'kept' END AS outcome
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, delivered DESC, rating DESC
) = 1
"""

UPSERT_CATALOGUE = f"""
WITH {csv_fields("movies.csv", 3)},
latest AS (
    SELECT try_cast(f[1] AS BIGINT) AS movie_id, f[2] AS title, f[3] AS genres
    FROM fields WHERE {is_id("f[1]")}
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY delivered_on DESC, line_id DESC) = 1
)
SELECT d.*,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN d.title IS DISTINCT FROM m.title OR d.genres IS DISTINCT FROM m.genres
            THEN 'updated' ELSE 'kept' END AS outcome
FROM latest d LEFT JOIN movies m ON m.movie_id = d.movie_id
UNION ALL
SELECT *, 'kept' FROM movies ANTI JOIN latest USING (movie_id)
"""
