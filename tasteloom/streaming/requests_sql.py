"""DuckDB batch query equivalent to the final output of the request stream."""

from tasteloom.plans.shared_sql import KNOWN_USER_LISTS_CTE

REQUEST_ANSWERS = f"""
WITH {KNOWN_USER_LISTS_CTE}
SELECT request_id,
       CASE WHEN user_id IS NULL THEN 'new_user'
            WHEN user_id IN (SELECT user_id FROM user_factors) THEN 'served'
            ELSE 'unknown_user' END AS status,
       coalesce(listed, []) AS movie_ids
FROM askers LEFT JOIN (
    SELECT request_id, list(movie_id ORDER BY place) AS listed FROM known_user_lists GROUP BY ALL
) USING (request_id)
"""
