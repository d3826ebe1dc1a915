"""DuckDB reference queries for the exploration jobs."""

EXPLORATION_REPORT = """
WITH per_user AS (SELECT count(*) AS n FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id),
per_movie AS (SELECT count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT
    (SELECT coalesce(list(DISTINCT rating ORDER BY rating), []) FROM ratings
     WHERE rating IS NOT NULL) AS rating_values,
    (SELECT count(*) FROM ratings WHERE rating IS NULL) AS null_ratings,
    (SELECT min(n) FROM per_user) AS min_per_user,
    (SELECT min(n) FROM per_movie) AS min_per_movie,
    (SELECT count(*) FROM per_user WHERE n = 20) AS users_with_20,
    (SELECT count(*) FROM per_user) AS user_count,
    (SELECT count(*) FROM per_movie) AS rated_movies,
    (SELECT count(*) FROM movies) AS catalogue_movies,
    (SELECT count(*) FROM movies ANTI JOIN ratings USING (movie_id)) AS unrated_movies,
    (SELECT count(DISTINCT genres) FROM movies) AS genre_texts,
    (SELECT count(DISTINCT genre)
     FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies)) AS genre_count
"""

COLUMN_PROFILE = "UNION ALL".join(f"""
SELECT table_name, column_name, ordinal_position::INT AS column_number,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       (SELECT count(*) FROM {table}) AS total_rows, non_null_rows
FROM information_schema.columns
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*)
      INTO NAME column_name VALUE non_null_rows) USING (column_name)
WHERE table_name = '{table}'
""" for table in ("ratings", "movies", "movie_links", "movie_tags"))

_UNKNOWN_MOVIE = (
    "movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)"
)
_NULL_ID = "user_id IS NULL OR movie_id IS NULL"
_FAILURE_COUNT_EXPRS = {
    "ratings": {
        "ratings_null_id": f"count(*) FILTER ({_NULL_ID})",
        "ratings_null_rating": "count(*) - count(rating)",
        "ratings_off_scale": "count(*) FILTER (rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))",
        "ratings_unknown_movie": f"count(*) FILTER ({_UNKNOWN_MOVIE})",
        "ratings_repeated_row": "count(*) - count(DISTINCT (user_id, movie_id, rating, rated_at))",
        "ratings_repeated_pair": f"""count(*) FILTER (NOT ({_NULL_ID}))
            - count(DISTINCT (user_id, movie_id)) FILTER (NOT ({_NULL_ID}))""",
    },
    "movies": {
        "movies_no_title": "count(*) FILTER (title IS NULL OR title = '')",
        "movies_no_genres": "count(*) FILTER (genres IS NULL OR genres = '')",
    },
    "movie_links": {"links_unknown_movie": f"count(*) FILTER ({_UNKNOWN_MOVIE})"},
    "movie_tags": {
        "tags_null_id": f"count(*) FILTER ({_NULL_ID})",
        "tags_unknown_movie": f"count(*) FILTER ({_UNKNOWN_MOVIE})",
        "tags_repeated_row": "count(*) - count(DISTINCT (user_id, movie_id, tag_text, tagged_at))",
    },
}

VALIDATE_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS checked_rows, {count_expr} AS failed_rows FROM {table}"
    for table, checks in _FAILURE_COUNT_EXPRS.items()
    for name, count_expr in checks.items()
)

NULL_RATINGS = "SELECT user_id, movie_id, rated_at FROM ratings WHERE rating IS NULL"

RATING_HISTOGRAM = """
SELECT rating, row_number() OVER (ORDER BY rating) AS place, count(*) AS rating_rows,
       count(*) / sum(count(*)) OVER () AS share
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
"""

RATING_SUMMARY = """
SELECT count(rating) AS rating_rows, avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating,
       min(rating) AS min_rating, quantile_cont(rating, 0.25) AS q25,
       quantile_cont(rating, 0.5) AS q50, quantile_cont(rating, 0.75) AS q75,
       max(rating) AS max_rating
FROM ratings
"""

USER_ACTIVITY_DISTRIBUTION = """
SELECT rating_rows, count(*) AS user_count,
       (sum(count(*)) OVER (ORDER BY rating_rows DESC))::BIGINT AS users_at_least
FROM (SELECT count(*) AS rating_rows FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)
GROUP BY rating_rows
"""

RATINGS_PER_MOVIE = """
SELECT movie_id, title, count(*) AS rating_rows, count(DISTINCT user_id) AS raters
FROM ratings LEFT JOIN movies USING (movie_id)
WHERE movie_id IS NOT NULL GROUP BY ALL
"""

SINGLE_RATER_MOVIES = """
SELECT movie_id, any_value(user_id) AS user_id, count(*) AS rating_rows
FROM ratings r WHERE movie_id IS NOT NULL AND r.user_id IS NOT NULL
GROUP BY movie_id HAVING count(DISTINCT r.user_id) = 1
"""

UNRATED_MOVIES = "SELECT movie_id, title FROM movies ANTI JOIN ratings USING (movie_id)"

MOVIE_GENRES = (
    "SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies"
)

GENRE_COMBINATIONS = """
SELECT genres, count(*) AS movie_count FROM movies WHERE genres IS NOT NULL GROUP BY genres
"""

MOVIES_PER_GENRE = """
SELECT genre, count(*) AS movie_count,
       (row_number() OVER (ORDER BY count(*) DESC, genre))::INT AS place
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies) GROUP BY genre
"""

GENRE_RATING_COVERAGE = """
SELECT genre, count(DISTINCT r.movie_id) AS rated_movies,
       count(*) FILTER (r.movie_id IS NULL) AS unrated_movies, count(r.movie_id) AS rating_rows,
       count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
FROM (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) g
LEFT JOIN ratings r ON r.movie_id = g.movie_id
GROUP BY genre
"""

MOVIE_OVERVIEW = """
WITH rated AS (
    SELECT movie_id, count(rating) AS n, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id
),
tag_uses AS (
    SELECT movie_id, lower(trim(tag_text, ' ')) AS tag, count(*) AS uses
    FROM movie_tags WHERE tag <> '' GROUP BY ALL
),
tagged AS (
    SELECT movie_id, sum(uses)::BIGINT AS n, first(tag ORDER BY uses DESC, tag) AS top_tag
    FROM tag_uses GROUP BY movie_id
)
SELECT movie_id, title, imdb_id, tmdb_id, coalesce(rated.n, 0) AS rating_count, mean_rating,
       coalesce(tagged.n, 0) AS tag_count, top_tag
FROM movies LEFT JOIN movie_links USING (movie_id) LEFT JOIN rated USING (movie_id)
LEFT JOIN tagged USING (movie_id)
"""
