"""The best movies for each vector and the best users for each movie. Ties go to the smaller id."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rint

from tasteloom.functions.arrays import as_matrix
from tasteloom.functions.direction_index import DirectionIndex
from tasteloom.functions.selection import (
    NOTHING_BANNED,
    Picks,
    ScoreChunks,
    best_entries,
    score_chunks,
)
from tasteloom.functions.title_search import with_favourites
from tasteloom.model import FactorModel
from tasteloom.operators.ordering import top_per_key
from tasteloom.operators.tiles import MovieScan, Vectors

# The approximate search starts with a shortlist of this many movies for each place of a list.
SHORTLIST_DEPTH = 32

# Sets of favourites are scored this many at a time; one of more than this counts as large.
SETS_PER_CHUNK = 16
LARGE_SET = 100


def best_movies(
    queries: DataFrame,
    key: str,
    movies: DataFrame,
    rank: int,
    count: int,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """The exact (key, place, movie_id, score) lists for a table of (key, features).

    `excluded` holds the (key, movie_id) pairs that must not be listed. With `decimals`, scores
    are compared after rounding, so that rounding noise cannot decide between equals.
    """
    kernel = partial(_exact_lists, decimals=decimals)
    scan = MovieScan(movies, rank)
    return _lists(
        scan, queries.select(key, "features"), key, kernel, count, excluded, decimals
    )


def nearly_best_movies(
    model: FactorModel, count: int, excluded: DataFrame, depth: int = SHORTLIST_DEPTH
) -> DataFrame:
    """Lists like those of `best_movies`, from a shortlist that suits each user's direction.

    A list depends only on its user, their exclusions and the movies. A greater `depth` finds more
    of the truly best and costs more.
    """
    if depth < 1:
        raise ValueError(f"depth must be positive, got {depth}")
    kernel = partial(_shortlisted_lists, depth=depth)
    scan = MovieScan(model.movies, model.rank)
    return _lists(scan, model.users, "user_id", kernel, count, excluded)


def best_other_movies(
    scan: MovieScan, requests: DataFrame, count: int, decimals: int | None = None
) -> DataFrame:
    """Like `best_movies` for (request_id, features, fragments), without the titles they name.

    Tasks resolve the fragments against the scan's titles, so favourites never become rows. A column
    `excluded`, if there is one, lists further movies to leave out.
    """
    kernel = partial(_lists_without_favourites, decimals=decimals)
    optional = {"excluded"}.intersection(requests.columns)
    queries = requests.select("request_id", "features", "fragments", *optional)
    return _lists(scan, queries, "request_id", kernel, count, None, decimals)


def best_movies_by_favourites(
    requests: DataFrame, titled: DataFrame, rank: int, count: int, decimals: int
) -> DataFrame:
    """For each (request_id, fragments), the other movies by their best score with any it names."""
    kernel = partial(_lists_near_favourites, decimals=decimals)
    scan = MovieScan(titled, rank, paired=True)
    queries = requests.select("request_id", "fragments")
    return _lists(scan, queries, "request_id", kernel, count, None, decimals)


def best_users(model: FactorModel, count: int, excluded: DataFrame) -> DataFrame:
    """The exact (movie_id, place, user_id, score) lists, leaving out the `excluded` pairs.

    Each task keeps the best of its own users for every movie, and only those are shuffled.
    """
    leaders = MovieScan(model.movies, model.rank).run(
        model.users,
        "user_id",
        partial(_leading_users, count=count),
        "movie_id BIGINT, user_id BIGINT, score DOUBLE",
        excluded.select("user_id", "movie_id"),
    )
    ranked = top_per_key(leaders, "movie_id", [desc("score"), "user_id"], count)
    return ranked.select("movie_id", "place", "user_id", "score")


def descending(score: str, decimals: int | None) -> Column:
    """Order by a score, rounded as the kernels round it."""
    return desc(score) if decimals is None else rint(col(score) * 10.0**decimals).desc()


def _lists(
    scan: MovieScan,
    queries: DataFrame,
    key: str,
    kernel: Callable,
    count: int,
    excluded: DataFrame | None,
    decimals: int | None = None,
) -> DataFrame:
    if count < 1:
        raise ValueError(f"a list needs at least one place, got {count}")
    schema = f"{key} BIGINT, place INT, movie_id BIGINT, score DOUBLE"
    pairs = None if excluded is None else excluded.select(key, "movie_id")
    lists = scan.run(queries, key, partial(kernel, key=key, count=count), schema, pairs)
    if scan.shards <= 1:
        return lists
    pooled = lists.groupBy(key, "movie_id").agg(F.max("score").alias("score"))
    merged = top_per_key(
        pooled, key, [descending("score", decimals), "movie_id"], count
    )
    return merged.select(*lists.columns)


def _exact_lists(
    batches: Iterable[pa.RecordBatch],
    movies: Vectors,
    key: str,
    count: int,
    decimals: int | None,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _list_rows(batch, key, movies, _pick(batch, movies, count, decimals))


def _shortlisted_lists(
    batches: Iterable[pa.RecordBatch], movies: Vectors, key: str, count: int, depth: int
) -> Iterator[pa.RecordBatch]:
    index = None
    for batch in batches:
        index = index or DirectionIndex(movies.matrix)
        picks = index.best(
            _features(batch, movies), count, _banned(batch, movies), depth
        )
        yield _list_rows(batch, key, movies, picks)


def _lists_without_favourites(
    batches: Iterable[pa.RecordBatch],
    movies: Vectors,
    key: str,
    count: int,
    decimals: int | None,
) -> Iterator[pa.RecordBatch]:
    def without(favourites: Iterator[np.ndarray], chunks: ScoreChunks) -> ScoreChunks:
        for start, scores in chunks:
            for row, named in zip(scores, favourites):
                row[named] = -np.inf
            yield start, scores

    for batch, favourites in with_favourites(batches, movies.titles):
        chunks = without(
            favourites, score_chunks(_features(batch, movies), movies.matrix)
        )
        picks = best_entries(chunks, count, _banned(batch, movies), decimals)
        yield _list_rows(batch, key, movies, picks)


def _lists_near_favourites(
    batches: Iterable[pa.RecordBatch],
    movies: Vectors,
    key: str,
    count: int,
    decimals: int,
) -> Iterator[pa.RecordBatch]:
    for batch, favourites in with_favourites(batches, movies.titles):
        rows = batched(
            (_best_member_scores(named, movies) for named in favourites), SETS_PER_CHUNK
        )
        chunks = (
            (number * SETS_PER_CHUNK, np.array(some))
            for number, some in enumerate(rows)
        )
        yield _list_rows(
            batch, key, movies, best_entries(chunks, count, NOTHING_BANNED, decimals)
        )


def _best_member_scores(members: np.ndarray, movies: Vectors) -> np.ndarray:
    """Each other movie's best score with any member. A large set does not score itself."""
    vectors = movies.matrix[members]
    is_large = len(members) > LARGE_SET
    columns = (
        np.delete(np.arange(len(movies.ids)), members) if is_large else slice(None)
    )
    scores = np.full(len(movies.ids), -np.inf)
    if len(members) and len(candidates := movies.matrix[columns]):
        peaks = (chunk.max(axis=0) for _, chunk in score_chunks(vectors, candidates))
        scores[columns] = reduce(np.maximum, peaks)
    scores[members] = -np.inf
    return scores


def _leading_users(
    batches: Iterable[pa.RecordBatch], movies: Vectors, count: int
) -> Iterator[pa.RecordBatch]:
    leaders = []
    for batch in batches:
        batch = batch.sort_by("user_id")
        users, columns = _banned(batch, movies)
        by_movie = columns.argsort()
        chunks = score_chunks(movies.matrix, _features(batch, movies))
        picks = best_entries(chunks, count, (columns[by_movie], users[by_movie]))
        picks = picks._replace(columns=batch["user_id"].to_numpy()[picks.columns])
        leaders = [Picks.joined([*leaders, picks]).best(count) if leaders else picks]
    for rows, user_ids, scores in leaders:
        yield pa.record_batch(
            {"movie_id": movies.ids[rows], "user_id": user_ids, "score": scores}
        )


def _pick(
    batch: pa.RecordBatch, movies: Vectors, count: int, decimals: int | None = None
) -> Picks:
    chunks = score_chunks(_features(batch, movies), movies.matrix)
    return best_entries(chunks, count, _banned(batch, movies), decimals)


def _features(batch: pa.RecordBatch, movies: Vectors) -> np.ndarray:
    return as_matrix(batch["features"], movies.rank)


def _banned(batch: pa.RecordBatch, movies: Vectors) -> tuple[np.ndarray, np.ndarray]:
    return (
        movies.locate(batch["excluded"])
        if "excluded" in batch.column_names
        else NOTHING_BANNED
    )


def _list_rows(
    batch: pa.RecordBatch, key: str, movies: Vectors, picks: Picks
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            key: batch[key].take(picks.rows),
            "place": picks.places(),
            "movie_id": movies.ids[picks.columns],
            "score": picks.scores,
        }
    )
