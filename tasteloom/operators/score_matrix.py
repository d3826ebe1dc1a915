"""Compute statistics over the full user-by-movie score matrix without materializing it."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, when

from tasteloom.functions.arrays import as_matrix
from tasteloom.functions.selection import score_chunks
from tasteloom.functions.vectors import dot, zero_vector
from tasteloom.model import FactorModel
from tasteloom.operators.joins import lookup_join
from tasteloom.operators.matrix import PAIR_KEYS
from tasteloom.operators.quality import RATING_SCALE
from tasteloom.operators.tiles import MovieScan, Vectors

# Summation order changes a dot product by less than this fraction of its maximum magnitude.
ROUNDING_TOLERANCE = 1e-14

SORT_CUTOFF = 16


def score_summary(model: FactorModel) -> DataFrame:
    """Return each user's min, mean and max score and count of scores outside the rating scale."""
    scan = MovieScan(model.movies, model.rank)
    shard_stats = scan.run(
        model.users,
        "user_id",
        _summarize_scores,
        "user_id BIGINT, scored_movies BIGINT, min_score DOUBLE, mean_score DOUBLE,"
        " max_score DOUBLE, off_scale BIGINT",
    )
    if scan.shards == 1:
        return shard_stats
    if scan.shards == 0:
        users = model.users.select("user_id")
        return users.join(shard_stats, "user_id", "left").fillna(
            0, ["scored_movies", "off_scale"]
        )
    return shard_stats.groupBy("user_id").agg(
        F.sum("scored_movies").alias("scored_movies"),
        F.min("min_score").alias("min_score"),
        expr("sum(mean_score * scored_movies) / sum(scored_movies)").alias(
            "mean_score"
        ),
        F.max("max_score").alias("max_score"),
        F.sum("off_scale").alias("off_scale"),
    )


def percentile_ranks(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Return each distinct pair's score and the fraction of movies scoring higher for that user.

    Both are null for a pair that the model cannot score.
    """
    movies = model.movies.withColumnRenamed("features", "movie_vector")
    with_users = pairs.select(*PAIR_KEYS).join(model.users, "user_id", "left")
    queries = lookup_join(with_users, movies, "movie_id", "left").select(
        *PAIR_KEYS,
        dot("features", "movie_vector", model.rank).alias("score"),
        coalesce("features", zero_vector(model.rank)).alias("features"),
    )
    scan = MovieScan(model.movies, model.rank)
    if scan.shards == 0:
        return queries.select(
            *PAIR_KEYS, "score", col("score").alias("percentile_rank")
        )
    schema = "user_id BIGINT, movie_id BIGINT, score DOUBLE, higher BIGINT"
    counts = scan.run(queries, "user_id", _count_higher_scores, schema)
    if scan.shards > 1:
        counts = counts.groupBy(*PAIR_KEYS, "score").agg(
            F.sum("higher").alias("higher")
        )
    percentile_rank = when(isnotnull("score"), col("higher") / scan.movie_count)
    return counts.select(*PAIR_KEYS, "score", percentile_rank.alias("percentile_rank"))


def _summarize_scores(
    batches: Iterable[pa.RecordBatch], movies: Vectors
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        user_vectors = as_matrix(batch["features"], movies.rank)
        chunk_stats = [
            (
                scores.min(axis=1),
                scores.max(axis=1),
                _count_per_row(
                    (scores < RATING_SCALE[0]) | (scores > RATING_SCALE[-1])
                ),
            )
            for _, scores in score_chunks(user_vectors, movies.matrix)
        ]
        min_scores, max_scores, off_scale_counts = map(
            np.concatenate, zip(*chunk_stats)
        )
        yield pa.record_batch(
            {
                "user_id": batch["user_id"],
                "scored_movies": np.full(len(user_vectors), len(movies.ids)),
                "min_score": min_scores,
                "mean_score": user_vectors
                @ movies.matrix.sum(axis=0)
                / len(movies.ids),
                "max_score": max_scores,
                "off_scale": off_scale_counts,
            }
        )


def _count_higher_scores(
    batches: Iterable[pa.RecordBatch], movies: Vectors
) -> Iterator[pa.RecordBatch]:
    """Count the higher-scoring movies for each pair, scoring each user only once per batch."""
    max_abs_features = np.abs(movies.matrix).max(axis=0)
    for batch in batches:
        batch = batch.sort_by("user_id")
        user_vectors = as_matrix(batch["features"], movies.rank)
        # The tolerance stops rounding error from ranking a movie, or one with an identical
        # vector, above itself.
        tolerances = ROUNDING_TOLERANCE * (np.abs(user_vectors) @ max_abs_features)
        user_offsets = np.unique(batch["user_id"], return_index=True)[1]
        bars = np.split(
            batch["score"].fill_null(0).to_numpy() + tolerances, user_offsets[1:]
        )
        user_scores = (
            row
            for _, chunk in score_chunks(user_vectors[user_offsets], movies.matrix)
            for row in chunk
        )
        higher_counts = np.concatenate(list(map(_count_above, user_scores, bars)))
        yield batch.select([*PAIR_KEYS, "score"]).append_column("higher", higher_counts)


def _count_above(scores: np.ndarray, bars: np.ndarray) -> np.ndarray:
    if len(bars) < SORT_CUTOFF:
        return _count_per_row(scores > bars[:, None])
    return len(scores) - np.sort(scores).searchsorted(bars, side="right")


def _count_per_row(mask: np.ndarray) -> np.ndarray:
    """Count true values row by row, which is several times faster than summing along an axis."""
    return np.fromiter(map(np.count_nonzero, mask), dtype=np.int64, count=len(mask))
