"""An ALS half-step as a join and aggregation: solve one set of factors with the other fixed.

Each vector's normal equations are sums over its matrix cells. Spark partially aggregates them
before the shuffle, so a movie with most of the ratings costs no more to reduce than any other.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from tasteloom.functions.arrays import as_matrix, as_vectors
from tasteloom.functions.normal_equations import (
    upper_triangle_mask,
    solve_systems,
    unpack,
)
from tasteloom.functions.vectors import zero_vector
from tasteloom.model import FactorModel
from tasteloom.operators.als.trainer import Objective, ScoreSums
from tasteloom.operators.joins import fits_broadcast, lookup_join
from tasteloom.operators.matrix import by_user
from tasteloom.operators.scoring import score_rows
from tasteloom.operators.skew import find_hot_keys


def get_vectors_or_zeros(ids: DataFrame, factors: DataFrame, rank: int) -> DataFrame:
    """Return the stored vector for each of the given ids, or a zero vector if it is missing."""
    features = coalesce("features", zero_vector(rank))
    return ids.join(factors, ids.columns, "left").withColumn("features", features)


def solve_users(
    cells: DataFrame, movies: DataFrame, objective: Objective, row_count: float = 0
) -> DataFrame:
    """Solve for (user_id, weight, features) of each user with cells for the given movies.

    Most users have few cells, which are far cheaper to shuffle than their aggregated equations.
    If `row_count`, the approximate number of cells, is given, the task count scales with it.
    """
    movies = movies.select("movie_id", "features")
    if fits_broadcast(movies):
        joined_dfs = [by_user(cells, row_count).join(broadcast(movies), "movie_id")]
    elif (hot_keys := find_hot_keys(cells, "user_id")) is None:
        joined_dfs = [lookup_join(cells, movies, "movie_id").repartition("user_id")]
    else:
        # With this many movies, a user can cause skew even with only one cell per movie.
        joined_dfs = [
            lookup_join(
                cells.join(hot_keys, "user_id", "anti"), movies, "movie_id"
            ).repartition("user_id"),
            lookup_join(cells.join(hot_keys, "user_id", "semi"), movies, "movie_id"),
        ]
    sums_df = reduce(
        DataFrame.union,
        (
            aggregate_normal_equations(df, "user_id", objective.rank)
            for df in joined_dfs
        ),
    )
    return solve_normal_equations(sums_df, objective, movies)


def solve_movies(cells: DataFrame, users: DataFrame, objective: Objective) -> DataFrame:
    """Solve for (movie_id, weight, features) of each movie with cells for the given users."""
    joined_df = lookup_join(cells, users.select("user_id", "features"), "user_id")
    return solve_normal_equations(
        aggregate_normal_equations(joined_df, "movie_id", objective.rank),
        objective,
        users,
    )


def normal_equation_terms(rank: int) -> list[str]:
    """Return SQL for a (weight, target, features) row's term in each packed equation entry."""
    return [
        f"features[{i}] * {'target' if j == rank else f'features[{j}] * weight'}"
        for i, j in np.argwhere(upper_triangle_mask(rank, sides=1))
    ]


def aggregate_normal_equations(df: DataFrame, key: str, rank: int) -> DataFrame:
    """Aggregate (key, weight, target, features) rows to each key's weight and packed equations."""
    sum_exprs = (f"sum({term})" for term in normal_equation_terms(rank))
    return df.groupBy(key).agg(
        F.sum("weight").alias("weight"),
        expr(f"array({', '.join(sum_exprs)})").alias("sums"),
    )


def solve_normal_equations(
    df: DataFrame, objective: Objective, fixed_factors: DataFrame
) -> DataFrame:
    """Replace the `sums` column, built from `fixed_factors`, with the solved `features`."""
    rank = objective.rank
    gram = gram_matrix(fixed_factors, rank) if objective.implicit else 0.0
    packed_size = np.count_nonzero(upper_triangle_mask(rank, sides=1))

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            systems = unpack(as_matrix(batch["sums"], packed_size), rank, sides=1)
            systems[..., :rank] += gram
            vectors = solve_systems(
                systems, objective.ridges(batch["weight"].to_numpy())
            )
            yield batch.drop_columns("sums").append_column(
                "features", as_vectors(vectors)
            )

    features = lit(None).cast("array<double>")
    return df.mapInArrow(
        solve_batches, df.drop("sums").withColumn("features", features).schema
    )


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the rank-by-rank Gram matrix (sum of outer products) of the `features` column."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, rank))
        for batch in batches:
            matrix = as_matrix(batch["features"], rank)
            total += matrix.T @ matrix
        yield pa.record_batch({"entry": np.arange(total.size), "value": total.ravel()})

    partials_df = vectors.select("features").mapInArrow(
        sum_partition, "entry BIGINT, value DOUBLE"
    )
    gram = np.zeros((rank, rank))
    for entry, value in partials_df.groupBy("entry").sum("value").collect():
        gram.flat[entry] = value
    return gram


def score_sums(cells: DataFrame, model: FactorModel) -> ScoreSums:
    """Compute the implicit loss aggregates. The model must have a vector for each id in `cells`."""
    scored_df = score_rows(cells.filter(col("weight") > 0), model)
    sums = scored_df.selectExpr(
        "sum(weight * score * score)", "sum(target * score)", "sum(score)"
    )
    return ScoreSums(
        gram_matrix(model.users, model.rank),
        gram_matrix(model.movies, model.rank),
        *(value or 0.0 for value in sums.first()),
    )
