"""Alternating least squares (ALS) over matrix cells, for both explicit and implicit feedback.

A cell is a (user_id, movie_id, weight, target) row. Cells for the same user-movie pair are
additive, and hot users must be pre-aggregated to one cell per movie. Each iteration solves exactly
for the user factors with the movie factors fixed, and then vice versa.

`pyspark.ml.recommendation.ALS` is unsuitable here: it supports only 32-bit ids, cannot warm-start
from stored factors or report between iterations, always scales regularisation by rating counts,
and puts all ratings of a movie in one task.
"""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame

from tasteloom.operators.als.by_broadcast import (
    BATCH_SETTINGS,
    BroadcastTrainer,
    max_broadcast_movies,
)
from tasteloom.operators.als.by_join import NoOpTrainer, JoinTrainer
from tasteloom.operators.als.trainer import Trainer
from tasteloom.session import default_settings
from tasteloom.sources.storage import materialize


@contextmanager
def open_trainer(
    cells: DataFrame,
    rank: int,
    held_out: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> Iterator[Trainer]:
    """Yield a trainer for up to `rank` factors, which retains the cells until the context exits.

    Movie factors are broadcast if the movie count is small enough, and joined otherwise. Both
    strategies produce the same model. `held_out` has (user_id, movie_id, rating) rows used only for
    evaluation. If given, `pairs` is used to count movies, as a cheaper source of the cells' ids.
    """
    spark = cells.sparkSession
    max_movies = max_broadcast_movies(
        spark, [rank], copies=1 if held_out is None else 2
    )
    movie_counts = (cells if pairs is None else pairs).groupBy("movie_id").count()
    collected_counts = movie_counts.limit(max_movies + 1).toArrow()
    if 0 < len(collected_counts) <= max_movies:
        trainer = BroadcastTrainer(cells, collected_counts, held_out)
    else:
        trainer_cls = JoinTrainer if len(collected_counts) else NoOpTrainer
        trainer = trainer_cls(
            cells, materialize(movie_counts.select("movie_id")), held_out
        )
    with closing(trainer), default_settings(spark, BATCH_SETTINGS):
        yield trainer
