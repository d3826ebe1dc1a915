"""Jobs that train and evaluate the implicit-feedback model.

Models are saved to `<output_dir>/model`, which can be passed to any scoring job as its
`model_dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from tasteloom.model import union_sides
from tasteloom.operators import implicit, splits
from tasteloom.operators.als.trainer import validate_sweeps
from tasteloom.operators.matrix import CONFIDENCE_PER_STAR, PAIR_KEYS
from tasteloom.operators.score_matrix import percentile_ranks
from tasteloom.plans.inputs import read_feedback
from tasteloom.sources.csv_files import RATINGS_CSV, read_csv
from tasteloom.sources.models import load_model, model_store


def implicit_start_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = implicit.RANK,
    seed: int = implicit.SEED,
) -> DataFrame:
    """Initialize a small random factor vector for every user and movie in the feedback matrix."""
    feedback = read_feedback(spark, data_dir)
    initial_model = implicit.init_random_model(
        feedback.user_ids, feedback.movie_ids, rank, seed
    )
    return union_sides(initial_model.users, initial_model.movies)


def implicit_user_update(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Solve for the user factors with the saved movie factors held fixed."""
    model = load_model(spark, model_dir or data_dir)
    return implicit.update_users(read_feedback(spark, data_dir), model)


def implicit_movie_update(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Solve for the movie factors with the saved user factors held fixed."""
    model = load_model(spark, model_dir or data_dir)
    return implicit.update_movies(read_feedback(spark, data_dir), model)


def implicit_loss(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved model's four losses over the full matrix, including unrated cells."""
    model = load_model(spark, model_dir or data_dir)
    return implicit.compute_losses(read_feedback(spark, data_dir), model)


def implicit_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = implicit.RANK,
    reg: float = implicit.REG,
    alpha: float = CONFIDENCE_PER_STAR,
    sweeps: int = implicit.SWEEPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a model on all ratings, save it, and return its factors."""
    save_model = model_store(spark, output_dir).save
    model = implicit.fit(
        read_feedback(spark, data_dir, alpha), rank, reg, sweeps, keep=save_model
    )
    return union_sides(model.users, model.movies)


def implicit_training_run(
    spark: SparkSession,
    csv_dir: str,
    *,
    rank: int = implicit.RANK,
    reg: float = implicit.REG,
    alpha: float = CONFIDENCE_PER_STAR,
    sweeps: int = implicit.SWEEPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on ratings.csv in `csv_dir`, save the model, and return the loss history."""
    validate_sweeps(sweeps)
    feedback = implicit.Feedback.of(read_csv(spark, csv_dir, RATINGS_CSV), alpha)
    with feedback.cached() as cached, cached.trainer(rank) as trainer:
        initial_model = implicit.init_random_model(
            trainer.user_ids, trainer.movie_ids, rank
        )
        training = implicit.TrainingRun(trainer, initial_model, reg)
        while training.step < sweeps:
            training.advance()
        model_store(spark, output_dir).save(training.model())
    return implicit.loss_history(spark, training.history)


def implicit_resume_training(
    spark: SparkSession,
    data_dir: str,
    *,
    sweeps: int = implicit.SWEEPS,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Resume training from saved factors with checkpointing, and return the loss history.

    Each completed step commits its factors together with the loss history. A rerun with the same
    `output_dir` resumes from the latest checkpoint until `sweeps` steps are complete.
    """
    validate_sweeps(sweeps)
    store = model_store(spark, output_dir)
    history = [
        implicit.Losses(*losses) for losses in store.versions.note().get("losses", [])
    ]
    if len(history) <= sweeps:
        saved_model = (
            store.load() if history else load_model(spark, model_dir or data_dir)
        )
        feedback = read_feedback(spark, data_dir)
        with feedback.cached() as cached, cached.trainer(saved_model.rank) as trainer:
            initial_model = implicit.init_from_stored_model(
                trainer.user_ids, trainer.movie_ids, saved_model
            )
            training = implicit.TrainingRun(trainer, initial_model, history=history)
            while training.step < sweeps:
                training.advance()
                store.save(training.model(), note={"losses": training.history})
        history = training.history
    return implicit.loss_history(spark, history[: sweeps + 1])


def implicit_holdout_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = implicit.RANK,
    sweeps: int = implicit.SWEEPS,
) -> DataFrame:
    """Fit on the training split and return each held-out movie's percentile rank for its user."""
    feedback = read_feedback(spark, data_dir)
    cells, pairs = map(splits.with_split, (feedback.cells, feedback.pairs))
    train = implicit.Feedback(
        splits.only(cells, splits.TRAIN), splits.only(pairs, splits.TRAIN)
    )
    model = implicit.fit(train, rank, sweeps=sweeps)
    ranked = splits.with_split(percentile_ranks(splits.held_out(cells), model))
    return ranked.select(*PAIR_KEYS, "split_name", "score", "percentile_rank")
