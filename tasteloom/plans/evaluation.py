"""Jobs that evaluate a saved model against the ratings."""

from pyspark.sql import DataFrame, SparkSession

from tasteloom.operators import errors, ranking_quality, score_matrix, scoring
from tasteloom.plans.inputs import read_triples
from tasteloom.sources.models import load_model
from tasteloom.sources.tables import read_table


def score_rated_pairs(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return every rating that the model can score, with its predicted score."""
    model = load_model(spark, model_dir or data_dir)
    return scoring.score_rows(read_triples(spark, data_dir), model)


def prediction_coverage(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Count the input pairs by status: scored, unknown user, unknown movie or both unknown."""
    model = load_model(spark, model_dir or data_dir)
    return scoring.prediction_coverage(read_table(spark, data_dir, "ratings"), model)


def unscored_pairs(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """List the rated pairs that the model cannot score, with the reason."""
    model = load_model(spark, model_dir or data_dir)
    return scoring.unscored_pairs(read_table(spark, data_dir, "ratings"), model)


def model_rmse(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the model's root mean squared error."""
    return errors.rmse(score_rated_pairs(spark, data_dir, model_dir=model_dir))


def error_by_activity(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Break down prediction error by user activity and movie popularity."""
    model = load_model(spark, model_dir or data_dir)
    return errors.error_by_activity(read_triples(spark, data_dir), model)


def model_against_baselines(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compare the model's RMSE with the global, user and movie mean baselines."""
    return errors.compare_with_baselines(
        score_rated_pairs(spark, data_dir, model_dir=model_dir)
    )


def global_ndcg(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the exact NDCG of all scored ratings as a single ranked list."""
    return ranking_quality.global_ndcg(
        score_rated_pairs(spark, data_dir, model_dir=model_dir)
    )


def ndcg_per_user(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = 10,
    model_dir: str | None = None
) -> DataFrame:
    """Compute full NDCG and NDCG at `cutoff` over each user's rated movies."""
    model = load_model(spark, model_dir or data_dir)
    return ranking_quality.ndcg_per_user(read_triples(spark, data_dir), model, cutoff)


def top_ten_true_and_predicted(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compare the top ten of each user's rated movies by actual rating and by predicted score."""
    model = load_model(spark, model_dir or data_dir)
    return ranking_quality.true_and_predicted_lists(
        read_triples(spark, data_dir), model, count=10
    )


def top_ten_precision_recall(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute precision@10 and recall@10 for each user."""
    model = load_model(spark, model_dir or data_dir)
    return ranking_quality.precision_recall(
        read_triples(spark, data_dir), model, count=10
    )


def score_matrix_summary(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score every user against every movie, and report the range of each user's scores."""
    return score_matrix.score_summary(load_model(spark, model_dir or data_dir))
