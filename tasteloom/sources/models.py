"""Save and load factor models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tasteloom.model import RANK_OF_EMPTY_MODEL, FactorModel
from tasteloom.session import run_concurrently
from tasteloom.sources.storage import output_folder
from tasteloom.sources.stored import VersionLog
from tasteloom.sources.tables import read_table, table_path


class ModelStore:
    """A directory holding the `user_factors` and `movie_factors` tables, optionally versioned."""

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = VersionLog(spark, folder)
        self._spark = spark

    def save(self, model: FactorModel, note: dict | None = None) -> FactorModel:
        """Atomically commit both factor tables as a new version and return the saved model."""
        with self.versions.commit(is_snapshot=True, note=note) as version:
            user_factors, movie_factors = run_concurrently(
                self._spark,
                lambda: self._write(
                    model.users, table_path(version.path, "user_factors")
                ),
                lambda: self._write(
                    model.movies, table_path(version.path, "movie_factors")
                ),
            )
        return FactorModel(user_factors, movie_factors, model.rank)

    def load(self) -> FactorModel:
        """Load the latest version, falling back to the directory's unversioned tables."""
        versions = self.versions.current()
        folder = versions[-1].path if versions else self.versions.folder
        user_factors = read_table(self._spark, folder, "user_factors")
        movie_factors = read_table(self._spark, folder, "movie_factors")
        rank_row = movie_factors.union(user_factors).select(size("features")).first()
        return FactorModel(
            user_factors,
            movie_factors,
            rank_row[0] if rank_row else RANK_OF_EMPTY_MODEL,
        )

    def _write(self, factors: DataFrame, path: str) -> DataFrame:
        # Trained factor values are all distinct, so dictionary encoding only adds overhead.
        factors.write.option("parquet.enable.dictionary", False).parquet(path)
        return self._spark.read.schema(factors.schema).parquet(path)


def load_model(spark: SparkSession, folder: str) -> FactorModel:
    """Load the current model from `folder`."""
    return ModelStore(spark, folder).load()


def model_store(spark: SparkSession, output_dir: str | None) -> ModelStore:
    """Return the model store for a job's output directory."""
    return ModelStore(spark, f"{output_folder(spark, output_dir)}/model")
