"""Schemas and a reader for the tables in a corpus directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tasteloom.sources.tables import table_path

COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and conform it to its declared schema."""
    return conform_to_schema(spark.read.parquet(table_path(data_dir, name)), name)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the named table's declared columns in schema order, dropping any others."""
    return df.select(
        *(col(column).cast(dtype) for column, dtype in COLUMNS[name].items())
    )
