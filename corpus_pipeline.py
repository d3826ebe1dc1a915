"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage writes its output as Parquet and the next stage reads it back, so losing an executor only
affects the current stage. All stages but the last return the `documents` schema and drop any other
columns. See each stage's underlying operator for how nulls and duplicate rows are handled.
"""

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from tasteloom.llm import mixing, near_duplicates, packing, toxicity
from tasteloom.llm.pseudonyms import pseudonymize, get_session_key
from tasteloom.llm.tables import conform_to_schema, read_corpus_table
from tasteloom.session import build_session
from tasteloom.sources.storage import output_folder, scratch_scope
from tasteloom.sources.stored import StoredTable


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a toxicity classifier trained on the labelled data in `sf_dir`."""
    training_dfs = [
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    ]
    model = toxicity.ToxicityModel.fit(*training_dfs)
    predictions_df = toxicity.with_toxicity_predictions(
        docs, model, toxicity.language_thresholds(model, *training_dfs)
    )
    return conform_to_schema(predictions_df.filter("NOT rejected"), "documents")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, 0.8 similarity)."""
    return near_duplicates.drop_near_duplicates(
        conform_to_schema(docs, "documents"), 5, 0.8
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and recompute `n_chars` for the modified texts."""
    pseudonymized_df = pseudonymize(docs, get_session_key(spark))
    n_chars = when(size("pii_kinds") > 0, length("text")).otherwise(col("n_chars"))
    return conform_to_schema(
        pseudonymized_df.withColumn("n_chars", n_chars), "documents"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each as many times as the curriculum samples it."""
    docs = conform_to_schema(docs, "documents")
    plan = mixing.plan_curriculum(docs, mixing.build_ramped_schedules(docs))
    return conform_to_schema(mixing.sort_in_training_order(plan), "documents")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents in file order, falling back to row order, to preserve the curriculum."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        sort_key = monotonically_increasing_id()
    else:
        path = file_metadata["file_path"]
        sort_key = struct(length(path), path, file_metadata["row_index"])
    return packing.pack(
        packing.prepare_packing_items(docs).withColumn("place", sort_key), order="place"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return one row per packed chunk.

    Each stage is written to a subdirectory of `output_dir`, which defaults to a new shared
    directory. Chunks reference the texts of the stage before packing. A rerun resumes after the
    last completed stage.
    """
    output_root = output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output_root}/{name}")
        if not table.exists():
            with scratch_scope():
                table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(
        build_session("corpus pipeline"), arguments.data_dir, arguments.output_dir
    ).show()
