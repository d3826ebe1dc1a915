"""Toxicity scoring and document filtering with thresholds calibrated per language."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tasteloom.llm import text_cnn
from tasteloom.llm.expressions import text_or_empty
from tasteloom.llm.sampling import sample_bottom_k
from tasteloom.operators.joins import lookup_join, narrowed
from tasteloom.sources.storage import keeps_only_result, create_small_df

MAX_SAMPLE_TEXTS = 20_000
MAX_SAMPLE_BYTES = 24 * 2**20
SAMPLE_SCHEMA = "digest BIGINT, text STRING, toxic INT"

DEFAULT_THRESHOLD = 0.7
THRESHOLD_STEPS = 100
MIN_LABELS_PER_CLASS = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier whose bounded-size weights are broadcast to the executors."""

    weights: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_texts: int = MAX_SAMPLE_TEXTS,
        sample_bytes: int = MAX_SAMPLE_BYTES,
        seed: int = 0,
    ) -> Self:
        """Train on documents (doc_id, text) that have a label (doc_id, toxic).

        Uses a hash-based sample of at most `sample_texts` untruncated texts and `sample_bytes`
        bytes, with both limits split evenly between the classes. Texts are deduplicated, null
        labels and ids are ignored, and a document with conflicting labels is treated as toxic.
        If either class is missing, all scores are near 0.05.
        """
        sample = sample_training_data(docs, labels, sample_texts, sample_bytes, seed)

        # Train on an executor so that no text is collected to the driver.
        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.concat_batches(list(batches)).drop_null()
            network = text_cnn.train(rows["text"], rows["toxic"].to_numpy(), seed)
            yield pa.record_batch({"weights": [network.to_bytes()]})

        padded = sample.union(
            create_small_df(docs.sparkSession, [(None,) * 3], SAMPLE_SCHEMA)
        )
        sorted_sample = padded.repartition(1).sortWithinPartitions("digest", "toxic")
        ((weights,),) = sorted_sample.mapInArrow(train, "weights BINARY").collect()
        return cls(docs.sparkSession.sparkContext.broadcast(weights))

    def score(self, text: Column | str = "text") -> Column:
        """Return the full text's toxicity score, from 0 to 1. Null is scored as an empty string."""
        weights = self.weights

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            network = text_cnn.Network.from_bytes(weights.value)
            return (pa.array(text_cnn.predict(network, texts)) for texts in batches)

        # Prevent the optimizer from evaluating the UDF twice, in a filter and in the projection.
        return toxicity.asNondeterministic()(text)


@keeps_only_result
def language_thresholds(
    model: ToxicityModel,
    docs: DataFrame,
    labels: DataFrame,
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the (lang, threshold) rows that minimise errors over all labelled documents.

    Thresholds are searched in steps of 0.01. Ties go to the one nearest `default`, then to the
    higher one. Null languages and languages with too few labels in either class are omitted.
    Scores on training documents are optimistic, so pass held-out labels if labels are scarce.
    """
    doc_labels = _aggregate_labels(labels)
    labelled_docs = narrowed(
        docs.filter("lang IS NOT NULL"), doc_labels.select("doc_id")
    )
    scored = labelled_docs.select("doc_id", "lang", model.score().alias("score"))
    return select_min_error_thresholds(scored.join(doc_labels, "doc_id"), default)


def select_min_error_thresholds(
    scored: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Select thresholds for `language_thresholds` from a histogram of (lang, score, toxic) rows."""
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("step")
    binned = scored.select(
        "lang", score_bin, "toxic", (1 - col("toxic")).alias("clean")
    )
    class_counts = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    histogram = binned.groupBy("lang", "step").agg(*class_counts)

    grid = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    errors = when(col("step") < col("cut"), col("toxic")).otherwise(col("clean"))
    rank_window = Window.partitionBy("lang").orderBy(
        "errors", F.abs(col("threshold") - default), desc("threshold")
    )
    return (
        grid.groupBy("lang", (col("cut") / THRESHOLD_STEPS).alias("threshold"))
        .agg(F.sum(errors).alias("errors"), *class_counts)
        .filter(least("toxic", "clean") >= MIN_LABELS_PER_CLASS)
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .select("lang", "threshold")
    )


def with_toxicity_predictions(
    docs: DataFrame,
    model: ToxicityModel,
    thresholds: DataFrame,
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add or replace the `score`, `threshold` and `rejected` columns on (text, lang) rows.

    A document is rejected if its score is at or above its language's threshold, which falls back
    to `default` if the language is null or has no threshold. Duplicate rows get the same
    prediction, and empty input returns an empty result.
    """
    rows = lookup_join(
        docs.select("lang", struct("*").alias("row")), thresholds, "lang", "left"
    )
    rows = rows.select("row", coalesce("threshold", lit(default)).alias("threshold"))
    enriched = rows.select(
        col("row").withField("threshold", col("threshold")).alias("row")
    )
    scored = enriched.select("row.*").withColumn("score", model.score())
    return scored.withColumn("rejected", col("score") >= col("threshold"))


def sample_training_data(
    docs: DataFrame, labels: DataFrame, most_texts: int, most_bytes: int, seed: int
) -> DataFrame:
    """Return a deduplicated training sample matching `SAMPLE_SCHEMA`.

    Text sizes are read first, so only the sampled texts are shuffled.
    """
    doc_labels = _aggregate_labels(labels)
    sample_key = xxhash64(lit(seed), "doc_id")
    counts = dict(doc_labels.groupBy("toxic").count().collect())
    clean, toxic = (
        sample_bottom_k(
            doc_labels.filter(f"toxic = {label}"),
            sample_key,
            most_texts // 2,
            counts.get(label, 0),
        )
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("digest", xxhash64(lit(seed), "text"))
    candidates = (
        texts.join(broadcast(clean.union(toxic)), "doc_id")
        .groupBy("digest", "toxic")
        .agg(F.min("doc_id"), F.max(octet_length("text")))
    )
    remaining_bytes = np.full(2, most_bytes // 2)
    selected = []
    for digest, label, doc_id, size in candidates.orderBy("digest", "toxic").take(
        most_texts
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected.append((doc_id, digest, label))
    selected_df = create_small_df(
        docs.sparkSession, selected, "doc_id BIGINT, digest BIGINT, toxic INT"
    )
    return (
        texts.join(broadcast(selected_df), ["doc_id", "digest"])
        .drop("doc_id")
        .distinct()
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    toxic = F.max((col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    return labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(toxic)
