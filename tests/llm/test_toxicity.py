"""The insults here are made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tasteloom.llm import text_cnn, toxicity
from tasteloom.sources.storage import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    make_df_with_conflicting_columns,
)
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
THRESHOLD_SCHEMA = "lang STRING, threshold DOUBLE"


def text_with_phrase(seed: int, phrase: str) -> str:
    words = random_text(seed, 40).split()
    words.insert(random.Random(seed).randrange(41), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    texts = [
        text_with_phrase(n, "grumbler" if n % 4 == 0 else "") for n in range(400)
    ] + EDGE_CASE_TEXTS
    labels = [(n, int(n % 4 == 0 and n < 400)) for n in range(len(texts))]
    labels += [labels[0], (0, 0), (1, None), (None, 1), (9999, 1)]
    docs = make_documents(spark, texts)
    labels = make_df_with_conflicting_columns(spark, labels, LABEL_SCHEMA)
    return toxicity.ToxicityModel.fit(docs.union(docs), labels)


def test_wide_conv_filters_learn_word_order():
    texts = pa.array(
        [text_with_phrase(n, "go away" if n % 2 else "away go") for n in range(900)]
    )
    labels = np.arange(900) % 2
    probabilities = text_cnn.predict(
        text_cnn.train(texts[:600], labels[:600]), texts[600:]
    )
    assert ((probabilities > 0.5) == labels[600:]).mean() > 0.95


def test_scores_full_text_and_applies_per_language_thresholds(spark, model):
    clean_text = random_text(1000, 200_000)
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, clean_text])
    ]
    rows += [
        (20, f"{clean_text} GRUMBLER!", "en", None, 0),
        (21, "you,grumbler", "fr", None, None),
    ]
    rows += [
        (22, "grumbler", "lenient", None, None),
        *[(None, "grumbler", None, None, None)] * 2,
    ]
    thresholds = create_small_df(
        spark, [("lenient", 1.1), ("en", 0.5)], THRESHOLD_SCHEMA
    )
    predictions = toxicity.with_toxicity_predictions(
        make_df_with_conflicting_columns(spark, rows), model, thresholds
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.rejected} == {20, 21, None}
    assert len({row.score for row in predictions if row.doc_id in (0, 1, 2)}) == 1
    assert (
        toxicity.with_toxicity_predictions(
            make_documents(spark, []), model, thresholds
        ).collect()
        == []
    )


def test_selects_min_error_threshold_per_language(spark):
    scores = {"low": (0.105, 0.305), "high": (0.805, 0.955), "clear": (0.0, 1.0)}
    rows = [
        (lang, class_scores[label], label)
        for lang, class_scores in scores.items()
        for label in (0, 1)
    ] * 10
    rows += [("low", 0.9, 0), ("rare", 0.2, 1), ("rare", 0.1, 0)]
    thresholds = toxicity.select_min_error_thresholds(
        create_small_df(spark, rows, "lang STRING, score DOUBLE, toxic INT")
    )
    assert dict(collect_rows(thresholds)) == {"low": 0.3, "high": 0.81, "clear": 0.7}


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = make_documents(spark, [random_text(n, 20 + n) for n in range(200)])
    labels = create_small_df(spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA)
    row_limited_df = toxicity.sample_training_data(
        docs, labels, most_texts=30, most_bytes=10**6, seed=0
    )
    byte_limited_df = toxicity.sample_training_data(
        docs, labels, most_texts=200, most_bytes=5000, seed=0
    )
    assert (
        row_limited_df.count() == 30
        and 4000 < sum(len(row.text) for row in byte_limited_df.collect()) <= 5000
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)]])
def test_rejects_nothing_when_a_training_class_is_missing(spark, labels):
    docs = make_documents(spark, ["a b", None])
    labels = create_small_df(spark, labels, LABEL_SCHEMA)
    model = toxicity.ToxicityModel.fit(docs, labels)
    predictions_df = toxicity.with_toxicity_predictions(
        docs, model, toxicity.language_thresholds(model, docs, labels)
    )
    assert collect_rows(predictions_df.select("rejected")) == [(False,)] * 2
