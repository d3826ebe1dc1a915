from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tasteloom.llm import mixing
from tasteloom.llm.tables import COLUMNS
from tasteloom.sources.storage import create_small_df
from tasteloom.sources.stored import StoredTable
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    make_df_with_conflicting_columns,
    sql_rows,
    split_words,
)
from tests.support import SimulatedCrash, collect_rows, stop_at_call

pytestmark = pytest.mark.filterwarnings("ignore:set spark.tasteloom.pseudonymSecret")


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    make_df_with_conflicting_columns(spark, rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_df(spark, [], "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_resumes_after_crash_and_applies_every_stage(spark, medium_dir, tmp_path):
    with stop_at_call(StoredTable, "replace", 2, after=True), pytest.raises(
        SimulatedCrash
    ):
        corpus_pipeline.run(spark, medium_dir, str(tmp_path))
    pieces = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    assert len(list((tmp_path / "toxicity").iterdir())) == 1
    stage_dfs = [
        StoredTable(spark, f"{tmp_path}/{name}").read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == list(COLUMNS["documents"]) for df in stage_dfs)
    non_toxic, deduplicated, pseudonymized, mixed = (
        collect_rows(df.select("doc_id", "text")) for df in stage_dfs
    )

    labels = sql_rows(medium_dir, "SELECT doc_id, toxic FROM labels")
    retention_rates = [
        np.mean(
            [doc_id in dict(non_toxic) for doc_id, toxic in labels if toxic == label]
        )
        for label in (0, 1)
    ]
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.3
    assert set(deduplicated) < set(non_toxic) and len(
        {text for _, text in deduplicated}
    ) == len(deduplicated)
    assert (
        dict(pseudonymized).keys() == dict(deduplicated).keys()
        and 0 < len(set(pseudonymized) - set(deduplicated)) < 200
    )
    assert set(mixed) <= set(pseudonymized) and set(Counter(mixed).values()) == {1, 2}
    assert sum(piece.piece_size for piece in pieces) == sum(
        len(split_words(text)) for _, text in mixed
    )
    assert len({(piece.sequence_id, piece.doc_id) for piece in pieces}) == len(pieces)


def test_packing_preserves_curriculum_order(spark, tmp_path):
    rows = [(n, f"text {n}", "en", "abc"[n % 3], None) for n in range(12_000)]
    docs_df = make_df_with_conflicting_columns(spark, rows)
    corpus_pipeline.mix_sources(spark, docs_df, "").write.parquet(f"{tmp_path}/mixed")
    pieces_df = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(f"{tmp_path}/mixed"), ""
    )
    plan_df = mixing.plan_curriculum(
        docs_df, mixing.build_ramped_schedules(docs_df)
    ).filter("taken > 0")
    scheduled_times = dict(collect_rows(plan_df.selectExpr("doc_id", "moments[0]")))
    first_sequence_ids = dict(
        collect_rows(pieces_df.groupBy("doc_id").min("sequence_id"))
    )
    assert (
        np.corrcoef(
            [*scheduled_times.values()],
            [first_sequence_ids[doc_id] for doc_id in scheduled_times],
        )[0, 1]
        > 0.9
    )


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id 192.0.2.1", "en", "web", 0),
        *[(20, random_text(0, 9000), "", "", -1)] * 2,
    ]
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).collect()
    assert {piece.doc_id for piece in pieces} == {3, 4, 5, 6, 20, None}


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
