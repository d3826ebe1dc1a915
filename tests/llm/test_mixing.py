from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from tasteloom.llm import mixing
from tasteloom.sources.storage import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    make_df_with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_plan, collect_rows

SCHEDULE_SCHEMA = "source STRING, weights ARRAY<DOUBLE>"


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(plan_rows: list) -> None:
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    targets = expected_targets(sizes)
    for source, rows in by_source.items():
        assert all(
            row.target == pytest.approx(float(targets[source]), rel=1e-12)
            for row in rows
        )
        assert (
            abs(sum(r.taken for r in rows) - targets[source])
            <= max(r.size for r in rows) / 2
        )


def test_handles_edge_case_rows_and_sources(spark):
    sources = cycle([None, "", "B", "a", "é", "￿", "😀"])
    rows = [
        (n, random_text(n, 5 + n % 40), None, next(sources), None) for n in range(120)
    ]
    rows += [(200 + n, text, "en", "odd", 0) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[0],
        rows[0],
        (None, "no id", None, "a", None),
        (300, None, None, "hollow", None),
    ]
    docs_df = make_df_with_conflicting_columns(spark, rows)
    plan_df = mixing.plan_curriculum(docs_df, mixing.build_ramped_schedules(docs_df))
    assert "Python" not in get_plan(plan_df)
    plan_rows = plan_df.collect()
    expected_sizes = [(doc_id, len(split_words(text))) for doc_id, text, *_ in rows]
    assert_same_rows([(row.doc_id, row.size) for row in plan_rows], expected_sizes)
    assert_meets_targets(plan_rows)
    assert mixing.with_training_positions(plan_df).count() == sum(
        len(row.moments) for row in plan_rows
    )


def test_training_order_follows_the_schedules(spark):
    curves = {
        "early": [4.0, 0.0, 0.0],
        "late": [0.0, 2.0],
        "level": [1.0],
        "gap": [3.0, 0, 0, 3.0],
    }
    sources = [*curves, "unplanned", "broken"]
    rows = [(n, "five words in a row", "en", sources[n % 6], None) for n in range(2400)]
    schedules_df = create_small_df(
        spark, [*curves.items(), ("broken", [1.0, -1.0])], SCHEDULE_SCHEMA
    )
    plan_df = mixing.plan_curriculum(
        make_df_with_conflicting_columns(spark, rows), schedules_df, share=1
    )
    ordered_rows = (
        mixing.sort_in_training_order(plan_df).select("source", "moment").collect()
    )
    assert len(ordered_rows) == 2400 and ordered_rows == sorted(
        ordered_rows, key=lambda row: row.moment
    )

    grid = np.linspace(0, 1, 60_001)
    for source, weights in curves.items():
        cum_weights = np.interp(grid, np.linspace(0, 1, len(weights)), weights).cumsum()
        moments = [row.moment for row in ordered_rows if row.source == source]
        quantiles = (np.arange(600) + 0.5) / 600
        assert np.interp(moments, grid, cum_weights / cum_weights[-1]) == pytest.approx(
            quantiles, abs=1e-3
        )


def test_budget_above_all_caps_repeats_every_document_for_max_epochs(spark):
    docs_df = make_documents(spark, ["a b c", "d"])
    plan_df = mixing.plan_curriculum(
        docs_df, mixing.build_ramped_schedules(docs_df), share=10, max_epochs=3
    )
    assert_same_rows(collect_rows(plan_df.select("doc_id", "taken")), [(0, 9), (1, 3)])


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input(spark, texts):
    docs_df = make_documents(spark, texts)
    plan_df = mixing.plan_curriculum(docs_df, mixing.build_ramped_schedules(docs_df))
    assert collect_rows(plan_df.select("target", "taken")) == [(0.0, 0)] * len(texts)
    assert mixing.with_training_positions(plan_df).count() == 0
