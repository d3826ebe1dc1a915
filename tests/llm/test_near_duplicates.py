import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tasteloom.llm import near_duplicates, superminhash
from tasteloom.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from tasteloom.llm.union_find import find_distributed_roots
from tasteloom.sources.storage import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    make_df_with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_plan, collect_rows, without_broadcasts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").translate(LOWER))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def expected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(
    texts: list[str | None], width: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]
    roots = expected_components(list(range(len(texts))), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


@pytest.mark.parametrize(("width", "least"), [(3, "0.85"), (5, "0.8")])
def test_large_clusters_chains_and_edge_cases_match_brute_force_with_small_tiles(
    spark, width, least
):
    base_text = random_text(0, 150)
    variants = [apply_random_edits(base_text, n % 9, n) for n in range(150)]
    outliers = [apply_random_edits(base_text, 7, 1000 + n) for n in range(20)]
    outlier_variants = [
        apply_random_edits(text, 1, 2000 + n) for n, text in enumerate(outliers)
    ]
    chain_words = random_text(1, 400).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    long_text = random_text(2, 30_000)
    texts = [
        *variants,
        *outliers,
        *outlier_variants,
        *chain,
        *EDGE_CASE_TEXTS * 2,
        "TWO words",
        "É",
        "é",
    ]
    texts += [
        long_text,
        long_text + " more",
        " ".join([long_text[:100_000], random_text(3, 12_000)]),
    ]
    random.Random(0).shuffle(texts)
    with without_broadcasts(spark):
        groups_df = duplicate_groups(
            make_documents(spark, texts), width, float(least), tile_load=6000
        )
    assert_same_rows(
        collect_rows(groups_df), brute_force_clusters(texts, width, Fraction(least))
    )


def test_documents_sharing_only_boilerplate_are_not_compared(spark, monkeypatch):
    texts = [f"{random_text(0, 120)} {random_text(n, 40)}" for n in range(1, 400)]
    texts += [f"{text} again" for text in texts[:10]]
    original_verified_roots = near_duplicates.verified_roots
    row_counts = []

    def spy_verified_roots(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_verified_roots(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "verified_roots", spy_verified_roots)
    groups_df = duplicate_groups(make_documents(spark, texts), tile_load=10_000)
    assert_same_rows(
        collect_rows(groups_df), brute_force_clusters(texts, 5, Fraction("0.8"))
    )
    assert 0 < row_counts[1] < row_counts[0] / 4


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for pair_id in range(30):
        words = [f"f{pair_id}w{index}" for index in range(22)]
        texts += [" ".join(words), " ".join(words[: 19 - pair_id % 2])]
    retained_ids = {
        row[0]
        for row in collect_rows(duplicate_groups(make_documents(spark, texts), 3, 0.85))
        if row[3]
    }
    assert retained_ids == {doc_id for doc_id in range(60) if doc_id % 4 != 1}


def test_deduplication_keeps_one_row_per_group_and_rows_with_null_id(spark):
    text = random_text(0, 80)
    other_text = random_text(1, 80)
    rows = [(7, text), (7, text), (9, text + " end"), (None, text)]
    rows += [(3, None), (4, None), (5, other_text)]
    docs_df = make_df_with_conflicting_columns(
        spark, rows, "doc_id BIGINT, text STRING"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "text")), [rows[0], *rows[3:]]
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents(
            spark, [random_text(0, 80), random_text(1, 80), random_text(0, 80)]
        )
    )
    assert "hashpartitioning" not in get_plan(deduplicated_df)
    assert_same_rows(collect_rows(deduplicated_df.select("doc_id")), [(0,), (1,)])


def test_drops_duplicates_exceeding_broadcast_threshold(spark):
    unique_id_rows = [(n, random_text(n % 50, 30)) for n in range(200)]
    same_id_rows = [(500, random_text(500 + n % 3, 30)) for n in range(600)]
    null_id_rows = [(None, random_text(0, 30))] * 600
    docs_df = make_df_with_conflicting_columns(
        spark,
        unique_id_rows + same_id_rows + null_id_rows,
        "doc_id BIGINT, text STRING",
    )
    with without_broadcasts(spark):
        deduplicated_rows = collect_rows(
            drop_near_duplicates(docs_df).select("doc_id", "text")
        )
    assert_same_rows(
        deduplicated_rows, [*unique_id_rows[:50], min(same_id_rows), *null_id_rows]
    )


def test_handles_empty_input(spark):
    assert duplicate_groups(make_documents(spark, [])).count() == 0


def test_finds_roots_in_shuffled_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(300, 700))]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(200)]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node LONG, parent LONG"
    )
    expected_roots = expected_components(
        [node for edge in edges for node in edge], edges
    )
    non_root_rows = [
        (node, root) for node, root in expected_roots.items() if node != root
    ]
    assert_same_rows(collect_rows(find_distributed_roots(edges_df)), non_root_rows)


def test_early_stopping_signature_matches_full_permutations():
    num_slots = 16
    shingle_sets = superminhash.shingle_sets(
        pa.array([random_text(n, n) for n in (1, 2, 9, 200)]), 1
    )
    for elements, signature in zip(
        shingle_sets, superminhash.compute_signatures(shingle_sets, num_slots)
    ):
        # A singleton set cannot stop early, so its signature holds a full permutation of the ranks.
        singleton_signatures = superminhash.compute_signatures(
            [elements[n : n + 1] for n in range(len(elements))], num_slots
        )
        assert (np.sort(singleton_signatures >> 32) == np.arange(num_slots)).all()
        assert (singleton_signatures.min(axis=0) == signature).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(0, 2**63, (1000, 60)).astype(np.uint64)
    left, right = (
        superminhash.compute_signatures(list(s))
        for s in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.25 / superminhash.SIGNATURE_SLOTS
