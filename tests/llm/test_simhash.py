import random
from itertools import combinations, zip_longest

import pytest

from tasteloom.llm import simhash
from tasteloom.sources.storage import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    make_df_with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_plan, collect_rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprint_matches_reference_weighted_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b a b A B",
        "ab cd",
        random_text(0, 40),
        random_text(1, 5000),
    ]
    doc_bigrams = [
        list(zip_longest(words := split_words((text or "").lower()), words[1:]))
        for text in texts
    ]
    bigrams_df = create_small_df(
        spark,
        {bigram for bigrams in doc_bigrams for bigram in bigrams},
        "a STRING, b STRING",
    )
    hashes = {
        (a, b): h
        for a, b, h in collect_rows(bigrams_df.selectExpr("*", "xxhash64(a, b)"))
    }

    def reference_simhash(bigrams: list[tuple]) -> int:
        weighted_hashes = [
            (hashes[a, b], min(len((a + (b or "")).encode()), 32)) for a, b in bigrams
        ]
        bit_sums = (
            sum(weight if h >> bit & 1 else -weight for h, weight in weighted_hashes)
            for bit in range(64)
        )
        return to_signed_int64(
            sum((bit_sum > 0) << bit for bit, bit_sum in enumerate(bit_sums))
        )

    fingerprints_df = simhash.compute_fingerprints(make_documents(spark, texts))
    assert "Python" not in get_plan(fingerprints_df)
    assert dict(collect_rows(fingerprints_df)) == dict(
        enumerate(map(reference_simhash, doc_bigrams))
    )


def test_distance_grows_with_edits_and_duplicate_rows_are_aggregated(spark):
    text = random_text(0, 1000)
    rows = [
        (0, text),
        (0, text),
        (None, text),
        (1, apply_random_edits(text, 5, 0)),
        (2, apply_random_edits(text, 200, 0)),
    ]
    docs = make_df_with_conflicting_columns(
        spark, [*rows, (3, random_text(1, 1000))], "doc_id BIGINT, text STRING"
    )
    fingerprints = collect_rows(simhash.compute_fingerprints(docs))
    distances = {
        doc_id: hamming_distance(fingerprint, dict(fingerprints)[0])
        for doc_id, fingerprint in fingerprints
    }
    assert len(fingerprints) == 5 and distances[None] == 0
    assert distances[1] < 8 < distances[2] < distances[3]


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 6), (0, 1)])
def test_near_duplicates_within_radius_match_brute_force(spark, radius, blocks):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    fingerprints = [
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        )
        for centre in centres * 8 + centres[2:3] * 150
    ]
    rows = [*enumerate(fingerprints), (None, fingerprints[0]), (-1, None)]
    fingerprints_df = make_df_with_conflicting_columns(
        spark, rows, "doc_id BIGINT, fingerprint BIGINT"
    )

    canonical_ids = sorted(
        {fingerprints.index(fingerprint) for fingerprint in fingerprints}
    )
    pairs = [
        (a, b, hamming_distance(fingerprints[a], fingerprints[b]))
        for a, b in combinations(canonical_ids, 2)
    ]
    near_pairs_df = simhash.find_near_pairs(
        fingerprints_df, radius, blocks, part_size=16
    )
    assert_same_rows(
        collect_rows(near_pairs_df), [pair for pair in pairs if pair[2] <= radius]
    )

    neighbour_ids = [
        [n for n, b in enumerate(fingerprints) if hamming_distance(a, b) <= radius]
        for a in fingerprints
    ]
    counts_df = simhash.with_near_copies(fingerprints_df, radius, blocks, part_size=16)
    assert counts_df.count() == len(rows)
    assert_same_rows(
        collect_rows(
            counts_df.filter("doc_id >= 0").select("doc_id", "n_near", "first_near_id")
        ),
        [(doc_id, len(ids) - 1, ids[0]) for doc_id, ids in enumerate(neighbour_ids)],
    )


def test_no_documents(spark):
    assert (
        simhash.with_near_copies(
            simhash.compute_fingerprints(make_documents(spark, []))
        ).count()
        == 0
    )
