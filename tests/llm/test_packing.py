from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tasteloom.llm import packing
from tests.llm.corpus import make_df_with_conflicting_columns

ITEM_SCHEMA = "doc_id BIGINT, size BIGINT, source STRING, cluster BIGINT"


def assert_valid(pieces: list, capacity: int, max_per_source: int) -> None:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.sequence_offset):
        if piece.piece_size:
            sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        end_offsets = [piece.sequence_offset + piece.piece_size for piece in sequence]
        assert [piece.sequence_offset for piece in sequence] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == sequence[0].sequence_size <= capacity
        for column, limit in (("cluster", 1), ("source", max_per_source)):
            counts = Counter(
                piece[column] for piece in sequence if piece[column] is not None
            )
            assert max(counts.values(), default=0) <= limit


@given(
    st.lists(
        st.tuples(st.integers(1, 20), st.integers(0, 3), st.integers(0, 12)),
        max_size=60,
    ),
    st.integers(1, 3),
)
def test_best_fit_selects_the_tightest_compatible_bin(pieces, max_per_source):
    bins, expected = [], []
    for size, source, cluster in pieces:
        candidate_bins = [
            (20 - sum(piece[0] for piece in bin_pieces), bin_index)
            for bin_index, bin_pieces in enumerate([*bins, []])
            if sum(piece[0] for piece in bin_pieces) + size <= 20
            and sum(piece[1] == source for piece in bin_pieces) < max_per_source
            and all(piece[2] != cluster for piece in bin_pieces)
        ]
        expected.append(min(candidate_bins)[1])
        bins += [[]] * (expected[-1] == len(bins))
        bins[expected[-1]].append((size, source, cluster))
    sizes, sources, clusters = ([piece[n] for piece in pieces] for n in range(3))
    bitmasks = ([1 << value for value in values] for values in (sources, clusters))
    assert packing.pack_best_fit(sizes, *bitmasks, 20, max_per_source)[0] == expected


def test_packs_skewed_groups_and_edge_case_rows_across_many_windows(spark):
    rows = [
        (n, 1 + n % 9, "hot" if n % 2 else f"s{n % 7}", n if n % 3 else -1)
        for n in range(600)
    ]
    rows += [
        (700, None, None, None),
        (701, 0, "hot", -1),
        (702, -5, "", 0),
        (703, 2005, None, 1),
    ]
    rows += [(None, 4, None, None), (704, 20, "hot", None), rows[0], rows[0]]
    items_df = make_df_with_conflicting_columns(spark, rows, ITEM_SCHEMA)
    pieces = packing.pack(items_df, capacity=20, most_per_source=1, window=64).collect()
    assert_valid(pieces, 20, 1)
    assert Counter(p.doc_id for p in pieces if p.piece_start == 0) == Counter(
        r[0] for r in rows
    )
    assert sum(piece.piece_size for piece in pieces) == sum(
        max(row[1] or 0, 0) for row in rows
    )
    repacked_df = packing.pack(
        items_df.repartition(7), capacity=20, most_per_source=1, window=64
    )
    assert Counter(repacked_df.collect()) == Counter(pieces)


def test_large_cluster_needs_no_extra_sequences(spark):
    rows = [(n, 5, None, None) for n in range(30)] + [
        (n, 4, None, 1) for n in range(30, 40)
    ]
    pieces_df = packing.pack(
        make_df_with_conflicting_columns(spark, rows, ITEM_SCHEMA), capacity=20
    )
    assert pieces_df.select("sequence_id").distinct().count() == 10


def test_sequences_preserve_sort_order_across_windows(spark):
    items_df = make_df_with_conflicting_columns(
        spark, [(n, 1 + n % 5, None, None) for n in range(200)], ITEM_SCHEMA
    )
    pieces_df = packing.pack(items_df, capacity=10, window=25, order="doc_id").sort(
        "sequence_id"
    )
    windows = [piece.doc_id // 25 for piece in pieces_df.collect()]
    assert windows == sorted(windows)


def test_handles_empty_input(spark):
    assert (
        packing.pack(make_df_with_conflicting_columns(spark, [], ITEM_SCHEMA)).count()
        == 0
    )
