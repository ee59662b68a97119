"""Tests for best-fit packing, compared with a brute-force search over all bins."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from costweave.llm import queries
from costweave.llm.packing import PackingRules, pack_best_fit, pack_sequences
from tests.llm.corpora import to_multiset, with_conflicting_columns

SCHEMA = "doc_id long, n_tokens long, source string, cluster_id long"
SOURCES = st.sampled_from(["a", "b", "c", None])
PIECE = st.tuples(st.integers(1, 12), SOURCES, st.none() | st.integers(0, 3))


def fits_in_bin(piece, bin_pieces, rules):
    _, source, cluster_id = piece
    conflicts = {frozenset(pair) for pair in rules.conflicting_sources}
    return (
        sum(other[0] for other in [piece, *bin_pieces]) <= rules.capacity
        and len({other[1] for other in [piece, *bin_pieces]})
        <= (rules.max_sources or 99)
        and not any(
            cluster_id is not None and other[2] == cluster_id for other in bin_pieces
        )
        and not any(frozenset([source, other[1]]) in conflicts for other in bin_pieces)
    )


def brute_force_packing(pieces, rules):
    bins = []
    for piece in pieces:
        bin_sizes = [sum(other[0] for other in bin_pieces) for bin_pieces in bins] + [0]
        candidates = [
            i
            for i, bin_pieces in enumerate(bins)
            if fits_in_bin(piece, bin_pieces, rules)
        ]
        best_bin = max(candidates, key=bin_sizes.__getitem__, default=len(bins))
        if not candidates:
            bins.append([])
        bins[best_bin].append(piece)
        yield best_bin, bin_sizes[best_bin]


def collect_sequences(placements, rules):
    sequences = defaultdict(list)
    for row in sorted(placements, key=lambda row: row.offset):
        piece, sequence = (row.n_tokens, row.source, row.cluster_id), sequences[
            row.sequence_id
        ]
        assert fits_in_bin(piece, sequence, rules) and row.offset == sum(
            other[0] for other in sequence
        )
        sequence.append(piece)
    return sequences


@given(
    st.lists(st.tuples(PIECE, st.integers(1, 4)), min_size=1),
    st.none() | st.integers(1, 3),
    st.lists(st.tuples(SOURCES, SOURCES), max_size=2),
)
def test_best_fit_matches_brute_force(runs, max_sources, conflicts):
    pieces = [piece for piece, count in runs for _ in range(count)]
    rules = PackingRules(12, max_sources, conflicts)
    assert list(pack_best_fit(*zip(*pieces), rules)) == list(
        brute_force_packing(pieces, rules)
    )


def test_documents_in_same_cluster_are_packed_separately(spark):
    rows = [(1, 7, "a", 5), (2, 6, "a", None), (3, 3, "a", 5), (4, 23, "b", None)]
    packed_df = pack_sequences(spark.createDataFrame(rows, SCHEMA), PackingRules(10))
    assert to_multiset(packed_df.drop("source", "cluster_id")) == to_multiset(
        [
            (0, 0, 4, 0, 10),
            (1, 0, 4, 10, 10),
            (2, 0, 1, 0, 7),
            (2, 7, 4, 20, 3),
            (3, 0, 2, 0, 6),
            (3, 6, 3, 0, 3),
        ]
    )


def test_packs_every_token_exactly_once_with_edge_case_rows(spark):
    rows = [
        (i, 1 + i * 37 % 90, f"s{i % 7 // 3}", 0 if i % 3 else i) for i in range(600)
    ]
    rows += [
        (None, 5, None, None),
        (700, 10_001, "s0", 1),
        (701, 9, "s1", 2),
        (701, 9, "s1", 2),
    ]
    skipped_rows = [(800, None, "s0", 1), (801, 0, "s0", 1), (802, -4, "s0", 1)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows + skipped_rows, SCHEMA), "shard", "offset"
    )
    rules = PackingRules(100, 2, [("s0", "s2")])

    placements = pack_sequences(docs_df, rules, shard_pieces=100).collect()
    assert (
        len({sequence_id >> 32 for sequence_id in collect_sequences(placements, rules)})
        == 8
    )
    expected = [
        (r[0], start, min(100, r[1] - start))
        for r in rows
        for start in range(0, r[1], 100)
    ]
    assert to_multiset(
        (row.doc_id, row.token_start, row.n_tokens) for row in placements
    ) == to_multiset(expected)
    assert to_multiset(
        pack_sequences(docs_df.repartition(3), rules, shard_pieces=100)
    ) == to_multiset(placements)
    assert pack_sequences(docs_df.limit(0)).count() == 0


def test_rules_reject_zero_capacity():
    with pytest.raises(ValueError):
        PackingRules(capacity=0)


def test_sample_corpus_packs_with_high_utilization(spark, sample_folder):
    placements = queries.packed_sequences(spark, sample_folder).collect()
    assert len({row.doc_id for row in placements}) == 1000
    total_capacity = (
        len(collect_sequences(placements, PackingRules())) * PackingRules().capacity
    )
    assert sum(row.n_tokens for row in placements) > 0.98 * total_capacity
