"""Tests for repeated passage removal, compared with a brute-force sliding-window scan."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from costweave.llm import queries, repeats
from costweave.llm.repeats import remove_repeats
from costweave.llm.suffix_sort import equal_suffix_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    sample_rows,
    make_texts_df,
    with_conflicting_columns,
)


def find_repeats_brute_force(rows, length):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result[doc_id] = (
            [match.span() for match in re.finditer(b"\1+", removed_mask)],
            retained_bytes,
        )
    return result


def outcome(result_df):
    return {
        row.doc_id: (list(map(tuple, row.removed_spans)), row.kept)
        for row in result_df.collect()
    }


def generate_overlapping_docs():
    rng = random.Random(1)
    passages = [generate_text(i, rng.randint(3, 60)) for i in range(12)]
    texts = [
        "".join(
            rng.choice([*passages, generate_text((i, part), 9)]) for part in range(6)
        )
        for i in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 450,
        "ab" * 300,
        texts[3],
        "z" * 99,
        "z" * 100,
        "z" * 100,
    ]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


@given(
    st.binary(max_size=120).map(lambda raw: bytes(b % 2 for b in raw)),
    st.integers(1, 20),
)
def test_equal_suffix_groups_match_sorted_repeated_windows(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    windows = defaultdict(list)
    for start in starts:
        windows[data[start : start + depth]].append(start)
    suffixes, is_group_start = equal_suffix_groups(
        np.frombuffer(data, np.uint8), starts, depth, starts * 0
    )
    groups = [
        list(group) for group in np.split(suffixes, np.flatnonzero(is_group_start))[1:]
    ]
    assert groups == [
        windows[window] for window in sorted(windows) if len(windows[window]) > 1
    ]


@pytest.mark.parametrize("length", [1, 7, 33, 100])
def test_removal_is_exact_across_many_blocks(spark, length):
    rows = generate_overlapping_docs()
    result_df = remove_repeats(make_texts_df(spark, rows), length, block_bytes=6000)
    assert outcome(result_df) == find_repeats_brute_force(rows, length)


@pytest.mark.parametrize("flooded", [4, 10**6])
def test_anchor_skew_handling_preserves_results(spark, monkeypatch, flooded):
    monkeypatch.setattr(repeats, "CROWDED_ANCHOR", 3)
    monkeypatch.setattr(repeats, "FLOODED_ANCHOR", flooded)
    rows = generate_overlapping_docs()
    result_df = remove_repeats(make_texts_df(spark, rows), block_bytes=3000)
    assert outcome(result_df) == find_repeats_brute_force(rows, 100)


def test_handles_text_much_longer_than_block_size(spark):
    long_text = generate_text("long", 40_000)
    rows = [
        (1, long_text + "=" * 70_000 + long_text[1000:90_000]),
        (0, long_text[-150:]),
    ]
    result_df = remove_repeats(make_texts_df(spark, rows), block_bytes=10_000)
    assert outcome(result_df) == find_repeats_brute_force(rows, 100)


def test_null_ids_sort_last_and_one_duplicate_row_keeps_its_text(spark):
    text = generate_text("copy", 40)
    size = len(text.encode())
    result_df = remove_repeats(
        make_texts_df(spark, [(None, text), (5, text), (5, text), (None, None)])
    )
    expected = [(None, size, size), (5, size, 0), (5, size, size), (None, 0, 0)]
    assert to_multiset(
        result_df.select("doc_id", "n_bytes", "n_removed")
    ) == to_multiset(expected)


def test_whole_characters_option_respects_utf8_boundaries(spark):
    shared = generate_text("shared", 30)
    docs_df = make_texts_df(spark, [(1, f"ä{shared}é"), (2, f"start Ĥ{shared}è end")])
    assert outcome(remove_repeats(docs_df))[2][1] == b"start \xc4\xa8 end"
    assert (
        outcome(remove_repeats(docs_df, whole_characters=True))[2][1] == b"start  end"
    )


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [(1, "one")]), "to", "doc", "a.b", "N_BYTES"
    )
    row = remove_repeats(docs_df).first()
    assert (row["to"], row["a.b"], row.n_bytes) == ({"was": "to"}, {"was": "a.b"}, 3)
    assert remove_repeats(docs_df.limit(0)).count() == 0


def test_texts_are_shuffled_once(spark, sample_folder):
    result_df = queries.repeated_passages(spark, sample_folder)
    result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("== Initial Plan ==")[0].count("ReusedExchange") == 2


def test_report_matches_brute_force_on_sample_corpus(spark, sample_folder):
    rows = sample_rows(sample_folder, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(retained_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in find_repeats_brute_force(
            rows, 100
        ).items()
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_folder)) == to_multiset(
        expected
    )
