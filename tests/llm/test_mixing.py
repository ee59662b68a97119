"""Tests for temperature-based source mixing: the exponent solver and document sampling."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from costweave.llm import queries
from costweave.llm.mixing import MixTarget, mix_sources, solve_exponent, source_weights
from tests.llm.corpora import to_multiset, with_conflicting_columns

SCHEMA = "doc_id long, source string, n_tokens long"
SIZES = np.array([100.0, 8100.0])
COUNTS = np.array([1.0, 1.0])


@pytest.fixture(scope="module")
def lopsided(spark):
    sources = ["big"] * 16 + ["middle"] * 3 + [None]
    return spark.createDataFrame(
        [(i, sources[i % 20], 5 + i * 7 % 31) for i in range(3000)], SCHEMA
    )


def test_exponent_meets_target_entropy():
    # Square roots of the sizes give weights of 0.1 and 0.9.
    entropy = -(0.1 * np.log2(0.1) + 0.9 * np.log2(0.9))
    assert solve_exponent(SIZES, COUNTS, 8200, MixTarget(entropy, 99)) == pytest.approx(
        0.5
    )
    assert solve_exponent(SIZES, COUNTS, 8200, MixTarget(0.01, 99)) == 1
    assert solve_exponent(SIZES, COUNTS, 8200, MixTarget(1, 99)) == pytest.approx(
        0, abs=1e-5
    )


def test_max_epochs_overrides_target_entropy():
    assert solve_exponent(SIZES, COUNTS, 3000, MixTarget(1, 3)) == pytest.approx(0.5)
    with pytest.raises(ValueError):
        solve_exponent(SIZES, COUNTS, 8200 * 4, MixTarget(1, 3))


def test_sampling_fills_token_budgets_in_epoch_order(lopsided):
    target = MixTarget(entropy=0.9, max_epochs=4)
    budgets = {
        row.source: row.budget for row in source_weights(lopsided, target).collect()
    }
    samples = mix_sources(lopsided, target, block_docs=16).collect()
    by_source = defaultdict(list)
    for row in sorted(samples, key=lambda row: row.position):
        by_source[row.source].append(row)

    n_docs = {"big": 2400, "middle": 450, None: 150}
    for source, rows in by_source.items():
        end_offsets = np.cumsum([row.n_tokens for row in rows])
        assert 0 <= budgets[source] - end_offsets[-1] < 36
        assert [round(row.position * budgets[source]) for row in rows] == [
            0,
            *end_offsets[:-1],
        ]
        assert [row.epoch for row in rows] == [
            i // n_docs[source] for i in range(len(rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    weights = np.array(list(budgets.values())) / sum(budgets.values())
    assert -(weights @ np.log(weights)) / np.log(3) == pytest.approx(0.9, abs=1e-3)
    order = [row.doc_id for row in by_source[None]]
    assert (
        sorted(order[:150]) == sorted(order[150:300]) and order[:150] != order[150:300]
    )


def test_sampling_depends_on_seed_not_partitioning(lopsided):
    def sample_docs(docs, seed):
        return to_multiset(
            mix_sources(docs, MixTarget(budget=9000), seed=seed).select(
                "doc_id", "epoch"
            )
        )

    assert (
        sample_docs(lopsided, 1)
        != sample_docs(lopsided, 0)
        == sample_docs(lopsided.repartition(3), 0)
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        (None, None, 4),
        (1, "a", 2),
        (1, "a", 2),
        (2, "a", None),
        (3, "b", 0),
        (4, "c", -1),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "key", "row", "epoch"
    )
    samples = mix_sources(docs).collect()
    assert to_multiset(row[:3] for row in samples) == to_multiset(rows[:3])
    assert {(row.key["was"], row.epoch, row.weight) for row in samples} == {
        ("key", 0, 0.5)
    }
    assert mix_sources(docs.limit(0)).count() == 0


def test_token_shares_match_weights_on_sample_corpus(spark, sample_folder):
    samples = queries.source_mix(spark, sample_folder).collect()
    tokens = Counter()
    for row in samples:
        tokens[row.source, row.weight] += row.n_tokens
    assert len(tokens) == 20 and 0 < samples[0].exponent < 1
    assert (
        sum(abs(count / tokens.total() - key[1]) for key, count in tokens.items())
        < 0.05
    )
