"""Tests for maximal segments against brute force, and toxicity on synthetic and held-out data."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from costweave.llm import queries
from costweave.llm.segments import ExtremeValueLaw, maximal_segments
from costweave.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    sample_rows,
    make_texts_df,
    with_conflicting_columns,
)

# Synthetic insults used as test data.
INSULTS = ("blorf", "snagwit", "grubnik")
LABELS_SCHEMA = "doc_id long, toxic int"


def compute_expected_spans(scores, start, stop):
    spans = [
        (first, last) for first in range(start, stop) for last in range(first, stop)
    ]
    candidates = [
        (sum(scores[first : last + 1]), first - last, first) for first, last in spans
    ]
    score, neg_width, first = max(candidates, default=(0, 0, 0))
    if score <= 0:
        return []
    last = first - neg_width
    right_spans = compute_expected_spans(scores, last + 1, stop)
    return [
        *compute_expected_spans(scores, start, first),
        (first, last, score),
        *right_spans,
    ]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 120).split()
    for position in rng.sample(range(120), 4):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 5 == 0 else generate_text(i, 120))
        for i in range(400)
    ]
    rows += [
        (1000 + 5 * i, f"{generate_toxic_text('copied')} harmless {i}")
        for i in range(10)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id % 41 == 1)) for doc_id, _ in rows]
    labels += [(None, 1), (3, None), labels[0], (9999, 1)]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [*rows, (None, None), (4, None)]), "toxic"
    )
    return fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(scores) == compute_expected_spans(scores, 0, len(scores))


def test_surprisal_increases_with_segment_count_and_decreases_with_length():
    distribution = ExtremeValueLaw(rate=0.01, decay=1.0)
    assert distribution.p_value(np.log(100), 100) == pytest.approx(1 - np.exp(-0.01))
    assert distribution.surprise([6], 100) == pytest.approx(
        -np.log(distribution.p_value(6, 100))
    )
    assert (
        distribution.surprise([6], 10_000)
        < distribution.surprise([6], 100)
        < distribution.surprise([6, 6], 100)
    )
    assert distribution.surprise([], 0) == 0 and distribution.surprise(
        [5000], 100
    ) == pytest.approx(5000)


def test_model_vocabulary_contains_only_insults(model):
    assert set(model.words.to_pylist()) == set(INSULTS)
    assert model.other_log_odds < 0 < model.log_odds.min()


def test_word_with_unseen_suffix_is_scored_by_stem(spark):
    def generate_inflected_text(seed):
        return generate_toxic_text(seed).replace(
            "blorf", f"blorf{generate_text(seed, 1)}{generate_text(-seed, 1)}"
        )

    rows = [
        (i, generate_inflected_text(i) if i % 5 == 0 else generate_text(i, 120))
        for i in range(300)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    fitted_model = fit_toxicity(make_texts_df(spark, rows), labels_df)
    unseen_df = make_texts_df(spark, [(1, f"blorfish {generate_text(1, 20)} blorfery")])
    assert "blorf*" in fitted_model.words.to_pylist()
    assert score_toxicity(unseen_df, fitted_model).first().score > 0.7


def test_word_shared_with_clean_texts_is_flagged_only_in_bursts(spark):
    def generate_text_with_insult(seed, count):
        return f"{generate_text(seed, 20)} {'blorf ' * count}{generate_text(-seed, 20)}"

    rows = [
        (i, generate_text_with_insult(i, 8 if i % 5 == 0 else i % 2))
        for i in range(20_000)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    fitted_model = fit_toxicity(make_texts_df(spark, rows), labels_df)
    unseen_df = make_texts_df(
        spark,
        [
            (1, generate_text_with_insult(50_001, 1)),
            (2, generate_text_with_insult(50_002, 8)),
        ],
    )
    single_use, burst = (
        score_toxicity(unseen_df, fitted_model).orderBy("doc_id").collect()
    )
    assert single_use.score < 0.1 and not single_use.passages
    assert burst.score > 0.9 and len(burst.passages) == 1


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first = "Blorf, you snagwit"
    second = "grubnik ka blorf"
    text = f"{generate_text(1, 9000)} {first}. {generate_text(2, 9000)} {second}"
    docs_df = make_texts_df(spark, [(1, text), (2, generate_text(3, 18_000))])
    toxic, clean = score_toxicity(docs_df, model).orderBy("doc_id").collect()
    passage_texts = [
        text.encode()[passage.start : passage.end].decode()
        for passage in toxic.passages
    ]
    assert passage_texts == [first, second]
    assert toxic.score > 0.9 and clean.score < 0.1 and clean.passages == []


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    docs_df = make_texts_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    scored_rows = score_toxicity(
        with_conflicting_columns(docs_df, "score", "word"), model
    ).collect()
    assert len(scored_rows) == 2 * len(EDGE_CASE_TEXTS) and scored_rows[0].word == {
        "was": "word"
    }
    assert (
        len({row.score for row in scored_rows}) == 1 and 0 < scored_rows[0].score < 0.1
    )
    assert score_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 0)]])
def test_flags_no_documents_with_insufficient_labels(spark, labels):
    docs_df = make_texts_df(spark, [(1, "blorf ka"), (2, "lo mi")])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    (score,) = {row.score for row in scored_df.collect()}
    assert 0 < score <= 0.5


def test_held_out_accuracy_without_label_leakage(spark, sample_folder, tmp_path):
    results_by_id = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, sample_folder).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in results_by_id.items()
    )
    labels = sample_rows(sample_folder, "labels", "doc_id", "toxic")
    held_out = [
        (results_by_id[doc_id].predicted, toxic)
        for doc_id, toxic in labels
        if results_by_id[doc_id].held_out
    ]
    assert np.mean([predicted == toxic for predicted, toxic in held_out]) > 0.92
    assert np.mean([toxic for predicted, toxic in held_out if predicted]) > 0.9

    flipped_labels = [
        (doc_id, toxic ^ results_by_id[doc_id].held_out) for doc_id, toxic in labels
    ]
    spark.createDataFrame(flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    rescored_rows = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert to_multiset(
        (row.doc_id, round(row.score, 9)) for row in rescored_rows
    ) == to_multiset(
        (row.doc_id, round(row.score, 9)) for row in results_by_id.values()
    )
