"""Tests for text statistics against plain Python and robust detection of synthetic outliers."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from costweave.llm import queries
from costweave.llm.quality import evaluate_quality, with_text_statistics
from costweave.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_groups,
    with_squared_distance,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    sample_rows,
    make_texts_df,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, lang string, source string, text string"


def compute_expected_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def create_points_df(spark, groups):
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = spark.createDataFrame(rows, "group string, vector array<double>")
    return points_df.selectExpr("*", "0 AS identity")


def test_statistics_match_plain_python(spark):
    rng, parts = random.Random(4), [*"ab é😀#| \x1c\t\r", "\n", "\n", " ", "a b\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, "a a a a", generate_text("long", 300_000)])
    )
    actual_df = with_text_statistics(make_texts_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )


def test_chi_square_quantile_matches_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)


def test_fit_finds_minimum_covariance_determinant(spark):
    points = np.random.default_rng(5).standard_t(2, (12, 2)) * 10
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)
    min_log_determinant = min(
        np.linalg.slogdet(
            consistency_factor * np.cov(np.array(subset).T, bias=True) + np.eye(2)
        )[1]
        for subset in combinations(points, 9)
    )
    fit = fit_groups(create_points_df(spark, {"only": points}), 2).first()
    assert fit.log_determinant == pytest.approx(min_log_determinant)


def test_distributed_fit_matches_single_task_fit(spark):
    rng = np.random.default_rng(6)
    inliers = rng.multivariate_normal([50, -20], [[400, 270], [270, 225]], 3200)
    outliers = rng.normal([20, 20], 2, (800, 2))
    points_df = create_points_df(
        spark,
        {"large": np.vstack([inliers, outliers, outliers[:1].repeat(4000, axis=0)])},
    )
    single_task_df, distributed_df = (
        fit_groups(points_df, 2, start_points=size) for size in (10_000, 60)
    )

    assert distributed_df.first().n_points == 4000 and distributed_df.first().settled
    assert distributed_df.first().log_determinant == pytest.approx(
        single_task_df.first().log_determinant, abs=0.01
    )
    assert distributed_df.first().center == pytest.approx([50, -20], abs=1.5)
    test_points_df = create_points_df(
        spark, {"large": np.array([[90.0, 7.0], [20.0, 20.0]])}
    )
    inlier, outlier = (
        with_squared_distance(test_points_df, distributed_df, 2)
        .orderBy("squared_distance")
        .collect()
    )
    assert (
        inlier.vector == [90, 7]
        and inlier.squared_distance < 6 < 30 < outlier.squared_distance
    )


def test_outliers_are_detected_per_source(spark):
    def generate_table_text(seed):
        return generate_text(seed, 150).replace(" ", "| ")

    rows = [(i, "en", "news", generate_text(i, 150)) for i in range(300)]
    rows += [(1000 + i, "en", "tables", generate_table_text(i)) for i in range(60)]
    rows += [
        (2000, "en", "tiny", generate_text("tiny", 20_000)),
        (2001, None, None, generate_table_text("unknown")),
    ]
    outliers = [
        (3000, "en", "news", generate_table_text("a")),
        (3001, "en", "news", generate_text("b", 150).upper()),
    ]
    outliers += [
        (3002, "en", "tiny", generate_table_text("c")),
        (3003, "en", "tables", generate_text("d", 150)),
    ]
    results = evaluate_quality(spark.createDataFrame(rows + outliers, SCHEMA)).collect()
    assert {row.doc_id for row in results if not row.kept} == {3000, 3001, 3002, 3003}
    assert [row.doc_id for row in results if row.distance is None] == [2001]


def test_base_rules_handle_edge_cases_and_conflicting_columns(spark):
    unique_words = [f"w{i}" for i in range(50)]
    half_repeated = " ".join(["x"] * 25 + unique_words[:25])
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(unique_words[:49]),
        f"x {half_repeated}",
        half_repeated,
        half_repeated,
        " ".join(unique_words),
    ]
    docs_df = spark.createDataFrame(
        [(None, None, None, text) for text in texts], SCHEMA
    )
    docs_df = with_conflicting_columns(docs_df, "n_words", "group", "vector", "kept")
    actual_df = evaluate_quality(docs_df).select("base_failed", "kept")
    assert to_multiset(actual_df) == {
        (True, False): len(EDGE_CASE_TEXTS) + 2,
        (False, True): 3,
    }
    assert evaluate_quality(docs_df.limit(0)).count() == 0


def test_report_agrees_with_sample_labels(spark, sample_folder):
    results_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_folder).collect()
    }
    for doc_id, text in sample_rows(sample_folder, "documents", "doc_id", "text"):
        assert tuple(
            results_by_id[doc_id][name] for name in COUNT_COLUMNS
        ) == compute_expected_counts(text)
    labels = sample_rows(sample_folder, "labels", "doc_id", "quality")
    labeled_rows = [(results_by_id[doc_id], label) for doc_id, label in labels]
    assert (
        np.mean(
            [row.kept == label for row, label in labeled_rows if not row.base_failed]
        )
        > 0.93
    )
