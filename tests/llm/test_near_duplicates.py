"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pytest

from costweave.llm import near_duplicates, queries
from costweave.llm.components import component_roots
from costweave.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    sample_rows,
    make_texts_df,
    with_conflicting_columns,
)


def brute_force_clusters(rows, threshold=0.8, n=5):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").lower().encode().split()
        starts = range(max(len(words) - n + 1, min(len(words), 1)))
        shingles[doc_id] = {b" ".join(words[start : start + n]) for start in starts}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    degrees = Counter()
    for left_id, right_id in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        small = shingles[left_id]
        large = shingles[right_id]
        if small and len(small) / len(large) >= threshold:
            overlap = len(small & large)
            if overlap / (len(small) + len(large) - overlap) >= threshold:
                degrees.update([left_id, right_id])
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(cluster), len(cluster), degrees[doc_id])
        for doc_id, cluster in clusters.items()
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_corpus():
    rng = random.Random(2)
    texts = [
        apply_random_edits(generate_text("crowd", 150), rng, rng.randint(0, 4))
        for _ in range(90)
    ]
    chain = [generate_text("chain", 100)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], rng, 1))
    texts += chain + [generate_text(i, 60) for i in range(30)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  Words",
        "two words",
        "two words more",
    ]
    texts += [
        generate_text("long", 30_000),
        apply_random_edits(generate_text("long", 30_000), rng, 50),
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_texts=8),
        SimilarityConfig(threshold=0.6, ngram=3),
    ],
)
def test_clusters_and_degrees_match_brute_force(spark, similarity):
    rows = make_near_duplicate_corpus()
    actual = near_duplicate_classes(make_texts_df(spark, rows), similarity)
    assert to_multiset(actual) == to_multiset(
        brute_force_clusters(rows, similarity.threshold, similarity.ngram)
    )


def test_deduplication_keeps_smallest_id_per_cluster(spark):
    rows = make_near_duplicate_corpus()
    deduplicated = drop_near_duplicates(
        make_texts_df(spark, rows), SimilarityConfig(tile_texts=8)
    )
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        {row[1:2] for row in brute_force_clusters(rows)}
    )


def test_deduplicating_dense_cluster_generates_no_tile_pairs(spark, monkeypatch):
    captured = []
    original_tile_pairs = near_duplicates._tile_pairs

    def spy_tile_pairs(*args):
        captured.append(original_tile_pairs(*args))
        return captured[-1]

    monkeypatch.setattr(near_duplicates, "_tile_pairs", spy_tile_pairs)
    rng = random.Random(4)
    docs = make_texts_df(
        spark,
        [
            (i, apply_random_edits(generate_text("crowd", 200), rng, 1))
            for i in range(600)
        ],
    )
    assert to_multiset(
        drop_near_duplicates(docs, SimilarityConfig(tile_texts=32)).select("doc_id")
    ) == {(0,): 1}
    assert [tile_pairs.count() for tile_pairs in captured] == [0]


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e f g h"), (2, "a b c d e f g h i"), (3, "b c d e f g h")]
    actual = near_duplicate_classes(make_texts_df(spark, rows))
    assert to_multiset(actual) == to_multiset(
        [(1, 1, 2, 1), (2, 1, 2, 1), (3, 3, 1, 0)]
    )


def test_banding_meets_target_recall_with_max_rows_per_band():
    bands, rows = SimilarityConfig().banding()
    assert (bands, rows) == (31, 6)
    assert 1 - (1 - 0.8**rows) ** (bands - 1) < 0.9999 <= 1 - (1 - 0.8**rows) ** bands
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.01, max_hashes=8).banding()


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (None, "alone"),
        (8, None),
        (8, None),
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, rows), "digest", "row", "class_size", "bands"
    )
    expected = [
        (None, 7, 3, 2),
        (7, 7, 3, 2),
        (7, 7, 3, 2),
        (7, 7, 1, 0),
        (None, None, 1, 0),
    ]
    assert to_multiset(near_duplicate_classes(docs)) == to_multiset(
        expected + [(8, 8, 1, 0)] * 2
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(rows[2:])


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(make_texts_df(spark, [])).count() == 0


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((900, leaf) for leaf in range(200, 260)), (5, 5)]
    roots = component_roots(spark.createDataFrame(edges, "one long, other long"))
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in (*range(201, 260), 900)
    ]
    assert to_multiset(roots) == to_multiset(expected)


def test_report_matches_brute_force_on_sample_corpus(spark, sample_folder):
    expected = brute_force_clusters(
        sample_rows(sample_folder, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.similar_documents(spark, sample_folder)) == to_multiset(
        expected
    )
