"""Tests for top-k search, compared with brute-force scoring of every query-vector pair."""

import numpy as np
import pytest

from costweave.llm.search import BlockSearcher, build_block_index, quantize, top_k
from tests.llm.corpora import to_multiset, with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def find_top_k_brute_force(rows, query_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def search(spark, rows, query_rows, k, **options):
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "ids", "shard"
    )
    queries_df = spark.createDataFrame(query_rows, SCHEMA).toDF("query_id", "vector")
    queries_df = with_conflicting_columns(queries_df, "variant", "score")
    return top_k(build_block_index(vectors_df, 4), queries_df, k, **options)


@pytest.mark.parametrize("largest", [1, 200, 10**6, 10**9])
def test_results_are_exact_across_shards_and_batches(spark, largest):
    vectors = np.random.default_rng(7).integers(
        -largest, largest, (300, 5), endpoint=True
    )
    rows = list(enumerate(vectors.tolist()))
    actual_df = search(spark, rows, rows[::10], 7, shard_blocks=20, batch_queries=8)
    assert to_multiset(actual_df) == to_multiset(
        find_top_k_brute_force(rows, rows[::10], 7)
    )


def test_prunes_most_blocks_for_clustered_vectors(spark):
    rng = np.random.default_rng(8)
    centroids = rng.integers(-100, 100, (50, 24))
    vectors = centroids.repeat(32, axis=0) + rng.integers(-5, 5, (1600, 24))
    index_df = build_block_index(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    searcher = BlockSearcher(index_df.toArrow(), vectors[:1])
    ids, scores = searcher.search(vectors[0], 5)
    assert scores.tolist() == sorted(vectors @ vectors[0], reverse=True)[:5]
    assert ids.max() < 32 and searcher.blocks_scored <= 12


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, -1, 9])]
    query_rows = [(1, [1, 2]), (9, [0, 0, 1, 5])]
    invalid_rows = [(None, [1, 1]), (5, None)]
    actual_df = search(spark, rows + invalid_rows, query_rows * 2 + invalid_rows, 10)
    assert to_multiset(actual_df) == to_multiset(
        find_top_k_brute_force(rows, query_rows, 10)
    )
    assert (
        search(spark, [], query_rows, 3).count()
        == search(spark, rows, [], 3).count()
        == 0
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")], [3e38]]
    vectors_df = spark.createDataFrame(
        [(v,) for v in [[0.5, -0.001], *invalid_vectors]], "vector array<float>"
    )
    actual = [row[0] for row in vectors_df.select(quantize("vector", 256)).collect()]
    assert actual == [[128, -1]] + [None] * len(invalid_vectors)
