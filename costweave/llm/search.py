"""Exact top-k inner-product search with block-at-a-time pruning (Mallia et al., 2024).

Vectors are integer term weights. Consecutive ids form small blocks, each with a forward index and
per-term minima and maxima. These give an upper bound on a query's score in the block; blocks are
scored in descending order of their bounds until none can reach the k-th best score. Pruning works
best when adjacent ids have similar vectors and queries are sparse. The result is always exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costweave.llm.arrays import (
    to_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from costweave.llm.frames import count_partitions
from costweave.sources.workspace import checkpoint_rows

INDEX_SCHEMA = "ids array<long>, maxima array<long>, minima array<long>, forward array<array<long>>"
# Below this squared norm, the inner product of any two vectors fits in 64 bits.
MAX_SQUARED_LENGTH = 9e18


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component to `floor(scale * x)`.

    The result is null if the vector or a component is null, not finite, or so large that scores
    could overflow.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(
        squared_norm < MAX_SQUARED_LENGTH, F.transform(scaled, lambda x: F.floor(x))
    )


def build_block_index(vectors: DataFrame, block_size: int = 16) -> DataFrame:
    """Index rows of `vec_id` and integer `vector` in blocks of consecutive ids.

    Rows with a null in either column are dropped. Duplicate rows and ids are all indexed, and other
    columns are ignored. The index is an ordinary table that can be saved and reloaded.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = _to_padded_matrix(batch["vector"])
            block_offsets = np.append(np.arange(0, len(batch), block_size), len(batch))
            yield pa.record_batch(
                {
                    "ids": to_list_array(batch["vec_id"], block_offsets),
                    "maxima": matrix_to_list_array(
                        np.maximum.reduceat(weights, block_offsets[:-1])
                    ),
                    "minima": matrix_to_list_array(
                        np.minimum.reduceat(weights, block_offsets[:-1])
                    ),
                    "forward": to_list_array(
                        matrix_to_list_array(weights), block_offsets
                    ),
                }
            )

    sorted_df = (
        _select_valid_vectors(vectors, "vec_id")
        .repartitionByRange("vec_id")
        .sortWithinPartitions("vec_id")
    )
    return checkpoint_rows(sorted_df.mapInArrow(build_blocks, INDEX_SCHEMA))


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    shard_blocks: int = 512,
    batch_queries: int = 2048,
) -> DataFrame:
    """Return the top `k` per `query_id` and `vector`, as `query_id`, `rank`, `vec_id`, `score`.

    Each task searches one shard of about `shard_blocks` blocks for one batch of queries, so neither
    side has to fit in memory, and emits only its local top `k` for each query.

    Ties are broken by ascending `vec_id`, and a query with fewer than `k` candidates returns them
    all. Missing trailing terms and null terms have zero weight. Queries with a null id or vector
    are dropped, identical queries are deduplicated, and distinct vectors that share an id are
    searched separately. If either table is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _select_valid_vectors(queries, "query_id").distinct()
    queries = checkpoint_rows(
        queries.withColumn("variant", F.xxhash64("query_id", "vector"))
    )
    num_shards = count_partitions(index.count(), shard_blocks)
    num_batches = count_partitions(queries.count(), batch_queries)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    blocks = index.withColumn("shard", F.pmod(F.xxhash64("ids", "maxima"), num_shards))
    blocks = blocks.withColumn("batch", explode_range(num_batches)).groupBy(
        "shard", "batch"
    )
    query_batches = queries.withColumn("batch", F.pmod("variant", num_batches))
    query_batches = query_batches.withColumn(
        "shard", explode_range(num_shards)
    ).groupBy("shard", "batch")
    candidates_df = blocks.cogroup(query_batches).applyInArrow(
        lambda shard, batch: _search_shard(shard, batch, k, exclude_own_id),
        "query_id long, variant long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(rank_window)
    ).filter(F.col("rank") <= k)
    return ranked_df.select("query_id", "rank", "vec_id", "score")


class BlockSearcher:
    """Searches the blocks of one shard, tracking the number scored in `blocks_scored`."""

    def __init__(self, blocks: pa.Table, queries: np.ndarray):
        width = queries.shape[1]
        block_sizes = pc.list_value_length(blocks["ids"]).to_numpy()
        vector_indices = (
            offsets_to_run_ids(lengths_to_offsets(block_sizes)),
            concat_ranges(0, block_sizes),
        )
        self._ids = _to_padded_matrix(blocks["ids"])
        self._is_real = np.arange(self._ids.shape[1]) < block_sizes[:, None]
        self._maxima = _to_padded_matrix(blocks["maxima"], width).astype(float)
        self._minima = _to_padded_matrix(blocks["minima"], width).astype(float)

        # Floating point is fastest, and exact as long as every partial sum fits in the mantissa.
        max_abs_weights = np.maximum(self._maxima, -self._minima).max(axis=0)
        max_abs_score = (np.abs(queries) @ max_abs_weights).max(initial=0)
        self._dtype = (
            np.float32
            if max_abs_score < 2**24
            else np.float64 if max_abs_score < 2**52 else np.int64
        )
        self._rounding = (
            max_abs_score * width * 2.0**-50 if self._dtype is np.int64 else 0.0
        )
        self._forward = np.zeros((*self._ids.shape, width), self._dtype)
        self._forward[vector_indices] = _to_padded_matrix(
            pc.list_flatten(blocks["forward"]), width
        )
        self.blocks_scored = 0

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple:
        """Return the ids and scores of the top `k` vectors, in descending score order."""
        upper_bounds = self._maxima @ np.maximum(
            query, 0.0
        ) + self._minima @ np.minimum(query, 0.0)
        pending_blocks = np.argsort(-upper_bounds)
        query = query.astype(self._dtype)
        ids = scores = np.zeros(0, np.int64)
        # The pruning threshold rises fastest at first, so later iterations use larger batches.
        batch_size = 2
        while len(pending_blocks):
            batch = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = min(4 * batch_size, 256)
            batch_scores = (
                self._forward[batch].reshape(-1, len(query)) @ query
            ).astype(np.int64)
            batch_ids = self._ids[batch].ravel()
            is_candidate = self._is_real[batch].ravel()
            if excluded_id is not None:
                is_candidate &= batch_ids != excluded_id
            if len(ids) == k:
                is_candidate &= batch_scores >= scores[-1]
            ids = np.append(ids, batch_ids[is_candidate])
            scores = np.append(scores, batch_scores[is_candidate])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(ids) == k:
                # A block that can only tie is still scored: it may contain a smaller id.
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + self._rounding >= scores[-1]
                ]
            self.blocks_scored += len(batch)
        return ids, scores


def _search_shard(
    blocks: pa.Table, queries: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(blocks) and len(queries):
        weights = _to_padded_matrix(queries["vector"])
        searcher = BlockSearcher(blocks, weights)
        for i, query_id in enumerate(queries["query_id"].to_pylist()):
            ids, scores = searcher.search(
                weights[i], k, query_id if exclude_own_id else None
            )
            results.append(np.stack([np.full(len(ids), i), ids, scores]))
    query_indices, ids, scores = np.concatenate(results, axis=1)
    keys = {name: queries[name].take(query_indices) for name in ("query_id", "variant")}
    return pa.table(keys | {"vec_id": ids, "score": scores})


def _select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    column_types = {id_column: "long", "vector": "array<long>"}
    columns = [
        F.col(name).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    return df.select(*columns).dropna()


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded or truncated to `width` (default: longest list)."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 1)), np.int64)
    values = pc.list_flatten(lists).fill_null(0).to_numpy()
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
