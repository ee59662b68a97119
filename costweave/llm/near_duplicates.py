"""Near-duplicate detection: a MinHash LSH self-join on the Jaccard similarity of word n-grams.

1. Exact duplicates are collapsed into one *node*, so each distinct text is compared only once.
2. Nodes are shuffled by band hash. The smallest node in a shared bucket is its *leader*.
3. Buckets with the same leader form a *cell*. Near duplicates share most buckets and therefore
   span few cells, so a text is shuffled once or twice instead of once per band.
4. Within a cell, pairs that share a band are verified on their full n-gram sets. Large cells are
   split into tiles, and each tile pair is a separate task.
5. Pairs are never materialized as rows. Each task emits per-node link counts and a spanning
   forest, and the forests are merged into classes (connected components).

Counting the links among n near duplicates takes O(n^2) comparisons. Finding only their class is
cheaper: each tile is searched first, and nodes connected by that pass are not compared again.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costweave.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    duplicate_mask,
    lengths_to_offsets,
    offsets_to_run_ids,
    pair_codes,
    concat_ranges,
    run_start_mask,
    hash_uint64,
)
from costweave.llm.components import component_roots
from costweave.llm.frames import NULL_ID_SENTINEL, join_totals, nulls_last, text_digest
from costweave.llm.text import (
    flatten_bytes,
    hash_strings,
    remap_vocabulary,
    split_words,
    with_text_columns,
)
from costweave.sources.workspace import checkpoint_rows

_MATRIX_CELLS = 1 << 22
_MAX_UNTILED_TEXTS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, MinHash LSH settings and tile size limits.

    Words are split on ASCII whitespace and lowercased. A text with fewer than `ngram` words has a
    single n-gram containing all of them. A pair exactly at `threshold` is found with probability
    `recall`, and more similar pairs with higher probability. `tile_texts` and `tile_bytes` are
    approximate upper bounds on tile size.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    tile_texts: int = 1024
    tile_bytes: int = 2 << 20

    def banding(self) -> tuple[int, int]:
        """Return the bands and rows per band that meet `recall` with the fewest false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `n_links` for each row.

    `n_links` counts the other rows whose `text` meets the similarity threshold, including exact
    duplicates. A class is a connected component of linked rows, identified by its minimum `doc_id`.

    A text that is null or has no words forms a singleton class. Repeated rows count as exact
    duplicates. `class_id` is null only if every member has a null ID. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.
    """
    sketches, nodes = _build_sketches(docs, similarity)
    linked = _find_linked_nodes(docs, nodes, similarity, count_links=True).drop(
        "doc_id"
    )
    return sketches.join(linked, "digest", "left").select(
        F.nullif("doc_id", F.lit(NULL_ID_SENTINEL)).alias("doc_id"),
        F.nullif(F.coalesce("first.doc_id", "doc_id"), F.lit(NULL_ID_SENTINEL)).alias(
            "class_id"
        ),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each class of `near_duplicate_classes`.

    Ties are broken by text digest, and repeated rows are deduplicated. All columns are preserved.
    """
    sketches, nodes = _build_sketches(docs, similarity)
    linked = _find_linked_nodes(docs, nodes, similarity, count_links=False)
    canonical = nodes.join(
        linked.filter("digest <> first.digest"), "digest", "left_anti"
    )
    columns = ("doc_id", "digest", (F.size("bands") == 0).alias("is_wordless"))
    retained_keys = canonical.select(*columns).union(
        sketches.select(*columns).filter("is_wordless").distinct()
    )
    keyed = docs.select(*_row_key(), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "digest").orderBy(F.lit(0))
    )
    numbered = keyed.join(retained_keys, ["doc_id", "digest"]).withColumn(
        "repeat", row_number
    )
    return numbered.filter("repeat = 1 OR is_wordless").select("row.*")


def _row_key() -> list[Column]:
    return [nulls_last("doc_id").alias("doc_id"), text_digest().alias("digest")]


def _build_sketches(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their band hashes, and one numbered node per distinct non-blank text."""
    bands, rows_per_band = similarity.banding()
    hashed = with_text_columns(
        docs.select(*_row_key(), "text", F.octet_length("text").alias("n_bytes")),
        "text",
        "bands array<long>",
        lambda chunk: [band_hashes(chunk, similarity.ngram, bands, rows_per_band)],
    )
    sketches = checkpoint_rows(hashed.drop("text"))
    nodes = sketches.filter(F.size("bands") > 0).groupBy("digest", "n_bytes", "bands")
    nodes = nodes.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    # Sort so that a retried task assigns the same node IDs.
    nodes = nodes.sortWithinPartitions("digest")
    return sketches, checkpoint_rows(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )


def _find_linked_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return nodes with duplicates or links, with their class size and canonical member `first`."""
    candidates = _candidates(
        nodes, docs.select(*_row_key(), "text"), similarity.banding()[0]
    )
    cell_members = candidates.select(
        "node", "n_bytes", F.explode("cells").alias("cell")
    )
    if count_links:
        assignments = _tile_pairs(
            cell_members.withColumn("is_open", F.lit(True)), similarity
        )
        verified = _verify_candidates(candidates, assignments, similarity)
    else:
        verified = _find_spanning_links(candidates, cell_members, similarity)

    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    members = (
        nodes.join(link_counts, "node", "left")
        .filter("copies > 1 OR links > 0")
        .join(component_roots(verified.select("node", "root")), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    classes = members.groupBy("root").agg(
        F.min(F.struct("doc_id", "digest")).alias("first"),
        F.sum("copies").alias("class_size"),
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    linked = join_totals(members, classes, "root")
    return linked.select(
        "doc_id", "digest", "first", "class_size", n_links.alias("n_links")
    )


def _candidates(nodes: DataFrame, texts: DataFrame, bands: int) -> DataFrame:
    """Return the nodes that share a bucket, with their text, per-band `leaders` and `cells`."""
    entries = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    shared = join_totals(entries, buckets.filter("n > 1"), "bucket").groupBy("node")
    shared = shared.agg(
        F.map_from_entries(F.collect_list(F.struct("band", "leader"))).alias("led")
    )
    # A node is its own leader in bands where it has no bucket collision.
    leaders = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda band: F.coalesce(F.try_element_at("led", band), "node"),
    )
    return checkpoint_rows(
        shared.join(nodes.drop("bands"), "node")
        .join(texts, ["doc_id", "digest"])
        .dropDuplicates(["doc_id", "digest"])
        .withColumns(
            {"leaders": leaders, "cells": F.array_distinct(F.map_values("led"))}
        )
        .drop("doc_id", "digest", "led")
    )


def _count_tiles(condition: Column, similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the tile count of cell members matching `condition`.

    Work per tile is quadratic in its size, so splitting starts well below the tile size limits.
    """
    count = F.count_if(condition)
    n_bytes = F.sum(F.when(condition, F.col("n_bytes")))
    lower_bounds = (count / similarity.tile_texts, n_bytes / similarity.tile_bytes)
    return F.ceil(F.greatest(*lower_bounds, F.sqrt(count / _MAX_UNTILED_TEXTS)))


def _task(tile: Column, other: Column) -> Column:
    tile_pair = (
        F.least(tile, other).alias("low_tile"),
        F.greatest(tile, other).alias("high_tile"),
    )
    return F.struct("cell", *tile_pair, tile.alias("tile"))


def _tile_pairs(seats: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add the tile-pair `tasks` that compare every cell member with those marked `is_open`."""
    is_open = F.col("is_open")
    node_hash = F.xxhash64("node")
    tile_counts = seats.groupBy("cell").agg(
        _count_tiles(is_open, similarity).alias("open"),
        _count_tiles(~is_open, similarity).alias("rest"),
    )
    tile = F.when(is_open, F.pmod(node_hash, "open")).otherwise(
        F.col("open") + F.pmod(node_hash, "rest")
    )
    last_tile = F.col("open") + F.when(is_open, F.col("rest")).otherwise(0) - 1
    tasks = F.transform(
        F.sequence(F.lit(0).cast("long"), last_tile), lambda other: _task(tile, other)
    )
    return join_totals(seats, tile_counts.filter("open > 0"), "cell").withColumn(
        "tasks", tasks
    )


def _verify_candidates(
    candidates: DataFrame, assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return checkpoint_rows(
        candidates.join(assignments.select("node", "tasks"), "node")
        .select("node", "copies", "leaders", "text", F.inline("tasks"))
        .groupBy("cell", "low_tile", "high_tile")
        .applyInArrow(
            lambda task: _verify_tile_pair(task, similarity),
            "node long, root long, links long",
        )
    )


def _find_spanning_links(
    candidates: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a subset of verified links that yields the same connected components as the full set.

    Large cells are tiled with two independent hashes, which connects their near duplicates at
    linear cost. Only members outside a cell's largest component are then compared with all others.
    """
    tile_counts = seats.groupBy("cell").agg(
        _count_tiles(F.lit(True), similarity).alias("tiles")
    )
    seats = checkpoint_rows(join_totals(seats, tile_counts, "cell"))
    tiles = [
        F.pmod(F.xxhash64("node", F.lit(salt)), "tiles") * 2 + salt for salt in (0, 1)
    ]
    tasks = F.slice(
        F.array(*map(_task, tiles, tiles)), 1, F.least("tiles", F.lit(2)).cast("int")
    )
    first_pass = _verify_candidates(
        candidates, seats.withColumn("tasks", tasks), similarity
    )
    tiled_members = seats.filter("tiles > 1")
    if tiled_members.count() == 0:
        return first_pass

    roots = component_roots(first_pass.select("node", "root"))

    def with_root(rows: DataFrame) -> DataFrame:
        return rows.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )

    tiled_members = with_root(tiled_members)
    largest = tiled_members.groupBy("cell", "root").count().groupBy("cell")
    largest = largest.agg(F.max(F.struct("count", "root"))["root"].alias("largest"))
    flagged = join_totals(tiled_members, largest, "cell").withColumn(
        "is_open", F.expr("root <> largest")
    )
    second_pass = _verify_candidates(
        candidates, _tile_pairs(checkpoint_rows(flagged), similarity), similarity
    )
    return second_pass.unionByName(with_root(first_pass.drop("root")))


def band_hashes(texts: pa.Array, ngram: int, bands: int, rows: int) -> pa.ListArray:
    """Return each text's MinHash signature as one hash per band (empty if it has no words)."""
    words = split_words(*flatten_bytes(texts))
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    ngrams, offsets = _ngrams(
        hashes, words.offsets, ngram, lambda a, b: a * GOLDEN_GAMMA + b
    )
    ngrams = hash_uint64(ngrams).astype(np.uint32)
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]

    salts = hash_uint64(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    signature = np.empty((len(salts), len(starts)), np.uint64)
    permuted = np.empty_like(ngrams)
    for i, multiplier in enumerate(salts.astype(np.uint32)):
        signature[i] = np.minimum.reduceat(
            np.multiply(ngrams, multiplier, out=permuted), starts
        )
    banded = (
        hash_uint64(signature + salts[:, None])
        .reshape(bands, rows, len(starts))
        .sum(axis=1)
    )
    return to_list_array(
        banded.T.ravel().view(np.int64), lengths_to_offsets(has_words * bands)
    )


def _ngrams(words: np.ndarray, offsets: np.ndarray, n: int, combine: Callable) -> tuple:
    """Return each n-gram's words reduced with `combine`, and the per-text offsets."""
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(n - lengths, 0), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    counts = np.maximum(lengths + padding - n + 1, 0)
    n_windows = max(len(words) - n + 1, 0)
    ngrams = reduce(combine, (words[shift : shift + n_windows] for shift in range(n)))
    return ngrams[
        concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
    ], lengths_to_offsets(counts)


def _verify_tile_pair(task: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare two tiles of a cell and return each linked node's link count and component root."""
    task = task.sort_by("node")
    nodes = task["node"].to_numpy()
    cell, low, high = (
        task[name][0].as_py() for name in ("cell", "low_tile", "high_tile")
    )
    left, right = (
        np.flatnonzero(task["tile"].to_numpy() == tile) for tile in (low, high)
    )

    # Assign a pair that shares several cells to the lowest one to avoid double counting.
    in_cell, in_lower_cell = np.zeros((2, len(left), len(right)), bool)
    for leaders in (
        pc.list_flatten(task["leaders"]).to_numpy().reshape(len(nodes), -1).T
    ):
        left_ids = leaders[left, None]
        right_ids = leaders[right]
        same_leader = left_ids == right_ids
        in_cell |= same_leader & (left_ids == cell)
        in_lower_cell |= same_leader & (left_ids < cell)
    is_candidate = in_cell & ~in_lower_cell
    if low == high:
        is_candidate = np.triu(is_candidate, 1)

    intersections, sizes = _count_common_ngrams(
        task["text"], left, right, similarity.ngram
    )
    jaccard = intersections / (sizes[left, None] + sizes[right] - intersections)
    left_ids, right_ids = np.nonzero(is_candidate & (jaccard >= similarity.threshold))
    src = np.concatenate([left[left_ids], right[right_ids]])
    dst = np.concatenate([right[right_ids], left[left_ids]])

    link_counts = np.bincount(src, task["copies"].to_numpy()[dst], len(nodes)).astype(
        np.int64
    )
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _count_common_ngrams(
    texts: pa.ChunkedArray, left: np.ndarray, right: np.ndarray, n: int
) -> tuple:
    """Return the n-gram intersection size of each left/right pair, and each text's set size.

    N-grams are encoded from their word codes rather than hashed, so the counts are exact.
    """
    words = split_words(*flatten_bytes(texts))
    words = remap_vocabulary(words, pc.utf8_lower(words.vocabulary))
    ngrams, offsets = _ngrams(words.codes + 1, words.offsets, n, pair_codes)
    entries = np.sort(pair_codes(ngrams, offsets_to_run_ids(offsets)))
    ngrams, text_ids = np.divmod(entries[run_start_mask(entries)], len(texts))
    is_run_start = run_start_mask(ngrams)
    is_shared = duplicate_mask(is_run_start)
    columns = is_run_start[is_shared].cumsum() - 1
    rows = text_ids[is_shared]

    intersections = np.zeros((len(left), len(right)))
    n_columns = columns.max(initial=-1) + 1
    width = math.ceil(_MATRIX_CELLS / len(texts))
    for start in range(0, n_columns, width):
        chunk = slice(*columns.searchsorted([start, start + width]))
        incidence = np.zeros((len(texts), min(width, n_columns - start)), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections, np.bincount(text_ids, minlength=len(texts))
