"""Best-fit packing of documents into training sequences, with source and cluster constraints."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Collection, Hashable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.llm.frames import count_partitions

PLACEMENT_SCHEMA = (
    "sequence_id long, offset long, doc_id long, token_start long, n_tokens long, "
    "source string, cluster_id long"
)
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingRules:
    """Constraints on a single training sequence.

    A sequence holds up to `capacity` tokens from at most `max_sources` sources, with none of the
    pairs in `conflicting_sources` and at most one chunk per duplicate cluster. A source paired
    with itself appears at most once per sequence.
    """

    capacity: int = 4096
    max_sources: int | None = 4
    conflicting_sources: Collection[tuple[str | None, str | None]] = ()

    def __post_init__(self):
        if self.capacity < 1 or (self.max_sources is not None and self.max_sources < 1):
            raise ValueError("capacity and max_sources must be positive")


def pack_sequences(
    docs: DataFrame, rules: PackingRules = PackingRules(), shard_pieces: int = 8192
) -> DataFrame:
    """Pack rows with `doc_id`, `n_tokens`, `source` and integer `cluster_id` into sequences.

    Only documents longer than the capacity are split, into full chunks plus a remainder. Each
    chunk produces a row mapping a token range (`token_start`, `n_tokens`) to its placement
    (`sequence_id`, `offset`). Chunks are hash-partitioned into shards of about `shard_pieces`,
    which spreads large sources and clusters evenly, and each shard is packed using best-fit
    decreasing. The input is scanned twice, so checkpoint it if it is expensive.

    Rows with a null or non-positive length are skipped. A null cluster never conflicts, and a null
    source is treated as a separate source. Null and duplicate IDs are packed normally. Ties go to
    the earliest opened sequence. Other columns are ignored, and empty input returns no rows.
    """
    length = F.col("n_tokens").cast("long")
    starts = F.sequence(
        F.lit(0).cast("long"), length - 1, F.lit(rules.capacity).cast("long")
    )
    chunks = docs.filter(length > 0).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.explode(starts).alias("token_start"),
        length.alias("n_tokens"),
        F.col("source").cast("string").alias("source"),
        F.col("cluster_id").cast("long").alias("cluster_id"),
    )
    remaining_tokens = F.col("n_tokens") - F.col("token_start")
    chunks = chunks.withColumn(
        "n_tokens", F.least(remaining_tokens, F.lit(rules.capacity))
    )
    shard = F.pmod(
        F.xxhash64(*chunks.columns), count_partitions(chunks.count(), shard_pieces)
    )

    def pack_shard(table: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending")
            for name in ("cluster_id", "source", "doc_id", "token_start")
        ]
        table = table.sort_by([("n_tokens", "descending"), *tiebreakers])
        columns = (
            table[name].to_pylist() for name in ("n_tokens", "source", "cluster_id")
        )
        bin_ids, offsets = zip(*pack_best_fit(*columns, rules), strict=True)
        base_id = table["shard"][0].as_py() << _SEQUENCE_BITS
        table = table.drop_columns("shard").add_column(0, "offset", pa.array(offsets))
        return table.add_column(
            0, "sequence_id", pa.array([base_id + i for i in bin_ids])
        )

    return (
        chunks.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack_shard, PLACEMENT_SCHEMA)
    )


def pack_best_fit(
    lengths: Sequence[int],
    sources: Sequence[str | None],
    clusters: Sequence[Hashable | None],
    rules: PackingRules,
) -> Iterator[tuple[int, int]]:
    """Yield the best-fitting eligible bin and the offset within it for each chunk, in order.

    Open bins are sorted by remaining capacity and track their sources and clusters in bitmasks.
    The search starts at the first bin with enough space and advances until the bitmasks show no
    constraint violation.
    """
    source_bits = {source: 1 << i for i, source in enumerate(dict.fromkeys(sources))}
    conflict_masks = dict.fromkeys(source_bits, 0)
    for source_a, source_b in rules.conflicting_sources:
        if source_a in source_bits and source_b in source_bits:
            conflict_masks[source_a] |= source_bits[source_b]
            conflict_masks[source_b] |= source_bits[source_a]
    repeated_clusters = [
        key for key, count in Counter(clusters).items() if count > 1 and key is not None
    ]
    cluster_bits = {cluster: 1 << i for i, cluster in enumerate(repeated_clusters)}
    max_sources = rules.max_sources or len(source_bits)

    open_bins: list[tuple[int, int, int, int]] = []
    n_bins, previous, resume_key = 0, None, ()
    for chunk in zip(lengths, sources, clusters, strict=True):
        length, source, cluster = chunk
        source_bit = source_bits[source]
        cluster_bit = cluster_bits.get(cluster, 0)
        # Skip bins that rejected an identical previous chunk, so a run of duplicates costs one scan.
        start = bisect_left(
            open_bins, resume_key if cluster_bit and chunk == previous else (length,)
        )
        for index in range(start, len(open_bins)):
            free_space, bin_id, source_mask, cluster_mask = open_bins[index]
            if not (
                cluster_mask & cluster_bit
                or source_mask & conflict_masks[source]
                or (source_mask | source_bit).bit_count() > max_sources
            ):
                del open_bins[index]
                break
        else:
            free_space = rules.capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        if free_space > length:
            updated_masks = (source_mask | source_bit, cluster_mask | cluster_bit)
            insort(open_bins, (free_space - length, bin_id, *updated_masks))
        previous, resume_key = chunk, (free_space, bin_id)
        yield bin_id, rules.capacity - free_space
