"""Exact substring deduplication using a depth-limited suffix sort.

Only the first `min_length` bytes of a suffix, its *window*, are compared. A global suffix sort
would shuffle dozens of times the corpus size, so suffixes are first partitioned into buckets that
colocate equal windows:

1. Documents are shuffled once, into blocks. All later steps reuse that shuffle output.
2. Each window selects an *anchor* (minimizer), the short substring with the lowest hash. It depends
   only on the window's bytes, and adjacent windows usually share one, forming *runs*.
3. Anchors are counted. A window with a unique anchor cannot be a duplicate and is not sorted.
4. The remaining runs are shuffled, with their bytes, to their anchor's bucket. Their suffixes are
   radix-sorted there, and all but the first of each equal group are reported to their blocks.
5. A frequent anchor would skew its bucket with a run from every block. Its runs are first salted
   across several other buckets and deduplicated there; only the remainder go to its own bucket.

Hashes are used only for partitioning. Windows are compared byte by byte, so the result is exact.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from costweave.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    bounded_slices,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_start_mask,
    run_sums,
    hash_uint64,
    find_true_runs,
)
from costweave.llm.frames import nulls_last, count_partitions
from costweave.llm.memory import run_and_release_memory
from costweave.llm.suffix_sort import (
    DIGIT_BYTES,
    sliding_digit_view,
    equal_suffix_groups,
    leading_bytes,
)
from costweave.llm.text import flatten_bytes

BLOCK_BYTES = 4 << 20
MAX_MIN_LENGTH = 1 << 14
RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept binary"
# Occurrence thresholds at which an anchor's runs are split into quarters or into single windows.
# Windows in shorter runs share more bytes, and keying on those spreads a hot phrase across buckets.
CROWDED_ANCHOR = 256
FLOODED_ANCHOR = 1 << 20

_ROW_BYTES = 64
_SCAN_WINDOWS = (1 << 16) - MAX_MIN_LENGTH
_COMBINE_BYTES = 4 << 20
_SORT_BYTES = 1 << 18

# Records shuffled between blocks and buckets. Positions are byte offsets from the block's start,
# and `lead` is the distance from a run's first window to its anchor.
_OCCURRENCE_DTYPE = np.dtype([("key", "u8"), ("block", "u4"), ("count", "u4")])
_ANCHOR_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "u4")])
_RUN_DTYPE = np.dtype(
    [("key", "u8"), ("start", "u4"), ("windows", "u2"), ("lead", "u2")]
)
_ORIGIN_DTYPE = np.dtype([("doc", "i8"), ("block", "u4")])
_SPAN_DTYPE = np.dtype([("block", "u4"), ("start", "u4"), ("end", "u4")])
_SHUFFLE_SCHEMA = "to long, runs binary, origins binary, data binary, spans binary"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from `text` every byte covered by a `min_length`-byte substring that occurs earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same one.
    Substrings may overlap, never cross documents, and are matched against the original input. Every
    row is returned, with `n_bytes`, `n_removed`, the maximal `removed_spans` and the `kept` bytes.
    `whole_characters` widens the spans to character boundaries, so that `kept` is valid UTF-8.

    Null text is treated as empty, and text shorter than `min_length` is unchanged. Null ids sort
    last. Rows that share an id are ordered by a hash of their text, so one of several duplicate
    rows keeps its text. Text longer than `block_bytes` is still processed whole. Empty input
    produces an empty result.
    """
    if not 1 <= min_length <= MAX_MIN_LENGTH:
        raise ValueError(f"min_length must be between 1 and {MAX_MIN_LENGTH}")
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    input_df = docs.drop(*result_schema.names)
    total_bytes = F.sum(
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
    )
    num_partitions = count_partitions(docs.agg(total_bytes).first()[0], block_bytes)

    # Blocks are ranges of the tie-breaking hash, so the (doc, block, position) ordering of windows
    # is independent of the number of blocks.
    tiebreaker = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 32)
    key_columns = [
        F.shiftright(tiebreaker * num_partitions, 32),
        nulls_last("doc_id"),
        tiebreaker,
    ]
    aliases = [
        "text" if name.lower() == "text" else f"column_{i}"
        for i, name in enumerate(input_df.columns)
    ]
    keyed_df = input_df.select(*key_columns, "*").toDF("to", "doc", "tie", *aliases)
    blocks = keyed_df.repartition("to").groupBy("to")

    steps = _RepeatRemovalSteps(
        min_length, num_partitions, whole_characters, CROWDED_ANCHOR, FLOODED_ANCHOR
    )
    occurrences = blocks.applyInArrow(
        lambda block: run_and_release_memory(steps.sight, block),
        "to long, sightings binary",
    )
    anchor_counts = occurrences.groupBy("to").applyInArrow(
        _count_repeated_anchors, "to long, tallies binary"
    )
    runs = blocks.cogroup(anchor_counts.groupBy("to")).applyInArrow(
        lambda block, mail: run_and_release_memory(steps.send_runs, block, mail),
        _SHUFFLE_SCHEMA,
    )
    first_pass_df = runs.groupBy("to").applyInArrow(
        lambda mail: run_and_release_memory(steps.sort, mail), _SHUFFLE_SCHEMA
    )
    spans = first_pass_df.groupBy("to").applyInArrow(
        lambda mail: run_and_release_memory(steps.sort, mail), _SHUFFLE_SCHEMA
    )
    fields = [StructField(alias, keyed_df.schema[alias].dataType) for alias in aliases]
    result = blocks.cogroup(spans.groupBy("to")).applyInArrow(
        lambda block, mail: run_and_release_memory(steps.cut, block, mail),
        StructType(fields + result_schema.fields),
    )
    return result.toDF(*input_df.columns, *result_schema.names)


class _Block:
    """One block of documents in deterministic order, with their texts concatenated."""

    def __init__(self, rows: pa.Table):
        order = pc.sort_indices(
            rows, [(name, "ascending") for name in ("doc", "tie", "text")]
        )
        self.rows = rows.take(order)
        self.number = rows["to"][0].as_py()
        self.data, self.offsets = flatten_bytes(self.rows["text"])
        self.digits = sliding_digit_view(self.data)

    def fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        keys = np.zeros(len(starts), np.uint64)
        for offset in range(0, length, DIGIT_BYTES):
            keys = hash_uint64(
                keys + leading_bytes(self.digits[starts + offset], length - offset)
            )
        return keys

    def origins(self, starts: np.ndarray) -> np.ndarray:
        doc_ids = self.rows["doc"].to_numpy()[
            self.offsets.searchsorted(starts, "right") - 1
        ]
        return _build_records(_ORIGIN_DTYPE, doc_ids, self.number)


@dataclass(frozen=True)
class _RepeatRemovalSteps:
    """The deduplication steps that a task runs on a single block or bucket."""

    length: int
    buckets: int
    whole_characters: bool
    crowded: int
    flooded: int

    @property
    def anchor_length(self) -> int:
        return max(1, self.length * 8 // 25)

    @property
    def choices(self) -> int:
        """The number of possible anchor positions in a window."""
        return self.length - self.anchor_length + 1

    def sight(self, rows: pa.Table) -> pa.Table:
        """Count anchor occurrences in a block and route each count to the anchor's bucket."""
        block = _Block(rows)
        keys, counts = np.unique(self._runs(block)["key"], return_counts=True)
        return _pack_by_destination(
            keys % self.buckets,
            sightings=_build_records(_OCCURRENCE_DTYPE, keys, block.number, counts),
        )

    def send_runs(self, rows: pa.Table, mail: pa.Table) -> pa.Table:
        """Deduplicate the runs of repeated anchors map-side and route them to their buckets."""
        block = _Block(rows)
        runs, is_frequent = self._candidates(
            block, _unpack_column(mail, "tallies", _ANCHOR_COUNT_DTYPE)
        )
        is_duplicate = np.zeros(len(runs), bool)
        texts = [pa.array([], pa.large_binary())]
        for batch in bounded_slices(self._sizes(runs), _COMBINE_BYTES):
            sizes = self._sizes(runs[batch])
            data = block.data.take(concat_ranges(runs["start"][batch], sizes))
            encoded = to_binary_array(
                data, lengths_to_offsets(sizes)
            ).dictionary_encode()
            is_duplicate[batch] = ~run_start_mask(
                np.maximum.accumulate(encoded.indices.to_numpy())
            )
            texts.append(encoded.dictionary)
        duplicates = runs[is_duplicate]
        runs = runs[~is_duplicate]
        duplicate_spans = _merge_spans(
            block.number,
            duplicates["start"],
            duplicates["start"] + self._sizes(duplicates),
        )
        num_salts = min(math.isqrt(self.buckets), self.buckets - 1)
        salt = is_frequent[~is_duplicate] * np.uint64(
            num_salts and 1 + block.number % num_salts
        )
        destinations = (runs["key"] % self.buckets + salt) % self.buckets
        return _build_shuffle_table(
            destinations,
            runs,
            block.origins(runs["start"]),
            pa.concat_arrays(texts),
            duplicate_spans,
        )

    def sort(self, mail: pa.Table) -> pa.Table:
        """Sort a bucket's suffixes in batches of keys and emit the spans of later occurrences.

        A salted run is forwarded to its unsalted bucket if it contains a first occurrence.
        """
        runs = _unpack_column(mail, "runs", _RUN_DTYPE)
        origins = _unpack_column(mail, "origins", _ORIGIN_DTYPE)
        texts = to_binary_array(
            _unpack_column(mail, "data", np.uint8),
            lengths_to_offsets(self._sizes(runs)),
        )
        order = np.lexsort(
            (runs["start"], origins["block"], origins["doc"], runs["key"])
        )
        key_offsets = np.append(
            np.flatnonzero(run_start_mask(runs["key"][order])), len(runs)
        )
        unsalted_buckets = runs["key"] % self.buckets
        spans = [_unpack_column(mail, "spans", _SPAN_DTYPE)]
        should_forward = unsalted_buckets != mail["to"][0].as_py()
        for key_slice in bounded_slices(
            run_sums(self._sizes(runs)[order], key_offsets), _SORT_BYTES
        ):
            batch = order[key_offsets[key_slice.start] : key_offsets[key_slice.stop]]
            run_ids, window_offsets, window_counts = self._later_windows(
                runs[batch], texts.take(batch)
            )
            run_ids = batch[run_ids]
            starts = runs["start"][run_ids] + window_offsets
            ends = starts + window_counts + self.length - 1
            spans.append(
                _build_records(_SPAN_DTYPE, origins["block"][run_ids], starts, ends)
            )
            should_forward[run_ids[window_counts == runs["windows"][run_ids]]] = False
        forward_ids = np.flatnonzero(should_forward)
        return _build_shuffle_table(
            unsalted_buckets[forward_ids],
            runs[forward_ids],
            origins[forward_ids],
            texts.take(forward_ids),
            np.hstack(spans),
        )

    def cut(self, rows: pa.Table, mail: pa.Table) -> pa.Table:
        """Remove the reported duplicate spans from a block's texts."""
        block = _Block(rows)
        spans = _unpack_column(mail, "spans", _SPAN_DTYPE)
        starts = np.sort(spans["start"])
        ends = np.sort(spans["end"])
        if self.whole_characters:
            is_continuation = np.append(block.data & 0xC0 == 0x80, False)
            is_continuation[block.offsets] = False
            while is_continuation[starts].any() or is_continuation[ends].any():
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        spans = _merge_spans(block.number, starts, ends)
        is_removed = _spans_to_mask(len(block.data), spans["start"], spans["end"])
        starts, ends = find_true_runs(is_removed, block.offsets)
        span_offsets = starts.searchsorted(block.offsets)
        doc_starts = block.offsets[offsets_to_run_ids(span_offsets)]
        boundaries = [starts - doc_starts, ends - doc_starts]
        relative_spans = pa.StructArray.from_arrays(boundaries, ["start", "end"])
        n_bytes = np.diff(block.offsets)
        n_removed = run_sums(ends - starts, span_offsets)
        deduplicated_texts = to_binary_array(
            block.data[~is_removed], lengths_to_offsets(n_bytes - n_removed)
        )
        input_table = block.rows.drop_columns(["to", "doc", "tie"])
        result_columns = {
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "removed_spans": to_list_array(relative_spans, span_offsets),
            "kept": deduplicated_texts.cast(pa.binary()),
        }
        return pa.table(
            dict(zip(input_table.column_names, input_table.columns, strict=True))
            | result_columns
        )

    def _sizes(self, runs: np.ndarray) -> np.ndarray:
        return runs["windows"].astype(np.int64) + self.length - 1

    def _runs(self, block: _Block) -> np.ndarray:
        """Group a block's windows into runs that share an anchor, keyed by its fingerprint."""
        doc_starts = block.offsets[:-1]
        doc_ends = block.offsets[1:]
        tail_starts = np.maximum(doc_starts, doc_ends - self.length + 1)
        crosses_doc_end = _spans_to_mask(len(block.data), tail_starts, doc_ends)
        run_batches = [np.zeros(0, _RUN_DTYPE)]
        for scan_start in range(0, len(block.data) - self.length + 1, _SCAN_WINDOWS):
            scan_end = min(
                scan_start + _SCAN_WINDOWS, len(block.data) - self.length + 1
            )
            anchors = self._anchors(
                block.digits[scan_start : scan_end + self.choices - 1]
            )
            anchors[crosses_doc_end[scan_start:scan_end]] = -1
            starts = np.flatnonzero(run_start_mask(anchors))
            is_valid = anchors[starts] >= 0
            starts, window_counts = (
                starts[is_valid],
                np.diff(starts, append=len(anchors))[is_valid],
            )
            keys = block.fingerprints(
                scan_start + anchors[starts].astype(np.int64), self.anchor_length
            )
            run_batches.append(
                _build_records(
                    _RUN_DTYPE,
                    keys,
                    scan_start + starts,
                    window_counts,
                    anchors[starts] - starts,
                )
            )
        return np.concatenate(run_batches)

    def _anchors(self, digits: np.ndarray) -> np.ndarray:
        """Return the leftmost position with the lowest 16-bit hash in each window."""
        hashes = leading_bytes(digits, self.anchor_length) * GOLDEN_GAMMA >> np.uint64(
            48
        )
        minima = hashes.astype(np.uint32) << 16 | np.arange(
            len(digits), dtype=np.uint32
        )
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return (minima & 0xFFFF).view(np.int32)

    def _candidates(
        self, block: _Block, tallies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return runs of repeated anchors in text order, and a mask of those split due to skew."""
        runs = self._runs(block)
        key_indices = (
            pc.index_in(runs["key"], pa.array(tallies["key"])).fill_null(-1).to_numpy()
        )
        runs = runs[key_indices >= 0]
        counts = tallies["count"][key_indices[key_indices >= 0]]
        is_frequent = counts >= self.crowded
        is_very_frequent = counts >= self.flooded
        runs = np.concatenate(
            [
                runs[~is_frequent],
                self._pieces(
                    block, runs[is_frequent & ~is_very_frequent], -(-self.choices // 4)
                ),
                self._pieces(block, runs[is_very_frequent], 1),
            ]
        )
        order = np.argsort(runs["start"])
        return runs[order], order >= (~is_frequent).sum()

    def _pieces(self, block: _Block, runs: np.ndarray, width: int) -> np.ndarray:
        """Split runs where the distance to the anchor crosses a multiple of `width`.

        That distance depends only on a window's bytes. So does the new key, which hashes the bytes
        that all windows of a split are guaranteed to share.
        """
        max_lead = runs["lead"].astype(np.int64)
        min_lead = max_lead - runs["windows"] + 1
        split_counts = max_lead // width - min_lead // width + 1
        lead_floor = concat_ranges(min_lead // width, split_counts) * width
        anchors = np.repeat(runs["start"] + max_lead, split_counts)
        lead = np.minimum(np.repeat(max_lead, split_counts), lead_floor + width - 1)
        window_counts = (
            lead - np.maximum(np.repeat(min_lead, split_counts), lead_floor) + 1
        )
        keys = block.fingerprints(anchors - lead_floor, self.length - width + 1)
        return _build_records(_RUN_DTYPE, keys, anchors - lead, window_counts, lead)

    def _later_windows(self, runs: np.ndarray, texts: pa.Array) -> tuple:
        """Find ranges of windows that duplicate an earlier window.

        `runs` must be sorted by key, then by corpus order. Returns each range's run index, its
        offset within that run, and its number of windows.
        """
        data, offsets = flatten_bytes(texts)
        window_counts = runs["windows"].astype(np.int64)
        # Equal windows share a key and an anchor distance, so these form the first radix digit.
        key_ids = run_start_mask(runs["key"]).cumsum()
        first_digits = concat_ranges(
            key_ids * self.choices - runs["lead"], window_counts
        )
        suffixes = concat_ranges(offsets[:-1], window_counts)
        suffixes, is_group_start = equal_suffix_groups(
            data, suffixes, self.length, first_digits
        )
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[suffixes[~is_group_start]] = True
        starts, ends = find_true_runs(is_duplicate, offsets)
        run_ids = offsets.searchsorted(starts, "right") - 1
        return run_ids, starts - offsets[run_ids], ends - starts


def _count_repeated_anchors(mail: pa.Table) -> pa.Table:
    """Sum anchor counts and route the totals of repeated anchors to the blocks containing them."""
    occurrences = _unpack_column(mail, "sightings", _OCCURRENCE_DTYPE)
    key_ids = np.unique(occurrences["key"], return_inverse=True)[1]
    counts = np.minimum(np.bincount(key_ids, occurrences["count"]), 2**32 - 1)[key_ids]
    repeated = occurrences[counts > 1]
    return _pack_by_destination(
        repeated["block"],
        tallies=_build_records(
            _ANCHOR_COUNT_DTYPE, repeated["key"], counts[counts > 1]
        ),
    )


def _merge_spans(block_id: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans. `starts` and `ends` must each be sorted ascending."""
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return _build_records(
        _SPAN_DTYPE,
        np.full(is_span_start.sum(), block_id),
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )


def _spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask that is true inside the spans, which must be sorted and non-overlapping."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _pack_by_destination(to: np.ndarray, **payloads: np.ndarray | pa.Array) -> pa.Table:
    """Serialize the payloads into binary columns, with one row per destination."""
    order = np.argsort(to)
    group_offsets = np.append(np.flatnonzero(run_start_mask(to[order])), len(to))
    columns = {"to": to[order[group_offsets[:-1]]].astype(np.int64)}
    for name, items in payloads.items():
        if isinstance(items, np.ndarray):
            packed = to_binary_array(items.take(order), group_offsets)
        else:
            data, offsets = flatten_bytes(items.take(order))
            packed = to_binary_array(data, offsets[group_offsets])
        columns[name] = packed.cast(pa.binary())
    return pa.table(columns)


def _build_shuffle_table(
    to: np.ndarray,
    runs: np.ndarray,
    origins: np.ndarray,
    texts: pa.Array,
    spans: np.ndarray,
) -> pa.Table:
    """Build a table that routes runs to their buckets and duplicate spans to their blocks."""
    bucket_rows = _pack_by_destination(to, runs=runs, origins=origins, data=texts)
    block_rows = _pack_by_destination(spans["block"], spans=spans)
    return pa.concat_tables([bucket_rows, block_rows], promote_options="default")


def _unpack_column(mail: pa.Table, name: str, dtype: np.dtype) -> np.ndarray:
    return flatten_bytes(mail[name])[0].view(dtype)
