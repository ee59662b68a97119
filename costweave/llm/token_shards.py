"""Reading and writing a corpus as a single stream of token ids in Simple-8b shard files.

A shard is a sequence of little-endian 64-bit integers:

    words        per block: the Simple-8b words of its ids, followed by those of its escapes
    doc_ids      the id of each document
    doc_sizes    the token count of each document
    blocks       per block: the offsets of its first token, word and escape word, and its CRC-32
    footer       the word, document and block counts, the CRC-32 of the three index tables, MAGIC

An id of `ESCAPE` or more would force a word to hold three ids instead of four. It is stored as
`ESCAPE`, with the remainder (`id - ESCAPE`) in the block's escapes. The folder's `_manifest`, a
Parquet table written last, lists the shards and their offsets in the stream.
"""

import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.llm import simple8b
from costweave.llm.arrays import (
    to_binary_array,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)
from costweave.llm.files import create_output_folder, open_file, publish_file
from costweave.llm.frames import (
    NULL_ID_SENTINEL,
    nulls_last,
    count_partitions,
    with_cumulative_offset,
)
from costweave.llm.text import set_default_batch_bytes
from costweave.llm.tokenizer import TextEncoder
from costweave.sources.filesystem import qualify_path
from costweave.sources.workspace import checkpoint_rows

MAGIC = int.from_bytes(b"S8BTOK01", "little")
ESCAPE = 2**15 - 1
BLOCK_TOKENS = 2048
TASK_BYTES = 48 << 20
MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, n_bytes long"
_READ_TOKENS = 1 << 19
_FOOTER_WORDS = 5
_WORD_BYTES = 8


class ShardWriter:
    """Appends documents to one shard. Only the index tables are held in memory."""

    def __init__(self, output: pa.NativeFile):
        self._output = output
        self._doc_ids = []
        self._doc_sizes = []
        self._blocks = []
        self._n_words = self.n_docs = self.n_tokens = 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and the offsets that delimit them."""
        block_bounds = np.append(np.arange(0, len(ids), BLOCK_TOKENS), len(ids))
        escape_indices = np.flatnonzero(ids >= ESCAPE)
        main_words, main_offsets = simple8b.pack(np.minimum(ids, ESCAPE), block_bounds)
        escape_words, escape_offsets = simple8b.pack(
            ids[escape_indices] - ESCAPE, escape_indices.searchsorted(block_bounds)
        )
        words = np.insert(
            main_words,
            np.repeat(main_offsets[1:], np.diff(escape_offsets)),
            escape_words,
        ).astype("<u8")
        block_offsets = main_offsets + escape_offsets
        block_columns = [
            self.n_tokens + block_bounds[:-1],
            self._n_words + block_offsets[:-1],
            self._n_words + main_offsets[1:] + escape_offsets[:-1],
            [
                zlib.crc32(words[start:end])
                for start, end in pairwise(block_offsets.tolist())
            ],
        ]
        self._output.write(words)
        self._blocks.append(np.column_stack(block_columns))
        self._doc_ids.append(doc_ids)
        self._doc_sizes.append(np.diff(offsets))
        self._n_words += len(words)
        self.n_docs += len(doc_ids)
        self.n_tokens += len(ids)

    def finish(self) -> None:
        """Write the index tables and the footer."""
        blocks = np.concatenate(self._blocks)
        tables = np.concatenate(
            [*self._doc_ids, *self._doc_sizes, blocks.ravel()]
        ).astype("<i8")
        footer = [self._n_words, self.n_docs, len(blocks), zlib.crc32(tables), MAGIC]
        self._output.write(tables)
        self._output.write(np.array(footer, "<i8"))


class ShardReader:
    """Random-access reader for one shard's token ids. Raises `ValueError` on a checksum mismatch."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() // _WORD_BYTES - _FOOTER_WORDS
        footer = (
            self._read(footer_offset, footer_offset + _FOOTER_WORDS).tolist()
            if footer_offset > 0
            else [0]
        )
        if footer[-1] != MAGIC:
            raise ValueError("Not a complete token shard")
        n_words, n_docs, n_blocks, checksum, _ = footer
        tables = self._read(n_words, footer_offset)
        if zlib.crc32(tables) != checksum:
            raise ValueError("The tables of a token shard are damaged")
        self.doc_ids = tables[:n_docs]
        self.doc_offsets = lengths_to_offsets(tables[n_docs : 2 * n_docs])
        blocks = tables[2 * n_docs :].reshape(n_blocks, -1)
        first_token, first_word, self._first_escape, self._checksums = blocks.T
        self._first_token = np.append(first_token, self.doc_offsets[-1])
        self._first_word = np.append(first_word, n_words)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids in `[start, stop)`, reading only the blocks that hold them."""
        start_block = self._first_token.searchsorted(start, "right") - 1
        stop_block = self._first_token.searchsorted(stop)
        words = self._read(
            self._first_word[start_block], self._first_word[stop_block]
        ).view("<u8")
        block_offsets = (
            self._first_word[start_block : stop_block + 1]
            - self._first_word[start_block]
        )
        checksums = [
            zlib.crc32(words[start:end])
            for start, end in pairwise(block_offsets.tolist())
        ]
        if checksums != self._checksums[start_block:stop_block].tolist():
            raise ValueError("A block of a token shard is damaged")
        escape_offsets = (
            self._first_escape[start_block:stop_block] - self._first_word[start_block]
        )
        escape_indices = concat_ranges(
            escape_offsets, block_offsets[1:] - escape_offsets
        )
        ids = simple8b.unpack(np.delete(words, escape_indices), np.uint32)
        ids[ids == ESCAPE] += simple8b.unpack(words[escape_indices], np.uint32)
        return ids[
            start
            - self._first_token[start_block] : stop
            - self._first_token[start_block]
        ]

    def _read(self, start: int, stop: int) -> np.ndarray:
        data = self._source.read_at(
            int(stop - start) * _WORD_BYTES, int(start) * _WORD_BYTES
        )
        return np.frombuffer(data, "<i8")


def write_token_shards(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 1 << 24,
    task_bytes: int = TASK_BYTES,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write shards in ascending `doc_id` order.

    Each task processes a range partition of about `task_bytes` of text and writes shards of about
    `shard_tokens` tokens. Documents are never split across shards. The folder must be new or empty.

    A null or empty text is stored as just `end_id`. Null ids sort last, ties on `doc_id` are broken
    by text hash, and duplicate rows are preserved. Empty input produces an empty manifest. Other
    columns are ignored.
    """
    folder = create_output_folder(docs.sparkSession, folder)
    encoder = TextEncoder(tokenizer_path)
    set_default_batch_bytes(docs.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        token_offset = 0
        for batch in batches:
            remaining_doc_ids = batch["doc_id"].to_numpy().copy()
            for ids, offsets in encoder.encode(batch["text"]):
                doc_ids, remaining_doc_ids = np.split(
                    remaining_doc_ids, [len(offsets) - 1]
                )
                ids = np.insert(ids, offsets[1:], end_id)
                yield token_offset // shard_tokens, doc_ids, ids, offsets + np.arange(
                    len(offsets)
                )
                token_offset += len(ids)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, chunks in groupby(encode_batches(batches), itemgetter(0)):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():08d}-{shard_index:08d}.s8b"
            )
            with publish_file(folder, file_name) as output:
                writer = ShardWriter(output)
                for _, *chunk in chunks:
                    writer.add(*chunk)
                writer.finish()
                n_bytes = output.tell()
            shard_stats = {
                "n_docs": writer.n_docs,
                "n_tokens": writer.n_tokens,
                "n_bytes": n_bytes,
            }
            yield pa.RecordBatch.from_pylist([{"file": file_name, **shard_stats}])

    tiebreaker = F.xxhash64("text").alias("tie")
    keyed_df = docs.select(nulls_last("doc_id").alias("doc_id"), "text", tiebreaker)
    n_partitions = count_partitions(
        keyed_df.agg(F.sum(F.octet_length("text"))).first()[0], task_bytes
    )
    sorted_df = keyed_df.repartitionByRange(
        n_partitions, "doc_id", "tie"
    ).sortWithinPartitions("doc_id", "tie")
    shards_df = checkpoint_rows(sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA))
    with_cumulative_offset(shards_df, ["file"], "n_tokens", "start").write.parquet(
        f"{folder}/_manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with `file`, `n_docs`, `n_tokens`, `n_bytes` and `start`."""
    return spark.read.schema(f"{MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/_manifest"
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document, with `doc_id`, `start` (stream offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian uint32 values, readable with `numpy.frombuffer`.
    """
    folder = qualify_path(spark, folder)

    def read_shard(file_name: str, start: int) -> Iterator[pa.RecordBatch]:
        with open_file(f"{folder}/{file_name}") as source:
            reader = ShardReader(source)
            for doc_slice in bounded_slices(np.diff(reader.doc_offsets), _READ_TOKENS):
                doc_ids = reader.doc_ids[doc_slice]
                offsets = reader.doc_offsets[doc_slice.start : doc_slice.stop + 1]
                ids = reader.ids(offsets[0], offsets[-1]).astype("<u4", copy=False)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_ID_SENTINEL),
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, offsets - offsets[0]).cast(
                            pa.binary()
                        ),
                    }
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_shard(shard["file"], shard["start"])

    manifest_df = read_manifest(spark, folder)
    partitioned_df = manifest_df.repartitionByRange(max(1, manifest_df.count()), "file")
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
