"""Flat byte and word representations of text columns for vectorized batch processing."""

from collections.abc import Callable, Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costweave.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    hash_uint64,
    find_true_runs,
)
from costweave.llm.memory import release_freed_memory

# Intermediate arrays are many times larger than the text, so tasks use chunks of about this size.
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Word bytes exclude only ASCII whitespace; letter bytes are ASCII letters and all non-ASCII bytes.
WORD_BYTES = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTER_BYTES = np.array([byte > 127 or bytes([byte]).isalpha() for byte in range(256)])


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    `codes` index `vocabulary`, `offsets` delimit each text's words, and `starts` and `ends` are
    byte positions in the batch.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, treating nulls as empty."""
    values = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray = WORD_BYTES
) -> Words:
    """Split each text into words, defined as maximal runs of bytes in `alphabet`."""
    in_alphabet = alphabet.take(data)
    starts, ends = find_true_runs(in_alphabet, offsets)
    encoded = to_binary_array(
        data[in_alphabet], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.large_string())
    return Words(
        encoded.indices.to_numpy(),
        vocabulary,
        starts.searchsorted(offsets),
        starts,
        ends,
    )


def remap_vocabulary(words: Words, replacements: pa.Array) -> Words:
    """Map each vocabulary entry to its replacement; equal replacements share one code."""
    encoded = replacements.dictionary_encode()
    codes = encoded.indices.to_numpy()[words.codes]
    return words._replace(codes=codes, vocabulary=encoded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    data, offsets = flatten_bytes(strings)
    position_byte_keys = (concat_ranges(1, np.diff(offsets)) * 256 + data).view(
        np.uint64
    )
    return hash_uint64(
        run_sums(hash_uint64(position_byte_keys * GOLDEN_GAMMA), offsets, np.uint64)
    )


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about `chunk_bytes` bytes each, without splitting any text."""
    return bounded_slices(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 1, chunk_bytes
    )


def set_default_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a limit.

    A task holds several copies of a batch outside the JVM heap, where Spark cannot spill them.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def with_text_columns(
    df: DataFrame,
    text_col: Column | str,
    schema: str,
    compute: Callable[[pa.Array], list[pa.Array | np.ndarray]],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each chunk of texts.

    Only the text column leaves the JVM, so the other columns may have any name and type.
    """
    set_default_batch_bytes(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    field_names = return_type.names

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_freed_memory()
        for texts in batches:
            for chunk in text_chunks(texts, chunk_bytes):
                yield pa.StructArray.from_arrays(compute(texts[chunk]), field_names)
        release_freed_memory()

    # Mark the UDF as non-deterministic so that a downstream filter does not evaluate it again.
    result_struct = F.arrow_udf(compute_in_chunks, return_type).asNondeterministic()(
        text_col
    )
    temp_col = f"_{uuid4().hex}"
    new_columns = {name: F.col(temp_col)[name] for name in field_names}
    return (
        df.withColumn(temp_col, result_struct).withColumns(new_columns).drop(temp_col)
    )
