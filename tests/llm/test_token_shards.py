"""Tests for tokenization against the reference tokenizer, and Simple-8b and shard round trips."""

import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from costweave.llm import queries, simple8b, tokenizer
from costweave.llm.token_shards import (
    ESCAPE,
    ShardReader,
    ShardWriter,
    read_manifest,
    read_token_shards,
    write_token_shards,
)
from costweave.llm.tokenizer import TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    sample_rows,
    make_texts_df,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t\r.,'×÷éÀßяª中1!  \u0085́\x1f", "the", "'s", "'ll", "<|endoftext|>"]


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def whole_text_ids():
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder()


def encode_texts(encoder, texts):
    chunks = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for ids, offsets in chunks
        for start, end in pairwise(offsets)
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_piecewise_encoding_matches_whole_text_encoding(encoder, whole_text_ids, texts):
    expected = list(map(whole_text_ids, texts))
    assert encode_texts(encoder, texts) == expected
    assert encoder.count(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


def test_cache_eviction_preserves_token_ids(monkeypatch, whole_text_ids):
    monkeypatch.setattr(tokenizer, "LOOKUP_BYTES", 2000)
    monkeypatch.setattr(tokenizer, "MAX_KNOWN_BYTES", 3000)
    texts = [generate_text(i, 100) for i in range(40)]
    assert encode_texts(TextEncoder(), texts) == list(map(whole_text_ids, texts))


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = tokenizer_path("word_bpe_49k.json")
    texts = ["Two  Words,\nand more.", ""]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_texts(TextEncoder(path), texts) == [
        encoding.ids for encoding in expected
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 300))), st.integers(1, 700)
)
def test_simple8b_blocks_decode_independently(runs, block_size):
    values = np.array(
        [(1 << bits) - 1 for bits, count in runs for _ in range(count)], np.uint64
    )
    value_offsets = np.append(np.arange(0, len(values), block_size), len(values))
    words, word_offsets = simple8b.pack(values, value_offsets)
    assert simple8b.unpack(words).tolist() == values.tolist()
    middle = len(value_offsets) // 2
    second_half = simple8b.unpack(words[word_offsets[middle] :])
    assert second_half.tolist() == values[value_offsets[middle] :].tolist()


def test_simple8b_packs_maximum_values_per_word():
    values = np.array([0] * 240 + [1] * 60 + [1, 2, 3, 2**15 - 1, 2**40], np.uint64)
    words, _ = simple8b.pack(values, np.array([0, len(values)]))
    four_value_word = 12 << 60 | (2**15 - 1) << 45 | 3 << 30 | 2 << 15 | 1
    assert words.tolist() == [0, 2 << 60 | 2**60 - 1, four_value_word, 15 << 60 | 2**40]
    with pytest.raises(ValueError):
        simple8b.pack(np.array([2**60], np.uint64), np.array([0, 1]))


def test_shard_supports_random_access_and_detects_corruption():
    ids = np.random.default_rng(0).choice(
        [0, 9, ESCAPE - 1, ESCAPE, 50_000, 2**32 - 1], 9000
    )
    output = pa.BufferOutputStream()
    writer = ShardWriter(output)
    writer.add(np.array([4, 6]), ids[:5000].astype(np.uint32), np.array([0, 1, 5000]))
    writer.add(np.array([9]), ids[5000:].astype(np.uint32), np.array([0, 4000]))
    writer.finish()
    data = output.getvalue().to_pybytes()

    shard = ShardReader(pa.BufferReader(data))
    assert (shard.doc_ids.tolist(), shard.doc_offsets.tolist()) == (
        [4, 6, 9],
        [0, 1, 5000, 9000],
    )
    for start, stop in [(0, 9000), (2047, 2049), (4999, 5001), (8999, 9000)]:
        assert shard.ids(start, stop).tolist() == ids[start:stop].tolist()

    # Simulate corruption with a bit flip, then with truncation.
    corrupt_shard = ShardReader(pa.BufferReader(bytes([data[0] ^ 1]) + data[1:]))
    assert corrupt_shard.ids(6000, 6005).tolist() == ids[6000:6005].tolist()
    with pytest.raises(ValueError):
        corrupt_shard.ids(0, 5)
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(data[:-16]))


def test_edge_case_rows_round_trip_across_shards(spark, tmp_path, whole_text_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 200_000),
        *(generate_text(i, 50) for i in range(40)),
    ]
    rows = [*enumerate(texts, -3), (99, "twice"), (99, "twice"), (None, "last")]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, reversed(rows)), "tie", "start"
    )
    folder = str(tmp_path / "token shards")
    write_token_shards(docs_df, folder, 50_256, shard_tokens=1000, task_bytes=500_000)

    ids_per_doc = [whole_text_ids(text) + [50_256] for _, text in rows]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for row, start, token_ids in zip(rows, starts, ids_per_doc)
    ]
    assert to_multiset(read_token_shards(spark, folder)) == to_multiset(expected)
    sizes = {file.name: file.stat().st_size for file in Path(folder).glob("*.s8b")}
    assert len(sizes) > 3
    assert (
        dict(read_manifest(spark, folder).select("file", "n_bytes").collect()) == sizes
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, folder, 2)


def test_empty_input_produces_empty_token_stream(spark, tmp_path):
    write_token_shards(make_texts_df(spark, []), str(tmp_path), 2)
    assert read_token_shards(spark, str(tmp_path)).count() == 0


def test_report_matches_reference_tokenizer_on_sample_corpus(
    spark, sample_folder, whole_text_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(
        sample_rows(sample_folder, "documents", "doc_id", "text")
    ):
        ids = np.array(whole_text_ids(text) + [2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(queries.stored_token_ids(spark, sample_folder)) == to_multiset(
        expected
    )
