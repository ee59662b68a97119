"""Text encoding with a pretrained tokenizer, caching the token ids of each distinct word."""

import codecs
import json
import os
from collections.abc import Iterator
from itertools import chain, count, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from costweave.llm.arrays import to_binary_array, lengths_to_offsets, run_sums
from costweave.llm.text import flatten_bytes, text_chunks, with_text_columns

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Bytes of text per batched cache lookup, and the size of cached words that triggers eviction.
LOOKUP_BYTES = 10 << 20
MAX_KNOWN_BYTES = 10 << 20
_CALL_BYTES = 1 << 14
_ID_BYTES = 4

# Latin or Cyrillic letters after an optional space, which a byte-level pre-tokenizer never splits.
_SINGLE_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
_CUT_CHARACTERS = " \n.,"
# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 onwards.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


class TextEncoder:
    """Produces the same ids as tokenizing each full text without adding special tokens.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and each
    distinct piece is tokenized once and cached. Other tokenizers receive full texts. The tokenizer
    file is read at construction and serialized to the executors with the encoder. It defaults to
    `byte_bpe_50k.json` in `TOKENIZER_DIR`.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        self._definition = Path(path).read_text(encoding="utf-8")
        self._is_byte_level = _is_plain_byte_level(json.loads(self._definition))
        self._spelling = _byte_level_alphabet()
        self._tokenizer: Tokenizer | None = None
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each chunk of texts."""
        for codes, piece_offsets in self._look_up(texts):
            data, offsets = flatten_bytes(self._known_ids.take(codes))
            yield data.view("<u4"), offsets[piece_offsets] // _ID_BYTES

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        counts = [np.zeros(0, np.int64)]
        for codes, piece_offsets in self._look_up(texts):
            byte_lengths = pc.binary_length(self._known_ids).take(codes).to_numpy()
            counts.append(run_sums(byte_lengths, piece_offsets) // _ID_BYTES)
        return np.concatenate(counts)

    def _look_up(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """For each chunk, yield the cache index of every piece and the per-text piece offsets."""
        for batch in (texts[part] for part in text_chunks(texts, LOOKUP_BYTES)):
            chunks = [self._cut(batch[part]) for part in text_chunks(batch)]
            if self._known.nbytes > MAX_KNOWN_BYTES:
                # Frequent words tend to be cached first, so evict the newer half.
                n_retained = len(self._known) // 2
                self._known, self._known_ids = (
                    self._known[:n_retained],
                    self._known_ids[:n_retained],
                )
            pieces = pa.chunked_array([self._known, *(pieces for pieces, _ in chunks)])
            encoded = pieces.dictionary_encode()
            codes = pa.chunked_array(
                [chunk.indices for chunk in encoded.chunks], pa.int32()
            )
            start = len(self._known)
            if len(pieces) > start:
                self._learn(encoded.chunks[-1].dictionary)
            for pieces, piece_offsets in chunks:
                yield codes[start : start + len(pieces)].combine_chunks(), piece_offsets
                start += len(pieces)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _word_boundaries(data)
            if self._is_byte_level
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), boundaries.searchsorted(offsets)

    def _learn(self, pieces: pa.Array) -> None:
        """Tokenize and cache the new entries of `pieces`, which must start with the cached ones."""
        if self._tokenizer is None:
            # A task has one core; the library's own thread pool would compete with other tasks.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        new_pieces = pieces[len(self._known) :].view(pa.large_string())
        is_word = pc.match_substring_regex(new_pieces, _SINGLE_WORD).to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & self._is_byte_level
        words = new_pieces.filter(is_word)
        other_pieces = new_pieces.filter(~is_word)
        ids = [self._known_ids[:0]]
        ids += [self._word_ids(words[part]) for part in text_chunks(words, _CALL_BYTES)]
        ids += [
            self._text_ids(other_pieces[part])
            for part in text_chunks(other_pieces, _CALL_BYTES)
        ]
        original_order = (
            np.where(is_word, is_word.cumsum(), len(words) + (~is_word).cumsum()) - 1
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, pa.concat_arrays(ids).take(original_order)]
        )
        self._known = pieces

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode single words directly with the tokenizer's model, which is three times as fast."""
        data, offsets = flatten_bytes(words)
        byte_level_text = codecs.charmap_decode(data, "strict", self._spelling)[0]
        tokenize = self._tokenizer.model.tokenize
        tokens = [
            tokenize(byte_level_text[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return _pack_token_ids(
            map(attrgetter("id"), chain.from_iterable(tokens)), map(len, tokens)
        )

    def _text_ids(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return _pack_token_ids(chain.from_iterable(ids), map(len, ids))


def _pack_token_ids(ids: Iterator[int], lengths: Iterator[int]) -> pa.Array:
    return to_binary_array(
        np.fromiter(ids, "<u4"), lengths_to_offsets(np.fromiter(lengths, np.int64))
    )


def _byte_level_alphabet() -> str:
    substitute_code_points = count(0x100)
    return "".join(
        chr(b if b in _PRINTABLE_BYTES else next(substitute_code_points))
        for b in range(256)
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["content"].isalpha()
            or set(token["content"]) & set(_CUT_CHARACTERS)
            or token["lstrip"]
            or token["rstrip"]
            for token in config.get("added_tokens") or []
        )
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where a byte-level tokenizer splits regardless of context.

    Boundaries fall between a visible character and a space or newline, between a letter and a
    period or comma, and between a single newline and a letter.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    is_accented = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    starts_letter = is_letter.copy()
    ends_letter = is_letter
    starts_letter[:-1] |= is_accented
    ends_letter[1:] |= is_accented
    # These two- and three-byte UTF-8 ranges contain no whitespace.
    ends_visible = (data > 0x20) & (data < 0x7F)
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    ends_visible[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    is_newline = data == ord("\n")

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_boundary[1:-1] |= (
        ends_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    )
    is_boundary[2:-1] |= ends_visible[:-2] & is_newline[1:-1] & starts_letter[2:]
    return is_boundary


def with_token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, the length of `text` in tokens; 0 for a null or empty text."""
    encoder = TextEncoder(tokenizer_path)
    return with_text_columns(
        docs,
        "text",
        "n_tokens long",
        lambda texts: [encoder.count(texts)],
        LOOKUP_BYTES,
    )
