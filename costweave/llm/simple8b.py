"""Simple-8b integer compression: each word has a 4-bit selector and a 60-bit packed payload.

The encoding follows Anh and Moffat (2010). Values are split into blocks and no word crosses a block
boundary, so any range of blocks decodes independently and encoding is vectorized across blocks.
"""

from itertools import pairwise

import numpy as np

from costweave.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_PAYLOAD_BITS = 60


def pack(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode blocks of unsigned values below 2^60, returning the words and their block offsets."""
    if int(values.max(initial=0)) >> _PAYLOAD_BITS:
        raise ValueError("Simple-8b holds values below 2^60 only")
    best_selectors = _densest_selectors(values, block_offsets)
    starts = _find_word_starts(best_selectors, block_offsets)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << np.uint64(_PAYLOAD_BITS)
    for selector in _selectors_with_payload(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(COUNTS[selector]):
            shift = np.uint64(slot * BITS[selector])
            packed |= values[slot:].take(value_offsets).astype(np.uint64) << shift
        words[word_indices] = packed
    return words, starts.searchsorted(block_offsets)


def unpack(words: np.ndarray, dtype: type = np.uint64) -> np.ndarray:
    """Decode words into values, processing all words with the same selector together."""
    selectors = (words >> np.uint64(_PAYLOAD_BITS)).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(starts[-1], dtype)
    for selector in _selectors_with_payload(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        packed = words[word_indices]
        bits = int(BITS[selector])
        for slot in range(COUNTS[selector]):
            values[slot:][value_offsets] = (packed & np.uint64((1 << bits) - 1)).astype(
                dtype
            )
            packed >>= np.uint64(bits)
    return values


def _selectors_with_payload(selectors: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS)


def _densest_selectors(values: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position within its block."""
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    block_ids = np.repeat(
        np.arange(len(block_offsets) - 1, dtype=np.int32), np.diff(block_offsets)
    )
    window_max = values
    for prev_selector, selector in pairwise(reversed(range(len(COUNTS)))):
        # Each count is at most twice the previous one, so two overlapping windows cover it.
        shift = COUNTS[selector] - COUNTS[prev_selector]
        last_slot = COUNTS[selector] - 1
        window_max = np.maximum(window_max[:-shift], window_max[shift:])
        fits = (window_max < 1 << int(BITS[selector])) & (
            block_ids[:-last_slot] == block_ids[last_slot:]
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return each word's start position, advancing all blocks by one word per iteration."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_offsets[:-1]
    block_ends = block_offsets[1:]
    while (is_active := positions < block_ends).any():
        positions = positions[is_active]
        block_ends = block_ends[is_active]
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
    return np.flatnonzero(is_start)
