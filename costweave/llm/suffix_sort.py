"""Fixed-depth suffix sorting with a most-significant-digit (MSD) radix sort."""

import numpy as np

from costweave.llm.arrays import duplicate_mask, run_start_mask

DIGIT_BYTES = 8


def sliding_digit_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a big-endian integer, zero-padded past the end.

    The result is an overlapping strided view, so it uses no more memory than the bytes themselves.
    """
    padded = np.concatenate([data, np.zeros(DIGIT_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def leading_bytes(digits: np.ndarray, n_bytes: int) -> np.ndarray:
    """Truncate each digit to its first `n_bytes` bytes."""
    return (
        digits
        if n_bytes >= DIGIT_BYTES
        else digits >> np.uint64(8 * (DIGIT_BYTES - n_bytes))
    )


def equal_suffix_groups(
    data: np.ndarray, starts: np.ndarray, depth: int, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes that share their first `depth` bytes with another in the same bucket.

    Each pass sorts the groups by their next digit, skipping groups whose digits are all equal and
    dropping singletons. Returns the remaining start positions, in suffix order within each bucket,
    and a mask marking the start of each group. The sort is stable, so suffixes within a group keep
    their input order.
    """
    digits = sliding_digit_view(data).astype(np.uint64)
    order = np.argsort(buckets, kind="stable")
    suffixes, is_group_start = _drop_singletons(
        starts[order], run_start_mask(buckets[order])
    )
    for offset in range(0, depth, DIGIT_BYTES):
        sort_keys = leading_bytes(digits[offset:].take(suffixes), depth - offset)
        mismatches = np.flatnonzero(run_start_mask(sort_keys) & ~is_group_start)
        if len(mismatches):
            group_ids = is_group_start.cumsum(dtype=np.int32)
            needs_split = np.zeros(group_ids[-1] + 1, bool)
            needs_split[group_ids[mismatches]] = True
            to_sort = np.flatnonzero(needs_split.take(group_ids))
            order = to_sort[np.lexsort((sort_keys[to_sort], group_ids[to_sort]))]
            suffixes[to_sort], sort_keys[to_sort] = suffixes[order], sort_keys[order]
            suffixes, is_group_start = _drop_singletons(
                suffixes, is_group_start | run_start_mask(sort_keys)
            )
    return suffixes, is_group_start


def _drop_singletons(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_duplicate = duplicate_mask(is_group_start)
    return suffixes[is_duplicate], is_group_start[is_duplicate]
