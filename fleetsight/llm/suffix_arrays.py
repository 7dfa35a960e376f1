"""Suffix arrays and longest previous factors (LPF) over the bytes held by a single task."""

from __future__ import annotations

import numpy as np

from fleetsight.llm.arrays import mark_group_starts


def overlapping_words(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the machine word starting at each byte of `data`, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def build_suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted on at least `depth` bytes, and each position's rank.

    Uses prefix doubling: the ranks of two adjacent substrings give the rank of their concatenation.
    """
    order, ranks = _sort_and_rank(overlapping_words(data, ">u4").astype(np.uint64))
    sorted_depth = 4
    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks.astype(np.uint64) << len(data).bit_length()
        keys[:-step] |= ranks[step:]
        order, ranks = _sort_and_rank(keys)
        sorted_depth += step
    return order, ranks


def longest_previous_factors(
    data: np.ndarray, ages: np.ndarray, limit: int
) -> np.ndarray:
    """Return each position's longest match length, up to `limit`, with a position of smaller age.

    Positions with a negative age are excluded and get 0; the rest must be followed by `limit`
    bytes. Among suffixes with a smaller age, the longest common prefix is shared with one of the
    two nearest in suffix order, one on each side (Crochemore and Ilie, 2008).
    """
    order, ranks = build_suffix_array(data, limit)
    order = order[ages[order] >= 0]
    factors = np.zeros(len(data), np.int32)
    for suffixes in (order, order[::-1]):
        nearest = find_previous_smaller(ages[suffixes])
        has_previous = nearest >= 0
        current = suffixes[has_previous]
        previous = suffixes[nearest[has_previous]]
        lengths = np.full(len(current), limit, np.int32)
        unequal = np.flatnonzero(ranks[current] != ranks[previous])
        lengths[unequal] = _common_prefix_lengths(
            data, current[unequal], previous[unequal], limit
        )
        factors[current] = np.maximum(factors[current], lengths)
    return factors


def find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each non-negative value, or -1 if none.

    Uses pointer jumping: if a candidate is not smaller, everything it skipped can be skipped too.
    """
    with_sentinel = np.append(values, values.dtype.type(-1))
    candidates = np.arange(-1, len(values) - 1)
    active = np.flatnonzero(values[:-1] >= values[1:]) + 1
    while len(active):
        next_candidates = candidates[candidates[active]]
        candidates[active] = next_candidates
        active = active[with_sentinel[next_candidates] >= values[active]]
    return candidates


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of `keys` and their 1-based dense ranks."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits <= 64:
        # Sorting packed values is several times faster than argsort.
        packed = np.sort(keys << index_bits | np.arange(len(keys), dtype=np.uint64))
        order = (packed & (1 << index_bits) - 1).view(np.int64)
        sorted_keys = packed >> index_bits
    else:
        order = np.argsort(keys, kind="stable")
        sorted_keys = keys[order]
    ranks = np.empty(len(keys), np.uint32)
    ranks[order] = np.cumsum(mark_group_starts(sorted_keys), dtype=np.uint32)
    return order, ranks


def _common_prefix_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray, limit: int
) -> np.ndarray:
    words = overlapping_words(data)
    lengths = np.zeros(len(left_starts), np.int32)
    matching = np.arange(len(left_starts))
    for offset in range(0, limit, 8):
        diff_bits = (
            words[left_starts[matching] + offset]
            ^ words[right_starts[matching] + offset]
        )
        lengths[matching] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        matching = matching[diff_bits == 0]
    return np.minimum(lengths, limit)
