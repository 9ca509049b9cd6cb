"""Vectorized suffix array and longest common prefix (LCP) construction for integer sequences, in linear memory."""

import numpy as np

from deskline.llm import ragged

_COMPARISON_BATCH_SIZE = 1 << 18


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling (Larsson and Sadakane, 2007): each iteration sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys, prefix_length = symbols, 1
    while tied.size:
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][sort_order]
        is_group_start = ragged.changes(keys[sort_order])
        rank[suffixes] = tied[ragged.run_starts(is_group_start)]
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_singleton]
        suffixes = suffixes[~is_singleton]
        keys = ragged.pack_pair_keys(rank[suffixes], rank[suffixes + prefix_length])
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix array entry and its predecessor.

    A match that extends to the left is one shorter than the match at the previous position, so only irreducible LCP
    values are computed by comparison. These sum to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(symbols)
    positions = np.arange(size)
    predecessor = np.empty(size, np.int64)
    lcp = np.zeros(size, np.int64)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    extends_left = np.roll(symbols, 1) == symbols[predecessor - 1]
    active = np.flatnonzero((symbols == symbols[predecessor]) & ~extends_left)
    length = lcp[active] = 1
    while active.size:
        offsets = length + np.arange(
            max(1, min(length, _COMPARISON_BATCH_SIZE // active.size))
        )
        left, right = (
            symbols.take(start[:, None] + offsets, mode="clip")
            for start in (active, predecessor[active])
        )
        prefix_matches = np.logical_and.accumulate(left == right, axis=1)
        lcp[active] += prefix_matches.sum(axis=1)
        active, length = active[prefix_matches[:, -1]], length + len(offsets)
    return (np.maximum.accumulate(lcp + positions) - positions)[suffix_array]


def longest_repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    This is the value of the innermost LCP interval containing the position's suffix. Every occurrence of a maximal
    repeat is contained in one of these substrings, and each of these substrings is contained in such an occurrence.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    return repeat_lengths
