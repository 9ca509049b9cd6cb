"""NumPy helpers for ragged arrays: variable-length segments stored as one flat array plus offsets."""

from collections.abc import Iterator

import numpy as np

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_reduce(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype=np.int64
) -> np.ndarray:
    """Reduce each segment to one value. Empty segments yield 0."""
    result = np.zeros(len(offsets) - 1, dtype)
    non_empty_idx = np.flatnonzero(np.diff(offsets))
    result[non_empty_idx] = ufunc.reduceat(values, offsets[non_empty_idx], dtype=dtype)
    return result


def segment_count(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_starts(is_run_start: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the nearest run start at or before it."""
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of all n-grams of ``ngram_size`` elements within each segment."""
    counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    ngrams = hashes
    for step in range(1, ngram_size):
        ngrams = mix64(ngrams[:-1]) + hashes[step:]
    return lengths_to_offsets(counts), ngrams[concat_ranges(offsets[:-1], counts)]


def hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash 64-bit keys into ``2 ** bits`` slots."""
    return ((keys.view(np.uint64) * _GOLDEN) >> (64 - bits)).view(np.int64)


def pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of non-negative 32-bit integers into one 64-bit key."""
    return (left.astype(np.int64) << 32) | right


class PairTable:
    """An immutable hash table mapping pairs of non-negative integers to integers, with vectorised lookups."""

    def __init__(self, entries: dict[tuple[int, int], int], missing: int):
        self._bits = max(len(entries), 1).bit_length() + 2
        pairs = np.array(list(entries), np.int64).reshape(-1, 2)
        keys = pack_pair_keys(pairs[:, 0], pairs[:, 1])
        home_slots = hash_to_slots(keys, self._bits)
        order = np.argsort(home_slots)
        ranks = np.arange(len(keys))
        # Linear probing without wrap-around: each key takes the first free slot at or after its home slot.
        slots = np.maximum.accumulate(home_slots[order] - ranks) + ranks
        size = max(1 << self._bits, slots.max(initial=0) + 1) + 1
        self._keys = np.full(size, -1, np.int64)
        self._values = np.full(size, missing, np.int32)
        self._keys[slots] = keys[order]
        self._values[slots] = np.array(list(entries.values()), np.int32)[order]

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = pack_pair_keys(left, right)
        slots = hash_to_slots(keys, self._bits)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while collisions.size:
            slots[collisions] += 1
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self._values[slots]
