"""A hierarchical index over fingerprints in Gray order, for Hamming-distance self-joins (Tang et al., 2015)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, shiftrightunsigned

_PAIR_BATCH_SIZE = 1 << 15


def gray_rank(code: Column) -> Column:
    """Return a 64-bit code's rank in the reflected Gray sequence, minus 2**63 so that it sorts as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(-(1 << 63))


class _Level(NamedTuple):
    """One tree level. Each node stores the bits its codes share (``mask``), their values and its key range."""

    mask: np.ndarray
    pattern: np.ndarray
    first_key: np.ndarray
    last_key: np.ndarray

    def parents(self) -> _Level:
        left = np.arange(0, len(self.mask), 2)
        right = np.minimum(left + 1, len(self.mask) - 1)
        mask = (
            self.mask[left]
            & self.mask[right]
            & ~(self.pattern[left] ^ self.pattern[right])
        )
        return _Level(
            mask, self.pattern[left] & mask, self.first_key[left], self.last_key[right]
        )


class GrayIndex:
    """A binary tree over 64-bit codes sorted by key and Gray rank. Each parent stores the bits its children share."""

    def __init__(self, keys: np.ndarray, codes: np.ndarray):
        self._levels = [
            _Level(
                np.full(len(codes), ~np.uint64(0)), codes.view(np.uint64), keys, keys
            )
        ]
        while len(self._levels[-1].mask) > 1:
            self._levels.append(self._levels[-1].parents())

    def root(self) -> list[int]:
        """Return the mask and bit pattern shared by all codes, as signed longs."""
        root_level = self._levels[-1]
        return np.r_[root_level.mask, root_level.pattern].view(np.int64).tolist()

    def close_pairs(self, max_distance: int) -> Iterator[np.ndarray]:
        """Yield the index pairs of codes with the same key within ``max_distance``, in bounded two-row batches.

        Node pairs are traversed top-down. Masks only grow towards the leaves, so the distance over the bits in both
        masks is a lower bound. Once it exceeds the limit, all code pairs under the two nodes are pruned.
        """
        stack = [(len(self._levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            depth, left, right = stack.pop()
            level = self._levels[depth]
            valid = np.flatnonzero(
                (left + (depth == 0) <= right) & (right < len(level.mask))
            )
            left, right = left[valid], right[valid]
            common_mask = level.mask[left] & level.mask[right]
            distances = np.bitwise_count(
                (level.pattern[left] ^ level.pattern[right]) & common_mask
            )
            in_range = np.flatnonzero(
                (distances <= max_distance)
                & (level.last_key[left] >= level.first_key[right])
            )
            left, right = left[in_range], right[in_range]
            if depth == 0:
                yield np.array([left, right])
                continue
            left = (2 * left[:, None] + [0, 0, 1, 1]).ravel()
            right = (2 * right[:, None] + [0, 1, 0, 1]).ravel()
            for start in range(0, len(left), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                stack.append((depth - 1, left[batch], right[batch]))


def root_diff_bits(left: Column, right: Column) -> Column:
    """Return a lower bound on the Hamming distance between two indexes' codes, given each :meth:`GrayIndex.root`."""
    return bit_count(
        left[1].bitwiseXOR(right[1]).bitwiseAND(left[0]).bitwiseAND(right[0])
    )
