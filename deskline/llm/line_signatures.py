"""Per-line token set signatures and candidate filters for a set-similarity join."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskline.llm import ragged
from deskline.llm.batches import (
    Columns,
    flat_map_texts,
    prepare_executors,
    iter_text_slices,
)
from deskline.llm.texts import TextBuffer, WordSpans

_SLOT_BITS = 20
_BLOCKS = 256
_SLICE_BYTES = 1 << 18
_LINES_PER_SORT = 256
_SIGNATURES_SCHEMA = "doc long, variant long, line int, digest long, size int, low_bits long, high_bits long, prefix array<int>"


@dataclass(frozen=True)
class JaccardFilters:
    """Exact bounds for a Jaccard threshold (Xiao et al., 2008), in integer arithmetic on arrays or columns."""

    threshold: Fraction

    def enough(self, overlap, size, other_size):
        """Return whether two sets with these sizes and this overlap meet the threshold."""
        p, q = self.threshold.as_integer_ratio()
        return overlap * (p + q) >= (size + other_size) * p

    def allows(self, distance, size, other_size):
        """Return whether two sets can meet the threshold with a symmetric difference of ``distance`` tokens."""
        return self.enough(size + other_size - distance, 2 * size, 2 * other_size)

    def largest_partner(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the largest set size that can match if the first shared token is at ``position``.

        This combines the length filter and the positional filter.
        """
        p, q = self.threshold.as_integer_ratio()
        return np.maximum((size - position) * (p + q) // p - size, 0)

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length in which distinct matching sets share a token, or 0 if a set only matches itself."""
        p, q = self.threshold.as_integer_ratio()
        return (size * (q - p) // q + 1) * self.enough(size, size, size + 1)


def compute_token_frequencies(texts: DataFrame) -> np.ndarray:
    """Count all tokens in a fixed number of hash buckets, and return each log-scaled count as one byte.

    The table takes 1 MB regardless of corpus size. A hash collision can make a rare token look frequent, which affects
    performance but not recall: the prefix filter is correct under any token order.
    """
    prepare_executors(texts.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _SLOT_BITS, np.int64)
        for _, text_slice in iter_text_slices(batches, _SLICE_BYTES):
            np.add.at(
                counts,
                ragged.hash_to_slots(WordSpans(text_slice).hashes(), _SLOT_BITS),
                1,
            )
        if counts.any():
            blocks = counts.astype(np.float32).reshape(_BLOCKS, -1)
            yield pa.record_batch(
                {
                    "block": range(_BLOCKS),
                    "counts": [block.tobytes() for block in blocks],
                }
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(np.float64)
        for batch in batches:
            for block, counts in zip(*batch.columns):
                totals[block.as_py()] += np.frombuffer(counts.as_py(), np.float32)
        for block, total in totals.items():
            yield pa.record_batch(
                {
                    "block": [block],
                    "counts": [(4 * np.log2(1 + total)).astype(np.uint8).tobytes()],
                }
            )

    schema = "block long, counts binary"
    merged = (
        texts.select("text")
        .mapInArrow(count_partition, schema)
        .repartition("block")
        .mapInArrow(merge_counts, schema)
    )
    return np.frombuffer(
        b"".join(row.counts for row in sorted(merged.collect()))
        or bytes(1 << _SLOT_BITS),
        np.uint8,
    )


def compute_line_signatures(texts: DataFrame, filters: JaccardFilters) -> DataFrame:
    """Return each non-blank line's key and its token set's digest, size, prefix of rarest tokens and 128-bit bitmap.

    Each token flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
    symmetric difference.
    """
    frequencies = texts.sparkSession.sparkContext.broadcast(
        compute_token_frequencies(texts)
    )

    def build_signatures(batch: pa.RecordBatch, text_slice: TextBuffer) -> Columns:
        lines, line_offsets = text_slice.lines()
        tokens, offsets = _sort_tokens_by_rarity(lines, frequencies.value)
        non_blank = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_blank]
        sizes = np.diff(offsets)[non_blank]
        doc_idx = ragged.segment_ids(line_offsets)[non_blank]
        bit = 1 << ((tokens >> 32) & 63)
        in_high_half = (tokens >> 38) & 1
        lengths = filters.prefix_length(sizes)
        prefixes = tokens[ragged.concat_ranges(starts, lengths)].astype(np.int32)
        return {
            "doc": batch["doc"].take(doc_idx),
            "variant": batch["variant"].take(doc_idx),
            "line": non_blank - line_offsets[doc_idx],
            "digest": np.add.reduceat(tokens, starts),
            "size": sizes,
            "low_bits": np.bitwise_xor.reduceat(bit * (1 - in_high_half), starts),
            "high_bits": np.bitwise_xor.reduceat(bit * in_high_half, starts),
            "prefix": pa.ListArray.from_arrays(
                ragged.lengths_to_offsets(lengths), prefixes
            ),
        }

    return flat_map_texts(texts, build_signatures, _SIGNATURES_SCHEMA, _SLICE_BYTES)


def _sort_tokens_by_rarity(
    lines: TextBuffer, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each line's distinct tokens, rarest first, and each line's offset into that array."""
    words = WordSpans(lines)
    hashes = words.hashes()
    line_ids = ragged.segment_ids(words.offsets)
    # Each sort key packs one byte of the line index, one byte of the frequency and six bytes of the hash.
    frequency = frequencies[ragged.hash_to_slots(hashes, _SLOT_BITS)].astype(np.uint64)
    sort_keys = (line_ids.view(np.uint64) << 56) | (frequency << 48) | (hashes >> 16)
    for start, stop in pairwise([*words.offsets[::_LINES_PER_SORT], len(sort_keys)]):
        hashes[start:stop] = hashes[start:stop][np.argsort(sort_keys[start:stop])]
    distinct = np.flatnonzero(ragged.changes(hashes) | ragged.changes(line_ids))
    return hashes[distinct].view(np.int64), np.searchsorted(distinct, words.offsets)
