"""Contiguous UTF-8 buffers for batches of texts, with vectorized word splitting, encoding and hashing."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from deskline.llm import ragged

# Indexed by byte count (0 to 8). Each mask pads the rest of a uint64 with 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.array(
    [(1 << 64) - (1 << 8 * count) for count in range(9)], np.uint64
)


@dataclass(frozen=True)
class TextBuffer:
    """A batch of texts in one byte array, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | list) -> TextBuffer:
        """Build a buffer from non-null strings or byte strings."""
        strings = pa.array(strings).cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: slice) -> TextBuffer:
        offsets = self.offsets[index.start : index.stop + 1]
        return TextBuffer(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def code_point_counts(self) -> np.ndarray:
        return self.lengths - ragged.segment_count(
            is_utf8_continuation(self.data), self.offsets
        )

    def to_arrow(self, dtype: pa.DataType = pa.large_binary()) -> pa.Array:
        return pa.Array.from_buffers(
            dtype,
            len(self),
            [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)],
        )

    def to_strings(self) -> pa.Array:
        return self.to_arrow(pa.large_string())

    def lower(self) -> TextBuffer:
        return TextBuffer.of(pc.utf8_lower(self.to_strings()))

    def hashes(self) -> np.ndarray:
        strings = self.to_arrow().to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(self))

    def numbered(self) -> tuple[np.ndarray, TextBuffer]:
        """Dictionary-encode the texts. Return each text's index and the dictionary of distinct texts."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), TextBuffer.of(
            encoded.dictionary
        )

    def cut(self, split_mask: np.ndarray) -> tuple[TextBuffer, np.ndarray]:
        """Split before each byte set in the mask. Return the non-empty parts and each text's offsets into them."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return TextBuffer(self.data, boundaries), np.searchsorted(
            boundaries, self.offsets
        )

    def lines(self) -> tuple[TextBuffer, np.ndarray]:
        """Split on line feeds. Return the lines, including empty ones, and each text's offsets into them."""
        lines = pc.split_pattern(self.to_arrow(), b"\n")
        return TextBuffer.of(lines.values), lines.offsets.to_numpy().astype(np.int64)


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_word_character(character: str) -> bool:
    return unicodedata.category(character)[0] in "LNM"


class CharacterClassifier:
    """Maps each byte of a text to its character's class (0 to 254). ``classify`` results are cached per character."""

    _UNKNOWN = 255

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ).ljust(256, b"\0")
        self._known = np.full(sys.maxunicode + 1, self._UNKNOWN, np.uint8)

    def of(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        for code_point in np.unique(
            code_points[self._known[code_points] == self._UNKNOWN]
        ):
            self._known[code_point] = self._classify(chr(code_point))
        classes[non_ascii] = np.repeat(
            self._known[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes


class WordSpans:
    """Maximal runs of bytes selected by ``word_mask`` in each text. By default, splits on ASCII whitespace."""

    def __init__(self, texts: TextBuffer, word_mask: np.ndarray | None = None):
        self._texts = texts
        self._inside = ~is_ascii_space(texts.data) if word_mask is None else word_mask
        padded = np.concatenate([[False], self._inside, [False]])
        boundaries = np.flatnonzero(padded[1:] != padded[:-1])
        # Split runs that cross a text boundary, so that no word spans two texts.
        split_points = np.unique(
            texts.offsets[padded[texts.offsets] & padded[texts.offsets + 1]]
        ).repeat(2)
        boundaries = np.insert(
            boundaries, np.searchsorted(boundaries, split_points), split_points
        )
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def spellings(self) -> TextBuffer:
        return TextBuffer(
            self._texts.data[self._inside],
            ragged.lengths_to_offsets(self.ends - self.starts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Nearly all words fit in 16 bytes and take the vectorized fast path."""
        content = self._texts.data.tobytes() + bytes(16)
        lengths = self.ends - self.starts
        uint64_windows = np.ndarray(len(content) - 7, "<u8", content, strides=1)
        hashes = ragged.mix64(
            uint64_windows[self.starts] | _PADDING_MASKS.take(lengths, mode="clip")
        )
        over_8_bytes = np.flatnonzero(lengths > 8)
        tail = uint64_windows[self.starts[over_8_bytes] + 8] | _PADDING_MASKS.take(
            lengths[over_8_bytes] - 8, mode="clip"
        )
        hashes[over_8_bytes] = ragged.mix64(hashes[over_8_bytes] ^ tail)
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.ends[over_16_bytes].tolist()
        )
        hashes[over_16_bytes] = [
            xxhash.xxh3_64_intdigest(content[start:end]) for start, end in spans
        ]
        return hashes
