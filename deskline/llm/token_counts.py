"""Exact token counts for a byte-level BPE vocabulary, using vectorized merges over arrays of pre-tokens."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from deskline.llm import ragged
from deskline.llm.batches import Columns, with_text_metrics
from deskline.llm.texts import CharacterClassifier, TextBuffer, is_utf8_continuation

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# English contraction suffixes, each of which forms one pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_NO_MERGE = _END_MARK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class ByteBpe:
    """The merge rules of a byte-level BPE tokenizer. ``merged`` maps each merge rank to the resulting token id."""

    byte_tokens: np.ndarray
    ranks: ragged.PairTable
    merged: np.ndarray
    special_strings: tuple[bytes, ...]

    @classmethod
    def from_json(cls, text: str) -> ByteBpe:
        """Parse a ``tokenizers`` JSON config, rejecting unsupported options that would change token counts."""
        config = json.loads(text)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        )
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        vocab = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        return cls(
            np.array([vocab[character] for character in _bytes_to_unicode()], np.int32),
            ragged.PairTable(ranks, _NO_MERGE),
            np.array([vocab[left + right] for left, right in merges], np.int32),
            tuple(
                sorted(
                    (token["content"].encode() for token in added_tokens),
                    key=len,
                    reverse=True,
                )
            ),
        )

    def count(self, texts: TextBuffer) -> np.ndarray:
        special_starts, special_ends = self._special_spans(texts)
        segments = TextBuffer(
            texts.data, np.unique(np.r_[texts.offsets, special_starts, special_ends])
        )
        is_start = _find_pre_token_starts(segments)
        is_start[
            ragged.concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        pre_tokens, offsets = texts.cut(is_start)
        pre_token_ids, distinct_pre_tokens = pre_tokens.numbered()
        merged_lengths = np.zeros(len(distinct_pre_tokens), np.int64)
        for chunk in ragged.bounded_slices(distinct_pre_tokens.lengths, 1 << 17):
            merged_lengths[chunk] = self._surviving_symbols(distinct_pre_tokens[chunk])
        counts = merged_lengths[pre_token_ids]
        counts[np.searchsorted(pre_tokens.offsets, special_starts)] = 1
        return ragged.segment_reduce(np.add, counts, offsets)

    def _special_spans(self, texts: TextBuffer) -> np.ndarray:
        spans = []
        if self.special_strings:
            pattern = re.compile(b"|".join(map(re.escape, self.special_strings)))
            offsets = texts.offsets.tolist()
            for start, end in zip(offsets, offsets[1:]):
                spans += [
                    match.span() for match in pattern.finditer(texts.data, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _surviving_symbols(self, sequences: TextBuffer) -> np.ndarray:
        """Return the token count of each sequence after applying all BPE merges.

        Each iteration merges all occurrences of each sequence's lowest-ranked pair and drops the sequences that have
        no mergeable pair left.
        """
        symbols = np.insert(
            self.byte_tokens[sequences.data], sequences.offsets[1:], _END_MARK
        )
        ranks = self.ranks.get(symbols, np.roll(symbols, -1))
        token_counts = sequences.lengths.copy()
        active = np.arange(len(sequences))
        while active.size:
            offsets = np.r_[0, np.flatnonzero(symbols == _END_MARK) + 1]
            lengths = np.diff(offsets)
            token_counts[active] = lengths - 1
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            active = active[min_ranks != _NO_MERGE]
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            positions = _drop_overlapping_merges(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[positions], ranks[positions], keep_mask[positions + 1] = (
                self.merged[ranks[positions]],
                -1,
                False,
            )
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            positions = np.flatnonzero(ranks < 0)
            positions = np.r_[positions - 1, positions]
            ranks[positions] = self.ranks.get(
                symbols[positions], symbols[positions + 1]
            )
        return token_counts


def count_tokens(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns for each full text, replacing any columns of those names.

    No BOS or EOS token is added; a special token that appears in the text counts as one token. Both counts are 0 for
    null or empty texts. Rows are counted independently, so duplicate rows are preserved. The merge rules, whose size
    is fixed by the vocabulary, are broadcast. Pre-tokens are deduplicated within each batch before merging.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def compute_metrics(texts: TextBuffer) -> Columns:
        return {
            "n_bytes": texts.lengths,
            "n_tokens": broadcast_tokenizer.value.count(texts),
        }

    return with_text_metrics(
        docs,
        text_col,
        compute_metrics,
        "n_bytes long, n_tokens long",
        slice_bytes=4 << 20,
    )


def _bytes_to_unicode() -> list[str]:
    """Return each byte's vocabulary character: printable non-space bytes map to themselves, the rest to U+0100 up."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


@cache
def _build_character_classifier() -> CharacterClassifier:
    """Derive character classes from the tokenizer library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}

    def classify(character: str) -> int:
        return next(
            (
                label
                for label, probe in probes.items()
                if len(pre_tokenize(probe + character)) == 1
            ),
            _SPACE,
        )

    return CharacterClassifier(classify)


def _find_pre_token_starts(texts: TextBuffer) -> np.ndarray:
    """Return a mask of pre-token starts: contractions, and same-class runs with an optional leading space."""
    data = texts.data
    classes = _build_character_classifier().of(texts.data)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[texts.offsets] = True
    is_start = np.append(ragged.changes(classes), True) | is_text_start

    # Split the last whitespace character before a word off its run. If it is a plain space, attach it to the word.
    after_space = (
        np.flatnonzero((classes[:-1] == _SPACE) & is_start[1:-1] & ~is_text_start[1:-1])
        + 1
    )
    last_space = after_space - 1
    is_start[after_space] = data[last_space] != 0x20
    while (is_continuation := is_utf8_continuation(data[last_space])).any():
        last_space -= is_continuation
    is_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start[:-1]


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position, from the left, in each run of consecutive positions (e.g. a repeated symbol)."""
    indices = np.arange(len(positions))
    return positions[
        (indices - ragged.run_starts(ragged.changes(positions - indices))) & 1 == 0
    ]
