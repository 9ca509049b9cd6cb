"""Quality filters that reject short or repetitive documents, using a suffix array to detect repeats."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from deskline.llm import ragged
from deskline.llm.batches import Columns, with_text_metrics
from deskline.llm.expressions import column
from deskline.llm.suffix_array import longest_repeat_lengths
from deskline.llm.texts import TextBuffer, WordSpans

# Characters that are common in markup, tables and spam but rare in prose.
_SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = bytes(byte in _SYMBOLS for byte in range(256))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_fraction double, longest_repeat long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document length and repetition. Lengths are in words."""

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat: int = 5
    max_repeated_fraction: float = 0.3
    max_repeat: int = 200


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Compute quality metrics over each full text and flag whether it passes. Words are split on ASCII whitespace.

    Adds the following columns, replacing any existing columns with the same names:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an n-gram of ``window_words`` words that occurs more than once;
    - ``repeated_fraction``: the fraction of ``word_chars`` covered by repeats of at least ``min_repeat`` words;
    - ``longest_repeat``: the length in words of the longest repeated sequence, allowing overlaps;
    - ``base_failed``: the text has too few words, or too many of them are in repeated n-grams;
    - ``kept``: not ``base_failed``, and ``repeated_fraction`` and ``longest_repeat`` are within their thresholds.

    Null text is treated as empty, so all its metrics are 0 and it is rejected. Rows are evaluated independently, so
    duplicates get identical results. A value equal to its threshold passes. Memory use is linear in the longest text.
    """
    metrics_df = with_text_metrics(
        docs,
        text_col,
        partial(_compute_metrics, rules=rules),
        _METRICS_SCHEMA,
        slice_bytes=1 << 18,
    )
    too_short = col("n_words") < rules.min_words
    base_failed = too_short | (
        100 * col("n_repeat_words") > rules.max_window_percent * col("n_words")
    )
    within_repeat_limits = (col("repeated_fraction") <= rules.max_repeated_fraction) & (
        col("longest_repeat") <= rules.max_repeat
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_repeat_limits}
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their original columns unchanged."""
    packed_df = docs.select(struct("*").alias("row"), column(text_col).alias("text"))
    return evaluate_quality(packed_df, rules).filter("kept").select("row.*")


def _compute_metrics(texts: TextBuffer, rules: QualityRules) -> Columns:
    words = WordSpans(texts)
    word_ids, vocabulary = words.spellings().numbered()
    word_lengths = vocabulary.code_point_counts()[word_ids]
    repeat_lengths = _find_repeats_within_texts(word_ids, words.offsets)
    word_chars = ragged.segment_reduce(np.add, word_lengths, words.offsets)
    repeated_chars = ragged.segment_reduce(
        np.add,
        word_lengths * _repeat_coverage_mask(repeat_lengths, rules.min_repeat),
        words.offsets,
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": ragged.segment_count(
            np.frombuffer(texts.data.tobytes().translate(_IS_SYMBOL), bool),
            texts.offsets,
        ),
        "n_dup_lines": _count_repeated_lines(texts, words),
        "n_repeat_words": ragged.segment_count(
            _repeat_coverage_mask(repeat_lengths, rules.window_words), words.offsets
        ),
        "repeated_fraction": repeated_chars / np.maximum(word_chars, 1),
        "longest_repeat": ragged.segment_reduce(
            np.maximum, repeat_lengths, words.offsets
        ),
    }


def _find_repeats_within_texts(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeat starting at each word, using one suffix array for all texts.

    Each text has its own alphabet and end sentinel, so repeats never match across texts.
    """
    text_idx = np.arange(len(offsets) - 1)
    symbols = np.insert(
        ragged.pack_pair_keys(ragged.segment_ids(offsets), word_ids + 1),
        offsets[1:],
        ragged.pack_pair_keys(text_idx, 0),
    )
    return np.delete(longest_repeat_lengths(symbols), offsets[1:] + text_idx)


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by any repeat of at least ``min_length`` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            (positions + repeat_lengths) * (repeat_lengths >= min_length)
        )
        > positions
    )


def _count_repeated_lines(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    is_newline = texts.data == 0x0A
    spans, offsets = texts.cut(is_newline | np.roll(is_newline, 1))
    has_word = np.diff(np.searchsorted(words.starts, spans.offsets)) > 0
    line_keys = np.sort(
        ragged.pack_pair_keys(ragged.segment_ids(offsets), spans.numbered()[0])[
            has_word
        ]
    )
    return np.bincount(
        line_keys[~ragged.changes(line_keys)] >> 32, minlength=len(texts)
    )
