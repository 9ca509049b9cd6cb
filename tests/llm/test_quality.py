"""Tests for the quality filter and its suffix-array repetition rules, checked against brute force."""

from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from deskline.llm import jobs
from deskline.llm.quality import QualityRules, evaluate_quality, filter_by_quality
from deskline.llm.quality_sql import BASE_MEASURES
from deskline.llm.suffix_array import longest_repeat_lengths, build_suffix_array
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def find_repeated_ngram_positions(words: list[str], length: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(length)
    }


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_word_chars = sum(map(len, words))
    n_repeated_words = len(find_repeated_ngram_positions(words, 8))
    repeated_fraction = sum(
        len(words[pos]) for pos in find_repeated_ngram_positions(words, 5)
    ) / max(n_word_chars, 1)
    longest_repeat = next(
        length
        for length in range(len(words) + 1)
        if not find_repeated_ngram_positions(words, length + 1)
    )
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    counts = (
        len(words),
        n_word_chars,
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return (
        *counts,
        repeated_fraction,
        longest_repeat,
        base_failed,
        not base_failed and repeated_fraction <= 0.3 and longest_repeat <= 200,
    )


@given(
    st.lists(st.integers(1, 3), max_size=60)
    | st.lists(st.integers(1, 2), max_size=6).map(lambda pattern: pattern * 9)
)
def test_suffix_array_and_longest_repeats_match_brute_force(values):
    values = [*values, 0]
    assert build_suffix_array(np.array(values)).tolist() == sorted(
        range(len(values)), key=lambda start: values[start:]
    )

    def common_prefix_length(i: int, j: int) -> int:
        return next(n for n, (a, b) in enumerate(zip(values[i:], values[j:])) if a != b)

    positions = range(len(values))
    expected = [
        max((common_prefix_length(i, j) for j in positions if j != i), default=0)
        for i in positions
    ]
    assert longest_repeat_lengths(np.array(values)).tolist() == expected


def test_metrics_and_filter_decisions_match_brute_force(session):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed, 15 * seed, vocabulary=2 + seed % 5)
            for seed in range(16)
        ),
    ]
    texts += [
        generate_text(1, 19),
        generate_text(1, 20),
        generate_text(1, 20),
        "a # b\n<c>|\na # b\n \n \na # b ",
        "go " * 40,
    ]
    texts += [
        f"{generate_text(2, 15)} {generate_text(3, n_filler_words)} {generate_text(2, 15)}"
        for n_filler_words in (69, 70)
    ]
    metrics_df = evaluate_quality(create_documents(session, texts)).drop("text")
    assert_rows_equal(
        collect_sorted_rows(metrics_df),
        [(doc_id, *compute_quality_metrics(text)) for doc_id, text in enumerate(texts)],
    )


def test_base_metrics_match_reference_sql_on_sample_data(session, sample_dir):
    metrics_df = jobs.quality_verdicts(session, sample_dir).drop(
        "kept", "repeated_fraction", "longest_repeat"
    )
    assert assert_matches_sql(metrics_df, BASE_MEASURES, sample_dir) > 0


def test_repetition_thresholds_reject_documents_that_pass_base_rules(session):
    short_repeats = " ".join(f"{generate_text(1, 6)} u{i}" for i in range(10))
    long_repeats = [
        f"{generate_text(2, length)} {generate_text(3, 3000)} {generate_text(2, length)}"
        for length in (200, 201)
    ]
    metrics_df = evaluate_quality(
        create_documents(session, [short_repeats, *long_repeats, "ha " * 200_000])
    )
    assert collect_sorted_rows(
        metrics_df, "doc_id", "longest_repeat", "base_failed", "kept"
    ) == [
        (0, 6, False, False),
        (1, 200, False, True),
        (2, 201, False, False),
        (3, 199_999, True, False),
    ]


def test_filter_preserves_duplicate_rows_null_ids_and_conflicting_columns(session):
    rows = [(1, "a b"), (1, "a b"), (None, "c d"), (2, "e"), (3, None)]
    docs_df = add_conflicting_columns(
        create_documents_with_ids(session, rows), "kept", "row", "N_WORDS"
    )
    filtered_df = filter_by_quality(docs_df, QualityRules(min_words=2))
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        collect_sorted_rows(filtered_df), [(*row, *["mine"] * 4) for row in rows[:3]]
    )
    assert collect_sorted_rows(evaluate_quality(docs_df), "n_words") == [
        (0,),
        (1,),
        (2,),
        (2,),
        (2,),
    ]
    assert evaluate_quality(create_documents(session, [])).isEmpty()
