"""Tests comparing seeded alignment with brute-force alignment of every document and benchmark item."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from deskline.llm.alignment import align
from deskline.llm.decontamination import drop_contaminated, find_contamination
from deskline.sources.tables import create_local_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
    generate_text,
    add_conflicting_columns,
    split_words,
)

QUESTION = "Which river flows through the old capital before it reaches the northern sea near Große Küste?"


def compute_best_score(item: list, passage: list) -> int:
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (1 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def create_benchmark_items(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


@given(
    st.lists(st.integers(0, 2), max_size=15), st.lists(st.integers(0, 2), max_size=25)
)
def test_alignment_matches_smith_waterman_reference(item, passage):
    alignment = align(np.array(item), np.array(passage), min_score=1)
    assert (alignment.score if alignment else 0) == compute_best_score(item, passage)
    if alignment:
        assert (
            compute_best_score(item, passage[alignment.start : alignment.end])
            == alignment.score
        )


def test_rare_seeds_find_all_alignments_meeting_threshold(shuffling):
    rng = random.Random(1)
    items = [
        generate_text(seed, length, vocabulary=40).split()
        for seed, length in enumerate((7, 8, 15, 30, 40, 70))
    ]
    texts = []
    for seed in range(100, 180):
        edited_item = []
        edit_rate = rng.choice([0, 0.2, 0.3, 0.4, 0.5])
        for word in rng.choice(items):
            edited_item += (
                rng.choice([[], ["new"], [word, "new"]])
                if rng.random() < edit_rate
                else [word]
            )
        texts.append(
            " ".join(
                [
                    generate_text(seed, rng.randrange(150), vocabulary=40),
                    *edited_item,
                    generate_text(-seed, seed % 9),
                ]
            )
        )

    def compute_expected(words: list[str]) -> tuple:
        scores = [
            (compute_best_score(item, words), -item_id, len(item))
            for item_id, item in enumerate(items)
        ]
        matches = [
            (score, neg_id)
            for score, neg_id, size in scores
            if score >= min(max(int(0.3 * size + 0.5), 8), 13)
        ]
        return (
            (True, len(matches), -max(matches)[1], max(matches)[0])
            if matches
            else (False, 0, None, None)
        )

    result_df = find_contamination(
        create_documents(shuffling, texts),
        create_benchmark_items(shuffling, enumerate(map(" ".join, items))),
    )
    expected_rows = [
        (doc_id, *compute_expected(split_words(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "contaminated", "n_items", "item_id", "score"
        )
        == expected_rows
    )
    assert 20 < sum(row[1] for row in expected_rows) < 60


def test_detects_edited_and_duplicated_items_and_preserves_edge_case_rows(any_size):
    reworded = "Q: WHICH stream flows through the old capital, before it finally reaches the northern sea?"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, reworded),
        *[(None, f"{generate_text(1, 20_000)}\n{QUESTION}")] * 3,
        (None, "clean"),
    ]
    items = create_benchmark_items(
        any_size,
        [(4, QUESTION), (3, QUESTION.lower()), (None, None), (5, ""), (6, "x")],
    )
    docs = add_conflicting_columns(
        create_documents_with_ids(any_size, rows), "doc", "row", "score"
    )
    result_df = find_contamination(docs, add_conflicting_columns(items, "words"))
    assert result_df.count() == len(rows)
    assert collect_sorted_rows(
        result_df.filter("contaminated").drop("contaminated")
    ) == [
        *[(None, 1, 3, 16, 1.0, 20_000, 20_016)] * 3,
        (1, 1, 3, 10, 10 / 16, 3, 15),
    ]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        collect_sorted_rows(clean_df, "doc_id", "text"),
        [*enumerate(EDGE_CASE_TEXTS), (None, "clean")],
    )


def test_empty_benchmark_flags_no_documents(session):
    result_df = find_contamination(
        create_documents(session, [QUESTION]), create_benchmark_items(session, [])
    )
    assert collect_sorted_rows(result_df, "doc_id", "contaminated") == [(0, False)]
