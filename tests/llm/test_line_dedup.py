"""Tests for line deduplication by set-similarity join, checked against brute force."""

import random
from fractions import Fraction

import pytest

from deskline.llm.line_dedup import dedup_lines
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
    add_conflicting_columns,
    split_words,
)


def deduplicate_brute_force(
    texts: list[str | None], threshold: Fraction
) -> list[tuple]:
    seen_token_sets, rows = [], []
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            tokens = set(split_words(line))
            if not tokens or all(
                len(tokens & other) < threshold * len(tokens | other)
                for other in seen_token_sets
            ):
                kept_lines.append(line)
            seen_token_sets.append(tokens)
        rows.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return rows


def generate_near_duplicate_lines(seed: int) -> list[str]:
    """Generate clusters of lines near the similarity threshold. Long lines saturate the bitmap filter, so near misses can fail verification."""
    rng = random.Random(seed)
    lines = [
        rng.sample(range(3 * size), size)
        for size in (1, 2, 3, 4, 5, 8, 9, 10, 20, 40, 600, 700)
    ]
    while len(lines) < 400:
        line = list(rng.choice(lines))
        for _ in range(rng.randrange(2 + len(line) // 6)):
            pos = rng.randrange(len(line) + 1)
            line[pos : pos + rng.randrange(2)] = rng.sample(
                range(3 * len(line) + 3), rng.randrange(2)
            )
        lines.append(line)
    rng.shuffle(lines)
    return [" ".join(f"t{token}" for token in line) for line in lines]


@pytest.mark.parametrize(
    ("name", "threshold", "page_rows"),
    [("shuffling", "0.8", 24), ("session", "0.55", 8192)],
)
def test_dedup_lines_matches_brute_force(request, name, threshold, page_rows):
    lines = generate_near_duplicate_lines(page_rows)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)),
    ]
    deduped_df = dedup_lines(
        create_documents(request.getfixturevalue(name), texts),
        float(threshold),
        page_rows=page_rows,
    )
    assert collect_sorted_rows(deduped_df) == deduplicate_brute_force(
        texts, Fraction(threshold)
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(session):
    first_text = "a b c d\n\nd c b a a"
    chained_text = "a b c d e\na b c d e f\na b c x"
    rows = [
        (1, first_text),
        (1, first_text),
        (2, chained_text),
        (2, "p q r s t"),
        (None, "p q r s\nnew"),
        (None, None),
    ]
    docs_df = add_conflicting_columns(
        create_documents_with_ids(session, rows), "doc", "kept", "row", "n_lines"
    )
    deduped_df = dedup_lines(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "n_removed_lines"]
    assert_rows_equal(
        collect_sorted_rows(deduped_df, "doc_id", "text", "n_lines", "n_removed_lines"),
        [
            *[(1, "a b c d\n", 3, 1)] * 2,
            (2, "a b c x", 3, 2),
            (2, "p q r s t", 1, 0),
            (None, "new", 2, 1),
            (None, None, 0, 0),
        ],
    )


def test_empty_input_returns_no_rows_and_zero_threshold_raises(session):
    assert dedup_lines(create_documents(session, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(create_documents(session, []), threshold=0)
