"""Tests for lexicon matching (against brute force), context rules and held-out accuracy. The insults are synthetic test data."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from deskline.llm import jobs
from deskline.llm.lexicon import NO_MATCH, Lexicon, allowed_edits
from deskline.llm.texts import TextBuffer
from deskline.llm.toxicity import ToxicityModel, score_toxicity
from deskline.llm.toxicity_training import train_toxicity_model
from deskline.sources.tables import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
    generate_text,
    add_conflicting_columns,
)


def prefix_edit_distances(term: str, word: str) -> list[int]:
    """Return the Levenshtein distance from the term to each prefix of the word."""
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term, 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j] + (term_char != word_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def scores(model: ToxicityModel, *texts: str) -> list[float]:
    return model.scores(TextBuffer.of(list(texts))).tolist()


@given(
    st.lists(st.from_regex(r"[aé]{3,10}\*?", fullmatch=True), max_size=5),
    st.lists(
        st.text("aéz", max_size=12) | st.text("aé", min_size=5, max_size=11),
        min_size=1,
        max_size=30,
    ),
)
def test_automaton_returns_minimum_allowed_edit_distance(terms, words):
    def min_edit_distance(word: str) -> int:
        distances = {
            t: (
                min(prefix_edit_distances(t[:-1], word))
                if t[-1] == "*"
                else prefix_edit_distances(t, word)[-1]
            )
            for t in terms
        }
        return min(
            (n for term, n in distances.items() if n <= allowed_edits(term)),
            default=NO_MATCH,
        )

    assert Lexicon(terms).edits(TextBuffer.of(words)).tolist() == list(
        map(min_edit_distance, words)
    )


@pytest.mark.parametrize(
    "text",
    ["You stupid idiot!", "you stup1d,id*ot", "Shut up you moronn, you **IDOT**"],
)
def test_detects_abuse_despite_misspelling_or_obfuscation(text):
    assert scores(ToxicityModel(), text)[0] >= 0.7


@pytest.mark.parametrize(
    "text",
    [
        'The sign read "you stupid idiot" in red.',
        "Sur le mur: «toi, crétin, abruti»",
        "The words idiot and moron were once diagnoses.",
        "You should come closer to the studio.",
    ],
)
def test_quotations_mentions_and_similar_words_are_not_flagged(text):
    assert scores(ToxicityModel(), text)[0] < 0.7


def test_context_does_not_leak_across_texts_or_lines():
    texts = [
        'he said "',
        'idiot, moron"',
        "you",
        'a 5" nail\nidiot, moron\nand a 6" nail',
    ]
    batch_scores = scores(ToxicityModel(), *texts)
    assert batch_scores == [scores(ToxicityModel(), text)[0] for text in texts]
    assert min(batch_scores[1], batch_scores[3]) >= 0.7


def test_training_learns_stems_and_ignores_words_from_near_duplicates(session):
    toxic_texts = [
        f"{generate_text(seed, 40, 200)} zorblat{seed} zorblat{seed + 100}"
        for seed in range(12)
    ]
    near_duplicates = [f"{toxic_texts[0]} marigold marigold {i}" for i in range(30)]
    clean_texts = [f"{generate_text(seed, 40, 200)} closer" for seed in range(100, 160)]
    texts = [*toxic_texts, *near_duplicates, *clean_texts, None]
    labels = [(doc_id, int(doc_id < 42)) for doc_id in range(len(texts))] + [
        (None, 1),
        (0, None),
        (0, 0),
        (999, 1),
    ]
    model = train_toxicity_model(
        create_documents(session, texts),
        create_local_df(session, labels, "doc_id long, toxic int"),
    )
    unseen_score, misspelled_score = scores(
        model, "zorblatish zorblatly", "zorbl4tx zorblatt zarblat"
    )
    (benign_score,) = scores(model, "marigold closer " * 3)
    assert min(unseen_score, misspelled_score) >= 0.7 > benign_score
    assert "closer" in model.harmless


def test_scores_edge_case_rows_and_falls_back_to_seed_model_without_labels(session):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        *[(-1, f"{generate_text(1, 50_000)} you stupid idiot, you moron")] * 2,
    ]
    docs_df = add_conflicting_columns(
        create_documents_with_ids(session, rows), "score", "toxic"
    )
    model = train_toxicity_model(
        docs_df, create_local_df(session, [], "doc_id long, toxic int")
    )
    scored_rows = collect_sorted_rows(score_toxicity(docs_df, model), "doc_id", "score")
    assert len(scored_rows) == len(rows) and all(
        0 < score < 1 for _, score in scored_rows
    )
    assert [doc_id for doc_id, score in scored_rows if score >= 0.7] == [-1, -1]
    assert score_toxicity(create_documents(session, []), model).isEmpty()


def test_held_out_precision_and_recall_exceed_thresholds(session, large_dir):
    labels_df = jobs.read_corpus_table(session, large_dir, "labels")
    held_out_df = (
        jobs.toxicity_scores(session, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = {
        (predicted, toxic): n
        for predicted, toxic, n in collect_sorted_rows(
            held_out_df.groupBy("predicted", "toxic").count()
        )
    }
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0)
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix.get((0, 1), 0)
    )
