"""Tests for SentencePiece encoding and decoding (against the library) and the max-plus scan (against brute force)."""

from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from deskline.llm import jobs
from deskline.llm.max_plus_scan import find_best_states
from deskline.llm.piece_coding import PieceModel, decode_tokens, encode_texts
from deskline.llm.piece_lattice import PieceLattice
from deskline.llm.texts import TextBuffer
from deskline.sources.tables import create_local_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
    generate_text,
    get_tokenizer_path,
    add_conflicting_columns,
)

MODEL_BYTES = get_tokenizer_path("piece_bpe_32k.model").read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_BYTES)
FRAGMENTS = [
    *" \n\tthein.-=1é漢😀▁",
    "    ",
    "tion",
    "====",
    "<s>",
    "</s>",
    "<0x41>",
    " привет",
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.of(MODEL_BYTES)


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_encode_and_decode_match_reference_tokenizer(model, texts):
    ids = model.encode(TextBuffer.of(texts))
    assert ids.to_pylist() == REFERENCE_TOKENIZER.encode(texts)
    assert model.decode(ids).to_pylist() == [
        REFERENCE_TOKENIZER.decode(sequence)
        for sequence in REFERENCE_TOKENIZER.encode(texts)
    ]


@given(st.text("ab", max_size=14))
def test_unigram_segmentation_maximizes_score(text):
    scores = {
        "a": -2.0,
        "b": -2.5,
        "ab": -3.0,
        "ba": -3.25,
        "aab": -6.0,
        "bab": -4.0,
        "abab": -6.5,
    }
    piece_ids = {piece: 256 + index for index, piece in enumerate(scores)}
    lattice = PieceLattice(
        piece_ids, [-99.0] * 256 + list(scores.values()), range(256), is_bpe=False
    )

    @cache
    def best_score(suffix: str) -> float:
        return (
            max(
                score + best_score(suffix[len(p) :])
                for p, score in scores.items()
                if suffix.startswith(p)
            )
            if suffix
            else 0
        )

    pieces = [
        list(scores)[piece_id - 256]
        for piece_id in lattice.best_paths(TextBuffer.of([text]))[1]
    ]
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == best_score(text)


@given(st.lists(st.integers(1, 3), max_size=6), st.integers(0, 99))
def test_max_plus_scan_matches_brute_force(inner_sizes, seed):
    sizes = [1, *inner_sizes, 1]
    rng = np.random.default_rng(seed)
    matrices = [rng.normal(size=shape) for shape in pairwise(sizes)]

    def path_score(states: tuple[int, ...]) -> float:
        return sum(
            matrix[transition] for matrix, transition in zip(matrices, pairwise(states))
        )

    assert tuple(find_best_states(matrices)) == max(
        product(*map(range, sizes)), key=path_score
    )


def test_chunk_boundaries_inside_pieces_and_characters_do_not_affect_encoding(
    shuffling, model
):
    unbroken_texts = [
        "in" * 700,
        "theretion" * 150,
        "=" * 700,
        " " * 500 + "x",
        "a" + "漢😀é" * 200,
        "привет" * 150,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS[:-1], *unbroken_texts, generate_text(1, 400)]),
        *[(None, generate_text(2, 100))] * 2,
        (3, generate_text(3, 90)),
    ]
    docs_df = add_conflicting_columns(
        create_documents_with_ids(shuffling, rows), "token_ids", "chunk"
    )
    round_trip_df = decode_tokens(
        encode_texts(docs_df, model, giant_bytes=200, chunk_bytes=107), model
    )
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""), text or "", True)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        collect_sorted_rows(round_trip_df, "doc_id", "token_ids", "text", "round_trip"),
        expected,
    )


def test_oversized_and_sample_documents_round_trip(session, sample_dir):
    samples_df = jobs.read_corpus_table(session, sample_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df = samples_df.union(
        create_documents_with_ids(session, [(-1, generate_text(1, 60_000))])
    )
    expected = [
        (doc_id, ids := REFERENCE_TOKENIZER.encode(text), len(ids), True)
        for doc_id, text in collect_sorted_rows(docs_df)
    ]
    assert collect_sorted_rows(jobs.encode_and_verify(docs_df)) == expected


def test_decode_handles_null_control_and_unknown_ids(session, model):
    word_ids = REFERENCE_TOKENIZER.encode("hello")
    sequences = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, 99_999, None],
        [REFERENCE_TOKENIZER.piece_to_id("<0xFF>")],
    ]
    decoded_df = decode_tokens(
        create_local_df(
            session, enumerate(sequences), "text int, token_ids array<int>"
        ),
        model,
    )
    assert decoded_df.toArrow()["text"].to_pylist() == [
        None,
        "",
        "hello",
        "hello ⁇  ⁇ ",
        "\ufffd",
    ]
    assert model.decode(pa.array([], pa.list_(pa.int32()))).to_pylist() == []


def test_empty_input_returns_no_rows_and_too_small_chunk_size_raises(session, model):
    assert encode_texts(create_documents(session, []), model).isEmpty()
    with pytest.raises(ValueError, match="chunks"):
        encode_texts(create_documents(session, []), model, chunk_bytes=10)
