"""Tests for token counting, checked against the Hugging Face tokenizers library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskline.llm import jobs
from deskline.llm.texts import TextBuffer
from deskline.llm.token_counts import ByteBpe, count_tokens
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
    generate_text,
    get_tokenizer_path,
    add_conflicting_columns,
)

TOKENIZER_JSON = get_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
OURS = ByteBpe.from_json(TOKENIZER_JSON)
LIBRARY = Tokenizer.from_str(TOKENIZER_JSON)
FRAGMENTS = [
    *"'' stmdlrev\n\t\r1!é\u00a0\u3000\u0085\x1c😀",
    "  ",
    "'ll",
    "'re",
    "aaa",
    " the",
]
FRAGMENTS += ["<|endoftext|>", "<|end", "oftext|>"]


def library_count(text: str | None) -> int:
    return len(LIBRARY.encode(text or "", add_special_tokens=False))


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_batch_counts_match_reference_tokenizer(texts):
    assert OURS.count(TextBuffer.of(texts)).tolist() == list(map(library_count, texts))


def test_counts_all_tokens_in_edge_case_long_and_duplicate_rows(session):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    counts_df = count_tokens(
        add_conflicting_columns(create_documents_with_ids(session, rows), "n_tokens"),
        OURS,
    )
    expected = [
        (doc_id, "mine", len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert_rows_equal(collect_sorted_rows(counts_df.drop("text")), expected)
    assert count_tokens(create_documents(session, []), OURS).isEmpty()


def test_sample_document_counts_match_reference_tokenizer(session, sample_dir):
    rows = collect_sorted_rows(
        jobs.read_corpus_table(session, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, count := library_count(text), count > 512) for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(
            jobs.document_token_counts(session, sample_dir).drop("n_bytes")
        )
        == expected
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_json(
            get_tokenizer_path("word_bpe_49k.json").read_text(encoding="utf-8")
        )
