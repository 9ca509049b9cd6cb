"""End-to-end tests for the corpus pipeline, using synthetic documents that target each stage."""

import corpus_pipeline
from deskline.sources.tables import create_local_df
from deskline.workspace import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, add_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(90, 25)
NOTICE = "Licensed under the terms stated on the front page"


def write_inputs(spark, input_dir, texts: dict) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    create_local_df(spark, rows + rows[:1], DOCUMENT_SCHEMA).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    create_local_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_only_its_target_documents(session, tmp_path):
    rewrapped_text = "\n".join(
        " ".join(generate_text(2, 300).split()[start : start + 30])
        for start in range(0, 300, 30)
    )
    texts = {
        1: f"{generate_text(1, 60)}\n{NOTICE}",
        2: generate_text(2, 300),
        3: f"{generate_text(3, 60)}\n{NOTICE}",
        None: generate_text(4, 60),
        10: None,
        11: "buy now " * 50,
        20: generate_text(2, 300),
        30: rewrapped_text,
        40: f"{generate_text(5, 60)} {ITEM}",
    }
    input_dir = write_inputs(session, tmp_path, texts)
    docs_df = add_conflicting_columns(
        session.read.parquet(f"{input_dir}/documents.parquet"),
        "kept",
        "n_removed_lines",
        "row",
    )
    input_dtypes = docs_df.dtypes
    remaining_ids = set(texts)
    for (stage_name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{10, 11}, {20}, {30}, {40}]
    ):
        docs_df, remaining_ids = (
            materialize(stage(session, docs_df, input_dir)),
            remaining_ids - removed_ids,
        )
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        } == remaining_ids and docs_df.dtypes == input_dtypes, stage_name

    expected_texts = {
        None: texts[None],
        1: texts[1],
        2: texts[2],
        3: generate_text(3, 60),
    }
    expected = [
        (doc_id, text, len(text), "mine") for doc_id, text in expected_texts.items()
    ]
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars", "row") == expected
    encoded_df = corpus_pipeline.STAGES[-1][1](session, docs_df, input_dir)
    assert collect_sorted_rows(encoded_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in expected_texts
    ]


def test_pipeline_handles_empty_corpus(session, tmp_path):
    result_df = corpus_pipeline.run(session, write_inputs(session, tmp_path, {}))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
        and result_df.isEmpty()
    )
