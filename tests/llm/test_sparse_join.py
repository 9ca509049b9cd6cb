"""Tests that the prefiltered join matches a regular join and shuffles fewer rows."""

import pytest
from pyspark.sql import DataFrame

from deskline.llm.sparse_join import sparse_join
from deskline.workspace import materialize
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import count_shuffled_text_rows

N_ROWS = 6000


@pytest.fixture(scope="module")
def rows(shuffling) -> DataFrame:
    """Return the left side of the join. Each struct join key appears twice, and one key has a null field."""
    key_expr = f"named_struct('id', nullif(id % {N_ROWS // 2}, 0)) AS doc"
    return materialize(
        shuffling.range(N_ROWS).selectExpr(
            "string(id) AS text", key_expr, "id AS filter_cell"
        )
    )


@pytest.fixture(scope="module")
def decisions(rows) -> DataFrame:
    return materialize(
        rows.filter("coalesce(doc.id, 0) % 30 = 0")
        .selectExpr("doc", "1 AS verdict")
        .distinct()
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "max_cells", [1000, 4, 1], ids=["roomy", "crowded", "too full"]
)
def test_sparse_join_matches_regular_join(rows, decisions, how, max_cells):
    actual_df = sparse_join(rows, decisions, ["doc"], how, max_cells)
    expected_df = rows.join(decisions, "doc", how)
    assert actual_df.columns == expected_df.columns
    assert_rows_equal(
        collect_sorted_rows(actual_df.drop("doc")),
        collect_sorted_rows(expected_df.drop("doc")),
    )


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_shuffles_few_unmatched_rows(rows, decisions, how):
    assert (
        N_ROWS // 30
        <= count_shuffled_text_rows(sparse_join(rows, decisions, ["doc"], how))
        < N_ROWS // 15
    )


def test_empty_right_side_matches_no_rows(rows, decisions):
    empty_df = materialize(decisions.filter("verdict = 0"))
    assert sparse_join(rows, empty_df, ["doc"]).isEmpty()
    assert sparse_join(rows, empty_df, ["doc"], "left_anti").count() == N_ROWS
