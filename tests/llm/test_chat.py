"""Tests for reply tree traversal and lossless chat template round trips. All messages are synthetic."""

import hashlib
import random
import re
from fractions import Fraction

from pyspark.sql.functions import col

from deskline.llm.chat_format import (
    format_conversations,
    format_reply_trees,
    extract_loss_text,
    parse_turns,
)
from deskline.llm.jobs import conversation_digests
from deskline.llm.reply_trees import select_best_branches
from deskline.sources.tables import create_local_df
from tests.comparing import assert_rows_equal, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import count_shuffled_text_rows, add_conflicting_columns

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
CONTROL_TOKENS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[RESP]",
    "[ROLE]",
    "[/ROLE]",
    "[/TURN]",
]
FRAGMENTS = [*"\\\\[]<>/\n 😀$", *CONTROL_TOKENS, "[\\INST]", "INST]", "s>"]


def test_branches_and_ranks_match_reference_traversal(shuffling):
    rng, rows, expected = random.Random(1), [], []
    for tree in range(8):
        parents = {0: None} | {
            node: rng.randrange(max(node - 1 - tree, 0), node) for node in range(1, 20)
        }
        scores = {node: rng.randrange(3) for node in parents}
        rows += [
            (tree, node, parents[node], "user", str(node), scores[node])
            for node in parents
        ]
        paths = [[leaf] for leaf in parents if leaf not in parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -Fraction(sum(map(scores.get, path)), len(path)),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (tree, rank, *step)
            for rank, path in enumerate(paths, 1)
            for step in enumerate(map(str, path))
        ]
    branches = select_best_branches(
        create_local_df(shuffling, rows, MESSAGE_SCHEMA), per_tree=None
    )
    assert_rows_equal(
        collect_sorted_rows(branches, "tree_id", "branch", "position", "text"), expected
    )
    assert count_shuffled_text_rows(branches) == len(rows)


def test_formats_best_branch_and_handles_malformed_trees(session):
    rows = [
        *[(1, 1, None, "user", "Hi", None)] * 2,
        (1, 2, 1, "assistant", "Go away", -1),
        (1, 3, 1, "assistant", "Hello", 5),
        (1, 4, 1, "assistant", "Unrated", None),
        (1, None, 1, "assistant", "No id", 9),
        (None, 1, 77, None, None, float("nan")),
        *[
            (2, node, parent, "user", "Cycle", 0)
            for node, parent in [(1, 2), (2, 1), (3, 2), (4, 4)]
        ],
    ]
    formatted = format_reply_trees(
        add_conflicting_columns(
            create_local_df(session, rows, MESSAGE_SCHEMA), "node", "branch"
        )
    )
    assert collect_sorted_rows(formatted, "tree_id", "n_turns", "text") == [
        (None, 1, "<s>[ROLE][/ROLE][/TURN]"),
        (1, 2, "<s>[INST]Hi[/INST][RESP]Hello</s>"),
    ]
    assert format_reply_trees(create_local_df(session, [], MESSAGE_SCHEMA)).isEmpty()


def test_arbitrary_roles_and_texts_round_trip(session):
    rng = random.Random(2)

    def random_text(fragment_limit: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))

    def random_role() -> str:
        return rng.choice(["user", "assistant", "assistant", "system", random_text(3)])

    conversations = [
        [(random_role(), random_text(size)) for _ in range(1 + conv_id % 5)]
        for conv_id, size in enumerate([6] * 300 + [9000] * 5)
    ]
    rows = [
        (conv_id, pos, *turn)
        for conv_id, conv in enumerate(conversations)
        for pos, turn in enumerate(conv)
    ]
    turns = create_local_df(
        session, rows, "id int, position int, role string, text string"
    )
    formatted = format_conversations(turns, ["id"])
    text = col("text")
    parsed_rows = formatted.select(
        "id", parse_turns(text), extract_loss_text(text, col("loss_spans"))
    ).collect()
    assert len(parsed_rows) == len(conversations)
    for conv_id, turns, loss_text in parsed_rows:
        assert list(map(tuple, turns)) == conversations[conv_id]
        assert loss_text == "".join(
            content for role, content in conversations[conv_id] if role == "assistant"
        )


def test_flat_conversations_preserve_all_rows_without_python_udfs(session):
    ordered_turns = [
        (0, "user", "b"),
        (1, "assistant", "a"),
        (1, "assistant", "a"),
        (1, "assistant", None),
    ]
    ordered_turns += [(7, None, "c"), (None, "user", "d")]
    rows = [(None, *row) for row in reversed(ordered_turns)]
    turns = create_local_df(
        session, rows, "conv_id long, turn long, role string, text string"
    )
    digests = conversation_digests(
        add_conflicting_columns(turns, "message_id", "score")
    )
    serialized_turns = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    assert collect_sorted_rows(digests.drop("formatted_chars")) == [
        (
            None,
            6,
            hashlib.sha256(serialized_turns.encode()).hexdigest(),
            2,
            hashlib.sha256(b"aa").hexdigest(),
        )
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(digests))
    # A single exchange shuffles each input row once, plus one path step per distinct turn.
    assert count_shuffled_text_rows(digests) == len(rows) + len(
        {turn for turn, _, _ in ordered_turns}
    )
