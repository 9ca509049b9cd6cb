"""A losslessly parseable chat template, with a loss mask over the assistant's text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from deskline.llm.expressions import let
from deskline.llm.reply_trees import (
    BRANCH_COLUMNS,
    select_best_branches,
    build_flat_branches,
)

# Special tokens. Each has '<' or '[' as its first character only, so none can form across a concatenation boundary.
_BOS_TOKEN = "<s>"
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", "</s>"),
}
_ROLE = "[ROLE]"
_ROLE_END = "[/ROLE]"
_TURN_END = "[/TURN]"
_OPENERS, _CLOSERS = zip(*_ROLE_DELIMITERS.values())
_TRAINED_ROLE = "assistant"
_CHUNK_CHARS = 1024


def format_reply_trees(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Format each branch from :func:`select_best_branches` as a conversation, using only built-in functions."""
    return format_conversations(
        select_best_branches(messages, per_tree), BRANCH_COLUMNS
    )


def format_flat_conversations(turns: DataFrame) -> DataFrame:
    """Format each branch from :func:`build_flat_branches` as a conversation, with its ``conv_id`` as ``tree_id``."""
    return format_conversations(build_flat_branches(turns), BRANCH_COLUMNS)


def format_conversations(turns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate turns (``position``, ``role``, ``text``) by ``keys`` into ``n_turns``, ``text`` and ``loss_spans``.

    The format is ``<s>[SYS]...[/SYS][INST]...[/INST][RESP]...</s>``; any other role is written as
    ``[ROLE]name[/ROLE]...[/TURN]``. A null role or text is treated as empty. ``loss_spans`` holds the 0-based ``start``
    and ``length``, in code points, of each escaped assistant text, excluding delimiters. Ties on position are broken
    by role and text, nulls last. Other columns are ignored. A conversation's text is one value and must fit in a row.
    """
    key_cols = [f"key_{index}" for index in range(len(keys))]
    turns = turns.select(*keys, "position", "role", "text").toDF(
        *key_cols, "position", "role", "text"
    )
    role = coalesce("role", lit(""))
    body = escape(coalesce("text", lit("")))
    opener = coalesce(
        _lookup(role, _ROLE_DELIMITERS, _OPENERS),
        concat(lit(_ROLE), escape(role), lit(_ROLE_END)),
    )
    closer = coalesce(_lookup(role, _ROLE_DELIMITERS, _CLOSERS), lit(_TURN_END))
    turn_number = row_number().over(
        Window.partitionBy(key_cols).orderBy(
            *map(asc_nulls_last, ("position", "role", "text"))
        )
    )
    parts_df = turns.withColumn("position", turn_number).select(
        *key_cols, "position", role == _TRAINED_ROLE, opener, body, closer
    )
    parts_df = parts_df.toDF(
        *key_cols, "position", "trained", "opener", "body", "closer"
    )

    running_window = (
        Window.partitionBy(key_cols)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = len(_BOS_TOKEN) + F.sum(
        length("opener") + length("body") + length("closer")
    ).over(running_window)
    span = struct(
        (end - length("closer") - length("body")).alias("start"),
        length("body").alias("length"),
    )
    turn = struct("position", concat("opener", "body", "closer").alias("text"))
    return (
        parts_df.select(
            *key_cols, turn.alias("turn"), when(col("trained"), span).alias("span")
        )
        .groupBy(key_cols)
        .agg(
            count("*"),
            concat(
                lit(_BOS_TOKEN),
                array_join(sort_array(collect_list("turn"))["text"], ""),
            ),
            sort_array(collect_list("span")),
        )
        .toDF(*keys, "n_turns", "text", "loss_spans")
    )


def escape(text: Column) -> Column:
    """Insert a backslash after each backslash and after the first character of each special token."""
    token_pattern = _regex_alternation(
        ["\\", _BOS_TOKEN, *_OPENERS, *_CLOSERS, _ROLE, _ROLE_END, _TURN_END]
    )
    return regexp_replace(text, rf"(?=[\\<\[])(?={token_pattern}).", r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    special_tokens = [_BOS_TOKEN, *_OPENERS, *_CLOSERS, _ROLE, _ROLE_END, _TURN_END]
    escaped_pattern = _regex_alternation(
        ["\\\\", *(f"{token[0]}\\{token[1:]}" for token in special_tokens)]
    )
    return regexp_replace(text, rf"(?=.\\)(?={escaped_pattern})(.)\\", "$1")


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of turns, each with its ``role`` and original ``text``."""
    custom_role_pattern = f"{re.escape(_ROLE)}(.*?){re.escape(_ROLE_END)}"
    pattern = f"(?s)(?:({_regex_alternation(_OPENERS)})|{custom_role_pattern})(.*?)(?=[<\\[])(?:{_regex_alternation([*_CLOSERS, _TURN_END])})"

    def parse_turn(turn: Column) -> Column:
        role = _lookup(
            concat(substring_index(turn, "]", 1), lit("]")), _OPENERS, _ROLE_DELIMITERS
        )
        role = coalesce(role, unescape(regexp_extract(turn, pattern, 2)))
        return struct(
            role.alias("role"), unescape(regexp_extract(turn, pattern, 3)).alias("text")
        )

    return transform(regexp_extract_all(text, lit(pattern), 0), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans. The text is chunked first, as ``substring`` scans from the start."""

    def concat_spans(chunks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first_chunk = floor(span["start"] / _CHUNK_CHARS) + 1
            n_chunks = floor(span["length"] / _CHUNK_CHARS) + 2
            chunk_text = array_join(
                F.slice(chunks, first_chunk.cast("int"), n_chunks.cast("int")), ""
            )
            return unescape(
                substring(
                    chunk_text,
                    (span["start"] % _CHUNK_CHARS + 1).cast("int"),
                    span["length"],
                )
            )

        return array_join(transform(loss_spans, extract_span), "")

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0), concat_spans
    )


def _regex_alternation(strings: Sequence[str]) -> str:
    return "|".join(map(re.escape, strings))


def _lookup(key: Column, keys: Sequence[str], values: Sequence[str]) -> Column:
    return try_element_at(map_from_arrays(lit(list(keys)), lit(list(values))), key)
