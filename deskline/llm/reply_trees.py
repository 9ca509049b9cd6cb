"""Extract conversations from reply trees by ranking all root-to-leaf paths on their message scores."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lag, lit, row_number, struct

from deskline.workspace import materialize

# Columns that identify and score a selected path.
BRANCH_COLUMNS = ("tree_id", "branch", "leaf_id", "branch_score")
_MAX_TURN = 2**63 - 1


def best_paths(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return one row per message on each tree's top ``per_tree`` root-to-leaf paths, or on all paths if None.

    ``messages`` needs ``tree_id``, ``message_id``, ``parent_id`` and ``score``; other columns, including text, are not
    read. Returns ``tree_id``, ``branch`` (the rank, 1 is best), ``leaf_id``, ``branch_score`` (the mean of the non-null
    scores), and each message's zero-based ``position`` and ``message_id``. Unscored branches rank last; ties are broken
    by longer branch, then lower leaf id.

    A message whose parent is null or missing from its tree is a root. A null ``tree_id`` is treated as a regular tree.
    Rows with a null ``message_id`` are dropped, and duplicate ids keep the minimum row by parent and score. Messages in
    or below a reply cycle have no root and are excluded.

    No stage collects a whole tree: joins are keyed by message, and ranking keeps only ``per_tree`` rows per tree in
    each task.
    """
    parent_expr = "struct(node.tree_id, parent_id AS id) AS parent"
    nodes = materialize(
        _deduplicate_messages(messages).selectExpr("node", parent_expr, "score")
    )
    edges = nodes.filter("parent.id IS NOT NULL").select("node", "parent")
    edges = materialize(
        edges.join(nodes.selectExpr("node AS parent"), "parent", "left_semi")
    )
    leaves = nodes.select("node").join(
        edges.selectExpr("parent AS node").distinct(), "node", "left_anti"
    )
    paths = _find_ancestors(leaves, edges)

    mean_score = avg(col("score").try_cast("decimal(28, 10)")).alias("branch_score")
    branches = (
        paths.join(nodes, "node")
        .groupBy("leaf")
        .agg(mean_score, count("*").alias("length"))
    )
    rank_window = Window.partitionBy("leaf.tree_id").orderBy(
        desc("branch_score"), desc("length"), "leaf.id"
    )
    ranked_branches = branches.withColumn("branch", row_number().over(rank_window))
    top_branches = (
        ranked_branches
        if per_tree is None
        else ranked_branches.filter(col("branch") <= per_tree)
    )
    return paths.join(top_branches, "leaf").selectExpr(
        "leaf.tree_id",
        "branch",
        "leaf.id AS leaf_id",
        "double(branch_score) AS branch_score",
        "length - 1 - distance AS position",
        "node.id AS message_id",
    )


def select_best_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the output of :func:`best_paths` with each message's ``role`` and ``text`` instead of its id.

    Duplicates with the same id, parent and score keep the minimum row by role and text. Texts are shuffled only once.
    """
    path_steps = best_paths(messages, per_tree).withColumn("node", _node_key())
    return path_steps.join(
        _deduplicate_messages(messages, "role", "text"), "node"
    ).select(*BRANCH_COLUMNS, "position", "role", "text")


def build_flat_branches(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (``conv_id``, ``turn``, ``role``, ``text``) to branches, chaining the turns in order.

    Returns the same columns as :func:`select_best_branches`. All rows are preserved, including duplicates: rows with
    the same turn share a position, and null turns sort last. Each tree is a single conversation, so its texts are
    shuffled directly to the partition that will format it and are matched to their path there.
    """
    message_id_expr = f"coalesce(bigint(turn), {_MAX_TURN}) AS message_id"
    messages = turns.selectExpr(
        "conv_id AS tree_id", message_id_expr, "struct(role, text) AS content"
    )
    prev_message_id = lag("message_id").over(
        Window.partitionBy("tree_id").orderBy("message_id")
    )
    chains = messages.select(
        "tree_id",
        "message_id",
        prev_message_id.alias("parent_id"),
        lit(0).alias("score"),
    )
    paths = best_paths(chains.filter("parent_id IS DISTINCT FROM message_id"))

    path_steps = paths.selectExpr(
        "tree_id",
        "message_id",
        "struct(branch, leaf_id, branch_score, position) AS step",
    )
    combined_df = messages.unionByName(
        path_steps, allowMissingColumns=True
    ).repartition("tree_id")
    enriched_df = combined_df.withColumn(
        "step", F.max("step").over(Window.partitionBy("tree_id", "message_id"))
    )
    return enriched_df.filter("content IS NOT NULL").select(
        "tree_id", "step.*", "content.*"
    )


def _node_key() -> Column:
    """Build a message's join key. Using a struct makes the comparison null-safe for ``tree_id``."""
    return struct("tree_id", col("message_id").alias("id"))


def _deduplicate_messages(messages: DataFrame, *content_cols: str) -> DataFrame:
    """Return one row per ``node``, keeping the minimum by ``parent_id``, ``score`` and ``content_cols``."""
    min_row = F.min(struct("parent_id", "score", *content_cols)).alias("least")
    keyed_messages = messages.filter("message_id IS NOT NULL").select(
        _node_key().alias("node"), "parent_id", "score", *content_cols
    )
    return keyed_messages.groupBy("node").agg(min_row).select("node", "least.*")


def _find_ancestors(leaves: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair each ``leaf`` that reaches a root with itself and every ancestor (``node``), along with their ``distance``.

    Uses pointer jumping: each iteration self-joins the jumps to double their length, so the number of iterations is
    logarithmic in the tree depth. In a forest the number of jumps shrinks on every iteration; once it stops shrinking,
    only nodes in or below a cycle remain.
    """
    ancestor_dfs = [
        materialize(
            leaves.selectExpr(
                "node.id AS origin", "node", "0L AS distance", "false AS is_jump"
            )
        )
    ]
    jumps = edges.selectExpr(
        "node.id AS origin", "parent AS node", "1L AS distance", "true AS is_jump"
    )
    origin_expr = "struct(node.tree_id, origin AS id)"
    prev_n_jumps = None
    n_jumps = jumps.count()
    stride = 1
    while n_jumps not in (0, prev_n_jumps):
        jump_targets = jumps.selectExpr(f"{origin_expr} AS node", "node.id AS target")
        extended_df = reduce(DataFrame.union, ancestor_dfs, jumps).join(
            jump_targets, "node"
        )
        target_expr = "struct(node.tree_id, target AS id) AS node"
        extended_df = materialize(
            extended_df.selectExpr(
                "origin", target_expr, f"distance + {stride} AS distance", "is_jump"
            )
        )
        ancestor_dfs.append(extended_df.filter("NOT is_jump"))
        jumps = extended_df.filter("is_jump")
        prev_n_jumps = n_jumps
        n_jumps = jumps.count()
        stride = 2 * stride
    paths = reduce(DataFrame.union, ancestor_dfs).selectExpr(
        f"{origin_expr} AS leaf", "node", "distance"
    )
    return (
        paths.join(jumps.selectExpr(f"{origin_expr} AS leaf"), "leaf", "left_anti")
        if n_jumps
        else paths
    )
