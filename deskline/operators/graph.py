"""Connected components and PageRank over edge tables with the columns ``src`` and ``dst``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    try_divide,
    when,
    xxhash64,
)

from deskline.operators.joins import broadcast_if_small
from deskline.workspace import materialize, ship_package

_STEPS_PER_CHECKPOINT = 7


def connected_components(edges: DataFrame, chunk_edges: int = 2_000_000) -> DataFrame:
    """Assign a component ``label`` to each ``node`` on an edge between two distinct integer ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled to a connected
    node, chosen by a hash reseeded every iteration, and nodes with the same label are merged. The graph
    shrinks by a constant factor regardless of its shape, so even long chains need few iterations.
    """
    ship_package(edges.sparkSession)
    label_mappings = []
    while True:
        edges = materialize(edges.filter(col("src") != col("dst")).distinct())
        if label_mappings and edges.isEmpty():
            break
        mapping = materialize(
            _local_component_labels(edges, len(label_mappings), chunk_edges)
        )
        label_mappings.append(mapping)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "src", mapping), "dst", mapping
        ).select(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))

    labels = label_mappings.pop()
    while label_mappings:
        labels = materialize(_relabel_nodes(label_mappings.pop(), "label", labels))
    return labels.select("node", "label")


def update_roots(root: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Return each node's union-find ``root`` (lowest connected index) after adding one edge per ``endpoints`` column."""
    root = root.copy()
    while True:
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        if not endpoints.size:
            return root
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]


def _relabel_nodes(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(
        names.select(col("node").alias(column), col("label").alias("_name"))
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_name", column))
        .drop("_name")
    )


def _local_component_labels(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Label each node with the lowest-hash node reachable from it within any single chunk of edges."""

    def label_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        src, dst, src_hash, dst_hash = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        # Hashing a single 64-bit value is collision-free, so the sorted hashes can index the nodes.
        hashes, first_indices, endpoints = np.unique(
            np.r_[src_hash, dst_hash], return_index=True, return_inverse=True
        )
        nodes = np.r_[src, dst][first_indices]
        root = update_roots(np.arange(len(nodes)), endpoints.reshape(2, -1))
        return pa.record_batch(
            {"node": nodes, "label": nodes[root], "hash": hashes[root]}
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            for offset in range(0, batch.num_rows, chunk_edges):
                chunk.append(batch.slice(offset, chunk_edges))
                size += chunk[-1].num_rows
                if size >= chunk_edges:
                    yield label_chunk(chunk)
                    chunk, size = [], 0
        if chunk:
            yield label_chunk(chunk)

    return (
        edges.select(
            "src", "dst", xxhash64(lit(seed), "src"), xxhash64(lit(seed), "dst")
        )
        .mapInArrow(label_partition, "node long, label long, hash long")
        .groupBy("node")
        .agg(min_by("label", "hash").alias("label"))
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run weighted PageRank from uniform scores, returning ``node``, ``weight_in``, ``weight_out`` and ``score``.

    Uniformly distributed mass (teleportation and the scores of dangling nodes) is routed through a
    virtual node with a null id. Each iteration is then one join and one aggregation, with no global
    total to collect in between.
    """
    edges = materialize(edges)
    endpoints_expr = (
        "stack(2, src, 0L, weight, dst, weight, 0L) AS (node, weight_in, weight_out)"
    )
    nodes = materialize(
        edges.selectExpr(endpoints_expr)
        .groupBy("node")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
    )
    transitions = materialize(_transition_probabilities(edges, nodes, damping))
    lookup = broadcast_if_small(transitions)
    join_condition = col("node").eqNullSafe(col("src"))
    dst_node = col("dst").alias("node")
    incoming_score = expr("sum(score * share) AS score")

    scores = transitions.filter(isnull("src")).selectExpr(
        "dst AS node", "share AS score"
    )
    for iteration in range(iterations):
        if iteration and iteration % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        scores = (
            scores.join(lookup, join_condition).groupBy(dst_node).agg(incoming_score)
        )
    return nodes.join(scores, "node")


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute the ``share`` of each node's score passed to each other node, including the virtual node."""
    edge_transitions = edges.join(
        broadcast_if_small(nodes), col("src") == col("node")
    ).select("src", "dst", (col("weight") * damping / col("weight_out")).alias("share"))
    uniform_share = nodes.agg(try_divide(lit(1.0), count("*"))).scalar()
    to_real_nodes = edge_transitions.union(
        nodes.select(lit(None), "node", uniform_share)
    )
    teleport_prob = when(col("weight_out") == 0, 1.0).otherwise(1 - damping)
    to_virtual_node = (
        to_real_nodes.join(broadcast_if_small(nodes), col("dst") == col("node"))
        .groupBy("src")
        .agg(lit(None).alias("dst"), F.sum(col("share") * teleport_prob).alias("share"))
    )
    return to_real_nodes.unionByName(to_virtual_node)
