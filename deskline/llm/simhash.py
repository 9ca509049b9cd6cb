"""Near-duplicate detection with 64-bit SimHash fingerprints and a Gray-order index."""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from deskline.llm import ragged
from deskline.llm.batches import Columns, with_text_metrics
from deskline.llm.expressions import column
from deskline.llm.gray_index import GrayIndex, gray_rank, root_diff_bits
from deskline.llm.sorted_pages import Page, PagedSelfJoin
from deskline.llm.sparse_join import sparse_join
from deskline.llm.texts import TextBuffer, WordSpans
from deskline.operators.graph import connected_components, update_roots
from deskline.operators.joins import broadcast_if_small
from deskline.workspace import materialize

_BITS = 64
_SEED = 42
_MAX_KEY_BLOCKS = 4


@dataclass(frozen=True)
class SimHashRules:
    """Near-duplicate matching settings. ``page_rows`` limits the index size per task and does not affect results."""

    shingle_words: int = 4
    max_distance: int = 4
    page_rows: int = 4096


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add a long ``fingerprint`` column with the SimHash of each full text, replacing any column of that name.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words`` words is joined with
    spaces and hashed with XXH64; a shorter text forms a single shingle. A bit is set if more than half of the hashes
    have it set, so ties give 0. Null texts and texts without words have fingerprint 0.
    """
    compute_metrics = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_text_metrics(
        docs, text_col, compute_metrics, "fingerprint long", slice_bytes=1 << 18
    )


def group_near_duplicates(
    docs: DataFrame,
    rules: SimHashRules = SimHashRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in
    the connected component. The search has no false negatives. Null and empty texts share fingerprint 0, which is
    matched like any other. Rows with duplicate or null ids are grouped by their texts; a group with only null ids has
    a null ``component_id``.
    """
    rows = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"))
    members = _assign_groups(rows, rules)
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("lowest"), count("*").alias("n_rows")
    )
    duplicate_groups = materialize(groups.filter(col("n_rows") > 1).drop("n_rows"))
    return members.join(broadcast_if_small(duplicate_groups), "group", "left").select(
        "doc_id", "fingerprint", coalesce("lowest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    rules: SimHashRules = SimHashRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group, with all its columns unchanged.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by a hash of the text and then by
    the row's JSON representation.
    """
    doc_id, text = column(id_col), column(text_col)
    row_key = struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text).alias("digest"),
    )
    rows = docs.select(
        row_key.alias("identity"), text.alias("text"), struct("*").alias("row")
    )
    members = _assign_groups(rows.drop("row"), rules)
    key_counts = members.groupBy("group", "identity").agg(count("*").alias("n_rows"))
    min_key = F.min(struct("identity", "n_rows")).alias("first")
    group_size = F.sum("n_rows").alias("size")
    canonical_keys = materialize(
        key_counts.groupBy("group").agg(min_key, group_size).filter("size > 1")
    )
    duplicates = members.join(broadcast_if_small(canonical_keys), "group")
    excluded = duplicates.filter("identity != first.identity OR first.n_rows > 1")
    unique_rows = sparse_join(
        rows,
        materialize(excluded.select("identity").distinct()),
        ["identity"],
        "left_anti",
    )

    tied_keys = canonical_keys.filter("first.n_rows > 1").select("first.identity")
    if tied_keys.isEmpty():
        return unique_rows.select("row.*")
    tied_rows = sparse_join(rows, tied_keys, ["identity"], "left_semi").groupBy(
        "identity"
    )
    deduplicated_ties = tied_rows.agg(min_by("row", to_json("row")).alias("row"))
    return unique_rows.select("row.*").union(deduplicated_ties.select("row.*"))


def build_fingerprint_edges(
    fingerprints: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Build edges (``src``, ``dst``) between distinct fingerprints with the same connectivity as an all-pairs search.

    Fingerprints within ``max_distance`` agree on whole blocks of bits, so each combination of blocks serves as a
    blocking key and only rows with equal keys are compared. Each index page emits a spanning forest instead of all
    its matching pairs.
    """
    masks = _build_key_masks(fingerprints.count(), rules)
    simhash = col("fingerprint")
    entries = fingerprints.select(simhash, gray_rank(simhash).alias("rank")).select(
        explode(
            array(*(xxhash64(lit(mask), simhash.bitwiseAND(mask)) for mask in masks))
        ).alias("key"),
        "*",
    )
    self_join = PagedSelfJoin(
        order=("key", "rank"),
        match=partial(_spanning_forest_edges, max_distance=rules.max_distance),
        result_ddl="src long, dst long",
        summary=lambda run: GrayIndex(run["key"], run["fingerprint"]).root(),
        may_match=lambda left, right: root_diff_bits(left, right) <= rules.max_distance,
        page_rows=rules.page_rows,
    )
    return self_join.run(entries)


def _assign_groups(rows: DataFrame, rules: SimHashRules) -> DataFrame:
    """Replace ``text`` with ``fingerprint`` and ``group``, the representative fingerprint of the row's component."""
    rows = materialize(with_fingerprints(rows, rules.shingle_words).drop("text"))
    edges = build_fingerprint_edges(
        materialize(rows.select("fingerprint").distinct()), rules
    )
    components = connected_components(edges).toDF("fingerprint", "group")
    labelled = rows.join(broadcast_if_small(components), "fingerprint", "left")
    return labelled.withColumn("group", coalesce("group", "fingerprint"))


def _build_key_masks(n_fingerprints: int, rules: SimHashRules) -> list[int]:
    """Build blocking-key masks such that, for any matching pair, at least one mask excludes all differing bits.

    The masks are wide enough that the rows of an average key fit comfortably in one page.
    """
    for key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        n_blocks = rules.max_distance + key_blocks
        if 4 * n_fingerprints <= rules.page_rows * 2 ** (_BITS * key_blocks / n_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, _BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _spanning_forest_edges(page: Page, max_distance: int) -> Columns:
    fingerprints = page["fingerprint"]
    roots = np.arange(len(fingerprints))
    for pairs in GrayIndex(page["key"], fingerprints).close_pairs(max_distance):
        roots = update_roots(roots, pairs)
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return {"src": fingerprints[roots[non_roots]], "dst": fingerprints[non_roots]}


def _compute_fingerprints(texts: TextBuffer, shingle_words: int) -> Columns:
    words = WordSpans(texts)
    tokens = words.spellings()
    normalized = np.insert(tokens.data, tokens.offsets[1:], ord(" ")).tobytes().lower()
    word_starts = tokens.offsets + np.arange(len(tokens) + 1)

    widths = np.minimum(words.counts, shingle_words)
    n_shingles = words.counts - widths + (widths > 0)
    first_word = ragged.concat_ranges(words.offsets[:-1], n_shingles)
    spans = zip(
        word_starts[first_word].tolist(),
        (word_starts[first_word + np.repeat(widths, n_shingles)] - 1).tolist(),
    )
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(
        b"".join([digest(normalized[start:end], _SEED) for start, end in spans]),
        np.uint8,
    )

    # Build a per-text histogram for each of the eight hash bytes, then derive the per-bit counts from it.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.int64
    )
    bit_counts = [
        np.bincount(
            bin_offsets + hashes[byte_index::8], minlength=256 * len(texts)
        ).reshape(-1, 256)
        @ bits
        for byte_index in range(8)
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return {"fingerprint": np.packbits(majority).view(">i8").astype(np.int64)}
