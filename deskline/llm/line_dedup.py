"""Corpus-wide removal of duplicate and near-duplicate lines, using an exact set-similarity join."""

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from deskline.llm import ragged
from deskline.llm.batches import Columns
from deskline.llm.expressions import column, let
from deskline.llm.line_signatures import JaccardFilters, compute_line_signatures
from deskline.llm.sorted_pages import Page, PagedSelfJoin
from deskline.llm.sparse_join import sparse_join
from deskline.operators.joins import broadcast_if_small
from deskline.workspace import materialize

_DOCUMENT_KEY = ["doc", "variant"]
_LINE_KEY = [*_DOCUMENT_KEY, "line"]
_EARLIER_LINE_KEY = [f"earlier_{name}" for name in _LINE_KEY]
_ENTRY_COLUMNS = [*_LINE_KEY, "key", "position", "size", "low_bits", "high_bits"]
_CANDIDATES_SCHEMA = ", ".join(
    f"{name} long" for name in (*_ENTRY_COLUMNS, "n_candidates", *_EARLIER_LINE_KEY)
)
_PAIR_BATCH_SIZE = 1 << 17
_INT64_MAX = np.iinfo(np.int64).max


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    page_rows: int = 8192,
) -> DataFrame:
    """Remove every line whose token set has a Jaccard similarity of at least ``threshold`` to an earlier line's.

    Lines are split on line feeds; tokens are split on ASCII whitespace and compared exactly. Lines are ordered by the
    integer ``id_col`` and then by position, and a removed line still counts as an earlier line. Returns every row with
    the remaining lines as its text, and adds or replaces the ``n_lines`` and ``n_removed_lines`` columns.

    Blank lines are always kept, and a null text stays null, with 0 lines. Null ids sort last. Different texts with the
    same id are ordered by hash; rows with the same id and text are treated as one document and get the same result.

    The join avoids enumerating all pairs in a cluster of similar lines. Identical token sets are deduplicated to their
    first occurrence, and each remaining line is verified against its closest candidate first. Its other candidates are
    checked only if that one fails. ``page_rows`` bounds the work per step and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    filters = JaccardFilters(Fraction(threshold).limit_denominator(10_000))
    keyed_docs = _with_document_keys(docs, id_col, text_col)
    texts = keyed_docs.drop("row")

    signatures = compute_line_signatures(texts, filters).groupBy(
        "digest", "size", "low_bits", "high_bits", "prefix"
    )
    distinct_lines = signatures.agg(F.min(struct(*_LINE_KEY)).alias("first"))
    distinct_lines = materialize(
        distinct_lines.select("first.*", "size", "low_bits", "high_bits", "prefix")
    )
    deduped_lines = distinct_lines.join(
        broadcast_if_small(
            _find_near_duplicate_lines(distinct_lines, texts, filters, page_rows)
        ),
        _LINE_KEY,
        "left_anti",
    )
    kept_by_doc = materialize(
        deduped_lines.groupBy(*_DOCUMENT_KEY).agg(collect_list("line").alias("kept"))
    )

    output_row = let(
        split("text", "\n"),
        partial(_row_with_kept_lines, text_col=text_col, names=docs.columns),
    )
    return keyed_docs.join(
        broadcast_if_small(kept_by_doc), _DOCUMENT_KEY, "left"
    ).select(inline(array(output_row)))


def _with_document_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add the document key. ``variant`` disambiguates duplicate ids; with unique ids it is constant to save space."""
    doc_id = coalesce(column(id_col).cast("long"), lit(_INT64_MAX))
    has_unique_ids = docs.groupBy(doc_id).count().filter(col("count") > 1).isEmpty()
    variant = lit(0).cast("long") if has_unique_ids else xxhash64(column(text_col))
    text = coalesce(column(text_col), lit(""))
    return docs.select(struct("*"), doc_id, variant, text).toDF(
        "row", *_DOCUMENT_KEY, "text"
    )


def _row_with_kept_lines(lines: Column, text_col: str, names: list[str]) -> Column:
    kept_indices = coalesce("kept", array())
    other_indices = array_except(sequence(lit(0), F.size(lines) - 1), kept_indices)
    blank_indices = F.filter(other_indices, lambda index: ~lines[index].rlike(r"\S"))
    has_text = col("row")[text_col].isNotNull()

    def build_row(indices: Column) -> Column:
        updates = {
            text_col.lower(): when(
                has_text,
                array_join(transform(indices, lambda index: lines[index]), "\n"),
            ),
            "n_lines": when(has_text, F.size(lines)).otherwise(0).cast("long"),
            "n_removed_lines": (F.size(lines) - F.size(indices)).cast("long"),
        }
        fields = [
            updates.pop(name.lower(), col("row")[name]).alias(name) for name in names
        ]
        return struct(*fields, *(value.alias(name) for name, value in updates.items()))

    return let(sort_array(concat(kept_indices, blank_indices)), build_row)


def _find_near_duplicate_lines(
    distinct_lines: DataFrame, texts: DataFrame, filters: JaccardFilters, page_rows: int
) -> DataFrame:
    """Return the keys of the distinct lines that are near-duplicates of an earlier line."""
    entries = distinct_lines.select(
        "*", posexplode("prefix").alias("position", "key")
    ).drop("prefix")
    self_join = PagedSelfJoin(
        # Packing token and size into one long preserves their sort order and enables radix sort.
        order=("shiftleft(bigint(key), 32) + size",),
        tie_breakers=("low_bits",),
        match=partial(_find_closest_candidates, filters=filters),
        result_ddl=_CANDIDATES_SCHEMA,
        summary=lambda run: [
            run["size"].min(),
            filters.largest_partner(run["size"], run["position"]).max(),
        ],
        may_match=lambda smaller, larger: larger[0] <= smaller[1],
        page_rows=page_rows,
    )
    candidates = materialize(self_join.run(entries))
    lines = _lookup_lines(candidates, texts)
    matched = _verify_candidates(candidates.filter("n_candidates > 0"), lines, filters)
    unresolved = candidates.filter("n_candidates > 1").join(
        broadcast_if_small(matched), _LINE_KEY, "left_anti"
    )
    unresolved = materialize(unresolved.select(*_ENTRY_COLUMNS))
    if unresolved.isEmpty():
        return matched
    return matched.union(
        _verify_candidates(
            _find_all_candidates(
                unresolved, candidates.select(*_ENTRY_COLUMNS), filters
            ),
            lines,
            filters,
        )
    )


def _find_closest_candidates(page: Page, filters: JaccardFilters) -> Columns:
    """Return each entry in a pair that passes all filters, with its count of earlier candidates and the closest one."""
    size, position = page["size"], page["position"]
    low = page["low_bits"].view(np.uint64)
    high = page["high_bits"].view(np.uint64)
    indices = np.arange(len(size))
    token_ids = np.cumsum(ragged.changes(page["key"]))
    upper_bounds = ragged.pack_pair_keys(
        token_ids, filters.largest_partner(size, position)
    )
    n_pairs = np.maximum(
        np.searchsorted(ragged.pack_pair_keys(token_ids, size), upper_bounds, "right")
        - indices
        - 1,
        0,
    )
    line_order = np.lexsort([page[name] for name in reversed(_LINE_KEY)])
    rank = np.empty_like(line_order)
    rank[line_order] = ragged.run_starts(
        np.any([ragged.changes(page[name][line_order]) for name in _LINE_KEY], axis=0)
    )

    n_candidates = np.zeros(len(size), np.int64)
    closest = np.full(len(size), _INT64_MAX)
    is_paired = np.zeros(len(size), bool)
    for batch in ragged.bounded_slices(n_pairs, _PAIR_BATCH_SIZE):
        left = np.repeat(indices[batch], n_pairs[batch])
        right = ragged.concat_ranges(indices[batch] + 1, n_pairs[batch])
        distances = np.bitwise_count(low[left] ^ low[right]) + np.bitwise_count(
            high[left] ^ high[right]
        )
        passing = np.flatnonzero(filters.allows(distances, size[left], size[right]))
        left = left[passing]
        right = right[passing]
        distances = distances[passing]
        passing = filters.enough(
            size[right] - position[right], size[left], size[right]
        ) & (rank[left] != rank[right])
        later = np.where(rank[left] > rank[right], left, right)[passing]
        is_paired[left[passing]] = is_paired[right[passing]] = True
        n_candidates += np.bincount(later, minlength=len(size))
        np.minimum.at(
            closest,
            later,
            ragged.pack_pair_keys(distances, np.minimum(rank[left], rank[right]))[
                passing
            ],
        )

    earlier = line_order[np.where(n_candidates, closest & 0xFFFFFFFF, rank)[is_paired]]
    return {
        **{name: page[name][is_paired] for name in _ENTRY_COLUMNS},
        **{f"earlier_{name}": page[name][earlier] for name in _LINE_KEY},
        "n_candidates": n_candidates[is_paired],
    }


def _find_all_candidates(
    probes: DataFrame, entries: DataFrame, filters: JaccardFilters
) -> DataFrame:
    """Join each probe to every earlier line that shares its prefix token and passes all filters."""
    size = col("size").cast("long")
    earlier_size = col("earlier_size").cast("long")
    max_overlap = least(size - col("position"), earlier_size - col("earlier_position"))
    distance = expr(
        "bit_count(low_bits ^ earlier_low_bits) + bit_count(high_bits ^ earlier_high_bits)"
    )
    return (
        entries.toDF(*(f"earlier_{name}" for name in entries.columns))
        .join(broadcast_if_small(probes), col("key") == col("earlier_key"))
        .filter(
            filters.enough(max_overlap, size, earlier_size)
            & filters.allows(distance, size, earlier_size)
        )
        .filter(array(*_EARLIER_LINE_KEY) < array(*_LINE_KEY))
    )


def _lookup_lines(line_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``content`` of each distinct line key."""
    indices_by_doc = materialize(
        line_keys.groupBy(*_DOCUMENT_KEY).agg(collect_set("line").alias("wanted"))
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda index: struct(index.alias("line"), lines[index].alias("content")),
        )

    joined = sparse_join(texts, indices_by_doc, _DOCUMENT_KEY)
    return materialize(
        joined.select(*_DOCUMENT_KEY, inline(let(split("text", "\n"), select_lines)))
    )


def _verify_candidates(
    candidates: DataFrame, lines: DataFrame, filters: JaccardFilters
) -> DataFrame:
    """Return the later line's key for each candidate pair whose exact Jaccard similarity meets the threshold."""
    pairs = candidates.select(*_LINE_KEY, *_EARLIER_LINE_KEY).distinct()
    left, right = (
        array_distinct(regexp_extract_all(name, lit(r"\S+"), 0))
        for name in ("content", "earlier")
    )
    sizes = (
        F.size(tokens).cast("long")
        for tokens in (array_intersect("one", "other"), "one", "other")
    )
    return materialize(
        pairs.join(lines, _LINE_KEY)
        .join(lines.toDF(*_EARLIER_LINE_KEY, "earlier"), _EARLIER_LINE_KEY)
        .select(
            *_LINE_KEY, inline(array(struct(left.alias("one"), right.alias("other"))))
        )
        .filter(filters.enough(*sizes))
        .select(*_LINE_KEY)
    )
