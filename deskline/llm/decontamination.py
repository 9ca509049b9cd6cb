"""Detect exact and near copies of benchmark items in training documents using rare n-gram seeds and local alignment."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    shiftright,
    size,
    struct,
    xxhash64,
)

from deskline.llm import ragged
from deskline.llm.alignment import align
from deskline.llm.batches import Columns, flat_map_texts, with_text_metrics
from deskline.llm.expressions import column, sanitize_text
from deskline.llm.sparse_join import sparse_join
from deskline.llm.texts import (
    CharacterClassifier,
    TextBuffer,
    WordSpans,
    is_word_character,
)
from deskline.operators.joins import broadcast_if_small
from deskline.workspace import materialize

# Cap the seed filter at 2**27 bits (16 MB).
_MAX_FILTER_BITS = 27
_MATCH_COLUMNS = ("n_items", "item_id", "item_words", "score", "start_word", "end_word")


@dataclass(frozen=True)
class ContaminationRules:
    """Match thresholds and candidate generation settings.

    The score threshold is ``item_share`` of the item's word count, with a floor of ``min_score``, below which chance
    matches are common, and a cap of ``max_score``, so that excerpts of long items match. Two-word seeds find every
    qualifying alignment, regardless of ``min_seeds``. Longer seeds are cheaper, but miss heavily edited copies.
    """

    item_share: float = 0.3
    min_score: int = 8
    max_score: int = 13
    seed_words: int = 2
    min_seeds: int = 3


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document, flagging whether it contains any of the ``items`` (integer ``item_id``, ``text``).

    Words are lowercased runs of letters, marks and digits. Returns ``doc_id``, ``contaminated``, ``n_items`` and, for
    the best alignment, ``item_id``, ``score``, ``similarity`` (score per item word) and the document's word range
    ``start_word`` to ``end_word`` (exclusive); these are null for a clean document. Ties go to the lowest item and start.

    Null and empty texts are clean. Items with identical words are deduplicated to their lowest id, and items shorter
    than ``min_score`` words never match. Rows with duplicate or null ids are kept and evaluated on their own text.
    """
    texts = docs.select(
        _document_key(id_col, text_col), sanitize_text(text_col).alias("text")
    )
    doc_keys, matches_df = _find_matches(texts, items, rules)
    return doc_keys.join(broadcast_if_small(matches_df), "doc", "left").select(
        col("doc.id").alias("doc_id"),
        col("score").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        "score",
        (col("score") / col("item_words")).alias("similarity"),
        "start_word",
        "end_word",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_contamination` reports as clean, with all columns unchanged."""
    keyed_df = docs.select(
        _document_key(id_col, text_col),
        sanitize_text(text_col).alias("text"),
        struct("*").alias("row"),
    )
    _, matches_df = _find_matches(keyed_df.drop("row"), items, rules)
    return sparse_join(keyed_df, matches_df.select("doc"), ["doc"], "left_anti").select(
        "row.*"
    )


def _document_key(id_col: str, text_col: str) -> Column:
    return struct(
        column(id_col).alias("id"), xxhash64(column(text_col)).alias("digest")
    ).alias("doc")


def _find_matches(
    texts: DataFrame, items: DataFrame, rules: ContaminationRules
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of all documents and the best match for each contaminated document."""
    items = materialize(_prepare_items(items, rules))
    hits = materialize(_find_seed_hits(texts, _build_seed_filter(items), rules))
    passages = _find_candidate_passages(
        hits, materialize(_select_rare_seeds(items, hits, rules))
    )
    candidate = struct(
        "item_id",
        "words",
        "needed",
        "start",
        (col("start") + 2 * col("reach")).alias("end"),
    )
    candidates = materialize(
        passages.join(broadcast_if_small(items), "item")
        .groupBy("doc")
        .agg(collect_list(candidate).alias("passages"))
    )
    ddl = ", ".join(
        [
            f"doc {texts.schema['doc'].dataType.simpleString()}",
            *(f"{name} long" for name in _MATCH_COLUMNS),
        ]
    )
    matches_df = flat_map_texts(
        sparse_join(texts, candidates, ["doc"]), _find_best_alignments, ddl
    )
    return hits.select("doc"), materialize(matches_df.distinct())


@cache
def _word_character_classes() -> CharacterClassifier:
    return CharacterClassifier(is_word_character)


def _hash_words(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    lowercased = texts.lower()
    words = WordSpans(
        lowercased, _word_character_classes().of(lowercased.data).view(bool)
    )
    return words.hashes(), words.offsets


def _prepare_items(items: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Compute each item's word hashes, seeds, score threshold (``needed``) and maximum span in words (``reach``)."""

    def hash_words_and_seeds(texts: TextBuffer) -> Columns:
        words, offsets = _hash_words(texts)
        seed_offsets, seeds = ragged.ngram_hashes(words, offsets, rules.seed_words)
        return {
            "words": pa.ListArray.from_arrays(offsets, words.view(np.int64)),
            "seeds": pa.ListArray.from_arrays(seed_offsets, seeds.view(np.int64)),
        }

    n_words = size("words")
    threshold = least(
        greatest(F.round(n_words * rules.item_share), lit(rules.min_score)),
        lit(rules.max_score),
    )
    return (
        with_text_metrics(
            items.select("item_id", "text"),
            "text",
            hash_words_and_seeds,
            "words array<long>, seeds array<long>",
        )
        .groupBy("words", "seeds")
        .agg(F.min("item_id").cast("long").alias("item_id"))
        .withColumns({"item": xxhash64("words"), "needed": threshold.cast("int")})
        .withColumn("reach", 2 * n_words - col("needed"))
        .filter(n_words >= col("needed"))
    )


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    """Build a size-limited bitset indexed by the low bits of each seed. The later join removes false positives."""
    seeds = items.select(explode("seeds").alias("seed"))
    n_cells = 1 << min(seeds.count().bit_length() + 2, _MAX_FILTER_BITS - 6)
    seeds_by_cell = seeds.groupBy(
        shiftright("seed", 6).bitwiseAND(n_cells - 1).alias("cell")
    )
    cell_masks = seeds_by_cell.agg(
        expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits")
    ).toArrow()
    bitset = np.zeros(n_cells, np.int64)
    bitset[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitset


def _find_seed_hits(
    texts: DataFrame, seed_filter: np.ndarray, rules: ContaminationRules
) -> DataFrame:
    """Return each document's n-grams that pass the seed filter, with their positions."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(seed_filter)

    def probe_filter(text_buffer: TextBuffer) -> Columns:
        offsets, ngrams = ragged.ngram_hashes(
            *_hash_words(text_buffer), rules.seed_words
        )
        ngrams = ngrams.view(np.int64)
        bitset = broadcast_filter.value
        hit_indices = np.flatnonzero(
            (bitset[(ngrams >> 6) & (len(bitset) - 1)] >> (ngrams & 63)) & 1
        )
        hit_offsets = np.searchsorted(hit_indices, offsets)
        positions = hit_indices - offsets[ragged.segment_ids(hit_offsets)]
        return {
            "seed": pa.ListArray.from_arrays(hit_offsets, ngrams[hit_indices]),
            "position": pa.ListArray.from_arrays(
                hit_offsets, positions.astype(np.int32)
            ),
        }

    return with_text_metrics(
        texts, "text", probe_filter, "seed array<long>, position array<int>", 1 << 18
    ).drop("text")


def _select_rare_seeds(
    items: DataFrame, hits: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return each item's seeds, excluding the most frequent in the corpus, and how many a passage must contain.

    Each edit costs one point and breaks one run of matches, so an alignment with score s keeps at least s - 1 bigrams
    intact. The number of frequent seeds dropped is the amount by which that bound exceeds ``min_seeds``.
    """
    seed_counts = materialize(
        hits.select(explode("seed").alias("seed")).groupBy("seed").count()
    )
    n_intact_seeds = greatest(
        floor((col("needed") - 1) / max(rules.seed_words - 1, 1)), lit(1)
    )
    min_seeds = least(n_intact_seeds, lit(rules.min_seeds))
    return (
        items.select("item", "needed", "reach", explode("seeds").alias("seed"))
        .join(broadcast_if_small(seed_counts), "seed")
        .withColumn(
            "commonness",
            row_number().over(
                Window.partitionBy("item").orderBy(desc("count"), "seed")
            ),
        )
        .filter(col("commonness") > n_intact_seeds - min_seeds)
        .select("seed", "item", "reach", min_seeds.alias("min_seeds"))
        .distinct()
    )


def _find_candidate_passages(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return passages with enough of an item's seeds. Passages overlap by half, so every alignment fits within one."""
    start = col("position") - col("position") % col("reach")
    return (
        hits.select("doc", "position", posexplode("seed").alias("number", "seed"))
        .select("doc", "seed", col("position")[col("number")].alias("position"))
        .join(broadcast_if_small(seeds), "seed")
        .select(
            "doc",
            "item",
            "min_seeds",
            explode(array(start, start - col("reach"))).alias("start"),
        )
        .filter(col("start") >= 0)
        .groupBy("doc", "item", "start", "min_seeds")
        .count()
        .filter(col("count") >= col("min_seeds"))
    )


def _find_best_alignments(batch: pa.RecordBatch, texts: TextBuffer) -> Columns:
    hashes, offsets = _hash_words(texts)
    contaminated_indices, results = [], []
    for doc_index, passages in enumerate(batch["passages"]):
        words = hashes[offsets[doc_index] : offsets[doc_index + 1]].view(np.int64)
        matches, matched_items = [], set()
        for item_id, item_words, threshold, start, end in map(
            dict.values, passages.as_py()
        ):
            if alignment := align(np.array(item_words), words[start:end], threshold):
                matches.append(
                    (
                        item_id,
                        len(item_words),
                        alignment.score,
                        start + alignment.start,
                        start + alignment.end,
                    )
                )
                matched_items.add(tuple(item_words))
        if matches:
            contaminated_indices.append(doc_index)
            results.append(
                (
                    len(matched_items),
                    *min(
                        matches, key=lambda match: (-match[2], match[0] is None, match)
                    ),
                )
            )
    columns = {
        name: [result[col_index] for result in results]
        for col_index, name in enumerate(_MATCH_COLUMNS)
    }
    return {
        "doc": batch["doc"].take(np.array(contaminated_indices, np.int64)),
        **columns,
    }
