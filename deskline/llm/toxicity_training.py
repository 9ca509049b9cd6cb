"""Train a toxicity model's lexicon, false-positive allowlist and weights on labelled documents."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, posexplode, sqrt, xxhash64

from deskline.llm import ragged
from deskline.llm.batches import Columns, flat_map_texts, with_text_metrics
from deskline.llm.expressions import column, sanitize_text
from deskline.llm.lexicon import NO_MATCH, STEM_WILDCARD, Lexicon
from deskline.llm.logistic import fit_logistic
from deskline.llm.texts import TextBuffer, WordSpans
from deskline.llm.toxicity import EncodedWords, ToxicityModel
from deskline.operators.joins import broadcast_if_small
from deskline.workspace import materialize

_STEM_LENGTHS = range(3, 9)
_SHINGLE_WORDS, _SKETCH_SIZE = 5, 4
# Cap the term frequency per document, since further occurrences add no evidence about the term.
_MAX_USES_PER_DOCUMENT = 4
_TERM_COUNT_COLUMNS = ("uses", "toxic_uses", "toxic_docs")


@dataclass(frozen=True)
class TrainingLimits:
    """``max_rows`` caps the number of labelled documents, sampled by id hash. The other fields limit model size."""

    max_rows: int = 10_000
    max_terms: int = 2_000
    max_harmless_words: int = 100_000
    min_toxic_documents: int = 3


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel | None = None,
    limits: TrainingLimits = TrainingLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Extend ``base_model`` (the seed model by default) by training on ``labels`` (``id_col``, ``toxic`` 0 or 1).

    Words and stems that occur almost exclusively in toxic documents are added to the lexicon. Fuzzy matches found in
    non-toxic documents are allowlisted, and then the weights are fitted. Near-duplicate documents are deduplicated
    first, since the rare words of a frequently copied toxic text would otherwise all appear toxic.

    Rows with a null id or label are ignored, and an id with both labels is treated as toxic. Null texts are treated
    as empty. ``base_model`` is returned unchanged unless both classes are present.
    """
    model = base_model or ToxicityModel()
    texts = docs.select(column(id_col), sanitize_text(text_col)).toDF("doc_id", "text")
    valid_labels = (
        labels.select(column(id_col), col("toxic").cast("boolean"))
        .toDF("doc_id", "toxic")
        .dropna()
    )
    sample = _sample_deduplicated_docs(texts, valid_labels, limits)
    word_counts = dict(sample.groupBy("toxic").sum("n_words").collect())
    if not (word_counts.get(True) and word_counts.get(False)):
        return model
    learned_terms = _select_toxic_terms(
        sample, word_counts[True] / sum(word_counts.values()), limits
    )
    model = replace(model, lexicon=Lexicon([*model.lexicon.terms, *learned_terms]))
    model = replace(
        model,
        harmless=model.harmless
        | _find_false_positives(sample.filter("NOT toxic"), model.lexicon, limits),
    )
    return replace(model, weights=_fit_weights(sample, model))


def _sample_deduplicated_docs(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits
) -> DataFrame:
    """Sample labelled documents, dropping any that shares a MinHash value with an earlier one in row-hash order."""

    def compute_sketch(texts: TextBuffer) -> Columns:
        words = WordSpans(texts)
        offsets, shingles = ragged.ngram_hashes(
            words.hashes(), words.offsets, _SHINGLE_WORDS
        )
        permutations = (
            ragged.mix64(shingles + np.uint64(seed)) for seed in range(_SKETCH_SIZE)
        )
        minhash = np.column_stack(
            [
                ragged.segment_reduce(np.minimum, perm, offsets, np.uint64)
                for perm in permutations
            ]
        )
        minhash = np.where(minhash == 0, texts.hashes()[:, None], minhash)
        return {"n_words": words.counts, "sketch": minhash.view(np.int64).tolist()}

    ordered_labels = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
    )
    labelled = docs.join(
        broadcast_if_small(materialize(ordered_labels.limit(limits.max_rows))), "doc_id"
    )
    sketched = with_text_metrics(
        labelled.dropDuplicates(),
        "text",
        compute_sketch,
        "n_words long, sketch array<long>",
    )
    sketched = materialize(sketched.withColumn("row", xxhash64("doc_id", "text")))
    first_rows = (
        sketched.select("row", posexplode("sketch"))
        .groupBy("pos", "col")
        .agg(F.min("row").alias("row"))
    )
    unique_rows = materialize(
        first_rows.groupBy("row").count().filter(col("count") == _SKETCH_SIZE)
    )
    return sketched.join(broadcast_if_small(unique_rows), "row", "left_semi").select(
        "toxic", "n_words", "text"
    )


def _count_term_occurrences(batch: pa.RecordBatch, texts: TextBuffer) -> Columns:
    """Count total occurrences, occurrences in toxic documents, and toxic documents per word and stem in a slice."""
    words = EncodedWords(texts)
    vocab = words.vocabulary.to_strings()
    labels = batch["toxic"].to_numpy(zero_copy_only=False)
    lengths = words.vocabulary.code_point_counts()[words.numbers]
    row_ids = ragged.segment_ids(words.offsets)
    variants = [
        (vocab, 1),
        *(
            (pc.utf8_replace_slice(vocab, n, 1 << 31, STEM_WILDCARD), n)
            for n in _STEM_LENGTHS
        ),
    ]
    tables = []
    for word_forms, min_length in variants:
        term_ids, terms = TextBuffer.of(word_forms).numbered()
        occurrences = ragged.pack_pair_keys(term_ids[words.numbers], row_ids)[
            lengths >= min_length
        ]
        pairs, counts = np.unique(occurrences, return_counts=True)
        term_id, is_toxic, counts = (
            pairs >> 32,
            labels[pairs & 0xFFFFFFFF],
            np.minimum(counts, _MAX_USES_PER_DOCUMENT),
        )
        sums = [
            np.bincount(term_id, values, len(terms))
            for values in (counts, counts * is_toxic, is_toxic)
        ]
        tables.append(
            pa.table(
                [terms.to_strings(), *sums], ["term", *_TERM_COUNT_COLUMNS]
            ).filter(sums[0] > 0)
        )
    table = pa.concat_tables(tables)
    return {name: table[name].combine_chunks() for name in table.column_names}


def _select_toxic_terms(
    sample: DataFrame, base_rate: float, limits: TrainingLimits
) -> list[str]:
    """Select terms whose toxic rate has a lower confidence bound at least halfway from ``base_rate`` to 1.

    ``base_rate`` is the toxic rate over all words. When a stem covers another term, only the higher-ranked is kept.
    """
    ddl = ", ".join(
        ["term string", *(f"{name} double" for name in _TERM_COUNT_COLUMNS)]
    )
    counts = flat_map_texts(sample, _count_term_occurrences, ddl, slice_bytes=2 << 20)
    totals = counts.groupBy("term").sum().toDF(*counts.columns)
    n_total = col("uses")
    n_toxic = col("toxic_uses")
    term = col("term")
    # Lower bound of the Wilson score interval with z = 2.
    lower_bound = (
        n_toxic + 2 - 2 * sqrt(n_toxic * (n_total - n_toxic) / n_total + 1)
    ) / (n_total + 4)
    eligible = totals.filter(
        (col("toxic_docs") >= limits.min_toxic_documents)
        & (lower_bound >= (1 + base_rate) / 2)
    )
    ranked = eligible.orderBy(
        2 * n_total - 3 * n_toxic, term.endswith(STEM_WILDCARD), -F.length(term), term
    )
    terms, excluded_stems = set(), set()
    for (candidate,) in ranked.select("term").take(limits.max_terms):
        bare_term = candidate.removesuffix(STEM_WILDCARD)
        stems = {bare_term[:length] + STEM_WILDCARD for length in _STEM_LENGTHS}
        if candidate not in excluded_stems and not stems & terms:
            terms.add(candidate)
            excluded_stems |= stems
    return sorted(terms)


def _find_false_positives(
    non_toxic_docs: DataFrame, lexicon: Lexicon, limits: TrainingLimits
) -> frozenset[str]:
    def count_fuzzy_matches(_: pa.RecordBatch, texts: TextBuffer) -> Columns:
        words = EncodedWords(texts)
        edits = lexicon.edits(words.vocabulary)
        is_fuzzy = (edits > 0) & (edits < NO_MATCH)
        return {
            "word": words.vocabulary.to_strings().filter(is_fuzzy),
            "uses": np.bincount(words.numbers)[is_fuzzy],
        }

    matches = flat_map_texts(
        non_toxic_docs, count_fuzzy_matches, "word string, uses long"
    )
    totals = matches.groupBy("word").agg(F.sum("uses").alias("n"))
    return frozenset(
        row.word
        for row in totals.orderBy(desc("n"), "word").take(limits.max_harmless_words)
    )


def _fit_weights(sample: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    train_df = with_text_metrics(
        sample,
        "text",
        lambda texts: {"x": model.features(texts).tolist()},
        "x array<double>",
    )
    features, labels = map(
        np.array, zip(*sorted(train_df.select("x", "toxic").collect()))
    )
    return tuple(
        fit_logistic(
            features,
            labels * 1.0,
            np.ones(len(labels)),
            np.array(model.weights),
            ridge=1.0,
        ).tolist()
    )
