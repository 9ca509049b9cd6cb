"""Jobs that run each operator on a full table. The data directory holds one ``<table>.parquet`` per table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from deskline.llm.chat_format import (
    format_flat_conversations,
    extract_loss_text,
    parse_turns,
)
from deskline.llm.decontamination import find_contamination
from deskline.llm.html_extraction import extract_main_text, train_block_weights
from deskline.llm.line_dedup import dedup_lines
from deskline.llm.piece_coding import PieceModel, encode_texts
from deskline.llm.quality import evaluate_quality
from deskline.llm.simhash import group_near_duplicates
from deskline.llm.token_counts import ByteBpe, count_tokens
from deskline.llm.toxicity import score_toxicity
from deskline.llm.toxicity_training import train_toxicity_model
from deskline.llm.url_filter import UrlRule, filter_urls
from deskline.sources.storage import StoragePath
from deskline.sources.tables import table_path

# Explicit allow/block rules by domain and path. They also provide training labels for classifying unmatched URLs.
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the character-level models."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode back to the original text."""
    model = PieceModel.of(
        _resolve_tokenizer_path(
            docs.sparkSession, model_path, "piece_bpe_32k.model"
        ).read_bytes()
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encode_texts(docs, model).select(
        "doc_id", "token_ids", n_tokens, "round_trip"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Run :func:`encode_and_verify` on all documents."""
    return encode_and_verify(_texts(spark, data_dir), model_path)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score all documents for toxicity. A third are marked ``held_out`` and their labels are excluded from training."""
    docs = _texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    scored = score_toxicity(docs, train_toxicity_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the first document of its near-duplicate group."""
    groups = group_near_duplicates(_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality filter."""
    leading_cols = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    return evaluate_quality(_texts(spark, data_dir)).select(
        *leading_cols, "repeated_fraction", "longest_repeat"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that duplicate an earlier line in the corpus."""
    return dedup_lines(_texts(spark, data_dir))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    context_tokens: int = 512,
) -> DataFrame:
    """Count each document's bytes and BPE tokens, and flag documents that exceed the context window."""
    tokenizer = ByteBpe.from_json(
        _resolve_tokenizer_path(spark, tokenizer_path, "byte_bpe_50k.json").read_text()
    )
    token_counts = count_tokens(_texts(spark, data_dir), tokenizer).drop("text")
    return token_counts.withColumn("over_limit", col("n_tokens") > context_tokens)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length, using a block classifier trained on the same pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_block_weights(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and report the best match for each."""
    return find_contamination(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format flat conversations, then parse and hash the output so that it can be validated against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_chars`` and ``loss_sha256``
    cover the text under the loss mask.
    """
    formatted = format_flat_conversations(turns)
    text = col("text")
    parsed = formatted.withColumns(
        {"turns": parse_turns(text), "loss": extract_loss_text(text, col("loss_spans"))}
    )
    turn_strings = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        col("tree_id").alias("conv_id"),
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(turn_strings, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(text).cast("long").alias("formatted_chars"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _resolve_tokenizer_path(
    spark: SparkSession, path: str | None, default_name: str
) -> StoragePath:
    """Return ``path`` if given, otherwise ``default_name`` in the local directory ``$TOKENIZER_DIR``."""
    return StoragePath(
        spark,
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{default_name}",
    )
