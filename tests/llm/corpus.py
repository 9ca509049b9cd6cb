"""Helpers for building small test corpora. All texts are synthetic, and the unusual ones are intentional."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deskline.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00 \x1f",
    "Ünï çödé 😀\u00a0\u3000漢字",
    "a\n\na\r\n a\x0b\x0cb\n",
    "y" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents_with_ids(spark, enumerate(texts))


def create_documents_with_ids(
    spark: SparkSession, rows: Iterable[Sequence]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(2)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, plus one with a dot in its name."""
    return df.withColumns({name: lit("mine") for name in (*names, "odd.name")})


def count_shuffled_text_rows(df: DataFrame) -> int:
    """Execute ``df`` and count shuffle records written by exchanges with a top-level or nested ``text`` field."""

    def count_records(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return count_records(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return count_records(plan.plan())
        child_records = sum(
            count_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )
        shuffles_text = (
            plan.nodeName() == "Exchange"
            and "text:string" in plan.schema().catalogString()
        )
        return child_records + (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_text
            else 0
        )

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
