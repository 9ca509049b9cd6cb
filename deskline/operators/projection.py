"""Helpers for selecting, ordering and renaming report columns."""

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Pairs of (source column, label), in output order.
ColumnMapping = Sequence[tuple[str, str]]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def plain_name(label: str) -> str:
    """The identifier for a display label: 'Desv de/Desv a' gives 'desv_de_desv_a'."""
    unaccented = "".join(
        c for c in unicodedata.normalize("NFD", label) if not unicodedata.combining(c)
    )
    return re.sub(r"\W+", "_", unaccented.lower()).strip("_")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, raising ``ValueError`` if any are missing."""
    available = set(df.columns)
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(f"unknown columns: {', '.join(missing)}")
    return df.selectExpr(*map(quoted, names))


def apply_mapping(df: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Select, order and rename columns according to ``mapping``."""
    source_cols, labels = zip(*mapping, strict=True)
    return select_columns(df, source_cols).toDF(*labels)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns from display labels to snake_case identifiers for downstream processing."""
    return df.toDF(*map(plain_name, df.columns))


def select_first_columns(df: DataFrame, count: int) -> DataFrame:
    return select_columns(df, df.columns[:count])
