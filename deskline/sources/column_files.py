"""Read column lists and column mappings from text files, so reports can be reconfigured without code changes."""

import csv

from pyspark.sql import SparkSession

from deskline.operators.projection import ColumnMapping, plain_name
from deskline.sources.storage import StoragePath


def _read_non_blank_lines(spark: SparkSession, path: str) -> list[str]:
    return [
        line
        for line in StoragePath(spark, path).read_text().splitlines()
        if line.strip()
    ]


def read_column_list(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read a file with one case-insensitive column name per line."""
    return tuple(map(plain_name, _read_non_blank_lines(spark, path)))


def read_column_mapping(spark: SparkSession, path: str) -> ColumnMapping:
    """A heading line, then one ``source,label`` pair per line."""
    pairs = list(csv.reader(_read_non_blank_lines(spark, path)[1:]))
    if not pairs or any(len(pair) != 2 for pair in pairs):
        raise ValueError(
            f"{path} must hold a heading and then one 'source,label' pair per line"
        )
    return tuple((plain_name(source), label) for source, label in pairs)
