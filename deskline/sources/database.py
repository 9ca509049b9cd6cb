"""Read from the help desk's relational database over JDBC."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StringType, StructField, StructType

_KEY_RANGES_PER_READER = 16


@dataclass(frozen=True)
class Database:
    """A JDBC URL with connection properties such as ``user``, ``password`` and ``driver``."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_file(cls, path: str) -> "Database":
        """Load the ``url`` and connection properties from a JSON file, keeping passwords off the command line."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(settings.pop("url"), settings)

    def read_query(self, spark: SparkSession, query: str) -> DataFrame:
        """Run a query in the database and read the result over a single connection."""
        return (
            spark.read.format("jdbc")
            .options(url=self.url, query=query, **self._options())
            .load()
        )

    def read_table(
        self, spark: SparkSession, table: str, key: str = "id", readers: int = 8
    ) -> DataFrame:
        """Read a table over up to ``readers`` parallel connections, range-partitioned on an integer key.

        Filters and column pruning are pushed down to the database. The first and last ranges are unbounded, so
        every row is read exactly once regardless of the boundaries.
        """
        bounds = self.key_boundaries(spark, table, key, readers)
        predicates = None
        if bounds:
            inner_predicates = [
                f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
            ]
            predicates = [
                f"{key} < {bounds[0]} OR {key} IS NULL",
                *inner_predicates,
                f"{key} >= {bounds[-1]}",
            ]
        df = spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )
        return df.toDF(*map(str.lower, df.columns))

    def key_boundaries(
        self, spark: SparkSession, table: str, key: str, readers: int
    ) -> list[int]:
        """Compute key boundaries that split a table into partitions with roughly equal row counts.

        Equal-width ranges would send nearly all rows to one reader if the ids have large gaps. Instead, the
        database computes a histogram of the key, and oversized buckets are split recursively.
        """

        def fetch_buckets(query: str) -> list[_KeyRange]:
            return [
                _KeyRange(*map(int, row))
                for row in self.read_query(spark, query).collect()
                if row[2]
            ]

        def split_bucket(bucket: _KeyRange) -> list[_KeyRange]:
            if bucket.rows <= rows_per_reader or bucket.low == bucket.high:
                return [bucket]
            width = (bucket.high - bucket.low) // (readers * _KEY_RANGES_PER_READER) + 1
            keys_query = (
                f"SELECT {key}, FLOOR({key} / {width}) AS key_cell FROM {table} "
                f"WHERE {key} BETWEEN {bucket.low} AND {bucket.high}"
            )
            sub_buckets = fetch_buckets(
                f"SELECT {aggregates} FROM ({keys_query}) keyed GROUP BY key_cell"
            )
            return [
                leaf
                for sub_bucket in sorted(sub_buckets)
                for leaf in split_bucket(sub_bucket)
            ]

        aggregates = (
            f"MIN({key}) AS low_key, MAX({key}) AS high_key, COUNT({key}) AS n_keys"
        )
        table_stats = fetch_buckets(f"SELECT {aggregates} FROM {table}")
        if not table_stats:
            return []
        rows_per_reader = table_stats[0].rows / readers
        boundaries, cumulative_rows = [], 0
        for bucket in split_bucket(table_stats[0]):
            if cumulative_rows >= rows_per_reader * (len(boundaries) + 1):
                boundaries.append(bucket.low)
            cumulative_rows += bucket.rows
        return boundaries

    def _options(self) -> dict[str, str]:
        return {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.properties}


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``df`` that ``schema`` declares and cast them to the declared types.

    String columns are wrapped in a no-op expression to block predicate pushdown, because database comparisons may
    ignore case or trailing spaces. Filters on numeric and timestamp columns are still pushed down.
    """

    def cast_column(column: StructField) -> Column:
        value = col(column.name).cast(column.dataType)
        return (
            concat(value, lit("")) if column.dataType == StringType() else value
        ).alias(column.name)

    return df.select(
        *[cast_column(column) for column in schema if column.name in df.columns]
    )


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int
