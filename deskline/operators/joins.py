"""Join and set helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from deskline.workspace import materialize

# Session config key for the maximum size, in bytes, of a broadcast lookup table.
BROADCAST_LIMIT_KEY = "spark.deskline.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the underlying files. It is very large if the size is unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its estimated size is within the limit.

    A larger table, or one of unknown size, falls back to a shuffle join, where adaptive query
    execution splits skewed partitions.
    """
    return broadcast(rows) if fits_broadcast(rows) else rows


class SemiJoinFilter:
    """A set of join keys used to prefilter a much larger table before it is shuffled.

    Keys are stored as hashes, so nulls compare equal and a rare collision lets a non-matching row through.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._hash = xxhash64(*keys)
        self._hashes = materialize(
            rows.select(self._hash.alias("_key_hash")).distinct()
        )

    def select_from(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            broadcast_if_small(self._hashes),
            self._hash == col("_key_hash"),
            "left_semi",
        )


def filter_by_key_range(
    rows: DataFrame, key: str, other: DataFrame, other_key: str
) -> DataFrame:
    """Drop rows that are outside the join key range of ``other`` and therefore cannot match it.

    The predicate is pushed down to the Parquet scan. Because ids increase over time, joining one day of
    tickets reads about one day of a child table. The join result is correct for any id distribution.
    """
    min_key = other.agg(F.min(other_key)).scalar()
    max_key = other.agg(F.max(other_key)).scalar()
    return rows.filter(col(key).between(min_key, max_key))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def except_distinct(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in ``other``, treating nulls as equal.

    Only the part of ``other`` that can match is shuffled. Unlike an anti join, this deduplicates first.
    """
    other = SemiJoinFilter(rows, rows.columns).select_from(other)
    tagged = rows.withColumn("_seen", lit(False)).union(
        other.select(*rows.columns, lit(True))
    )
    grouped = tagged.groupBy(*rows.columns).agg(F.max("_seen").alias("_seen"))
    return grouped.filter(~col("_seen")).drop("_seen")
