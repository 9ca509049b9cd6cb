"""Operators on half-open intervals stored in the integer columns ``start`` (inclusive) and ``end`` (exclusive)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, when

from deskline.functions.clock import floor_to_unit


def split_into_slots(intervals: DataFrame, width: int) -> DataFrame:
    """Split non-empty intervals at every multiple of ``width``, adding each slot's start as ``slot``."""
    start = col("start")
    end = col("end")
    slot = col("slot")
    slots = sequence(floor_to_unit(start, width), end - 1, lit(width))
    return intervals.withColumn("slot", explode(slots)).withColumns(
        {"start": greatest(start, slot), "end": least(end, slot + width)}
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int = 0,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart, summing the ``sum_cols`` columns.

    Each key's intervals are sorted in a single task, so the keys should include a time slot.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_opens", when(col("start") <= previous_max_end + max_gap, 0).otherwise(1)
        )
        .withColumn("_run", F.sum("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .drop("_run")
    )


def concurrency_deltas(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the net ``change`` in the number of open intervals per key and ``instant``."""
    boundaries = "inline(array(struct(start AS instant, 1 AS change), struct(end AS instant, -1 AS change)))"
    return (
        intervals.selectExpr(*keys, boundaries)
        .groupBy(*keys, "instant")
        .agg(F.sum("change").alias("change"))
    )


def max_concurrency(
    intervals: DataFrame, keys: Sequence[str], slot_width: int
) -> DataFrame:
    """Return the maximum number of concurrent intervals per key, as ``overlap``.

    The running count is computed within each time slot and then offset by the totals of earlier slots,
    so a hot key is spread over as many tasks as it has slots.
    """
    slot_window = Window.partitionBy(*keys, "slot").orderBy("instant")
    slots = (
        concurrency_deltas(intervals, keys)
        .withColumn("slot", floor_to_unit(col("instant"), slot_width))
        .withColumn("level", F.sum("change").over(slot_window))
        .groupBy(*keys, "slot")
        .agg(F.sum("change").alias("change"), F.max("level").alias("level"))
    )
    initial_level = F.sum("change").over(
        Window.partitionBy(*keys).orderBy("slot")
    ) - col("change")
    levels = slots.withColumn("level", initial_level + col("level"))
    return levels.groupBy(*keys).agg(F.max("level").alias("overlap"))
