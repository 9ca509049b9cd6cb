"""Exact percentiles for groups that are too large to sort or fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, lit, struct, when

from deskline.functions.clock import floor_to_unit
from deskline.operators.joins import broadcast_if_small
from deskline.workspace import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    bin_width: int,
) -> DataFrame:
    """Compute ``n``, ``mean`` and a ``p<percent>`` column for each percentile of an integer column, per group.

    Uses the nearest-rank method: the smallest value whose cumulative share reaches the percentile. The
    first pass builds a histogram to find each percentile's bin and rank; the second ranks only the
    values in those bins. Both passes shuffle counts, never raw rows. Null values are ignored.
    """
    binned = df.filter(isnotnull(value_col)).select(
        struct(*keys).alias("group"),
        col(value_col).alias("value"),
        floor_to_unit(col(value_col), bin_width).alias("bin"),
    )
    count = col("count")
    cumulative_count = col("through")
    rank = col("rank")
    contains_rank = (cumulative_count - count < rank) & (rank <= cumulative_count)

    group_window = Window.partitionBy("group")
    target_bins = (
        binned.groupBy("group", "bin")
        .agg(
            F.count("*").alias("count"),
            F.sum(col("value").cast("double")).alias("total"),
        )
        .withColumns(
            {
                "through": F.sum(count).over(group_window.orderBy("bin")),
                "n": F.sum(count).over(group_window),
                "total": F.sum("total").over(group_window),
            }
        )
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn("rank", expr("greatest((n * percent + 99) div 100, 1)"))
        .filter(contains_rank)
        .selectExpr(
            "group",
            "bin",
            "n",
            "total / n AS mean",
            "percent",
            "rank - through + count AS rank",
        )
    )
    return (
        binned.join(broadcast_if_small(materialize(target_bins)), ["group", "bin"])
        .groupBy("group", "n", "mean", "percent", "rank", "value")
        .count()
        .withColumn(
            "through",
            F.sum(count).over(Window.partitionBy("group", "percent").orderBy("value")),
        )
        .filter(contains_rank)
        .groupBy("group", "n", "mean")
        .agg(
            *[
                F.max(when(col("percent") == p, col("value"))).alias(f"p{p}")
                for p in percents
            ]
        )
        .select("group.*", "n", "mean", *[f"p{p}" for p in percents])
    )
