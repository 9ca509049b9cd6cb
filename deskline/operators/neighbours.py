"""Lag and as-of lookups that avoid sorting all of a key's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from deskline.functions.clock import floor_div


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    buckets: Sequence[Column],
) -> DataFrame:
    """Add ``previous``: a struct of the ``order_cols`` of the preceding row with the same key, or null.

    This is a skew-safe ``lag``. ``order_cols`` must be unique within a key. ``buckets`` lists expressions,
    from fine to coarse, that split the sort order into contiguous ranges. Interior rows are resolved
    within their bucket; only its first and last rows are compared with other buckets at the next level.
    """
    sort_key = struct(*order_cols)
    is_resolved = col("_settled")
    bucket_window = Window.partitionBy(*keys, "_block", "_alone").orderBy(*order_cols)
    previous_key = lag(sort_key).over(bucket_window)
    next_key = lead(sort_key).over(bucket_window)

    df = df.withColumns({"previous": lit(None), "_settled": lit(False)})
    for bucket in [*buckets, lit(0)]:
        df = df.withColumns(
            {"_block": bucket, "_alone": when(is_resolved, sort_key)}
        ).withColumns(
            {
                "previous": coalesce("previous", previous_key),
                "_settled": is_resolved
                | (previous_key.isNotNull() & next_key.isNotNull()),
            }
        )
    return df.drop("_settled", "_block", "_alone")


def with_nearest_events(
    timeline: DataFrame,
    key: str,
    time_col: str,
    event_cols: Sequence[str],
    tolerance: int,
    *,
    forward: bool,
    inclusive: bool,
) -> DataFrame:
    """Perform an as-of lookup on a timeline that has one row per key and whole second.

    Each of ``event_cols`` is non-null where that event occurred. It is replaced by a struct of the
    ``time`` and ``value`` of the nearest such event at most ``tolerance`` seconds later (``forward``)
    or earlier, or by null if there is none. ``inclusive`` allows a match at the row's own timestamp.

    Time is bucketed into slots of ``tolerance`` seconds and events are replicated to the adjacent slot,
    so no task sorts more than ``2 * tolerance`` rows per key and no self-join is needed.
    """
    position = -col(time_col) if forward else col(time_col)
    row_slot = floor_div(position, tolerance)
    is_event = greatest(lit(False), *[isnotnull(name) for name in event_cols])
    slots = when(is_event, array(row_slot, row_slot + 1)).otherwise(array(row_slot))
    preceding_window = (
        Window.partitionBy(key, "_slot")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )

    def find_nearest_event(name: str) -> Column:
        event = when(
            isnotnull(name),
            struct(col(time_col).alias("time"), col(name).alias("value")),
        )
        return last(event, ignorenulls=True).over(preceding_window)

    def apply_tolerance(name: str) -> Column:
        return when(F.abs(col(name)["time"] - col(time_col)) <= tolerance, col(name))

    return (
        timeline.select("*", position.alias("_position"), explode(slots).alias("_slot"))
        .withColumns({name: find_nearest_event(name) for name in event_cols})
        .filter(col("_slot") == row_slot)
        .withColumns({name: apply_tolerance(name) for name in event_cols})
        .drop("_position", "_slot")
    )
