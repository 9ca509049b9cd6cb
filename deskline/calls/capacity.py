"""Line and agent capacity metrics. Calls are split into hourly or daily slots to bound the sort size per task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, pmod, sqrt, struct, when

from deskline.calls.agents import filter_by_agent_device
from deskline.calls.legs import CONNECT, DISCONNECT, ORIGINATION
from deskline.functions.clock import (
    DAY,
    HOUR,
    seconds_to_date,
    floor_to_unit,
    seconds_to_timestamp,
)
from deskline.functions.queueing import required_agents
from deskline.operators.intervals import (
    concurrency_deltas,
    merge_intervals,
    split_into_slots,
)
from deskline.settings import CALL_RULES, CallRules

_WEEK = 7 * DAY


def count_hourly_calls(calls: DataFrame) -> DataFrame:
    """Count calls per ``hour`` (its start in local epoch seconds). Hours with no calls are omitted."""
    return calls.groupBy(floor_to_unit(col("call_second"), HOUR).alias("hour")).agg(
        count("*").alias("calls")
    )


def _intervals_until_disconnect(
    legs: DataFrame, start_col: str, rules: CallRules
) -> DataFrame:
    """Convert legs to local-time intervals from ``start_col`` to disconnect, keeping valid ones under a day long."""
    start, end = col(start_col), col(DISCONNECT)
    return legs.filter((start > 0) & (end - start).between(1, DAY - 1)).withColumns(
        {
            "start": start + rules.utc_offset_seconds,
            "end": end + rules.utc_offset_seconds,
        }
    )


def compute_peak_concurrency(
    legs: DataFrame, rules: CallRules = CALL_RULES
) -> DataFrame:
    """Compute each hour's peak number of concurrent legs, when it was first reached, and total leg seconds."""
    intervals = (
        _intervals_until_disconnect(legs, ORIGINATION, rules)
        .select("pkid", "start", "end")
        .distinct()
    )
    event_time = col("instant")
    concurrency = col("level")
    slot_offset = event_time - col("slot")
    return (
        concurrency_deltas(split_into_slots(intervals, HOUR), ["slot"])
        .withColumn(
            "level",
            F.sum("change").over(Window.partitionBy("slot").orderBy(event_time)),
        )
        .groupBy("slot")
        .agg(
            F.max(concurrency).alias("peak"),
            seconds_to_timestamp(
                max_by(event_time, struct(concurrency, -event_time))
            ).alias("peak_at"),
            F.sum(-col("change") * slot_offset).alias("leg_seconds"),
        )
        .select(
            seconds_to_timestamp(col("slot")).alias("hour_start"),
            "peak",
            "peak_at",
            "leg_seconds",
        )
    )


def compute_busy_time(
    legs: DataFrame, roster: DataFrame, rules: CallRules = CALL_RULES
) -> DataFrame:
    """Merge overlapping talk intervals and return their total duration, count and maximum per agent device and day."""
    device_intervals = _intervals_until_disconnect(legs, CONNECT, rules).selectExpr(
        "explode(array(origdevicename, destdevicename)) AS device", "start", "end"
    )
    longest_per_start = (
        split_into_slots(
            filter_by_agent_device(device_intervals, roster, "device"), DAY
        )
        .groupBy("device", "slot", "start")
        .agg(F.max("end").alias("end"))
    )
    duration = col("end") - col("start")
    return (
        merge_intervals(longest_per_start, ["device", "slot"])
        .groupBy("device", "slot")
        .agg(
            F.sum(duration).alias("busy_seconds"),
            count("*").alias("n_stretches"),
            F.max(duration).alias("longest_seconds"),
        )
        .withColumn("slot", seconds_to_date(col("slot")))
        .withColumnRenamed("slot", "call_day")
    )


def detect_volume_spikes(
    ivr: DataFrame, lookback_weeks: int = 4, z_threshold: float = 3
) -> DataFrame:
    """Flag hours whose call count is over ``z_threshold`` standard deviations above that hour's mean in prior weeks.

    Assumes Poisson arrivals, so the standard deviation is the square root of the mean.
    """
    hour, baseline = col("hour"), col("baseline")
    baseline_window = (
        Window.partitionBy(pmod(hour, _WEEK))
        .orderBy(hour)
        .rangeBetween(-lookback_weeks * _WEEK, -_WEEK)
    )
    is_spike = baseline.isNotNull() & (
        col("calls") - baseline > sqrt(baseline) * z_threshold
    )
    return (
        count_hourly_calls(ivr)
        .withColumn("baseline", avg("calls").over(baseline_window))
        .select(
            seconds_to_timestamp(hour).alias("hour_start"),
            "calls",
            baseline,
            is_spike.alias("is_spike"),
        )
    )


def estimate_staffing(
    inbound: DataFrame, answer_seconds: int = 20, target_service_level: float = 0.8
) -> DataFrame:
    """Estimate each hour's offered load in erlangs and the agents needed to meet ``target_service_level``.

    Mean talk time is computed across all hours, using an unpartitioned window over just one row per hour.
    """
    talk_seconds = when(col("answered"), col("talk_seconds"))
    hourly_stats = inbound.groupBy(
        floor_to_unit(col("call_second"), HOUR).alias("hour")
    ).agg(
        count("*").alias("offered"),
        F.sum(talk_seconds).alias("talk_total"),
        count(talk_seconds).alias("talks"),
    )
    handle_seconds = col("handle_seconds")
    return (
        hourly_stats.selectExpr(
            "*",
            "try_divide(sum(talk_total) OVER (), sum(talks) OVER ()) AS handle_seconds",
        )
        .filter(handle_seconds.isNotNull())
        .withColumn("erlangs", col("offered") * handle_seconds / HOUR)
        .withColumn(
            "needed",
            required_agents(
                col("erlangs"), handle_seconds, answer_seconds, target_service_level
            ),
        )
        .withColumn("hour_start", seconds_to_timestamp(col("hour")))
        .select(
            "hour_start", "offered", "erlangs", "needed.agents", "needed.service_level"
        )
    )
