"""Hourly call volume forecasting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, pmod, when, zeroifnull

from deskline.calls.capacity import count_hourly_calls
from deskline.functions.clock import DAY, HOUR, date_to_seconds, seconds_to_timestamp
from deskline.operators.joins import union_by_name


def forecast_hourly_calls(
    calls: DataFrame, start_date: date, days: int, weeks_of_history: int
) -> DataFrame:
    """Return hourly ``actual`` and ``forecast`` call counts for ``days`` days from ``start_date``.

    The forecast is the median of the same hour of the week over the weeks before ``start_date``, with
    empty hours counted as 0. Unlike the mean, the median is robust to outage spikes and holiday dips.
    """
    history_start = date_to_seconds(start_date - timedelta(weeks=weeks_of_history))
    start = date_to_seconds(start_date)
    end = date_to_seconds(start_date + timedelta(days))
    all_hours = calls.sparkSession.range(
        history_start, end, HOUR, numPartitions=1
    ).toDF("hour")
    hourly_counts = count_hourly_calls(
        calls.filter(col("call_second").between(history_start, end - 1))
    )

    hour = col("hour")
    hour_of_week_window = Window.partitionBy(pmod(hour, 7 * DAY))
    return (
        union_by_name([hourly_counts, all_hours])
        .groupBy(hour)
        .agg(zeroifnull(F.sum("calls")).alias("actual"))
        .withColumn(
            "forecast",
            median(when(hour < start, col("actual"))).over(hour_of_week_window),
        )
        .filter(hour >= start)
        .select(seconds_to_timestamp(hour).alias("hour_start"), "actual", "forecast")
    )
