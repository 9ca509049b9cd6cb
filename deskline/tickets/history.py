"""Ticket status history and time-in-status metrics, derived from the status change log."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from deskline.functions.clock import (
    HOUR,
    MICROS,
    MINUTE,
    timestamp_to_micros,
    start_of_day,
)
from deskline.operators.percentiles import exact_percentiles
from deskline.tickets.desk import CLOSED, SOLVED, Desk
from deskline.workspace import materialize

_MICROS_PER_HOUR = HOUR * MICROS


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Collapse each ticket's consecutive changes with the same ``new_status`` into one row per period.

    Changes are ordered by timestamp and then id; those with a null timestamp are dropped. Each period has a 1-based
    ``period_no``, ``status`` and ``valid_from``, plus ``valid_to`` and ``next_status`` from the next period, if any.
    Runs are detected per ticket and day, then merged across days using daily summaries, so no single task has to
    sort the full history of a hot ticket (e.g. one whose status a faulty script keeps toggling).
    """
    ticket_day_keys = ["tickets_id", "day"]
    intraday_window = Window.partitionBy(*ticket_day_keys).orderBy("changed_at", "id")
    run_start = struct("changed_at", "new_status")
    runs = (
        changes.filter(isnotnull("changed_at"))
        .select(
            "tickets_id",
            "id",
            "changed_at",
            "new_status",
            col("changed_at").cast("date").alias("day"),
        )
        .withColumn(
            "opens",
            ~col("new_status").eqNullSafe(lag("new_status").over(intraday_window)),
        )
        .filter("opens")
        .withColumns(
            {
                "number": row_number().over(intraday_window),
                "following": lead(run_start).over(intraday_window),
            }
        )
    )

    daily_window = Window.partitionBy("tickets_id").orderBy("day")
    later_days_window = (
        Window.partitionBy("tickets_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A day's first run does not start a new period if its status matches the previous day's last status.
    is_continuation = (
        col("first.new_status")
        .eqNullSafe(lag("last_status").over(daily_window))
        .cast("int")
    )
    first_new_period = when(col("carried") == 1, col("second")).otherwise(col("first"))
    daily_summaries = (
        runs.groupBy(*ticket_day_keys)
        .agg(
            count("*").alias("n_runs"),
            F.max(when(col("number") == 1, run_start)).alias("first"),
            F.max(when(col("number") == 2, run_start)).alias("second"),
            max_by("new_status", "number").alias("last_status"),
        )
        .withColumn("carried", is_continuation)
        .select(
            *ticket_day_keys,
            "carried",
            (
                F.sum(col("n_runs") - col("carried")).over(daily_window) - col("n_runs")
            ).alias("offset"),
            last(first_new_period, ignorenulls=True)
            .over(later_days_window)
            .alias("after_day"),
        )
    )
    next_period = coalesce("following", "after_day")
    return (
        runs.join(daily_summaries, ticket_day_keys)
        .filter(col("number") > col("carried"))
        .select(
            "tickets_id",
            (col("offset") + col("number")).alias("period_no"),
            col("new_status").alias("status"),
            col("changed_at").alias("valid_from"),
            next_period["changed_at"].alias("valid_to"),
            next_period["new_status"].alias("next_status"),
        )
    )


def time_in_status(desk: Desk, as_of: date) -> DataFrame:
    """Return period counts, durations in hours and reopenings per ticket class and status, up to ``as_of``.

    Ongoing periods count towards the total until ``as_of``, but are excluded from the mean and the 90th percentile.
    """
    periods = build_status_periods(
        desk.table("ticket_status_changes").filter(
            col("changed_at") < start_of_day(as_of)
        )
    )
    tickets = desk.tickets.selectExpr("id AS tickets_id", "itilcategories_id")
    durations = materialize(
        desk.with_class(periods.join(tickets, "tickets_id")).select(
            "categoria",
            "status",
            "tickets_id",
            isnull("valid_to").alias("ongoing"),
            (
                timestamp_to_micros(coalesce("valid_to", start_of_day(as_of)))
                - timestamp_to_micros(col("valid_from"))
            ).alias("micros"),
            (
                col("status").isin(SOLVED, CLOSED)
                & col("next_status").between(1, SOLVED - 1)
            ).alias("reopened"),
        )
    )
    group_keys = ["categoria", "status"]
    per_ticket = durations.groupBy(*group_keys, "tickets_id").agg(
        count("*").alias("n_stays"),
        count_if("ongoing").alias("n_ongoing"),
        (F.sum("micros") / _MICROS_PER_HOUR).alias("total_hours"),
        count_if("reopened").alias("n_reopenings"),
    )
    totals = per_ticket.groupBy(*group_keys).agg(
        count("*").alias("n_tickets"),
        *[
            F.sum(name).alias(name)
            for name in ("n_stays", "n_ongoing", "total_hours", "n_reopenings")
        ],
        (count_if(col("n_reopenings") > 0) / count("*")).alias("reopened_share"),
    )
    completed_stats = exact_percentiles(
        durations.filter("NOT ongoing"), group_keys, "micros", [90], MINUTE * MICROS
    )
    return totals.join(completed_stats, group_keys, "left").select(
        *group_keys,
        *("n_tickets", "n_stays", "n_ongoing", "total_hours"),
        *[
            (col(name) / _MICROS_PER_HOUR).alias(f"{name}_hours")
            for name in ("mean", "p90")
        ],
        *("n_reopenings", "reopened_share"),
    )
