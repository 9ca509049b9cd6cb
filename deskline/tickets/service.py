"""Help desk service metrics: response and resolution times, SLA/OLA compliance, workload and satisfaction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from deskline.functions.clock import (
    HOUR,
    MICROS,
    MINUTE,
    timestamp_to_micros,
    format_month,
    date_to_seconds,
)
from deskline.operators.joins import broadcast_if_small, union_by_name
from deskline.operators.percentiles import exact_percentiles
from deskline.tickets.desk import CLOSED, ActorType, Desk
from deskline.workspace import materialize

_MICROS_PER_HOUR = HOUR * MICROS


def _elapsed_hours_stats(
    tickets: DataFrame, end_col: str, desk: Desk, percentiles: tuple[int, ...]
) -> DataFrame:
    """Return the mean and exact percentiles of the hours from ``opendate`` to ``end_col``, per class and priority."""
    elapsed = timestamp_to_micros(col(end_col)) - timestamp_to_micros(col("opendate"))
    durations = desk.with_class(tickets).withColumn("micros", elapsed)
    metric_cols = ["mean", *[f"p{percentile}" for percentile in percentiles]]
    return exact_percentiles(
        durations, ["categoria", "priority"], "micros", percentiles, MINUTE * MICROS
    ).select(
        "categoria",
        "priority",
        col("n").alias("n_tickets"),
        *[
            (col(name) / _MICROS_PER_HOUR).alias(f"{name}_hours")
            for name in metric_cols
        ],
    )


def resolution_times(desk: Desk, percentiles: tuple[int, ...] = (50, 90)) -> DataFrame:
    """Return time-to-close statistics in hours for closed tickets, excluding those closed before their open date."""
    closed_tickets = desk.tickets.filter(col("status") == CLOSED).filter(
        "closedate >= opendate"
    )
    return _elapsed_hours_stats(closed_tickets, "closedate", desk, percentiles)


def response_times(desk: Desk, percentiles: tuple[int, ...] = (50, 90)) -> DataFrame:
    """Return time-to-first-task statistics in hours, ignoring tasks dated before the ticket opened."""
    ticket_cols = ["id", "opendate", "priority", "itilcategories_id"]
    first_tasks = (
        desk.tickets.join(
            desk.table("ticket_tasks").selectExpr("tickets_id AS id", "taskdate"), "id"
        )
        .filter("taskdate >= opendate")
        # Grouping by a struct key forces a separate shuffle, so Spark can still split skewed partitions in the join.
        .groupBy(struct(*ticket_cols).alias("ticket"))
        .agg(F.min("taskdate").alias("taskdate"))
        .select("ticket.*", "taskdate")
    )
    return _elapsed_hours_stats(materialize(first_tasks), "taskdate", desk, percentiles)


def level_compliance(desk: Desk, as_of: date) -> DataFrame:
    """Count met, breached (closed late or overdue) and pending tickets per service level and month opened."""
    service_levels = (
        union_by_name(desk.resolution_levels(kind) for kind in ("sla", "ola"))
        .filter(isnotnull("limit_hours"))
        .selectExpr("kind", "id AS level_id", "limit_hours")
    )
    deadline = (
        timestamp_to_micros(col("opendate")) + col("limit_hours") * _MICROS_PER_HOUR
    )
    is_met = timestamp_to_micros(col("closedate")) <= deadline
    is_pending = isnull("closedate") & (deadline >= date_to_seconds(as_of) * MICROS)
    return (
        desk.tickets.filter(isnotnull("opendate"))
        .selectExpr(
            "*", "stack(2, 'sla', slas_id_ttr, 'ola', olas_id_ttr) AS (kind, level_id)"
        )
        .join(broadcast_if_small(service_levels), ["kind", "level_id"])
        .groupBy("kind", "level_id", format_month(col("opendate")).alias("open_month"))
        .agg(
            count_if(is_met).alias("n_met"),
            (count("*") - count_if(is_met) - count_if(is_pending)).alias("n_breached"),
            count_if(is_pending).alias("n_pending"),
        )
        .withColumn("compliance", expr("try_divide(n_met, n_met + n_breached)"))
    )


def technician_workload(desk: Desk) -> DataFrame:
    """Return assigned tickets (by week opened) and logged tasks per technician and week. Weeks start on Monday."""
    assignments = (
        desk.actors(ActorType.ASSIGNEE)
        .select("tickets_id", "users_id")
        .distinct()
        .withColumn("is_task", lit(False))
    )
    tasks = desk.table("ticket_tasks").drop("id").withColumn("is_task", lit(True))
    is_task = col("is_task")
    weekly_totals = (
        union_by_name([assignments, tasks])
        .filter("users_id != 0")
        .join(desk.tickets, col("tickets_id") == col("id"))
        .withColumn(
            "week_start", expr("trunc(date(if(is_task, taskdate, opendate)), 'week')")
        )
        .filter(isnotnull("week_start"))
        .groupBy("users_id", "week_start")
        .agg(
            count_if(~is_task).alias("n_assigned"),
            count_if(is_task).alias("n_tasks"),
            zeroifnull(F.sum("actiontime")).alias("task_seconds"),
        )
    )
    return desk.with_user_name(weekly_totals, "users_id", "name").selectExpr(
        "users_id",
        "week_start",
        "trim(name) AS technician",
        "n_assigned",
        "n_tasks",
        "task_seconds",
    )


def satisfaction_summary(desk: Desk) -> DataFrame:
    """Return surveyed and scored ticket counts, the mean score and the share scoring 4 or 5, per class and source.

    If a ticket was surveyed more than once, its latest valid response is used.
    """
    is_valid = isnotnull("date_answered") & col("satisfaction").between(0, 5)
    latest_response = F.max(
        when(is_valid, struct("date_answered", "id", "satisfaction"))
    )
    scores = (
        desk.table("ticket_surveys")
        .groupBy("tickets_id")
        .agg(latest_response["satisfaction"].alias("score"))
    )
    return (
        desk.with_class(desk.tickets.join(scores, col("id") == col("tickets_id")))
        .groupBy("categoria", "requesttypes_id")
        .agg(
            count("*").alias("n_surveyed"),
            count("score").alias("n_scored"),
            avg("score").alias("mean_score"),
            avg((col("score") >= 4).cast("int")).alias("satisfied_share"),
        )
    )
