"""Ticket volume reports by dimension, day, age and location."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    explode,
    expr,
    grouping_id,
    isnull,
    lit,
    posexplode_outer,
    sequence,
    split,
    struct,
    transform,
    trim,
    zeroifnull,
)

from deskline.functions.clock import start_of_day, format_month
from deskline.functions.text import first_match, path_prefixes
from deskline.functions.tickets import PATH_SEPARATOR
from deskline.operators.joins import union_by_name
from deskline.tickets.desk import (
    ActorType,
    Desk,
    is_unsolved,
    join_lookup,
    filter_opened_before,
)
from deskline.workspace import materialize

# Inclusive upper bound in days for each age band except the last.
_AGE_BANDS = ((7, "1-7"), (14, "8-14"), (29, "15-29"))
_OLDEST_BAND = "30+"


def volume_cube(desk: Desk) -> DataFrame:
    """Count tickets by month, class, source and status, including all subtotals.

    ``summed`` is the grouping ID: a bitmask of the dimensions a row is aggregated over (month 8, class 4,
    source 2, status 1). The cube runs on pre-aggregated counts to avoid expanding each ticket into 16 rows.
    """
    dimensions = ["open_month", "categoria", "fuente", "status"]
    base_counts = desk.tickets.groupBy(
        format_month(col("opendate")).alias("open_month"),
        "itilcategories_id",
        "requesttypes_id",
        "status",
    ).count()
    return (
        join_lookup(
            desk.with_class(base_counts),
            "requesttypes_id",
            desk.lookups("requesttype"),
            fuente=col("name"),
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("summed"), F.sum("count").alias("n_tickets")
        )
        .select("summed", *dimensions, "n_tickets")
    )


def daily_backlog(desk: Desk, as_of: date) -> DataFrame:
    """Count opened and closed tickets and the end-of-day backlog per class and calendar day before ``as_of``."""
    last_day = as_of - timedelta(1)
    unpivot_events_expr = """stack(2,
        date(opendate), 1, 0,
        if(closedate IS NULL, NULL, date(greatest(opendate, closedate))), 0, 1
    ) AS (report_day, n_opened, n_closed)"""
    totals = [zeroifnull(F.sum(name)).alias(name) for name in ("n_opened", "n_closed")]
    daily_counts = materialize(
        desk.with_class(filter_opened_before(desk.tickets, as_of))
        .selectExpr("categoria", unpivot_events_expr)
        .filter(col("report_day") <= last_day)
        .groupBy("report_day", "categoria")
        .agg(*totals)
    )
    # This unpartitioned window only processes one row per class.
    first_day = expr("min(min(report_day)) OVER () AS first_day")
    date_spine = (
        daily_counts.groupBy("categoria")
        .agg(first_day)
        .select(
            "categoria",
            explode(sequence("first_day", lit(last_day))).alias("report_day"),
        )
    )
    cumulative_window = Window.partitionBy("categoria").orderBy("report_day")
    return (
        union_by_name([daily_counts, date_spine])
        .groupBy("report_day", "categoria")
        .agg(*totals)
        .withColumn(
            "backlog", F.sum(col("n_opened") - col("n_closed")).over(cumulative_window)
        )
    )


def backlog_aging(desk: Desk, as_of: date, idle_days: int = 7) -> DataFrame:
    """Summarize unsolved tickets per class and age band: total, unassigned and idle counts, and the oldest ID."""

    def flag_ticket_ids(child_df: DataFrame, flag_column: str) -> DataFrame:
        return (
            child_df.select(col("tickets_id").alias("id"))
            .distinct()
            .withColumn(flag_column, lit(True))
        )

    is_recent = col("taskdate") >= start_of_day(as_of - timedelta(idle_days))
    age_days = date_diff(lit(as_of), col("opendate").cast("date"))
    age_band = first_match(
        [(age_days <= max_days, band) for max_days, band in _AGE_BANDS], _OLDEST_BAND
    )
    return (
        desk.with_class(filter_opened_before(desk.tickets.filter(is_unsolved()), as_of))
        .join(
            flag_ticket_ids(desk.actors(ActorType.ASSIGNEE), "assigned"), "id", "left"
        )
        .join(
            flag_ticket_ids(desk.table("ticket_tasks").filter(is_recent), "worked_on"),
            "id",
            "left",
        )
        .groupBy("categoria", age_band.alias("age_band"))
        .agg(
            count("*").alias("n_tickets"),
            count_if(isnull("assigned")).alias("n_unassigned"),
            count_if(isnull("worked_on")).alias("n_idle"),
            F.min(struct("opendate", "id"))["id"].alias("oldest_id"),
        )
    )


def location_rollup(desk: Desk) -> DataFrame:
    """Count tickets, unsolved tickets and distinct requesters at every level of the location hierarchy.

    Tickets without a valid location are grouped under ``place`` '' at depth 0. Tickets are pre-aggregated
    and requesters deduplicated per location before the rows are exploded to ancestor locations.
    """
    ticket_counts = desk.tickets.groupBy("locations_id").agg(
        count("*").alias("n_tickets"), count_if(is_unsolved()).alias("n_unsolved")
    )
    requesters = (
        desk.actors(ActorType.REQUESTER)
        .filter("users_id != 0")
        .join(desk.tickets, col("tickets_id") == col("id"))
        .select("locations_id", "users_id")
        .distinct()
    )
    segments = array_remove(
        transform(split("completename", PATH_SEPARATOR), lambda s: trim(s)), ""
    )
    location_paths = path_prefixes(segments, f" {PATH_SEPARATOR} ")
    per_location = union_by_name([ticket_counts, requesters])
    return (
        join_lookup(
            per_location,
            "locations_id",
            desk.table("desk_locations"),
            places=location_paths,
        )
        .select("*", posexplode_outer("places").alias("level", "path"))
        .groupBy(
            expr("coalesce(path, '') AS place"), expr("coalesce(level + 1, 0) AS depth")
        )
        .agg(
            F.sum("n_tickets").alias("n_tickets"),
            F.sum("n_unsolved").alias("n_unsolved"),
            count_distinct("users_id").alias("n_requesters"),
        )
    )
