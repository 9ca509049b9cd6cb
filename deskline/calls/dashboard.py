"""Call metrics for the dashboard. Each uses a single scan and pre-aggregates by time period before shuffling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    ceil,
    col,
    count,
    count_if,
    date_add,
    expr,
    greatest,
    grouping_id,
    isnotnull,
    rank,
    try_divide,
    when,
)

from deskline.calls.agents import join_agents
from deskline.calls.centre import REPORT_KINDS
from deskline.functions.calls import destination_class, switchboard_label
from deskline.functions.clock import (
    MINUTE,
    seconds_to_date,
    hour_of_day,
    iso_weekday,
    format_month,
)
from deskline.operators.joins import union_by_name
from deskline.settings import CALL_RULES, CallRules

_HOURS_PER_WEEK = 7 * 24


def _call_day() -> Column:
    return seconds_to_date(col("call_second")).alias("call_day")


def _sum_or_zero(name: str) -> Column:
    return expr(f"coalesce(sum({name}), 0) AS {name}")


def compute_inbound_daily_kpis(
    inbound: DataFrame, answer_seconds: int = 20
) -> DataFrame:
    """Compute daily offered, answered and abandoned call counts, service level, and mean ring and talk times."""
    is_answered = col("answered")
    ring_seconds = col("ring_seconds")
    return inbound.groupBy(_call_day()).agg(
        count("*").alias("offered"),
        count_if(is_answered).alias("answered"),
        count_if(~is_answered).alias("abandoned"),
        (count_if(is_answered & (ring_seconds <= answer_seconds)) / count("*")).alias(
            "service_level"
        ),
        avg(when(is_answered, ring_seconds)).alias("mean_ring_seconds"),
        avg(when(is_answered, col("talk_seconds"))).alias("mean_talk_seconds"),
    )


def count_calls_by_switchboard(
    inbound: DataFrame, rules: CallRules = CALL_RULES
) -> DataFrame:
    """Count answered and abandoned calls by day and dialled switchboard (empty string if none)."""
    switchboard = switchboard_label(col("originalcalledpartynumber"), rules).alias(
        "switchboard"
    )
    is_answered = col("answered")
    return inbound.groupBy(_call_day(), switchboard).agg(
        count_if(is_answered).alias("answered"),
        count_if(~is_answered).alias("abandoned"),
    )


def build_agent_scorecard(report_counts: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute each agent's daily answered, missed and outbound calls, talk time, and rank by calls handled.

    Calls are pre-aggregated by device, so only the aggregates are joined to the roster.
    """
    stack_expr = "stack(2, true, destdevicename, n_inbound, false, origdevicename, n_outbound) AS (inbound, device, n_rows)"
    device_stats = (
        report_counts.select("*", expr(stack_expr))
        .filter("n_rows > 0")
        .groupBy(_call_day(), "device", "inbound", "answered")
        .agg(count("*").alias("calls"), F.sum("talk_seconds").alias("talk_seconds"))
    )
    conditions = {
        "answered_in": "inbound AND answered",
        "missed_in": "inbound AND NOT answered",
        "made_out": "NOT inbound",
    }
    rank_window = Window.partitionBy("call_day").orderBy(
        expr("answered_in + made_out").desc()
    )
    return (
        join_agents(device_stats, roster, "device")
        .filter("anexo IS NOT NULL OR NOT inbound")
        .groupBy("call_day", "anexo", col("nombre_de_agente").alias("nombre_empleado"))
        .agg(
            *[
                expr(f"sum(if({cond}, calls, 0)) AS {name}")
                for name, cond in conditions.items()
            ],
            _sum_or_zero("talk_seconds"),
        )
        .withColumn("day_rank", rank().over(rank_window))
    )


def build_hourly_heatmap(report_counts: DataFrame) -> DataFrame:
    """Compute calls, abandoned calls and share of the report total by report, weekday and hour, filling gaps with 0."""
    count_cols = [f"n_{kind}" for kind in REPORT_KINDS]
    call_second = col("call_second")
    observed_cells = report_counts.groupBy(
        iso_weekday(seconds_to_date(call_second)).alias("weekday"),
        hour_of_day(call_second).alias("hour_of_day"),
        "answered",
    ).agg(
        *[
            F.sum(count_col).alias(kind)
            for count_col, kind in zip(count_cols, REPORT_KINDS, strict=True)
        ]
    )
    all_cells = report_counts.sparkSession.range(
        0, _HOURS_PER_WEEK, numPartitions=1
    ).selectExpr("int(id div 24) + 1 AS weekday", "int(id % 24) AS hour_of_day")
    return (
        union_by_name([observed_cells, all_cells])
        .unpivot(
            ["weekday", "hour_of_day", "answered"],
            list(REPORT_KINDS),
            "report",
            "calls",
        )
        .withColumn("abandoned", when(~col("answered"), col("calls")))
        .groupBy("report", "weekday", "hour_of_day")
        .agg(_sum_or_zero("calls"), _sum_or_zero("abandoned"))
        .withColumn(
            "share",
            try_divide("calls", F.sum("calls").over(Window.partitionBy("report"))),
        )
    )


def build_destination_rollup(
    outbound: DataFrame, rules: CallRules = CALL_RULES
) -> DataFrame:
    """Roll up calls, talk time and minutes (rounded up per call) by month, destination and extension.

    ``depth`` is the number of dimensions a row is grouped by, from 3 for detail rows to 0 for the grand total.
    """
    dimensions = ["call_month", "destination", "anexo"]
    measures = ["calls", "talk_seconds", "started_minutes"]
    base_agg = outbound.groupBy(
        format_month(seconds_to_date(col("call_second"))).alias("call_month"),
        destination_class(col("finalcalledpartynumberpartition"), rules).alias(
            "destination"
        ),
        "anexo",
    ).agg(
        count("*").alias("calls"),
        F.sum("talk_seconds").alias("talk_seconds"),
        F.sum(ceil(col("talk_seconds") / MINUTE)).alias("started_minutes"),
    )
    depth = (len(dimensions) - bit_count(grouping_id())).alias("depth")
    return (
        base_agg.rollup(*dimensions)
        .agg(depth, *map(_sum_or_zero, measures))
        .select("depth", *dimensions, *measures)
    )


def compute_channel_demand(report_counts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute tickets opened, calls per report and rolling 7-day totals for each day with activity."""
    count_cols = ["n_tickets", *[f"n_{kind}" for kind in REPORT_KINDS]]
    calls = report_counts.select(
        seconds_to_date(col("call_second")).alias("report_day"), *count_cols[1:]
    )
    opened_tickets = tickets.filter(isnotnull("opendate")).selectExpr(
        "date(opendate) AS report_day", "1 AS n_tickets"
    )
    daily_counts = (
        union_by_name([calls, opened_tickets])
        .groupBy("report_day")
        .agg(*map(_sum_or_zero, count_cols))
    )
    # Explode each day into itself and the next six days to compute the rolling 7-day totals.
    return (
        daily_counts.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy(date_add("report_day", "days_later").alias("report_day"))
        .agg(
            *[
                expr(f"sum({name}) FILTER (WHERE days_later = 0) AS {name}")
                for name in count_cols
            ],
            F.sum("n_tickets").alias("tickets_7d"),
            F.sum("n_inbound").alias("inbound_7d"),
        )
        .filter(greatest(*count_cols) > 0)
    )
