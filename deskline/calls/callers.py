"""Caller behaviour analytics. The data may be heavily skewed towards a single number, such as a switchboard."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    day,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    product,
    row_number,
    when,
    zeroifnull,
)

from deskline.calls.legs import CALL_ID
from deskline.functions.clock import (
    DAY,
    seconds_to_date,
    format_month,
    date_to_seconds,
    seconds_to_timestamp,
)
from deskline.functions.text import first_match
from deskline.operators.neighbours import with_nearest_events


def rank_top_callers(ivr: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's ``top_n`` callers by call count, with their active days and share of the month's calls.

    Grouping sets compute the monthly total in the same scan, as an extra row that ranks first. Each
    task keeps only its local top rows before the ranking shuffle.
    """
    call_day = seconds_to_date(col("call_second"))
    calls = ivr.select(
        format_month(call_day).alias("call_month"), "number", day(call_day).alias("day")
    )
    call_counts = calls.groupingSets(
        [["call_month", "number"], ["call_month"]], "call_month", "number"
    ).agg(
        count("*").alias("calls"),
        expr("bit_count(bit_or(shiftleft(1L, day))) AS active_days"),
    )
    month_window = Window.partitionBy("call_month")
    return (
        call_counts.withColumn(
            "row", row_number().over(month_window.orderBy(desc("calls"), "number"))
        )
        .filter(col("row") <= top_n + 1)
        .withColumn("share", col("calls") / F.max("calls").over(month_window))
        .filter(col("row") > 1)
        .selectExpr(
            "call_month",
            "row - 1 AS place",
            "number AS num_origen",
            "calls",
            "active_days",
            "share",
        )
    )


def find_callbacks(report_counts: DataFrame, within_seconds: int = DAY) -> DataFrame:
    """For each abandoned inbound call, find the next callback and answered redial within ``within_seconds``."""
    stack_expr = """stack(2,
        callingpartynumber, n_inbound, NOT answered, answered, false,
        finalcalledpartynumber, n_outbound, false, false, true
    ) AS (numero, n_rows, missed, got_through, called_back)"""
    contact_cols = ["called_back", "got_through"]
    timeline = (
        report_counts.selectExpr("call_second", stack_expr)
        .filter("n_rows > 0")
        .groupBy("numero", "call_second")
        .agg(
            F.max("missed").alias("missed"),
            *[when(F.max(name), True).alias(name) for name in contact_cols],
        )
    )
    missed_calls = with_nearest_events(
        timeline,
        "numero",
        "call_second",
        contact_cols,
        within_seconds,
        forward=True,
        inclusive=False,
    ).filter("missed")
    contact_times = {name: col(f"{name}.time") for name in contact_cols}
    earliest_time = least(*contact_times.values())
    return missed_calls.select(
        "numero",
        seconds_to_timestamp(col("call_second")).alias("missed_at"),
        *[
            seconds_to_timestamp(time).alias(f"{name}_at")
            for name, time in contact_times.items()
        ],
        first_match(
            [(time == earliest_time, name) for name, time in contact_times.items()],
            "lost",
        ).alias("outcome"),
    )


def compute_first_call_resolution(
    inbound: DataFrame, as_of: date, within_seconds: int = DAY
) -> DataFrame:
    """Compute daily first-call resolution before ``as_of``: the share of answered calls with no repeat call.

    Legs with the same caller and call id count as one call, timed from the earliest leg, so a transfer is not a
    repeat call. Legs without an id are deduplicated by caller and time and count as separate calls. A call whose
    ``within_seconds`` window is still open at ``as_of`` is ``pending`` and excluded from the share. Withheld
    numbers are excluded because their callers cannot be distinguished.
    """
    call_second = col("call_second")
    cutoff = date_to_seconds(as_of)
    is_missing_id = greatest(*map(isnull, CALL_ID.values()))
    timeline = (
        inbound.filter(col("number").rlike("[0-9]") & (call_second < cutoff))
        .groupBy(
            "number",
            *CALL_ID.values(),
            when(is_missing_id, call_second).alias("own_second"),
        )
        .agg(
            F.min(call_second).alias("call_second"), F.max("answered").alias("answered")
        )
        .groupBy("number", "call_second")
        .agg(count_if("answered").alias("calls"), lit(True).alias("next_call"))
    )
    answered_calls = with_nearest_events(
        timeline,
        "number",
        "call_second",
        ["next_call"],
        within_seconds,
        forward=True,
        inclusive=False,
    ).filter("calls > 0")
    is_pending = call_second + within_seconds >= cutoff
    outcomes = {
        "answered": lit(True),
        "rang_again": ~is_pending & isnotnull("next_call"),
        "pending": is_pending,
    }
    return (
        answered_calls.groupBy(seconds_to_date(call_second).alias("call_day"))
        .agg(
            *[
                F.sum(when(cond, col("calls")).otherwise(0)).alias(name)
                for name, cond in outcomes.items()
            ]
        )
        .withColumn(
            "resolved_share", expr("1 - try_divide(rang_again, answered - pending)")
        )
    )


def estimate_patience_curve(inbound: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of callers still waiting after each ring time.

    Answered calls are right-censored: they leave the risk set without counting as abandoned.
    Ring times are whole seconds under a day, so the unpartitioned windows cover at most 86,400 rows.
    """
    wait_counts = (
        inbound.filter(isnotnull("ring_seconds"))
        .groupBy(col("ring_seconds").alias("wait_seconds"))
        .agg(count("*").alias("n_ended"), count_if(~col("answered")).alias("n_gave_up"))
    )
    n_at_risk = (
        F.sum("n_ended").over(Window.orderBy(desc("wait_seconds"))).alias("n_waiting")
    )
    survival_prob = product(expr("1 - n_gave_up / n_waiting")).over(
        Window.orderBy("wait_seconds")
    )
    return wait_counts.select("wait_seconds", n_at_risk, "n_gave_up").withColumn(
        "still_waiting", survival_prob
    )


def build_caller_profiles(inbound: DataFrame) -> DataFrame:
    """Compute each caller's call count, abandonment rate and mean talk time of answered calls (0 if none)."""
    is_answered = col("answered")
    return inbound.groupBy(col("number").alias("numero")).agg(
        count("*").alias("calls"),
        (count_if(~is_answered) / count("*")).alias("abandoned_share"),
        zeroifnull(avg(when(is_answered, col("talk_seconds")))).alias(
            "mean_talk_seconds"
        ),
    )
