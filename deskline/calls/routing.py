"""Analyses of call routing through the IVR menu and between extensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    isnotnull,
    length,
    lit,
    nullifzero,
    sort_array,
    struct,
    when,
)

from deskline.calls.agents import with_roster_counts
from deskline.calls.legs import (
    CALL_ID,
    CONNECT,
    DISCONNECT,
    ORIGINATION,
    filter_identified_legs,
)
from deskline.functions.calls import is_menu_device
from deskline.functions.clock import HOUR, seconds_to_date, floor_div
from deskline.operators.graph import page_rank
from deskline.settings import CALL_RULES, CallRules


def build_journeys(
    legs: DataFrame, roster: DataFrame, rules: CallRules = CALL_RULES
) -> DataFrame:
    """Return one row per call with its distinct leg count, device route and time to reach an agent.

    Legs are aggregated by call and hour, then by call, to mitigate skew. If a faulty exchange assigns one ID to
    many legs, that hot key is spread across tasks and only its route strings are collected in a single task.
    """
    device = col("destdevicename")
    is_agent = isnotnull("destdevicename_listings")
    leg = struct(
        ORIGINATION,
        coalesce(device, lit("?")).alias("device"),
        CONNECT,
        DISCONNECT,
        is_agent.alias("is_agent"),
    )
    hourly_aggregates = (
        with_roster_counts(filter_identified_legs(legs), roster, "destdevicename")
        .groupBy(*reversed(CALL_ID), floor_div(col(ORIGINATION), HOUR).alias("hour"))
        .agg(
            sort_array(collect_set(leg)).alias("legs"),
            count_if(is_menu_device(device, rules)).alias("menu_records"),
            F.min(nullifzero(ORIGINATION)).alias("started"),
            F.min(when(is_agent, nullifzero(CONNECT))).alias("picked_up"),
        )
        .selectExpr(
            "* EXCEPT (legs)",
            "size(legs) AS n_legs",
            "size(array_remove(legs.is_agent, false)) AS agent_legs",
            "struct(hour, array_join(legs.device, '>') AS route) AS stretch",
        )
    )
    calls = hourly_aggregates.groupBy(*reversed(CALL_ID)).agg(
        F.sum("n_legs").alias("n_legs"),
        array_join(sort_array(collect_list("stretch"))["route"], ">").alias("route"),
        (F.sum("menu_records") > 0).alias("via_menu"),
        F.sum("agent_legs").alias("agent_legs"),
        (F.min("picked_up") - F.min("started")).alias("seconds_to_agent"),
    )
    return calls.select(
        *CALL_ID, "n_legs", "route", "via_menu", "agent_legs", "seconds_to_agent"
    )


def build_menu_funnel(
    legs: DataFrame, roster: DataFrame, rules: CallRules = CALL_RULES
) -> DataFrame:
    """Count the calls that entered the IVR menu each day, by the furthest funnel stage reached.

    The call reports count legs, so a call that rings three agents produces three rows there. Here it counts
    once, on the date of its first menu leg.
    """
    is_menu_leg = is_menu_device(col("destdevicename"), rules) & (col(ORIGINATION) > 0)
    picked_up = col("picked_up")
    return (
        with_roster_counts(filter_identified_legs(legs), roster, "destdevicename")
        .groupBy(*CALL_ID)
        .agg(
            F.min(when(is_menu_leg, col(ORIGINATION) + rules.utc_offset_seconds)).alias(
                "entered"
            ),
            F.max(when(isnotnull("destdevicename_listings"), col(CONNECT) > 0)).alias(
                "picked_up"
            ),
        )
        .filter(isnotnull("entered"))
        .groupBy(seconds_to_date(col("entered")).alias("call_day"))
        .agg(
            count("*").alias("calls"),
            count_if(picked_up.isNull()).alias("ended_in_menu"),
            count_if(~picked_up).alias("unanswered"),
            count_if(picked_up).alias("answered"),
        )
    )


def compute_transfer_pagerank(
    legs: DataFrame,
    rules: CallRules = CALL_RULES,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return each extension's incoming and outgoing transfer counts and its PageRank in the transfer graph."""
    max_extension_length = rules.outside_number_length - 1
    transfers = (
        legs.selectExpr("lastredirectdn AS src", "finalcalledpartynumber AS dst")
        .filter(
            length("src").between(1, max_extension_length)
            & length("dst").between(1, max_extension_length)
        )
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    return page_rank(transfers, iterations, damping).toDF(
        "extension", "calls_in", "calls_out", "score"
    )
