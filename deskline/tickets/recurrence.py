"""Detection of resubmitted tickets and assets with repeat faults."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, shiftright, struct, when

from deskline.functions.clock import HOUR, MICROS, timestamp_to_micros, floor_to_unit
from deskline.functions.text import normalize_email, normalize_title
from deskline.operators.intervals import max_concurrency
from deskline.operators.neighbours import with_previous_row
from deskline.tickets.desk import ActorType, Desk
from deskline.tickets.report import first_requesters
from deskline.workspace import materialize

_MICROS_PER_HOUR = HOUR * MICROS


def find_resubmissions(desk: Desk, within_hours: int = 48) -> DataFrame:
    """Return tickets opened within ``within_hours`` of the previous one with the same requester and title, and the gap.

    A walk-in account can submit the same title any number of times, even with one timestamp in a bulk import.
    To handle this skew, the previous ticket is looked up within id buckets, then within hours, then across hours.
    """
    opened = col("opened")
    email = when(col("requester_id") == 0, normalize_email(col("requester_email")))
    submissions = (
        desk.tickets.filter(isnotnull("opendate"))
        .select(
            "id",
            timestamp_to_micros(col("opendate")).alias("opened"),
            normalize_title(col("name")).alias("title"),
        )
        .join(first_requesters(desk.actors(ActorType.REQUESTER)), "id")
        .withColumn("requester_email", email)
        .filter("title != '' AND (requester_id != 0 OR requester_email != '')")
    )
    buckets = [
        struct(opened, shiftright("id", 20)),
        floor_to_unit(opened, _MICROS_PER_HOUR),
    ]
    return (
        with_previous_row(
            submissions,
            ["requester_id", "requester_email", "title"],
            ["opened", "id"],
            buckets,
        )
        .withColumn("gap", opened - col("previous.opened"))
        .filter(col("gap") <= within_hours * _MICROS_PER_HOUR)
        .selectExpr(
            "id", "previous.id AS previous_id", f"gap div {MICROS} AS gap_seconds"
        )
    )


def find_repeat_faults(
    desk: Desk, within_hours: int = 720, min_tickets: int = 3
) -> DataFrame:
    """Return the assets with at least ``min_tickets`` tickets opened within ``within_hours`` of each other.

    Each ticket is modelled as an interval of that length, so an asset's ``worst_run`` is its maximum interval overlap.
    """
    asset_keys = ["items_id", "itemtype"]
    opened = timestamp_to_micros(col("opendate"))
    faults = materialize(
        desk.table("ticket_items")
        .filter(isnotnull("itemtype"))
        .select(*asset_keys, "tickets_id")
        .distinct()
        .join(
            desk.tickets.filter(isnotnull("opendate")), col("tickets_id") == col("id")
        )
        .select(*asset_keys, "opendate")
    ).withColumns(
        {"start": opened, "end": opened + (within_hours * _MICROS_PER_HOUR + 1)}
    )
    asset_stats = faults.groupBy(*asset_keys).agg(
        count("*").alias("n_tickets"),
        F.min("opendate").alias("first_opened"),
        F.max("opendate").alias("last_opened"),
    )
    return (
        max_concurrency(faults, asset_keys, _MICROS_PER_HOUR)
        .filter(col("overlap") >= min_tickets)
        .join(asset_stats, asset_keys)
        .selectExpr(
            "itemtype",
            "items_id",
            "n_tickets",
            "overlap AS worst_run",
            "first_opened",
            "last_opened",
        )
    )
