"""Record linkage for help desk data: identity resolution across accounts and call-to-ticket attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from deskline.functions.clock import (
    HOUR,
    MICROS,
    timestamp_to_micros,
    seconds_to_timestamp,
    floor_div,
)
from deskline.functions.text import normalize_email, normalize_phone
from deskline.operators.graph import connected_components
from deskline.operators.joins import broadcast_if_small, union_by_name
from deskline.operators.neighbours import with_nearest_events
from deskline.tickets.desk import ActorType, Desk, join_lookup
from deskline.workspace import materialize

_MIN_PHONE_LENGTH = 7


def cluster_identities(desk: Desk) -> DataFrame:
    """Cluster accounts by shared phone or email, and return each account with its cluster's minimum id and size.

    Each account gets an edge only to the lowest account id with the same contact, so the number of
    edges grows linearly rather than quadratically for a widely shared phone number or address.
    """
    users = desk.table("desk_users").withColumnRenamed("id", "users_id")
    phones = users.select(
        "users_id", normalize_phone(col("phone"), _MIN_PHONE_LENGTH).alias("contact")
    )
    emails = (
        desk.table("ticket_users")
        .filter(col("alternative_email").contains("@"))
        .select("users_id", normalize_email(col("alternative_email")).alias("contact"))
        .distinct()
        .join(users, "users_id", "left_semi")
    )
    contacts = phones.filter(col("contact").rlike("[1-9]")).union(emails)
    shared_contacts = materialize(
        contacts.groupBy("contact")
        .agg(F.min("users_id").alias("src"), F.max("users_id").alias("highest"))
        .filter("src < highest")
    )
    edges = contacts.join(broadcast_if_small(shared_contacts), "contact").selectExpr(
        "src", "users_id AS dst"
    )

    labels = connected_components(edges).withColumnRenamed("node", "users_id")
    clusters = materialize(
        labels.groupBy("label").agg(
            F.min("users_id").alias("person_id"), count("*").alias("n_accounts")
        )
    )
    return users.join(
        labels.join(broadcast_if_small(clusters), "label"), "users_id", "left"
    ).selectExpr(
        "users_id",
        "coalesce(person_id, users_id) AS person_id",
        "coalesce(n_accounts, 1) AS n_accounts",
    )


def attribute_calls_to_tickets(
    desk: Desk, inbound_calls: DataFrame, within_seconds: int = HOUR
) -> DataFrame:
    """Match each phone ticket to its requesters' latest answered call at most ``within_seconds`` before it opened.

    Calls and ticket open events are unioned into one timeline with a row per phone number and second.
    This avoids a many-to-many join on high-volume numbers such as a switchboard.
    """
    phone_request_types = desk.lookups("requesttype").filter(
        col("name") == desk.rules.telephone_source
    )
    tickets = (
        desk.tickets.filter(isnotnull("opendate"))
        .join(
            broadcast_if_small(phone_request_types.selectExpr("id AS requesttypes_id")),
            "requesttypes_id",
            "semi",
        )
        .select("id", timestamp_to_micros(col("opendate")).alias("opened"))
    )
    requesters = tickets.join(
        desk.actors(ActorType.REQUESTER), col("id") == col("tickets_id")
    )
    normalized_phone = normalize_phone(col("phone"), _MIN_PHONE_LENGTH)
    open_events = materialize(
        join_lookup(
            requesters, "users_id", desk.table("desk_users"), digits=normalized_phone
        )
        .filter(isnotnull("digits"))
        .select(
            "id", "opened", "digits", floor_div(col("opened"), MICROS).alias("second")
        )
    )
    answered_calls = inbound_calls.filter("answered").select(
        normalize_phone(col("number"), _MIN_PHONE_LENGTH).alias("digits"),
        col("call_second").alias("second"),
        "anexo",
    )
    timeline = (
        union_by_name([answered_calls, open_events])
        .groupBy("second", "digits")
        .agg(F.min("anexo").alias("call"), count("id").alias("n_openings"))
    )
    latest_calls = with_nearest_events(
        timeline,
        "digits",
        "second",
        ["call"],
        within_seconds,
        forward=False,
        inclusive=True,
    ).filter("n_openings > 0 AND call IS NOT NULL")
    best_matches = (
        open_events.join(latest_calls, ["digits", "second"])
        .filter(col("opened") <= (col("call.time") + within_seconds) * MICROS)
        .groupBy("id")
        .agg(expr("min_by(call, struct(-call.time, call.value)) AS call"))
    )
    return tickets.join(best_matches, "id", "left").select(
        "id",
        seconds_to_timestamp(col("call.time")).alias("call_at"),
        col("call.value").alias("anexo"),
    )
