"""Intermediate steps of the ticket report, for debugging missing tickets and unexpected values.

Each view applies one rule, using the report's own code, to all tickets including soft-deleted ones.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskline.functions.tickets import actor_name, full_name, status_label
from deskline.operators.projection import apply_mapping, normalize_column_names
from deskline.settings import DEFAULT_AS_OF, TICKET_RULES
from deskline.sources.tables import read_table
from deskline.tickets import details, report
from deskline.tickets.desk import (
    ActorType,
    Desk,
    filter_known_status,
    exclude_deleted,
    filter_opened_days_ago,
)


def _read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


# Filtering and sorting.


def undeleted_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted tickets, regardless of status."""
    return exclude_deleted(_read_tickets(spark, data_dir)).select(
        "id", "name", "status"
    )


def tickets_in_a_known_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets whose status code has a label."""
    return filter_known_status(_read_tickets(spark, data_dir)).select(
        "id", "name", "status"
    )


def tickets_of_yesterday(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return tickets opened the day before ``as_of``, which is the day the daily report covers."""
    return filter_opened_days_ago(_read_tickets(spark, data_dir), as_of).select(
        "id", "name", "opendate"
    )


def tickets_due_for_follow_up(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return tickets opened within the follow-up report's date range."""
    due_df = filter_opened_days_ago(
        _read_tickets(spark, data_dir),
        as_of,
        report.FOLLOW_UP_FARTHEST,
        report.FOLLOW_UP_NEAREST,
    )
    return due_df.select("id", "name", "opendate")


def tickets_by_latest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tickets in report order, including the sort key that the report omits."""
    return report.latest_change_first(_read_tickets(spark, data_dir)).select(
        "id", "name", "date_mod"
    )


# User name lookups.


def user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full name, which is null if the first or last name is null."""
    name = full_name(col("firstname"), col("realname"))
    return read_table(spark, data_dir, "desk_users").select(
        "id", "firstname", "realname", name.alias("full_name")
    )


def authors_and_updaters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's author and last updater."""
    enriched_df = report.with_author_and_updater(
        _read_tickets(spark, data_dir), Desk.open(spark, data_dir)
    )
    return enriched_df.select("id", "author", "last_updater")


def requester_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name of every requester on each ticket, before one is selected."""
    desk = Desk.open(spark, data_dir)
    display_name = actor_name(
        col("users_id"), col("alternative_email"), col("requester")
    )
    return desk.with_user_name(
        desk.actors(ActorType.REQUESTER), "users_id", "requester"
    ).withColumn("requester", display_name)


def chosen_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected requester row for each ticket that has at least one requester."""
    return report.first_requesters(
        Desk.open(spark, data_dir).actors(ActorType.REQUESTER)
    )


def shown_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's selected requester and their display name."""
    enriched_df = report.with_requester(
        _read_tickets(spark, data_dir), Desk.open(spark, data_dir)
    )
    return enriched_df.select("id", "requester_id", "requester_email", "requester")


# Labels and dimension lookups.


def status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's status code and label, falling back to the code for unknown statuses."""
    label = status_label(col("status"), TICKET_RULES)
    return _read_tickets(spark, data_dir).select(
        "id", "status", label.alias("status_label")
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two category levels used to classify each ticket."""
    levels_df = details.with_category_levels(
        _read_tickets(spark, data_dir), Desk.open(spark, data_dir)
    )
    return levels_df.select("id", "category", "cat_1", "cat_2")


def ticket_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's class, derived from its category."""
    return Desk.open(spark, data_dir).with_class(
        _read_tickets(spark, data_dir).select("id", "itilcategories_id")
    )


def places_and_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's location and request source, along with their join keys."""
    labelled_df = report.with_labels(
        _read_tickets(spark, data_dir), Desk.open(spark, data_dir)
    )
    return labelled_df.select(
        "id", "locations_id", "location", "requesttypes_id", "source"
    )


def service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's OLA and SLA, or null where the referenced level is not a time-to-resolve level."""
    tickets_df = _read_tickets(spark, data_dir).select(
        "id", "olas_id_ttr", "slas_id_ttr"
    )
    return details.with_service_levels(tickets_df, Desk.open(spark, data_dir))


def all_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve report columns for every ticket, without filtering."""
    enriched_df = report.described(
        _read_tickets(spark, data_dir), Desk.open(spark, data_dir)
    )
    return normalize_column_names(apply_mapping(enriched_df, report.LAYOUT))
