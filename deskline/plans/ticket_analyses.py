"""Ticket analytics and audit jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskline.calls.centre import CallCentre
from deskline.settings import DEFAULT_AS_OF
from deskline.tickets import (
    details,
    history,
    integrity,
    linking,
    recurrence,
    service,
    volume,
)
from deskline.tickets.desk import Desk


def ticket_requester_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each ticket's requesters into a single string."""
    return details.aggregate_requesters(Desk.open(spark, data_dir))


def ticket_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's requesters, assignees and observers, along with any unfilled roles."""
    return details.actors(Desk.open(spark, data_dir))


def ticket_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's entity, category levels and resolution service levels."""
    return details.join_dimensions(Desk.open(spark, data_dir))


def ticket_children_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ticket's linked assets, tasks, task authors and surveys."""
    return details.summarize_child_tables(Desk.open(spark, data_dir))


def ticket_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by month, class, source and status, with all subtotals for the dashboard filters."""
    return volume.volume_cube(Desk.open(spark, data_dir))


def ticket_backlog_daily(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count opened tickets, closed tickets and the end-of-day backlog per day and class."""
    return volume.daily_backlog(Desk.open(spark, data_dir), as_of)


def open_ticket_aging(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize unresolved tickets by class and age, including how many are unassigned or stale."""
    return volume.backlog_aging(Desk.open(spark, data_dir), as_of)


def location_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets and distinct requesters at each level of the location hierarchy, for the dashboard map."""
    return volume.location_rollup(Desk.open(spark, data_dir))


def ticket_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of time to close, per class and priority."""
    return service.resolution_times(Desk.open(spark, data_dir))


def ticket_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of time to first task, per class and priority."""
    return service.response_times(Desk.open(spark, data_dir))


def ticket_time_in_status(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the time spent in each status and how often tickets are reopened, per class."""
    return history.time_in_status(Desk.open(spark, data_dir), as_of)


def service_level_compliance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count each month's tickets that were closed within their SLA and OLA targets."""
    return service.level_compliance(Desk.open(spark, data_dir), as_of)


def technician_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize assigned tickets and logged work per technician and week."""
    return service.technician_workload(Desk.open(spark, data_dir))


def satisfaction_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize survey responses and satisfaction per ticket class and request source."""
    return service.satisfaction_summary(Desk.open(spark, data_dir))


def resubmitted_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets resubmitted by the same requester with the same title within two days."""
    return recurrence.find_resubmissions(Desk.open(spark, data_dir))


def asset_repeat_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets with recurring faults: three or more tickets within thirty days."""
    return recurrence.find_repeat_faults(Desk.open(spark, data_dir))


def requester_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user accounts that are transitively linked by shared phone numbers or email addresses."""
    return linking.cluster_identities(Desk.open(spark, data_dir))


def call_ticket_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each telephone ticket to the answered call that most likely led to it."""
    return linking.attribute_calls_to_tickets(
        Desk.open(spark, data_dir), CallCentre.open(spark, data_dir).inbound
    )


def desk_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the help desk tables for unset and orphaned foreign keys, which the ticket report shows as blanks."""
    return integrity.check_referential_integrity(Desk.open(spark, data_dir))


def category_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each category is classified and how many tickets are affected."""
    return integrity.category_usage(Desk.open(spark, data_dir))
