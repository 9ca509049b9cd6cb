"""Call analytics and audit jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskline.calls import (
    audits,
    callers,
    capacity,
    dashboard,
    drop_folder,
    estimates,
    routing,
)
from deskline.calls.centre import CallCentre
from deskline.settings import DEFAULT_AS_OF
from deskline.sources.reports import ReportFolder
from deskline.sources.tables import read_table
from deskline.tickets.desk import Desk
from deskline.workspace import resolve_output_dir


def inbound_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inbound KPIs: offered, answered and abandoned calls, service level and mean durations."""
    return dashboard.compute_inbound_daily_kpis(
        CallCentre.open(spark, data_dir).inbound
    )


def inbound_switchboard_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound calls by day and switchboard."""
    return dashboard.count_calls_by_switchboard(
        CallCentre.open(spark, data_dir).inbound
    )


def agent_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents per day by the number of inbound and outbound calls handled."""
    centre = CallCentre.open(spark, data_dir)
    return dashboard.build_agent_scorecard(centre.report_counts, centre.roster)


def call_hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each report's calls by weekday and hour, for shift planning."""
    return dashboard.build_hourly_heatmap(
        CallCentre.open(spark, data_dir).report_counts
    )


def outbound_destination_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outbound calls and minutes with subtotals, for reconciling the phone bill."""
    return dashboard.build_destination_rollup(CallCentre.open(spark, data_dir).outbound)


def channel_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily ticket and call volumes, with a seven-day trend."""
    centre = CallCentre.open(spark, data_dir)
    return dashboard.compute_channel_demand(
        centre.report_counts, Desk.open(spark, data_dir).tickets
    )


def top_callers_monthly(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Rank the most frequent IVR callers per month."""
    return callers.rank_top_callers(
        CallCentre.open(spark, data_dir, with_roster=False).ivr, places
    )


def abandoned_call_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify abandoned calls by their outcome within a day: called back, answered on a retry or lost."""
    return callers.find_callbacks(CallCentre.open(spark, data_dir).report_counts)


def first_call_resolution(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the daily share of answered calls with no repeat call from the same caller within a day."""
    return callers.compute_first_call_resolution(
        CallCentre.open(spark, data_dir).inbound, as_of
    )


def caller_patience_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long callers wait for an agent before abandoning the call."""
    return callers.estimate_patience_curve(CallCentre.open(spark, data_dir).inbound)


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent call legs per hour, for line capacity planning."""
    return capacity.compute_peak_concurrency(
        CallCentre.open(spark, data_dir, with_roster=False).legs
    )


def agent_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each agent's phone spent on connected calls per day."""
    centre = CallCentre.open(spark, data_dir)
    return capacity.compute_busy_time(centre.legs, centre.roster)


def call_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly IVR call volume with previous weeks and flag spikes that suggest an outage."""
    return capacity.detect_volume_spikes(
        CallCentre.open(spark, data_dir, with_roster=False).ivr
    )


def staffing_requirement(
    spark: SparkSession, data_dir: str, answer_seconds: int = 20, target: float = 0.8
) -> DataFrame:
    """Estimate the agents needed per hour to answer ``target`` of inbound calls within ``answer_seconds``."""
    return capacity.estimate_staffing(
        CallCentre.open(spark, data_dir).inbound, answer_seconds, target
    )


def call_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct end-to-end calls from their legs, from the IVR through each agent."""
    centre = CallCentre.open(spark, data_dir)
    return routing.build_journeys(centre.legs, centre.roster)


def menu_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls per day that ended in the IVR, rang unanswered or reached an agent."""
    centre = CallCentre.open(spark, data_dir)
    return routing.build_menu_funnel(centre.legs, centre.roster)


def extension_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank extensions by PageRank to show where redirected and transferred calls tend to end up."""
    return routing.compute_transfer_pagerank(
        CallCentre.open(spark, data_dir, with_roster=False).legs
    )


def call_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw records with each call report, showing whether they are included or which rule drops them."""
    centre = CallCentre.open(spark, data_dir)
    return audits.reconcile_reports(centre.records, centre.roster)


def roster_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster errors that duplicate or drop calls in the reports."""
    centre = CallCentre.open(spark, data_dir)
    return audits.audit_roster(centre.records, centre.roster)


def unlisted_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numbers that must be added to the roster or shared lines for their calls to count as inbound."""
    centre = CallCentre.open(spark, data_dir)
    return audits.find_unlisted_numbers(centre.legs, centre.roster)


def cdr_file_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing call files from gaps in each node's file sequence."""
    return audits.find_file_gaps(read_table(spark, data_dir, "call_records"))


def cdr_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each day's calls by arrival lag in days, to help decide on reruns."""
    return audits.summarize_late_arrivals(
        CallCentre.open(spark, data_dir, with_roster=False).legs
    )


def cdr_folder_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the call files in each folder of the landing directory, with a grand total."""
    return drop_folder.count_files_by_folder(read_table(spark, data_dir, "call_files"))


def cdr_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct call file headers and how each differs from the template."""
    return drop_folder.detect_header_drift(read_table(spark, data_dir, "call_files"))


def approx_distinct_callers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct IVR callers per day, per month and overall from persisted daily sketches."""
    ivr = CallCentre.open(spark, data_dir, with_roster=False).ivr
    report_folder = ReportFolder(spark, resolve_output_dir(spark, output_dir))
    report_folder.write("CALLER SKETCHES", estimates.build_daily_caller_sketches(ivr))
    return estimates.estimate_distinct_callers(report_folder.read("CALLER SKETCHES"))


def approx_call_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly ring time and talk time percentiles for answered inbound calls."""
    return estimates.estimate_call_time_quantiles(
        CallCentre.open(spark, data_dir).inbound
    )


def approx_heavy_callers(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find numbers with a significant share of all external legs, such as switchboards and autodiallers."""
    return estimates.find_frequent_callers(
        read_table(spark, data_dir, "call_records"), share
    )


def approx_cdr_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 129 raw call record columns to show which are populated and worth keeping."""
    return estimates.profile_columns(read_table(spark, data_dir, "call_records"))
