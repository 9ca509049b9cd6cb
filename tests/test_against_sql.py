"""Every job whose result can be stated in SQL gives the same rows as that SQL does in DuckDB."""

from functools import partial

import pytest

from deskline.calls import (
    audits_sql,
    callers_sql,
    capacity_sql,
    dashboard_sql,
    drop_folder_sql,
    reports_sql,
    routing_sql,
    store_sql,
)
from deskline.operators.joins import BROADCAST_LIMIT_KEY
from deskline.plans import (
    call_analyses,
    call_intake,
    call_reports,
    call_steps,
    call_steps_sql,
    daily,
    report_sizes_sql,
    ticket_analyses,
    ticket_steps,
    ticket_steps_sql,
)
from deskline.tickets import (
    details_sql,
    history_sql,
    integrity_sql,
    linking_sql,
    recurrence_sql,
    report_sql,
    service_sql,
    volume_sql,
)
from deskline.workspace import run_concurrently
from tests.comparing import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    call_reports.cdr_enrich: reports_sql.ENRICHED_CALLS,
    call_reports.ivr_report: reports_sql.IVR_REPORT,
    call_reports.outbound_report: reports_sql.OUTBOUND_REPORT,
    call_reports.inbound_report: reports_sql.INBOUND_REPORT,
    daily.daily_run: report_sizes_sql.DAILY_RUN_SIZES,
    call_intake.cdr_distinct_records: store_sql.DISTINCT_RECORDS,
    call_intake.cdr_quality_audit: audits_sql.FAULT_COUNTS,
    call_analyses.inbound_daily_kpis: dashboard_sql.INBOUND_DAILY_KPIS,
    call_analyses.inbound_switchboard_split: dashboard_sql.SWITCHBOARD_SPLIT,
    call_analyses.agent_daily_scorecard: dashboard_sql.AGENT_SCORECARD,
    call_analyses.call_hourly_heatmap: dashboard_sql.HOURLY_HEATMAP,
    call_analyses.outbound_destination_rollup: dashboard_sql.DESTINATION_ROLLUP,
    call_analyses.channel_demand_daily: dashboard_sql.CHANNEL_DEMAND,
    call_analyses.top_callers_monthly: callers_sql.TOP_CALLERS,
    call_analyses.abandoned_call_callbacks: callers_sql.CALLBACKS,
    call_analyses.first_call_resolution: callers_sql.FIRST_CALL_RESOLUTION,
    call_analyses.caller_patience_curve: callers_sql.PATIENCE_CURVE,
    call_analyses.peak_concurrent_calls: capacity_sql.PEAK_CONCURRENCY,
    call_analyses.agent_busy_time: capacity_sql.BUSY_TIME,
    call_analyses.call_volume_spikes: capacity_sql.VOLUME_SPIKES,
    call_analyses.staffing_requirement: capacity_sql.STAFFING,
    call_analyses.call_journeys: routing_sql.JOURNEYS,
    call_analyses.menu_funnel_daily: routing_sql.MENU_FUNNEL,
    call_analyses.call_report_reconciliation: audits_sql.RECONCILIATION,
    call_analyses.roster_audit: audits_sql.ROSTER_FINDINGS,
    call_analyses.unlisted_number_audit: audits_sql.UNLISTED_NUMBERS,
    call_analyses.cdr_file_gaps: audits_sql.FILE_GAPS,
    call_analyses.cdr_late_arrivals: audits_sql.LATE_ARRIVALS,
    call_analyses.cdr_folder_file_counts: drop_folder_sql.FOLDER_COUNTS,
    call_analyses.cdr_header_drift: drop_folder_sql.HEADER_DRIFT,
    ticket_analyses.ticket_requester_list: details_sql.REQUESTER_LISTS,
    ticket_analyses.ticket_actors: details_sql.ACTORS,
    ticket_analyses.ticket_dimensions: details_sql.DIMENSIONS,
    ticket_analyses.ticket_children_summary: details_sql.CHILD_TABLE_SUMMARY,
    ticket_analyses.ticket_volume_cube: volume_sql.VOLUME_CUBE,
    ticket_analyses.ticket_backlog_daily: volume_sql.DAILY_BACKLOG,
    ticket_analyses.open_ticket_aging: volume_sql.BACKLOG_AGING,
    ticket_analyses.location_tree_rollup: volume_sql.LOCATION_ROLLUP,
    ticket_analyses.ticket_resolution_percentiles: service_sql.RESOLUTION_TIMES,
    ticket_analyses.ticket_response_percentiles: service_sql.RESPONSE_TIMES,
    ticket_analyses.ticket_time_in_status: history_sql.TIME_IN_STATUS,
    ticket_analyses.service_level_compliance: service_sql.SERVICE_LEVEL_COMPLIANCE,
    ticket_analyses.technician_workload: service_sql.TECHNICIAN_WORKLOAD,
    ticket_analyses.satisfaction_by_class: service_sql.SATISFACTION_SUMMARY,
    ticket_analyses.resubmitted_tickets: recurrence_sql.RESUBMISSIONS,
    ticket_analyses.asset_repeat_faults: recurrence_sql.REPEAT_FAULTS,
    ticket_analyses.requester_identity_clusters: linking_sql.IDENTITY_CLUSTERS,
    ticket_analyses.call_ticket_attribution: linking_sql.CALL_ATTRIBUTION,
    ticket_analyses.category_rule_audit: integrity_sql.CATEGORY_USAGE,
    ticket_analyses.desk_integrity_audit: integrity_sql.REFERENTIAL_INTEGRITY,
    call_steps.records_of_the_year: call_steps_sql.CURRENT_YEAR_RECORDS,
    call_steps.fields_in_use: call_steps_sql.USED_FIELDS,
    call_steps.data_records: call_steps_sql.DATA_RECORDS,
    call_steps.integer_epochs: call_steps_sql.INTEGER_EPOCHS,
    call_steps.local_timestamps: call_steps_sql.LOCAL_TIMESTAMPS,
    call_steps.report_moments: call_steps_sql.REPORT_TIMESTAMPS,
    call_steps.printed_dates: call_steps_sql.FORMATTED_DATES,
    call_steps.origination_times: call_steps_sql.ORIGINATION_TIMES,
    call_steps.connect_times: call_steps_sql.CONNECT_TIMES,
    call_steps.disconnect_times: call_steps_sql.DISCONNECT_TIMES,
    call_steps.raw_talk_times: call_steps_sql.RAW_TALK_TIMES,
    call_steps.raw_ring_times: call_steps_sql.RAW_RING_TIMES,
    call_steps.durations_in_days: call_steps_sql.DURATIONS_IN_DAYS,
    call_steps.durations_in_seconds: call_steps_sql.DURATIONS_IN_SECONDS,
    call_steps.printed_durations: call_steps_sql.FORMATTED_DURATIONS,
    call_steps.menu_legs: call_steps_sql.MENU_LEGS,
    call_steps.legs_from_outside: call_steps_sql.EXTERNAL_LEGS,
    call_steps.answered_legs: call_steps_sql.ANSWERED_LEGS,
    call_steps.legs_to_agents: call_steps_sql.AGENT_LEGS,
    call_steps.roster_matches: call_steps_sql.ROSTER_MATCHES,
    call_steps.matches_with_an_extension: call_steps_sql.MATCHES_WITH_EXTENSION,
    call_steps.allow_list_traffic: call_steps_sql.ALLOW_LIST_TRAFFIC,
    call_steps.legs_within_the_allow_list: call_steps_sql.ALLOW_LISTED_LEGS,
    call_steps.answer_flags: call_steps_sql.ANSWER_FLAGS,
    call_steps.destination_classes: call_steps_sql.DESTINATION_CLASSES,
    call_steps.diversion_labels: call_steps_sql.DIVERSION_LABELS,
    call_steps.tagged_menu_calls: call_steps_sql.TAGGED_MENU_CALLS,
    call_steps.legs_in_time_order: call_steps_sql.LEGS_SORTED_BY_TIME,
    call_steps.legs_in_the_menu_layout: call_steps_sql.MENU_LAYOUT_LEGS,
    ticket_steps.undeleted_tickets: ticket_steps_sql.NON_DELETED_TICKETS,
    ticket_steps.tickets_in_a_known_status: ticket_steps_sql.KNOWN_STATUS_TICKETS,
    ticket_steps.tickets_of_yesterday: ticket_steps_sql.TICKETS_OPENED_YESTERDAY,
    ticket_steps.tickets_due_for_follow_up: ticket_steps_sql.TICKETS_DUE_FOR_FOLLOW_UP,
    ticket_steps.tickets_by_latest_change: ticket_steps_sql.TICKETS_BY_LAST_MODIFIED,
    ticket_steps.user_names: ticket_steps_sql.USER_NAMES,
    ticket_steps.authors_and_updaters: ticket_steps_sql.AUTHORS_AND_UPDATERS,
    ticket_steps.requester_names: ticket_steps_sql.REQUESTER_NAMES,
    ticket_steps.chosen_requesters: ticket_steps_sql.SELECTED_REQUESTERS,
    ticket_steps.shown_requesters: ticket_steps_sql.REQUESTER_DISPLAY_NAMES,
    ticket_steps.status_labels: ticket_steps_sql.STATUS_LABELS,
    ticket_steps.category_levels: ticket_steps_sql.CATEGORY_LEVELS,
    ticket_steps.ticket_classes: ticket_steps_sql.TICKET_CLASSES,
    ticket_steps.places_and_sources: ticket_steps_sql.LOCATIONS_AND_SOURCES,
    ticket_steps.service_levels: ticket_steps_sql.SERVICE_LEVELS,
    ticket_steps.all_report_rows: report_sql.ALL_REPORT_ROWS,
}


@pytest.fixture(scope="module")
def cases(spark, sample_dir, awkward_dir, empty_dir) -> list[tuple]:
    """A session for each set of tables, so that they run side by side. The second never broadcasts."""
    shuffling = spark.newSession()
    shuffling.conf.set(BROADCAST_LIMIT_KEY, -1)
    shuffling.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return [
        (spark, sample_dir),
        (shuffling, awkward_dir),
        (spark.newSession(), empty_dir),
    ]


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_on_sample_awkward_and_empty_tables(spark, cases, job):
    def compare(session, data_dir: str) -> int:
        return assert_matches_sql(
            job(session, data_dir), REFERENCE_SQL_BY_QUERY[job], data_dir
        )

    sample_rows, awkward_rows, _ = run_concurrently(
        spark, [partial(compare, *case) for case in cases]
    )
    assert sample_rows > 0 and awkward_rows > 0
