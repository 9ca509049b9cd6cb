"""Boundary tests for the call analyses and audits, using small inputs with hand-computed results."""

import math
from datetime import date, datetime

import pytest

from deskline.plans import call_analyses as jobs
from tests.building import (
    T,
    make_agent,
    inbound_call,
    to_local_datetime,
    menu_call,
    make_outbound_call,
    make_ticket,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows

HOUR, DAY = 3600, 86400
MIDNIGHT = T + 14 * HOUR
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


@pytest.fixture
def on_calls(spark, tables):
    """Return a helper that runs a job on the given call records. The default roster has one agent."""

    def run_job(job, *records: dict, roster=(make_agent(),), **options) -> list[tuple]:
        return collect_sorted_rows(
            job(spark, tables(call_records=records, agent_roster=roster), **options)
        )

    return run_job


def missed(epoch: int, **fields) -> dict:
    return inbound_call(epoch - 5, 0, epoch, **fields)


def answered_call(epoch: int, **fields) -> dict:
    return inbound_call(epoch - 5, epoch, epoch + 60, **fields)


def test_callbacks_count_within_24_hours_and_take_precedence_on_ties(on_calls):
    def make_calls(
        number: str, callback_delay: int | None, redial_delay: int | None
    ) -> list[dict]:
        calls = [missed(T, callingpartynumber=number)]
        if callback_delay is not None:
            calls.append(
                make_outbound_call(
                    T,
                    T + callback_delay,
                    T + callback_delay + 9,
                    finalcalledpartynumber=number,
                )
            )
        return (
            calls
            if redial_delay is None
            else [*calls, answered_call(T + redial_delay, callingpartynumber=number)]
        )

    scenarios = [
        ("5550001", 60, 60),
        ("5550002", 61, 60),
        ("5550003", DAY, None),
        ("5550004", 0, DAY + 1),
    ]
    assert on_calls(
        jobs.abandoned_call_callbacks,
        *[call for scenario in scenarios for call in make_calls(*scenario)],
    ) == [
        (
            "5550001",
            to_local_datetime(T),
            to_local_datetime(T + 60),
            to_local_datetime(T + 60),
            "called_back",
        ),
        (
            "5550002",
            to_local_datetime(T),
            to_local_datetime(T + 61),
            to_local_datetime(T + 60),
            "got_through",
        ),
        (
            "5550003",
            to_local_datetime(T),
            to_local_datetime(T + DAY),
            None,
            "called_back",
        ),
        ("5550004", to_local_datetime(T), None, None, "lost"),
    ]


@pytest.mark.parametrize(
    ("calls", "expected"),
    [
        ([answered_call(T), answered_call(T + 90), missed(T + 200)], (1, 0, 0, 1.0)),
        ([answered_call(T), missed(T + DAY, globalcallid_callid="2")], (1, 1, 0, 0.0)),
        (
            [answered_call(T), missed(T + DAY + 1, globalcallid_callid="2")],
            (1, 0, 0, 1.0),
        ),
        (
            [
                answered_call(epoch, globalcallid_callid=None)
                for epoch in (T, T, T + 90)
            ],
            (2, 1, 0, 0.5),
        ),
        (
            [answered_call(T), answered_call(T + 9, callingpartynumber="anonymous")],
            (1, 0, 0, 1.0),
        ),
    ],
    ids=[
        "transfer",
        "redial after 24 hours",
        "a second later",
        "no call id",
        "withheld number",
    ],
)
def test_redial_requires_separate_call_within_24_hours(on_calls, calls, expected):
    assert on_calls(jobs.first_call_resolution, *calls) == [(MONDAY, *expected)]


def test_call_is_pending_until_redial_window_closes(on_calls):
    calls = [
        answered_call(MIDNIGHT - 1),
        answered_call(MIDNIGHT, callingpartynumber="5550002"),
    ]
    rows = on_calls(jobs.first_call_resolution, *calls, as_of=date(2024, 3, 6))
    assert rows == [(MONDAY, 1, 0, 0, 1.0), (TUESDAY, 1, 0, 1, None)]


def test_funnel_counts_distinct_calls_by_ivr_entry_date(on_calls):
    legs = [
        *[
            menu_call(MIDNIGHT - 1, globalcallid_callid=call_id)
            for call_id in ("1", "1", "2", "3", None)
        ],
        *[missed(MIDNIGHT + 30, globalcallid_callid=call_id) for call_id in "23"],
        *[
            answered_call(MIDNIGHT + 60, globalcallid_callid=call_id)
            for call_id in "34"
        ],
    ]
    assert on_calls(jobs.menu_funnel_daily, *legs) == [(MONDAY, 3, 1, 1, 1)]


def test_unlisted_number_audit_counts_only_external_calls_to_agents(on_calls):
    legs = [
        answered_call(
            T, originalcalledpartynumber="39999", finalcalledpartynumber="39999"
        ),
        answered_call(MIDNIGHT, finalcalledpartynumber="39999"),
        answered_call(T, finalcalledpartynumber="38888", callingpartynumber="123456"),
        menu_call(finalcalledpartynumber="37777"),
    ]
    assert on_calls(jobs.unlisted_number_audit, *legs) == [("39999", 2, 2, TUESDAY)]


def test_service_level_threshold_of_20_seconds_is_inclusive(on_calls):
    calls = [
        inbound_call(T, T + 20, T + 50),
        inbound_call(T, T + 21, T + 31),
        missed(T),
        missed(T),
    ]
    assert on_calls(jobs.inbound_daily_kpis, *calls) == [
        (MONDAY, 4, 2, 2, 0.25, 20.5, 20.0)
    ]


def test_switchboard_split_groups_by_dialled_number(on_calls):
    calls = [
        answered_call(T),
        missed(T),
        answered_call(T, originalcalledpartynumber="30101"),
    ]
    assert on_calls(jobs.inbound_switchboard_split, *calls) == [
        (MONDAY, "", 1, 0),
        (MONDAY, "CENTRAL P_EDU", 1, 1),
    ]


def test_missed_calls_do_not_improve_agent_rank(on_calls):
    roster = [make_agent(), make_agent("CSF2", "30102", "Beto")]
    calls = [
        answered_call(T),
        make_outbound_call(),
        answered_call(T, destdevicename="CSF2"),
        *[missed(T, destdevicename="CSF2")] * 3,
    ]
    assert on_calls(jobs.agent_daily_scorecard, *calls, roster=roster) == [
        (MONDAY, "30101", "Ana", 1, 0, 1, 120, 1),
        (MONDAY, "30102", "Beto", 1, 3, 0, 60, 2),
    ]


def test_heatmap_includes_empty_cells_and_buckets_on_hour_boundaries(on_calls):
    cells = on_calls(
        jobs.call_hourly_heatmap, missed(MIDNIGHT - 1), answered_call(MIDNIGHT)
    )
    assert len(cells) == 3 * 7 * 24
    assert [cell for cell in cells if cell[3]] == [
        ("inbound", 1, 23, 1, 1, 0.5),
        ("inbound", 2, 0, 1, 0, 0.5),
    ]


def test_billed_minutes_are_rounded_up_per_call(on_calls):
    calls = [
        make_outbound_call(
            T, T, T + seconds, finalcalledpartynumberpartition="PTT_LOCAL"
        )
        for seconds in (60, 61, 1)
    ]
    rollup_keys = ["2024-03", "LOC", "30101"]
    expected = [
        (depth, *rollup_keys[:depth], *[None] * (3 - depth), 3, 122, 4)
        for depth in range(4)
    ]
    assert on_calls(jobs.outbound_destination_rollup, *calls) == expected


def test_rolling_demand_window_covers_seven_calendar_days(spark, tables):
    tickets = [make_ticket(day, opendate=datetime(2024, 3, day)) for day in (4, 10, 11)]
    data_dir = tables(
        tickets=tickets, call_records=[answered_call(T)], agent_roster=[make_agent()]
    )
    demand_df = jobs.channel_demand_daily(spark, data_dir)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            demand_df, "report_day", "tickets_7d", "inbound_7d"
        )
    ] == [(1, 1), (2, 1), (2, 0)]


def test_top_callers_break_ties_by_number_and_report_share_of_all_calls(on_calls):
    calls = [menu_call(callingpartynumber=f"555000{digit}") for digit in "321"]
    calls.append(menu_call(MIDNIGHT, MIDNIGHT, MIDNIGHT, callingpartynumber="5550003"))
    rows = on_calls(jobs.top_callers_monthly, *calls, places=2)
    assert rows == [
        ("2024-03", 1, "5550003", 2, 2, 0.5),
        ("2024-03", 2, "5550001", 1, 1, 0.25),
    ]


def test_patience_curve_treats_answered_calls_as_censored(on_calls):
    calls = [
        missed(T),
        answered_call(T),
        inbound_call(T, 0, T + 9),
        inbound_call(T, T + 12, T + 20),
    ]
    assert_rows_equal(
        on_calls(jobs.caller_patience_curve, *calls),
        [(5, 4, 1, 0.75), (9, 2, 1, 0.375), (12, 1, 0, 0.375)],
    )


def test_adjacent_legs_are_not_concurrent(on_calls):
    intervals = [(0, 10), (0, 10), (10, 30), (29, HOUR + 1)]
    rows = on_calls(
        jobs.peak_concurrent_calls,
        *[menu_call(T + start, 0, T + end) for start, end in intervals],
    )
    assert rows == [
        (to_local_datetime(T), 2, to_local_datetime(T + 29), HOUR + 1),
        (to_local_datetime(T + HOUR), 1, to_local_datetime(T + HOUR), 1),
    ]


def test_busy_time_merges_overlaps_and_splits_at_midnight(on_calls):
    calls = [
        answered_call(T),
        make_outbound_call(T, T + 30, T + 90),
        answered_call(T + 90),
        answered_call(MIDNIGHT - 10),
    ]
    assert on_calls(jobs.agent_busy_time, *calls) == [
        ("CSF1", MONDAY, 160, 2, 150),
        ("CSF1", TUESDAY, 50, 1, 50),
    ]


def test_spike_must_exceed_three_standard_deviations(on_calls):
    counts_by_epoch = {T - 28 * DAY: 1, T: 4, T + HOUR - 7 * DAY: 1, T + HOUR: 5}
    calls = [
        menu_call(epoch, epoch, epoch)
        for epoch, count in counts_by_epoch.items()
        for _ in range(count)
    ]
    rows = on_calls(jobs.call_volume_spikes, *calls)
    assert [row[1:] for row in rows] == [
        (1, None, False),
        (1, None, False),
        (4, 1.0, False),
        (5, 1.0, True),
    ]


def test_one_erlang_of_hour_long_calls_needs_three_agents(on_calls):
    # Erlang C gives a wait probability of 1/3 with two agents and 1/11 with three.
    service_level = 1 - math.exp(-2 * 20 / HOUR) / 11
    assert_rows_equal(
        on_calls(jobs.staffing_requirement, inbound_call(T, T, T + HOUR)),
        [(to_local_datetime(T), 1, 1.0, 3, service_level)],
    )


def test_journey_deduplicates_legs_and_reports_time_to_first_answer(on_calls):
    legs = [
        answered_call(T + HOUR),
        menu_call(),
        menu_call(),
        missed(T + 80),
        menu_call(T + 90, destdevicename=None),
    ]
    assert on_calls(jobs.call_journeys, *legs) == [
        ("a", "1", "100", 4, "CTI_P_EDU_01>CSF1>?>CSF1", True, 2, HOUR)
    ]


def test_reconciliation_attributes_dropped_records_to_first_failed_rule(on_calls):
    type_row = menu_call(None, cdrrecordtype="INTEGER")
    records = [
        menu_call(),
        menu_call(callingpartynumber="123456"),
        menu_call(None),
        type_row,
    ]
    rows = on_calls(
        jobs.call_report_reconciliation, *records, inbound_call(callingpartynumber="1")
    )
    outcomes = ("bad_epoch", "kept", "other_device", "short_number", "type_row")
    assert [row[1:] for row in rows if row[0] == "ivr"] == [
        (outcome, 1) for outcome in outcomes
    ]


def test_roster_audit_detects_each_finding_type(on_calls):
    roster = [make_agent(), make_agent(extension=None), make_agent("CSF2")]
    assert on_calls(
        jobs.roster_audit, make_outbound_call(destdevicename="CSF9"), roster=roster
    ) == [
        ("device_repeated", "CSF1", 2),
        ("device_unlisted", "CSF9", 1),
        ("device_unused", "CSF2", 0),
        ("extension_shared", "30101", 2),
        ("no_extension", "CSF1", 1),
    ]


def test_file_gaps_compare_sequence_numbers_numerically_per_node(on_calls):
    file_names = [
        "cdr_a_01_1000_8",
        "cdr_a_01_1100_09",
        "cdr_a_01_1200_12",
        "cdr_a_02_1000_10",
        "other",
    ]
    records = [menu_call(source_file=f"2024/{name}") for name in file_names]
    assert on_calls(jobs.cdr_file_gaps, *records) == [("a", "01", 10, 11, 2)]


def test_late_arrivals_are_measured_from_local_origination_date(on_calls):
    records = [
        menu_call(MIDNIGHT - 1, source_file=f"2024/03/0{day}/x") for day in (4, 4, 4, 6)
    ]
    assert on_calls(jobs.cdr_late_arrivals, *records, menu_call(0)) == [
        (MONDAY, 0, 3, 0.75),
        (MONDAY, 2, 1, 1.0),
    ]


def test_header_comparison_ignores_case_quotes_and_bom(spark, tables):
    file_contents = {
        "x/a": '\ufeff"PKID",cdrRecordType,siteTag\r\n1',
        "x/y/b": "pkid,cdrrecordtype,sitetag",
        "c": "",
    }
    data_dir = tables(
        call_files=[
            {"file_path": path, "file_text": text}
            for path, text in file_contents.items()
        ]
    )
    assert collect_sorted_rows(jobs.cdr_header_drift(spark, data_dir)) == [
        ("x/a", 2, 3, 127, "sitetag", True)
    ]
    assert collect_sorted_rows(jobs.cdr_folder_file_counts(spark, data_dir)) == [
        (".", 1, 3),
        ("x", 1, 2),
        ("x/y", 1, 1),
    ]
