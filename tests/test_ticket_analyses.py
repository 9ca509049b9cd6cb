"""Edge-case tests for the ticket analyses and audits, using small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from deskline.plans import ticket_analyses as jobs
from tests.building import (
    T_LOCAL,
    T,
    make_agent,
    inbound_call,
    numbered,
    make_ticket_users,
    make_ticket,
    make_user,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows

AS_OF = datetime(2024, 3, 26)
UNCLASSIFIED = "SIN DEFINICION"
TASK_COLUMNS = "tickets_id users_id taskdate actiontime"


@pytest.fixture
def on_tables(spark, tables):
    return lambda job, **rows_by_table: collect_sorted_rows(
        job(spark, tables(**rows_by_table))
    )


def offset_time(
    hours: float = 0, seconds: int = 0, start: datetime = T_LOCAL
) -> datetime:
    return start + timedelta(hours=hours, seconds=seconds)


def test_ticket_is_attributed_to_call_in_preceding_60_minutes(on_tables):
    rows = on_tables(
        jobs.call_ticket_attribution,
        tickets=[
            make_ticket(n, requesttypes_id=1, opendate=offset_time(seconds=s))
            for n, s in enumerate((-1, 0, 3600, 3601))
        ],
        ticket_users=make_ticket_users(*[(n, 1, 1, None) for n in range(4)]),
        desk_users=[make_user(1, phone="0555-0001")],
        desk_lookups=numbered("kind name", ("requesttype", "Teléfono")),
        call_records=[inbound_call(T, T, T + 9), inbound_call(T, 0, T + 60)],
        agent_roster=[make_agent()],
    )
    assert rows == [
        (0, None, None),
        (1, T_LOCAL, "30101"),
        (2, T_LOCAL, "30101"),
        (3, None, None),
    ]


def test_resubmission_must_be_within_48_hours_of_previous_ticket(on_tables):
    tickets = [
        make_ticket(1, opendate=offset_time()),
        make_ticket(2, opendate=offset_time(48), name=" SIN  acceso"),
    ]
    tickets += [
        make_ticket(3, opendate=offset_time(96, 1)),
        make_ticket(4, opendate=offset_time(96, 1)),
        make_ticket(5, opendate=offset_time(1)),
    ]
    requesters = make_ticket_users(
        *[(n, 1 if n < 5 else 2, 1, None) for n in range(1, 6)]
    )
    assert on_tables(
        jobs.resubmitted_tickets, tickets=tickets, ticket_users=requesters
    ) == [(2, 1, 172800), (4, 3, 0)]


def test_repeat_faults_require_three_tickets_within_720_hours(on_tables):
    tickets = [
        make_ticket(n, opendate=opened_at)
        for n, opened_at in enumerate(
            (offset_time(), offset_time(1), offset_time(720), offset_time(720, 1))
        )
    ]
    links = [
        (n, "Tablet", asset_id)
        for asset_id, ticket_ids in {1: (0, 1, 2), 2: (0, 1, 1, 3)}.items()
        for n in ticket_ids
    ]
    items = numbered("tickets_id itemtype items_id", *links)
    rows = on_tables(jobs.asset_repeat_faults, tickets=tickets, ticket_items=items)
    assert rows == [("Tablet", 1, 3, 3, offset_time(), offset_time(720))]


def test_service_level_deadline_is_inclusive_for_met_and_pending_tickets(on_tables):
    open_close_times = [
        (offset_time(), offset_time(8)),
        (offset_time(), offset_time(8, 1)),
        (offset_time(-8, 0, AS_OF), None),
        (offset_time(-8, -1, AS_OF), None),
    ]
    rows = on_tables(
        jobs.service_level_compliance,
        tickets=[
            make_ticket(
                n, opendate=opened_at, closedate=closed_at, slas_id_ttr=1, olas_id_ttr=2
            )
            for n, (opened_at, closed_at) in enumerate(open_close_times)
        ],
        desk_lookups=numbered(
            "kind level_type limit_hours", ("sla", 0, 8), ("ola", 1, 8)
        ),
    )
    assert rows == [("sla", 1, "2024-03", 1, 2, 1, 1 / 3)]


def test_response_time_uses_first_task_at_or_after_opening(on_tables):
    tasks = [
        (1, 1, offset_time(0, -1), 0),
        (1, 1, offset_time(3), 0),
        (1, 1, offset_time(5), 0),
        (2, 1, offset_time(), 0),
    ]
    tickets = [make_ticket(n, opendate=offset_time()) for n in (1, 2, 3)]
    rows = on_tables(
        jobs.ticket_response_percentiles,
        tickets=tickets,
        ticket_tasks=numbered(TASK_COLUMNS, *tasks),
    )
    assert rows == [(UNCLASSIFIED, 3, 2, 1.5, 0.0, 3.0)]


def test_resolution_percentiles_are_not_interpolated(on_tables):
    tickets = [
        make_ticket(n, status=6, opendate=offset_time(), closedate=offset_time(n))
        for n in (-1, *range(1, 11))
    ]
    solved_ticket = make_ticket(
        99, status=5, opendate=offset_time(), closedate=offset_time(99)
    )
    rows = on_tables(
        jobs.ticket_resolution_percentiles, tickets=[*tickets, solved_ticket]
    )
    assert rows == [(UNCLASSIFIED, 3, 10, 5.5, 5.0, 9.0)]


def test_category_audit_compares_accent_insensitive_and_exact_matching(on_tables):
    tickets = [
        make_ticket(1, itilcategories_id=1),
        make_ticket(2, itilcategories_id=1, is_deleted=1),
    ]
    categories = numbered("completename", ("A > tecnologica",), ("A > Tecnológica",))
    assert on_tables(
        jobs.category_rule_audit, tickets=tickets, desk_categories=categories
    ) == [
        (1, "A > tecnologica", "TABLETAS", UNCLASSIFIED, 1),
        (2, "A > Tecnológica", "TABLETAS", "TABLETAS", 0),
    ]


def test_time_in_status_merges_repeated_statuses_ends_at_run_date_and_counts_reopenings(
    on_tables,
):
    status_log = [
        (1, -60, 2),
        (1, -40, 2),
        (1, -30, 5),
        (1, -30, 2),
        (1, -10, 5),
        (1, 0, 2),
    ]
    status_log += [(2, -4, 5), (2, -1, 6), (3, -9, 2)]
    changes = numbered(
        "tickets_id changed_at new_status",
        *[(n, offset_time(h, 0, AS_OF), status) for n, h, status in status_log]
    )
    assert_rows_equal(
        on_tables(
            jobs.ticket_time_in_status,
            tickets=[make_ticket(1), make_ticket(2)],
            ticket_status_changes=changes,
        ),
        [
            (UNCLASSIFIED, 2, 1, 2, 0, 50.0, 25.0, 30.0, 0, 0.0),
            (UNCLASSIFIED, 5, 2, 3, 1, 13.0, 1.5, 3.0, 1, 0.5),
            (UNCLASSIFIED, 6, 1, 1, 1, 1.0, None, None, 0, 0.0),
        ],
    )


def test_requesters_are_deduplicated_and_sorted_as_strings_and_unassigned_roles_are_kept(
    spark, tables
):
    links = make_ticket_users(
        (1, 9, 1, "b"), (1, 10, 1, "a"), (1, 10, 1, "a"), (1, 0, 3, "c")
    )
    data_dir = tables(
        tickets=[make_ticket(1)], ticket_users=links, desk_users=[make_user(9)]
    )
    assert collect_sorted_rows(jobs.ticket_requester_list(spark, data_dir)) == [
        (1, "10 a$$##$$9 b", 2)
    ]
    assert collect_sorted_rows(jobs.ticket_actors(spark, data_dir)) == [
        (1, "assignee", None, None, None),
        (1, "observer", 0, "c", "c"),
        (1, "requester", 9, "b", "Eva Ruiz"),
        (1, "requester", 10, "a", None),
    ]


def test_dimensions_join_only_resolution_service_levels_and_repeat_single_level_category(
    on_tables,
):
    rows = on_tables(
        jobs.ticket_dimensions,
        tickets=[
            make_ticket(
                1, entities_id=1, olas_id_ttr=2, slas_id_ttr=3, itilcategories_id=1
            )
        ],
        desk_lookups=numbered(
            "kind name level_type",
            ("entity", "Sede", None),
            ("ola", "Toma", 1),
            ("sla", "Día", 0),
        ),
        desk_categories=numbered("completename", (" Red ",)),
    )
    assert rows == [(1, "Sede", None, "Día", " Red ", "Red", "Red")]


def test_child_table_joins_do_not_fan_out(on_tables):
    rows = on_tables(
        jobs.ticket_children_summary,
        tickets=[make_ticket(1), make_ticket(2)],
        ticket_items=numbered(
            "tickets_id itemtype items_id",
            (1, "Tablet", 1),
            (1, "Tablet", 1),
            (1, "Phone", 1),
        ),
        ticket_tasks=numbered(
            TASK_COLUMNS,
            (1, 1, None, 10),
            (1, 1, None, 20),
            (1, 99, None, 30),
            (3, 1, None, 5),
        ),
        ticket_surveys=numbered("tickets_id", (1,), (1,)),
        desk_users=[make_user(1)],
    )
    assert rows == [(1, 2, 3, 60, 1, 2), (2, 0, 0, 0, 0, 0)]


def test_cube_distinguishes_null_source_from_subtotal(on_tables):
    rows = on_tables(
        jobs.ticket_volume_cube, tickets=[make_ticket(1), make_ticket(2, status=2)]
    )
    assert len(rows) == 8 * 2 + 8
    assert {
        (0, "2024-03", UNCLASSIFIED, None, 1, 1),
        (2, "2024-03", UNCLASSIFIED, None, 1, 1),
    } < set(rows)
    assert rows[-1] == (15, None, None, None, None, 2)


def test_backlog_fills_date_gaps_and_clamps_close_date_to_open_date(on_tables):
    opened_at = datetime(2024, 3, 23)
    tickets = [
        make_ticket(n, opendate=opened_at, closedate=closed_at)
        for n, closed_at in enumerate((offset_time(), offset_time(0, -1, AS_OF), AS_OF))
    ]
    rows = on_tables(jobs.ticket_backlog_daily, tickets=tickets)
    assert [(day.day, *metrics) for day, _, *metrics in rows] == [
        (23, 3, 1, 2),
        (24, 0, 0, 2),
        (25, 0, 1, 1),
    ]


def test_age_bucket_and_idle_cutoffs_are_midnight_seven_days_ago(on_tables):
    cutoff = offset_time(-168, 0, AS_OF)
    before_cutoff = offset_time(-168, -1, AS_OF)
    rows = on_tables(
        jobs.open_ticket_aging,
        tickets=[
            make_ticket(1, opendate=cutoff),
            make_ticket(2, opendate=before_cutoff),
            make_ticket(3, status=5),
        ],
        ticket_users=make_ticket_users((1, 1, 2, None), (2, 1, 1, None)),
        ticket_tasks=numbered(
            TASK_COLUMNS, (1, 1, cutoff, 0), (2, 1, before_cutoff, 0)
        ),
    )
    assert rows == [
        (UNCLASSIFIED, "1-7", 1, 0, 0, 1),
        (UNCLASSIFIED, "8-14", 1, 1, 1, 2),
    ]


def test_location_rollup_counts_distinct_requesters_per_level(on_tables):
    rows = on_tables(
        jobs.location_tree_rollup,
        tickets=[
            make_ticket(1, locations_id=1),
            make_ticket(2, locations_id=2, status=6),
            make_ticket(3),
        ],
        ticket_users=make_ticket_users(
            (1, 7, 1, None), (2, 7, 1, None), (3, 0, 1, "a")
        ),
        desk_locations=numbered("completename", ("Norte>A",), (" Norte >  > B",)),
    )
    assert rows == [
        ("", 0, 1, 1, 0),
        ("Norte", 1, 2, 1, 1),
        ("Norte > A", 2, 1, 1, 1),
        ("Norte > B", 2, 1, 0, 1),
    ]


def test_technician_workload_week_starts_on_monday(on_tables):
    monday = datetime(2024, 3, 25)
    rows = on_tables(
        jobs.technician_workload,
        tickets=[make_ticket(1, opendate=offset_time(0, -1, monday))],
        ticket_users=make_ticket_users((1, 1, 2, None), (1, 1, 2, "again")),
        ticket_tasks=numbered(
            TASK_COLUMNS, (1, 1, monday, 30), (1, 0, monday, 99), (1, 1, None, 99)
        ),
        desk_users=[make_user(1)],
    )
    assert rows == [
        (1, date(2024, 3, 18), "Eva Ruiz", 1, 0, 0),
        (1, date(2024, 3, 25), "Eva Ruiz", 0, 1, 30),
    ]


def test_satisfaction_uses_latest_valid_answer_per_ticket(on_tables):
    answers = [
        (1, offset_time(), 1),
        (1, offset_time(1), 4),
        (1, offset_time(2), 6),
        (2, offset_time(), 3),
        (3, None, 5),
    ]
    surveys = numbered("tickets_id date_answered satisfaction", *answers)
    rows = on_tables(
        jobs.satisfaction_by_class,
        tickets=[make_ticket(n) for n in range(1, 5)],
        ticket_surveys=surveys,
    )
    assert rows == [(UNCLASSIFIED, 0, 3, 2, 3.5, 0.5)]


def test_accounts_cluster_transitively_by_phone_and_email_ignoring_placeholders(
    on_tables,
):
    phones = ["555-0001", "5550001", None, "000000000", "000000000"]
    rows = on_tables(
        jobs.requester_identity_clusters,
        desk_users=[make_user(n, phone=phone) for n, phone in enumerate(phones, 1)],
        ticket_users=make_ticket_users(
            (1, 2, 1, "a@example.com"), (1, 3, 3, " A@Example.com")
        ),
    )
    assert rows == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_zero_foreign_key_is_unset_unless_referenced_row_exists(on_tables):
    rows = on_tables(
        jobs.desk_integrity_audit,
        tickets=[make_ticket(n, locations_id=n) for n in range(3)],
        desk_locations=numbered("completename", ("Norte",)),
        desk_lookups=[{"id": 0, "kind": "entity"}],
    )
    assert {("tickets.locations_id", 1, 1, 1), ("tickets.entities_id", 3, 0, 0)} < set(
        rows
    )
    assert ("ticket_items.tickets_id", 0, 0, 0) in rows
