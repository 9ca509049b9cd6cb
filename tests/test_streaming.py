"""Tests for the streaming jobs, fed one micro-batch at a time. Each batch restarts the job from its checkpoint."""

import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deskline.operators.joins import SemiJoinFilter
from deskline.plans import streams
from deskline.sources.call_files import RANGE_BYTES
from deskline.sources.storage import StoragePath
from deskline.sources.versioned import VersionedTable
from deskline.streaming.job import is_batch_committed
from tests.building import (
    T,
    make_agent,
    make_call_file,
    inbound_call,
    to_local_datetime,
    menu_call,
    make_outbound_call,
    make_ticket,
    write_table,
    write_tree,
)
from tests.comparing import get_executed_plan, collect_sorted_rows

MIDNIGHT = T + 14 * 3600


@pytest.fixture
def feed(spark, tables, tmp_path) -> Callable:
    """Return a helper that writes rows to a new landing file and runs a job until all input is processed."""
    static_dir = tables(
        agent_roster=[make_agent()],
        tickets=[make_ticket(1), make_ticket(2**30), make_ticket(3, is_deleted=1)],
    )
    batch_ids = count()

    def write_and_run(job: Callable, *rows: dict) -> list[tuple]:
        table_by_job = {
            streams.follow_ticket_effort: "ticket_tasks",
            streams.follow_status_history: "ticket_status_changes",
        }
        table = table_by_job.get(job, "call_records")
        write_table(tmp_path / f"landing/{next(batch_ids)}.parquet", table, rows)
        data_dir_args = [static_dir] if "data_dir" in job.__annotations__ else []
        return collect_sorted_rows(
            job(spark, *data_dir_args, str(tmp_path / "landing"), str(tmp_path / "job"))
        )

    return write_and_run


@pytest.fixture
def crash(monkeypatch) -> Callable:
    """Return a helper that runs a step and injects a failure just before or after a table commits its batch."""
    original_publish_text = StoragePath.publish_text

    def run_with_failure(table: str, step: Callable, after: bool = False) -> None:
        def publish_or_fail(path: StoragePath, text: str) -> None:
            is_target = f"/{table}/_versions/" in str(path)
            if after or not is_target:
                original_publish_text(path, text)
            if is_target:
                raise InterruptedError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(StoragePath, "publish_text", publish_or_fail)
            step()

    return run_with_failure


def test_files_are_ingested_exactly_once_regardless_of_layout_or_age(
    spark, tmp_path, crash
):
    def ingest(files: dict) -> list[tuple]:
        root = write_tree(tmp_path / "files", files)
        if "old" in files:
            os.utime(tmp_path / "files/old", (1, 1))
        records_df = streams.follow_call_files(spark, root, str(tmp_path / "job"))
        return collect_sorted_rows(records_df, "file_path", "datetimeconnect_hour")

    assert ingest({}) == []
    malformed_call = menu_call(T, None, comment="whole")
    crash(
        "quarantine",
        lambda: ingest(
            {"a b/1": make_call_file(menu_call(), menu_call(), malformed_call)}
        ),
    )
    assert ingest({"old": make_call_file(menu_call(sitetag="x"))}) == [
        (p, "10:00:05") for p in ("a b/1", "a b/1", "old")
    ]
    quarantine_df = VersionedTable(spark, tmp_path / "job/quarantine", "lot").read()
    assert collect_sorted_rows(
        quarantine_df, "call_comment", "globalcallid_callid"
    ) == [("whole", "100")]


def test_ingests_multi_range_files_and_special_file_names(spark, tmp_path):
    records = [menu_call(comment="x" * (RANGE_BYTES // 99))] * 100
    root = write_tree(
        tmp_path / "files",
        {
            "large": make_call_file(*records),
            "_old/.12:30.gz": make_call_file(menu_call()),
        },
    )
    ingested_df = streams.follow_call_files(spark, root, str(tmp_path / "job"))
    assert collect_sorted_rows(ingested_df.groupBy("file_path").count()) == [
        ("_old/.12:30.gz", 1),
        ("large", 100),
    ]


def test_crash_between_report_commits_does_not_lose_or_duplicate_rows(
    spark, tmp_path, feed, crash
):
    job = streams.follow_call_reports
    malformed_call = menu_call(None, call_comment="whole")
    crash(
        "IVR",
        lambda: feed(
            job, menu_call(), inbound_call(T, 0), make_outbound_call(), malformed_call
        ),
    )
    assert feed(job, menu_call()) == [
        ("IVR", "04/03/2024", 2, 0, 120),
        ("LLAM ENTRANTES", "04/03/2024", 1, 1, 0),
        ("LLAM SALIENTES", "04/03/2024", 1, 0, 60),
    ]
    quarantine_df = VersionedTable(spark, tmp_path / "job/quarantine", "lot").read()
    assert collect_sorted_rows(
        quarantine_df, "call_comment", "globalcallid_callid"
    ) == [("whole", "100")]


def test_deduplication_keeps_first_occurrence_regardless_of_lateness(feed, crash):
    job = streams.follow_distinct_records
    year_seconds = 365 * 86400
    first_call = menu_call(pkid="a", callingpartynumber=None)
    crash(
        "records",
        lambda: feed(
            job,
            first_call,
            first_call,
            menu_call(T + year_seconds, pkid="b"),
            menu_call(pkid=""),
        ),
        after=True,
    )
    rows = feed(
        job,
        first_call | {"source_file": "later"},
        menu_call(pkid="a"),
        menu_call(T - year_seconds, pkid="c"),
    )
    assert [(row[0], row[4]) for row in rows] == [
        ("a", None),
        *[(pkid, "05550001") for pkid in "abc"],
    ]


@pytest.mark.parametrize("after", [False, True])
def test_late_event_updates_its_four_sliding_windows(feed, crash, after):
    job = streams.follow_wallboard
    feed(job, menu_call(T, T, T + 30), menu_call(*[T + 90 * 86400] * 3))
    crash("windows", lambda: feed(job, menu_call(T, 0, T + 899)), after)
    assert feed(job, menu_call(T, T + 900, 0))[:5] == [
        (to_local_datetime(T - 2700), 2, 1, 30),
        *[(to_local_datetime(T - offset), 3, 1, 30) for offset in (1800, 900, 0)],
        (to_local_datetime(T + 900), 1, 0, None),
    ]


def test_late_attempt_merges_two_episodes_across_midnight(feed, crash):
    job = streams.follow_caller_episodes
    before_midnight = MIDNIGHT - 1800
    after_midnight = MIDNIGHT + 1800
    assert (
        len(
            feed(
                job,
                *[
                    inbound_call(T, 0, ts)
                    for ts in (before_midnight, after_midnight, after_midnight + 1801)
                ],
            )
        )
        == 3
    )
    crash(
        "episodes",
        lambda: feed(
            job, inbound_call(T, 0, MIDNIGHT), inbound_call(T, 0, before_midnight)
        ),
    )
    answered_call = inbound_call(T, after_midnight, after_midnight + 9)
    feed(job, answered_call)
    assert feed(job, answered_call) == [
        (
            "05550001",
            to_local_datetime(before_midnight),
            to_local_datetime(after_midnight),
            3,
            1,
        ),
        (
            "05550001",
            to_local_datetime(after_midnight + 1801),
            to_local_datetime(after_midnight + 1801),
            1,
            0,
        ),
    ]


def test_episode_is_extended_across_period_boundaries(feed):
    job = streams.follow_caller_episodes
    last_ts = T + 5 * 86400
    feed(job, *[inbound_call(T, 0, ts) for ts in range(T, last_ts, 1800)])
    assert feed(job, inbound_call(T, 0, last_ts)) == [
        ("05550001", to_local_datetime(T), to_local_datetime(last_ts), 241, 0)
    ]


def test_call_legs_are_joined_once_regardless_of_arrival_order(feed, crash):
    job = streams.follow_menu_handoffs
    menu_end = T + 9 * 3600 - 10
    menu_leg = menu_call(T, T, menu_end)
    assert (
        feed(
            job,
            inbound_call(menu_end + 60, 0),
            inbound_call(menu_end + 61),
            inbound_call(menu_end - 1),
        )
        == []
    )
    crash("pairs", lambda: feed(job, menu_leg))
    rows = feed(
        job,
        menu_leg,
        inbound_call(menu_end),
        inbound_call(menu_end, globalcallid_callid="other"),
    )
    assert rows == [
        ("a", "1", "100", to_local_datetime(menu_end), "CSF1", *pair)
        for pair in [(0, True), (60, False)]
    ]


def test_late_task_updates_totals_without_replacing_latest_task(feed, crash):
    def make_task(task_id: int, ticket_id: int, day: int | None) -> dict:
        task_date = day and datetime(2024, 3, day)
        return {
            "id": task_id,
            "tickets_id": ticket_id,
            "users_id": task_id,
            "taskdate": task_date,
            "actiontime": 60,
        }

    job = streams.follow_ticket_effort
    crash(
        "totals",
        lambda: feed(
            job,
            make_task(5, 1, 9),
            make_task(1, 2**30, None),
            make_task(2, 3, 1),
            make_task(3, 4, 1),
        ),
        after=True,
    )
    assert feed(job, make_task(4, 1, 9), make_task(6, 1, 2), make_task(7, 1, None)) == [
        (1, 4, 240, datetime(2024, 3, 9), 5),
        (2**30, 1, 60, None, 1),
    ]


def test_late_status_changes_split_and_extend_stored_periods(feed, crash):
    def make_change(change_id: int, day: int | None, status: int) -> dict:
        return {
            "id": change_id,
            "tickets_id": 7,
            "changed_at": day and datetime(2024, 3, day),
            "new_status": status,
        }

    def apply_changes(*changes: dict) -> list[tuple]:
        return [
            (period_no, status, start.day, end and end.day)
            for _, period_no, status, start, end in feed(job, *changes)
        ]

    job = streams.follow_status_history
    initial_periods = apply_changes(
        make_change(1, 1, 1),
        make_change(2, 5, 1),
        make_change(3, 9, 5),
        make_change(4, None, 6),
    )
    assert initial_periods == [(1, 1, 1, 9), (2, 5, 9, None)]
    crash("periods", lambda: feed(job, make_change(5, 3, 4)))
    assert apply_changes(make_change(6, 7, 5), make_change(7, 5, 2)) == [
        (1, 1, 1, 3),
        (2, 4, 3, 5),
        (3, 1, 5, 5),
        (4, 2, 5, 7),
        (5, 5, 7, None),
    ]


@pytest.mark.parametrize(
    "job",
    [
        streams.follow_distinct_records,
        streams.follow_menu_handoffs,
        streams.follow_caller_episodes,
    ],
)
def test_small_batch_shuffles_and_writes_only_rows_for_affected_keys(
    feed, tmp_path, monkeypatch, job
):
    def make_legs(call_ids: range, delay: int) -> list[dict]:
        keys = [
            {
                "pkid": str(n),
                "globalcallid_callid": str(n),
                "callingpartynumber": f"555{n:05d}",
            }
            for n in call_ids
        ]
        return [
            make_leg(T + delay, T + delay, T + delay, **key)
            for key in keys
            for make_leg in (menu_call, inbound_call)
        ]

    def spy_select_from(key_filter: SemiJoinFilter, stored_df):
        selected_df = original_select_from(key_filter, stored_df)
        selection_stats.append(
            (selected_df.count(), "hashpartitioning" in get_executed_plan(selected_df))
        )
        return selected_df

    def count_written_rows() -> int:
        return sum(
            pq.read_metadata(part_file).num_rows
            for part_file in (tmp_path / "job").rglob("part-*.parquet")
        )

    initial_rows = feed(job, *make_legs(range(3000), 0))
    original_select_from = SemiJoinFilter.select_from
    selection_stats = []
    initial_row_count = count_written_rows()
    monkeypatch.setattr(SemiJoinFilter, "select_from", spy_select_from)
    assert feed(job, *make_legs(range(1), 0), *make_legs(range(4), 10)) != initial_rows
    assert selection_stats and all(
        0 < n_rows <= 20 and not shuffled for n_rows, shuffled in selection_stats
    )
    assert 0 < count_written_rows() - initial_row_count <= 20


def test_long_running_file_stream_discovers_new_files_and_cleans_up_staging_tables(
    spark, tmp_path
):
    def wait_for_records(n_records: int) -> None:
        deadline = time.monotonic() + 120
        while (
            VersionedTable(spark, tmp_path / "job/records", "lot", "lot int")
            .read()
            .count()
            < n_records
        ):
            assert (
                time.monotonic() < deadline and not stream_future.done()
            ), stream_future.result(0)
            time.sleep(0.5)

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    root = write_tree(tmp_path / "files", {"a": make_call_file(menu_call())})
    initial_staging_tables = set(checkpoint_dir.glob("stage-*"))
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            streams.follow_call_files,
            spark,
            root,
            str(tmp_path / "job"),
            every="1 second",
        )
        try:
            wait_for_records(1)
            write_tree(tmp_path / "files", {"b": make_call_file(menu_call())})
            wait_for_records(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert (
        stream_future.result().count() == 2
        and set(checkpoint_dir.glob("stage-*")) == initial_staging_tables
    )


def test_raises_when_checkpoint_is_behind_table(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "part")
    table.append(spark.range(1).selectExpr("id", "0 AS part"), batch_id=5)
    assert is_batch_committed(table, 5) and not is_batch_committed(table, 6)
    with pytest.raises(RuntimeError, match="batch 0"):
        is_batch_committed(table, 0)
