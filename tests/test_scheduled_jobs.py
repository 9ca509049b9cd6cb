"""Tests for the daily run, the SQL report batch and the CLI."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deskline import cli
from deskline.plans import daily
from deskline.sources.reports import QUARANTINE, ReportFolder, ReportNotReadyError
from deskline.sources.tables import MissingInputError
from tests.building import (
    T,
    make_agent,
    inbound_call,
    menu_call,
    make_ticket,
    write_table,
    write_tree,
)
from tests.comparing import collect_sorted_rows

TODAY = date(2024, 3, 26)
TOMORROW = date(2024, 3, 27)


@pytest.fixture
def data(tables) -> str:
    malformed = menu_call(T, None, call_comment="whole")
    return tables(
        tickets=[
            make_ticket(1),
            make_ticket(2),
            make_ticket(3, opendate=datetime(2024, 3, 26)),
        ],
        call_records=[
            menu_call(),
            menu_call(source_file="2023/12/31/x"),
            malformed,
            inbound_call(),
        ],
        agent_roster=[make_agent()],
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_interrupted_run_is_unreadable_and_resumes_without_rewriting_reports(
    spark, data, tmp_path
):
    out = str(tmp_path)
    sizes = collect_sorted_rows(
        daily.daily_run(spark, data, out, TODAY), "report", "n_rows", "n_columns"
    )
    assert sizes == [
        ("IVR", 1, 9),
        ("LLAM ENTRANTES", 1, 11),
        ("LLAM SALIENTES", 0, 10),
        ("TICKETS", 2, 12),
    ]
    quarantine = ReportFolder(spark, out).read(QUARANTINE)
    assert collect_sorted_rows(quarantine, "call_comment", "globalcallid_callid") == [
        ("whole", "100")
    ]

    next(daily.publish_reports(spark, data, out, TOMORROW))
    for as_of in (TODAY, TOMORROW):
        with pytest.raises(ReportNotReadyError):
            daily.read_run(spark, out, as_of)

    first_report_mtimes = get_file_mtimes(tmp_path / "TICKETS")
    daily.daily_run(spark, data, out, TOMORROW)
    assert get_file_mtimes(tmp_path / "TICKETS") == first_report_mtimes
    assert [df.count() for df in daily.read_run(spark, out, TOMORROW).values()] == [
        1,
        1,
        0,
        1,
    ]

    completed_run_mtimes = get_file_mtimes(tmp_path)
    daily.daily_run(spark, data, out, TOMORROW)
    assert get_file_mtimes(tmp_path) == completed_run_mtimes
    next(daily.publish_reports(spark, data, out, TOMORROW, rebuild=True))
    assert get_file_mtimes(tmp_path / "TICKETS") != first_report_mtimes


def test_interrupted_rebuild_does_not_reuse_stale_reports(spark, data, tmp_path):
    out = str(tmp_path)
    daily.daily_run(spark, data, out, TODAY)
    write_table(Path(data, "call_records.parquet"), "call_records", [menu_call()] * 5)
    next(daily.publish_reports(spark, data, out, TODAY, rebuild=True))
    with pytest.raises(ReportNotReadyError):
        daily.read_run(spark, out, TODAY)
    daily.daily_run(spark, data, out, TODAY)
    assert [df.count() for df in daily.read_run(spark, out, TODAY).values()] == [
        2,
        0,
        0,
        5,
    ]


def test_call_reports_share_one_scan_and_accept_custom_roster_and_mappings(
    spark, data, tmp_path, monkeypatch
):
    original_write = ReportFolder.write
    input_files = set()

    def instrumented_write(report_folder: ReportFolder, name: str, df, *args):
        input_files.update(df.inputFiles())
        return original_write(report_folder, name, df, *args)

    monkeypatch.setattr(ReportFolder, "write", instrumented_write)
    mappings = {
        f"{report_type}.csv": "source,label\nhuntpilotdn,Piloto\n"
        for report_type in ("ivr", "outbound")
    }
    roster_csv = "NOMBRE JABBER,Anexo,NOMBRE DE AGENTE\nCSF1,30101.0,Eva\n"
    mappings["inbound.csv"] = "source,label\nanexo,Línea\n"
    input_dir = write_tree(tmp_path / "in", {**mappings, "roster.csv": roster_csv})
    daily.daily_run(
        spark,
        data,
        str(tmp_path),
        TODAY,
        roster_path=f"{input_dir}/roster.csv",
        mapping_dir=input_dir,
    )
    assert collect_sorted_rows(
        daily.read_run(spark, str(tmp_path), TODAY)["LLAM ENTRANTES"], "`Línea`"
    ) == [("30101",)]
    assert input_files and not any("call_records" in path for path in input_files)
    staged_columns = spark.read.parquet(
        *(path for path in input_files if "/stage-" in path), mergeSchema=True
    ).columns
    assert "huntpilotdn" in staged_columns and "pkid" not in staged_columns


def test_run_fails_before_writing_when_tables_or_columns_are_missing(spark, tmp_path):
    path = tmp_path / "data/tickets.parquet"
    write_table(path, "tickets", [make_ticket(1)])
    pq.write_table(pq.read_table(path).drop_columns("closedate"), path)
    with pytest.raises(
        MissingInputError, match="column tickets.closedate.*table agent_roster"
    ):
        daily.daily_run(spark, str(path.parent), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_runs_job_and_saves_result(spark, data, tmp_path, capsys):
    cli.main(
        [
            "open-ticket-aging",
            "--data-dir",
            data,
            "--as-of",
            "2024-03-27",
            "--save-in",
            str(tmp_path),
        ]
    )
    assert "1 rows, 6 columns" in capsys.readouterr().out
    assert collect_sorted_rows(
        ReportFolder(spark, tmp_path).read("open-ticket-aging", TOMORROW), "n_tickets"
    ) == [(3,)]


def test_cli_requires_output_dir_and_as_of_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily-run", "--data-dir", "anywhere"])
    assert "required: --output-dir, --as-of" in capsys.readouterr().err
