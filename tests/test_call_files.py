"""Tests for reading directory trees of call files and for the stores built from them."""

import io
import os
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskline.calls.layouts import IVR
from deskline.calls.restatement import PublishedReports
from deskline.plans import call_intake, call_reports
from deskline.sources.call_files import (
    RANGE_BYTES,
    read_lines_in_range,
    parse_call_files,
    read_call_files,
)
from deskline.sources.file_tree import list_tree
from deskline.sources.reports import QUARANTINE, ReportFolder, ReportNotReadyError
from deskline.sources.schemas import RECORD_COLUMNS
from deskline.sources.storage import StoragePath
from deskline.sources.versioned import VersionedTable
from tests.building import (
    T,
    make_agent,
    make_call_file,
    inbound_call,
    menu_call,
    write_tree,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows

# The byte-order marks, blank lines, truncated rows and repeated header are intentional.
FILE_CONTENTS = {
    "2024/01/a": 'cdrRecordType,pkid,comment\nINTEGER,VARCHAR,VARCHAR\n1,007,"a, ""b"""\n\n1,"",NA\n1,cut',
    "2024/01/copia de respaldo/b+c 100% [1].bak": '\N{BYTE ORDER MARK}"COMMENT","PKID"\r\n" x\\ ",8\r\n\r\n',
    "2024/c.csv": '\npkid,siteTag,"odd, name.",file_path\n9,norte,y,z\n',
    "2023/d.txt": "cdrRecordType,globalCallID_callManagerId\n1,3\n" * 2,
    "header only": "pkid,recordingTag\n",
    "empty": "",
}


@pytest.mark.parametrize("range_bytes", [RANGE_BYTES, 13, 1])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, range_bytes):
    root = write_tree(tmp_path / "drop [a]", FILE_CONTENTS)
    records_df = parse_call_files(list_tree(spark, root), root, range_bytes)
    assert records_df.columns == ["file_path", *RECORD_COLUMNS, "extra_columns"]
    extra_columns = records_df.filter("pkid = '9'").first().extra_columns
    assert extra_columns == {"sitetag": "norte", "odd, name.": "y", "file_path": "z"}
    records_df = records_df.withColumn("sitetag", records_df.extra_columns["sitetag"])
    assert_rows_equal(
        collect_sorted_rows(
            records_df, "file_path", "cdrrecordtype", "pkid", "call_comment", "sitetag"
        ),
        [
            ("2024/01/a", "INTEGER", "VARCHAR", "VARCHAR", None),
            ("2024/01/a", "1", "007", 'a, "b"', None),
            ("2024/01/a", "1", None, "NA", None),
            ("2024/01/a", "1", "cut", None, None),
            ("2024/01/copia de respaldo/b+c 100% [1].bak", None, "8", " x\\ ", None),
            ("2024/c.csv", None, "9", None, "norte"),
            *[
                ("2023/d.txt", record_type, None, None, None)
                for record_type in ("1", "cdrRecordType", "1")
            ],
        ],
    )


@pytest.mark.parametrize(
    ("folders_per_task", "range_bytes"), [(2000, RANGE_BYTES), (0, 3)]
)
def test_reads_hidden_and_special_file_names_and_strips_boms(
    spark, tmp_path, folders_per_task, range_bytes
):
    paths = [
        "2024/_b",
        "2024/.c",
        "2024/_old/d",
        "2024/e._COPYING_",
        "2024/a.gz",
        "2024/12:30/cdr_12:30",
    ]
    root = write_tree(
        tmp_path, dict.fromkeys(paths, "\n\ufeffpkid\n\ufeff\n\ufeffa\r\n")
    )
    records_df = parse_call_files(
        list_tree(spark, root, "2024", folders_per_task), root, range_bytes
    )
    assert collect_sorted_rows(records_df, "file_path", "pkid") == [
        (path, "a") for path in sorted(paths)
    ]


@settings(deadline=None, database=None)
@given(st.text("añ,\r\n", max_size=40), st.integers(1, 12))
def test_each_line_belongs_to_exactly_one_byte_range(text, range_bytes):
    content = f" \npkid\n{text}".encode()
    splits = [
        read_lines_in_range(io.BytesIO(content), start, start + range_bytes)
        for start in range(0, len(content), range_bytes)
    ]
    assert {header for header, _ in splits} == {"pkid\n"} and "".join(
        lines for _, lines in splits
    ) == text


def test_preserves_any_number_of_extra_columns(spark, tmp_path):
    header = ",".join(f"c{index}" for index in range(3000))
    root = write_tree(tmp_path, {"wide": f'{header}\n"a,""b""","",' + "x," * 2997})
    (record,) = read_call_files(spark, root).collect()
    assert [record.extra_columns[f"c{index}"] for index in (0, 1, 2998, 2999)] == [
        'a,"b"',
        None,
        "x",
        None,
    ]


def test_large_file_is_split_across_partitions(spark, tmp_path):
    root = write_tree(
        tmp_path, {"big": "duration,pkid\n" + "".join(f"1,{n}\n" for n in range(5000))}
    )
    records_df = parse_call_files(list_tree(spark, root), root, range_bytes=200)
    rows = collect_sorted_rows(
        records_df.selectExpr("int(pkid)", "spark_partition_id()")
    )
    assert [pkid for pkid, _ in rows] == list(range(5000))
    assert len({partition_id for _, partition_id in rows}) >= min(
        6, spark.sparkContext.defaultParallelism
    )


def test_missing_year_folder_returns_empty_but_missing_root_raises(spark, tmp_path):
    assert read_call_files(spark, write_tree(tmp_path, FILE_CONTENTS), 2025).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_call_files(spark, str(tmp_path / "nowhere"), 2024)


def test_ingest_writes_all_columns(spark, tmp_path):
    call_intake.ingest_tree(
        spark, write_tree(tmp_path / "files", FILE_CONTENTS), str(tmp_path / "out")
    )
    receipt = ReportFolder(spark, tmp_path / "out").receipt(call_intake.RAW_RECORDS)
    assert (receipt.n_rows, receipt.n_columns) == (9, 131)


def test_counts_files_per_folder_directly_and_recursively(spark, tmp_path):
    assert collect_sorted_rows(
        call_intake.count_tree_files(
            spark, write_tree(tmp_path, FILE_CONTENTS | {"_hidden": "x"})
        )
    ) == [
        (".", 3, 7),
        ("2023", 1, 1),
        ("2024", 1, 3),
        ("2024/01", 1, 2),
        ("2024/01/copia de respaldo", 1, 1),
    ]


def test_consolidate_overwrites_only_target_year_partition(spark, tmp_path):
    files_dir = write_tree(tmp_path / "files", FILE_CONTENTS)
    out_dir = str(tmp_path / "out")
    for year in (2023, 2024, 2024):
        call_intake.consolidate_year(spark, files_dir, year, out_dir)
    store_df = call_intake.open_yearly_store(spark, out_dir).read()
    assert collect_sorted_rows(store_df.groupBy("folder_year").count()) == [
        (2023, 3),
        (2024, 6),
    ]
    assert collect_sorted_rows(
        store_df.filter("extra_columns.sitetag IS NOT NULL"), "pkid"
    ) == [("9",)]


def test_merge_upserts_resent_records_as_full_rows(spark, tables, tmp_path):
    stored_records = [
        menu_call(pkid="untouched", source_file="2023/12/01/x", huntpilotdn="old"),
        menu_call(pkid="resent", source_file="2024/03/20/x", huntpilotdn="old"),
        menu_call(pkid="beside", source_file="2024/03/20/x", huntpilotdn="old"),
        menu_call(pkid=""),
    ]
    incoming_files = {
        "2024/03/05/a": make_call_file(
            menu_call(pkid="resent", huntpilotdn="first"),
            menu_call(T, None, pkid="beside"),
        ),
        "2024/03/06/a": make_call_file(
            menu_call(pkid="resent", huntpilotdn="second"), *[menu_call(pkid="new")] * 2
        ),
    }
    data_dir = tables(call_records=stored_records)
    out_dir = tmp_path / "out"
    expected = [
        ("beside", "stored", "old"),
        ("new", "file", None),
        ("resent", "file", "second"),
        ("untouched", "stored", "old"),
    ]

    def run_merge(dir_name: str, files: dict) -> list[tuple]:
        merged_df = call_intake.merge_new_files(
            spark, data_dir, write_tree(tmp_path / dir_name, files), str(out_dir)
        )
        return collect_sorted_rows(merged_df, "pkid", "origin", "huntpilotdn")

    assert run_merge("all", incoming_files) == expected
    written_files = set(out_dir.glob("records/*/period=*/*.parquet"))
    assert run_merge("all", incoming_files) == expected
    assert (
        run_merge("older", {"2024/03/05/a": incoming_files["2024/03/05/a"]}) == expected
    )
    assert set(out_dir.glob("records/*/period=*/*.parquet")) == written_files

    quarantine_df = VersionedTable(spark, out_dir / "quarantine", "period").read()
    assert collect_sorted_rows(quarantine_df, "pkid", "bad_columns") == [
        ("", ["pkid"]),
        ("beside", ["datetimeconnect"]),
    ]


def test_distinct_and_invalid_records_are_written_with_all_columns(
    spark, tables, tmp_path
):
    records = [
        menu_call(call_comment=""),
        menu_call(source_file="2024/b"),
        menu_call(source_file="2024/a"),
        menu_call(0, T, T - 1, callingpartynumber=None),
        menu_call(cdrrecordtype="INTEGER"),
    ]
    data_dir = tables(call_records=records)
    reports = ReportFolder(spark, tmp_path)
    distinct_df = call_intake.cdr_distinct_records(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(
        distinct_df.filter("copies > 1"), "first_file", "copies"
    ) == [("2024/a", 2)]
    assert set(RECORD_COLUMNS) < set(reports.read(call_intake.DISTINCT_RECORDS).columns)

    call_intake.cdr_quality_audit(spark, data_dir, str(tmp_path))
    assert set(RECORD_COLUMNS) < set(reports.read(call_intake.INVALID_RECORDS).columns)
    expected_faults = ["no_origination", "disconnect_before_connect", "no_caller"]
    assert collect_sorted_rows(reports.read(call_intake.INVALID_RECORDS), "faults") == [
        (expected_faults,)
    ]


def test_merge_parses_only_new_and_modified_files(spark, empty_dir, tmp_path):
    def run_merge() -> list[str]:
        merged_df = call_intake.merge_new_files(
            spark, empty_dir, str(tmp_path / "files"), str(tmp_path / "out")
        )
        return [pkid for (pkid,) in collect_sorted_rows(merged_df, "pkid")]

    def write_call_file(name: str, pkid: str, mtime: int) -> None:
        write_tree(tmp_path / "files", {name: make_call_file(menu_call(pkid=pkid))})
        os.utime(tmp_path / "files" / name, (mtime, mtime))

    write_call_file("same", "a", 1)
    write_call_file("changed", "b", 1)
    assert run_merge() == ["a", "b"]
    # The first file keeps its size and mtime, so its new content would appear only if it were re-parsed.
    write_call_file("same", "x", 1)
    write_call_file("changed", "c", 2)
    write_call_file("new", "d", 1)
    assert run_merge() == ["a", "b", "c", "d"]


def test_bundle_from_store_and_roster_csv_matches_bundle_from_files(spark, tmp_path):
    malformed_record = inbound_call(T, None, comment="keep me")
    files = {
        "2024/a": make_call_file(menu_call(), inbound_call(), malformed_record),
        "2023/b": make_call_file(inbound_call()),
    }
    files_dir = write_tree(tmp_path / "files", files)
    out_dir = str(tmp_path / "out")
    header = "NOMBRE JABBER,Anexo,NOMBRE DE AGENTE"
    roster_files = {
        f"{name}.csv": f"{header}\nCSF1,30101.0,{name}\n" for name in ("Ana", "Eva")
    }
    write_tree(tmp_path, roster_files)
    for year in (2023, 2024):
        call_intake.consolidate_year(spark, files_dir, year, out_dir)
    rows_from_files = collect_sorted_rows(
        call_reports.write_bundle(spark, files_dir, str(tmp_path / "Ana.csv"), out_dir)
    )
    write_tree(tmp_path / "files", dict.fromkeys(files, ""))

    rows_from_store = collect_sorted_rows(
        call_reports.write_bundle_from_store(
            spark, out_dir, str(tmp_path / "Eva.csv"), 2024, out_dir
        )
    )
    assert [row[3:5] for row in rows_from_store] == [(None, None), ("30101", "Eva")]
    assert rows_from_store == [
        tuple("Eva" if value == "Ana" else value for value in row)
        for row in rows_from_files
    ]
    bundle_folder = ReportFolder(spark, f"{out_dir}/call_bundle")
    assert collect_sorted_rows(
        bundle_folder.read(QUARANTINE), "call_comment", "globalcallid_callid"
    ) == [("keep me", "100")]

    assert len(call_reports.read_bundle(spark, out_dir)) == 3
    bundle_folder.start_run()
    with pytest.raises(ReportNotReadyError):
        call_reports.read_bundle(spark, out_dir)


def test_invalid_mapping_leaves_previous_bundle_readable(spark, tmp_path):
    files_dir = write_tree(tmp_path / "files", {"2024/a": make_call_file(menu_call())})
    out_dir = str(tmp_path / "out")
    source_columns = {"inbound": "pkid", "outbound": "pkid", "ivr": "no_such_field"}
    mapping_files = {
        f"{report_name}.csv": f"source,label\n{column},Id\n"
        for report_name, column in source_columns.items()
    }
    input_dir = write_tree(
        tmp_path / "in",
        mapping_files
        | {"roster.csv": "NOMBRE JABBER,Anexo,NOMBRE DE AGENTE\nCSF1,1,Eva\n"},
    )
    call_reports.write_bundle(spark, files_dir, f"{input_dir}/roster.csv", out_dir)
    with pytest.raises(ValueError, match="no_such_field"):
        call_reports.write_bundle(
            spark, files_dir, f"{input_dir}/roster.csv", out_dir, mapping_dir=input_dir
        )
    assert [df.count() for df in call_reports.read_bundle(spark, out_dir).values()] == [
        0,
        0,
        1,
    ]


def test_restatement_overwrites_only_changed_days_and_recovers_from_interruption(
    spark, tables, tmp_path, monkeypatch
):
    def make_call_on_day(day_offset: int, pkid: str) -> dict:
        return menu_call(
            *[T + day_offset * 86400 + seconds for seconds in (0, 5, 65)], pkid=pkid
        )

    def run_restatement() -> list[tuple]:
        return collect_sorted_rows(
            call_intake.restate_call_reports(
                spark, data_dir, files_dir, str(out_dir)
            ).drop("report")
        )

    def fail_on_second_commit(path: StoragePath, text: str) -> None:
        if str(path).endswith("published_reports/_versions/v0000000002.json"):
            raise InterruptedError("stopped for the test")
        path.publish(text.encode())

    data_dir = tables(
        call_records=[
            make_call_on_day(0, "stays"),
            make_call_on_day(1, "moves"),
            make_call_on_day(2, "twin"),
        ],
        agent_roster=[make_agent()],
    )
    files_dir = write_tree(
        tmp_path / "files",
        {"2024/03/09/a": make_call_file(make_call_on_day(2, "moves"))},
    )
    out_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "publish_text", fail_on_second_commit)
        run_restatement()
    assert collect_sorted_rows(PublishedReports(spark, out_dir).read(IVR), "Fecha") == [
        (f"0{day}/03/2024",) for day in (4, 5, 6)
    ]

    assert run_restatement() == [
        (date(2024, 3, 4), 1, 1, 0, 0),
        (date(2024, 3, 5), 1, 0, 0, 1),
        (date(2024, 3, 6), 1, 2, 1, 0),
    ]
    assert len(list(out_dir.glob("published_reports/*/call_day=2024-03-04"))) == 1
    assert run_restatement() == [
        (date(2024, 3, 4), 1, 1, 0, 0),
        (date(2024, 3, 6), 2, 2, 0, 0),
    ]
    assert PublishedReports(spark, out_dir).table.version == 2
