"""Tests for report folders, versioned tables, the checkpoint directory and the roster CSV reader."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from deskline.sources.reports import ReportFolder, ReportNotReadyError
from deskline.sources.roster import read_roster, read_roster_sheet
from deskline.sources.storage import StoragePath
from deskline.sources.tables import MissingInputError, create_local_df
from deskline.sources.versioned import VersionedTable
from deskline.workspace import materialize, get_checkpoint_dir
from tests.building import write_tree
from tests.comparing import collect_sorted_rows


def create_partition_rows(spark, *rows):
    return create_local_df(spark, rows, "part int, value string")


def test_report_read_raises_on_date_mismatch_or_after_failed_write(spark, tmp_path):
    reports = ReportFolder(spark, tmp_path)
    reports.write("A", spark.range(3), date(2024, 3, 25))
    with pytest.raises(ReportNotReadyError, match="2024-03-25"):
        reports.read("A", date(2024, 3, 26))
    with pytest.raises(PySparkException):
        reports.write(
            "A", spark.range(3).selectExpr("int(raise_error('lost' || id)) AS id")
        )
    with pytest.raises(ReportNotReadyError):
        reports.read("A")


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "_hidden"])
def test_report_write_rejects_unsafe_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot name"):
        ReportFolder(spark, tmp_path).write(name, spark.range(1))


def test_report_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_tree(tmp_path, {"A/minutes.txt": "keep"})
    with pytest.raises(FileExistsError):
        ReportFolder(spark, tmp_path).write("A", spark.range(1))
    assert (tmp_path / "A/minutes.txt").read_text() == "keep"


def test_append_replace_and_compact_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "a table", "part")
    table.append(create_partition_rows(spark, (1, "a"), (2, "b"), (-3, "c")), read_to=1)
    table.append(create_partition_rows(spark, (1, "d")))
    table.replace([2, -3], table.read([2]).selectExpr("part", "upper(value) AS value"))
    expected = [(1, "a"), (1, "d"), (2, "B")]

    reopened = VersionedTable(spark, tmp_path / "a table", "part")
    assert (collect_sorted_rows(reopened.read()), reopened.notes) == (
        expected,
        {"read_to": 1},
    )
    assert all("part=2" in path for path in reopened.read([2, 7]).inputFiles())
    assert reopened.unused_folders() == []

    reopened.compact()
    assert collect_sorted_rows(reopened.read()) == expected
    assert (len(reopened.read().inputFiles()), len(reopened.unused_folders())) == (2, 2)


def test_repeated_appends_trigger_auto_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("deskline.sources.versioned.APPENDS_PER_COMPACTION", 3)
    for value in "abc":
        VersionedTable(spark, tmp_path, "part").append(
            create_partition_rows(spark, (1, value)), last=value
        )
    table = VersionedTable(spark, tmp_path, "part")
    assert (table.read().count(), len(table.read().inputFiles()), table.notes) == (
        3,
        1,
        {"last": "c"},
    )


def test_failure_before_commit_preserves_previous_version(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    VersionedTable(spark, tmp_path, "part").append(
        create_partition_rows(spark, (1, "old"))
    )
    monkeypatch.setattr(StoragePath, "publish_text", raise_interrupted)
    with pytest.raises(InterruptedError):
        VersionedTable(spark, tmp_path, "part").overwrite(
            create_partition_rows(spark, (1, "new"))
        )
    assert collect_sorted_rows(VersionedTable(spark, tmp_path, "part").read()) == [
        (1, "old")
    ]


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = VersionedTable(spark, tmp_path, "part")
    second_writer = VersionedTable(spark, tmp_path, "part")
    first_writer.append(create_partition_rows(spark, (1, "first")))
    with pytest.raises(FileExistsError):
        second_writer.append(create_partition_rows(spark, (1, "second")))


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert (
        VersionedTable(spark, tmp_path, "part", "value string, part int")
        .read()
        .isEmpty()
    )
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path, "part").read()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_roster_sheet_resolves_first_seven_columns_by_header(
    spark, tmp_path, empty_dir
):
    csv_files = {
        "good.csv": 'Anexo,NOMBRE JABBER,NOMBRE DE AGENTE,a,b,c,d,Sede\n30890.0,CSF1,"Ruiz, Eva",,,,,x\n00123,CSF2\n',
        "late.csv": "Anexo,NOMBRE DE AGENTE,a,b,c,d,e,NOMBRE JABBER\n",
    }
    write_tree(tmp_path, csv_files)
    roster = read_roster_sheet(spark, str(tmp_path / "good.csv"))
    assert roster.dtypes == read_roster(spark, empty_dir).dtypes
    assert collect_sorted_rows(roster, "anexo", "nombre_de_agente", "sede") == [
        ("00123", None, None),
        ("30890", "Ruiz, Eva", None),
    ]
    with pytest.raises(MissingInputError, match="nombre_jabber"):
        read_roster_sheet(spark, str(tmp_path / "late.csv"))
