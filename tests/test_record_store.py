"""Tests that the record store's rescans, shuffles and sorts scale with the number of duplicate and new records."""

from collections import Counter
from collections.abc import Iterator
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from deskline.calls.centre import CallCentre
from deskline.calls.layouts import INBOUND, IVR
from deskline.calls.restatement import PublishedReports
from deskline.calls.store import FROM_FILE, STORED, RecordStore, deduplicate_records
from deskline.operators.joins import BROADCAST_LIMIT_KEY
from deskline.operators.sparse_join import mark_join_candidates
from deskline.plans import call_intake
from deskline.session import overridden
from deskline.sources.tables import read_table
from deskline.sources.versioned import NULL_PARTITION, VersionedTable
from tests.building import (
    T,
    make_agent,
    make_call_file,
    inbound_call,
    menu_call,
    make_outbound_call,
    write_tree,
)
from tests.comparing import collect_sorted_rows

N_STORED_RECORDS = 600


def iter_plan_nodes(plan) -> Iterator:
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from iter_plan_nodes(plan.plan())
    else:
        yield plan
        for i in range(plan.children().size()):
            yield from iter_plan_nodes(plan.children().apply(i))


@pytest.fixture
def whole_records(monkeypatch) -> Counter:
    """Count the full-width records ``shuffled``, and ``sorted`` into partitions, across all Parquet writes."""
    counts = Counter()
    original_write = DataFrameWriter.parquet

    def instrumented_write(writer: DataFrameWriter, path: str) -> None:
        df = writer._df
        if "huntpilotdn" in df.columns:
            execution = df._jdf.queryExecution()
            n_rows = execution.toRdd().count()
            for node in iter_plan_nodes(execution.executedPlan()):
                if (
                    node.nodeName() == "Exchange"
                    and "huntpilotdn" in node.schema().catalogString()
                ):
                    counts["shuffled"] += (
                        node.metrics().apply("shuffleRecordsWritten").value()
                    )
            if (
                "/write=" in path
                and df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
                == "0"
            ):
                counts["sorted"] += n_rows
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", instrumented_write)
    return counts


@pytest.fixture
def shuffled(monkeypatch) -> Counter:
    """Count the values shuffled per column across all Parquet writes."""
    counts = Counter()
    original_write = DataFrameWriter.parquet

    def instrumented_write(writer: DataFrameWriter, path: str) -> None:
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        for node in iter_plan_nodes(execution.executedPlan()):
            if node.nodeName() == "Exchange":
                n_rows = node.metrics().apply("shuffleRecordsWritten").value()
                counts.update(dict.fromkeys(node.schema().fieldNames(), n_rows))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", instrumented_write)
    return counts


@pytest.fixture
def scanned(monkeypatch) -> Counter:
    """Count the values scanned from Parquet files per column across all Parquet writes."""
    counts = Counter()
    original_write = DataFrameWriter.parquet

    def instrumented_write(writer: DataFrameWriter, path: str) -> None:
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        for node in iter_plan_nodes(execution.executedPlan()):
            if node.nodeName().startswith("Scan parquet"):
                counts.update(
                    dict.fromkeys(
                        node.schema().fieldNames(),
                        node.metrics().apply("numOutputRows").value(),
                    )
                )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", instrumented_write)
    return counts


@pytest.fixture
def inputs(tables, tmp_path) -> tuple[str, str]:
    """Write stored records with one duplicate key, and a file that moves one record to the next day and has a new record twice."""
    stored = [menu_call(pkid=str(i)) for i in range(N_STORED_RECORDS)]
    stored.append(menu_call(pkid="0", source_file="2024/03/20/x", huntpilotdn="later"))
    updated = menu_call(T + 86400, T + 86405, T + 86465, pkid="1", huntpilotdn="moved")
    files = {
        "2024/03/21/a": make_call_file(
            updated, *[menu_call(T, T + 9, pkid="new", huntpilotdn="added")] * 2
        )
    }
    return tables(call_records=stored, agent_roster=[make_agent()]), write_tree(
        tmp_path / "files", files
    )


def test_merge_shuffles_only_duplicate_and_new_records_with_broadcast_disabled(
    spark, inputs, whole_records
):
    with overridden(spark, BROADCAST_LIMIT_KEY, -1), overridden(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        merged = call_intake.merge_new_files(spark, *inputs)
    assert collect_sorted_rows(merged, "pkid") == sorted(
        zip([*map(str, range(N_STORED_RECORDS)), "new"])
    )
    assert collect_sorted_rows(
        merged.filter("huntpilotdn IS NOT NULL"), "pkid", "origin", "huntpilotdn"
    ) == [
        ("0", "stored", "later"),
        ("1", "file", "moved"),
        ("new", "file", "added"),
    ]
    assert 0 < whole_records["shuffled"] < 20 and whole_records["sorted"] == 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_full_records_are_scanned_once_for_load_and_once_for_partition_rewrite(
    spark, inputs, scanned
):
    assert call_intake.merge_new_files(spark, *inputs).count() == N_STORED_RECORDS + 1
    assert 2 * N_STORED_RECORDS < scanned["huntpilotdn"] < 2 * N_STORED_RECORDS + 20


def test_merge_and_quarantine_share_one_full_scan_of_batch(
    spark, empty_dir, tmp_path, scanned
):
    # The malformed epoch and the missing values are synthetic test data.
    invalid = [
        *[menu_call(pkid=None)] * 2,
        menu_call(T, "#####", pkid="0"),
        menu_call(T, None, pkid="1"),
    ]
    valid = [menu_call(pkid=str(i)) for i in (0, *range(N_STORED_RECORDS))]
    files = write_tree(
        tmp_path / "files", {"2024/03/21/a": make_call_file(*invalid, *valid)}
    )
    out = str(tmp_path / "out")
    assert (
        call_intake.merge_new_files(spark, empty_dir, files, out).count()
        == N_STORED_RECORDS
    )
    quarantined = (
        RecordStore(spark, out, period_days=7)
        .quarantine.read()
        .select("pkid")
        .collect()
    )
    assert Counter(row.pkid for row in quarantined) == {None: 2, "0": 1, "1": 1}
    assert N_STORED_RECORDS < scanned["huntpilotdn"] < N_STORED_RECORDS + 20


def test_store_deduplicates_by_precedence_and_quarantines_invalid_records(
    spark, tables, tmp_path
):
    def make_batch(*records: dict):
        return read_table(spark, tables(call_records=records), "call_records")

    # The malformed epoch and the missing ids are synthetic test data.
    invalid = [
        menu_call(pkid=None),
        menu_call(pkid=None),
        menu_call(pkid=""),
        menu_call(T, "#####", pkid="a"),
    ]
    versions = [
        menu_call(pkid="a", callingpartynumber=None),
        menu_call(pkid="a", huntpilotdn="has a caller"),
    ]
    duplicates = [menu_call(pkid="b", cdrrecordtype=None)] * 2
    initial_batch = make_batch(
        *invalid, *versions, *duplicates, menu_call(cdrrecordtype="INTEGER")
    )
    store, resumed_store = (
        RecordStore(spark, str(tmp_path / name), period_days=7)
        for name in ("whole", "resumed")
    )
    resumed_store.merge(initial_batch, STORED)
    for target_store in (store, resumed_store):
        target_store.start_from(initial_batch)
        assert collect_sorted_rows(target_store.read(), "pkid", "huntpilotdn") == [
            ("a", "has a caller"),
            ("b", None),
        ]
        quarantined = target_store.quarantine.read().select("pkid", "period").collect()
        assert Counter(map(tuple, quarantined)) == {
            (None, 2826): 2,
            ("", 2826): 1,
            ("a", 2826): 1,
        }

    store.merge(
        make_batch(*[menu_call(pkid=pkid, source_file="m") for pkid in "ab"]), FROM_FILE
    )
    resent = make_batch(
        *[
            menu_call(pkid=pkid, source_file=file)
            for pkid, file in ("ak", "az", "az", "bk", "bl", "ck")
        ]
    )
    added, removed = store.merge(
        spark.createDataFrame(resent.collect(), resent.schema), FROM_FILE
    )
    assert collect_sorted_rows(store.read(), "pkid", "source_file") == [
        ("a", "z"),
        ("b", "m"),
        ("c", "k"),
    ]
    assert collect_sorted_rows(added, "pkid", "source_file") == [("a", "z"), ("c", "k")]
    assert collect_sorted_rows(removed, "pkid", "source_file") == [("a", "m")]


def test_transaction_commits_atomically(spark, tmp_path):
    def read_committed_rows() -> list[tuple]:
        return collect_sorted_rows(VersionedTable(spark, str(tmp_path), "lot").read())

    def stage_rows(txn: VersionedTable) -> None:
        txn.replace([0], spark.range(1, 3).selectExpr("id", "nullif(id, 2) AS lot"))

    table = VersionedTable(spark, str(tmp_path), "lot")
    table.append(spark.range(1).selectExpr("id", "id AS lot"))
    with pytest.raises(InterruptedError), table.transaction() as txn:
        stage_rows(txn)
        raise InterruptedError("stopped for the test")
    with table.transaction() as txn:
        stage_rows(txn)
        txn.replace(
            [NULL_PARTITION], txn.read([NULL_PARTITION]).selectExpr("id", "id AS lot")
        )
        assert read_committed_rows() == collect_sorted_rows(table.read()) == [(0, 0)]
    assert read_committed_rows() == [(1, 1), (2, 2)] and table.version == 2


@pytest.mark.parametrize(
    ("limit", "max_cells", "most"),
    [(1 << 20, 1, 100), (-1, 1 << 21, 200), (-1, 1, 3000)],
)
def test_mark_join_candidates_preserves_rows_and_has_no_false_negatives(
    spark, limit, max_cells, most
):
    df = spark.range(3000).selectExpr("nullif(id, 2999) AS id")
    keys_df = spark.range(100)
    with overridden(spark, BROADCAST_LIMIT_KEY, limit):
        rows = mark_join_candidates(df, keys_df, ["id"], "marked", max_cells).collect()
    assert len(rows) == 3000 and sum(row.marked for row in rows) <= most
    assert {row.id for row in rows if row.marked} >= set(range(100))


def test_restatement_shuffles_only_duplicate_and_new_records(
    spark, inputs, whole_records
):
    assert collect_sorted_rows(call_intake.restate_call_reports(spark, *inputs)) == [
        ("IVR", date(2024, 3, 4), N_STORED_RECORDS, N_STORED_RECORDS, 1, 1),
        ("IVR", date(2024, 3, 5), 0, 1, 1, 0),
    ]
    assert 0 < whole_records["shuffled"] < 20 and whole_records["sorted"] == 0


def test_restatement_does_not_shuffle_unchanged_report_rows_or_unique_records(
    spark, tables, tmp_path, shuffled
):
    calls = [
        menu_call(T + n, T + n + 5, T + n + 65, pkid=str(n))
        for n in range(N_STORED_RECORDS + 100)
    ]
    data = tables(call_records=calls[:N_STORED_RECORDS], agent_roster=[make_agent()])
    out = str(tmp_path / "out")
    files = write_tree(tmp_path / "files", {"2024/03/20/empty": ""})
    call_intake.restate_call_reports(spark, data, files, out)
    shuffled.clear()

    write_tree(
        tmp_path / "files",
        {
            "2024/03/21/a": make_call_file(
                menu_call(T, T + 9, pkid="0"), *calls[N_STORED_RECORDS:]
            )
        },
    )
    counts = call_intake.restate_call_reports(spark, data, files, out)
    assert collect_sorted_rows(counts) == [
        ("IVR", date(2024, 3, 4), N_STORED_RECORDS, N_STORED_RECORDS + 100, 101, 1)
    ]
    assert 0 < shuffled["num_origen"] < N_STORED_RECORDS / 2
    assert (shuffled["huntpilotdn"], shuffled["challenger"]) == (0, 1)


def test_restatement_removes_one_of_identical_rows_and_detects_roster_changes(
    spark, tables, tmp_path
):
    identical_calls = [menu_call(pkid=pkid) for pkid in "abc"]
    answered = inbound_call(T + 86400, T + 86405, T + 86465, pkid="answered")
    data = tables(
        call_records=[*identical_calls, answered], agent_roster=[make_agent()]
    )
    out = str(tmp_path / "out")
    files = write_tree(tmp_path / "files", {"2024/03/20/empty": ""})
    call_intake.restate_call_reports(spark, data, files, out)

    later_calls = [
        menu_call(T + 172800, T + 172805, T + 172865, pkid=pkid)
        for pkid in ("a", "new")
    ]
    write_tree(
        tmp_path / "files",
        {"2024/03/21/a": make_call_file(identical_calls[1], *later_calls)},
    )
    write_tree(
        tmp_path,
        {"roster.csv": "NOMBRE JABBER,Anexo,NOMBRE DE AGENTE\nCSF1,30101,Renamed\n"},
    )
    with overridden(spark, BROADCAST_LIMIT_KEY, -1), overridden(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        counts = call_intake.restate_call_reports(
            spark, data, files, out, roster_path=str(tmp_path / "roster.csv")
        )
    assert collect_sorted_rows(counts) == [
        ("IVR", date(2024, 3, 4), 3, 2, 0, 1),
        ("IVR", date(2024, 3, 6), 0, 2, 2, 0),
        ("LLAM ENTRANTES", date(2024, 3, 5), 1, 1, 1, 1),
    ]
    published = PublishedReports(spark, out)
    assert (
        collect_sorted_rows(published.read(IVR), "Fecha")
        == [("04/03/2024",)] * 2 + [("06/03/2024",)] * 2
    )
    assert collect_sorted_rows(published.read(INBOUND), "Nombre Empleado") == [
        ("Renamed",)
    ]


def test_initial_restatement_computes_full_reports_once(
    spark, tables, tmp_path, scanned, monkeypatch
):
    calls = [
        menu_call(T + n, T + n + 5, T + n + 65, pkid=str(n))
        for n in range(N_STORED_RECORDS)
    ]
    files = write_tree(
        tmp_path / "files",
        {"2024/03/21/a": make_call_file(menu_call(T, T + 9, pkid="0"))},
    )
    input_counts = []
    original_report = CallCentre.report

    def instrumented_report(centre: CallCentre, layout):
        input_counts.append(centre.records.count())
        return original_report(centre, layout)

    monkeypatch.setattr(CallCentre, "report", instrumented_report)
    counts = call_intake.restate_call_reports(
        spark, tables(call_records=calls, agent_roster=[make_agent()]), files
    )
    assert collect_sorted_rows(counts) == [
        ("IVR", date(2024, 3, 4), N_STORED_RECORDS, N_STORED_RECORDS, 1, 1)
    ]
    assert input_counts == [N_STORED_RECORDS] * 3 + [2, 0, 2]
    assert scanned["destdevicename"] < 6 * N_STORED_RECORDS
    assert (
        N_STORED_RECORDS <= scanned["num_origen"] < N_STORED_RECORDS + 20
        and scanned["report"] < 2 * N_STORED_RECORDS + 20
    )


def test_each_report_scans_only_its_candidate_merged_records(
    spark, tables, tmp_path, scanned
):
    incoming = [make_outbound_call(pkid=str(i)) for i in (0, *range(N_STORED_RECORDS))]
    incoming.append(
        make_outbound_call(
            pkid="no caller", callingpartynumber=None, destdevicename=None
        )
    )
    incoming.append(
        menu_call(
            pkid="no numbers", callingpartynumber=None, finalcalledpartynumber=None
        )
    )
    files = write_tree(tmp_path / "files", {"2024/03/21/a": make_call_file(*incoming)})
    counts = call_intake.restate_call_reports(
        spark, tables(agent_roster=[make_agent()]), files
    )
    assert collect_sorted_rows(counts) == [
        (
            "LLAM SALIENTES",
            date(2024, 3, 4),
            0,
            N_STORED_RECORDS + 1,
            N_STORED_RECORDS + 1,
            0,
        )
    ]
    assert N_STORED_RECORDS < scanned["gained"] < N_STORED_RECORDS + 20


def test_restatement_is_idempotent_on_edge_case_records(spark, tables, tmp_path):
    stored = [
        *[inbound_call(pkid=pkid) for pkid in ("a", "a", "twin", None)],
        menu_call(0, 0, 0, pkid="undated"),
        make_outbound_call(pkid="out", finalcalledpartynumberpartition=None),
    ]
    resent = [
        *[inbound_call(pkid="a", callingpartynumber=None)] * 2,
        *[menu_call(pkid="undated")] * 2,
    ]
    resent += [make_outbound_call(T, None, pkid="out"), menu_call(pkid=None)]
    data = tables(
        call_records=stored,
        agent_roster=[make_agent(), make_agent(name=None), make_agent(device=None)],
    )
    files = write_tree(tmp_path / "files", {"2024/03/21/a": make_call_file(*resent)})
    out = str(tmp_path / "out")
    assert collect_sorted_rows(
        call_intake.restate_call_reports(spark, data, files, out)
    ) == [
        ("IVR", date(1969, 12, 31), 1, 0, 0, 1),
        ("IVR", date(2024, 3, 4), 0, 1, 1, 0),
        ("LLAM ENTRANTES", date(2024, 3, 4), 4, 2, 0, 2),
        ("LLAM SALIENTES", date(2024, 3, 4), 2, 2, 0, 0),
    ]
    rerun_counts = call_intake.restate_call_reports(spark, data, files, out)
    assert collect_sorted_rows(rerun_counts, "n_before", "n_added", "n_withdrawn") == [
        (1, 0, 0),
        (2, 0, 0),
        (2, 0, 0),
    ]


def test_merge_handles_more_partitions_than_concurrent_file_writers(
    spark, tables, tmp_path
):
    days = [date(1970, 1, 1) + timedelta(i % 30) for i in range(60)]
    records = [
        menu_call(pkid=str(i), source_file=f"{day:%Y/%m/%d}/a")
        for i, day in enumerate(days)
    ]
    store = RecordStore(spark, str(tmp_path), period_days=1)
    store.merge(read_table(spark, tables(call_records=records), "call_records"), STORED)
    assert collect_sorted_rows(
        store.records.read().selectExpr("int(pkid)", "period")
    ) == [(n, n % 30) for n in range(60)]


@pytest.mark.parametrize("limit", [1 << 20, -1])
def test_deduplication_shuffles_only_records_with_same_id_and_epochs(
    spark, tables, tmp_path, whole_records, limit
):
    # The malformed epoch and the missing ids are synthetic test data.
    to_duplicate = [
        menu_call(pkid=None),
        menu_call(pkid=""),
        menu_call(T, "#####", pkid="bad", cdrrecordtype=None),
    ]
    records = [
        record | {"source_file": file} for record in to_duplicate for file in "ba"
    ]
    records += [
        menu_call(pkid="apart", call_comment=text, source_file="c")
        for text in (None, "")
    ]
    records += [
        menu_call(pkid=str(i), source_file="d") for i in range(N_STORED_RECORDS)
    ]
    data = tables(call_records=[*records, menu_call(cdrrecordtype="INTEGER")])
    with overridden(spark, BROADCAST_LIMIT_KEY, limit):
        deduplicate_records(read_table(spark, data, "call_records")).write.parquet(
            str(tmp_path / "out")
        )
    written = (
        spark.read.parquet(str(tmp_path / "out"))
        .select("pkid", "first_file", "copies")
        .collect()
    )
    expected = [
        (None, "a", 2),
        ("", "a", 2),
        ("bad", "a", 2),
        ("apart", "c", 1),
        ("apart", "c", 1),
    ]
    assert Counter(map(tuple, written)) == Counter(
        expected + [(str(i), "d", 1) for i in range(N_STORED_RECORDS)]
    )
    assert 0 < whole_records["shuffled"] < 30
