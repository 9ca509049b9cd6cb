"""Jobs that ingest call files and records and maintain the record stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deskline.calls import audits, drop_folder, legs, store
from deskline.calls.centre import CallCentre
from deskline.calls.restatement import PublishedReports
from deskline.session import wide_table_codegen
from deskline.sources.call_files import read_call_files
from deskline.sources.file_tree import list_tree
from deskline.sources.reports import ReportFolder
from deskline.sources.roster import load_roster
from deskline.sources.tables import read_table
from deskline.sources.versioned import VersionedTable
from deskline.workspace import resolve_output_dir

RAW_RECORDS = "RAW RECORDS"
DISTINCT_RECORDS = "DISTINCT RECORDS"
INVALID_RECORDS = "FAULTY RECORDS"


def ingest_tree(
    spark: SparkSession, files_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a directory tree of call files with differing headers into one raw table of string columns."""
    report_folder = ReportFolder(spark, resolve_output_dir(spark, output_dir))
    report_folder.write(RAW_RECORDS, read_call_files(spark, files_dir))
    return report_folder.read(RAW_RECORDS)


def count_tree_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """Count files per folder, including empty and hidden ones, using only the directory listing."""
    return drop_folder.count_files_by_folder(list_tree(spark, files_dir))


def open_yearly_store(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/records_by_year", "folder_year")


def consolidate_year(
    spark: SparkSession, files_dir: str, year: int, output_dir: str | None = None
) -> DataFrame:
    """Persist the records in one year's folder so that later runs do not have to parse its files again.

    ``year`` refers to the source folder, not the call date. That year's partition is fully overwritten,
    and other partitions are left unchanged.
    """
    table = open_yearly_store(spark, resolve_output_dir(spark, output_dir))
    records = read_call_files(spark, files_dir, year).withColumn(
        table.partition_column, lit(year)
    )
    table.replace([year], records, regroup=False)
    return table.read([year])


def merge_new_files(
    spark: SparkSession,
    data_dir: str,
    files_dir: str,
    output_dir: str | None = None,
    period_days: int = 7,
) -> DataFrame:
    """Upsert newly landed call files into the record store, with re-sent records replacing earlier versions.

    The first run initializes the store from the ``call_records`` table. Records with a missing ID or an
    invalid epoch are quarantined. A merge parses only new and changed files, and rewrites only the
    partitions (``period_days`` days each) in which a record is replaced or removed.
    """
    record_store = _get_or_init_store(
        spark, data_dir, resolve_output_dir(spark, output_dir), period_days
    )
    record_store.merge_files(list_tree(spark, files_dir), files_dir)
    return legs.with_integer_epochs(record_store.read())


def restate_call_reports(
    spark: SparkSession,
    data_dir: str,
    files_dir: str,
    output_dir: str | None = None,
    period_days: int = 7,
    roster_path: str | None = None,
) -> DataFrame:
    """Merge late and re-sent files, restate the published call reports, and return change counts per day.

    The first run publishes reports from the ``call_records`` table before merging. Only days with changed
    rows are overwritten. ``roster_path`` is an optional ``.csv`` file that overrides the roster table.
    """
    root = resolve_output_dir(spark, output_dir)
    roster = load_roster(spark, roster_path or data_dir)
    record_store = _get_or_init_store(spark, data_dir, root, period_days)
    published = PublishedReports(spark, root)
    if is_first_run := not published.table.exists:
        published.publish(CallCentre(record_store.read(), roster))
    merge_result = record_store.merge_files(list_tree(spark, files_dir), files_dir)
    return published.restate(
        CallCentre(record_store.read(), roster), merge_result, only_merged=is_first_run
    )


def _get_or_init_store(
    spark: SparkSession, data_dir: str, root: str, period_days: int
) -> store.RecordStore:
    record_store = store.RecordStore(spark, root, period_days)
    if not record_store.exists:
        record_store.start_from(read_table(spark, data_dir, "call_records"))
    return record_store


def cdr_distinct_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated call records and return them with their copy counts."""
    report_folder = ReportFolder(spark, resolve_output_dir(spark, output_dir))
    records = read_table(spark, data_dir, "call_records")
    with wide_table_codegen(records):
        report_folder.write(DISTINCT_RECORDS, store.deduplicate_records(records))
    return report_folder.read(DISTINCT_RECORDS).select(
        "pkid",
        legs.ORIGINATION,
        "callingpartynumber",
        "destdevicename",
        "first_file",
        "copies",
    )


def cdr_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count invalid call records by file and error type, and quarantine the full records for inspection."""
    records = read_table(spark, data_dir, "call_records")
    report_folder = ReportFolder(spark, resolve_output_dir(spark, output_dir))
    report_folder.write(
        INVALID_RECORDS, audits.find_faulty_records(legs.drop_type_rows(records))
    )
    type_rows = audits.find_faulty_records(records.filter(legs.is_type_row()))
    return audits.count_faults(report_folder.read(INVALID_RECORDS).union(type_rows))
