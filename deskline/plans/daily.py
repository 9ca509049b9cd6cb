"""Scheduled daily job that produces the ticket report and the three call reports for one run date."""

from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskline.calls import legs
from deskline.calls.centre import NEEDED_COLUMNS as CALL_COLUMNS
from deskline.calls.centre import build_reports_single_scan
from deskline.calls.layouts import STANDARD_LAYOUTS, load_layouts
from deskline.session import wide_table_codegen
from deskline.settings import DEFAULT_AS_OF
from deskline.sources.reports import QUARANTINE, Receipt, ReportFolder
from deskline.sources.roster import load_roster
from deskline.sources.tables import create_local_df, read_table, require_columns
from deskline.tickets import report
from deskline.tickets.desk import Desk, filter_opened_days_ago
from deskline.workspace import resolve_output_dir, run_concurrently

REPORT_TITLES = (report.TITLE, *[layout.title for layout in STANDARD_LAYOUTS])


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date,
    rebuild: bool = False,
    roster_path: str | None = None,
    mapping_dir: str | None = None,
) -> Iterator[Receipt]:
    """Validate the inputs, write the four reports and yield their receipts.

    The ticket report is written first because it has the earliest deadline.

    If the latest run matches ``as_of``, it is resumed and its completed reports are skipped.
    Otherwise, or if ``rebuild`` is set, a new run starts and all earlier reports are ignored.
    """
    required_columns = report.NEEDED_COLUMNS | CALL_COLUMNS
    if roster_path:
        del required_columns["agent_roster"]
    require_columns(spark, data_dir, required_columns)
    roster = load_roster(spark, roster_path or data_dir)
    layouts = load_layouts(spark, mapping_dir)
    report_folder = ReportFolder(spark, output_dir)
    run = (
        None if rebuild else report_folder.latest_run(as_of)
    ) or report_folder.start_run(as_of)

    if not run.receipt(report.TITLE):
        desk = Desk.open(spark, data_dir)
        run.write(
            report.TITLE,
            report.ticket_report(filter_opened_days_ago(desk.tickets, as_of), desk),
            as_of,
        )
    yield run.receipt(report.TITLE)

    pending_titles = [
        title
        for title in (QUARANTINE, *[layout.title for layout in layouts])
        if not run.receipt(title)
    ]
    if pending_titles:
        year_records = legs.filter_by_folder_year(
            read_table(spark, data_dir, "call_records"), as_of.year
        )
        with wide_table_codegen(year_records):
            report_dfs = build_reports_single_scan(year_records, roster, layouts)
        run_concurrently(
            spark,
            [
                partial(run.write, title, report_dfs[title], as_of)
                for title in pending_titles
            ],
        )
    yield from (run.receipt(layout.title) for layout in layouts)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rebuild: bool = False,
    roster_path: str | None = None,
    mapping_dir: str | None = None,
) -> DataFrame:
    """Write the four reports for a run date, or resume an interrupted run, and return row and column counts.

    ``roster_path`` is an optional ``.csv`` file that overrides the roster table. ``mapping_dir`` is a
    directory containing the column mappings for the call reports.
    """
    root = resolve_output_dir(spark, output_dir)
    receipts = publish_reports(
        spark, data_dir, root, as_of, rebuild, roster_path, mapping_dir
    )
    sizes = [
        (receipt.report, receipt.as_of, receipt.n_rows, receipt.n_columns)
        for receipt in receipts
    ]
    return create_local_df(
        spark, sizes, "report string, as_of date, n_rows long, n_columns int"
    )


def read_run(spark: SparkSession, output_dir: str, as_of: date) -> dict[str, DataFrame]:
    """Read the four reports for delivery. Fails unless the latest run matches ``as_of`` and completed all four."""
    return ReportFolder(spark, output_dir).read_run(REPORT_TITLES, as_of)
