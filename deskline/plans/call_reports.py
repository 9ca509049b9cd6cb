"""Jobs that produce the enriched call table and the three call reports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deskline.calls import legs
from deskline.calls.centre import CallCentre, build_reports_single_scan
from deskline.calls.layouts import (
    INBOUND,
    IVR,
    OUTBOUND,
    STANDARD_LAYOUTS,
    ReportLayout,
    load_layout,
    load_layouts,
)
from deskline.operators.joins import union_by_name
from deskline.operators.projection import plain_name, normalize_column_names
from deskline.plans.call_intake import open_yearly_store
from deskline.session import wide_table_codegen
from deskline.settings import DEFAULT_AS_OF
from deskline.sources.call_files import read_call_files
from deskline.sources.column_files import read_column_list
from deskline.sources.reports import QUARANTINE, ReportFolder
from deskline.sources.roster import load_roster
from deskline.sources.tables import read_table
from deskline.workspace import resolve_output_dir, run_concurrently

# Source columns shared by the three reports.
_SHARED_SOURCE_COLUMNS = (
    "datetimeconnect_date",
    "datetimeconnect_hour",
    "anexo",
    "nombre_de_agente",
    "callingpartynumber",
    "tipo_resp",
    "disconnect_connect_seconds",
    "dur_timbrado_time",
)


def cdr_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column_file: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean the call records and derive their local dates, times, and talk and ring durations.

    Records with an invalid epoch are quarantined, or fail the job if ``strict`` is set.
    ``column_file`` lists output columns to use instead of the default 30.
    """
    columns = (
        read_column_list(spark, column_file) if column_file else legs.ENRICHED_COLUMNS
    )
    records = read_table(spark, data_dir, "call_records")
    enriched = legs.enrich(
        legs.with_timing(
            legs.clean_records(legs.select_report_fields(records, columns), strict)
        ),
        columns,
    )
    if not strict:
        report_folder = ReportFolder(
            spark, f"{resolve_output_dir(spark, output_dir)}/enrichment"
        )
        with wide_table_codegen(records):
            report_folder.write(QUARANTINE, legs.get_quarantined_records(records))
    return enriched


def ivr_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mapping_dir: str | None = None,
) -> DataFrame:
    """Write the report of external calls that reached the IVR, sorted by time."""
    centre = CallCentre.open(spark, data_dir, with_roster=False)
    return _write_single_report(
        spark, centre, load_layout(spark, IVR, mapping_dir), output_dir
    )


def outbound_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mapping_dir: str | None = None,
    roster_path: str | None = None,
) -> DataFrame:
    """Write the report of answered calls from agents to external numbers.

    ``roster_path`` is an optional ``.csv`` file that overrides the roster table.
    """
    centre = CallCentre(
        read_table(spark, data_dir, "call_records"),
        load_roster(spark, roster_path or data_dir),
    )
    return _write_single_report(
        spark, centre, load_layout(spark, OUTBOUND, mapping_dir), output_dir
    )


def inbound_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mapping_dir: str | None = None,
    roster_path: str | None = None,
) -> DataFrame:
    """Write the report of external calls offered to agents, answered or abandoned, sorted by time.

    ``roster_path`` is an optional ``.csv`` file that overrides the roster table.
    """
    centre = CallCentre(
        read_table(spark, data_dir, "call_records"),
        load_roster(spark, roster_path or data_dir),
    )
    return _write_single_report(
        spark, centre, load_layout(spark, INBOUND, mapping_dir), output_dir
    )


def _write_single_report(
    spark: SparkSession,
    centre: CallCentre,
    layout: ReportLayout,
    output_dir: str | None,
) -> DataFrame:
    report_folder = ReportFolder(spark, resolve_output_dir(spark, output_dir))
    report_folder.write(layout.title, centre.report(layout))
    return normalize_column_names(report_folder.read(layout.title))


def write_bundle(
    spark: SparkSession,
    files_dir: str,
    roster_path: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    mapping_dir: str | None = None,
) -> DataFrame:
    """Write all three reports from the call files for the year of ``as_of``, parsing the files only once.

    Reports are written to the ``call_bundle`` folder. ``roster_path`` is either a ``.csv`` export of the
    roster or the directory containing the roster table. Returns the union of the three written reports.
    """
    records = read_call_files(spark, files_dir, as_of.year)
    return _publish_bundle(
        records, roster_path, resolve_output_dir(spark, output_dir), mapping_dir, as_of
    )


def write_bundle_from_store(
    spark: SparkSession,
    store_dir: str,
    roster_path: str,
    year: int,
    output_dir: str | None = None,
    mapping_dir: str | None = None,
) -> DataFrame:
    """Write all three reports from one partition of the yearly store, without reading any call files.

    ``store_dir`` is the output directory of ``consolidate_year``. Otherwise behaves like ``write_bundle``.
    """
    records = open_yearly_store(spark, store_dir).read([year])
    return _publish_bundle(
        records, roster_path, resolve_output_dir(spark, output_dir), mapping_dir
    )


def read_bundle(
    spark: SparkSession, output_dir: str, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Read the three reports, keyed by title.

    Fails unless the latest run completed all three and matches ``as_of``, if given.
    """
    return _bundle_folder(spark, output_dir).read_run(
        [layout.title for layout in STANDARD_LAYOUTS], as_of
    )


def _bundle_folder(spark: SparkSession, output_dir: str) -> ReportFolder:
    return ReportFolder(spark, f"{output_dir}/call_bundle")


def _publish_bundle(
    raw_records: DataFrame,
    roster_path: str,
    output_dir: str,
    mapping_dir: str | None,
    as_of: date | None = None,
) -> DataFrame:
    spark = raw_records.sparkSession
    roster = load_roster(spark, roster_path)
    layouts = load_layouts(spark, mapping_dir)
    report_dfs = build_reports_single_scan(raw_records, roster, layouts)

    run = _bundle_folder(spark, output_dir).start_run(as_of)
    run_concurrently(
        spark,
        [partial(run.write, title, df, as_of) for title, df in report_dfs.items()],
    )
    return _union_shared_columns({layout: run.read(layout.title) for layout in layouts})


def _union_shared_columns(
    reports_by_layout: dict[ReportLayout, DataFrame],
) -> DataFrame:
    """Union the reports on their shared columns, using the inbound report's column names."""

    def to_source_columns(layout: ReportLayout) -> DataFrame:
        df = layout.by_source(reports_by_layout[layout]).withColumn(
            "report", lit(layout.title)
        )
        if layout.kind != OUTBOUND.kind:
            return df
        # Show the external party's number, which for outbound calls is the called number.
        return df.drop("callingpartynumber").withColumnRenamed(
            "finalcalledpartynumber", "callingpartynumber"
        )

    union_df = union_by_name(map(to_source_columns, reports_by_layout))
    aliases = {source: plain_name(label) for source, label in INBOUND.columns}
    return union_df.select(
        "report",
        *[
            col(c).alias(aliases[c])
            for c in _SHARED_SOURCE_COLUMNS
            if c in union_df.columns
        ],
    )
