"""Per-rule views of the call reports, for debugging missing calls and unexpected values.

Each view applies the production report logic to all records and identifies them by source file and ``pkid``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from deskline.calls import agents, layouts, legs
from deskline.calls.centre import CallCentre
from deskline.calls.legs import CONNECT, DISCONNECT, EPOCHS, ORIGINATION
from deskline.functions.calls import is_menu_device, is_outside_number
from deskline.functions.clock import (
    format_time,
    seconds_to_date,
    format_date,
    seconds_to_timestamp,
)
from deskline.operators.projection import apply_mapping, normalize_column_names
from deskline.settings import CALL_RULES, DEFAULT_AS_OF
from deskline.sources.roster import read_roster
from deskline.sources.tables import read_table

_RECORD_KEY_COLUMNS = ("source_file", "pkid")
_TALK = "disconnect_connect"
_RING = "dur_timbrado"


def _read_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_records")


def _read_call_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return CallCentre(_read_call_records(spark, data_dir)).legs


def _select_with_record_key(rows: DataFrame, *columns: str) -> DataFrame:
    return legs.enrich(rows, [*_RECORD_KEY_COLUMNS, *columns])


# Record selection and cleaning.


def records_of_the_year(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the records in the folder for the year of ``as_of``, regardless of call date."""
    return legs.filter_by_folder_year(
        _read_call_records(spark, data_dir), as_of.year
    ).select(*_RECORD_KEY_COLUMNS, ORIGINATION)


def fields_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all records to the columns used by the reports."""
    return legs.select_report_fields(_read_call_records(spark, data_dir))


def data_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the files' column type rows, keeping records with a null record type."""
    return legs.drop_type_rows(_read_call_records(spark, data_dir)).select(
        *_RECORD_KEY_COLUMNS, "cdrrecordtype"
    )


def integer_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose three epochs are valid, with the epochs cast to integers."""
    return legs.clean_records(_read_call_records(spark, data_dir)).select(
        *_RECORD_KEY_COLUMNS, *EPOCHS
    )


# Leg timestamps and durations.


def local_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each epoch to a local timestamp, with no special handling for an epoch of 0."""
    timestamp_cols = [
        seconds_to_timestamp(col(name) + CALL_RULES.utc_offset_seconds).alias(name)
        for name in EPOCHS
    ]
    return _read_call_legs(spark, data_dir).select(
        *_RECORD_KEY_COLUMNS, *timestamp_cols
    )


def report_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's local report time as a timestamp, a date and a time of day."""
    call_second = col("call_second")
    time_cols = {
        "call_at": seconds_to_timestamp(call_second),
        "call_day": seconds_to_date(call_second),
        "time_of_day": format_time(call_second),
    }
    return (
        _read_call_legs(spark, data_dir)
        .withColumns(time_cols)
        .select(*_RECORD_KEY_COLUMNS, *time_cols)
    )


def printed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's date, both raw and formatted as in the reports."""
    dates_df = _select_with_record_key(
        _read_call_legs(spark, data_dir), f"{CONNECT}_date"
    )
    return dates_df.withColumn("fecha", format_date(col(f"{CONNECT}_date")))


def origination_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's origination time. An epoch of 0 maps to the evening of 1969-12-31."""
    return _select_with_record_key(
        _read_call_legs(spark, data_dir),
        ORIGINATION,
        f"{ORIGINATION}_date",
        f"{ORIGINATION}_hour",
    )


def connect_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's connect time, falling back to the disconnect time if it never connected."""
    return _select_with_record_key(
        _read_call_legs(spark, data_dir),
        CONNECT,
        DISCONNECT,
        f"{CONNECT}_date",
        f"{CONNECT}_hour",
    )


def disconnect_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's disconnect time, or null if the disconnect epoch is 0."""
    return _select_with_record_key(
        _read_call_legs(spark, data_dir),
        DISCONNECT,
        f"{DISCONNECT}_date",
        f"{DISCONNECT}_hour",
    )


def raw_talk_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unchecked seconds from connect to disconnect; 0 for a leg that never connected."""
    return _select_with_record_key(
        _read_call_legs(spark, data_dir), CONNECT, DISCONNECT, _TALK
    )


def raw_ring_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unvalidated seconds from origination until the leg was answered or abandoned."""
    return _select_with_record_key(_read_call_legs(spark, data_dir), *EPOCHS, _RING)


def durations_in_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days component of the talk and ring durations, which determines their validity."""
    return _select_with_record_key(
        _read_call_legs(spark, data_dir), _TALK, f"{_TALK}_days", _RING, f"{_RING}_days"
    )


def durations_in_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return talk and ring seconds as used in the reports: excluding whole days, and null if invalid."""
    return _select_with_record_key(
        _read_call_legs(spark, data_dir),
        _TALK,
        f"{_TALK}_seconds",
        _RING,
        f"{_RING}_seconds",
    )


def printed_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return talk and ring durations formatted as in the reports."""
    return _select_with_record_key(
        _read_call_legs(spark, data_dir), _TALK, f"{_TALK}_time", _RING, f"{_RING}_time"
    )


# Report filters and roster joins.


def menu_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs that reached an IVR port, from either internal or external callers."""
    is_ivr_leg = is_menu_device(col("destdevicename"), CALL_RULES)
    return (
        _read_call_legs(spark, data_dir)
        .filter(is_ivr_leg)
        .select(*_RECORD_KEY_COLUMNS, "destdevicename")
    )


def legs_from_outside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external legs, whose calling number is too long to be an extension."""
    is_external = is_outside_number(col("callingpartynumber"), CALL_RULES)
    return (
        _read_call_legs(spark, data_dir)
        .filter(is_external)
        .select(*_RECORD_KEY_COLUMNS, "callingpartynumber")
    )


def answered_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs classified as answered, including those with an invalid talk time."""
    return _select_with_record_key(
        _read_call_legs(spark, data_dir).filter("answered"), f"{_TALK}_seconds"
    )


def legs_to_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs whose destination device is in the roster, one row per leg."""
    agent_legs = agents.filter_by_agent_device(
        _read_call_legs(spark, data_dir), read_roster(spark, data_dir), "destdevicename"
    )
    return agent_legs.select(*_RECORD_KEY_COLUMNS, "destdevicename")


def roster_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join legs to the roster on destination device, returning one row per matching roster entry."""
    roster = read_roster(spark, data_dir)
    return agents.join_agents(
        _read_call_legs(spark, data_dir), roster, "destdevicename"
    ).select(*_RECORD_KEY_COLUMNS, *roster.columns)


def matches_with_an_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster matches that have an extension, as required by the inbound report."""
    return agents.filter_with_extension(roster_matches(spark, data_dir))


def allow_list_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legs that dialled each agent extension and shared line, including those with no traffic."""
    leg_counts = (
        _read_call_legs(spark, data_dir)
        .groupBy(col("originalcalledpartynumber").alias("extension"))
        .count()
    )
    allowed_extensions = agents.get_allowed_extensions(
        read_roster(spark, data_dir)
    ).distinct()
    return allowed_extensions.join(leg_counts, "extension", "left").select(
        "extension", zeroifnull("count").alias("n_legs")
    )


def legs_within_the_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs whose original and final called numbers are both agent extensions or shared lines."""
    allowed_extensions = agents.get_allowed_extensions(read_roster(spark, data_dir))
    return agents.filter_by_allowed_extensions(
        _read_call_legs(spark, data_dir), allowed_extensions
    ).select(*_RECORD_KEY_COLUMNS, *agents.CALLED_NUMBERS)


# Report labels and formatting.


def answer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's talk time and the answer flag derived from it."""
    return _select_with_record_key(
        layouts.with_labels(_read_call_legs(spark, data_dir)),
        f"{_TALK}_seconds",
        "tipo_resp",
    )


def destination_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's route class and billing label."""
    return _select_with_record_key(
        layouts.with_labels(_read_call_legs(spark, data_dir)),
        "finalcalledpartynumberpartition",
        "global",
    )


def diversion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's value for the inbound report's diversion column."""
    return _select_with_record_key(
        layouts.with_labels(_read_call_legs(spark, data_dir)),
        "originalcalledpartynumber",
        "tipo_resp",
        "desv",
    )


def tagged_menu_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IVR report's source records with their channel tag."""
    return _select_with_record_key(
        layouts.with_labels(CallCentre(_read_call_records(spark, data_dir)).ivr),
        "telf_died",
    )


def legs_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all legs in the sort order of the written reports."""
    return _select_with_record_key(
        layouts.in_time_order(_read_call_legs(spark, data_dir)),
        f"{CONNECT}_date",
        f"{CONNECT}_hour",
    )


def legs_in_the_menu_layout(
    spark: SparkSession, data_dir: str, mapping_dir: str | None = None
) -> DataFrame:
    """Apply the IVR report's column mapping to all legs, to preview mapping changes."""
    layout = layouts.load_layout(spark, layouts.IVR, mapping_dir)
    enriched = legs.enrich(
        layouts.with_labels(_read_call_legs(spark, data_dir)), layout.sources
    )
    return normalize_column_names(apply_mapping(enriched, layout.columns))
