"""Transform raw, string-typed call records into typed call legs and the enriched table used by the reports."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    expr,
    from_json,
    inline,
    isnotnull,
    lit,
    nullifzero,
    raise_error,
    struct,
    to_json,
    when,
)

from deskline.functions.calls import is_answered, is_epoch, ringing_end, valid_seconds
from deskline.functions.clock import DAY, format_time, seconds_to_date, floor_div
from deskline.functions.text import all_matches
from deskline.operators.projection import select_columns
from deskline.settings import CALL_RULES, CallRules
from deskline.workspace import materialize

ORIGINATION, CONNECT, DISCONNECT = EPOCHS = (
    "datetimeorigination",
    "datetimeconnect",
    "datetimedisconnect",
)

# The composite key that identifies a call, as a mapping of output column name to source field.
CALL_ID = {
    "cluster_id": "globalcallid_clusterid",
    "manager_id": "globalcallid_callmanagerid",
    "call_id": "globalcallid_callid",
}

# The columns of the enriched table. disconnect_connect is talk time and dur_timbrado is ring time.
ENRICHED_COLUMNS = (
    "origdevicename",
    "destdevicename",
    "callingpartynumber",
    "datetimeorigination",
    "datetimeconnect",
    "datetimedisconnect",
    "originalcalledpartynumber",
    "lastredirectdn",
    "originalcalledpartypattern",
    "lastredirectingpartypattern",
    "finalcalledpartynumber",
    "datetimeorigination_date",
    "datetimeorigination_hour",
    "datetimeconnect_date",
    "datetimeconnect_hour",
    "datetimedisconnect_date",
    "datetimedisconnect_hour",
    "disconnect_connect",
    "disconnect_connect_days",
    "disconnect_connect_time",
    "disconnect_connect_seconds",
    "dur_timbrado",
    "dur_timbrado_days",
    "dur_timbrado_time",
    "dur_timbrado_seconds",
    "originalcalledpartynumberpartition",
    "callingpartynumberpartition",
    "finalcalledpartynumberpartition",
    "lastredirectdnpartition",
    "duration",
)
_REPORT_FIELDS = frozenset(
    {
        "source_file",
        "file_path",
        "pkid",
        "cdrrecordtype",
        *CALL_ID.values(),
        *ENRICHED_COLUMNS,
    }
)


def is_type_row() -> Column:
    """Return true for the row that declares the column types below a file's header. Never null."""
    return col("cdrrecordtype").eqNullSafe("INTEGER")


def has_valid_epochs() -> Column:
    return (
        is_epoch(col(ORIGINATION)) & is_epoch(col(CONNECT)) & is_epoch(col(DISCONNECT))
    )


def invalid_epoch_columns() -> Column:
    """Return the names of a record's epoch columns that are null or malformed."""
    return all_matches((~is_epoch(col(name)), name) for name in EPOCHS)


def drop_type_rows(records: DataFrame) -> DataFrame:
    return records.filter(~is_type_row())


def filter_by_folder_year(records: DataFrame, year: int) -> DataFrame:
    return records.filter(col("source_file").startswith(f"{year}/"))


def select_report_fields(
    records: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Select the identifying fields of raw records, the fields the reports need, and any ``extra_fields``."""
    selected_fields = _REPORT_FIELDS.union(extra_fields)
    return select_columns(
        records, [name for name in records.columns if name in selected_fields]
    )


def get_quarantined_records(records: DataFrame) -> DataFrame:
    """Return the full records that have invalid epochs, listing the invalid columns in ``bad_columns``."""
    return records.filter(~is_type_row() & ~has_valid_epochs()).withColumn(
        "bad_columns", invalid_epoch_columns()
    )


def split_records_and_quarantine(
    records: DataFrame, fields: Collection[str] = _REPORT_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Scan raw records once and return both their projection to the available ``fields`` and the quarantined records.

    The result is materialized for reuse across reports. Only records with invalid epochs retain all their
    fields, so the shared table stays narrow.
    """
    rejected_json = when(~has_valid_epochs(), to_json(struct("*")))
    flagged = drop_type_rows(records).withColumn("rejected", rejected_json)
    selected_fields = [name for name in records.columns if name in fields]
    shared = materialize(select_columns(flagged, [*selected_fields, "rejected"]))
    rejected = shared.filter(isnotnull("rejected")).select(
        inline(array(from_json("rejected", records.schema)))
    )
    return shared.drop("rejected"), rejected.withColumn(
        "bad_columns", invalid_epoch_columns()
    )


def with_integer_epochs(records: DataFrame) -> DataFrame:
    """Cast epochs to bigint. Uses ``try_cast`` because the optimizer may run the cast before the validity filter."""
    return records.withColumns(
        {name: expr(f"try_cast({name} AS bigint)") for name in EPOCHS}
    )


def clean_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid records with their epochs cast to integers.

    Type rows are dropped. A record with an invalid epoch is also dropped, or fails the job if ``strict`` is set.
    """
    if strict:
        message = concat(
            lit("a call record has a bad epoch in "),
            array_join(invalid_epoch_columns(), ", "),
        )
        is_valid = (
            when(is_type_row(), False)
            .when(has_valid_epochs(), True)
            .otherwise(raise_error(message))
        )
    else:
        is_valid = ~is_type_row() & has_valid_epochs()
    return with_integer_epochs(records.filter(is_valid))


def with_timing(records: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Convert clean records to call legs by adding the timing columns used by all reports and analyses.

    ``call_second`` is the local time at which ringing ended, and is the time shown in reports. ``ring_seconds``
    and ``talk_seconds`` are the durations before and after it. ``answered`` is derived from ``talk_seconds``.
    """
    ring_end = ringing_end(col(CONNECT), col(DISCONNECT))
    talk_seconds = valid_seconds(col(DISCONNECT) - ring_end, rules)
    return records.withColumns(
        {
            "call_second": ring_end + rules.utc_offset_seconds,
            "ring_seconds": valid_seconds(ring_end - col(ORIGINATION), rules),
            "talk_seconds": talk_seconds,
            "answered": is_answered(talk_seconds),
        }
    )


def enrich(
    legs: DataFrame,
    columns: Sequence[str] = ENRICHED_COLUMNS,
    rules: CallRules = CALL_RULES,
) -> DataFrame:
    """Select ``columns`` from the legs, deriving them where needed. An unknown column name raises an error.

    The derived columns are the local ``_date`` and ``_hour`` of each epoch, the raw talk and ring durations,
    and their ``_days``, ``_seconds`` (within the day) and ``_time`` variants.
    """
    origination = col(ORIGINATION)
    disconnect = col(DISCONNECT)
    ring_end = ringing_end(col(CONNECT), disconnect)
    start_epoch = (
        ringing_end(origination, disconnect)
        if rules.origination_fallback
        else origination
    )
    local_times = {
        ORIGINATION: start_epoch + rules.utc_offset_seconds,
        CONNECT: col("call_second"),
        DISCONNECT: nullifzero(disconnect) + rules.utc_offset_seconds,
    }
    durations = {
        "disconnect_connect": (disconnect - ring_end, col("talk_seconds")),
        "dur_timbrado": (ring_end - origination, col("ring_seconds")),
    }

    def derive_column(name: str) -> Column | None:
        prefix, _, suffix = name.rpartition("_")
        if name in durations:
            return durations[name][0]
        if prefix in local_times and suffix in ("date", "hour"):
            return (
                seconds_to_date(local_times[prefix])
                if suffix == "date"
                else format_time(local_times[prefix])
            )
        if prefix in durations and suffix == "days":
            return floor_div(durations[prefix][0], DAY)
        if prefix in durations and suffix in ("seconds", "time"):
            return (
                durations[prefix][1]
                if suffix == "seconds"
                else format_time(durations[prefix][1])
            )
        return None

    derived_columns = {
        name: column for name in columns if (column := derive_column(name)) is not None
    }
    return select_columns(legs.withColumns(derived_columns), columns)


def filter_identified_legs(legs: DataFrame) -> DataFrame:
    """Rename the call key to ``cluster_id``, ``manager_id`` and ``call_id``, and drop legs where any is null."""
    renamed = legs.withColumnsRenamed({field: name for name, field in CALL_ID.items()})
    return renamed.filter(" AND ".join(f"{name} IS NOT NULL" for name in CALL_ID))
