"""Data quality checks for call records and the roster: invalid, missing and late data, and its impact on reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    date_diff,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    replace,
    shiftright,
    split,
    substring,
    substring_index,
    when,
)

from deskline.calls.agents import (
    CALLED_NUMBERS,
    get_allowed_extensions,
    filter_by_agent_device,
    get_roster_devices,
    with_roster_attributes,
)
from deskline.calls.centre import REPORT_KINDS, build_report_filters
from deskline.calls.legs import (
    EPOCHS,
    ORIGINATION,
    has_valid_epochs,
    is_type_row,
    with_integer_epochs,
    with_timing,
    drop_type_rows,
)
from deskline.functions.calls import is_outside_number
from deskline.functions.clock import DAY, seconds_to_date
from deskline.functions.text import first_match, is_blank
from deskline.operators.joins import broadcast_if_small
from deskline.operators.neighbours import with_previous_row
from deskline.settings import CALL_RULES, CallRules

# Files are named cdr_<site>_<node>_<time>_<sequence> and stored in folders by write date.
_FILE_NAME_PATTERN = r"\Acdr_[^_]+_[^_]+_[^_]+_[0-9]{1,18}\z"
_DAY_FOLDER_PATTERN = r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}/"


def parse_folder_date(source_file: Column) -> Column:
    """Parse the date from a path's yyyy/MM/dd prefix. Return null if it is missing or invalid."""
    folder_date = replace(substring(source_file, 1, 10), lit("/"), lit("-")).try_cast(
        "date"
    )
    return when(source_file.rlike(_DAY_FOLDER_PATTERN), folder_date)


def _unusable_reason() -> Column:
    """Return the reason a raw record is excluded from all reports, or null if it is usable."""
    return when(is_type_row(), "type_row").when(~has_valid_epochs(), "bad_epoch")


def find_faulty_records(records: DataFrame) -> DataFrame:
    """Return the raw records that fail validation, with the failed checks in a ``faults`` array."""
    origination, connect, disconnect = (col(name).try_cast("long") for name in EPOCHS)
    checks = {
        "no_origination": origination == 0,
        "no_disconnect": disconnect == 0,
        "connect_before_origination": (connect > 0) & (connect < origination),
        "disconnect_before_connect": (disconnect > 0) & (disconnect < connect),
        "day_long": (connect > 0) & (disconnect - connect >= DAY),
        "no_caller": is_blank(col("callingpartynumber")),
    }
    failed_checks = concat_ws(
        ",", *[when(condition, fault) for fault, condition in checks.items()]
    )
    faults = coalesce(_unusable_reason(), failed_checks)
    return records.filter(faults != "").withColumn("faults", split(faults, ","))


def count_faults(faulty_records: DataFrame) -> DataFrame:
    """Count records by source file and fault."""
    exploded = faulty_records.select("source_file", explode("faults").alias("fault"))
    return exploded.groupBy("source_file", "fault").agg(count("*").alias("n_records"))


def reconcile_reports(
    records: DataFrame, roster: DataFrame, rules: CallRules = CALL_RULES
) -> DataFrame:
    """Count the raw records each report keeps and drops, attributing each drop to the first failed filter."""
    timed_records = with_timing(
        with_integer_epochs(records.withColumn("unusable", _unusable_reason())), rules
    )

    def get_outcome(filters: dict[str, Column]) -> Column:
        failures = [
            (~predicate.eqNullSafe(True), reason)
            for reason, predicate in filters.items()
        ]
        return coalesce("unusable", first_match(failures, "kept"))

    return (
        with_roster_attributes(timed_records, roster, rules)
        .groupBy(
            *[
                get_outcome(filters).alias(kind)
                for kind, filters in build_report_filters(rules).items()
            ]
        )
        .count()
        .unpivot("count", list(REPORT_KINDS), "report", "outcome")
        .groupBy("report", "outcome")
        .agg(F.sum("count").alias("n_records"))
    )


def audit_roster(
    records: DataFrame, roster: DataFrame, rules: CallRules = CALL_RULES
) -> DataFrame:
    """Find roster errors that duplicate or drop calls. Return each ``finding``, its ``subject`` and a count ``n``."""
    device_usage = (
        drop_type_rows(records)
        .selectExpr(
            "explode(array(origdevicename, nullif(destdevicename, origdevicename))) AS device"
        )
        .groupBy("device")
        .agg(count("*").alias("records"))
    )
    listings = col("listings")
    missing_extensions = expr("listings - extensions")
    has_agent_prefix = col("device").startswith(rules.agent_phone_prefix)
    device_findings = (
        get_roster_devices(roster)
        .join(device_usage, "device", "full")
        .select(
            col("device").alias("subject"),
            when(listings > 1, listings).alias("device_repeated"),
            when(missing_extensions > 0, missing_extensions).alias("no_extension"),
            when(isnull("records"), 0).alias("device_unused"),
            when(listings.isNull() & has_agent_prefix, col("records")).alias(
                "device_unlisted"
            ),
        )
        .unpivot("subject", None, "finding", "n")
    )
    extension_findings = (
        roster.groupBy(col("anexo").alias("subject"))
        .agg(
            lit("extension_shared").alias("finding"),
            count_distinct("nombre_jabber").alias("n"),
        )
        .filter("n > 1")
    )
    return (
        device_findings.unionByName(extension_findings)
        .dropna()
        .select("finding", "subject", "n")
    )


def find_unlisted_numbers(
    legs: DataFrame, roster: DataFrame, rules: CallRules = CALL_RULES
) -> DataFrame:
    """Find unlisted called numbers that cause external calls to agents to be excluded from the inbound report.

    A number that appears on many days is usually a new shared line or an extension missing from the
    roster.
    """
    offered_legs = filter_by_agent_device(
        legs.filter(is_outside_number(col("callingpartynumber"), rules)),
        roster,
        "destdevicename",
    )
    original_col, final_col = CALLED_NUMBERS
    called_numbers = offered_legs.select(
        explode(array(original_col, nullif(final_col, original_col))).alias(
            "extension"
        ),
        seconds_to_date(col("call_second")).alias("day"),
    )
    return (
        called_numbers.filter(isnotnull("extension"))
        .groupBy("extension")
        .agg(
            count("*").alias("n_records"),
            count_distinct("day").alias("n_days"),
            F.max("day").alias("last_day"),
        )
        .join(
            broadcast_if_small(get_allowed_extensions(roster, rules)),
            "extension",
            "left_anti",
        )
    )


def find_file_gaps(records: DataFrame) -> DataFrame:
    """Find ranges of missing file sequence numbers for each site and node."""
    sequence_numbers = (
        records.select("source_file")
        .distinct()
        .select(substring_index("source_file", "/", -1).alias("name"))
        .filter(col("name").rlike(_FILE_NAME_PATTERN))
        .selectExpr("split(name, '_') AS part")
        .selectExpr(
            "part[1] AS site",
            "part[2] AS node",
            "try_cast(part[4] AS bigint) AS number",
        )
        .distinct()
    )
    buckets = [shiftright("number", 16)]
    return (
        with_previous_row(sequence_numbers, ["site", "node"], ["number"], buckets)
        .selectExpr(
            "site",
            "node",
            "previous.number + 1 AS first_missing",
            "number - 1 AS last_missing",
            "number - previous.number - 1 AS n_missing",
        )
        .filter("n_missing > 0")
    )


def summarize_late_arrivals(
    legs: DataFrame, rules: CallRules = CALL_RULES
) -> DataFrame:
    """Count records by call day and arrival delay in days, with the cumulative share received."""
    call_day = seconds_to_date(col(ORIGINATION) + rules.utc_offset_seconds).alias(
        "call_day"
    )
    day_window = Window.partitionBy("call_day")
    share_arrived = F.sum("n_records").over(day_window.orderBy("days_late")) / F.sum(
        "n_records"
    ).over(day_window)
    return (
        legs.filter(col(ORIGINATION) > 0)
        .groupBy(call_day, substring("source_file", 1, 11).alias("folder"))
        .agg(count("*").alias("n_records"))
        .withColumn(
            "days_late", date_diff(parse_folder_date(col("folder")), "call_day")
        )
        .filter(isnotnull("days_late"))
        .select(
            "call_day", "days_late", "n_records", share_arrived.alias("share_arrived")
        )
    )
