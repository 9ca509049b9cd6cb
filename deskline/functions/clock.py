"""Wall-clock arithmetic that is independent of the session time zone.

Local times are represented as integer seconds since 1970-01-01 00:00:00 local time, which is cheap to
group and sort by. They are converted to dates, TIMESTAMP_NTZ values or strings only for output.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    floor,
    get,
    lit,
    month,
    pmod,
    substring,
    weekday,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

_EPOCH_TIMESTAMP = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# An array lookup of '00' to '59' is more than twice as fast as padding each number.
_ZERO_PADDED_NUMBERS = "array({})".format(
    ", ".join(f"'{number:02d}'" for number in range(60))
)


def floor_div(seconds: Column, unit: int) -> Column:
    """Divide ``seconds`` by ``unit``, rounding toward negative infinity: -5 seconds falls in day -1."""
    return floor(seconds / unit)


def floor_to_unit(seconds: Column, unit: int) -> Column:
    """Round ``seconds`` down to the start of its hour, day or other unit."""
    return seconds - pmod(seconds, unit)


def seconds_to_timestamp(seconds: Column) -> Column:
    return expr(_EPOCH_TIMESTAMP) + seconds.cast("interval second")


def seconds_to_date(seconds: Column) -> Column:
    return date_from_unix_date(floor_div(seconds, DAY).cast("int"))


def hour_of_day(seconds: Column) -> Column:
    return (pmod(seconds, DAY) / HOUR).cast("int")


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def timestamp_to_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since 1970-01-01 00:00:00 local time."""
    return call_function(
        "div", timestamp - expr(_EPOCH_TIMESTAMP), expr("INTERVAL 1 MICROSECOND")
    )


def date_to_seconds(day: date) -> int:
    """Return the start of ``day`` in local epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a TIMESTAMP_NTZ."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def format_time(seconds: Column) -> Column:
    """Format a local time or a duration as ``HH:mm:ss``, dropping whole days."""
    digits = expr(_ZERO_PADDED_NUMBERS)
    minute = (pmod(seconds, HOUR) / MINUTE).cast("int")
    second = pmod(seconds, MINUTE).cast("int")
    colon = lit(":")
    return concat(
        get(digits, hour_of_day(seconds)),
        colon,
        get(digits, minute),
        colon,
        get(digits, second),
    )


def format_date(day: Column) -> Column:
    """Format a date as ``dd/MM/yyyy``."""
    digits = expr(_ZERO_PADDED_NUMBERS)
    slash = lit("/")
    return concat(
        get(digits, F.day(day)),
        slash,
        get(digits, month(day)),
        slash,
        year(day).cast("string"),
    )


def format_month(day: Column) -> Column:
    """Format a date or a TIMESTAMP_NTZ as ``yyyy-MM``."""
    return substring(day.cast("date").cast("string"), 1, 7)
