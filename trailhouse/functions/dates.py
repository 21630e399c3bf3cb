"""Column expressions for period keys and wall-clock timestamps.

All timestamps in the lake are ``timestamp_ntz``. These functions never convert to a zoned timestamp, so results
are independent of the session time zone and daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_sub,
    dayofmonth,
    expr,
    extract,
    floor,
    format_string,
    hour,
    lit,
    make_dt_interval,
    month,
    quarter,
    regexp_replace,
    substring,
    substring_index,
    to_date,
    translate,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_API_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_RUN_STAMP_PATTERN = r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"


def epoch_days(timestamp: Column | str) -> Column:
    """Return days since 1970-01-01. Unlike very old dates, integers are safe in Python conversion and filter pushdown."""
    return unix_date(to_date(timestamp))


def date_key(day: Column | str) -> Column:
    """Return the date key, e.g. 20240105 for 5 January 2024."""
    return month_key(day) * 100 + dayofmonth(day)


def month_key(day: Column | str) -> Column:
    """Return the month key, e.g. 202401 for January 2024."""
    return year(day) * 100 + month(day)


def quarter_key(day: Column | str) -> Column:
    """Return the quarter key, e.g. 20241 for Q1 2024."""
    return year(day) * 10 + quarter(day)


def week_key(day: Column | str) -> Column:
    """Return the ISO year and week as a key, e.g. 202501 for 30 December 2024."""
    return extract(lit("YEAROFWEEK"), day) * 100 + weekofyear(day)


def week_label(key: Column) -> Column:
    """Format a week key as a label, e.g. 'W01 25' for 202501."""
    return format_string("W%02d %02d", key % 100, floor(key / 100) % 100)


def week_start(day: Column | str) -> Column:
    """Return the Monday of the date's ISO week."""
    return date_sub(day, weekday(day))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds. Avoids ``F.timestamp_diff``, which uses the session time zone."""
    return call_function("div", end - start, expr("interval 1 microsecond"))


def epoch_micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00."""
    return micros_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def parse_api_time(text: Column) -> Column:
    """Parse an API timestamp like ``2025-03-09T07:15:00Z``, which is local time despite the Z; null if invalid."""
    return when(
        text.rlike(_API_TIME_PATTERN), substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def run_stamp(timestamp: Column) -> Column:
    """Format a run timestamp for use in file names, e.g. ``20250309_071500``."""
    return translate(substring_index(timestamp.cast("string"), ".", 1), " -:", "_")


def parse_run_stamp(stamp: Column) -> Column:
    """The inverse of :func:`run_stamp`; null for a time that does not exist."""
    return parse_api_time(
        regexp_replace(stamp, _RUN_STAMP_PATTERN, "$1-$2-$3T$4:$5:$6Z")
    )
