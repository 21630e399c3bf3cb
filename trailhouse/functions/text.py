"""Display formatting for measures and placeholder labels for missing dimension members."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    format_number,
    format_string,
    greatest,
    lit,
    lower,
    translate,
    trim,
    try_divide,
    when,
)

from trailhouse.functions.sums import to_hundredths

UNKNOWN = "(unknown)"
NONE = "(none)"
ALL = "(all)"


def or_unknown(label: Column | str) -> Column:
    """Replace a null label with '(unknown)'."""
    return coalesce(label, lit(UNKNOWN))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text, preserving accents."""
    return lower(trim(text))


def pace_text(total_minutes: Column, total_km: Column) -> Column:
    """Format a pace as '5:30 min/km'. Rounds to whole seconds before splitting to avoid output like '5:60'."""
    seconds_per_km = try_divide(
        to_hundredths(total_minutes) * 60, to_hundredths(total_km)
    )
    rounded_seconds = floor(greatest(F.round(seconds_per_km), lit(0.0)))
    return format_string(
        "%d:%02d min/km", floor(rounded_seconds / 60), rounded_seconds % 60
    )


def format_duration(total_minutes: Column) -> Column:
    """Format a duration as '2h 05min' or '45min', returning null if it is under half a minute."""
    minutes = floor(F.round(total_minutes))
    with_hours = format_string("%dh %02dmin", floor(minutes / 60), minutes % 60)
    return when(minutes >= 60, with_hours).when(
        minutes > 0, format_string("%dmin", minutes)
    )


def format_quantity(value: Column, decimals: int, unit: Column | str) -> Column:
    """Format a value with its unit, using a space as the thousands separator, e.g. '12 345.6 km'."""
    number = translate(format_number(F.round(value, decimals), decimals), ",", " ")
    return concat(number, lit(" "), lit(unit))
