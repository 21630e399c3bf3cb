"""Conversions from the API's metres and seconds to reporting units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide, when


def round_half_up(value: Column, decimals: int = 0) -> Column:
    """Round a double with decimal ties away from zero, e.g. 1.005 to 1.01.

    Equivalent to ``F.round``, whose ``BigDecimal`` conversion would dominate the cost of a scan. Falls back to
    ``F.round`` only for the few values that are close to a tie or very large.
    """
    scaled = value * 10**decimals
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e12)
    # Adding zero turns -0.0 into 0.0.
    return when(use_fast_path, nearest / 10**decimals + 0.0).otherwise(
        F.round(value, decimals)
    )


def metres_to_km(metres_col: str) -> Column:
    """Convert metres to kilometres, rounded to two decimals with ties away from zero."""
    return round_half_up(col(metres_col) / 1000, 2)


def seconds_to_minutes(seconds_col: str) -> Column:
    """Convert seconds to minutes, rounded to two decimals with ties away from zero."""
    return round_half_up(col(seconds_col) / 60, 2)


def climb_rate(gain_m_col: str, seconds_col: str) -> Column:
    """Return the climb rate (VAM) in whole metres per hour, or 0 whenever the duration is null or not positive."""
    time = col(seconds_col)
    return when(time.isNull() | (time <= 0), 0.0).otherwise(
        round_half_up(try_divide(gain_m_col, time) * 3600)
    )


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 if the divisor is 0 or null."""
    return when(divisor != 0, try_divide(dividend, divisor)).otherwise(0.0)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return when(value > 0, value)
