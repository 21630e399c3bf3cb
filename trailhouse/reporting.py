"""Date parameters for reports. Transformations never read the system clock, so every run is reproducible."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Reporting:
    """The reporting date and the date range of the calendar dimension."""

    as_of: date
    first_day: date = date(2023, 1, 1)
    last_day: date = date(2026, 12, 31)

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"the calendar ends on {self.last_day}, before it begins on {self.first_day}"
            )

    @property
    def month(self) -> int:
        """The reporting month as yyyyMM."""
        return self.as_of.year * 100 + self.as_of.month

    @property
    def previous_month(self) -> int:
        """The month before the reporting month as yyyyMM."""
        return Reporting(self.as_of.replace(day=1) - timedelta(days=1)).month

    def covers(self, date_col: str) -> Column:
        """Return a predicate for whether a date or timestamp column is within the calendar range, inclusive."""
        return (
            col(date_col).cast("date").between(lit(self.first_day), lit(self.last_day))
        )
