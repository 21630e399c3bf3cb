"""Exact sums of values with two decimal places.

Floating-point sums of values such as 0.1 depend on row order, which makes ranking ties and display rounding
non-deterministic. These functions sum whole hundredths instead. Doubles represent those exactly up to 2**53
and, unlike decimals, do not overflow on extreme outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

_LARGE_VALUE_THRESHOLD = 1e9


def to_hundredths(value: Column) -> Column:
    """Scale a value to whole hundredths, e.g. 12.34 to 1234."""
    return rint(value * 100)


def exact_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Return the exact sum over a group or ``window``, or null if there are no non-null values."""
    total = F.sum(to_hundredths(value))
    return (total if window is None else total.over(window)) / 100


@dataclass(frozen=True)
class RetractableSum:
    """A sum that supports retracting values, stored as three additive columns.

    The count distinguishes an empty sum (null) from a sum of zero. Very large values are accumulated
    separately so that retracting one does not lose precision in the remaining total.
    """

    name: str

    @property
    def schema(self) -> dict[str, str]:
        return {
            f"{self.name}_count": "bigint",
            f"{self.name}_ordinary": "double",
            f"{self.name}_outsized": "double",
        }

    @property
    def columns(self) -> list[str]:
        return list(self.schema)

    def parts(self, value: Column) -> dict[str, Column]:
        """Return the value's contribution to each column. Contributions are never null."""
        contributions = (
            value.isNotNull().cast("bigint"),
            when(F.abs(value) < _LARGE_VALUE_THRESHOLD, to_hundredths(value)).otherwise(
                0.0
            ),
            when(
                F.abs(value) >= _LARGE_VALUE_THRESHOLD, to_hundredths(value)
            ).otherwise(0.0),
        )
        return dict(zip(self.columns, contributions))

    @property
    def count(self) -> Column:
        """The number of non-null values in the sum."""
        return col(self.columns[0])

    @property
    def value(self) -> Column:
        """The final sum, computed from the aggregated columns."""
        count, regular_sum, large_sum = map(col, self.columns)
        return when(count > 0, (regular_sum + large_sum) / 100).alias(self.name)
