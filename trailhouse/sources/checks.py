"""Data quality checks that a table must pass before it is published."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, count_if

from trailhouse.schemas import Schema

Check = Callable[[DataFrame], None]


class CheckFailed(ValueError):
    """Raised when a table fails a data quality check."""


def has_schema(schema: Schema) -> Check:
    """Return a check that column names, types and order match ``schema`` exactly."""

    def check(df: DataFrame) -> None:
        if df.dtypes != list(schema.items()):
            raise CheckFailed(f"expected the columns {schema}, found {dict(df.dtypes)}")

    return check


def has_unique_key(*key_cols: str) -> Check:
    """Return a check that ``key_cols`` form a unique key and contain no nulls."""

    def check(df: DataFrame) -> None:
        has_null = array_contains(
            array(*[col(column).isNull() for column in key_cols]), True
        )
        raise_on_violations(
            df.groupBy(*key_cols).count().filter((col("count") > 1) | has_null),
            "null or repeated key",
        )

    return check


def one_per_key(key: str, condition: Column) -> Check:
    """Return a check that exactly one row per key satisfies ``condition``."""

    def check(df: DataFrame) -> None:
        counts_df = df.groupBy(key).agg(count_if(condition).alias("marked"))
        raise_on_violations(
            counts_df.filter(col("marked") != 1),
            f"{key} without exactly one current row",
        )

    return check


def raise_on_violations(violations_df: DataFrame, message: str) -> None:
    """Raise :class:`CheckFailed` with a sample row if ``violations_df`` is not empty."""
    sample_row = violations_df.first()
    if sample_row is not None:
        raise CheckFailed(f"{message}: {sample_row.asDict()}")
