"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from trailhouse.operators.timeline import Timeline, overall, sum_before


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Return one row per key with the non-null count in ``values`` and a column for each named percentile.

    Uses the nearest-rank method: percentile p of n ascending values has rank ``ceil(p * n / 100)``. Spark's built-in
    exact percentile holds a group's values in one aggregation buffer; this ranks them with a :class:`Timeline` instead.
    """
    non_null_rows = rows.filter(col(value).isNotNull())
    value_counts = non_null_rows.groupBy(*keys, value).agg(count("*").alias("equal"))
    ranked = Timeline(non_null_rows, keys, [value]).scan(
        value_counts, lower=sum_before(col("equal")), total=overall(F.sum, col("equal"))
    )
    scaled_rank = (col("lower") + col("equal")) * 100
    return ranked.groupBy(*keys).agg(
        F.sum("equal").alias("values"),
        *[
            F.min(when(scaled_rank >= col("total") * percentile, col(value))).alias(
                name
            )
            for name, percentile in percentiles.items()
        ],
    )
