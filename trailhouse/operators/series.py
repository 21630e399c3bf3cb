"""Range sums and exponential moving averages over a daily time series."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    inline,
    lit,
    pmod,
    struct,
    unix_date,
    zeroifnull,
)

from trailhouse.operators.timeline import Timeline, sum_before

# With weights capped at e**500, no realistic weighted value overflows a double.
_MAX_EXPONENT = 500


def range_sums(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    range_id: str,
    metrics: Sequence[str],
) -> DataFrame:
    """For each ``range_id``, sum ``metrics`` over the points with the same key and ``start <= position < stop``.

    ``points`` needs a ``position`` column; ``ranges`` needs ``start`` and ``stop``. Ranges that share an id are
    summed together, and ranges with ``start >= stop`` produce no row. Each range is the difference of two prefix
    sums, so the cost scales with points plus ranges rather than their product.
    """
    endpoints = array(
        struct(col("start").alias("position"), lit(-1).alias("sign")),
        struct(col("stop").alias("position"), lit(1).alias("sign")),
    )
    endpoint_rows = ranges.filter(col("start") < col("stop")).select(
        *keys, range_id, inline(endpoints)
    )
    endpoint_rows = endpoint_rows.withColumn("is_point", lit(False))
    totals = points.groupBy(*keys, "position").agg(
        *[F.sum(metric).alias(metric) for metric in metrics]
    )
    combined = endpoint_rows.unionByName(
        totals.withColumn("is_point", lit(True)), allowMissingColumns=True
    )

    sample_source = endpoint_rows.unionByName(
        points.select(*keys, "position", lit(True).alias("is_point")),
        allowMissingColumns=True,
    )
    prefix_sums = Timeline(
        sample_source, keys, ["position", "is_point", range_id]
    ).scan(
        combined, **{f"before_{metric}": sum_before(col(metric)) for metric in metrics}
    )
    return (
        prefix_sums.filter(~col("is_point"))
        .groupBy(range_id)
        .agg(
            *[
                F.sum(col("sign") * col(f"before_{metric}")).alias(metric)
                for metric in metrics
            ]
        )
    )


def decaying_averages(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, **spans: int
) -> DataFrame:
    """Add a daily exponential moving average for each named span, with smoothing factor ``1/span``.

    ``df`` must have at most one row per key and day, which bounds the rows per key. Missing days count as 0.
    The recurrence is unrolled into a weighted running sum. The weights grow exponentially, so they are reset in
    fixed-length periods (eras) to avoid overflow. Each span has its own era length, long enough that anything older
    than the previous era is negligible at double precision.
    """
    if min(spans.values()) < 2:
        raise ValueError("a span must be at least 2 days")
    for name, span in spans.items():
        decay = 1 - 1 / span
        era_days = int(_MAX_EXPONENT / -math.log(decay))
        day_in_era = pmod(unix_date(date_col), lit(era_days))
        previous_era_window = (
            Window.partitionBy(*keys).orderBy("_era").rangeBetween(-1, -1)
        )
        running_window = (
            Window.partitionBy(*keys, "_era")
            .orderBy(date_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

        weighted = col(value_col) / span * F.pow(decay, -day_in_era)
        carryover = zeroifnull(
            F.sum(weighted * decay**era_days).over(previous_era_window)
        )
        average = (carryover + F.sum(weighted).over(running_window)) * F.pow(
            decay, day_in_era
        )
        df = (
            df.withColumn("_era", floor(unix_date(date_col) / era_days))
            .withColumn(name, average)
            .drop("_era")
        )
    return df
