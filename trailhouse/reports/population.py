"""Approximate dashboard metrics across all athletes, computed from mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    year,
)

from trailhouse.functions import dates
from trailhouse.reporting import Reporting

START_COL = "start_date_time"
PACE_PERCENTILES = (10, 50, 90)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def active_athletes(categorized: DataFrame, reporting: Reporting) -> DataFrame:
    """Estimate distinct athlete and gear counts per category by month, quarter and year, in a single pass."""
    monthly_sketches = (
        categorized.filter(reporting.covers(START_COL))
        .groupBy(trunc(START_COL, "month").alias("month"), "sport_category")
        .agg(
            count("*").alias("activities"),
            hll_sketch_agg("athlete_id", _SKETCH_BITS).alias("athletes"),
            hll_sketch_agg(nullif("gear_id", lit("")), _SKETCH_BITS).alias("gears"),
        )
    )
    grains = {"Month": dates.month_key, "Quarter": dates.quarter_key, "Year": year}
    periods = [
        struct(lit(grain).alias("grain"), key("month").alias("period_key"))
        for grain, key in grains.items()
    ]
    return (
        monthly_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_key", "sport_category")
        .agg(
            F.sum("activities").alias("activities"),
            hll_sketch_estimate(hll_union_agg("athletes")).alias("approx_athletes"),
            hll_sketch_estimate(hll_union_agg("gears")).alias("approx_gears"),
        )
    )


def pace_percentiles(categorized: DataFrame, reporting: Reporting) -> DataFrame:
    """Estimate the 10th, 50th and 90th pace percentiles in min/km per category and year."""
    valid = categorized.filter(
        reporting.covers(START_COL)
        & (col("distance_m") > 0)
        & (col("moving_time_s") > 0)
    )
    pace = try_divide(col("moving_time_s") / 60, col("distance_m") / 1000)
    percentiles = percentile_approx(
        pace, [percent / 100 for percent in PACE_PERCENTILES], _RANK_ACCURACY
    )
    return valid.groupBy("sport_category", year(START_COL).alias("year")).agg(
        count("*").alias("activities"),
        *[
            percentiles[index].alias(f"pace_p{percent}")
            for index, percent in enumerate(PACE_PERCENTILES)
        ],
    )
