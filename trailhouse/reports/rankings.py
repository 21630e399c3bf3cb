"""Leaderboards, latest activities and personal records. All functions take categorized silver activities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, lit, zeroifnull

from trailhouse.functions.dates import month_key
from trailhouse.functions.sums import exact_sum
from trailhouse.functions.text import or_unknown
from trailhouse.functions.units import metres_to_km
from trailhouse.operators.joins import lookup
from trailhouse.operators.ranking import top_per_key
from trailhouse.operators.timeline import Timeline, max_before, overall
from trailhouse.plans.gold import with_metrics
from trailhouse.reporting import Reporting
from trailhouse.semantic.measures import METRIC_UNITS

START_COL = "start_date_time"


def best_activities(
    categorized: DataFrame, measures: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` activities per sport category and measure, ranking positive values only."""
    if unknown := set(measures) - set(METRIC_UNITS):
        raise ValueError(
            f"cannot rank by {sorted(unknown)}; choose from {', '.join(METRIC_UNITS)}"
        )
    id_cols = ["activity_id", "athlete_id", "activity_name"]
    unpivoted = with_metrics(categorized).unpivot(
        ["sport_category", *id_cols], list(measures), "measure_name", "value"
    )
    keys = ["sport_category", "measure_name"]
    ranked = top_per_key(
        unpivoted.filter(col("value") > 0), keys, [desc("value"), asc("activity_id")], k
    )
    return ranked.select(*keys, "rank_no", *id_cols, "value")


def monthly_leaderboards(
    categorized: DataFrame, reporting: Reporting, k: int
) -> DataFrame:
    """Return the top ``k`` athletes by distance per month and sport category, with the competitor count."""
    keys = ["month_key", "sport_category"]
    totals = (
        categorized.filter(reporting.covers(START_COL))
        .groupBy(
            month_key(START_COL).alias("month_key"), "sport_category", "athlete_id"
        )
        .agg(
            count("*").alias("activities"),
            exact_sum(metres_to_km("distance_m")).alias("distance_km"),
        )
        .filter(col("distance_km") > 0)
    )
    # Counting on `activities` keeps column pruning identical in both branches, so they reuse one scan and shuffle.
    competitor_counts = totals.groupBy(*keys).agg(
        count_if(col("activities") > 0).alias("competitors")
    )
    leaders = top_per_key(totals, keys, [desc("distance_km"), asc("athlete_id")], k)
    return leaders.select(
        *keys, "rank_no", "athlete_id", "activities", "distance_km"
    ).join(competitor_counts, keys)


def latest_activities(
    categorized: DataFrame, gears: DataFrame, reporting: Reporting, k: int
) -> DataFrame:
    """Return the latest ``k`` activities per athlete and sport category as of the reporting date, with gear names."""
    eligible = categorized.filter(col(START_COL).cast("date") <= lit(reporting.as_of))
    latest = top_per_key(
        eligible,
        ["athlete_id", "sport_category"],
        [desc(START_COL), desc("activity_id")],
        k,
    )
    return lookup(
        latest,
        gears.select("gear_id", "gear_name"),
        ["gear_id"],
        spread_by=["activity_id"],
    ).select(
        "athlete_id",
        "sport_category",
        "rank_no",
        "activity_id",
        START_COL,
        "activity_name",
        metres_to_km("distance_m").alias("distance_km"),
        or_unknown("gear_name").alias("gear_name"),
    )


def personal_record_progression(categorized: DataFrame) -> DataFrame:
    """Return every activity that set a personal record for distance or elevation gain in its sport category."""
    id_cols = ["athlete_id", "sport_category", START_COL]
    value = col("value")
    unpivoted = (
        categorized.filter(col(START_COL).isNotNull())
        .unpivot(
            ["activity_id", *id_cols],
            ["distance_m", "elevation_gain_m"],
            "measure_name",
            "value",
        )
        .filter(value > 0)
    )
    timeline = Timeline(
        unpivoted,
        ["athlete_id", "sport_category", "measure_name"],
        [START_COL, "activity_id"],
    )
    return (
        timeline.scan(
            unpivoted, previous_value=max_before(value), best=overall(F.max, value)
        )
        .filter(value > zeroifnull("previous_value"))
        .withColumn("still_stands", value == col("best"))
        .select(
            "activity_id",
            "measure_name",
            *id_cols,
            value,
            "previous_value",
            "still_stands",
        )
    )
