"""Gold layer: the two fact tables and three dimensions of the star schema.

Each table has a function that builds it and one that validates and publishes it.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_add,
    dayofweek,
    element_at,
    format_string,
    lit,
    quarter,
    to_date,
    weekday,
    weekofyear,
    when,
    year,
    zeroifnull,
)

from trailhouse import schemas
from trailhouse.functions import dates
from trailhouse.functions.sums import exact_sum
from trailhouse.functions.units import (
    climb_rate,
    metres_to_km,
    seconds_to_minutes,
    round_half_up,
)
from trailhouse.operators.joins import union_all
from trailhouse.operators.ranking import flag_latest
from trailhouse.plans.lake import Lake
from trailhouse.plans.silver_gears import READING_ORDER
from trailhouse.plans.sports import with_sport_category
from trailhouse.reporting import Reporting
from trailhouse.sources.checks import (
    has_unique_key,
    has_schema,
    one_per_key,
    raise_on_violations,
)
from trailhouse.sources.tables import Metrics

log = logging.getLogger(__name__)

CURRENT = "Current"
HISTORICAL = "Historical"

_DAYS_PER_TASK = 100_000

# Names for the calendar labels. Avoids `date_format`, which casts to a timestamp in the session time zone.
_MONTHS = "January February March April May June July August September October November December".split()
_DAYS = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()


def with_metrics(staged: DataFrame) -> DataFrame:
    """Add the activity date and metrics in reporting units, rounding ``elevation_gain_m`` to whole metres."""
    return staged.withColumns(
        {
            "activity_date": to_date("start_date_time"),
            "distance_km": metres_to_km("distance_m"),
            "moving_time_min": seconds_to_minutes("moving_time_s"),
            "vam_mh": climb_rate("elevation_gain_m", "moving_time_s"),
            "elevation_gain_m": round_half_up(col("elevation_gain_m")),
        }
    )


def with_activity_snapshot(activities: DataFrame, reporting_month: int) -> DataFrame:
    """Derive the snapshot columns from ``activity_date``: Current in or after the reporting month, else Historical.

    Activities with a null date are Historical and have a null ``snapshot_id``.
    """
    month = dates.month_key("activity_date")
    tagged = _with_snapshot(activities, month, is_current=month >= reporting_month)
    row_key = concat_ws("-", "activity_id", coalesce("snapshot_id", "snapshot_type"))
    return tagged.withColumn("snapshot_activity_key", row_key)


def snapshot_label() -> Column:
    """Build a label such as '202602 (Current)' from the snapshot columns of either fact table."""
    month = col("snapshot_month_key")
    return when(month.isNotNull(), format_string("%d (%s)", month, "snapshot_type"))


def activity_fact(
    staged: DataFrame, categories: DataFrame, reporting_month: int
) -> DataFrame:
    """Build the activity fact: one row per silver activity, with its category, metrics and snapshot columns."""
    return _enrich_activities(staged, categories, reporting_month).select(
        *schemas.FCT_ACTIVITIES
    )


def gear_fact(wear_states: DataFrame) -> DataFrame:
    """Build the gear fact: one row per wear state, with each gear's latest state marked Current."""
    flagged = flag_latest(
        wear_states, ["gear_id"], [*READING_ORDER, "distance_km"], "is_latest"
    )
    tagged = _with_snapshot(
        flagged, dates.month_key("ingested_at"), is_current=col("is_latest")
    )
    return tagged.withColumn("ingested_date", to_date("ingested_at")).select(
        *schemas.FCT_GEARS
    )


def snapshot_dimension(*facts: DataFrame) -> DataFrame:
    """Build the snapshot dimension from the distinct non-null snapshots in the fact tables."""
    snapshots = union_all(
        [
            fact.select("snapshot_month_key", "snapshot_type", "snapshot_id")
            for fact in facts
        ]
    )
    return (
        snapshots.filter(col("snapshot_id").isNotNull())
        .distinct()
        .withColumn("snapshot_label", snapshot_label())
    )


def calendar_dimension(spark: SparkSession, reporting: Reporting) -> DataFrame:
    """Build one row per day, with period labels and sort keys. Uses ISO weeks; day of week 1 is Sunday."""
    num_days = (reporting.last_day - reporting.first_day).days + 1
    days = spark.range(num_days, numPartitions=1 + num_days // _DAYS_PER_TASK).select(
        date_add(lit(reporting.first_day.isoformat()), col("id").cast("int")).alias(
            "date"
        )
    )
    date_parts = {
        "year": year,
        "quarter_key": dates.quarter_key,
        "month_number": F.month,
        "month_key": dates.month_key,
        "week_number": weekofyear,
        "week_key": dates.week_key,
        "day_of_week_number": dayofweek,
    }
    month_name = element_at(lit(_MONTHS), F.month("date"))
    short_year = year("date") % 100
    return (
        days.withColumns(
            {column: extract("date") for column, extract in date_parts.items()}
        )
        .withColumns(
            {
                "quarter": format_string("Q%d", quarter("date")),
                "quarter_year": format_string("Q%d %02d", quarter("date"), short_year),
                "month_name": month_name,
                "month_year": format_string("%.3s %02d", month_name, short_year),
                "day_name": element_at(lit(_DAYS), dayofweek("date")),
                "week_year": dates.week_label(col("week_key")),
                "is_weekend": weekday("date") >= 5,
                "is_current_month": col("month_key") == reporting.month,
            }
        )
        .select(*schemas.DIM_CALENDAR)
    )


def publish_activity_fact(
    lake: Lake, staged: DataFrame, categories: DataFrame, reporting_month: int
) -> Metrics:
    """Overwrite ``fct_activities`` and return the control counts collected during the write."""
    fact = _enrich_activities(staged, categories, reporting_month).select(
        *schemas.FCT_ACTIVITIES, col("is_listed").alias("_is_listed")
    )
    conditions = {
        "current_rows": col("snapshot_type") == CURRENT,
        "historical_rows": col("snapshot_type") == HISTORICAL,
        "undated_rows": col("activity_date").isNull(),
        "no_time_rows": zeroifnull("moving_time_min") <= 0,
        "no_gear_rows": col("gear_id").isNull() | (col("gear_id") == ""),
        "other_sport_rows": ~col("_is_listed"),
    }
    metric_exprs = {name: count_if(condition) for name, condition in conditions.items()}
    metrics = lake.fct_activities.publish(
        fact, [has_schema(schemas.FCT_ACTIVITIES)], metric_exprs
    )
    log.info(
        "fct_activities stands at %d with %s",
        reporting_month,
        schemas.to_ddl(lake.fct_activities.version().schema),
    )
    return {"reporting_month": reporting_month} | metrics


def publish_gear_fact(lake: Lake, wear_states: DataFrame) -> Metrics:
    """Overwrite ``fct_gears``."""
    checks = [
        has_schema(schemas.FCT_GEARS),
        one_per_key("gear_id", col("snapshot_type") == CURRENT),
    ]
    return lake.fct_gears.publish(gear_fact(wear_states), checks)


def publish_gear_dimension(lake: Lake, descriptions: DataFrame) -> Metrics:
    """Overwrite ``dim_gears``."""
    return lake.dim_gears.publish(
        descriptions, [has_schema(schemas.DIM_GEARS), has_unique_key("gear_id")]
    )


def publish_snapshot_dimension(lake: Lake) -> Metrics:
    """Rebuild ``dim_snapshot`` from the stored fact tables. Fails unless both have been published."""
    activities = lake.fct_activities.read()
    gears = lake.fct_gears.read()

    def check_referential_integrity(dimension: DataFrame) -> None:
        fact_keys = (
            activities.select("snapshot_id")
            .union(gears.select("snapshot_id"))
            .dropna()
            .distinct()
        )
        raise_on_violations(
            fact_keys.join(dimension, "snapshot_id", "left_anti"),
            "snapshot missing from dim_snapshot",
        )

    checks = [has_schema(schemas.DIM_SNAPSHOT), check_referential_integrity]
    return lake.dim_snapshot.publish(snapshot_dimension(activities, gears), checks)


def publish_calendar(lake: Lake, reporting: Reporting) -> Metrics:
    """Overwrite ``dim_calendar``."""
    return lake.dim_calendar.publish(
        calendar_dimension(lake.spark, reporting), [has_schema(schemas.DIM_CALENDAR)]
    )


def catalog_table_metrics(spark: SparkSession) -> DataFrame:
    """Return the row count, Current row count and total distance of each gold table in the session catalog."""
    current_rows = count_if(col("snapshot_type") == CURRENT)
    total_km = exact_sum(col("distance_km"))
    aggs = {
        "fct_activities": [
            current_rows.alias("current_rows"),
            total_km.alias("distance_km"),
        ],
        "fct_gears": [
            current_rows.alias("current_rows"),
            total_km.alias("distance_km"),
        ],
        "dim_snapshot": [current_rows.alias("current_rows")],
        "dim_calendar": [count_if("is_current_month").alias("current_rows")],
        "dim_gears": [],
    }
    row_count = count("*").alias("row_count")
    return union_all(
        [
            spark.table(name).agg(lit(name).alias("table_name"), row_count, *aggs[name])
            for name in aggs
        ]
    )


def _enrich_activities(
    staged: DataFrame, categories: DataFrame, reporting_month: int
) -> DataFrame:
    return with_sport_category(
        with_activity_snapshot(with_metrics(staged), reporting_month), categories
    )


def _with_snapshot(df: DataFrame, month: Column, is_current: Column) -> DataFrame:
    snapshot_type = when(is_current, CURRENT).otherwise(HISTORICAL)
    snapshot_id = concat(month.cast("string"), lit("-"), snapshot_type)
    return df.withColumns(
        {
            "snapshot_month_key": month,
            "snapshot_type": snapshot_type,
            "snapshot_id": snapshot_id,
        }
    )
