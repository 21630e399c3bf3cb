"""Predefined semantic model queries, each run against a dataset folder."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from trailhouse.plans.gold import HISTORICAL, catalog_table_metrics
from trailhouse.plans.lake import Lake
from trailhouse.plans.sports import is_real
from trailhouse.reporting import Reporting
from trailhouse.semantic import layouts
from trailhouse.semantic.model import flatten, query, aggregate_by_period
from trailhouse.semantic.star import DerivedStar
from trailhouse.sources.dataset import Dataset
from trailhouse.sources.scratch import create_scratch_folder
from trailhouse.sources.tables import create_literal_df

ATHLETE = "athlete.athlete_id"
TOTALS = {
    "distance_km": "total_distance",
    "moving_time_min": "total_moving_time",
    "elevation_gain_m": "total_elevation_gain",
}


def measure_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fifteen core measures over all data, with their units.

    These are the KPI cards at the top of the report: counts, totals, unweighted means, and pace and speed as ratios
    of totals.
    """
    return layouts.cards(_build_star(spark, folder)).drop("text")


def measure_card_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fifteen core measures formatted for display, such as '5:30 min/km' or '12 345.6 km'."""
    return layouts.cards(_build_star(spark, folder)).select("measure_name", "text")


def report_activity_trends(
    spark: SparkSession, folder: str, grain: str | None = None
) -> DataFrame:
    """Return the main measures per sport category and period, at one grain or at all five.

    Feeds the trend charts by year, quarter, month, ISO week or date, in chronological order. Activities outside
    the calendar are grouped under '(unknown)', so totals match across grains.
    """
    measures = {
        "activities": "activities_count",
        **TOTALS,
        "avg_heart_rate": "avg_heart_rate",
        "speed_kmh": "speed",
    }
    return aggregate_by_period(
        _build_star(spark, folder), measures, grain, by=["activities.sport_category"]
    )


def report_gear_wear_trends(
    spark: SparkSession, folder: str, grain: str | None = None
) -> DataFrame:
    """Return gear count, odometer total and added distance per brand and period, at one grain or at all five.

    Feeds the wear report. A gear counts in every period in which it has a reading, even an unchanged one, using its
    latest reading in that period. Added distance is net of odometer decreases and has the same total at every grain.
    """
    measures = {
        "gears_read": "gears_read",
        "odometer_km": "odometer",
        "wear_km": "added_wear",
    }
    return aggregate_by_period(
        _build_star(spark, folder), measures, grain, by=["gear.brand"]
    )


def measures_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activities and wear states of the athletes' primary gears by snapshot, with subtotals by type.

    The gear filter applies to both facts but not to the snapshot dimension, so snapshots with no matching rows are
    still returned and counted. Undated activities are grouped under '(unknown)'.
    """
    return layouts.snapshot_matrix(
        _build_star(spark, folder), {"gear.is_primary": True}
    )


def gold_catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star for the previous and current months, reading table metrics from another session each time.

    A catalog name always resolves to the latest complete version, in any session and without this package. Returns
    one row per month and table with its row count, its Current row count and, for fact tables, its total distance.
    """
    star = _build_star(spark, folder)
    root = create_scratch_folder(spark, "lake")
    current_month = star.data.reporting
    previous_month = Reporting(current_month.as_of.replace(day=1) - timedelta(days=1))
    # Use a temporary database to avoid overwriting the catalog entries of a real lake.
    database = root.name.replace("-", "_")
    reader_session = spark.newSession()
    metric_rows = []
    spark.sql(f"CREATE DATABASE {database} LOCATION '{(root / 'catalog').path}'")
    try:
        reader_session.catalog.setCurrentDatabase(database)
        for reporting in (previous_month, current_month):
            star.publish(Lake(spark, root.path, database=database), reporting)
            metric_rows += [
                (reporting.month, *row)
                for row in catalog_table_metrics(reader_session).collect()
            ]
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    metrics_schema = {
        "row_count": "bigint",
        "current_rows": "bigint",
        "distance_km": "double",
    }
    return create_literal_df(
        spark,
        {"reporting_month": "int", "table_name": "string", **metrics_schema},
        metric_rows,
    )


def measures_by_athlete_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return every numeric activity measure per athlete and sport category.

    Summarizes each athlete's profile. Means are per activity; pace and speed are ratios of totals, or 0 when the
    denominator is zero or missing.
    """
    measures = {
        "activities": "activities_count",
        **TOTALS,
        "avg_distance_km": "avg_distance",
        "avg_moving_time_min": "avg_moving_time",
        "avg_elevation_gain_m": "avg_elevation_gain",
        "avg_vam_mh": "avg_vam",
        "avg_heart_rate": "avg_heart_rate",
        "avg_max_heart_rate": "avg_max_heart_rate",
        "avg_power": "avg_power",
        "pace_min_km": "pace",
        "speed_kmh": "speed",
    }
    return query(
        _build_star(spark, folder), measures, by=[ATHLETE, "activities.sport_category"]
    )


def measures_filtered_star(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate historical weekend use of active gear by brand and quarter, filtering on each dimension.

    Activities with unknown gear are excluded, since a dimension filter keeps only matching fact rows.
    """
    return query(
        _build_star(spark, folder),
        {
            "activities": "activities_count",
            "distance_km": "total_distance",
            "avg_heart_rate": "avg_heart_rate",
            "speed_kmh": "speed",
        },
        by=["gear.brand", "calendar.quarter_year"],
        where={
            "gear.is_retired": False,
            "calendar.is_weekend": True,
            "snapshot.snapshot_type": HISTORICAL,
        },
    )


def measures_across_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return logged distance, odometer total and gear count per brand and year.

    Each fact table is aggregated separately before the results are joined. The gear count is independent of the
    year, so it is the same in all of a brand's rows.
    """
    measures = {
        "activities": "activities_count",
        "distance_km": "total_distance",
        "wear_states": "wear_states",
        "odometer_km": "odometer",
        "gears_count": "gears_count",
    }
    return query(
        _build_star(spark, folder), measures, by=["gear.brand", "calendar.year"]
    )


def measures_on_published_star(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reporting year's totals per month and brand from published gold tables.

    This is how a report reads a lake. The calendar filter prunes the fact table's month partitions, so other
    years are not scanned.
    """
    derived_star = _build_star(spark, folder)
    return query(
        derived_star.publish(Lake.temporary(spark)),
        {"activities": "activities_count", **TOTALS},
        by=["calendar.month_year", "gear.brand"],
        where={"calendar.year": derived_star.data.reporting.as_of.year},
    )


def measures_with_empty_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for every calendar day, including days with no activities.

    Empty days let daily charts show gaps. Activities outside the calendar form one extra row with a null date.
    """
    measures = {"activities": "activities_count", **TOTALS}
    return query(
        _build_star(spark, folder),
        measures,
        by=["calendar.date", "calendar.day_name"],
        include_empty=True,
    )


def measures_with_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the drill-down matrix from year to sport category to sport type.

    Each level, including the grand total, is computed from its underlying activities, so averages are never averaged
    and an athlete counts once per row. Rolled-up levels are labelled '(all)'.
    """
    star = _build_star(spark, folder)
    return layouts.drill_down_matrix(star.activities(), star.data.reporting)


def gears_count_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Return each brand's overall gear counts and its gear usage in the last full year.

    Filters propagate only from dimensions to facts, so the year filter does not affect the overall counts and
    unused gears are still included.
    """
    star = _build_star(spark, folder)
    measures = {
        "gears_count": "gears_count",
        "retired_gears": "retired_gears",
        "activities": "activities_count",
        "gears_used": "gears_used",
        "distance_km": "total_distance",
    }
    return query(
        star,
        measures,
        by=["gear.brand"],
        where={"calendar.year": star.data.reporting.as_of.year - 1},
    )


def real_rides_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly cycling totals per athlete, excluding virtual rides.

    Simulated distance is not comparable with road distance. E-bike rides are included. Rides outside the calendar
    are grouped under month 0.
    """
    return query(
        _build_star(spark, folder),
        {"rides": "activities_count", **TOTALS, "speed_kmh": "speed"},
        by=[ATHLETE, "calendar.month_year"],
        where={
            "activities.sport_category": "Cycling",
            "activities.sport_type": is_real,
        },
    ).drop("month_year")


def run_pace_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly running pace (total time over total distance) per athlete, with its display text.

    Unlike a mean of paces, a ratio of totals gives longer runs more weight. Runs outside the calendar are
    grouped under week 0.
    """
    return query(
        _build_star(spark, folder),
        {"runs": "activities_count", "pace_min_km": "pace", "pace_text": "pace_text"},
        by=[ATHLETE, "calendar.week_year"],
        where={"activities.sport_category": "Running"},
    ).drop("week_year")


def moving_time_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly moving time per athlete, in minutes and formatted as hours and minutes.

    Formatting rounds to whole minutes first, so it never produces '1h 60min'. Activities outside the calendar
    are grouped under month 0.
    """
    measures = {
        "moving_time_min": "total_moving_time",
        "moving_time_text": "total_moving_time_hmin_text",
    }
    return query(
        _build_star(spark, folder), measures, by=[ATHLETE, "calendar.month_year"]
    ).drop("month_year")


def star_wide_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize activities with their gear, calendar and snapshot attributes, for tools that need a flat table.

    Activities without a matching dimension row are kept and labelled '(unknown)'.
    """
    fields = [
        "activities.sport_category",
        "activities.distance_km",
        "gear.gear_name",
        "gear.brand",
        "gear.is_retired",
        "calendar.month_year",
        "calendar.week_year",
        "calendar.is_weekend",
        "snapshot.snapshot_label",
    ]
    return flatten(_build_star(spark, folder), fields)


def visible_field_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default summary and non-null count of each user-visible activity field.

    Numeric fields get a sum and other fields a distinct count, which helps report authors choose fields. Keys are
    hidden and therefore excluded.
    """
    return layouts.field_summaries(_build_star(spark, folder).activities())


def _build_star(spark: SparkSession, folder: str) -> DerivedStar:
    return DerivedStar(Dataset(spark, folder))
