"""Usage, wear and remaining lifespan reports for shoes and bikes.

``records`` are raw gear snapshots, ``gears`` is the gear dimension and ``staged`` holds the silver activities.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    lag,
    max_by,
    regr_slope,
    stddev_pop,
    substring,
    try_divide,
    when,
)

from trailhouse.functions.dates import MICROS_PER_DAY, micros_between, month_key
from trailhouse.functions.sums import RetractableSum, exact_sum
from trailhouse.functions.text import or_unknown
from trailhouse.functions.units import metres_to_km
from trailhouse.operators.history import as_of_join
from trailhouse.operators.joins import lookup
from trailhouse.operators.quantiles import exact_percentiles
from trailhouse.operators.ranking import latest_per_key
from trailhouse.plans.gold import with_metrics
from trailhouse.sources.scratch import materialize_if_large

# Gear kind by sport category and by the first letter of the gear id.
GEAR_KIND_BY_CATEGORY = {"Running": "shoes", "Cycling": "bikes"}
GEAR_KIND_BY_ID_PREFIX = {"g": "shoes", "b": "bikes"}

SERVICE_INTERVAL_KM = 500
TREND_DAYS = 90
FORECAST_DAYS = 30
MIN_TREND_READINGS = 5
MIN_CORRELATED_GEARS = 3


def gear_kind() -> Column:
    """Map the first letter of ``gear_id`` to 'shoes' or 'bikes', or to null if it is not recognized."""
    return _map_values(substring("gear_id", 1, 1), GEAR_KIND_BY_ID_PREFIX)


def usage_by_name(categorized: DataFrame, gears: DataFrame) -> DataFrame:
    """Aggregate each athlete's running by shoe and cycling by bike. Gears with the same name share a row."""
    keys = ["athlete_id", "gear_kind"]
    sum_exprs = [
        exact_sum(col(measure)).alias(measure)
        for measure in ("distance_km", "moving_time_min")
    ]
    sum_exprs.append(F.sum("elevation_gain_m").alias("elevation_gain_m"))
    df = with_metrics(categorized).withColumn(
        "gear_kind", _map_values(col("sport_category"), GEAR_KIND_BY_CATEGORY)
    )
    df = df.filter(col("sport_category").isin(*GEAR_KIND_BY_CATEGORY))
    per_gear = df.groupBy(*keys, "gear_id").agg(
        count("*").alias("activities"),
        F.max("activity_date").alias("last_used"),
        *sum_exprs,
    )
    per_name = (
        lookup(
            per_gear,
            gears.select("gear_id", "gear_name"),
            ["gear_id"],
            spread_by=["athlete_id"],
            like=df,
        )
        .groupBy(*keys, or_unknown("gear_name").alias("gear_name"))
        .agg(
            F.sum("activities").alias("activities"),
            F.max("last_used").alias("last_used"),
            *sum_exprs,
        )
    )
    with_totals = lookup(
        per_name, df.groupBy(*keys).count(), keys, spread_by=["gear_name"], like=df
    )
    return with_totals.withColumn(
        "activity_share", col("activities") / col("count")
    ).drop("count")


def reconcile_with_odometer(staged: DataFrame, records: DataFrame) -> DataFrame:
    """Compare logged activity distance with the odometer delta per gear and month."""
    join_keys = ["gear_id", "month_key"]
    logged = (
        staged.filter(col("start_date_time").isNotNull() & (col("gear_id") != ""))
        .groupBy("gear_id", month_key("start_date_time").alias("month_key"))
        .agg(
            count("*").alias("activities"),
            exact_sum(metres_to_km("distance_m")).alias("logged_km"),
        )
    )
    previous_km = lag("odometer_km").over(
        Window.partitionBy("gear_id").orderBy("month_key")
    )
    delta_km = F.round(col("odometer_km") - previous_km, 2)
    monthly_wear = _month_end_readings(records, ["gear_id"]).withColumn(
        "wear_km", delta_km
    )
    return logged.join(monthly_wear, join_keys, "full").fillna({"activities": 0})


def monthly_odometer_totals(records: DataFrame) -> DataFrame:
    """Return odometer totals per athlete and month, for gears with a reading that month and for all gears to date.

    Each gear adds its delta from its previous month-end reading to a running total, which avoids forward-filling
    every gear through months without readings.
    """
    gear_keys = ["athlete_id", "gear_id"]
    running_total = RetractableSum("carried_odometer_km")
    previous_km = lag("odometer_km").over(
        Window.partitionBy(*gear_keys).orderBy("month_key")
    )
    added = running_total.parts(col("odometer_km"))
    retracted = running_total.parts(col("earlier_km"))
    cumulative_window = Window.partitionBy("athlete_id").orderBy("month_key")
    return (
        _month_end_readings(records, gear_keys)
        .withColumn("earlier_km", previous_km)
        .groupBy("athlete_id", "month_key")
        .agg(
            count("*").alias("gears_read"),
            exact_sum(col("odometer_km")).alias("odometer_km"),
            *[
                F.sum(added[column] - retracted[column]).alias(column)
                for column in running_total.columns
            ],
        )
        .withColumns(
            {
                column: F.sum(column).over(cumulative_window)
                for column in running_total.columns
            }
        )
        .withColumn("gears_known", running_total.count)
        .select(
            "athlete_id",
            "month_key",
            "gears_read",
            "odometer_km",
            "gears_known",
            running_total.value,
        )
    )


def state_at_start(staged: DataFrame, records: DataFrame) -> DataFrame:
    """As-of join each activity to the latest snapshot of its gear at or before its start time."""
    snapshots = records.select(
        "gear_id",
        "snapshot_at",
        col("name").alias("gear_name"),
        col("retired").alias("is_retired"),
        metres_to_km("distance").alias("odometer_km"),
    )
    activities = staged.select("activity_id", "gear_id", "start_date_time")
    joined = as_of_join(
        activities,
        snapshots,
        key="gear_id",
        event_at="start_date_time",
        state_at="snapshot_at",
        event_id="activity_id",
    )
    return joined.drop("start_date_time")


def due_for_replacement(records: DataFrame) -> DataFrame:
    """Return active gears that have reached the median retirement mileage for their kind."""
    valid_records = records.filter((col("distance") > 0) & gear_kind().isNotNull())
    gears = materialize_if_large(
        latest_per_key(valid_records, ["gear_id"], ["snapshot_at"]).select(
            "gear_id",
            "athlete_id",
            gear_kind().alias("gear_kind"),
            col("name").alias("gear_name"),
            (col("distance") / 1000).alias("odometer_km"),
            col("retired").eqNullSafe(True).alias("retired"),
        )
    )
    median_lifespans = exact_percentiles(
        gears.filter("retired"), ["gear_kind"], "odometer_km", typical_life_km=50
    )
    # Safe to broadcast: one row per gear kind, so two rows at most.
    active_gears = gears.filter(~col("retired")).join(
        broadcast(median_lifespans), "gear_kind"
    )
    return active_gears.filter(col("odometer_km") >= col("typical_life_km")).select(
        *gears.drop("retired").columns,
        "typical_life_km",
        try_divide("odometer_km", "typical_life_km").alias("life_used"),
    )


def correlate_climbing_with_lifespan(
    staged: DataFrame, records: DataFrame
) -> DataFrame:
    """Correlate climb rate and steepness with mileage at retirement, per gear kind."""
    retired = (
        latest_per_key(
            records.filter(gear_kind().isNotNull()), ["gear_id"], ["snapshot_at"]
        )
        .filter(col("retired") & (col("distance") > 0))
        .select("gear_id", (col("distance") / 1000).alias("life_km"))
    )
    return (
        retired.join(terrain_per_gear(staged), "gear_id")
        .groupBy(gear_kind().alias("gear_kind"))
        .agg(
            count("*").alias("gears"),
            avg("life_km").alias("avg_life_km"),
            _correlation("climb_rate", "life_km").alias("vam_correlation"),
            _correlation("steepness", "life_km").alias("steepness_correlation"),
        )
    )


def terrain_per_gear(staged: DataFrame) -> DataFrame:
    """Return each gear's elevation gain in metres per second (``climb_rate``) and per metre (``steepness``)."""
    is_valid = (
        (col("distance_m") > 0)
        & (col("moving_time_s") > 0)
        & col("elevation_gain_m").isNotNull()
    )
    gain = F.sum("elevation_gain_m")
    return (
        staged.filter(is_valid)
        .groupBy("gear_id")
        .agg(
            (gain / F.sum("moving_time_s")).alias("climb_rate"),
            (gain / F.sum("distance_m")).alias("steepness"),
        )
    )


def wear_forecast(records: DataFrame) -> DataFrame:
    """Fit a least-squares line to each active gear's last 90 days of readings and extrapolate it by 30 days."""
    readings = records.filter(col("distance") > 0)
    active_gears = (
        readings.groupBy("gear_id")
        .agg(
            F.max("snapshot_at").alias("last_at"),
            max_by("retired", "snapshot_at").alias("retired"),
        )
        .filter(~col("retired").eqNullSafe(True))
        .drop("retired")
    )
    offset_micros = micros_between(col("last_at"), col("snapshot_at"))
    day, km = col("day"), col("km")
    slope = when(F.min(km) == F.max(km), 0.0).otherwise(regr_slope(km, day))
    intercept = avg(km) - slope * avg(day)
    points = readings.select("gear_id", "snapshot_at", "distance").distinct()
    return (
        lookup(
            points, active_gears, ["gear_id"], spread_by=["snapshot_at"], like=readings
        )
        .filter(offset_micros >= -TREND_DAYS * MICROS_PER_DAY)
        .withColumns(
            {"day": offset_micros / MICROS_PER_DAY, "km": col("distance") / 1000}
        )
        .groupBy("gear_id", "last_at")
        .agg(
            count("*").alias("readings"),
            F.round(slope, 4).alias("km_per_day"),
            intercept.alias("fitted_km"),
            (intercept + slope * FORECAST_DAYS).alias("forecast_km"),
        )
        .filter(col("readings") >= MIN_TREND_READINGS)
    )


def _month_end_readings(records: DataFrame, gear_keys: list[str]) -> DataFrame:
    return (
        records.filter(col("distance").isNotNull())
        .groupBy(*gear_keys, month_key("snapshot_at").alias("month_key"))
        .agg(max_by("distance", "snapshot_at").alias("distance"))
        .select(*gear_keys, "month_key", metres_to_km("distance").alias("odometer_km"))
    )


def _correlation(x: str, y: str) -> Column:
    """Return Pearson's r, or null for too few rows or constant values, where Spark's ``corr`` would divide by zero."""
    is_defined = (
        (count("*") >= MIN_CORRELATED_GEARS)
        & (F.min(x) < F.max(x))
        & (F.min(y) < F.max(y))
    )
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def _map_values(value: Column, mapping: dict[str, str]) -> Column:
    return coalesce(
        *[when(value == source, target) for source, target in mapping.items()]
    )
