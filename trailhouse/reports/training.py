"""Training trends per athlete. All functions take silver activities.

All window functions run over daily, weekly, monthly or quarterly aggregates, so partition size is bounded by the
number of calendar periods regardless of how many activities an athlete has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    min_by,
    month,
    sequence,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from trailhouse.functions import dates
from trailhouse.functions.sums import exact_sum
from trailhouse.functions.units import climb_rate, metres_to_km, positive_or_null
from trailhouse.operators.series import decaying_averages
from trailhouse.plans.gold import with_activity_snapshot, with_metrics
from trailhouse.plans.sports import is_real
from trailhouse.reporting import Reporting
from trailhouse.semantic.measures import (
    build_aggregate_columns,
    total,
    with_partial_aggregates,
)

START_COL = "start_date_time"
FITNESS_DAYS = 42
FATIGUE_DAYS = 7
SPEED_BANDS_PER_MS = 4
MAX_RUN_SPEED_MS = 10


def compare_snapshots(staged: DataFrame, reporting_month: int) -> DataFrame:
    """Compute each athlete's average monthly volume for the Current and Historical snapshots."""
    activities = with_activity_snapshot(
        with_metrics(staged.filter(col(START_COL).isNotNull())), reporting_month
    )
    month_count = count_distinct("snapshot_month_key")
    return (
        with_partial_aggregates(activities)
        .groupBy("athlete_id", "snapshot_type")
        .agg(
            count("*").alias("activities"),
            month_count.alias("months"),
            *build_aggregate_columns(distance_km="total_distance"),
            (total("distance_km") / month_count).alias("km_per_month"),
            (total("moving_time_min") / month_count).alias("minutes_per_month"),
            (total("elevation_gain_m") / month_count).alias("gain_per_month"),
            *build_aggregate_columns(avg_heart_rate="avg_heart_rate"),
        )
    )


def climb_rates(categorized: DataFrame, reporting: Reporting) -> DataFrame:
    """Compute climb rates per category and quarter: the mean, the non-zero mean, and total gain over total time."""
    rate = climb_rate("elevation_gain_m", "moving_time_s")
    is_valid = col("elevation_gain_m").isNotNull() & (col("moving_time_s") > 0)
    gain, seconds = (
        F.sum(when(is_valid, col(column)))
        for column in ("elevation_gain_m", "moving_time_s")
    )
    quarter = when(reporting.covers(START_COL), dates.quarter_key(START_COL)).otherwise(
        0
    )
    return categorized.groupBy("sport_category", quarter.alias("quarter_key")).agg(
        count("*").alias("activities"),
        avg(rate).alias("avg_vam_mh"),
        avg(when(rate != 0, rate)).alias("avg_nonzero_vam_mh"),
        (3600 * gain / seconds).alias("overall_vam_mh"),
    )


def gap_filled_weekly_totals(staged: DataFrame, reporting: Reporting) -> DataFrame:
    """Return weekly totals from each athlete's first active week to their last, including inactive weeks."""
    weekly_totals = (
        with_partial_aggregates(
            with_metrics(staged.filter(reporting.covers(START_COL)))
        )
        .groupBy("athlete_id", dates.week_start("activity_date").alias("active_week"))
        .agg(
            struct(
                *build_aggregate_columns(
                    activities="activities_count",
                    distance_km="total_distance",
                    moving_time_min="total_moving_time",
                    elevation_gain_m="total_elevation_gain",
                )
            ).alias("totals")
        )
    )
    active_week = col("active_week")
    next_active_week = lead(active_week).over(
        Window.partitionBy("athlete_id").orderBy(active_week)
    )
    week_key = dates.week_key("week_start")
    return (
        weekly_totals.withColumn("until", coalesce(next_active_week - 7, active_week))
        .withColumn(
            "week_start",
            explode(sequence(active_week, "until", expr("interval 7 days"))),
        )
        .withColumn("totals", when(col("week_start") == active_week, col("totals")))
        .withColumns({"week_key": week_key, "week_year": dates.week_label(week_key)})
        .select("athlete_id", "week_key", "week_start", "week_year", "totals.*")
        .fillna({"activities": 0})
    )


def bike_commutes(categorized: DataFrame, reporting: Reporting) -> DataFrame:
    """Aggregate bike commutes and their share of real rides per athlete and year."""
    is_ride = (col("sport_category") == "Cycling") & is_real(col("sport_type"))
    is_commute = col("is_commute")
    return (
        with_metrics(categorized.filter(is_ride & reporting.covers(START_COL)))
        .groupBy("athlete_id", year(START_COL).alias("year"))
        .agg(
            count("*").alias("rides"),
            count_if(is_commute).alias("commutes"),
            (count_if(is_commute) / count("*")).alias("commute_share"),
            count_distinct(when(is_commute, col("activity_date"))).alias(
                "commute_days"
            ),
            count_if(is_commute & (col("sport_type") == "EBikeRide")).alias(
                "ebike_commutes"
            ),
            exact_sum(when(is_commute, col("distance_km"))).alias("commute_km"),
            exact_sum(when(is_commute, col("moving_time_min"))).alias("commute_min"),
        )
    )


def year_to_date(staged: DataFrame, reporting: Reporting) -> DataFrame:
    """Compare year-to-date distance with the same period of the prior year, per athlete and active month."""
    monthly_totals = (
        staged.filter(reporting.covers(START_COL))
        .groupBy(
            "athlete_id", year(START_COL).alias("year"), month(START_COL).alias("month")
        )
        .agg(zeroifnull(exact_sum(metres_to_km("distance_m"))).alias("distance_km"))
    )
    # Duplicate each month into the following year as its prior-year row, so one window computes both running totals.
    is_prior_year = col("years_ago") == 1
    both_years = monthly_totals.withColumn("years_ago", explode(lit([0, 1])))
    both_years = both_years.withColumn("year", col("year") + col("years_ago"))
    ytd_window = Window.partitionBy("athlete_id", "year").orderBy("month")
    ytd = exact_sum(when(~is_prior_year, col("distance_km")), ytd_window)
    prior_ytd = zeroifnull(
        exact_sum(when(is_prior_year, col("distance_km")), ytd_window)
    )
    return (
        both_years.withColumns({"ytd_km": ytd, "prior_ytd_km": prior_ytd})
        .filter(~is_prior_year)
        .select(
            "athlete_id",
            (col("year") * 100 + col("month")).alias("month_key"),
            "distance_km",
            "ytd_km",
            "prior_ytd_km",
            try_divide("ytd_km", "prior_ytd_km").alias("ytd_ratio"),
        )
    )


def streaks(staged: DataFrame, reporting: Reporting) -> DataFrame:
    """Find each athlete's longest streak of consecutive training days (the earliest on ties) and longest break."""
    day = col("day")
    days = (
        staged.filter(reporting.covers(START_COL))
        .select("athlete_id", to_date(START_COL).alias("day"))
        .distinct()
    )
    day_window = Window.partitionBy("athlete_id").orderBy(day)
    is_streak_start = ~col("rest_days").eqNullSafe(0)
    streak_length = datediff(day, "streak_start") + 1
    return (
        days.withColumn("rest_days", datediff(day, lag(day).over(day_window)) - 1)
        .withColumn("streak_start", F.max(when(is_streak_start, day)).over(day_window))
        .groupBy("athlete_id")
        .agg(
            count("*").alias("active_days"),
            count_if(is_streak_start).alias("streaks"),
            F.max(streak_length).alias("longest_streak_days"),
            min_by("streak_start", struct(-streak_length, "streak_start")).alias(
                "longest_streak_start"
            ),
            zeroifnull(F.max("rest_days")).alias("longest_break_days"),
        )
    )


def rolling_load(staged: DataFrame) -> DataFrame:
    """Compute rolling 7-day and 28-day minutes and the load ratio per athlete and training day."""
    day_window = Window.partitionBy("athlete_id").orderBy(unix_date("activity_date"))
    window_7d = day_window.rangeBetween(-6, 0)
    window_28d = day_window.rangeBetween(-27, 0)
    return (
        _training_days(staged)
        .select(
            "athlete_id",
            "activity_date",
            (col("seconds") / 60).alias("day_min"),
            (F.sum("seconds").over(window_7d) / 60).alias("last_7_min"),
            (F.sum("seconds").over(window_28d) / 60).alias("last_28_min"),
            zeroifnull(F.sum("gain_m").over(window_7d)).alias("last_7_gain_m"),
        )
        .withColumn("load_ratio", col("last_7_min") / (col("last_28_min") / 4))
    )


def fitness_and_fatigue(staged: DataFrame, reporting: Reporting) -> DataFrame:
    """Compute slow and fast exponential averages of daily minutes, and their ratio, per athlete and training day."""
    daily_totals = _training_days(staged.filter(reporting.covers(START_COL)))
    daily_loads = daily_totals.select(
        "athlete_id", "activity_date", (col("seconds") / 60).alias("load_min")
    )
    averages = decaying_averages(
        daily_loads,
        ["athlete_id"],
        "activity_date",
        "load_min",
        fitness=FITNESS_DAYS,
        fatigue=FATIGUE_DAYS,
    )
    return averages.withColumn("strain", col("fatigue") / col("fitness"))


def comparable_runs(staged: DataFrame) -> DataFrame:
    """Filter to road runs with a date, plausible speed and heart rate, and add a 0.25 m/s ``speed_band``."""
    speed = col("avg_speed_ms")
    is_valid = (speed > 0) & (speed < MAX_RUN_SPEED_MS) & (col("avg_heart_rate") > 0)
    runs = staged.filter(
        (col("sport_type") == "Run") & col(START_COL).isNotNull() & is_valid
    )
    return runs.withColumn("speed_band", floor(speed * SPEED_BANDS_PER_MS).cast("int"))


def endurance_by_quarter(staged: DataFrame) -> DataFrame:
    """Compare heart rate quarter over quarter within each speed band. A ratio below 1 indicates improvement."""
    quarterly_stats = (
        comparable_runs(staged)
        .groupBy(
            "athlete_id",
            "speed_band",
            dates.quarter_key(START_COL).alias("quarter_key"),
        )
        .agg(count("*").alias("runs"), avg("avg_heart_rate").alias("avg_heart_rate"))
    )
    quarter_window = Window.partitionBy("athlete_id", "speed_band").orderBy(
        "quarter_key"
    )
    return quarterly_stats.withColumns(
        {
            "previous_quarter_key": lag("quarter_key").over(quarter_window),
            "heart_rate_ratio": col("avg_heart_rate")
            / lag("avg_heart_rate").over(quarter_window),
        }
    )


def _training_days(staged: DataFrame) -> DataFrame:
    return (
        staged.filter(col(START_COL).isNotNull() & (col("moving_time_s") > 0))
        .groupBy("athlete_id", to_date(START_COL).alias("activity_date"))
        .agg(
            F.sum("moving_time_s").alias("seconds"),
            F.sum(positive_or_null(col("elevation_gain_m"))).alias("gain_m"),
        )
    )
