"""Report entry points. Each function computes one report from a dataset folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trailhouse.plans.sports import categorized_activities
from trailhouse.reports import coach, gear, insights, population, rankings, training
from trailhouse.semantic.star import DerivedStar
from trailhouse.sources.dataset import Dataset


def current_vs_historical(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each athlete's Current snapshot with their Historical months.

    Totals are divided by the number of active months in each snapshot type, so the current month can be compared
    with an average one. Activities without a date are excluded.
    """
    dataset = Dataset(spark, folder)
    return training.compare_snapshots(
        dataset["staged_activities"], dataset.reporting.month
    )


def climb_rate_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute three climb rate metrics per sport category and quarter.

    The semantic model's mean treats activities without moving time as 0, which biases it downward. The report also
    includes the mean excluding zeros and total elevation gain divided by total time.
    """
    dataset = Dataset(spark, folder)
    return training.climb_rates(categorized_activities(dataset), dataset.reporting)


def weekly_totals_with_empty_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled weekly time series per athlete.

    Covers every ISO week from the athlete's first active week to their last, so inactive weeks show up in charts.
    """
    dataset = Dataset(spark, folder)
    return training.gap_filled_weekly_totals(
        dataset["staged_activities"], dataset.reporting
    )


def bike_commute_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize bike commutes per athlete and year.

    Counts commutes, commute days and e-bike commutes, and reports commute distance, time and share of all real
    rides.
    """
    dataset = Dataset(spark, folder)
    return training.bike_commutes(categorized_activities(dataset), dataset.reporting)


def year_to_date_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each athlete's year-to-date distance with the prior year.

    Returns one row per active month. Comparing the running total since January with the same months of the prior
    year controls for seasonality.
    """
    dataset = Dataset(spark, folder)
    return training.year_to_date(dataset["staged_activities"], dataset.reporting)


def training_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each athlete's longest streak of training days and longest break.

    Measures consistency across all sports. Multiple activities on the same day count once.
    """
    dataset = Dataset(spark, folder)
    return training.streaks(dataset["staged_activities"], dataset.reporting)


def rolling_training_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling 7-day and 28-day training minutes to detect load spikes.

    Returns one row per athlete and training day. A ``load_ratio`` well above 1 means the last week's load was much
    higher than the four-week average.
    """
    return training.rolling_load(Dataset(spark, folder)["staged_activities"])


def fitness_fatigue_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each athlete's fitness and fatigue after every training day.

    Both are exponential moving averages of daily minutes, over 42 and 7 days respectively, with rest days counted
    as 0. A ``strain`` above 1 means fatigue exceeds fitness.
    """
    dataset = Dataset(spark, folder)
    return training.fitness_and_fatigue(dataset["staged_activities"], dataset.reporting)


def endurance_at_same_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Compare heart rate quarter over quarter at the same running speed.

    Road runs are bucketed into 0.25 m/s speed bands. Each quarter is compared with the athlete's most recent earlier
    quarter in the same band.
    """
    return training.endurance_by_quarter(Dataset(spark, folder)["staged_activities"])


def top_activities_by_measure(
    spark: SparkSession,
    folder: str,
    measures: Sequence[str] = ("distance_km", "elevation_gain_m", "vam_mh"),
    k: int = 10,
) -> DataFrame:
    """Return the top activities per sport category and measure.

    Only positive values are ranked, and ties go to the lower activity id. Outliers are not removed;
    use ``activity_speed_outliers`` to find them.
    """
    return rankings.best_activities(
        categorized_activities(Dataset(spark, folder)), measures, k
    )


def top_athletes_by_month(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the monthly distance leaderboard for each sport category.

    Ties go to the lower athlete id. Each row includes the number of competitors.
    """
    dataset = Dataset(spark, folder)
    return rankings.monthly_leaderboards(
        categorized_activities(dataset), dataset.reporting, k
    )


def recent_outings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Return the latest activities per athlete and sport category.

    Includes activities up to the reporting date, with the name of the gear used.
    """
    dataset = Dataset(spark, folder)
    return rankings.latest_activities(
        categorized_activities(dataset),
        DerivedStar(dataset).gears(),
        dataset.reporting,
        k,
    )


def personal_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each athlete's personal record history for distance and elevation gain.

    Each row is an activity that beat all the athlete's earlier ones in its sport category, with the previous record
    and whether the new one still stands.
    """
    return rankings.personal_record_progression(
        categorized_activities(Dataset(spark, folder))
    )


def gear_usage_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate running per pair of shoes and cycling per bike.

    Groups by gear name, since that is how athletes identify their gear. Activities without a matching gear are
    reported as '(unknown)'.
    """
    dataset = Dataset(spark, folder)
    return gear.usage_by_name(
        categorized_activities(dataset), DerivedStar(dataset).gears()
    )


def drill_across_gear_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile logged distance with the odometer increase per gear and month.

    A mismatch means that activities were logged with the wrong gear or the odometer was edited.
    """
    dataset = Dataset(spark, folder)
    return gear.reconcile_with_odometer(
        dataset["staged_activities"], dataset["gear_snapshots"]
    )


def odometer_total_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total gear mileage per athlete and month from each gear's latest reading.

    Odometer readings are cumulative, so summing all of them would double-count distance. The carried total
    also forward-fills gears with no reading that month.
    """
    return gear.monthly_odometer_totals(Dataset(spark, folder)["gear_snapshots"])


def gear_state_at_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gear's mileage and name as of each activity's start time.

    As-of joins each activity to its gear's latest snapshot at or before the start, with nulls if there is none.
    """
    dataset = Dataset(spark, folder)
    return gear.state_at_start(dataset["staged_activities"], dataset["gear_snapshots"])


def gears_due_for_replacement(spark: SparkSession, folder: str) -> DataFrame:
    """Find active gears that have exceeded the typical lifespan for their type.

    The typical lifespan is the median mileage of retired shoes or bikes, so the threshold is derived from the data
    rather than hard-coded.
    """
    return gear.due_for_replacement(Dataset(spark, folder)["gear_snapshots"])


def climb_wear_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between climbing and gear lifespan.

    Correlates the climb rate and steepness of each gear's activities with its final mileage, separately for retired
    shoes and retired bikes.
    """
    dataset = Dataset(spark, folder)
    return gear.correlate_climbing_with_lifespan(
        dataset["staged_activities"], dataset["gear_snapshots"]
    )


def gear_wear_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each gear's odometer reading 30 days ahead.

    Intended for maintenance planning. Fits a linear trend to the last 90 days of each active gear with at least five
    readings in that window.
    """
    return gear.wear_forecast(Dataset(spark, folder)["gear_snapshots"])


def approx_active_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of active athletes and gears per period and sport category.

    Monthly sketches are merged into quarters and years, so activities are scanned once and each athlete is counted
    once per period.
    """
    dataset = Dataset(spark, folder)
    return population.active_athletes(
        categorized_activities(dataset), dataset.reporting
    )


def approx_pace_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate pace percentiles per sport category and year.

    Returns the 10th, 50th and 90th percentiles in min/km, for benchmarking an activity against all athletes.
    """
    dataset = Dataset(spark, folder)
    return population.pace_percentiles(
        categorized_activities(dataset), dataset.reporting
    )


def activities_by_synonym(
    spark: SparkSession, folder: str, word: str = "Bécane"
) -> DataFrame:
    """Filter activities by a sport synonym.

    ``word`` is matched against the sport terms, ignoring case and leading or trailing spaces, and resolves to an
    entire sport category.
    """
    dataset = Dataset(spark, folder)
    return coach.filter_by_sport_term(
        categorized_activities(dataset), dataset["sport_terms"], word
    )


def coach_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute activity totals for each coach request.

    A request specifies an athlete and can filter by sport term, date range and real activities only. A missing term
    matches all sports; an unknown term matches nothing.
    """
    dataset = Dataset(spark, folder)
    requests = dataset["coach_requests"]
    staged = dataset["staged_activities"]
    return coach.answer_requests(
        requests, dataset["sport_terms"], staged, dataset["sport_categories"]
    )


def coach_insight_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a coach insight note for each athlete.

    Compares the last four weeks with the previous four on time, distance, climbing, pace, heart rate and gear wear,
    and describes the most notable change with its values and units.
    """
    dataset = Dataset(spark, folder)
    return insights.insight_notes(
        categorized_activities(dataset), dataset["gear_snapshots"], dataset.reporting
    )
