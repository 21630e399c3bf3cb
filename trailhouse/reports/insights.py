"""Coach insight notes: the most notable recent change for each athlete.

Compares the last 28 days with the previous 28. The period ends on the athlete's last sync date, capped at the
reporting date, so that late-arriving data is not mistaken for a break in training.
Each topic's relative change is normalized by its typical change and down-weighted when the sample size is small.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    floor,
    format_string,
    greatest,
    grouping,
    inline,
    least,
    lit,
    nullif,
    replace,
    struct,
    to_date,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from trailhouse.functions.sums import exact_sum
from trailhouse.functions.text import format_duration, pace_text, format_quantity
from trailhouse.functions.units import metres_to_km, positive_or_null
from trailhouse.operators.joins import lookup, union_all
from trailhouse.operators.ranking import latest_per_key
from trailhouse.plans.gold import with_metrics
from trailhouse.plans.sports import OTHERS
from trailhouse.reporting import Reporting
from trailhouse.reports.gear import SERVICE_INTERVAL_KM
from trailhouse.reports.training import comparable_runs
from trailhouse.sources.scratch import materialize_if_large

PERIOD_DAYS = 28

# An activity above either threshold may be a tracking error. It is still included, but flagged in the note.
MAX_SPEED_MS = 30
MAX_MOVING_TIME_S = 48 * 3600

# Changes scoring below this fraction of the typical change are not reported.
_MIN_NOTABILITY = 0.2
# Sample size (in activities) at which a change gets half weight.
_EVIDENCE_HALF_SATURATION = 4
_SERVICE_NOTABILITY = 1.5


class Topic(NamedTuple):
    """A metric's unit, typical relative change, and note templates for an increase and a decrease."""

    unit: str
    usual_change: float
    rise: str
    fall: str


TOPICS = {
    "moving_time": Topic(
        "min",
        0.35,
        "Training time rose from {before} to {now}. Strong block; keep one easy week in four.",
        "Training time fell from {before} to {now}. Unless this is planned recovery, restart gently.",
    ),
    "distance": Topic(
        "km",
        0.45,
        "{subject} distance rose from {before} to {now}. Let your body settle before adding more.",
        "{subject} distance fell from {before} to {now}. One short outing a week keeps the habit.",
    ),
    "climbing": Topic(
        "m",
        0.6,
        "Climbing rose from {before} to {now}. The hills will pay off.",
        "Climbing fell from {before} to {now}. Add a hill if you have a hilly goal.",
    ),
    "pace": Topic(
        "min/km",
        0.06,
        "Road running pace eased from {before} to {now}. Fine for base work; watch for fatigue.",
        "Road running pace improved from {before} to {now}. Well done.",
    ),
    "endurance": Topic(
        "bpm",
        0.03,
        "At the same running speed your heart rate rose from {before} to {now}. Take some rest.",
        "At the same running speed your heart rate fell from {before} to {now}. Your endurance is growing.",
    ),
}
_WEAR_NOTE = "{subject} went from {before} to {now}."
_SERVICE_NOTE = f"{_WEAR_NOTE} That passes another {SERVICE_INTERVAL_KM} km: time to check it for wear."
_NOTE_PREFIX = f"In the {PERIOD_DAYS} days to {{period_end}}: "
_STEADY_NOTE = "No notable change: {now} of training, after {before}."
_DATA_QUALITY_NOTE = (
    " Check your log: %d of the activities of these weeks may be tracking faults."
)


def insight_notes(
    categorized: DataFrame, gear_records: DataFrame, reporting: Reporting
) -> DataFrame:
    """Return one row per athlete with activities or gear: the ``topic``, both values, their unit and the ``note``.

    ``doubtful_activities`` counts the implausibly long or fast activities across both periods.
    """
    period_ends = _period_end_per_athlete(categorized, "last_updated", reporting)
    activities = lookup(
        with_metrics(categorized),
        period_ends,
        ["athlete_id"],
        spread_by=["activity_id"],
    )
    days_ago = datediff("period_end", "activity_date")
    activities = activities.filter(days_ago.between(0, 2 * PERIOD_DAYS - 1))
    activities = activities.withColumn("is_recent", days_ago < PERIOD_DAYS)

    gear_period_ends = _period_end_per_athlete(gear_records, "snapshot_at", reporting)
    findings = [
        _volume_findings(activities),
        _running_findings(activities),
        _wear_findings(gear_records, gear_period_ends),
        _fallback_findings(period_ends.union(gear_period_ends)),
    ]
    tiebreakers = ["period_end", "topic", "subject", "recent_value", "previous_value"]
    top_findings = latest_per_key(
        union_all(findings), ["athlete_id"], ["notability", *tiebreakers]
    )

    seconds = col("moving_time_s")
    outliers = activities.filter(
        (seconds > MAX_MOVING_TIME_S)
        | (try_divide("distance_m", seconds) > MAX_SPEED_MS)
    )
    outlier_counts = outliers.groupBy("athlete_id").agg(
        count("*").alias("doubtful_activities")
    )
    top_findings = top_findings.join(outlier_counts, "athlete_id", "left").fillna(
        {"doubtful_activities": 0}
    )

    warning = when(
        col("doubtful_activities") > 0,
        format_string(_DATA_QUALITY_NOTE, "doubtful_activities"),
    )
    note = concat_ws("", lit(_NOTE_PREFIX), "note", warning)
    replacements = {
        "{period_end}": col("period_end").cast("string"),
        "{before}": _format_value("previous_value"),
        "{now}": _format_value("recent_value"),
        "{subject}": col("subject"),
    }
    for placeholder, replacement in replacements.items():
        note = replace(note, lit(placeholder), replacement)
    return top_findings.withColumn("note", note)


def _period_end_per_athlete(
    df: DataFrame, timestamp_col: str, reporting: Reporting
) -> DataFrame:
    period_end = least(to_date(F.max(timestamp_col)), lit(reporting.as_of))
    return materialize_if_large(
        df.groupBy("athlete_id").agg(period_end.alias("period_end"))
    )


def _volume_findings(activities: DataFrame) -> DataFrame:
    """Compare time and climbing across all sports, and distance per category except the catch-all 'Others'."""
    minutes, km, gain = (
        [
            zeroifnull(exact_sum(when(period, positive_or_null(col(metric)))))
            for period in _period_filters()
        ]
        for metric in ("moving_time_min", "distance_km", "elevation_gain_m")
    )
    sample_size = count("*")
    category = col("sport_category")
    overall_findings = array(
        _change_finding("moving_time", lit("All sports"), *minutes, sample_size),
        _change_finding("climbing", lit("All sports"), *gain, sample_size),
        _finding(
            "steady",
            lit("All sports"),
            *minutes,
            "min",
            lit(_MIN_NOTABILITY),
            lit(_STEADY_NOTE),
        ),
    )
    category_findings = array(_change_finding("distance", category, *km, sample_size))
    keys = ["athlete_id", "period_end"]
    return (
        activities.groupingSets([keys, [*keys, category]], *keys, category)
        .agg(
            when(grouping(category) == 1, overall_findings)
            .otherwise(category_findings)
            .alias("findings")
        )
        .select(*keys, inline("findings"))
        .filter(col("subject") != OTHERS)
    )


def _running_findings(activities: DataFrame) -> DataFrame:
    """Compare pace across all road runs, and heart rate across the speed bands present in both periods."""
    keys = ["athlete_id", "period_end"]
    subject = lit("Running")
    minutes = col("moving_time_min")
    km = col("distance_km")
    sample_size = least(*map(count_if, _period_filters()))
    paces = [
        F.round(exact_sum(when(period, minutes)) / exact_sum(when(period, km)), 3)
        for period in _period_filters()
    ]
    timed_runs = activities.filter(
        (col("sport_type") == "Run") & (km > 0) & (minutes > 0)
    )
    pace = timed_runs.groupBy(*keys).agg(
        _change_finding("pace", subject, *paces, sample_size).alias("finding")
    )

    previous, recent = (
        avg(when(period, col("avg_heart_rate"))) for period in _period_filters()
    )
    bands = comparable_runs(activities).groupBy(*keys, "speed_band")
    bands = bands.agg(
        previous.alias("before"), recent.alias("now"), sample_size.alias("pairs")
    )
    weight = col("pairs")
    heart_rates = [
        F.round(try_divide(F.sum(weight * col(column)), F.sum(weight)), 3)
        for column in ("before", "now")
    ]
    endurance = bands.groupBy(*keys).agg(
        _change_finding("endurance", subject, *heart_rates, F.sum(weight)).alias(
            "finding"
        )
    )
    return pace.union(endurance).select(*keys, "finding.*").dropna(subset="notability")


def _wear_findings(gear_records: DataFrame, period_ends: DataFrame) -> DataFrame:
    """Score each active gear's odometer increase, with a boost for crossing a service interval."""
    daily_readings = (
        gear_records.filter(col("distance") > 0)
        .groupBy("athlete_id", "gear_id", to_date("snapshot_at").alias("day"))
        .agg(
            F.max(struct("snapshot_at", "distance", "name", "retired")).alias("reading")
        )
    )
    days_ago = datediff("period_end", "day")
    reading = col("reading")
    gears = (
        lookup(daily_readings, period_ends, ["athlete_id"], spread_by=["gear_id"])
        .filter(days_ago.between(0, 2 * PERIOD_DAYS - 1))
        .groupBy("athlete_id", "period_end", "gear_id")
        .agg(
            coalesce(
                F.max(when(days_ago >= PERIOD_DAYS, reading)), F.min(reading)
            ).alias("before"),
            F.max(reading).alias("now"),
        )
    )
    previous_km = metres_to_km("before.distance")
    recent_km = metres_to_km("now.distance")
    is_service_due = floor(recent_km / SERVICE_INTERVAL_KM) > floor(
        previous_km / SERVICE_INTERVAL_KM
    )
    interval_fraction = least((recent_km - previous_km) / SERVICE_INTERVAL_KM, lit(1.0))
    notability = interval_fraction + when(
        is_service_due, _SERVICE_NOTABILITY
    ).otherwise(0)
    gear_name = coalesce(nullif(trim("now.name"), lit("")), "gear_id")
    template = when(is_service_due, _SERVICE_NOTE).otherwise(_WEAR_NOTE)
    finding = _finding(
        "gear_wear", gear_name, previous_km, recent_km, "km", notability, template
    )
    active_gears = gears.filter(
        ~col("now.retired").eqNullSafe(True) & (recent_km > previous_km)
    )
    return active_gears.select("athlete_id", "period_end", inline(array(finding)))


def _fallback_findings(athletes: DataFrame) -> DataFrame:
    """Build the default ``no_training`` finding, used when an athlete has no other findings."""
    template = lit(
        "No training ({now}), as in the weeks before. An easy outing is the best restart."
    )
    finding = _finding(
        "no_training", lit("All sports"), lit(0.0), lit(0.0), "min", lit(0.0), template
    )
    return athletes.select("athlete_id", "period_end", inline(array(finding)))


def _period_filters() -> tuple[Column, Column]:
    return ~col("is_recent"), col("is_recent")


def _change_finding(
    topic_name: str,
    subject: Column,
    previous: Column,
    recent: Column,
    sample_size: Column,
) -> Column:
    topic = TOPICS[topic_name]
    relative_change = try_divide(F.abs(recent - previous), greatest(previous, recent))
    notability = (
        relative_change
        / topic.usual_change
        * sample_size
        / (sample_size + _EVIDENCE_HALF_SATURATION)
    )
    template = when(recent > previous, topic.rise).otherwise(topic.fall)
    return _finding(
        topic_name, subject, previous, recent, topic.unit, notability, template
    )


def _finding(
    topic: str,
    subject: Column,
    previous: Column,
    recent: Column,
    unit: str,
    notability: Column,
    template: Column,
) -> Column:
    return struct(
        lit(topic).alias("topic"),
        subject.alias("subject"),
        previous.alias("previous_value"),
        recent.alias("recent_value"),
        lit(unit).alias("unit"),
        F.round(notability, 3).alias("notability"),
        template.alias("note"),
    )


def _format_value(column: str) -> Column:
    value, unit = col(column), col("unit")
    return (
        when(unit == "min", coalesce(format_duration(value), lit("0min")))
        .when(unit == "min/km", pace_text(value * 1000, lit(1000.0)))
        .when(unit == "m", format_quantity(value, 0, "m"))
        .otherwise(format_quantity(value, 1, unit))
    )
