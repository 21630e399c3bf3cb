"""Measure definitions for the semantic model.

Activity measures are computed from *partial aggregates*: additive sum and count columns that can be re-aggregated
in any number of stages. A fact row is the partial aggregate of one activity, so the same measure works on the
fact table, on subtotals computed before a join, and at every rollup level, without averaging averages.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    max_by,
    try_divide,
    zeroifnull,
)

from trailhouse.functions.sums import exact_sum, to_hundredths
from trailhouse.functions.text import format_duration, pace_text, format_quantity
from trailhouse.functions.units import ratio_or_zero

# The numeric columns of the activity fact, with their units.
METRIC_UNITS = {
    "distance_km": "km",
    "moving_time_min": "min",
    "elevation_gain_m": "m",
    "vam_mh": "m/h",
    "avg_heart_rate": "bpm",
    "max_heart_rate": "bpm",
    "avg_power": "W",
}

_METRICS_IN_HUNDREDTHS = ("distance_km", "moving_time_min")
_METRIC_PARTIAL_AGGREGATES = [
    f"{metric}_{agg}" for metric in METRIC_UNITS for agg in ("sum", "count")
]
_PARTIAL_AGGREGATES = ("activity_id_count", "climbs_count", *_METRIC_PARTIAL_AGGREGATES)


@dataclass(frozen=True)
class Measure:
    """An aggregate over one table of the star schema, with its unit and display format."""

    table: str
    value: Callable[[], Column]
    unit: str
    decimals: int = 0
    custom_text: Callable[[], Column] | None = None
    is_count: bool = False
    needs_gear: bool = False

    def text(self) -> Column:
        """Return an aggregate expression that formats the value for display."""
        return (
            self.custom_text()
            if self.custom_text
            else format_quantity(self.value(), self.decimals, self.unit)
        )


def with_partial_aggregates(activities_df: DataFrame) -> DataFrame:
    """Add partial aggregate columns to activity fact rows. Catalyst prunes those that no measure uses."""
    sums = {
        f"{name}_sum": (
            to_hundredths(col(name)) if name in _METRICS_IN_HUNDREDTHS else col(name)
        )
        for name in METRIC_UNITS
    }
    counts = {
        f"{name}_count": col(name).isNotNull().cast("bigint")
        for name in ("activity_id", *METRIC_UNITS)
    }
    return activities_df.withColumns(
        sums | counts | {"climbs_count": (col("vam_mh") != 0).cast("bigint")}
    )


def subtotal(partials_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum partial aggregates to one row per group."""
    return partials_df.groupBy(*by).agg(
        *[F.sum(name).alias(name) for name in _PARTIAL_AGGREGATES]
    )


def wear_per_gear(wear_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pre-aggregate the wear log to one row per group and gear, as input to the wear measures."""
    return wear_df.groupBy(*by, "gear_id").agg(
        count("*").alias("states"),
        exact_sum(col("distance_km")).alias("distance_km_sum"),
        F.sum("weight_kg").alias("weight_kg_sum"),
    )


def with_daily_wear(readings_df: DataFrame) -> DataFrame:
    """Add ``wear_km``: the odometer delta since the last reading before that day, or else the day's first reading.

    Each gear has one row per day, which bounds the window partition size.
    """
    previous_km = lag("last_km").over(
        Window.partitionBy("gear_id").orderBy("reading_date")
    )
    return readings_df.withColumn(
        "wear_km", col("last_km") - coalesce(previous_km, "first_km")
    )


def last_reading_per_gear(readings_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the latest reading and total wear per group and gear, as input to the odometer measures."""
    return readings_df.groupBy(*dict.fromkeys([*by, "gear_id"])).agg(
        F.max("last_at").alias("last_at"),
        max_by("last_km", "last_at").alias("last_km"),
        exact_sum(col("wear_km")).alias("wear_km"),
    )


def total(figure: str) -> Column:
    """Compute a metric's sum from its partial aggregates, or null if there are no values."""
    return F.sum(f"{figure}_sum") / (100 if figure in _METRICS_IN_HUNDREDTHS else 1)


def mean(figure: str) -> Column:
    """Compute a metric's unweighted mean from its partial aggregates, or null if there are no values."""
    return try_divide(total(figure), F.sum(f"{figure}_count"))


def _count(column: str) -> Column:
    return zeroifnull(F.sum(column))


def _total_km() -> Column:
    return total("distance_km")


def _total_minutes() -> Column:
    return total("moving_time_min")


def _pace() -> Column:
    return ratio_or_zero(_total_minutes(), _total_km())


def _speed() -> Column:
    return ratio_or_zero(_total_km(), _total_minutes() / 60)


def _avg_nonzero_vam() -> Column:
    return try_divide(total("vam_mh"), F.sum("climbs_count"))


def _count_gears_used() -> Column:
    return count_distinct("known_gear_id")


# Measures available in every report, with their units and display precision.
CORE_MEASURES = {
    "activities_count": Measure(
        "activities", partial(_count, "activity_id_count"), "activities", is_count=True
    ),
    "gears_count": Measure("gear", lambda: count("gear_id"), "gears", is_count=True),
    "total_distance": Measure("activities", _total_km, "km", 1),
    "total_elevation_gain": Measure(
        "activities", partial(total, "elevation_gain_m"), "m"
    ),
    "total_moving_time": Measure("activities", _total_minutes, "min"),
    "total_moving_time_hmin": Measure(
        "activities",
        _total_minutes,
        "h min",
        custom_text=lambda: format_duration(_total_minutes()),
    ),
    "avg_distance": Measure("activities", partial(mean, "distance_km"), "km", 1),
    "avg_elevation_gain": Measure("activities", partial(mean, "elevation_gain_m"), "m"),
    "avg_moving_time": Measure("activities", partial(mean, "moving_time_min"), "min"),
    "avg_heart_rate": Measure("activities", partial(mean, "avg_heart_rate"), "bpm"),
    "avg_max_heart_rate": Measure("activities", partial(mean, "max_heart_rate"), "bpm"),
    "avg_power": Measure("activities", partial(mean, "avg_power"), "W"),
    "avg_vam": Measure("activities", partial(mean, "vam_mh"), "m/h"),
    "pace": Measure(
        "activities",
        _pace,
        "min/km",
        custom_text=lambda: pace_text(_total_minutes(), _total_km()),
    ),
    "speed": Measure("activities", _speed, "km/h", 1),
}

MEASURES = {
    **CORE_MEASURES,
    # Excludes the zeros from flat and untimed activities, which lower `avg_vam`.
    "avg_nonzero_vam": Measure("activities", _avg_nonzero_vam, "m/h"),
    "gears_used": Measure(
        "activities", _count_gears_used, "gears", is_count=True, needs_gear=True
    ),
    "retired_gears": Measure(
        "gear", lambda: count_if("is_retired"), "gears", is_count=True
    ),
    "wear_states": Measure("wear", partial(_count, "states"), "states", is_count=True),
    # Odometer readings are cumulative, so sum only the latest reading of each gear.
    "odometer": Measure("readings", lambda: exact_sum(col("last_km")), "km", 1),
    "added_wear": Measure("readings", lambda: exact_sum(col("wear_km")), "km", 1),
    "gears_read": Measure("readings", lambda: count("*"), "gears", is_count=True),
}

# Default aggregations for numeric fact fields requested as measures.
FIELD_SUMS = {
    **{
        f"activities.{name}": Measure("activities", partial(total, name), unit)
        for name, unit in METRIC_UNITS.items()
    },
    "wear.distance_km": Measure(
        "wear", lambda: exact_sum(col("distance_km_sum")), "km"
    ),
    "wear.weight_kg": Measure("wear", lambda: F.sum("weight_kg_sum"), "kg", 1),
}

# Month keys are numeric but not additive, so they are counted instead.
FIELD_COUNTS = {
    "snapshot.snapshot_month_key": Measure(
        "snapshot", lambda: count("snapshot_month_key"), "months", is_count=True
    ),
    "wear.snapshot_month_key": MEASURES["wear_states"],
}


def find_measure(name: str) -> Measure:
    """Look up a measure or a field's default aggregation. The ``_text`` suffix selects its display text."""
    available = MEASURES | FIELD_SUMS | FIELD_COUNTS
    measure = available.get(name.removesuffix("_text"))
    if measure is None:
        raise ValueError(
            f"unknown measure {name!r}; choose from {', '.join(available)}"
        )
    if name.endswith("_text"):
        return Measure(
            measure.table, measure.text, measure.unit, needs_gear=measure.needs_gear
        )
    return measure


def build_aggregate_columns(**measures: str) -> list[Column]:
    """Build aliased aggregate columns, e.g. ``build_aggregate_columns(distance_km="total_distance")``."""
    return [
        find_measure(name).value().alias(column) for column, name in measures.items()
    ]
