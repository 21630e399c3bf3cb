"""Data quality checks for raw gear snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from trailhouse.functions.units import metres_to_km
from trailhouse.operators.timeline import Timeline, previous


def find_odometer_drops(snapshots: DataFrame) -> DataFrame:
    """Find odometer decreases and classify each as a 'reset' to 0, a 'return' to an earlier value or a 'correction'."""
    readings = snapshots.filter(col("distance").isNotNull()).select(
        "gear_id", "snapshot_at", metres_to_km("distance").alias("distance_km")
    )
    reading = struct(
        col("snapshot_at").alias("previous_at"), col("distance_km").alias("previous_km")
    )
    timeline = Timeline(readings, ["gear_id"], ["snapshot_at"])
    with_previous = timeline.scan(
        timeline.thin_out_copies(readings), earlier=previous(reading)
    )
    drops = with_previous.filter(col("distance_km") < col("earlier.previous_km"))

    # Include each value's first timestamp in the join key to avoid skew from frequently repeated values.
    first_readings = readings.groupBy("gear_id", "distance_km").agg(
        F.min("snapshot_at").alias("snapshot_at")
    )
    kind = (
        when(col("distance_km") == 0, "reset")
        .when(col("is_first"), "correction")
        .otherwise("return")
    )
    return drops.join(
        first_readings.withColumn("is_first", lit(True)), readings.columns, "left"
    ).select("gear_id", "snapshot_at", "earlier.*", "distance_km", kind.alias("kind"))


def find_snapshot_gaps(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return the covered and missed days, longest gap and days since the latest snapshot for each gear."""
    snapshot_days = snapshots.select(
        "gear_id", to_date("snapshot_at").alias("day")
    ).distinct()
    previous_day = lag("day").over(Window.partitionBy("gear_id").orderBy("day"))
    return (
        snapshot_days.withColumn(
            "missed", zeroifnull(datediff("day", previous_day) - 1)
        )
        .groupBy("gear_id")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").alias("covered_days"),
            F.sum("missed").alias("missed_days"),
            count_if(col("missed") > 0).alias("gaps"),
            F.max("missed").alias("longest_gap_days"),
            datediff(lit(as_of), F.max("day")).alias("stale_days"),
        )
    )
