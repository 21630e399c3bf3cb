"""Silver layer: wear states, descriptions and history tables for shoes and bikes.

A *reading* is one typed gear snapshot with the ``STG_GEARS`` schema. A *wear state* is a distinct
odometer value of a gear.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, when

from trailhouse.functions.units import metres_to_km
from trailhouse.operators.history import validity_intervals
from trailhouse.operators.joins import lookup
from trailhouse.operators.ranking import earliest_per_key, latest_per_key
from trailhouse.plans.lake import Lake, first_and_last_readings
from trailhouse.schemas import DIM_GEARS, GEAR_FIELDS, RAW_FILES, STG_GEARS
from trailhouse.session import run_concurrently
from trailhouse.sources import documents
from trailhouse.sources.checks import has_schema, one_per_key
from trailhouse.sources.feeds import consume
from trailhouse.sources.raw_files import find_empty_files, read_files, stream_files
from trailhouse.sources.scratch import materialize, materialize_if_large
from trailhouse.sources.tables import Batch, Metrics, create_empty_df

log = logging.getLogger(__name__)

READING_ORDER = ["ingested_at", "file_id"]
SCD2_TRACKED_COLUMNS = [
    "brand",
    "model",
    "gear_name",
    "is_primary",
    "is_retired",
    "weight_kg",
    "distance_km",
]

_WEAR_READINGS_SCHEMA = {
    "gear_id": "string",
    "ingested_at": "timestamp_ntz",
    "distance_km": "double",
}
_WEAR_HISTORY_COLUMNS = ["gear_id", "valid_from", "valid_to", "distance_km"]


def readings_from_records(records: DataFrame) -> DataFrame:
    """Convert raw gear records to readings. ``file_id`` is null because they have no source file."""
    column_mapping = {
        field.source: field.column
        for field in GEAR_FIELDS
        if field.source in records.columns
    }
    return (
        records.withColumnsRenamed(column_mapping | {"snapshot_at": "ingested_at"})
        .withColumns(
            {
                "file_id": lit(None).cast("bigint"),
                "distance_km": metres_to_km("distance_m"),
            }
        )
        .select(*STG_GEARS)
    )


def readings_from_files(
    lake: Lake, files: DataFrame, batch: Batch | None = None
) -> DataFrame:
    """Parse raw gear files once, quarantine the invalid ones and return the rest as readings."""
    is_valid = col("reason").isNull()
    parsed = materialize(
        documents.inspect_gear_files(files)
        .withColumn("content", when(~is_valid, col("content")))
        .select(
            *RAW_FILES,
            "reason",
            "snapshot_at",
            *documents.typed_columns("document", GEAR_FIELDS),
        )
        .hint("rebalance")
    )
    lake.unusable_gear_files.upsert(
        parsed.filter(~is_valid).select(*RAW_FILES, "reason"), batch
    )
    readings = parsed.withColumns(
        {"ingested_at": col("snapshot_at"), "distance_km": metres_to_km("distance_m")}
    )
    return readings.filter(is_valid).select(*STG_GEARS)


def wear_states(readings: DataFrame) -> DataFrame:
    """Return the earliest reading per wear state. Reverting to an earlier distance does not create a new state."""
    return earliest_per_key(readings, ["gear_id", "distance_km"], READING_ORDER)


def latest_descriptions(readings: DataFrame) -> DataFrame:
    """Return each gear's latest attributes, which wear states miss when the odometer is unchanged."""
    return latest_per_key(readings, ["gear_id"], READING_ORDER).select(*DIM_GEARS)


def odometer_days(readings: DataFrame) -> DataFrame:
    """Return the first and last odometer value per gear and reading date, even if the value did not change."""
    ts = col("ingested_at")
    km = col("distance_km")
    daily_cols = {
        "reading_date": to_date(ts),
        "first_at": ts,
        "first_km": km,
        "last_at": ts,
        "last_km": km,
    }
    return first_and_last_readings(
        readings.filter(km.isNotNull()).withColumns(daily_cols)
    )


def rebuild_gears(lake: Lake, readings: DataFrame) -> Metrics:
    """Overwrite the silver wear state, description and daily odometer tables, and return the wear state metrics."""
    metrics, *_ = run_concurrently(
        lake.spark,
        lambda: lake.stg_gears.publish(wear_states(readings), [has_schema(STG_GEARS)]),
        lambda: lake.stg_gear_descriptions.publish(
            latest_per_key(readings, ["gear_id"], READING_ORDER)
        ),
        lambda: lake.gear_days.publish(odometer_days(readings)),
    )
    return metrics


def upsert_readings(lake: Lake, readings: DataFrame, batch: Batch) -> None:
    """Upsert new or late-arriving readings into the :func:`rebuild_gears` tables without reprocessing earlier ones.

    Idempotent: applying the same reading again has no effect.
    """
    states = lake.stg_gears.read(if_missing=STG_GEARS).unionByName(readings)
    latest = lake.stg_gear_descriptions.read(if_missing=STG_GEARS).unionByName(readings)
    run_concurrently(
        lake.spark,
        lambda: lake.stg_gears.publish(
            wear_states(states), [has_schema(STG_GEARS)], batch=batch
        ),
        lambda: lake.stg_gear_descriptions.publish(
            latest_per_key(latest, ["gear_id"], READING_ORDER), batch=batch
        ),
        lambda: lake.gear_days.append(odometer_days(readings), batch),
    )


def rebuild_gears_from_files(lake: Lake) -> Metrics | None:
    """Run :func:`rebuild_gears` on the raw folder. Athletes may have no gear, so a missing folder is not an error."""
    if not lake.raw_gears.exists():
        log.warning(
            "no gear folder at %s; the silver gear table stays as it is",
            lake.raw_gears.path,
        )
        return None
    _quarantine_empty_files(lake)
    return rebuild_gears(lake, readings_from_files(lake, read_files(lake.raw_gears)))


def load_what_is_new(lake: Lake) -> Metrics:
    """Incrementally load new gear files and records, and return the total wear state count.

    There are many small gear files, so each is read only once and its reading is persisted.
    """

    def append_readings(files: DataFrame, batch: Batch) -> None:
        lake.gear_file_readings.append(readings_from_files(lake, files, batch), batch)

    if lake.raw_gears.exists():
        stream_dir = lake.streams / "gear_files"
        consume(
            stream_files(lake.raw_gears, home=stream_dir), stream_dir, append_readings
        )
        _quarantine_empty_files(lake)
    targets = (lake.stg_gears, lake.stg_gear_descriptions, lake.gear_days)
    for source in (lake.gear_file_readings, lake.gear_records):
        lagging_target = min(
            targets, key=lambda table: table.version().progress.get(source.name, 0)
        )
        new_rows, batch = source.unread_by(lagging_target)
        if source.exists() and not lagging_target.has_taken(batch):
            upsert_readings(
                lake,
                (
                    readings_from_records(new_rows)
                    if source is lake.gear_records
                    else new_rows
                ),
                batch,
            )
    if not lake.stg_gears.exists():
        log.warning("no gears have landed")
        return rebuild_gears(lake, create_empty_df(lake.spark, STG_GEARS))
    return {"rows": lake.stg_gears.version().published_rows}


def publish_gear_history(lake: Lake, readings: DataFrame) -> Metrics:
    """Publish the SCD Type 2 history, with one validity interval per period of unchanged wear and attributes."""
    history = validity_intervals(
        readings, ["gear_id"], "ingested_at", SCD2_TRACKED_COLUMNS
    )
    return lake.gear_history.publish(
        history, [one_per_key("gear_id", col("is_current"))]
    )


def merge_wear_history(lake: Lake, readings: DataFrame) -> None:
    """Merge new or late-arriving readings into the odometer history, recomputing only intervals they can affect.

    A late reading can split an interval, and the second half then starts at a reading that is not in the history,
    so the readings are stored too. The history tracks which of them it has consumed, so the next merge catches up
    after an interruption. Both tables are bucketed by gear, and only buckets with new readings are processed.
    """
    incoming = readings.select(*_WEAR_READINGS_SCHEMA).distinct()
    stored = lake.wear_readings.read_buckets(
        lake.wear_readings.buckets_of(readings), _WEAR_READINGS_SCHEMA
    )
    lake.wear_readings.append(
        incoming.join(stored, ["gear_id", "ingested_at"], "left_anti")
    )

    new_readings, batch = lake.wear_readings.unread_by(lake.wear_history)
    if not lake.wear_history.exists():
        lake.wear_history.publish(_wear_intervals(new_readings), batch=batch)
    elif buckets := lake.wear_history.buckets_of(new_readings):
        history = lake.wear_history.read_buckets(buckets, {})
        stored = lake.wear_readings.read_buckets(
            lake.wear_readings.buckets_of(new_readings), _WEAR_READINGS_SCHEMA
        )
        unchanged, recomputed = _split_at_new_readings(history, stored, new_readings)
        lake.wear_history.replace_partitions(
            recomputed, buckets, carried=unchanged, batch=batch
        )


def interval_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each interval in ``after`` as 'kept', 'shifted' (``valid_to`` changed) or 'new' relative to ``before``."""
    prior = before.select("gear_id", "valid_from", struct("valid_to").alias("earlier"))
    change = (
        when(col("earlier").isNull(), "new")
        .when(col("earlier.valid_to").eqNullSafe(col("valid_to")), "kept")
        .otherwise("shifted")
    )
    return after.join(prior, ["gear_id", "valid_from"], "left").select(
        *_WEAR_HISTORY_COLUMNS, change.alias("change")
    )


def _quarantine_empty_files(lake: Lake) -> None:
    if (files := find_empty_files(lake.raw_gears)) is not None:
        lake.unusable_gear_files.upsert(
            documents.inspect_gear_files(files).select(*RAW_FILES, "reason")
        )


def _split_at_new_readings(
    history: DataFrame, readings: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return unchanged and recomputed intervals, recomputing from the one holding each gear's earliest new reading."""
    keys = ["gear_id"]
    valid_from = col("valid_from")
    since = col("since")
    earliest = updates.groupBy(*keys).agg(F.min("ingested_at").alias("since"))
    prior_intervals = lookup(history, earliest, keys, spread_by=["valid_from"]).filter(
        valid_from <= since
    )
    cutoffs = earliest.unionByName(
        prior_intervals.groupBy(*keys).agg(F.max(valid_from).alias("since"))
    )
    cutoffs = materialize(cutoffs.groupBy(*keys).agg(F.min(since).alias("since")))

    unchanged = lookup(history, cutoffs, keys, spread_by=["valid_from"]).filter(
        since.isNull() | (valid_from < since)
    )
    affected_readings = lookup(
        readings, cutoffs, keys, spread_by=["ingested_at"]
    ).filter(col("ingested_at") >= since)
    return unchanged.drop("since"), _wear_intervals(
        materialize_if_large(affected_readings.drop("since"))
    )


def _wear_intervals(readings: DataFrame) -> DataFrame:
    return validity_intervals(
        readings, ["gear_id"], "ingested_at", ["distance_km"]
    ).select(*_WEAR_HISTORY_COLUMNS)
