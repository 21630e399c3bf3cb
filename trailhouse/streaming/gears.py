"""Streaming jobs that consume the feed of raw gear snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, zeroifnull

from trailhouse.functions.units import metres_to_km
from trailhouse.operators.joins import lookup, union_all
from trailhouse.operators.ranking import earliest_per_key, flag_latest
from trailhouse.operators.timeline import Timeline, max_before
from trailhouse.plans.lake import Lake
from trailhouse.reports.gear import SERVICE_INTERVAL_KM
from trailhouse.sources.scratch import cached
from trailhouse.sources.tables import Batch, KeyedTable, Table
from trailhouse.streaming.job import ACTIVITY_FEED, GEAR_FEED, StreamJob
from trailhouse.streaming.ledger import DeduplicationStore


class WearStates(StreamJob):
    """Tracks each gear's distinct odometer values, with their first and last snapshot times and snapshot counts."""

    name = "wear_states"
    reads = {GEAR_FEED: ["gear_id", "snapshot_at", "distance"]}

    SCHEMA = {
        "gear_id": "string",
        "first_seen_at": "timestamp_ntz",
        "last_seen_at": "timestamp_ntz",
        "distance_km": "double",
        "sightings": "bigint",
    }

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._seen = DeduplicationStore(self.home / "seen", dated_by="snapshot_at")
        self._states = KeyedTable(self.home / "states", self._add_up)

    def source(self, files_per_batch: int | None) -> DataFrame:
        records_df = self.feed(GEAR_FEED, files_per_batch)
        return records_df.select(
            "gear_id", "snapshot_at", metres_to_km("distance").alias("distance_km")
        )

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        updates_df = self._seen.admit(batch_df, batch).select(
            "gear_id",
            col("snapshot_at").alias("first_seen_at"),
            col("snapshot_at").alias("last_seen_at"),
            "distance_km",
            lit(1).cast("bigint").alias("sightings"),
        )
        self._states.upsert(updates_df, batch)

    def read(self) -> DataFrame:
        """Return the wear states; ``is_latest`` flags the state of each gear's latest snapshot."""
        states_df = self._states.read(if_missing=self.SCHEMA)
        return flag_latest(states_df, ["gear_id"], ["last_seen_at"], "is_latest")

    def _add_up(self, states_df: DataFrame) -> DataFrame:
        return (
            states_df.groupBy("gear_id", "distance_km")
            .agg(
                F.min("first_seen_at").alias("first_seen_at"),
                F.max("last_seen_at").alias("last_seen_at"),
                F.sum("sightings").alias("sightings"),
            )
            .select(*self.SCHEMA)
        )


class ServiceAlerts(StreamJob):
    """Emits one alert whenever an active gear's odometer reaches a new highest multiple of 500 km.

    The feed must deliver snapshots in arrival order. The stored alerts are the job's only state.
    """

    name = "service_alerts"
    reads = {
        GEAR_FEED: [
            "gear_id",
            "athlete_id",
            "snapshot_at",
            "landed_at",
            "retired",
            "distance",
        ]
    }

    ARRIVAL = ["landed_at", "snapshot_at"]
    SCHEMA = {
        "gear_id": "string",
        "snapshot_at": "timestamp_ntz",
        "athlete_id": "bigint",
        "landed_at": "timestamp_ntz",
        "milestone_km": "double",
        "odometer_km": "double",
    }

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._alerts = Table(self.home / "alerts")

    def source(self, files_per_batch: int | None) -> DataFrame:
        intervals = col("distance") / (SERVICE_INTERVAL_KM * 1000)
        return (
            self.feed(GEAR_FEED, files_per_batch)
            .filter((intervals >= 1) & ~col("retired").eqNullSafe(True))
            .withColumn(
                "milestone_km", (intervals - intervals % 1) * SERVICE_INTERVAL_KM
            )
            .withColumn("odometer_km", col("distance") / 1000)
            .select(*self.SCHEMA)
        )

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        if self._alerts.has_taken(batch):
            return
        milestone = col("milestone_km")
        candidates_df = earliest_per_key(
            batch_df, ["gear_id", "milestone_km"], self.ARRIVAL
        )
        # Each gear's highest alerted milestone has a null arrival time, so it sorts first on the gear's timeline.
        previous_max_df = (
            self.read().groupBy("gear_id").agg(F.max(milestone).alias("milestone_km"))
        )
        with cached(union_all([candidates_df, previous_max_df])) as events_df:
            running_max_df = Timeline(events_df, ["gear_id"], self.ARRIVAL).scan(
                events_df, highest=max_before(milestone)
            )
            alerts_df = running_max_df.filter(
                col("landed_at").isNotNull() & (milestone > zeroifnull("highest"))
            )
            self._alerts.append(alerts_df.drop("highest"), batch)

    def read(self) -> DataFrame:
        return self._alerts.read(if_missing=self.SCHEMA)


class GearReconciliation(StreamJob):
    """Tracks whether each run has a snapshot of every gear its activities reference, whichever feed arrives first."""

    name = "gear_match"
    reads = {
        ACTIVITY_FEED: ["snapshot_at", "gear_id", "athlete_id", "id"],
        GEAR_FEED: ["snapshot_at", "gear_id", "distance"],
    }

    SNAPSHOT = ["snapshot_at", "gear_id"]
    SCHEMA = {
        "athlete_id": "bigint",
        "snapshot_at": "timestamp_ntz",
        "gear_id": "string",
        "activities": "bigint",
        "matched": "boolean",
        "odometer_km": "double",
    }

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._seen = DeduplicationStore(self.home / "seen", dated_by="snapshot_at")
        self._matches = KeyedTable(self.home / "matches", self._add_up)

    def source(self, files_per_batch: int | None) -> DataFrame:
        references_df = self.feed(ACTIVITY_FEED, files_per_batch).withColumn(
            "is_reading", lit(False)
        )
        readings_df = self.feed(GEAR_FEED, files_per_batch).select(
            *self.SNAPSHOT,
            lit(True).alias("is_reading"),
            metres_to_km("distance").alias("odometer_km")
        )
        return union_all([references_df, readings_df]).filter(col("gear_id") != "")

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        """Join new gear references, and existing ones affected by a new reading, to all readings received so far."""
        new_df = self._seen.admit(batch_df, batch)
        key_columns = ["athlete_id", *self.SNAPSHOT]
        is_reading = col("is_reading")
        references_df = (
            new_df.filter(~is_reading)
            .groupBy(*key_columns)
            .agg(count("id").alias("activities"))
        )
        existing_df = self._matches.read_keys(
            new_df.filter(is_reading).select(*self.SNAPSHOT), if_missing=self.SCHEMA
        )
        with cached(
            references_df.unionByName(
                existing_df.select(*key_columns, lit(0).alias("activities"))
            )
        ) as affected_df:
            readings_df = self._seen.around(affected_df).filter(is_reading)
            readings_df = readings_df.select(
                *self.SNAPSHOT, is_reading.alias("matched"), "odometer_km"
            )
            matches_df = lookup(
                affected_df, readings_df, self.SNAPSHOT, spread_by=["athlete_id"]
            )
            self._matches.upsert(matches_df.fillna({"matched": False}), batch)

    def read(self) -> DataFrame:
        return self._matches.read(if_missing=self.SCHEMA)

    def _add_up(self, matches_df: DataFrame) -> DataFrame:
        return matches_df.groupBy("athlete_id", *self.SNAPSHOT).agg(
            F.sum("activities").alias("activities"),
            bool_or("matched").alias("matched"),
            F.max("odometer_km").alias("odometer_km"),
        )
