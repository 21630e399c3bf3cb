"""Storage layout of the data lake's folders and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from trailhouse.operators.ranking import latest_per_key
from trailhouse.sources.dataset import Dataset
from trailhouse.sources.scratch import create_scratch_folder
from trailhouse.sources.storage import Location
from trailhouse.sources.tables import KeyedTable, Table


def newest_versions(activities: DataFrame) -> DataFrame:
    """Return the latest version of each activity by ``last_updated``, breaking ties by ``sequence_no``."""
    return latest_per_key(activities, ["activity_id"], ["last_updated", "sequence_no"])


def first_and_last_readings(days: DataFrame) -> DataFrame:
    """Return the timestamp and odometer value of the first and last reading for each gear and day."""
    first = F.min(struct("first_at", "first_km"))
    last = F.max(struct("last_at", "last_km"))
    daily_bounds = days.groupBy("gear_id", "reading_date").agg(
        first.alias("first"), last.alias("last")
    )
    return daily_bounds.select("gear_id", "reading_date", "first.*", "last.*")


class Lake:
    """A data lake rooted at ``root``. Folders and tables are created on first write.

    Streams read raw records from the dataset folder ``feeds``, which defaults to ``bronze/feeds`` in the lake. If
    ``database`` is set, the five gold tables are registered in that session catalog database when they are published.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feeds: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        bronze = self.root / "bronze"
        silver = self.root / "silver"
        gold = self.root / "gold"
        quarantine = self.root / "quarantine"
        operations = self.root / "operations"

        self.raw_activities = bronze / "activities"
        self.raw_gears = bronze / "gears"
        self.feeds = Dataset(spark, feeds or (bronze / "feeds").path)
        self.activity_records = Table(bronze / "activity_records")
        self.gear_records = Table(bronze / "gear_records")
        self.archive = Table(
            bronze / "archive", ["batch_date", "run_date"], file_format="json"
        )
        self.sport_categories = Table(bronze / "sport_categories")

        self.stg_activities = KeyedTable(
            silver / "stg_activities", newest_versions, bucket_by="activity_id"
        )
        self.gear_file_readings = Table(silver / "gear_file_readings")
        self.stg_gears = Table(silver / "stg_gears")
        self.stg_gear_descriptions = Table(silver / "stg_gear_descriptions")
        self.gear_days = KeyedTable(silver / "gear_days", first_and_last_readings)
        self.gear_history = Table(silver / "gear_history")
        self.wear_readings = Table(silver / "wear_readings", bucket_by="gear_id")
        self.wear_history = Table(silver / "wear_history", bucket_by="gear_id")

        self.fct_activities = Table(
            gold / "fct_activities", ["snapshot_month_key"], database=database
        )
        self.fct_gears = Table(gold / "fct_gears", database=database)
        self.dim_gears = Table(gold / "dim_gears", database=database)
        self.dim_snapshot = Table(gold / "dim_snapshot", database=database)
        self.dim_calendar = Table(gold / "dim_calendar", database=database)

        self.unusable_activity_files = KeyedTable(
            quarantine / "activity_files", _deduplicate
        )
        self.unusable_gear_files = KeyedTable(quarantine / "gear_files", _deduplicate)
        self.elements_without_id = KeyedTable(
            quarantine / "elements_without_id", _deduplicate
        )
        self.records_without_id = KeyedTable(
            quarantine / "records_without_id", _deduplicate
        )
        self.rejected_values = Table(quarantine / "rejected_values")
        self.unknown_keys = Table(quarantine / "unknown_keys")

        self.runs = operations / "runs"
        self.run_outcomes = Table(operations / "run_outcomes")
        self.retention_manifest = Table(operations / "retention_manifest")
        self.streams = self.root / "streams"
        self.models = self.root / "models"

    @classmethod
    def temporary(cls, spark: SparkSession, feeds: str | None = None) -> Lake:
        """Create an empty lake in shared scratch storage for the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark, "lake").path, feeds)

    @property
    def main_tables(self) -> list[Table]:
        """The two silver and five gold tables that a refresh publishes for users."""
        facts = [self.fct_activities, self.fct_gears]
        return [
            self.stg_activities,
            self.stg_gears,
            *facts,
            self.dim_gears,
            self.dim_snapshot,
            self.dim_calendar,
        ]

    def superseded_folders(self) -> list[str]:
        """List the data folders not referenced by any table's latest version. The library never deletes them."""
        tables = [table for table in vars(self).values() if isinstance(table, Table)]
        stream_folders = [self.streams / stream for stream in self.streams.names()]
        tables += [
            Table(stream_folder / name)
            for stream_folder in stream_folders
            for name in stream_folder.names()
        ]
        return [folder for table in tables for folder in table.superseded_folders()]

    def register_views(self) -> None:
        """Register each existing main table as a temporary view, pinned to its current version."""
        for table in self.main_tables:
            if table.exists():
                table.read().createOrReplaceTempView(table.name)


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()
