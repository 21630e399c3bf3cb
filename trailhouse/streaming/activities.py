"""Streaming jobs that consume the feed of raw activity records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from trailhouse.functions import dates
from trailhouse.functions.sums import RetractableSum
from trailhouse.functions.units import metres_to_km, seconds_to_minutes
from trailhouse.operators.joins import union_all
from trailhouse.operators.ranking import latest_per_key
from trailhouse.plans.lake import Lake
from trailhouse.plans.silver_activities import (
    conform_records,
    read_activities,
    quarantine_records_without_id,
)
from trailhouse.plans.sports import with_sport_category
from trailhouse.reporting import Reporting
from trailhouse.schemas import ACTIVITY_RECORDS
from trailhouse.session import run_concurrently
from trailhouse.sources.scratch import cached
from trailhouse.sources.tables import Batch, KeyedTable
from trailhouse.streaming.job import ACTIVITY_FEED, StreamJob
from trailhouse.streaming.ledger import DeduplicationStore

LATE_AFTER_MICROS = 3600 * dates.MICROS_PER_SECOND

# Columns that order the versions of an activity; the record with the greater values is the newer one.
VERSION_COLUMNS = ["snapshot_at", "record_no"]


class ActivityUpsert(StreamJob):
    """Upserts records into the lake's silver activities. An older record never overwrites a newer one."""

    name = "activity_upsert"
    reads = {ACTIVITY_FEED: list(ACTIVITY_RECORDS)}

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.feed(ACTIVITY_FEED, files_per_batch)

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: quarantine_records_without_id(self.lake, batch_df, batch),
            lambda: self.lake.stg_activities.upsert(conform_records(batch_df), batch),
        )

    def read(self) -> DataFrame:
        return read_activities(self.lake)


class WeeklyTotals(StreamJob):
    """Maintains totals per athlete, ISO week and sport category over the latest version of each activity.

    Each activity's contribution is stored as state. When a newer version arrives, the old contribution is retracted
    and the new one added, so a batch writes only the groups that it changes.
    """

    name = "weekly_totals"
    reads = {
        ACTIVITY_FEED: [
            "id",
            *VERSION_COLUMNS,
            "athlete_id",
            "start_date_local",
            "sport_type",
            "distance",
            "moving_time",
        ]
    }

    GROUP = ["athlete_id", "week_key", "sport_category"]
    SUMS = (RetractableSum("distance_km"), RetractableSum("moving_time_min"))
    SCHEMA = {
        "athlete_id": "bigint",
        "week_key": "int",
        "sport_category": "string",
        "activities": "bigint",
        **SUMS[0].schema,
        **SUMS[1].schema,
    }

    def __init__(self, lake: Lake, categories_df: DataFrame, reporting: Reporting):
        super().__init__(lake)
        self._categories = categories_df
        self._reporting = reporting
        self._counted = KeyedTable(self.home / "counted", self._newest, bucket_by="id")
        self._totals = KeyedTable(self.home / "totals", self._add_up)

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.feed(ACTIVITY_FEED, files_per_batch).dropna(subset="id")

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(self._contributions(self._newest(batch_df))) as incoming_df:
            existing_df = self._counted.read_keys(
                incoming_df.select("id"), if_missing=dict(incoming_df.dtypes)
            )
            # Write the totals first: until the batch is committed to `_counted`, a replay computes the same deltas.
            self._totals.upsert(self._changes(incoming_df, existing_df), batch)
            self._counted.append(incoming_df, batch)

    def read(self) -> DataFrame:
        totals_df = self._totals.read(if_missing=self.SCHEMA).filter(
            col("activities") > 0
        )
        return totals_df.select(
            *self.GROUP, "activities", *[total.value for total in self.SUMS]
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, ["id"], VERSION_COLUMNS)

    def _contributions(self, records_df: DataFrame) -> DataFrame:
        parsed_df = records_df.withColumn(
            "start", dates.parse_api_time(col("start_date_local"))
        )
        week_key = when(
            self._reporting.covers("start"), dates.week_key("start")
        ).otherwise(0)
        return with_sport_category(
            parsed_df.withColumn("week_key", week_key), self._categories
        ).select(
            "id",
            *VERSION_COLUMNS,
            *self.GROUP,
            metres_to_km("distance").alias("distance_km"),
            seconds_to_minutes("moving_time").alias("moving_time_min"),
        )

    def _changes(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Compute signed deltas for the totals: add each newer version and retract the one it replaces."""
        new_df = incoming_df.select(
            "id", struct(*incoming_df.columns, lit(1).alias("sign")).alias("new")
        )
        old_df = existing_df.select(
            "id", struct(*incoming_df.columns, lit(-1).alias("sign")).alias("old")
        )
        new_version, old_version = (
            struct(*[f"{side}.{name}" for name in VERSION_COLUMNS])
            for side in ("new", "old")
        )
        signed_df = (
            new_df.join(old_df, "id", "left")
            .filter(col("old").isNull() | (new_version > old_version))
            .select(inline(array("new", "old")))
            .dropna(subset="sign")
        )
        sign = col("sign").cast("bigint")
        parts = {
            name: part * sign
            for total in self.SUMS
            for name, part in total.parts(col(total.name)).items()
        }
        return signed_df.withColumns({"activities": sign, **parts}).select(*self.SCHEMA)

    def _add_up(self, deltas_df: DataFrame) -> DataFrame:
        """Sum the deltas per group, and drop groups whose metrics all net to zero."""
        metric_columns = deltas_df.drop(*self.GROUP).columns
        totals_df = deltas_df.groupBy(*self.GROUP).agg(
            *[F.sum(column).alias(column) for column in metric_columns]
        )
        return totals_df.filter(
            greatest(*[col(column) != 0 for column in metric_columns])
        )


class HourlyIngestionStats(StreamJob):
    """Counts delivered rows, distinct records, late records, records without an id and runs per snapshot hour."""

    name = "intake_windows"
    reads = {
        ACTIVITY_FEED: ["record_no", "athlete_id", "snapshot_at", "landed_at", "id"]
    }

    SCHEMA = {
        "window_start": "timestamp_ntz",
        **dict.fromkeys(
            ["deliveries", "records", "late_records", "records_without_id", "runs"],
            "bigint",
        ),
    }

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._seen = DeduplicationStore(self.home / "seen", dated_by="snapshot_at")
        self._windows = KeyedTable(self.home / "windows", self._add_up)

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.feed(ACTIVITY_FEED, files_per_batch)

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        is_late = (
            dates.micros_between(col("snapshot_at"), col("landed_at"))
            > LATE_AFTER_MICROS
        )
        # One store deduplicates both records and runs: record keys have a null athlete_id, run keys a null record_no.
        flags = [is_late.alias("is_late"), isnull("id").alias("lacks_id")]
        key_dfs = [
            batch_df.select("snapshot_at", "record_no", *flags),
            batch_df.select("snapshot_at", "athlete_id"),
        ]
        new_df = self._seen.admit(union_all(key_dfs), batch)

        hour = dates.hour_start("snapshot_at").alias("window_start")
        distinct_counts_df = new_df.groupBy(hour).agg(
            count("record_no").alias("records"),
            count_if("is_late").alias("late_records"),
            count_if("lacks_id").alias("records_without_id"),
            count("athlete_id").alias("runs"),
        )
        self._windows.upsert(
            union_all(
                [
                    batch_df.groupBy(hour).agg(count("*").alias("deliveries")),
                    distinct_counts_df,
                ]
            ),
            batch,
        )

    def read(self) -> DataFrame:
        return self._windows.read(if_missing=self.SCHEMA)

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        metric_columns = counts_df.drop("window_start").columns
        return counts_df.groupBy("window_start").agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in metric_columns]
        )
