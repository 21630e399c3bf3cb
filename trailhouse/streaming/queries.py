"""Backfill each streaming job from a dataset folder into a temporary lake, and return its final output table."""

from pyspark.sql import DataFrame, SparkSession

from trailhouse.plans.lake import Lake
from trailhouse.plans.silver_activities import seed_activities
from trailhouse.sources.dataset import Dataset
from trailhouse.sources.raw_files import write_files
from trailhouse.streaming.activities import (
    ActivityUpsert,
    HourlyIngestionStats,
    WeeklyTotals,
)
from trailhouse.streaming.backfill import backfill
from trailhouse.streaming.files import FileIngestion
from trailhouse.streaming.gears import GearReconciliation, ServiceAlerts, WearStates
from trailhouse.streaming.job import StreamJob

BATCHES = 3


def stream_file_intake(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Ingest each raw activity file once, and return ingestion metrics per athlete.

    Counts the files loaded and rejected, their elements and the distinct activities among them, and reports the
    snapshot time of the latest valid file, to help detect accounts with stale data or invalid files.
    """
    files_df = Dataset(spark, folder)["activity_files"]
    job = FileIngestion(Lake.temporary(spark))
    write_files(files_df, job.lake.raw_activities)
    job.catch_up(files_per_batch=files_df.count() // batches + 1)
    return job.read()


def stream_activity_upsert(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Return the staged activities after upserting all streamed records.

    Keeps the silver layer current between refreshes. Each activity ends up at its latest version, even with
    out-of-order or duplicate records.
    """
    dataset = Dataset(spark, folder)
    lake = Lake.temporary(spark)
    seed_activities(lake, dataset.or_empty("staged_activities"))
    return backfill(ActivityUpsert(lake), dataset, batches)


def stream_weekly_totals(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Return weekly totals that account for updated and redelivered records.

    One row per athlete, ISO week and sport category. An activity that moves to another week or sport is retracted
    from its old group, and groups with no remaining activities are dropped.
    """
    dataset = Dataset(spark, folder)
    lake = Lake.temporary(spark)
    return backfill(
        WeeklyTotals(lake, dataset["sport_categories"], dataset.reporting),
        dataset,
        batches,
    )


def stream_intake_windows(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Return hourly ingestion metrics for the activity feed.

    For each snapshot hour, counts delivered rows, distinct records, records over an hour late, records without an id,
    and runs. Windows never close, so rows that arrive weeks late are still counted.
    """
    return _run_backfill(HourlyIngestionStats, Dataset(spark, folder), batches)


def stream_gear_wear_states(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Return each gear's wear states, with their first and last snapshot times.

    One row per gear and odometer value. The value in the latest snapshot is flagged, even if the odometer has
    reverted to an earlier value.
    """
    return _run_backfill(WearStates, Dataset(spark, folder), batches)


def stream_gear_service_alerts(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Return the maintenance alerts raised at each gear's 500 km milestones.

    An active gear gets one alert for every new highest milestone, in snapshot arrival order. An odometer that
    decreases and then recovers does not trigger a duplicate alert. Alerts are stored, not sent.
    """
    return _run_backfill(ServiceAlerts, Dataset(spark, folder), batches)


def stream_activity_gear_match(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Reconcile the gears referenced by each run's activities against that run's gear snapshots.

    One row per run and referenced gear. The row is stored as unmatched until the gear's snapshot from the same run
    arrives, and then includes the odometer reading.
    """
    return _run_backfill(GearReconciliation, Dataset(spark, folder), batches)


def _run_backfill(kind: type[StreamJob], dataset: Dataset, batches: int) -> DataFrame:
    return backfill(kind(Lake.temporary(dataset.spark)), dataset, batches)
