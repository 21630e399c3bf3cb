"""Audit queries that run on a dataset folder. Audits that persist their results write to a temporary lake."""

from pyspark.sql import DataFrame, SparkSession

from trailhouse.audits import activities, duplicates, gears, raw, runs
from trailhouse.audits.star import check_relationships
from trailhouse.plans.gold import snapshot_dimension
from trailhouse.plans.lake import Lake
from trailhouse.semantic.star import DerivedStar
from trailhouse.sources.dataset import Dataset


def bronze_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw files that cannot be loaded, with the rejection reason.

    The reason is the first of 'bad_name', 'empty', 'bad_json', 'wrong_shape' and, for gears, 'no_id' that applies.
    The files are copied to quarantine; the originals are left in place.
    """
    dataset = Dataset(spark, folder)
    lake = Lake.temporary(spark)
    raw.quarantine_files(lake, dataset["activity_files"], dataset["gear_files"])
    return raw.read_quarantined_files(lake).drop("content")


def activity_cast_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw activity values that cannot be cast to their column type.

    These values become null in silver. Each failed cast and each missing id is reported by
    file, element and field.
    """
    lake = Lake.temporary(spark)
    raw.publish_rejected_values(lake, Dataset(spark, folder)["activity_files"])
    return lake.rejected_values.read().drop("raw_value")


def bronze_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the fields and types received from the API with the declared schema.

    Returns one row per field and JSON type, with its occurrence count and first and last seen timestamps, to show
    whether and when the API changed.
    """
    return raw.detect_schema_drift(Dataset(spark, folder)["activity_files"])


def bronze_retention_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Report which raw activity files are needed to rebuild silver and which can be archived.

    Every run extracts the full history, so most files are 'redundant'. A file is 'needed' if it holds an activity's
    latest version, which includes old files with since-deleted activities. No files are moved or deleted.
    """
    lake = Lake.temporary(spark)
    raw.publish_retention_manifest(lake, Dataset(spark, folder)["activity_files"])
    return lake.retention_manifest.read()


def activity_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each activity, with occurrence and version counts.

    Every run extracts all activities. The latest record is the last one in the latest run, regardless of arrival time;
    ``variants`` counts the activity's distinct versions.
    """
    return activities.get_latest_versions(Dataset(spark, folder)["activity_snapshots"])


def activity_edit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build a change log of the edits athletes made to their activities.

    The API does not report edits, so they are derived by comparing consecutive runs. Returns one row per changed
    field, with its old and new values.
    """
    return activities.build_change_log(Dataset(spark, folder)["activity_snapshots"])


def activities_deleted_at_source(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged activities that have been deleted at the source.

    Upserts never delete rows, so an activity missing from its athlete's latest full snapshot is still included
    in all totals until it is explicitly removed.
    """
    dataset = Dataset(spark, folder)
    return activities.find_source_deletions(
        dataset["activity_snapshots"], dataset["staged_activities"]
    )


def activity_speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find activities with an implausibly high speed for their sport.

    A speed above three times the sport's median suggests a tracking error or a recording left running. Sports
    with fewer than ten activities are skipped.
    """
    return activities.find_speed_outliers(Dataset(spark, folder)["staged_activities"])


def sport_category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how well the category rules cover the sport types in use.

    Returns one row per sport type with its share of all activities. If a type differs from a rule only in case or
    spaces, that rule's category is suggested.
    """
    dataset = Dataset(spark, folder)
    return activities.compute_category_coverage(
        dataset["staged_activities"], dataset["sport_categories"]
    )


def duplicate_recording_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate activities recorded by multiple devices, which are double-counted in totals.

    Activities with the same athlete and sport are grouped transitively if they start within two minutes of each other
    and differ by at most 2% in distance. The one with the lowest id is the canonical record.
    """
    return duplicates.find_duplicate_groups(Dataset(spark, folder)["staged_activities"])


def gear_odometer_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Find odometer readings that are lower than the previous reading.

    Each is classified as a 'reset' to zero, a 'return' to an earlier value (not visible in the wear states), or
    otherwise a 'correction'.
    """
    return gears.find_odometer_drops(Dataset(spark, folder)["gear_snapshots"])


def gear_snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report the completeness and freshness of each gear's daily snapshots.

    Returns the covered and missed days, the longest gap, and the days between the latest snapshot and the reporting
    date.
    """
    dataset = Dataset(spark, folder)
    return gears.find_snapshot_gaps(dataset["gear_snapshots"], dataset.reporting.as_of)


def star_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and orphaned foreign keys for each of the star schema's six relationships.

    Reports group the affected fact rows under the unknown member. Orphaned keys are persisted with their row
    counts.
    """
    star = DerivedStar(Dataset(spark, folder))
    facts = {"activities": star.activities(with_category=False), "gears": star.wear()}
    dimensions = {
        "gear": star.gears(),
        "calendar": star.calendar(),
        "snapshot": snapshot_dimension(*facts.values()),
    }
    return check_relationships(facts, dimensions, Lake.temporary(spark).unknown_keys)


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Persist and return the outcome of each logged run: success, failure or incomplete.

    A step's status comes from its latest attempt, and a run succeeds only if every step in its graph succeeded.
    This table is the source for success and failure notifications.
    """
    dataset = Dataset(spark, folder)
    table = Lake.temporary(spark).run_outcomes
    table.publish(
        runs.compute_run_outcomes(dataset["step_runs"], dataset["step_dependencies"])
    )
    return table.read()


def steps_to_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """List the steps to rerun when restarting each logged run.

    Includes steps that did not succeed, steps that started before a dependency finished, and all steps downstream
    of either.
    """
    dataset = Dataset(spark, folder)
    return runs.find_steps_to_rerun(dataset["step_runs"], dataset["step_dependencies"])


def step_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly duration and failure statistics for each step.

    Returns the total, median and 95th percentile in seconds, to show where the refresh spends its time.
    """
    return runs.compute_duration_stats(Dataset(spark, folder)["step_runs"])


def capacity_usage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily uptime of the session shared by the refresh steps, which determines cost.

    The session has a five-minute idle timeout. Returns total step time, busy time (at least one step running) and
    session uptime in seconds, plus peak concurrency and the number of cold starts.
    """
    return runs.compute_capacity_usage(Dataset(spark, folder)["step_runs"])
