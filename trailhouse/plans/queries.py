"""Entry points that run each job on a dataset folder in a temporary lake and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, to_date

from trailhouse.audits.runs import SUCCEEDED
from trailhouse.functions.units import metres_to_km
from trailhouse.plans import (
    bronze,
    gold,
    incremental,
    refresh,
    silver_activities,
    silver_gears,
)
from trailhouse.plans.lake import Lake
from trailhouse.plans.run_log import Run
from trailhouse.plans.silver_gears import readings_from_records
from trailhouse.plans.sports import with_sport_category
from trailhouse.reporting import Reporting
from trailhouse.schemas import Field
from trailhouse.session import run_concurrently
from trailhouse.sources import documents
from trailhouse.sources.checks import has_unique_key
from trailhouse.sources.dataset import Dataset
from trailhouse.sources.raw_files import read_files, write_files
from trailhouse.sources.scratch import materialize, materialize_if_large
from trailhouse.sources.tables import Metrics, Table

_TRACED_FIELDS = [
    Field("id", "activity_id", "bigint"),
    Field("start_date_local", "start_date_local", "string"),
    Field("name", "activity_name", "string"),
    Field("sport_type", "sport_type", "string"),
    Field("gear_id", "gear_id", "string"),
]


def bronze_land_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each run's API pages into one history file, skipping runs with missing pages.

    Silver treats each file as an athlete's full history, so a partial history must never land. Returns one row per
    run with its outcome, the page where reading stopped and, if it landed, the file name and activity count.
    """
    data, lake = _open(spark, folder)
    return bronze.land_activity_pages(data["api_responses"], lake.raw_activities)


def bronze_land_gears(spark: SparkSession, folder: str) -> DataFrame:
    """Land one file per gear and run, and report the failed API calls.

    Only the last response to each call is used, and it lands only if it is a JSON object with status 200. A failure
    to fetch one gear does not block the others.
    """
    data, lake = _open(spark, folder)
    return bronze.land_gear_calls(data["api_responses"], lake.raw_gears)


def bronze_gear_refresh_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gear ids to snapshot in the next run.

    The API cannot list gears, so the ids are derived from activities. Returns one row per athlete and gear id,
    indicating whether it appears in the new records, the staged records or both.
    """
    data = Dataset(spark, folder)
    return bronze.gears_to_refresh(
        data["activity_snapshots"], data.or_empty("staged_activities")
    )


def bronze_append_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all daily batches, replay the last one to simulate a restart, and return the archive manifest.

    The archive stores every raw record as JSON, including duplicates, so that silver can be rebuilt. The manifest
    counts the records read back per batch date and run date. The replay must be idempotent.
    """
    data, lake = _open(spark, folder)
    records = data["activity_snapshots"]
    bronze.archive_batches(records, lake.archive)
    last_batch = lit(max(lake.archive.partitions(), default=None)).cast("date")
    bronze.archive_batches(
        records.filter(to_date("landed_at") == last_batch), lake.archive
    )
    return bronze.archive_manifest(lake.archive.read())


def activity_files_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw activity files into one row per array element, with its source file and run.

    Use this lineage view to trace a value back to its file. Rows are not deduplicated, and malformed files yield no
    rows instead of raising an error.
    """
    data, lake = _open(spark, folder)
    write_files(data["activity_files"], lake.raw_activities)
    files = read_files(
        lake.raw_activities,
        if_missing="empty",
        names=documents.ACTIVITY_FILE_GLOB,
        in_parts=True,
    )
    elements = documents.parse_activity_files(
        files, materialize, _TRACED_FIELDS
    ).dropna(subset="element_no")
    traced_columns = [field.column for field in _TRACED_FIELDS]
    return elements.select(
        "file_id", "element_no", "athlete_id", "snapshot_at", *traced_columns
    )


def silver_activities_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of the silver activity table from raw files.

    Every file holds the athlete's full history, so each activity is taken from the latest file that contains it.
    Values that cannot be cast to their column type become null; invalid files and elements are quarantined.
    """
    data, lake = _open(spark, folder)
    write_files(data["activity_files"], lake.raw_activities)
    silver_activities.load_all_files(lake)
    return silver_activities.read_activities(lake)


def silver_activities_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the pending records into the staged activities.

    Returns the full table after the merge. Each activity's latest record overwrites its stored row, including with
    nulls, unless the stored row is newer. Activities with no incoming record are retained.
    """
    data, lake = _open_staged(spark, folder)
    silver_activities.merge_activity_records(lake, data["activity_snapshots"])
    return silver_activities.read_activities(lake)


def activity_upsert_changed_only(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert only changed records and return each activity's merge action with its stored row.

    Most rows in a full history are unchanged, and skipping them keeps ``last_updated`` at the time of the last
    actual change. The actions are 'inserted', 'updated', 'unchanged', 'stale' and 'absent'.
    """
    data, lake = _open_staged(spark, folder)
    actions = silver_activities.merge_changed_records(lake, data["activity_snapshots"])
    stored = silver_activities.read_activities(lake).select(
        "activity_id", "last_updated", "activity_name", "gear_id"
    )
    return actions.join(stored, "activity_id")


def silver_gears_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the wear states from raw gear files.

    Gears are snapshotted daily but seldom used, so snapshots are deduplicated to one row per gear and distance,
    keeping the earliest file.
    """
    data, lake = _open(spark, folder)
    write_files(data["gear_files"], lake.raw_gears)
    silver_gears.rebuild_gears_from_files(lake)
    return lake.stg_gears.read()


def gear_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build each gear's full history as SCD Type 2 validity intervals.

    A new interval begins whenever the distance or the description changes. Unlike the wear states, this preserves
    renames, retirements and reversions to an earlier distance.
    """
    data, lake = _open(spark, folder)
    silver_gears.publish_gear_history(
        lake, readings_from_records(data["gear_snapshots"])
    )
    return lake.gear_history.read()


def gear_history_late_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the readings that landed in or after the reporting month into the earlier wear history.

    Late-arriving readings can change past intervals. Each merged interval is marked 'kept', 'shifted' (its end
    changed) or 'new', so that consumers know what to reload.
    """
    data, lake = _open(spark, folder)
    records = data["gear_snapshots"]
    is_before_cutoff = to_date("landed_at") < lit(data.reporting.as_of.replace(day=1))
    silver_gears.merge_wear_history(
        lake, readings_from_records(records.filter(is_before_cutoff))
    )
    before = lake.wear_history.read()
    silver_gears.merge_wear_history(
        lake, readings_from_records(records.filter(~is_before_cutoff))
    )
    return silver_gears.interval_changes(before, lake.wear_history.read())


def gold_activity_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the activity fact table.

    Returns one row per activity, in kilometres and minutes, with its sport category, climb rate and snapshot.
    Activities in or after the reporting month are Current; earlier and undated ones are Historical.
    """
    data, lake = _open(spark, folder)
    _publish_activity_fact(data, lake, data.reporting.month)
    return lake.fct_activities.read()


def gold_control_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the activity fact table and return the control counts for that write.

    The single row counts the activities written, the Current and Historical ones, and those missing a date, moving
    time, gear or mapped sport. A spike in any of these indicates an upstream problem.
    """
    data, lake = _open(spark, folder)
    metrics = _publish_activity_fact(data, lake, data.reporting.month)
    month = lit(metrics.pop("reporting_month")).alias("reporting_month")
    counts = [lit(count).cast("bigint").alias(name) for name, count in metrics.items()]
    return (
        spark.range(1, numPartitions=1)
        .select(month, *counts)
        .withColumnRenamed("rows", "total_rows")
    )


def gold_gear_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the gear dimension with each gear's latest description.

    Returns one row per gear, with all attributes from its latest snapshot, so that reports show the current name
    even if the gear has not been used since it was renamed.
    """
    data, lake = _open(spark, folder)
    gold.publish_gear_dimension(
        lake,
        silver_gears.latest_descriptions(readings_from_records(data["gear_snapshots"])),
    )
    return lake.dim_gears.read()


def gold_gear_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the gear fact table.

    Returns one row per gear and odometer value, dated by when that value was first seen. Each gear's latest wear
    state is Current, and all others are Historical.
    """
    data, lake = _open(spark, folder)
    _publish_gear_fact(data, lake)
    return lake.fct_gears.read()


def gold_snapshot_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both fact tables, then the snapshot dimension.

    Returns one row per month and snapshot type found in either fact table, so that a single filter applies to both.
    """
    data, lake = _open(spark, folder)
    month = data.reporting.month
    run_concurrently(
        spark,
        lambda: _publish_activity_fact(data, lake, month),
        lambda: _publish_gear_fact(data, lake),
    )
    gold.publish_snapshot_dimension(lake)
    return lake.dim_snapshot.read()


def gold_calendar_dimension(
    spark: SparkSession, folder: str, reporting: Reporting | None = None
) -> DataFrame:
    """Publish the calendar dimension as a refresh does, and return it with daily activity and gear snapshot counts.

    Returns one row per day in the ``reporting`` date range, with a label and a sort key for its week, month and
    quarter. Out-of-range dates in the data do not extend the calendar.
    """
    data, lake = _open(spark, folder)
    gold.publish_calendar(lake, reporting or data.reporting)
    activities = data["staged_activities"].select(
        to_date("start_date_time").alias("date"), lit(True).alias("own")
    )
    by_date = activities.union(
        data["gear_snapshots"].select(to_date("snapshot_at"), lit(False))
    ).groupBy("date")
    daily_counts = by_date.agg(
        count_if("own").alias("activities"),
        count_if(~col("own")).alias("gear_snapshots"),
    )
    return (
        lake.dim_calendar.read()
        .join(daily_counts, "date", "left")
        .fillna(0, ["activities", "gear_snapshots"])
    )


def publish_with_schema_change(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a distance table, then overwrite it with a new schema derived from its own data.

    Demonstrates a schema migration: readers see the old version until the new one is fully written and has passed
    the unique key check.
    """
    data, lake = _open(spark, folder)
    table = Table(lake.root / "gold" / "activity_distances")
    checks = [has_unique_key("activity_id")]
    table.publish(
        data["staged_activities"].select("activity_id", "sport_type", "distance_m"),
        checks,
    )
    migrated = with_sport_category(table.read(), data["sport_categories"]).select(
        "activity_id", "sport_category", metres_to_km("distance_m").alias("distance_km")
    )
    table.publish(migrated, checks)
    return table.read()


def fact_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the pending records to the stored fact table and report which partitions were rewritten.

    The table is partitioned by month, and only months with an inserted, updated or moved activity are rewritten.
    Returns one row per month with its row counts before and after, changed activity count and total distance.
    """
    data, lake = _open(spark, folder)
    month = data.reporting.month
    run_concurrently(
        spark,
        lambda: _seed_silver(data, lake),
        lambda: _publish_activity_fact(data, lake, month),
    )
    return incremental.apply_records(
        lake, data["activity_snapshots"], data["sport_categories"], month
    )


def fact_month_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Close the previous reporting month and return the activities whose keys changed.

    When the reporting month advances, the previous month's activities change from Current to Historical. Only that
    partition is rewritten, and the old and new keys are returned for downstream consumers that store them.
    """
    data, lake = _open(spark, folder)
    reporting = data.reporting
    _publish_activity_fact(data, lake, reporting.previous_month)
    return incremental.roll_over(lake, reporting.previous_month, reporting.month)


def refresh_sequential(spark: SparkSession, folder: str) -> DataFrame:
    """Load an empty lake from raw files sequentially and return the row count of each main table.

    The seven steps run one at a time, which suits a small cluster. The first failure skips the remaining steps.
    """
    data, lake = _open(spark, folder)
    refresh.refresh(
        lake,
        data.reporting,
        _build_delivery(data, "activity_files", "gear_files"),
        "sequential",
    )
    return refresh.table_counts(lake)


def refresh_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh an existing lake with the day's records, running independent branches in parallel.

    This is the nightly job. Returns the activity count, wear state count and total distance for each snapshot in
    the stored fact tables.
    """
    data, lake = _open_staged(spark, folder)
    refresh.refresh(
        lake,
        data.reporting,
        _build_delivery(data, "activity_snapshots", "gear_snapshots"),
        "daily",
    )
    return refresh.snapshot_totals(lake)


def refresh_from_api(spark: SparkSession, folder: str) -> DataFrame:
    """Load API responses end to end into an empty lake's star schema and return the totals per snapshot.

    Activity pages are concatenated into history files and gear responses are written as gear files, which the daily
    refresh then processes. Activities from incomplete runs are excluded.
    """
    data, lake = _open(spark, folder)
    refresh.refresh(
        lake, data.reporting, _build_delivery(data, "api_responses"), "daily"
    )
    return refresh.snapshot_totals(lake)


def refresh_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Exercise failure recovery by interrupting a refresh during the silver gear write and then resuming it.

    The resumed attempt relies only on the lake's run log. Returns one row per step with the attempt that completed
    it and its row count.
    """
    data, lake = _open_staged(spark, folder)

    def inject_failure(_: DataFrame) -> None:
        raise InterruptedError("stopped on purpose for the recovery drill")

    def write_gears_then_fail() -> int:
        wear_states = silver_gears.wear_states(
            readings_from_records(lake.gear_records.read())
        )
        return lake.stg_gears.publish(wear_states, checks=[inject_failure])["rows"]

    steps = refresh.refresh_steps(
        lake,
        data.reporting,
        _build_delivery(data, "activity_snapshots", "gear_snapshots"),
    )
    run = Run.begin(lake, "sequential", data.reporting)
    try:
        refresh.run_steps(run, {**steps, "silver_gears": write_gears_then_fail})
    except refresh.RefreshFailed as error:
        if not isinstance(error.__cause__, InterruptedError):
            raise
    succeeded_steps = (
        refresh.resume(Lake(spark, lake.root.path))
        .steps()
        .filter(col("status") == SUCCEEDED)
    )
    return succeeded_steps.select(
        "step_name", col("attempt").alias("finished_in"), "row_count"
    )


def _open(spark: SparkSession, folder: str) -> tuple[Dataset, Lake]:
    return Dataset(spark, folder), Lake.temporary(spark)


def _open_staged(spark: SparkSession, folder: str) -> tuple[Dataset, Lake]:
    """Return the dataset and a temporary lake whose silver table is seeded with the staged activities."""
    data, lake = _open(spark, folder)
    _seed_silver(data, lake)
    return data, lake


def _seed_silver(data: Dataset, lake: Lake) -> Metrics:
    return silver_activities.seed_activities(lake, data.or_empty("staged_activities"))


def _build_delivery(data: Dataset, *tables: str) -> refresh.Delivery:
    return refresh.Delivery(
        **{table: data[table] for table in (*tables, "sport_categories")}
    )


def _publish_activity_fact(data: Dataset, lake: Lake, reporting_month: int) -> Metrics:
    return gold.publish_activity_fact(
        lake, data["staged_activities"], data["sport_categories"], reporting_month
    )


def _publish_gear_fact(data: Dataset, lake: Lake) -> Metrics:
    wear_states = silver_gears.wear_states(
        readings_from_records(data["gear_snapshots"])
    )
    return gold.publish_gear_fact(lake, materialize_if_large(wear_states))
