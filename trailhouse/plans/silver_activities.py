"""Silver layer: one typed row per activity, holding its latest version.

In addition to the ``STG_ACTIVITIES`` columns, the table stores ``sequence_no``, the number of the source record
or file. It breaks ties between versions from the same run, regardless of arrival order.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from trailhouse.functions.dates import parse_api_time
from trailhouse.operators.ranking import latest_per_key
from trailhouse.plans.lake import Lake, newest_versions
from trailhouse.schemas import (
    ACTIVITY_FIELDS,
    ACTIVITY_RECORDS,
    RAW_FILES,
    STG_ACTIVITIES,
)
from trailhouse.session import run_concurrently
from trailhouse.sources import documents
from trailhouse.sources.checks import has_unique_key, has_schema
from trailhouse.sources.feeds import consume
from trailhouse.sources.raw_files import find_empty_files, read_files, stream_files
from trailhouse.sources.scratch import materialize, workspace
from trailhouse.sources.tables import Batch, Metrics, create_empty_df

log = logging.getLogger(__name__)

STORED_SCHEMA = {**STG_ACTIVITIES, "sequence_no": "bigint"}
CHANGING_ACTIONS = ("inserted", "updated")


def read_activities(lake: Lake) -> DataFrame:
    """Read the silver activities, or return an empty DataFrame if nothing has been loaded yet."""
    return lake.stg_activities.read(if_missing=STORED_SCHEMA).select(*STG_ACTIVITIES)


def seed_activities(lake: Lake, staged: DataFrame) -> Metrics:
    """Initialize the silver table from externally staged activities."""
    seed_df = staged.select(
        *STG_ACTIVITIES, lit(None).cast("bigint").alias("sequence_no")
    )
    return lake.stg_activities.publish(seed_df, [has_schema(STORED_SCHEMA)])


def conform_records(records: DataFrame) -> DataFrame:
    """Drop raw records with a null id and conform the rest to the silver schema."""
    typed = records.filter(col("id").isNotNull()).withColumn(
        "start_date_local", parse_api_time(col("start_date_local"))
    )
    column_mapping = {field.source: field.column for field in ACTIVITY_FIELDS}
    renamed = typed.withColumnsRenamed(
        column_mapping | {"snapshot_at": "last_updated", "record_no": "sequence_no"}
    )
    return renamed.select(*STORED_SCHEMA)


def load_what_is_new(lake: Lake) -> int:
    """Incrementally upsert new raw files and bronze records, and return the total activity count."""
    if lake.raw_activities.exists():
        _quarantine_empty_files(lake)
        path = lake.streams / "activity_files"
        consume(
            stream_files(lake.raw_activities, in_parts=True, home=path),
            path,
            partial(merge_activity_files, lake),
        )
    if lake.activity_records.exists():
        records, batch = lake.activity_records.unread_by(lake.stg_activities)
        if not lake.stg_activities.has_taken(batch):
            return merge_activity_records(lake, records, batch)["rows"]
    if not lake.stg_activities.exists():
        lake.stg_activities.publish(create_empty_df(lake.spark, STORED_SCHEMA))
    return read_activities(lake).count()


def load_all_files(lake: Lake) -> Metrics:
    """Upsert all raw activity files, for an initial load or a backfill after the type conversion rules change."""
    metrics = merge_activity_files(lake, read_files(lake.raw_activities, in_parts=True))
    return metrics | {
        "unusable_files": metrics["unusable_files"] + _quarantine_empty_files(lake)
    }


def merge_activity_files(
    lake: Lake, files: DataFrame, batch: Batch | None = None
) -> Metrics:
    """Upsert the latest element per activity from ``files`` (read in chunks), creating the table if needed.

    The files are parsed once. Invalid files and elements without an id are quarantined with a reason.
    Returns the table's row count (``rows``) and the quarantine counts.
    """
    with workspace(files.sparkSession) as persist:
        return _merge_parsed_files(
            lake, documents.parse_activity_files(files, persist), batch
        )


def merge_activity_records(
    lake: Lake, records: DataFrame, batch: Batch | None = None
) -> Metrics:
    """Upsert raw records, replacing the entire stored row unless the record is older. Rows are never deleted."""
    missing_id_count = quarantine_records_without_id(lake, records, batch)
    metrics = lake.stg_activities.merge(
        conform_records(records), [has_schema(STORED_SCHEMA)], batch
    )
    return metrics | {"without_id": missing_id_count}


def quarantine_records_without_id(
    lake: Lake, records: DataFrame, batch: Batch | None = None
) -> int:
    """Quarantine records with a null id, which can never be matched, and return their deduplicated count."""
    return lake.records_without_id.upsert(
        records.filter(col("id").isNull()).select(*ACTIVITY_RECORDS), batch
    )["rows"]


def compare_with_stored(activities: DataFrame, records: DataFrame) -> DataFrame:
    """Return each activity's ``stored`` row, latest incoming row (``offered``) and required upsert ``action``.

    The actions are 'inserted', 'absent' (no incoming row), 'stale', 'unchanged' and 'updated'. ``is_newer`` flags
    incoming rows with a later version than the stored row, whether or not any values changed.
    """
    stored = activities.select("activity_id", struct("*").alias("stored"))
    incoming = newest_versions(conform_records(records)).select(
        "activity_id", struct("*").alias("offered")
    )
    version_cols = ["last_updated", "sequence_no"]
    value_cols = [column for column in STORED_SCHEMA if column not in version_cols]

    def to_struct(side: str, columns: list[str]) -> Column:
        return struct(*[f"{side}.{column}" for column in columns])

    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("offered").isNull(), "absent")
        .when(
            to_struct("offered", version_cols) < to_struct("stored", version_cols),
            "stale",
        )
        .when(
            to_struct("offered", value_cols) == to_struct("stored", value_cols),
            "unchanged",
        )
        .otherwise("updated")
    )
    is_newer = to_struct("offered", version_cols) > to_struct("stored", version_cols)
    return stored.join(incoming, "activity_id", "full").withColumns(
        {"action": action, "is_newer": is_newer}
    )


def merge_changed_records(lake: Lake, records: DataFrame) -> DataFrame:
    """Upsert only new and changed activities, so that ``last_updated`` reflects the last value change.

    Returns each activity's ``action``.
    """
    quarantine_records_without_id(lake, records)
    is_change = col("action").isin(*CHANGING_ACTIONS)
    diff = materialize(
        compare_with_stored(
            lake.stg_activities.read(if_missing=STORED_SCHEMA), records
        ).select(
            "activity_id", "action", when(is_change, col("offered")).alias("offered")
        )
    )
    action_counts = dict(diff.groupBy("action").count().collect())
    log.info("activities per action: %s", action_counts)
    if action_counts.keys() & CHANGING_ACTIONS:
        lake.stg_activities.append(diff.filter(is_change).select("offered.*"))
    return diff.select("activity_id", "action")


def _quarantine_empty_files(lake: Lake) -> int:
    if (files := find_empty_files(lake.raw_activities)) is None:
        return 0
    inspected = documents.inspect_activity_files(files)
    return lake.unusable_activity_files.upsert(inspected.select(*RAW_FILES, "reason"))[
        "rows"
    ]


def _merge_parsed_files(lake: Lake, parsed: DataFrame, batch: Batch | None) -> Metrics:
    invalid_files = parsed.dropna(subset="reason").select(*RAW_FILES, "reason")
    without_id = parsed.filter(
        col("element_no").isNotNull() & col("activity_id").isNull()
    ).select(*RAW_FILES, "element_no", lit("no_id").alias("reason"))
    with_id = parsed.dropna(subset="activity_id").withColumnsRenamed(
        {"snapshot_at": "last_updated", "file_id": "sequence_no"}
    )
    latest = latest_per_key(
        with_id,
        ["activity_id"],
        ["last_updated", "sequence_no", "element_no", "athlete_id"],
    )
    checks = [has_schema(STORED_SCHEMA), has_unique_key("activity_id")]
    merge_metrics, invalid_file_metrics, missing_id_metrics = run_concurrently(
        lake.spark,
        lambda: lake.stg_activities.merge(latest.select(*STORED_SCHEMA), checks, batch),
        lambda: lake.unusable_activity_files.upsert(invalid_files, batch),
        lambda: lake.elements_without_id.upsert(without_id, batch),
    )
    return merge_metrics | {
        "unusable_files": invalid_file_metrics["rows"],
        "without_id": missing_id_metrics["rows"],
    }
