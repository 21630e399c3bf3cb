"""Incremental updates to the month-partitioned activity fact table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from trailhouse.functions.dates import month_key
from trailhouse.functions.sums import exact_sum
from trailhouse.plans import gold, silver_activities
from trailhouse.plans.lake import Lake
from trailhouse.schemas import FCT_ACTIVITIES
from trailhouse.session import run_concurrently
from trailhouse.sources.checks import raise_on_violations
from trailhouse.sources.scratch import materialize, materialize_if_large


def sync_fact_from_silver(
    lake: Lake, categories: DataFrame, reporting_month: int
) -> int:
    """Sync the fact table to match a full rebuild from silver, shuffling and writing only the months that differ.

    Partitions are compared by checksum, which covers changes to silver by any writer, changes to the rules or the
    reporting month, and interrupted runs. If the table is missing or its schema differs, it is published in full.
    Returns the fact table's row count.
    """
    staged = silver_activities.read_activities(lake)
    fact = lake.fct_activities
    if fact.version().schema != FCT_ACTIVITIES:
        return gold.publish_activity_fact(lake, staged, categories, reporting_month)[
            "rows"
        ]
    rebuilt = gold.activity_fact(staged, categories, reporting_month)
    expected, stored = run_concurrently(
        lake.spark, lambda: _month_digests(rebuilt), lambda: _month_digests(fact.read())
    )
    if months := {month for month, _ in expected.items() ^ stored.items()}:
        fact.replace_partitions(rebuilt.filter(_in_months(months)), months)
    elif fact.database:
        fact.serve()
    return sum(row_count for row_count, _ in expected.values())


def apply_records(
    lake: Lake, records: DataFrame, categories: DataFrame, reporting_month: int
) -> DataFrame:
    """Upsert raw records into silver and rewrite only the fact partitions with changed activities.

    The stored fact table must already be at ``reporting_month``. It is updated before silver, so if a run fails
    between the two writes, a retry detects the same changes. Returns a change summary with one row per month, using
    month key 0 for undated activities.
    """
    upserts = materialize(_find_newer_versions(lake, records))
    changed = upserts.filter(col("action") != "unchanged")
    month_changes = changed.select(explode("months").alias("snapshot_month_key"))
    months = [row.snapshot_month_key for row in month_changes.distinct().collect()]

    before = lake.fct_activities.read()
    if months:
        changed_ids = materialize_if_large(changed.select("activity_id"))
        unchanged = before.filter(_in_months(months)).join(
            changed_ids, "activity_id", "left_anti"
        )
        lake.fct_activities.replace_partitions(
            gold.activity_fact(changed, categories, reporting_month), months, unchanged
        )
        _refresh_snapshot_dimension(lake)
    silver_activities.quarantine_records_without_id(lake, records)
    if not upserts.isEmpty():
        lake.stg_activities.append(upserts.select(*silver_activities.STORED_SCHEMA))
    return _month_report(before, lake.fct_activities.read(), month_changes)


def roll_over(lake: Lake, from_month: int, to_month: int) -> DataFrame:
    """Roll the fact table over to another reporting month (yyyyMM) and return the old-to-new key mapping.

    Only the partitions between the two months are rewritten. Fails if the stored snapshot types imply a reporting
    month outside that range.
    """
    start_month, end_month = sorted((from_month, to_month))
    if not all(
        key > 100_000 and 1 <= key % 100 <= 12 for key in (start_month, end_month)
    ):
        raise ValueError(
            f"months are written as yyyyMM, unlike {from_month} or {to_month}"
        )
    fact = lake.fct_activities.read()
    month = col("snapshot_month_key")
    snapshot_type = col("snapshot_type")
    is_invalid = ((month < start_month) & (snapshot_type == gold.CURRENT)) | (
        (month >= end_month) & (snapshot_type == gold.HISTORICAL)
    )
    raise_on_violations(
        fact.filter(is_invalid).select("snapshot_id").distinct(),
        f"the fact does not stand at {from_month}",
    )

    in_range = fact.filter((month >= start_month) & (month < end_month))
    old_keys = {
        "old_snapshot_id": col("snapshot_id"),
        "old_activity_key": col("snapshot_activity_key"),
    }
    retagged = gold.with_activity_snapshot(in_range.withColumns(old_keys), to_month)
    # The snapshot type depends only on the month, so either every row in a partition changes or none does.
    changed = retagged.filter(col("snapshot_id") != col("old_snapshot_id"))
    months = [
        row.snapshot_month_key for row in changed.select(month).distinct().collect()
    ]
    if months:
        lake.fct_activities.replace_partitions(changed.select(*FCT_ACTIVITIES), months)
    _refresh_snapshot_dimension(lake)
    if lake.dim_calendar.exists():
        calendar = lake.dim_calendar.read()
        lake.dim_calendar.publish(
            calendar.withColumn("is_current_month", col("month_key") == to_month)
        )
    return changed.select(
        "activity_id",
        "old_snapshot_id",
        col("snapshot_id").alias("new_snapshot_id"),
        "old_activity_key",
        col("snapshot_activity_key").alias("new_activity_key"),
    )


def _in_months(months: Iterable[int | None]) -> Column:
    return zeroifnull("snapshot_month_key").isin([month or 0 for month in months])


def _month_digests(fact: DataFrame) -> dict[int | None, tuple[int, int]]:
    """Collect each month's row count and order-independent 64-bit hash. The calendar bounds the result size."""
    # xxhash64 skips nulls, so include null flags to detect a value shifting into an adjacent column.
    row_hash = xxhash64(*FCT_ACTIVITIES, *map(isnull, FCT_ACTIVITIES))
    digests = fact.groupBy("snapshot_month_key").agg(count("*"), bit_xor(row_hash))
    return {
        month: (row_count, digest) for month, row_count, digest in digests.collect()
    }


def _find_newer_versions(lake: Lake, records: DataFrame) -> DataFrame:
    """Return the versions to upsert into silver, each with its ``action`` and its old and new ``months``.

    Includes unchanged activities from a later run, which advance ``last_updated`` without affecting the fact table.
    """
    incoming_ids = materialize_if_large(
        records.select(col("id").alias("activity_id")).distinct()
    )
    stored = lake.stg_activities.read_keys(
        incoming_ids, if_missing=silver_activities.STORED_SCHEMA
    )
    new_month = month_key("offered.start_date_time")
    old_month = when(col("stored").isNull(), new_month).otherwise(
        month_key("stored.start_date_time")
    )
    return (
        silver_activities.compare_with_stored(stored, records)
        .filter("is_newer")
        .select(
            "offered.*",
            "action",
            array_distinct(array(old_month, new_month)).alias("months"),
        )
    )


def _refresh_snapshot_dimension(lake: Lake) -> None:
    if lake.dim_snapshot.exists():
        gold.publish_snapshot_dimension(lake)


def _month_report(
    before: DataFrame, after: DataFrame, month_changes: DataFrame
) -> DataFrame:
    combined = (
        after.select("snapshot_month_key", "distance_km", lit("after").alias("kind"))
        .unionByName(
            before.select("snapshot_month_key", lit("before").alias("kind")),
            allowMissingColumns=True,
        )
        .unionByName(
            month_changes.withColumn("kind", lit("changed")), allowMissingColumns=True
        )
    )
    kind = col("kind")
    return combined.groupBy(zeroifnull("snapshot_month_key").alias("month_key")).agg(
        count_if(kind == "before").alias("rows_before"),
        count_if(kind == "after").alias("rows_after"),
        count_if(kind == "changed").alias("changed_activities"),
        bool_or(kind == "changed").alias("rewritten"),
        exact_sum(col("distance_km")).alias("distance_km"),
    )
