"""Activity audits: change detection across full-history snapshots, and data quality checks.

``records_df`` holds raw activity records, one per activity and run; ``staged_df`` holds the silver activities.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from trailhouse.functions.text import NONE, normalize_text
from trailhouse.operators.joins import lookup
from trailhouse.operators.quantiles import exact_percentiles
from trailhouse.operators.timeline import Timeline, max_before
from trailhouse.plans.sports import with_sport_category
from trailhouse.schemas import ACTIVITY_FIELDS

EDITABLE_TEXT_FIELDS = ("name", "sport_type", "gear_id", "start_date_local")
EDITABLE_NUMERIC_FIELDS = (
    "distance",
    "moving_time",
    "total_elevation_gain",
    "average_heartrate",
    "commute",
)

OUTLIER_FACTOR = 3
MIN_ACTIVITIES_FOR_MEDIAN = 10


def get_latest_versions(records_df: DataFrame) -> DataFrame:
    """Return the latest record for each activity, with its record count and number of distinct payloads."""
    valid_df = records_df.filter(col("id").isNotNull())
    variants_df = valid_df.groupBy(*[field.source for field in ACTIVITY_FIELDS]).agg(
        F.max(struct("snapshot_at", "record_no", "athlete_id")).alias("run"),
        F.min("snapshot_at").alias("first_seen_at"),
    )
    version = struct("run", "name", "sport_type", "distance", "gear_id")
    activities_df = variants_df.groupBy("id").agg(
        F.max(version).alias("latest"),
        F.min("first_seen_at").alias("first_seen_at"),
        count("*").alias("variants"),
    )
    # Count separately using only two columns: counting in the aggregation above would shuffle every record's payload.
    counts_df = valid_df.groupBy("id").agg(count_distinct("record_no").alias("records"))
    latest_fields = [
        "run.record_no",
        "run.athlete_id",
        "run.snapshot_at",
        "name",
        "sport_type",
        "distance",
        "gear_id",
    ]
    return (
        activities_df.join(counts_df, "id")
        .select(
            "id",
            *[f"latest.{field}" for field in latest_fields],
            "first_seen_at",
            "records",
            "variants",
        )
        .withColumnsRenamed(
            {"id": "activity_id", "name": "activity_name", "distance": "distance_m"}
        )
    )


def build_change_log(records_df: DataFrame) -> DataFrame:
    """Return one row per field changed between an activity's consecutive snapshots, with its old and new values.

    If a snapshot has several records for an activity, the highest ``record_no`` is used. It sorts first, making it
    the only record with no predecessor in that snapshot, so one ordered scan both deduplicates and compares versions.
    """
    editable_fields = [*EDITABLE_TEXT_FIELDS, *EDITABLE_NUMERIC_FIELDS]
    versions_df = records_df.filter(col("id").isNotNull()).select(
        "id",
        "snapshot_at",
        bitwise_not("record_no").alias("last_first"),
        struct(*editable_fields).alias("fields"),
    )
    timeline = Timeline(versions_df, ["id"], ["snapshot_at", "last_first"])
    version = struct(
        "snapshot_at", bitwise_not("last_first").alias("record_no"), "fields"
    )
    with_previous_df = timeline.scan(
        timeline.thin_out_copies(versions_df), old=max_before(version)
    )
    field_diffs = array(*[_diff_field(field) for field in editable_fields])
    return (
        with_previous_df.filter(
            (col("old.snapshot_at") < col("snapshot_at"))
            & (col("old.fields") != col("fields"))
        )
        .select(
            col("id").alias("activity_id"),
            col("snapshot_at").alias("changed_at"),
            inline(field_diffs),
        )
        .filter(col("field_name").isNotNull())
    )


def find_source_deletions(records_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return staged activities missing from a later full snapshot for their athlete. Upserts never delete them."""
    latest_snapshots_df = records_df.groupBy("athlete_id").agg(
        F.max("snapshot_at").alias("checked_at")
    )
    last_seen_df = records_df.groupBy("athlete_id", col("id").alias("activity_id")).agg(
        F.max("snapshot_at").alias("seen_at")
    )
    return (
        lookup(
            staged_df, latest_snapshots_df, ["athlete_id"], spread_by=["activity_id"]
        )
        .filter(col("last_updated") < col("checked_at"))
        .join(last_seen_df, ["athlete_id", "activity_id"], "left")
        .withColumn("last_seen_at", greatest("last_updated", "seen_at"))
        .filter(col("last_seen_at") < col("checked_at"))
        .select(
            "activity_id", "athlete_id", "start_date_time", "last_seen_at", "checked_at"
        )
    )


def find_speed_outliers(staged_df: DataFrame) -> DataFrame:
    """Return activities whose speed exceeds three times the median for their sport type."""
    is_valid = (
        col("sport_type").isNotNull()
        & (col("distance_m") > 0)
        & (col("moving_time_s") > 0)
    )
    speeds_df = staged_df.filter(is_valid).select(
        "activity_id",
        "athlete_id",
        "sport_type",
        try_divide("distance_m", "moving_time_s").alias("speed_ms"),
    )
    medians_df = exact_percentiles(
        speeds_df, ["sport_type"], "speed_ms", median_speed_ms=50
    )
    medians_df = medians_df.filter(col("values") >= MIN_ACTIVITIES_FOR_MEDIAN)
    return (
        lookup(speeds_df, medians_df, ["sport_type"], spread_by=["activity_id"])
        .filter(col("speed_ms") > OUTLIER_FACTOR * col("median_speed_ms"))
        .select(
            *speeds_df.columns,
            "median_speed_ms",
            try_divide("speed_ms", "median_speed_ms").alias("times_median"),
        )
    )


def compute_category_coverage(
    staged_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Return each sport type's usage and category, with a suggestion for unlisted types that match once normalized."""
    sport_types_df = staged_df.groupBy(
        coalesce("sport_type", lit(NONE)).alias("sport_type")
    ).agg(
        count("*").alias("activities"), count_distinct("athlete_id").alias("athletes")
    )
    suggestions_df = categories_df.groupBy(
        normalize_text("sport_type").alias("spelling")
    ).agg(F.min("sport_category").alias("near"))
    classified_df = with_sport_category(sport_types_df, categories_df).withColumn(
        "spelling", normalize_text("sport_type")
    )
    return lookup(
        classified_df, suggestions_df, ["spelling"], spread_by=["sport_type"]
    ).select(
        "sport_type",
        "sport_category",
        "activities",
        "athletes",
        (col("activities") / staged_df.select(count("*")).scalar()).alias("share"),
        when(~col("is_listed"), col("near")).alias("suggested_category"),
    )


def _diff_field(field: str) -> Column:
    """Return a struct with the field's name and its old and new values, or null if it did not change."""
    old = col("old.fields")[field]
    new = col("fields")[field]
    null_pair = (lit(None), lit(None))
    text_values, numeric_values = (
        ((old, new), null_pair)
        if field in EDITABLE_TEXT_FIELDS
        else (null_pair, (old, new))
    )
    diff = struct(
        lit(field).alias("field_name"),
        *[
            value.cast("string").alias(name)
            for value, name in zip(text_values, ("old_text", "new_text"))
        ],
        *[
            value.cast("double").alias(name)
            for value, name in zip(numeric_values, ("old_number", "new_number"))
        ],
    )
    return when(~old.eqNullSafe(new), diff)
