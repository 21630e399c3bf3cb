"""Data quality checks that run on raw files before loading."""

import logging
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    map_entries,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)

from trailhouse.functions.json_values import is_absent, json_type, cast_or_null
from trailhouse.operators.joins import union_all
from trailhouse.operators.ranking import latest_per_key
from trailhouse.plans.lake import Lake
from trailhouse.schemas import ACTIVITY_FIELDS, RAW_FILES
from trailhouse.session import run_concurrently
from trailhouse.sources import documents
from trailhouse.sources.scratch import materialize
from trailhouse.sources.sizes import repartition_across_cores
from trailhouse.sources.tables import Metrics, KeyedTable

log = logging.getLogger(__name__)

CHECKED_FIELDS = [field for field in ACTIVITY_FIELDS if field.type != "string"]


def quarantine_files(
    lake: Lake, activity_files: DataFrame, gear_files: DataFrame
) -> dict[str, Metrics]:
    """Copy unusable files to quarantine with a rejection reason. Return usable and unusable counts per file kind."""

    def quarantine(
        files: DataFrame, inspect: Callable[[DataFrame], DataFrame], table: KeyedTable
    ) -> Metrics:
        inspected = inspect(repartition_across_cores(files)).select(
            *RAW_FILES, "reason"
        )
        unusable_count = table.upsert(inspected.filter(col("reason").isNotNull()))[
            "rows"
        ]
        return {"usable": files.count() - unusable_count, "unusable": unusable_count}

    activity_metrics, gear_metrics = run_concurrently(
        lake.spark,
        lambda: quarantine(
            activity_files,
            documents.inspect_activity_files,
            lake.unusable_activity_files,
        ),
        lambda: quarantine(
            gear_files, documents.inspect_gear_files, lake.unusable_gear_files
        ),
    )
    log.info("activity files: %s; gear files: %s", activity_metrics, gear_metrics)
    return {"activity": activity_metrics, "gear": gear_metrics}


def read_quarantined_files(lake: Lake) -> DataFrame:
    """Return the union of the quarantined activity and gear files."""
    tables = {
        "activity": lake.unusable_activity_files,
        "gear": lake.unusable_gear_files,
    }
    return union_all(
        [
            table.read().select(lit(kind).alias("kind"), "*")
            for kind, table in tables.items()
        ]
    )


def rejected_values(activity_files: DataFrame) -> DataFrame:
    """Return every value that fails to cast and every missing id, with its JSON type and raw text."""
    element_keys = ["file_id", "element_no"]
    field_name = col("field_name")
    value = col("value")
    names_by_type = defaultdict(list)
    for field in CHECKED_FIELDS:
        names_by_type[field.type].append(field.source)
    cast_failures = [
        when(field_name.isin(names), cast_or_null(value, dtype).isNull())
        for dtype, names in names_by_type.items()
    ]
    return (
        _parse_activity_elements(activity_files, documents.object_of(CHECKED_FIELDS))
        .select(*element_keys, "element.*")
        .unpivot(element_keys, None, "field_name", "value")
        .filter(
            when(is_absent(value), field_name == "id").otherwise(
                coalesce(*cast_failures)
            )
        )
        .select(
            *element_keys,
            field_name,
            json_type(value).alias("json_type"),
            to_json(value).alias("raw_value")
        )
    )


def publish_rejected_values(lake: Lake, activity_files: DataFrame) -> Metrics:
    """Publish :func:`rejected_values` and return the rejection count per field."""
    field_counts = {
        field.source: count_if(col("field_name") == field.source)
        for field in CHECKED_FIELDS
    }
    return lake.rejected_values.publish(
        rejected_values(activity_files), figures=field_counts
    )


def detect_schema_drift(activity_files: DataFrame) -> DataFrame:
    """List each observed top-level field and JSON type, whether the field is declared, and when it was seen."""
    elements = _parse_activity_elements(activity_files, documents.ANY_OBJECT)
    fields = transform(
        map_entries("element"),
        lambda entry: struct(
            entry["key"].alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )
    is_declared = col("field_name").isin([field.source for field in ACTIVITY_FIELDS])
    return (
        elements.select("file_id", "snapshot_at", inline(array_distinct(fields)))
        .groupBy("field_name", "json_type", is_declared.alias("declared"))
        .agg(
            count("*").alias("elements"),
            count_distinct("file_id").alias("files"),
            F.min("snapshot_at").alias("first_seen_at"),
            F.max("snapshot_at").alias("last_seen_at"),
        )
    )


def retention_manifest(activity_files: DataFrame) -> DataFrame:
    """Return each file's retention ``status`` and counts of elements loaded into silver, superseded or rejected."""
    inspected = documents.inspect_activity_files(
        repartition_across_cores(activity_files),
        documents.object_of(ACTIVITY_FIELDS[:1]),
    )
    file_keys = ["file_id", "athlete_id"]
    is_usable = col("reason").isNull()
    exploded = posexplode_outer(when(is_usable, col("document"))).alias(
        "index", "element"
    )
    elements = inspected.select(
        *file_keys, "snapshot_at", is_usable.alias("is_usable"), exploded
    )
    elements = materialize(
        elements.withColumn(
            "activity_id", cast_or_null(col("element.id"), "bigint")
        ).drop("element")
    )

    latest_elements = latest_per_key(
        elements.dropna(subset="activity_id"),
        ["activity_id"],
        ["snapshot_at", "file_id"],
    )
    by_file = union_all(
        [elements, latest_elements.select(*file_keys, lit(True).alias("wins"))]
    ).groupBy(*file_keys)
    latest_count = count("wins")
    return by_file.agg(
        when(~bool_or("is_usable"), "unusable")
        .when(latest_count > 0, "needed")
        .otherwise("redundant")
        .alias("status"),
        latest_count.alias("winning_elements"),
        (count("activity_id") - latest_count).alias("superseded_elements"),
        (count("index") - count("activity_id")).alias("rejected_elements"),
    )


def publish_retention_manifest(lake: Lake, activity_files: DataFrame) -> Metrics:
    """Publish the :func:`retention_manifest` and return the number of files per status."""
    status_counts = {
        status: count_if(col("status") == status)
        for status in ("needed", "redundant", "unusable")
    }
    return lake.retention_manifest.publish(
        retention_manifest(activity_files), figures=status_counts
    )


def _parse_activity_elements(
    activity_files: DataFrame, schema: documents.JsonSchema
) -> DataFrame:
    return documents.explode_activity_elements(
        documents.inspect_activity_files(
            repartition_across_cores(activity_files), schema
        )
    )
