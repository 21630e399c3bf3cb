"""Report layouts built on the semantic model: KPI cards, two matrices and field summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    inline,
    lit,
    struct,
    when,
    year,
)

from trailhouse.functions.sums import exact_sum
from trailhouse.functions.text import ALL, NONE, UNKNOWN
from trailhouse.reporting import Reporting
from trailhouse.semantic.fields import FIELDS
from trailhouse.semantic.measures import (
    CORE_MEASURES,
    build_aggregate_columns,
    subtotal,
    total,
    with_partial_aggregates,
)
from trailhouse.semantic.model import Filters, query
from trailhouse.semantic.star import Star


def cards(star: Star, where: Filters | None = None) -> DataFrame:
    """Return one row per core measure with its value, unit and display text."""
    totals_df = query(
        star, [*CORE_MEASURES, *(f"{name}_text" for name in CORE_MEASURES)], where=where
    )
    card_structs = [
        struct(
            lit(name).alias("measure_name"),
            col(name).cast("double").alias("value"),
            lit(measure.unit).alias("unit"),
            col(f"{name}_text").alias("text"),
        )
        for name, measure in CORE_MEASURES.items()
    ]
    return totals_df.select(inline(array(*card_structs)))


def drill_down_matrix(activities_df: DataFrame, reporting: Reporting) -> DataFrame:
    """Roll up measures by year, sport category and sport type, from the grand total (depth 0) to type (depth 3)."""
    levels = {
        "year": when(
            reporting.covers("activity_date"), year("activity_date").cast("string")
        ).otherwise(UNKNOWN),
        "sport_category": col("sport_category"),
        "sport_type": coalesce("sport_type", lit(NONE)),
    }
    # Rollup duplicates each row once per level, so pre-aggregate to one row per athlete and leaf group.
    subtotals_df = subtotal(
        with_partial_aggregates(activities_df).withColumns(levels),
        [*levels, "athlete_id"],
    )
    rollup_df = subtotals_df.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        *build_aggregate_columns(activities="activities_count"),
        count_distinct("athlete_id").alias("athletes"),
        *build_aggregate_columns(
            distance_km="total_distance",
            avg_distance_km="avg_distance",
            avg_heart_rate="avg_heart_rate",
            speed_kmh="speed",
        ),
    )
    return rollup_df.select("depth", *rollup_df.drop("depth").columns).fillna(
        ALL, list(levels)
    )


def snapshot_matrix(star: Star, where: Filters | None = None) -> DataFrame:
    """Aggregate both facts by snapshot, with subtotals by type. Includes empty snapshots and the unknown member."""
    count_measures = {
        "snapshot_months": "snapshot.snapshot_month_key",
        "activities": "activities_count",
        "gear_states": "wear_states",
    }
    by = ["snapshot.snapshot_type", "snapshot.snapshot_label"]
    snapshots_df = query(
        star,
        {**count_measures, "distance_km": "total_distance"},
        by,
        where,
        include_empty=True,
    )
    rollup_labels = array_compact(
        array("snapshot_label", when(col("snapshot_type") != UNKNOWN, ALL))
    )
    return (
        snapshots_df.withColumn("snapshot_label", explode(rollup_labels))
        .groupBy("snapshot_type", "snapshot_label")
        .agg(
            *[F.sum(name).alias(name) for name in count_measures],
            exact_sum(col("distance_km")).alias("distance_km"),
        )
    )


def field_summaries(activities_df: DataFrame) -> DataFrame:
    """Return the non-null count and either the sum or the distinct count of each visible activity field."""
    null_count = lit(None).cast("bigint")
    null_total = lit(None).cast("double")
    summaries = [
        struct(
            lit(field.column).alias("field_name"),
            lit(field.default_summary).alias("default_summary"),
            count(field.column).alias("filled_rows"),
            (
                null_count
                if field.default_summary == "sum"
                else count_distinct(field.column)
            ).alias("distinct_values"),
            (
                total(field.column) if field.default_summary == "sum" else null_total
            ).alias("total"),
        )
        for field in FIELDS.values()
        if field.table == "activities" and field.is_visible
    ]
    return (
        with_partial_aggregates(activities_df)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
    )
