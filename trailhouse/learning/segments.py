"""Cluster athletes by their mix of sports."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    struct,
    var_pop,
    when,
)

from trailhouse.plans.sports import DEFAULT_CATEGORIES
from trailhouse.sources.scratch import materialize
from trailhouse.sources.tables import Table

SHARE_COLUMNS = {
    f"{category.lower()}_share": category for category in DEFAULT_CATEGORIES
}

# Stop when an iteration reduces the sum of squared errors (SSE) by less than this fraction.
_MIN_IMPROVEMENT = 0.005


def segment_athletes(activities: DataFrame, profiles_table: Table) -> DataFrame:
    """Return each athlete's shares of the five sport categories and ``segment``, and publish the segment profiles.

    Runs k-means initialized from each athlete's main sport, as Spark ML's DataFrame API does not support custom
    initialization. If no athlete has a given main sport, its segment ID is filled by splitting the segment with the
    highest SSE in any one share. No iteration increases the SSE, so the result is no worse than the initial grouping.
    """
    shares = [
        avg((col("sport_category") == name).cast("int")).alias(share)
        for share, name in SHARE_COLUMNS.items()
    ]
    athletes = materialize(
        activities.groupBy("athlete_id").agg(count("*").alias("activities"), *shares)
    )

    sport_mix = array(*SHARE_COLUMNS)
    segmented_df = athletes.withColumn(
        "segment", (array_position(sport_mix, array_max(sport_mix)) - 1).cast("int")
    )
    sse = float("inf")
    while True:
        centroids = compute_segment_profiles(segmented_df).collect()
        prev_sse = sse
        sse = sum(_get_squared_deviations(centroids).values())
        if not centroids or sse >= prev_sse * (1 - _MIN_IMPROVEMENT):
            break
        if len(centroids) < len(SHARE_COLUMNS):
            segmented_df = segmented_df.withColumn(
                "segment", _split_widest_segment(centroids)
            )
        else:
            segmented_df = athletes.withColumn(
                "segment", _find_nearest_segment(centroids)
            )
    profiles_table.publish(compute_segment_profiles(segmented_df))
    return segmented_df


def compute_segment_profiles(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size, mean shares and sums of squared deviations from those means (``*_spread``)."""
    return segmented_df.groupBy("segment").agg(
        count("*").alias("athletes"),
        *[avg(share).alias(share) for share in SHARE_COLUMNS],
        *[
            (count("*") * var_pop(share)).alias(f"{share}_spread")
            for share in SHARE_COLUMNS
        ],
    )


def _get_squared_deviations(centroids: list[Row]) -> dict[tuple[Row, str], float]:
    return {
        (centroid, share): centroid[f"{share}_spread"]
        for centroid in sorted(centroids)
        for share in SHARE_COLUMNS
    }


def _split_widest_segment(centroids: list[Row]) -> Column:
    """Split the (segment, share) with the highest SSE at its mean. Rows below the mean get an unused segment ID."""
    squared_deviations = _get_squared_deviations(centroids)
    split_centroid, share = max(squared_deviations, key=squared_deviations.get)
    unused_id = min(
        set(range(len(SHARE_COLUMNS))) - {centroid.segment for centroid in centroids}
    )
    is_below_mean = (col("segment") == split_centroid.segment) & (
        col(share) < split_centroid[share]
    )
    return when(is_below_mean, unused_id).otherwise(col("segment"))


def _find_nearest_segment(centroids: list[Row]) -> Column:
    distances = [
        struct(
            sum((col(share) - centroid[share]) ** 2 for share in SHARE_COLUMNS).alias(
                "distance"
            ),
            lit(centroid.segment).alias("segment"),
        )
        for centroid in centroids
    ]
    return array_min(array(*distances))["segment"]
