"""Detect near-duplicate activities recorded by multiple devices: different ids, similar start time and distance.

To avoid pairwise comparison, activities are binned into a grid by start time (slot) and log distance (band).
Cells are small enough that all activities within one match each other. One ordered scan per cell then finds
the matches between neighbouring cells. The work is linear even if millions of activities share a cell.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    log,
    pmod,
    struct,
    when,
)

from trailhouse.functions.dates import epoch_micros
from trailhouse.operators.components import connected_components
from trailhouse.operators.joins import flag_members, lookup, union_all
from trailhouse.operators.timeline import Timeline, max_before, min_before
from trailhouse.sources.scratch import materialize

MAX_START_GAP_MICROS = 120_000_000
MIN_DISTANCE_RATIO = 0.98

# Slightly narrower than the ratio allows, so floating-point error cannot put non-matching distances in one band.
_BAND_WIDTH = -0.99 * math.log(MIN_DISTANCE_RATIO)
# The (slot, band) offsets of cells that may contain a match. Searching only forward finds each match once.
_FORWARD_CELL_OFFSETS = [(0, 1), (0, 2), (1, -2), (1, -1), (1, 0), (1, 1), (1, 2)]
_SPORT_KEYS = ["athlete_id", "sport_type"]
_CELL_KEYS = [*_SPORT_KEYS, "slot", "band"]


def find_duplicate_groups(staged_df: DataFrame) -> DataFrame:
    """Return activities that match directly or transitively, with their group's smallest activity id and size.

    Two activities with the same athlete and sport type match if they start within two minutes of each other and
    the shorter distance is at least 98% of the longer.
    """
    candidates_df = materialize(
        _with_cell_ids(
            materialize(_drop_isolated_points(_assign_grid_cells(staged_df)))
        )
    )
    components_df = connected_components(_find_linked_cells(candidates_df)).toDF(
        "cell_id", "component"
    )
    grouped_df = lookup(
        candidates_df, components_df, ["cell_id"], spread_by=["activity_id"]
    ).select(
        "activity_id", "athlete_id", coalesce("component", "cell_id").alias("group_id")
    )
    group_sizes_df = grouped_df.groupBy("group_id").agg(count("*").alias("group_size"))
    return (
        lookup(grouped_df, group_sizes_df, ["group_id"], spread_by=["activity_id"])
        .filter(col("group_size") > 1)
        .select(
            *grouped_df.columns,
            "group_size",
            (col("activity_id") == col("group_id")).alias("is_kept"),
        )
    )


def _assign_grid_cells(staged_df: DataFrame) -> DataFrame:
    valid_df = staged_df.dropna(subset=["start_date_time", "sport_type"]).filter(
        col("distance_m") > 0
    )
    points_df = valid_df.select(
        "activity_id",
        *_SPORT_KEYS,
        "distance_m",
        epoch_micros(col("start_date_time")).alias("at"),
    )
    slot_start = col("at") - pmod("at", lit(MAX_START_GAP_MICROS))
    return points_df.withColumns(
        {
            "slot": call_function("div", slot_start, lit(MAX_START_GAP_MICROS)),
            "band": floor(log("distance_m") / _BAND_WIDTH),
        }
    )


def _drop_isolated_points(points_df: DataFrame) -> DataFrame:
    """Filter out activities with no other candidate in the same or an adjacent time slot (the common case)."""
    slot = col("slot")
    candidate_slots_df = (
        points_df.select(*_SPORT_KEYS, explode(array(slot - 1, slot)).alias("slot"))
        .groupBy(*_SPORT_KEYS, "slot")
        .count()
        .filter(col("count") > 1)
        .select(*_SPORT_KEYS, explode(array(slot, slot + 1)).alias("slot"))
        .distinct()
    )
    return (
        flag_members(
            points_df, candidate_slots_df, "crowded", spread_by=["activity_id"]
        )
        .filter("crowded")
        .drop("crowded")
    )


def _with_cell_ids(points_df: DataFrame) -> DataFrame:
    """Add ``cell_id`` (the cell's smallest activity id) and ``cells_ahead`` (up to seven occupied forward cell ids)."""
    cells_df = points_df.groupBy(*_CELL_KEYS).agg(F.min("activity_id").alias("cell_id"))
    slot = col("slot")
    band = col("band")
    offsets = [(0, 0), *_FORWARD_CELL_OFFSETS]
    origin_cells = [
        struct(
            (slot - slot_offset).alias("slot"),
            (band - band_offset).alias("band"),
            lit(i).alias("step"),
        )
        for i, (slot_offset, band_offset) in enumerate(offsets)
    ]
    cell_id, *neighbour_ids = [
        F.max(when(col("step") == i, col("cell_id"))) for i in range(len(offsets))
    ]
    adjacency_df = (
        cells_df.select(*_SPORT_KEYS, "cell_id", inline(array(*origin_cells)))
        .groupBy(*_CELL_KEYS)
        .agg(
            cell_id.alias("cell_id"),
            array_compact(array(*neighbour_ids)).alias("cells_ahead"),
        )
        .filter(col("cell_id").isNotNull())
    )
    return lookup(points_df, adjacency_df, _CELL_KEYS, spread_by=["activity_id"])


def _find_linked_cells(candidates_df: DataFrame) -> DataFrame:
    """Return the edges between cells that contain matching activities.

    Each activity probes its forward neighbour cells for their running minimum and maximum distance as of its
    start time plus the maximum gap. If any activity in the cell matches it, one of those two extremes does.
    """
    members_df = candidates_df.select(
        "cell_id", "at", "activity_id", col("distance_m").alias("resident_m")
    )
    probes_df = candidates_df.select(
        explode("cells_ahead").alias("cell_id"),
        (col("at") + MAX_START_GAP_MICROS).alias("at"),
        "activity_id",
        col("cell_id").alias("home"),
        "distance_m",
    )
    # Member rows have a null `home`, so they sort before probe rows with the same timestamp.
    events_df = union_all([members_df, probes_df])
    running_bounds_df = Timeline(
        events_df, ["cell_id"], ["at", "home", "activity_id"]
    ).scan(
        events_df,
        shortest=min_before(col("resident_m")),
        longest=max_before(col("resident_m")),
    )
    distance = col("distance_m")
    min_distance = col("shortest")
    max_distance = col("longest")
    is_match = (distance >= MIN_DISTANCE_RATIO * min_distance) & (
        max_distance >= MIN_DISTANCE_RATIO * distance
    )
    return running_bounds_df.filter(is_match).select(
        col("home").alias("node"), col("cell_id").alias("neighbour")
    )
