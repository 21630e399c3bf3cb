"""Temporal operators: SCD Type 2 validity intervals and the as-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from trailhouse.operators.timeline import Timeline, following, previous, sum_before
from trailhouse.sources.scratch import materialize


def validity_intervals(
    snapshots: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Collapse consecutive snapshots with equal ``tracked_cols`` (null-safe) into one SCD Type 2 row per version.

    Snapshots with the same key and time must be exact duplicates. ``valid_to`` is exclusive, and null where
    ``is_current`` is true. ``version_no`` numbers each key's versions from 1.
    """
    timeline = Timeline(snapshots, keys, [time_col])
    state = struct(*tracked_cols)
    states = timeline.thin_out_copies(snapshots.select(*keys, time_col, *tracked_cols))
    with_previous = timeline.scan(states, earlier_state=previous(state))
    changes = with_previous.filter(~state.eqNullSafe(col("earlier_state"))).drop(
        "earlier_state"
    )
    if timeline.is_sliced:
        changes = materialize(changes)
    return timeline.scan(
        changes, valid_to=following(col(time_col)), earlier_versions=sum_before(lit(1))
    ).select(
        *keys,
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        col(time_col).alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        *tracked_cols,
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_at: str,
    state_at: str,
    event_id: str,
) -> DataFrame:
    """Left-join each event to the latest state for its key at or before the event time.

    Both tables are unioned onto one timeline, so an event never matches more than one state. States with the
    same key and time must be exact duplicates.
    """
    state_cols = [column for column in states.columns if column != key]
    can_match = col(key).isNotNull() & col(event_at).isNotNull()
    event_rows = events.filter(can_match).withColumn("_at", col(event_at))
    state_rows = states.select(
        key, col(state_at).alias("_at"), struct(*state_cols).alias("_state")
    ).dropna()

    # State rows have a null event id, so they sort before events with the same timestamp.
    timeline = Timeline(
        event_rows.unionByName(state_rows, allowMissingColumns=True),
        [key],
        ["_at", event_id],
    )
    combined = event_rows.unionByName(
        timeline.thin_out_copies(state_rows), allowMissingColumns=True
    )
    matched = (
        timeline.scan(combined, _found=previous(col("_state")))
        .filter(col("_state").isNull())
        .select(*events.columns, "_found.*")
    )
    return matched.unionByName(events.filter(~can_match), allowMissingColumns=True)
