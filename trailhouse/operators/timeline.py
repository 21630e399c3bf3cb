"""Skew-tolerant ordered window functions.

``Window.partitionBy(key).orderBy(time)`` sends all rows of a key to one task. A :class:`Timeline` splits skewed
keys into ordered slices, evaluates the window within each slice, and joins each slice to a one-row summary
of the others. Non-skewed keys form a single slice, and without any skew the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from trailhouse.operators.skew import find_skewed_keys, key_hash

Aggregate = Callable[[Column], Column]
Merge = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    ``over`` applies the function to a value in an ordered window. ``summary`` aggregates a slice's values and sort
    keys into one value, and ``over`` is also applied to those summaries. ``merge`` combines the result within
    the row's slice with the result across slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Merge


def previous(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value among the preceding rows."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
        merge=coalesce,
    )


def following(value: Column) -> SlicedWindowFunction:
    """Return the next row's value, like ``F.lead``. The value must never be null."""
    return SlicedWindowFunction(
        value, lambda column, window: lead(column).over(window), min_by, coalesce
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Return the maximum over the preceding rows."""
    return _sliced_aggregate(value, F.max, _preceding_frame, greatest)


def min_before(value: Column) -> SlicedWindowFunction:
    """Return the minimum over the preceding rows."""
    return _sliced_aggregate(value, F.min, _preceding_frame, least)


def sum_before(value: Column) -> SlicedWindowFunction:
    """Return the sum over the preceding rows, or 0 if there are none."""
    return _sliced_aggregate(
        value,
        F.sum,
        _preceding_frame,
        lambda within, across: zeroifnull(within) + zeroifnull(across),
    )


def overall(aggregate: Aggregate, value: Column) -> SlicedWindowFunction:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` over all rows of the key."""
    return _sliced_aggregate(
        value,
        aggregate,
        _unbounded_frame,
        lambda within, across: coalesce(across, within),
    )


class Timeline:
    """A skew-tolerant window partitioned by ``keys`` and sorted by ``order_by`` ascending, nulls first.

    ``like`` is sampled to find split points for skewed keys. It only needs roughly the same distribution as the
    rows scanned later, so pass the cheapest such DataFrame, for example the input before deduplication.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order_by)
        self._heavy = find_skewed_keys(like, keys, order_by)

    @property
    def is_sliced(self) -> bool:
        """Whether any key is skewed. If so, a scan reads its input twice: for the summaries and for the window."""
        return self._heavy is not None

    def scan(self, rows: DataFrame, **window_funcs: SlicedWindowFunction) -> DataFrame:
        """Add one column per named window function. The order of tied rows within a key is nondeterministic."""
        with_values = rows.withColumns(
            {f"_value_{name}": func.value for name, func in window_funcs.items()}
        )
        if self._heavy:
            with_values = self._with_other_slices(
                self._with_slice(with_values), window_funcs
            )
            window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        else:
            with_values = with_values.withColumns(
                {f"_across_{name}": lit(None) for name in window_funcs}
            )
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
        within_cols = {
            f"_within_{name}": func.over(col(f"_value_{name}"), window)
            for name, func in window_funcs.items()
        }
        merged_cols = [
            func.merge(col(f"_within_{name}"), col(f"_across_{name}")).alias(name)
            for name, func in window_funcs.items()
        ]
        return with_values.withColumns(within_cols).select(*rows.columns, *merged_cols)

    def thin_out_copies(self, rows: DataFrame) -> DataFrame:
        """Drop duplicates only if they would overload a slice. Use for scans whose result duplicates do not affect."""
        return rows.distinct() if self._heavy and self._heavy.has_heavy_ties else rows

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of the key's split points that sort before the row."""
        with_sort_key = rows.withColumns(
            {"_key_hash": key_hash(self.keys), "_place": struct(*self.order)}
        )
        sliced = with_sort_key.join(
            broadcast(self._heavy.cuts), "_key_hash", "left"
        ).withColumn("_slice", lit(0))
        # Binary search with one projection per step, since a higher-order function would disable whole-stage codegen.
        for bit in reversed(range(self._heavy.most_cuts.bit_length())):
            candidate_slice = col("_slice") + 2**bit
            is_after_split = get("_cuts", candidate_slice - 1) < col("_place")
            sliced = sliced.withColumn(
                "_slice", when(is_after_split, candidate_slice).otherwise(col("_slice"))
            )
        return sliced

    def _with_other_slices(
        self, sliced: DataFrame, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        slice_id = struct(*self.keys, "_slice").alias("_slice_id")
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        summaries = [
            func.summary(col(f"_value_{name}"), col("_place")).alias(name)
            for name, func in window_funcs.items()
        ]
        across_cols = [
            func.over(col(name), window).alias(f"_across_{name}")
            for name, func in window_funcs.items()
        ]
        per_slice = (
            sliced.filter(key_hash(self.keys).isin(self._heavy.hashes))
            .groupBy(*self.keys, "_slice")
            .agg(*summaries)
            .select(slice_id, *across_cols)
        )
        # Safe to broadcast: one row per slice of a skewed key, at most two per split point, so about the task count.
        return sliced.select("*", slice_id).join(
            broadcast(per_slice), "_slice_id", "left"
        )


def _sliced_aggregate(
    value: Column,
    aggregate: Aggregate,
    frame: Callable[[WindowSpec], WindowSpec],
    merge: Merge,
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value,
        over=lambda column, window: aggregate(column).over(frame(window)),
        summary=lambda column, _: aggregate(column),
        merge=merge,
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
