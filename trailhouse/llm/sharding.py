"""Split an ordered corpus into shards, minimising the size of the largest. Uses DataFrame operations only."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    exists,
    expr,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    zeroifnull,
)

from trailhouse.llm.frames import text_digest, written_steps
from trailhouse.sources.scratch import Materializer, materialize

RECORD_OVERHEAD_BYTES = 8


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus the record framing overhead."""
    return zeroifnull(octet_length("text")).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    size: Column | None = None,
    page_rows: int = 512,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its zero-based, contiguous ``slot`` within that shard.

    Rows are sorted by ``group`` and then ``doc_id``, nulls first, and a group is never split across shards. By default
    rows are grouped by a hash of their text (null counts as empty), which also shuffles the corpus. ``size`` defaults
    to :func:`stored_size`; a size that is null or below 1 counts as 1. Duplicate rows each get their own slot.

    A binary search with a greedy feasibility check finds the minimum capacity at which ``num_shards`` shards hold all
    rows. The shards are then balanced as evenly as that capacity allows. Trailing shards are empty only if no groups
    remain, which can happen when there are few groups or one is many times the average shard size.

    Large groups are distributed across tasks like any other rows. Group boundaries are split into pages of at most
    ``page_rows``, and only pages containing a candidate split point are collected, so driver memory scales with the
    number of shards rather than the number of rows.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    # Row ids are stable once materialised, and break ties between otherwise identical rows.
    row_no = monotonically_increasing_id().alias("row_no")
    sort_key = struct(
        (text_digest() if group is None else group).alias("group"), "doc_id", row_no
    )
    row_size = greatest((stored_size() if size is None else size).cast("long"), lit(1))
    keyed_df = materialize(
        docs.select(
            struct("*").alias("row"), sort_key.alias("place"), row_size.alias("size")
        )
    )
    with written_steps(docs.sparkSession) as materializer:
        offsets_df = materialize(
            _with_global_offsets(keyed_df.drop("row"), materializer)
        )
        boundaries = _Boundaries(materializer(_pages(offsets_df, page_rows)))
        capacity = _find_min_capacity(boundaries, num_shards)
        starts = boundaries.settle(
            lambda: _balanced_starts(boundaries, num_shards, capacity)
        )

    shard = (
        F.size(
            F.filter(_long_array_literal(starts), lambda start: start <= col("start"))
        )
        - 1
    )
    slot = col("rank") - get(
        _long_array_literal(boundaries.ranks[start] for start in starts), "shard"
    )
    assignments_df = offsets_df.withColumn("shard", shard).select(
        "place.row_no", "shard", slot.alias("slot")
    )
    sharded_df = keyed_df.select("place.row_no", "row").join(
        assignments_df.hint("shuffle_hash"), "row_no"
    )
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return sharded_df.select(*passthrough_cols, "shard", "slot")


def _with_global_offsets(df: DataFrame, materializer: Materializer) -> DataFrame:
    """Add the size (``start``) and count (``rank``) of all preceding rows, summed within and then across partitions."""
    partitioned_df = materializer(
        df.repartitionByRange("place").withColumn("range", spark_partition_id())
    )

    def sum_before(value: Column, window: WindowSpec) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    size = col("size")
    global_window = Window.orderBy("range")
    local_window = Window.partitionBy("range").orderBy("place")
    totals_df = partitioned_df.groupBy("range").agg(
        F.sum(size).alias("size"), count("*").alias("rows")
    )
    offsets_df = totals_df.select(
        "range",
        sum_before(size, global_window).alias("start"),
        sum_before(col("rows"), global_window).alias("rank"),
    )
    # Small enough to broadcast: one row per shuffle partition.
    return partitioned_df.join(broadcast(offsets_df), "range").withColumns(
        {
            "start": col("start") + sum_before(size, local_window),
            "rank": col("rank") + sum_before(lit(1), local_window),
        }
    )


def _pages(offsets_df: DataFrame, page_rows: int) -> DataFrame:
    """Build pages of at most ``page_rows`` consecutive groups, with each group's byte range and row range."""
    groups_df = offsets_df.groupBy("place.group").agg(
        F.min("start").alias("start"),
        F.max(col("start") + col("size")).alias("end"),
        F.min("rank").alias("rank"),
        F.max(col("rank") + 1).alias("end_rank"),
    )
    return groups_df.groupBy(expr(f"rank DIV {page_rows}").alias("page")).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max(col("end") - col("start")).alias("largest"),
        collect_list(struct("start", "end", "rank", "end_rank")).alias("groups"),
    )


class _Boundaries:
    """Lazily loaded index of valid split offsets. Any offset in a page not yet fetched is assumed to be valid.

    This assumption can only overestimate feasibility, so most capacities are rejected without a fetch.
    """

    def __init__(self, pages_df: DataFrame):
        self._pages = pages_df
        self.total, self.largest = pages_df.agg(
            zeroifnull(F.max("end")), zeroifnull(F.max("largest"))
        ).first()
        self.ranks = {0: 0}
        self._groups: list[tuple[int, int]] = []
        self._guessed: set[int] = set()

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundary at or before ``offset`` and the nearest at or after it."""
        offset = max(0, min(offset, self.total))
        if offset not in self.ranks:
            index = bisect_right(self._groups, offset, key=lambda group: group[0])
            if index and offset < self._groups[index - 1][1]:
                return self._groups[index - 1]
            self._guessed.add(offset)
        return offset, offset

    def settle(
        self, compute_splits: Callable[[], list[int] | None]
    ) -> list[int] | None:
        """Rerun ``compute_splits`` until it fails or uses only verified offsets. Each fetch verifies at least one."""
        while True:
            self._guessed = set()
            splits = compute_splits()
            if splits is None or not self._guessed:
                return splits
            page_filter = exists(
                _long_array_literal(self._guessed),
                lambda offset: offset.between(col("start"), col("end")),
            )
            fetched_groups = (
                self._pages.filter(page_filter).select(inline("groups")).collect()
            )
            for start, end, rank, end_rank in fetched_groups:
                self.ranks |= {start: rank, end: end_rank}
            self._groups = sorted(
                [*self._groups, *((start, end) for start, end, _, _ in fetched_groups)]
            )


def _find_min_capacity(boundaries: _Boundaries, num_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        return (
            boundaries.settle(lambda: _greedy_ends(boundaries, num_shards, capacity))
            is not None
        )

    # Exponential search from the lower bound keeps candidate capacities, and so their split points, close together.
    low = max(boundaries.largest, -(-boundaries.total // num_shards))
    step = 1
    while not is_feasible(low + step - 1):
        low, step = low + step, 2 * step
    return low + bisect_left(range(low, low + step - 1), True, key=is_feasible)


def _greedy_ends(
    boundaries: _Boundaries, num_shards: int, capacity: int
) -> list[int] | None:
    """Fill the shards greedily and return their end offsets, or None if the groups do not all fit."""
    ends = [0]
    for _ in range(num_shards):
        ends.append(boundaries.around(ends[-1] + capacity)[0])
    return ends[1:] if ends[-1] == boundaries.total else None


def _balanced_starts(
    boundaries: _Boundaries, num_shards: int, capacity: int
) -> list[int]:
    """Return start offsets that give each shard an even share of the remaining data, provided the rest still fits."""
    min_starts = [boundaries.total]
    for _ in range(num_shards - 1):
        min_starts.append(boundaries.around(min_starts[-1] - capacity)[1])
    starts = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        start = starts[-1]
        target = max(
            start + max(1, (boundaries.total - start) // (remaining_shards + 1)),
            min_starts[remaining_shards],
        )
        candidates = [
            split
            for split in boundaries.around(target)
            if start < split <= start + capacity
        ]
        starts.append(
            min(candidates, key=lambda split: abs(split - target), default=start)
        )
    return starts


def _long_array_literal(values: Iterable[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
