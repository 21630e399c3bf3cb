"""Tests comparing operators with brute-force results on skewed data, where one key holds half the rows."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from tests.support import (
    assert_same_rows,
    measure_result_bytes,
    create_df,
    get_physical_plan,
)
from trailhouse.functions.dates import epoch_days
from trailhouse.operators import timeline
from trailhouse.operators.components import connected_components
from trailhouse.operators.history import as_of_join, validity_intervals
from trailhouse.operators.joins import flag_members, lookup, filter_to_matching_days
from trailhouse.operators.quantiles import exact_percentiles
from trailhouse.operators.ranking import flag_latest, top_per_key
from trailhouse.operators.series import decaying_averages, range_sums
from trailhouse.operators.skew import find_skewed_keys
from trailhouse.session import settings
from trailhouse.sources.scratch import materialize
from trailhouse.sources.sizes import SMALL_TABLE_BYTES_SETTING, is_small

SCHEMA = {"key": "string", "step": "bigint", "value": "bigint"}

_rng = random.Random(1)
ROWS = [
    (
        _rng.choice(["hot"] * 4 + ["a", "b", "", None]),
        step,
        _rng.choice([None, -3, 1, 1, 2, step]),
    )
    for step in range(300)
]
ROWS_BY_KEY = {
    key: [row for row in ROWS if row[0] == key] for key in {row[0] for row in ROWS}
}


@pytest.fixture
def rows(spark):
    return create_df(spark, SCHEMA, random.Random(2).sample(ROWS, len(ROWS)))


def test_lookup_neither_drops_nor_duplicates_rows(spark, rows, at_both_sizes):
    names = {"hot": "Hot", "a": None, "unused": "Unused"}
    lookup_df = create_df(
        spark,
        {"key": "string", "name": "string"},
        [*names.items(), (None, "Null matches nothing")],
    )
    assert_same_rows(
        lookup(rows, lookup_df, ["key"], ["step"]),
        [(*row, names.get(row[0])) for row in ROWS],
    )


def test_lookup_matches_skewed_keys_of_narrower_type(spark, rows, as_if_large):
    flagged_df = flag_members(
        rows, create_df(spark, {"value": "int"}, [(1,), (2,)]), "is_member", ["step"]
    )
    assert_same_rows(flagged_df, [(*row, row[2] in (1, 2)) for row in ROWS])


def test_lookup_broadcasts_only_small_tables(spark):
    facts_df = spark.range(200_000).withColumn("key", col("id") % 10)
    small_df = facts_df.groupBy("key").count()
    large_df = facts_df.select(col("id").alias("key"), F.hash("id").alias("count"))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            SMALL_TABLE_BYTES_SETTING: "100000",
        },
    ):
        assert not is_small(small_df)
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup(facts_df, small_df, ["key"], ["id"])
        )
        assert "Broadcast" not in get_physical_plan(
            lookup(facts_df, large_df, ["key"], ["id"])
        )


@pytest.mark.parametrize("operator", ["lookup", "timeline"])
def test_skewed_key_is_spread_across_partitions(spark, as_if_large, operator):
    facts_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        if operator == "lookup":
            result_df = lookup(
                facts_df,
                facts_df.groupBy("key").agg(F.count("*").alias("found")),
                ["key"],
                ["id"],
            )
        else:
            result_df = timeline.Timeline(facts_df, ["key"], ["id"]).scan(
                facts_df, found=timeline.sum_before(lit(1))
            )
        skewed_df = result_df.select(
            "key", "found", spark_partition_id().alias("task")
        ).filter(col("key") == -1)
        partition_counts = [
            count
            for _, count in skewed_df.groupBy("task").agg(F.count("found")).collect()
        ]
    assert sum(partition_counts) == 10_000
    assert max(partition_counts) < 5_000


def test_filter_to_matching_days_pushes_down_predicate_and_handles_early_dates(spark):
    days = [(date(999, 1, 1),), (date(1582, 10, 10),), (date(2026, 2, 1),), (None,)]
    source_df, filter_df = (
        materialize(
            create_df(spark, {"date": "date"}, rows).withColumn(
                "day", epoch_days("date")
            )
        )
        for rows in ([*days, (date(2026, 2, 2),)], days)
    )
    matched_df = filter_to_matching_days(source_df, filter_df, "day")
    assert_same_rows(matched_df.select("date"), days[:3])
    assert "PushedFilters: [In(day" in get_physical_plan(matched_df)
    assert filter_to_matching_days(source_df, source_df.limit(0), "day").isEmpty()


def test_uniformly_distributed_keys_are_not_skewed(spark, as_if_large):
    assert find_skewed_keys(spark.range(10_000), ["id"]) is None


@pytest.mark.parametrize("k", [1, 3, 2000])
def test_top_per_key(rows, k):
    expected = [
        (*row, rank)
        for key_rows in ROWS_BY_KEY.values()
        for rank, row in enumerate(key_rows[::-1][:k], 1)
    ]
    assert_same_rows(top_per_key(rows, ["key"], [desc("step")], k), expected)


def test_top_per_key_limits_each_key_before_shuffle(rows):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_per_key(rows, ["key"], [desc("step")], 3)
    )


def test_top_per_key_rejects_k_below_one(rows):
    with pytest.raises(ValueError, match="at least 1"):
        top_per_key(rows, ["key"], [desc("step")], 0)


def test_flag_latest_marks_one_row_per_key(rows):
    expected = [
        (*row, row == key_rows[-1])
        for key_rows in ROWS_BY_KEY.values()
        for row in key_rows
    ]
    assert_same_rows(flag_latest(rows, ["key"], ["step"], "is_latest"), expected)


def test_flag_latest_driver_result_size_does_not_scale_with_key_count(spark):
    def measure_collected_bytes(num_keys: int) -> int:
        source_df = materialize(
            spark.range(2 * num_keys).withColumn(
                "key", format_string("g%d", col("id") % num_keys)
            )
        )
        counts_df = (
            flag_latest(source_df, ["key"], ["id"], "is_latest")
            .groupBy("is_latest")
            .agg(F.count("*"), F.min("id"))
        )
        return measure_result_bytes(
            spark,
            lambda: assert_same_rows(
                counts_df, [(False, num_keys, 0), (True, num_keys, num_keys)]
            ),
        )

    assert measure_collected_bytes(200_000) - measure_collected_bytes(40) < 500_000


def test_timeline_carries_values_across_slices(rows, at_both_sizes):
    value = col("value")
    scanned_df = timeline.Timeline(rows, ["key"], ["step"]).scan(
        rows,
        previous=timeline.previous(value),
        next_step=timeline.following(col("step")),
        least=timeline.min_before(value),
        greatest=timeline.max_before(value),
        so_far=timeline.sum_before(value),
        total=timeline.overall(F.sum, value),
    )
    expected = []
    for key_rows in ROWS_BY_KEY.values():
        total = sum(row[2] or 0 for row in key_rows)
        preceding = []
        for row, next_step in zip(
            key_rows, [*(step for _, step, _ in key_rows[1:]), None]
        ):
            min_max = (min(preceding), max(preceding)) if preceding else (None, None)
            expected.append(
                (
                    *row,
                    preceding[-1] if preceding else None,
                    next_step,
                    *min_max,
                    sum(preceding),
                    total,
                )
            )
            if row[2] is not None:
                preceding.append(row[2])
    assert_same_rows(scanned_df, expected)


def test_validity_intervals_ignore_duplicate_snapshots(spark, at_both_sizes):
    expected = []
    for key, key_rows in ROWS_BY_KEY.items():
        change_rows = [
            next(group) for _, group in groupby(key_rows, key=lambda row: row[2])
        ]
        ends = [*(step for _, step, _ in change_rows[1:]), None]
        for version, ((_, start, value), end) in enumerate(zip(change_rows, ends), 1):
            expected.append((key, version, start, end, end is None, value))
    snapshots_df = create_df(spark, SCHEMA, ROWS + [ROWS[150]] * 200)
    assert_same_rows(
        validity_intervals(snapshots_df, ["key"], "step", ["value"]), expected
    )


def test_as_of_join_matches_latest_state_at_or_before_event_time(
    spark, rows, at_both_sizes
):
    rng = random.Random(3)
    events = [
        (
            n,
            rng.choice([*ROWS_BY_KEY, "hot", "new"]),
            rng.choice([None, *range(-5, 310)]),
        )
        for n in range(400)
    ]
    expected = []
    for event_id, key, event_time in events:
        states = [
            row
            for row in ROWS_BY_KEY.get(key, [])
            if None not in (key, event_time) and row[1] <= event_time
        ]
        expected.append(
            (event_id, key, event_time, *(states[-1][1:] if states else (None, None)))
        )
    events_df = create_df(
        spark, {"id": "bigint", "key": "string", "moment": "bigint"}, events
    )
    assert_same_rows(
        as_of_join(events_df, rows.union(rows), "key", "moment", "step", "id"), expected
    )


def test_exact_percentiles(rows, at_both_sizes):
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    expected = []
    for key, key_rows in ROWS_BY_KEY.items():
        values = sorted(value for _, _, value in key_rows if value is not None)
        expected.append(
            (
                key,
                len(values),
                *(
                    values[math.ceil(p * len(values) / 100) - 1]
                    for p in percentiles.values()
                ),
            )
        )
    assert_same_rows(exact_percentiles(rows, ["key"], "value", **percentiles), expected)


def test_range_sums(spark, rows, at_both_sizes):
    rng = random.Random(4)
    keys = ["hot", "hot", "a", "new"]
    ranges = [
        (i // 2, rng.choice(keys), *rng.choices(range(-5, 310), k=2))
        for i in range(300)
    ]
    expected = defaultdict(int)
    for range_id, key, start, stop in ranges:
        if start < stop:
            expected[range_id] += sum(
                value or 0
                for _, step, value in ROWS_BY_KEY.get(key, [])
                if start <= step < stop
            )
    ranges_df = create_df(
        spark,
        {"id": "bigint", "key": "string", "start": "bigint", "stop": "bigint"},
        ranges,
    )
    points_df = rows.withColumnRenamed("step", "position")
    assert_same_rows(
        range_sums(points_df, ranges_df, ["key"], "id", ["value"]), expected.items()
    )


@pytest.mark.parametrize(("long", "short"), [(42, 7), (365, 2)])
def test_decaying_averages_match_recurrence_over_decades(spark, long, short):
    rng = random.Random(5)
    slow, fast, expected = 0.0, 0.0, []
    for offset in range(15_000):
        load = rng.uniform(1, 600) if rng.random() < 0.05 else 0.0
        slow = slow + (load - slow) / long
        fast = fast + (load - fast) / short
        if load:
            expected.append((1, date(1960, 1, 1) + timedelta(offset), load, slow, fast))
    daily_df = create_df(
        spark,
        {"key": "int", "day": "date", "load": "double"},
        [row[:3] for row in expected],
    )
    assert_same_rows(
        decaying_averages(daily_df, ["key"], "day", "load", slow=long, fast=short),
        expected,
    )


def test_connected_components_of_shuffled_chain_star_and_pair(spark):
    chain = random.Random(6).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 150)),
        (200, 201),
        (201, 200),
    ]
    components_df = connected_components(
        create_df(spark, {"node": "bigint", "neighbour": "bigint"}, edges)
    )
    assert_same_rows(
        components_df,
        [(node, node // 100 * 100) for node in {*chain, *range(100, 151), 200, 201}],
    )


def test_lookup_does_not_broadcast_table_with_large_uncompressed_size(spark):
    gears_df = materialize(spark.range(50_000).withColumn("name", lit("shared " * 200)))
    assert is_small(gears_df)
    assert "Broadcast" not in get_physical_plan(
        lookup(spark.range(10), gears_df, ["id"], spread_by=["id"])
    )
    assert "Broadcast" in get_physical_plan(
        lookup(spark.range(10), gears_df.withColumn("name", lit("short")), ["id"], [])
    )
