"""Tests for reports and audits that have no exact SQL reference result, or have one only for small groups."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_set, lit, make_dt_interval

from tests.rows import timestamp_for_day, make_gear_snapshot, make_staged_activity
from tests.support import assert_same_rows, create_df, write_dataset
from trailhouse.audits.duplicates import find_duplicate_groups
from trailhouse.reports import queries
from trailhouse.schemas import STG_ACTIVITIES
from trailhouse.sources.dataset import Dataset

CATEGORIES = {"Run": "Running", "Ride": "Cycling"}


@pytest.fixture(scope="module")
def crowd(tmp_path_factory) -> tuple[str, list[tuple[str, dict]]]:
    """Write a dataset of many athletes; return its path and the (category, activity) pairs in the calendar range."""
    rng = random.Random(0)
    rows = [
        make_staged_activity(
            activity_id,
            rng.choice(
                [
                    None,
                    datetime(2001, 1, 1),
                    *[timestamp_for_day(-rng.uniform(0, 200))] * 20,
                ]
            ),
            athlete_id=rng.choice([1, rng.randrange(9000), rng.randrange(9000)]),
            sport_type=rng.choice(["Run"] * 8 + ["Ride", None]),
            gear_id=rng.choice([None, "", *[f"g{rng.randrange(20_000)}"] * 4]),
            distance_m=rng.choice(
                [None, 0.0, 5000.0, 1e12, *[rng.lognormvariate(9, 1)] * 9]
            ),
            moving_time_s=rng.choice([None, -1, 1500, *[rng.randrange(1, 20_000)] * 9]),
        )
        for activity_id in range(30_000)
    ]
    tables = {"staged_activities": rows, "sport_categories": CATEGORIES.items()}
    folder = write_dataset(tmp_path_factory.mktemp("crowd"), **tables)
    rows_in_range = [
        row
        for row in rows
        if row["start_date_time"] and row["start_date_time"].year >= 2023
    ]
    return folder, [
        (CATEGORIES.get(row["sport_type"], "Others"), row) for row in rows_in_range
    ]


def test_approx_athlete_and_gear_counts_are_within_five_percent(spark, crowd):
    folder, activities = crowd
    groups = defaultdict(list)
    for category, row in activities:
        year, month = row["start_date_time"].timetuple()[:2]
        for period in {
            "Year": year,
            "Quarter": year * 10 + (month + 2) // 3,
            "Month": year * 100 + month,
        }.items():
            groups[*period, category].append(row)

    estimates = {
        tuple(row[:3]): row
        for row in queries.approx_active_athletes(spark, folder).collect()
    }
    assert estimates.keys() == groups.keys()
    for group, rows in groups.items():
        athletes = {row["athlete_id"] for row in rows}
        gears = {row["gear_id"] for row in rows if row["gear_id"]}
        assert estimates[group].activities == len(rows)
        assert estimates[group].approx_athletes == pytest.approx(
            len(athletes), rel=0.05, abs=2
        )
        assert estimates[group].approx_gears == pytest.approx(
            len(gears), rel=0.05, abs=2
        )


def test_approx_pace_percentiles_are_within_one_percent_rank_error(spark, crowd):
    folder, activities = crowd
    groups = defaultdict(list)
    for category, row in activities:
        if (row["distance_m"] or 0) > 0 and (row["moving_time_s"] or 0) > 0:
            pace = (row["moving_time_s"] / 60) / (row["distance_m"] / 1000)
            groups[category, row["start_date_time"].year].append(pace)

    estimates = {
        tuple(row[:2]): row
        for row in queries.approx_pace_percentiles(spark, folder).collect()
    }
    assert estimates.keys() == groups.keys()
    for group, paces in groups.items():
        paces.sort()
        assert estimates[group].activities == len(paces)
        for percent in (10, 50, 90):
            min_rank, max_rank = (
                len(paces) * (percent + margin) / 100 for margin in (-1, 1)
            )
            assert (
                paces[max(math.floor(min_rank) - 1, 0)]
                <= estimates[group][f"pace_p{percent}"]
            )
            assert (
                estimates[group][f"pace_p{percent}"]
                <= paces[min(math.ceil(max_rank), len(paces) - 1)]
            )


def test_coach_note_reports_changed_metric_per_athlete(spark, tmp_path, at_both_sizes):
    baseline = {
        "sport_type": "Run",
        "distance_m": 1e4,
        "moving_time_s": 3300,
        "avg_speed_ms": 3.03,
        "avg_heart_rate": 150,
    }
    changes = {
        1: {},
        2: {"avg_heart_rate": 140.0},
        3: {"moving_time_s": 3000, "avg_speed_ms": 3.33},
        4: {"distance_m": 2e4, "moving_time_s": 6600},
        5: {"elevation_gain_m": 300.0},
        6: {},
    }
    activities = [
        (
            timestamp_for_day(28 - 7 * week),
            baseline
            | (change if week < 4 else {})
            | {"athlete_id": athlete_id, "last_updated": timestamp_for_day(28)},
        )
        for athlete_id, change in changes.items()
        for week in range(8)
    ]
    activities += [
        (None, {"athlete_id": 7}),
        (timestamp_for_day(90), {"athlete_id": 7, "distance_m": -1.0}),
    ]
    activities += [
        (
            timestamp_for_day(7),
            {
                "athlete_id": 9,
                "sport_type": "Ride",
                "distance_m": 1.2e6,
                "moving_time_s": 50 * 3600,
            },
        )
    ]
    no_heart_rate = {"athlete_id": 10, "avg_heart_rate": None}
    activities += [
        (start, columns | no_heart_rate)
        for start, columns in activities
        if columns["athlete_id"] == 3
    ]
    readings = [
        make_gear_snapshot("g6", day, km, athlete_id=6, name="Blue")
        for day, km in [(0, 480), (9, None), (28, 520)]
    ]
    folder = write_dataset(
        tmp_path,
        staged_activities=[
            make_staged_activity(activity_id, start, **columns)
            for activity_id, (start, columns) in enumerate(activities)
        ],
        gear_snapshots=[
            *readings,
            *readings,
            make_gear_snapshot("g8", 1, None, athlete_id=8),
        ],
        sport_categories=CATEGORIES.items(),
    )

    notes = sorted(queries.coach_insight_notes(spark, folder).collect())
    assert notes[0].note.startswith("In the 28 days to 2026-02-28: ")
    assert_same_rows(
        [
            (row.athlete_id, row.topic, row.note.partition(": ")[2].partition(". ")[0])
            for row in notes
        ],
        [
            (1, "steady", "No notable change: 3h 40min of training, after 3h 40min."),
            (
                2,
                "endurance",
                "At the same running speed your heart rate fell from 150.0 bpm to 140.0 bpm",
            ),
            (3, "pace", "Road running pace improved from 5:30 min/km to 5:00 min/km"),
            (4, "moving_time", "Training time rose from 3h 40min to 7h 20min"),
            (5, "climbing", "Climbing rose from 0 m to 1 200 m"),
            (6, "gear_wear", "Blue went from 480.0 km to 520.0 km"),
            (7, "no_training", "No training (0min), as in the weeks before"),
            (8, "no_training", "No training (0min), as in the weeks before"),
            (9, "moving_time", "Training time rose from 0min to 50h 00min"),
            (10, "pace", "Road running pace improved from 5:30 min/km to 5:00 min/km"),
        ],
    )
    assert [
        (row.athlete_id, row.doubtful_activities)
        for row in notes
        if "tracking faults" in row.note
    ] == [(9, 1)]


def test_edge_case_data_yields_one_fully_rendered_note_per_athlete(spark, awkward):
    dataset = Dataset(spark, str(awkward))
    athletes_df = (
        dataset["staged_activities"]
        .select("athlete_id")
        .union(dataset["gear_snapshots"].select("athlete_id"))
    )
    notes = queries.coach_insight_notes(spark, str(awkward)).collect()
    assert_same_rows([(note.athlete_id,) for note in notes], athletes_df.distinct())
    assert all(note.unit and "{" not in note.note for note in notes)


def test_top_activities_accepts_measures_and_k(spark, crowd):
    folder, _ = crowd
    top_df = queries.top_activities_by_measure(spark, folder, ["moving_time_min"], k=2)
    assert_same_rows(
        top_df.groupBy("measure_name", "rank_no").count(),
        [("moving_time_min", n, 3) for n in (1, 2)],
    )
    with pytest.raises(ValueError, match="cannot rank"):
        queries.top_activities_by_measure(spark, folder, ["activity_name"])


@pytest.mark.parametrize(
    ("word", "categories"),
    [(" JOG ", ["Running"]), ("BÉCANE", ["Cycling"]), ("becane", [])],
)
def test_synonym_lookup_is_case_insensitive_and_accent_sensitive(
    spark, awkward, word, categories
):
    matched_df = queries.activities_by_synonym(spark, str(awkward), word)
    assert matched_df.agg(collect_set("sport_category")).first()[0] == categories


def test_duplicate_groups_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(1)
    points = {
        activity_id: (rng.randrange(60) * 40, 1e4 * 0.98 ** (rng.randrange(60) / 2))
        for activity_id in range(400)
    }
    groups = {activity_id: {activity_id} for activity_id in points}
    for left_id, right_id in combinations(points, 2):
        seconds, metres = zip(points[left_id], points[right_id])
        if max(seconds) - min(seconds) <= 120 and min(metres) >= 0.98 * max(metres):
            merged_group = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged_group, merged_group)
    expected = [
        (activity_id, 1, min(group), len(group), activity_id == min(group))
        for activity_id, group in groups.items()
        if len(group) > 1
    ]

    rows = [
        make_staged_activity(
            n,
            timestamp_for_day(1) + timedelta(seconds=s),
            sport_type="Run",
            distance_m=m,
        )
        for n, (s, m) in points.items()
    ]
    assert_same_rows(
        find_duplicate_groups(create_df(spark, STG_ACTIVITIES, rows)), expected
    )


def test_duplicate_detection_scales_to_100k_rows_in_one_group(spark):
    start = lit("2026-02-01").cast("timestamp_ntz") + make_dt_interval(
        secs=col("id") % 200
    )
    activities_df = spark.range(100_000).select(
        col("id").alias("activity_id"),
        lit(1).alias("athlete_id"),
        lit("Ride").alias("sport_type"),
        start.alias("start_date_time"),
        (50_000.0 + col("id") % 1999).alias("distance_m"),
    )
    groups_df = (
        find_duplicate_groups(activities_df).groupBy("group_id", "group_size").count()
    )
    assert_same_rows(groups_df, [(0, 100_000, 100_000)])
