"""Tests for model quality on held-out data and for label leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest

from tests.rows import timestamp_for_day, make_gear_snapshot, make_staged_activity
from tests.support import assert_same_rows, create_df
from trailhouse.learning import queries
from trailhouse.learning.gear_retirement import train_retirement_model
from trailhouse.learning.ride_power import estimate_power, train_power_model
from trailhouse.learning.segments import SHARE_COLUMNS, segment_athletes
from trailhouse.learning.sport_category import train_category_model, predict_categories
from trailhouse.plans.sports import default_categories, with_sport_category
from trailhouse.schemas import GEAR_RECORDS, STG_ACTIVITIES
from trailhouse.sources.tables import Table

TEST_START_DATE = date(2026, 1, 1)
SPEEDS_MS = {"Swim": 0.7, "Walk": 1.4, "Run": 3.0, "Ride": 7.5}
EDGE_CASE_ROWS = [
    make_staged_activity(-1),
    make_staged_activity(-2, None, sport_type="Run"),
    make_staged_activity(
        -3,
        timestamp_for_day(1),
        sport_type="Ride",
        distance_m=1e300,
        moving_time_s=1,
        avg_heart_rate=-5.0,
    ),
    make_staged_activity(
        -4,
        None,
        sport_type="Ride",
        distance_m=1e-300,
        moving_time_s=2**31 - 1,
        avg_power=150.0,
    ),
    make_staged_activity(
        -5,
        timestamp_for_day(1),
        sport_type="Jog",
        distance_m=9000.0,
        moving_time_s=3000,
    ),
]


def generate_activities(count: int = 1200) -> list[dict]:
    """Generate activities with sport-specific speeds and ride power that increases with speed and climb rate."""
    rng, rows = random.Random(0), []
    for activity_id in range(count):
        sport_type = rng.choice(list(SPEEDS_MS))
        seconds = rng.randrange(1200, 9000)
        speed = SPEEDS_MS[sport_type] * rng.uniform(0.75, 1.25)
        climb_rate = rng.uniform(0, 0.1)
        power = 4 * speed + 0.2 * speed**3 + 800 * climb_rate + rng.gauss(0, 5)
        metrics = {
            "distance_m": speed * seconds,
            "moving_time_s": seconds,
            "elevation_gain_m": climb_rate * seconds,
        }
        metrics["avg_power"] = (
            rng.choice([None, power, power]) if sport_type == "Ride" else None
        )
        rows.append(
            make_staged_activity(
                activity_id,
                timestamp_for_day(rng.uniform(-150, 28)),
                sport_type=sport_type,
                **metrics,
            )
        )
    return rows + EDGE_CASE_ROWS


def create_categorized_df(spark, rows: list[dict]):
    return with_sport_category(
        create_df(spark, STG_ACTIVITIES, rows), default_categories(spark)
    )


def is_held_out(row: dict) -> bool:
    return (
        row["start_date_time"] is not None
        and row["start_date_time"].date() >= TEST_START_DATE
    )


def compute_category_error_rates(rows) -> tuple[float, float]:
    """Return the test-set error rates of the model and a majority-class baseline."""
    majority_class = Counter(
        row.known_category for row in rows if row.data_role == "train"
    ).most_common(1)[0][0]
    test_rows = [row for row in rows if row.data_role == "test"]
    error_rate = fmean(
        row.known_category != row.predicted_category for row in test_rows
    )
    return error_rate, fmean(row.known_category != majority_class for row in test_rows)


def compute_power_errors(rows) -> tuple[float, float]:
    """Return the test-set mean absolute errors of the model and a baseline that predicts the training mean."""
    train_mean = fmean(row.avg_power for row in rows if row.data_role == "train")
    test_rows = [row for row in rows if row.data_role == "test"]
    mae = fmean(abs(row.avg_power - row.estimated_power) for row in test_rows)
    return mae, fmean(abs(row.avg_power - train_mean) for row in test_rows)


def ordered_pairs(gears) -> float:
    positive_scores, negative_scores = (
        [gear.score for gear in gears if gear.is_retired == label]
        for label in (True, False)
    )
    return fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )


def compute_inertia(athletes, cluster_key) -> float:
    clusters = defaultdict(list)
    for athlete in athletes:
        clusters[cluster_key(athlete)].append(
            [athlete[column] for column in SHARE_COLUMNS]
        )
    return sum(
        math.dist(point, [*map(fmean, zip(*points))]) ** 2
        for points in clusters.values()
        for point in points
    )


def test_classifier_scores_all_rows_and_saved_model_scores_new_rows(spark, lake):
    result = train_category_model(
        create_categorized_df(spark, generate_activities()),
        TEST_START_DATE,
        lake.models,
    )
    rows = result.rows.collect()
    error_rate, baseline = compute_category_error_rates(rows)
    assert error_rate <= baseline / 3
    assert result.quality == pytest.approx(
        {"test_accuracy": 1 - error_rate, "baseline_accuracy": 1 - baseline}
    )
    assert len(rows) == len(generate_activities()) and all(
        row.predicted_category and 0 <= row.confidence <= 1 for row in rows
    )
    predictions_df = predict_categories(
        create_df(spark, STG_ACTIVITIES, EDGE_CASE_ROWS[-1:]), result.model_path
    )
    assert predictions_df.first().predicted_category == "Running"


def test_classifier_never_predicts_category_found_only_in_test_set(spark, lake):
    rows = [
        row | {"sport_type": "Ride" if is_held_out(row) else "Run"}
        for row in generate_activities(60)
    ]
    result = train_category_model(
        create_categorized_df(spark, rows), TEST_START_DATE, lake.models
    )
    assert_same_rows(
        result.rows.select("predicted_category").distinct(), [("Running",)]
    )


def test_power_model_beats_mean_baseline_without_label_leakage(spark, lake):
    result = train_power_model(
        create_df(spark, STG_ACTIVITIES, generate_activities()),
        TEST_START_DATE,
        lake.models,
    )
    rows = result.rows.collect()
    mae, baseline = compute_power_errors(rows)
    assert mae <= 0.7 * baseline
    assert result.quality == pytest.approx(
        {"test_error_w": mae, "baseline_error_w": baseline}
    )
    assert all(0 <= row.estimated_power < math.inf for row in rows)

    corrupted_rows = [
        row | {"avg_power": 999.0} if is_held_out(row) else row
        for row in generate_activities()
    ]
    retrained = train_power_model(
        create_df(spark, STG_ACTIVITIES, corrupted_rows), TEST_START_DATE, lake.models
    )
    assert_same_rows(
        estimate_power(result.rows.drop("estimated_power"), retrained.model_path),
        result.rows,
    )


def test_power_estimates_are_uncapped_and_robust_to_outliers(spark, lake):
    one_minute_ride = {"sport_type": "Ride", "moving_time_s": 60}
    sprints = [
        make_staged_activity(
            n,
            timestamp_for_day(-100),
            **one_minute_ride,
            distance_m=600.0 + n,
            avg_power=900.0 + n,
        )
        for n in range(300)
    ]
    rows = [*sprints, sprints[150] | {"activity_id": 300, "avg_power": 1e9}]
    scored_df = train_power_model(
        create_df(spark, STG_ACTIVITIES, rows), TEST_START_DATE, lake.models
    ).rows.filter("activity_id < 300")
    assert all(
        row.estimated_power == pytest.approx(row.avg_power, rel=0.02)
        for row in scored_df.collect()
    )


def test_predictions_are_null_without_training_data(spark, lake):
    rows = [
        make_staged_activity(
            1,
            timestamp_for_day(1),
            sport_type="Ride",
            distance_m=2e4,
            moving_time_s=3000,
            avg_power=150.0,
        )
    ]
    assert (
        train_power_model(
            create_df(spark, STG_ACTIVITIES, rows), TEST_START_DATE, lake.models
        )
        .rows.first()
        .estimated_power
        is None
    )
    assert (
        train_category_model(
            create_categorized_df(spark, rows), TEST_START_DATE, lake.models
        )
        .rows.first()
        .predicted_category
        is None
    )


def test_segments_have_lower_inertia_than_grouping_by_main_sport(spark, lake):
    rng = random.Random(1)
    sport_mixes = [
        ["Run"] * 9 + ["Ride"],
        ["Ride"] * 9 + ["Yoga"],
        ["Run", "Ride", "Swim"],
        [None],
        ["Walk", "Rowing"],
    ]
    sports = [
        (athlete_id, rng.choice(sport_mixes[athlete_id % 5]))
        for athlete_id in range(100)
        for _ in range(12)
    ]
    rows = [
        make_staged_activity(activity_id, athlete_id=athlete_id, sport_type=sport)
        for activity_id, (athlete_id, sport) in enumerate(sports)
    ]
    profiles = Table(lake.models / "segments")
    athletes = segment_athletes(create_categorized_df(spark, rows), profiles).collect()

    run_counts = Counter(athlete_id for athlete_id, sport in sports if sport == "Run")
    assert {row.athlete_id: row.running_share for row in athletes} == {
        athlete_id: run_counts[athlete_id] / 12 for athlete_id in range(100)
    }
    assert compute_inertia(athletes, lambda row: row.segment) < compute_inertia(
        athletes, lambda row: max(SHARE_COLUMNS, key=row.__getitem__)
    )
    assert len({row[2:] for row in athletes}) == len({row[2:-1] for row in athletes})
    assert_same_rows(
        profiles.read().select("segment", "athletes"),
        Counter(row.segment for row in athletes).items(),
    )


def test_multisport_athletes_get_own_segment_despite_same_main_sport(spark, lake):
    sport_mixes = [["Run"] * 4, ["Run", "Run", "Ride", "Swim"]]
    sports = [
        (athlete_id, sport)
        for athlete_id in range(10)
        for sport in sport_mixes[athlete_id % 2]
    ]
    rows = [
        make_staged_activity(activity_id, athlete_id=athlete_id, sport_type=sport)
        for activity_id, (athlete_id, sport) in enumerate(sports)
    ]
    athletes_df = segment_athletes(
        create_categorized_df(spark, rows), Table(lake.models / "segments")
    )
    assert_same_rows(
        athletes_df.groupBy("running_share", "segment").count(),
        [(1.0, 0, 5), (0.5, 1, 5)],
    )


def test_retirement_model_ranks_retired_gear_higher_without_label_leakage(spark):
    rng = random.Random(2)
    records = [
        make_gear_snapshot("", 1, None),
        make_gear_snapshot("x1", 1, -4),
        make_gear_snapshot("g", 1, 1e12),
    ]
    for i in range(300):
        prefix, lifespan_km = rng.choice([("g", 800), ("b", 20_000)])
        wear_ratio = rng.uniform(0, 2)
        records.append(
            make_gear_snapshot(
                f"{prefix}{i}",
                1,
                wear_ratio * lifespan_km,
                retired=wear_ratio > rng.gauss(1, 0.3),
            )
        )

    def train(snapshots: list[dict]):
        return train_retirement_model(
            create_df(spark, GEAR_RECORDS, snapshots),
            create_df(spark, STG_ACTIVITIES, EDGE_CASE_ROWS),
        )

    result = train(records + records[:50])
    gears = {gear.gear_id: gear for gear in result.rows.collect()}
    assert len(gears) == len(records) and all(
        0 <= gear.score <= 1 for gear in gears.values()
    )
    assert ordered_pairs(gears.values()) >= 0.75
    assert result.quality["ordered_pairs"] == pytest.approx(
        ordered_pairs(gears.values())
    )

    flipped_record = records[-1] | {"retired": not records[-1]["retired"]}
    new_scores = {
        gear.gear_id: gear.score
        for gear in train([*records[:-1], flipped_record]).rows.collect()
    }
    assert new_scores[flipped_record["gear_id"]] == pytest.approx(
        gears[flipped_record["gear_id"]].score
    )


def test_models_meet_quality_thresholds_on_sample_data(spark, sample, datasets):
    error_rate, baseline = compute_category_error_rates(
        queries.sport_category_classifier(spark, str(sample)).collect()
    )
    assert error_rate <= baseline / 3
    mae, baseline = compute_power_errors(
        queries.ride_power_estimate(spark, str(sample)).collect()
    )
    assert mae <= 0.7 * baseline
    assert (
        ordered_pairs(
            queries.gear_retirement_score(spark, str(datasets / "sf0.1")).collect()
        )
        >= 0.75
    )
    athletes = queries.athlete_segments(spark, str(sample)).collect()
    main_sport_inertia = compute_inertia(
        athletes, lambda row: max(SHARE_COLUMNS, key=row.__getitem__)
    )
    assert (
        compute_inertia(athletes, lambda row: row.segment) <= main_sport_inertia + 1e-9
    )
