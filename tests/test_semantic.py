"""Tests for semantic model queries, using a star schema small enough to verify by hand."""

from datetime import datetime

import pytest

from tests.rows import timestamp_for_day, make_gear_snapshot, make_staged_activity
from tests.support import assert_same_rows, get_physical_plan, to_tuples, write_dataset
from trailhouse.plans.lake import Lake
from trailhouse.semantic.fields import FIELDS
from trailhouse.semantic.measures import FIELD_SUMS, MEASURES
from trailhouse.semantic.model import flatten, query, top, aggregate_by_period
from trailhouse.semantic.queries import measure_card_texts
from trailhouse.semantic.star import DerivedStar, PublishedStar
from trailhouse.sources.dataset import Dataset


def make_activity(
    activity_id, start, sport_type, km, minutes, gear_id, **columns
) -> dict:
    metrics = {
        "distance_m": km and km * 1000.0,
        "moving_time_s": minutes and minutes * 60,
    }
    return make_staged_activity(
        activity_id, start, sport_type=sport_type, gear_id=gear_id, **metrics, **columns
    )


@pytest.fixture(scope="module")
def derived(spark, tmp_path_factory) -> DerivedStar:
    folder = write_dataset(
        tmp_path_factory.mktemp("star"),
        staged_activities=[
            make_activity(
                1,
                datetime(2025, 12, 6),
                "Run",
                10,
                50,
                "g1",
                elevation_gain_m=100.4,
                avg_heart_rate=150.0,
            ),
            make_activity(
                2,
                timestamp_for_day(2),
                "Run",
                2,
                22,
                "g1",
                elevation_gain_m=0.5,
                avg_heart_rate=131.0,
                max_heart_rate=170.0,
            ),
            make_activity(
                3,
                timestamp_for_day(3),
                "Ride",
                1200,
                3000,
                "lost",
                avg_power=180.0,
                athlete_id=2,
            ),
            make_activity(4, datetime(2001, 1, 1), "Yoga", 0, 30, None),
            make_activity(5, None, None, None, None, ""),
        ],
        gear_snapshots=[
            *[
                make_gear_snapshot("g1", day, km, brand_name="Acme", name="Blue")
                for day, km in [(-40, 10), (1, 11), (2, 12)]
            ],
            *[
                make_gear_snapshot("b1", day, km, brand_name="Bolt", retired=True)
                for day, km in [(1, 700), (2, None)]
            ],
        ],
        sport_categories=[("Run", "Running"), ("Ride", "Cycling")],
    )
    return DerivedStar(Dataset(spark, folder))


@pytest.fixture(scope="module")
def star(spark, derived, tmp_path_factory) -> PublishedStar:
    return derived.publish(Lake(spark, str(tmp_path_factory.mktemp("published"))))


def test_cards_apply_number_format_and_unit_to_each_measure(spark, derived):
    assert dict(measure_card_texts(spark, derived.data.folder.path).collect()) == {
        "activities_count": "5 activities",
        "gears_count": "2 gears",
        "total_distance": "1 212.0 km",
        "total_elevation_gain": "101 m",
        "total_moving_time": "3 102 min",
        "total_moving_time_hmin": "51h 42min",
        "avg_distance": "303.0 km",
        "avg_elevation_gain": "51 m",
        "avg_moving_time": "776 min",
        "avg_heart_rate": "141 bpm",
        "avg_max_heart_rate": "170 bpm",
        "avg_power": "180 W",
        "avg_vam": "40 m/h",
        "pace": "2:34 min/km",
        "speed": "23.4 km/h",
    }


def test_cards_for_empty_tables_show_zero_counts_and_no_averages(spark, empty):
    texts = {
        name: text
        for name, text in measure_card_texts(spark, str(empty)).collect()
        if text
    }
    assert sorted(texts.values()) == [
        "0 activities",
        "0 gears",
        "0.0 km/h",
        "0:00 min/km",
    ]


def test_published_and_derived_star_return_same_measures(star, derived, at_both_sizes):
    query_args = {
        "measures": [*MEASURES, *FIELD_SUMS],
        "by": ["gear.brand", "snapshot.snapshot_label"],
    }
    assert_same_rows(query(star, **query_args), query(derived, **query_args))


def test_facts_without_dimension_row_map_to_unknown_member(star):
    result = query(star, ["activities_count"], by=["gear.gear_id", "calendar.year"])
    assert_same_rows(
        result,
        [("g1", 2025, 1), ("g1", 2026, 1), ("(unknown)", 2026, 1), ("(unknown)", 0, 2)],
    )


@pytest.mark.parametrize(
    ("where", "activities", "wear_states", "gears"),
    [
        ({"gear.brand": "Acme"}, 2, 3, 1),
        ({"calendar.year": 2025}, 1, 1, 2),
        ({"snapshot.snapshot_type": "Current"}, 2, 2, 2),
        ({"activities.sport_category": ["Running", "Cycling"]}, 3, 5, 2),
        ({"activities.sport_type": None}, 1, 5, 2),
        ({"athlete.athlete_id": 2}, 1, 5, 2),
        ({"wear.distance_km": lambda km: km > 11}, 5, 2, 2),
    ],
)
def test_filters_propagate_only_from_dimensions_to_facts(
    star, where, activities, wear_states, gears
):
    counts_df = query(
        star, ["activities_count", "wear_states", "gears_count"], where=where
    )
    assert_same_rows(counts_df, [(activities, wear_states, gears)])


def test_measure_repeats_when_grouped_by_unrelated_field(star):
    result = query(star, ["gears_count"], by=["activities.sport_category"])
    assert_same_rows(result, [("Running", 2), ("Cycling", 2), ("Others", 2)])


def test_odometer_sums_only_latest_reading_per_gear(star):
    assert_same_rows(query(star, ["odometer", "wear.distance_km"]), [(712.0, 733.0)])


def test_odometer_tracks_reverted_readings_and_counts_idle_gear_every_year(
    spark, tmp_path
):
    reverted_readings = [
        make_gear_snapshot("g1", day, km)
        for day, km in [(1, 100), (1.5, 9000), (3, 100)]
    ]
    idle_readings = [make_gear_snapshot("g2", day, 40) for day in (-400, -100, 1)]
    derived = DerivedStar(
        Dataset(
            spark,
            write_dataset(tmp_path, gear_snapshots=reverted_readings + idle_readings),
        )
    )
    measures = ["odometer", "gears_read", "added_wear"]
    expected_by_year = [
        (2024, 40.0, 1, 0.0),
        (2025, 40.0, 1, 0.0),
        (2026, 140.0, 2, 0.0),
    ]
    assert_same_rows(query(derived, measures, by=["calendar.year"]), expected_by_year)
    daily_df = aggregate_by_period(
        derived, measures, "Date", where={"calendar.year": 2026}
    ).select("period_key", *measures)
    assert to_tuples(daily_df) == [
        (20260201, 9040.0, 2, 8900.0),
        (20260203, 100.0, 1, -8900.0),
    ]


def test_aggregate_by_period_combines_measures_from_all_fact_tables(star):
    yearly_df = aggregate_by_period(
        star, ["total_distance", "gears_used", "wear_states", "odometer"], "Year"
    )
    expected = [
        (0, 0.0, 0, 0, None),
        (2025, 10.0, 1, 1, 10.0),
        (2026, 1202.0, 1, 4, 712.0),
    ]
    assert to_tuples(yearly_df.drop("grain", "period_label")) == expected


def test_undated_activity_maps_to_unknown_snapshot_and_month_key_defaults_to_count(
    star,
):
    result = query(
        star,
        ["activities_count", "snapshot.snapshot_month_key"],
        by=["snapshot.snapshot_type"],
    )
    assert_same_rows(
        result, [("Current", 2, 1), ("Historical", 2, 3), ("(unknown)", 1, 0)]
    )
    assert_same_rows(
        query(
            star, ["activities_count"], where={"snapshot.snapshot_type": "Historical"}
        ),
        [(2,)],
    )
    assert FIELDS["snapshot.snapshot_month_key"].default_summary == "count"


def test_include_empty_keeps_snapshots_without_facts_after_gear_filter(star):
    query_args = {
        "measures": ["wear_states"],
        "by": ["snapshot.snapshot_month_key"],
        "where": {"gear.brand": "Bolt"},
    }
    assert_same_rows(
        query(star, **query_args, include_empty=True),
        [(0, 0), (200101, 0), (202512, 0), (202602, 2)],
    )


def test_pace_is_ratio_of_totals_and_zero_without_distance(star):
    result = query(star, ["pace", "pace_text"], by=["activities.sport_category"])
    expected = [
        ("Running", 6.0, "6:00 min/km"),
        ("Cycling", 2.5, "2:30 min/km"),
        ("Others", 0.0, "0:00 min/km"),
    ]
    assert_same_rows(result, expected)


def test_avg_vam_has_nonzero_variant_and_unit_metadata(star):
    result = query(star, ["avg_vam", "avg_nonzero_vam"])
    assert_same_rows(result, [(121 / 3, 121 / 2)])
    assert [column.metadata for column in result.schema] == [{"unit": "m/h"}] * 2


def test_top_sorts_by_measure_descending_and_breaks_ties_by_field(star):
    top_df = top(
        star, ["activities_count", "total_distance"], ["activities.sport_category"], k=2
    )
    assert to_tuples(top_df) == [("Others", 2, 0.0), ("Running", 2, 12.0)]


def test_members_without_facts_appear_only_with_include_empty(star):
    query_args = {
        "measures": ["activities_count", "total_distance"],
        "by": ["gear.brand"],
    }
    rows_with_facts = [("Acme", 2, 12.0), ("(unknown)", 3, 1200.0)]
    assert_same_rows(query(star, **query_args), rows_with_facts)
    assert_same_rows(
        query(star, **query_args, include_empty=True),
        [*rows_with_facts, ("Bolt", 0, None)],
    )


def test_aggregate_by_period_sorts_by_coarsest_grain_then_period_key(star):
    periods = to_tuples(aggregate_by_period(star, ["activities_count"]))
    assert list(dict.fromkeys(grain for grain, *_ in periods)) == [
        "Year",
        "Quarter",
        "Month",
        "Week",
        "Date",
    ]
    quarters = [
        ("Quarter", 0, "(unknown)", 2),
        ("Quarter", 20254, "Q4 25", 1),
        ("Quarter", 20261, "Q1 26", 2),
    ]
    assert (
        to_tuples(aggregate_by_period(star, ["activities_count"], "Quarter"))
        == quarters
        == periods[3:6]
    )


def test_flatten_distinguishes_unknown_gear_from_null_attribute(star):
    flattened_df = flatten(star, ["gear.model", "calendar.day_name"]).filter(
        "activity_id in (1, 4)"
    )
    assert_same_rows(
        flattened_df, [(1, None, "Saturday"), (4, "(unknown)", "(unknown)")]
    )


def test_query_scans_only_referenced_tables_and_columns(star):
    plan = get_physical_plan(
        query(star, ["total_distance"], where={"activities.sport_type": "Run"})
    )
    assert "Join" not in plan
    assert "ReadSchema: struct<sport_type:string,distance_km:double>" in plan
    assert "EqualTo(sport_type,Run)" in plan


def test_calendar_filter_triggers_dynamic_partition_pruning(star):
    plan = get_physical_plan(
        query(
            star, ["total_distance"], by=["gear.brand"], where={"calendar.year": 2025}
        )
    )
    assert "dynamicpruning" in plan


@pytest.mark.parametrize(
    ("request_", "problem"),
    [
        ({"measures": []}, "at least one measure"),
        ({"measures": ["calories"]}, "unknown measure"),
        ({"measures": ["pace"], "by": ["gear.colour"]}, "unknown field"),
        ({"measures": ["pace"], "by": ["activities.gear_id"]}, "hidden key"),
        ({"measures": ["pace"], "where": {"calendar.week_key": 202601}}, "hidden key"),
        ({"measures": {"brand": "pace"}, "by": ["gear.brand"]}, "distinct names"),
        (
            {"measures": ["pace"], "by": ["wear.weight_kg", "activities.device"]},
            "no fact relates",
        ),
        (
            {
                "measures": ["pace"],
                "by": ["gear.brand", "calendar.year"],
                "include_empty": True,
            },
            "include_empty",
        ),
    ],
)
def test_invalid_query_is_rejected(derived, request_, problem):
    with pytest.raises(ValueError, match=problem):
        query(derived, **request_)


def test_aggregate_by_period_rejects_unknown_grains_and_unrelated_measures(derived):
    with pytest.raises(ValueError, match="unknown grain"):
        aggregate_by_period(derived, ["pace"], "Fortnight")
    with pytest.raises(ValueError, match="cannot be split"):
        aggregate_by_period(derived, ["gears_count"])
    with pytest.raises(ValueError, match="cannot be split"):
        aggregate_by_period(derived, ["odometer"], by=["activities.sport_type"])
