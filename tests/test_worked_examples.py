"""Test reports and audits against hand-computed results. Each example covers a boundary value and a null."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.rows import (
    make_activity_file,
    timestamp_for_day,
    make_activity_record,
    make_gear_snapshot,
    make_staged_activity,
)
from tests.support import assert_same_rows, to_tuples, write_dataset
from trailhouse.catalog import QUERIES

CATEGORIES = [
    ("Run", "Running"),
    ("Ride", "Cycling"),
    ("EBikeRide", "Cycling"),
    ("VirtualRide", "Cycling"),
]
BEFORE_CALENDAR = datetime(2022, 12, 31, 23, 59, 59)
UNKNOWN, ALL = "(unknown)", "(all)"


def date_for_day(day: int) -> date:
    return timestamp_for_day(day).date()


def outing(start, sport="Run", metres=None, seconds=None, gain=None, **columns) -> dict:
    metrics = {"distance_m": metres, "moving_time_s": seconds, "elevation_gain_m": gain}
    return make_staged_activity(
        0,
        timestamp_for_day(start) if isinstance(start, int | float) else start,
        sport_type=sport,
        **metrics,
        **columns,
    )


def make_step_attempt(
    log_no: int,
    start: datetime,
    seconds: float | None,
    status: str | None = "Succeeded",
) -> dict:
    timestamps = {
        "started_at": start,
        "ended_at": None if seconds is None else start + timedelta(seconds=seconds),
    }
    return {
        "log_no": log_no,
        "run_id": 1,
        "graph_name": "daily",
        "step_name": "bronze",
        "status": status,
    } | timestamps


def example(
    expected: list[tuple], outings=(), gears=(), **tables: list[dict]
) -> tuple[dict, list[tuple]]:
    """Return the input tables and expected rows, assigning ``outings`` sequential activity ids starting at 1."""
    activities = [
        row | {"activity_id": activity_id} for activity_id, row in enumerate(outings, 1)
    ]
    return (
        dict(
            staged_activities=activities,
            gear_snapshots=gears,
            sport_categories=CATEGORIES,
            **tables,
        ),
        expected,
    )


EXAMPLES = {
    "current_vs_historical": example(
        outings=[
            outing(1, metres=1005),
            outing(0.99, "Run", 3000, 90, 0.5),
            outing(-40, metres=1000),
            outing(None),
        ],
        expected=[
            (1, "Current", 1, 1, 1.01, 1.01, None, None, None),
            (1, "Historical", 2, 2, 4.0, 2.0, 0.75, 0.5, None),
        ],
    ),
    "climb_rate_by_quarter": example(
        outings=[
            *[
                outing(1, seconds=duration, gain=gain)
                for duration, gain in [(1800, 100), (5400, 150), (0, 70), (60, None)]
            ],
            outing(BEFORE_CALENDAR, None),
        ],
        expected=[
            ("Running", 20261, 4, 100.0, 150.0, 125.0),
            ("Others", 0, 1, 0.0, None, None),
        ],
    ),
    "weekly_totals_with_empty_weeks": example(
        outings=[
            outing(datetime(2024, 12, 29, 23), metres=2000),
            outing(datetime(2025, 1, 6)),
            outing(None),
        ],
        expected=[
            (1, 202452, date(2024, 12, 23), "W52 24", 1, 2.0, None, None),
            (1, 202501, date(2024, 12, 30), "W01 25", 0, None, None, None),
            (1, 202502, date(2025, 1, 6), "W02 25", 1, None, None, None),
        ],
    ),
    "bike_commute_summary": example(
        outings=[
            *[
                outing(1.5, sport, 4000, is_commute=True)
                for sport in ("Ride", "EBikeRide", "VirtualRide", "Run")
            ],
            *[outing(start, "Ride", 9000, 60) for start in (2, 3, BEFORE_CALENDAR)],
        ],
        expected=[(1, 2026, 4, 2, 0.5, 1, 1, 8.0, None)],
    ),
    "year_to_date_comparison": example(
        outings=[
            *[
                outing(datetime(2025, month, 1), metres=month * 2000)
                for month in (1, 3)
            ],
            *[outing(0), outing(1, metres=5000)],
        ],
        expected=[
            (1, 202501, 2.0, 2.0, 0.0, None),
            (1, 202503, 6.0, 8.0, 0.0, None),
            (1, 202601, 0.0, 0.0, 2.0, 0.0),
            (1, 202602, 5.0, 5.0, 2.0, 2.5),
        ],
    ),
    "training_streaks": example(
        outings=[
            *map(outing, [0.9, 1, 1.5, 5, 6, 8, None, BEFORE_CALENDAR]),
            outing(3, athlete_id=2),
        ],
        expected=[(1, 5, 3, 2, date_for_day(0), 3), (2, 1, 1, 1, date_for_day(3), 0)],
    ),
    "rolling_training_load": example(
        outings=[
            outing(1, "Run", 1, 600, 30),
            outing(7, "Run", 1, 1200, -5),
            outing(8, seconds=600),
            outing(9),
        ],
        expected=[
            (1, date_for_day(1), 10.0, 10.0, 10.0, 30.0, 4.0),
            (1, date_for_day(7), 20.0, 30.0, 30.0, 30.0, 4.0),
            (1, date_for_day(8), 10.0, 30.0, 40.0, 0.0, 3.0),
        ],
    ),
    "endurance_at_same_speed": example(
        outings=[
            outing(start, avg_speed_ms=speed, avg_heart_rate=heart_rate)
            for start, speed, heart_rate in [
                (-200, 3, 160),
                (1, 3.24, 144),
                (2, 3.25, 150),
                (3, 10, 150),
                (4, 3, None),
            ]
        ],
        expected=[
            (1, 12, 20253, 1, 160.0, None, None),
            (1, 12, 20261, 1, 144.0, 20253, 0.9),
            (1, 13, 20261, 1, 150.0, None, None),
        ],
    ),
    "top_athletes_by_month": example(
        outings=[
            *(outing(1, metres=1000, athlete_id=n) for n in range(1, 12)),
            outing(2),
            outing(1, athlete_id=0),
        ],
        expected=[
            (202602, "Running", rank, rank, 2 if rank == 1 else 1, 1.0, 11)
            for rank in range(1, 11)
        ],
    ),
    "recent_outings": example(
        outings=[
            *[outing(3)] * 5,
            outing(28.75, metres=995, gear_id="g1"),
            outing(29),
            outing(None),
        ],
        gears=[
            make_gear_snapshot("g1", 1, 5, name="Old"),
            make_gear_snapshot("g1", 2, 5, name="New"),
        ],
        expected=[
            (1, "Running", 1, 6, timestamp_for_day(28.75), None, 1.0, "New"),
            *[
                (
                    1,
                    "Running",
                    rank,
                    7 - rank,
                    timestamp_for_day(3),
                    None,
                    None,
                    UNKNOWN,
                )
                for rank in range(2, 6)
            ],
        ],
    ),
    "personal_records": example(
        outings=[
            outing(1, metres=50, gain=0),
            outing(2, metres=50),
            outing(2, metres=51),
            outing(None, metres=99),
        ],
        expected=[
            (1, "distance_m", 1, "Running", timestamp_for_day(1), 50.0, None, False),
            (3, "distance_m", 1, "Running", timestamp_for_day(2), 51.0, 50.0, True),
        ],
    ),
    "gear_usage_by_name": example(
        outings=[
            *(outing(n, metres=1000, gear_id=f"g{n}") for n in (1, 2, 3)),
            outing(None),
            outing(1, "Swim"),
        ],
        gears=[
            make_gear_snapshot("g1", 1, 5, name="Blue"),
            make_gear_snapshot("g2", 1, 5, name="Blue"),
            make_gear_snapshot("g3", 1, 5),
        ],
        expected=[
            (1, "shoes", "Blue", 2, date_for_day(2), 2.0, None, None, 0.5),
            (1, "shoes", UNKNOWN, 2, date_for_day(3), 1.0, None, None, 0.5),
        ],
    ),
    "drill_across_gear_month": example(
        outings=[
            *[outing(1, metres=2000, gear_id="g1")] * 2,
            outing(0, gear_id="g1"),
            outing(1, gear_id=""),
        ],
        gears=[
            make_gear_snapshot("g1", day, km)
            for day, km in [(-40, 50), (1, 70), (2, 45), (3, None)]
        ],
        expected=[
            ("g1", 202512, 0, None, 50.0, None),
            ("g1", 202601, 1, None, None, None),
            ("g1", 202602, 2, 4.0, 45.0, -5.0),
        ],
    ),
    "odometer_total_by_month": example(
        gears=[
            make_gear_snapshot("g1", 0.9, 10),
            make_gear_snapshot("g1", 1, None),
            make_gear_snapshot("g2", 1, 900),
            *[make_gear_snapshot("g2", 2, 5)] * 2,
        ],
        expected=[(1, 202601, 1, 10.0, 1, 10.0), (1, 202602, 1, 5.0, 2, 15.0)],
    ),
    "gears_due_for_replacement": example(
        gears=[
            *[make_gear_snapshot(f"g{km}", 1, km, retired=True) for km in (400, 800)],
            *[
                make_gear_snapshot("g1", 1, 400),
                make_gear_snapshot("g1", 2, 0),
                make_gear_snapshot("g2", 1, 399),
                make_gear_snapshot("b1", 1, 9000),
            ],
        ],
        expected=[("g1", 1, "shoes", None, 400.0, 400.0, 1.0)],
    ),
    "climb_wear_correlation": example(
        outings=[
            *[
                outing(1, "Run", 1000, 100, 10 * int(gear[1]), gear_id=gear)
                for gear in ("g1", "g2", "g3", "b1", "b2")
            ],
            outing(1, "Run", 1000, 100, None, gear_id="b3"),
        ],
        gears=[
            make_gear_snapshot(f"{prefix}{n}", 1, 800 - 100 * n, retired=True)
            for prefix in "gb"
            for n in (1, 2, 3)
        ],
        expected=[("shoes", 3, 600.0, -1.0, -1.0), ("bikes", 2, 650.0, None, None)],
    ),
    "gear_wear_forecast": example(
        gears=[
            *[
                make_gear_snapshot("g1", day, 200 + 2 * day)
                for day in (-80, 1, 2, 3, 10)
            ],
            *[
                make_gear_snapshot("g1", -81, 999),
                make_gear_snapshot("g1", 11, None),
                *(make_gear_snapshot("g2", day, 5) for day in range(4)),
            ],
        ],
        expected=[("g1", timestamp_for_day(10), 5, 2.0, 220.0, 280.0)],
    ),
    "coach_request_answers": example(
        outings=[
            outing(1.9, "Ride", 1000),
            outing(2, "VirtualRide", 2000, 60),
            outing(None, "Ride", 4000),
            outing(1),
        ],
        sport_terms=[("vélo", "Cycling")],
        coach_requests=[
            (1, 1, timestamp_for_day(9), " VÉLO ", True, None, None),
            (2, 1, timestamp_for_day(9), None, None, None, date_for_day(1)),
            (
                3,
                1,
                timestamp_for_day(9),
                "vélo",
                False,
                date_for_day(2),
                date_for_day(2),
            ),
            (4, 1, timestamp_for_day(9), "velo", False, None, None),
            (5, 2, timestamp_for_day(9), "", False, None, None),
        ],
        expected=[
            (1, 1, "Cycling", 2, 5.0, None),
            (2, 1, "All", 2, 1.0, None),
            (3, 1, "Cycling", 1, 2.0, 1.0),
            (4, 1, None, 0, None, None),
            (5, 2, "All", 0, None, None),
        ],
    ),
    "bronze_schema_drift": example(
        activity_files=[
            make_activity_file(1, 1, [{"id": 1, "ID": {"id": "inner"}}, {"id": 1}]),
            make_activity_file(2, 2, [{"id": 2.5}, {"id": None}, {"id": "3"}]),
            make_activity_file(3, 3, {"id": True}),
        ],
        expected=[
            ("id", "number", True, 3, 2, timestamp_for_day(1), timestamp_for_day(2)),
            ("ID", "object", False, 1, 1, timestamp_for_day(1), timestamp_for_day(1)),
            *[
                (
                    "id",
                    json_type,
                    True,
                    1,
                    1,
                    timestamp_for_day(2),
                    timestamp_for_day(2),
                )
                for json_type in ("null", "string")
            ],
        ],
    ),
    "bronze_retention_manifest": example(
        activity_files=[
            make_activity_file(1, 1, [{"id": 7}, {"id": 8}]),
            make_activity_file(2, 2, [{"id": 7}]),
            make_activity_file(3, 2, [{"id": 7}, {"id": "7"}, {"id": None}]),
            make_activity_file(4, 3, []),
            make_activity_file(5, 3, None, content=None),
        ],
        expected=[
            (1, 1, "needed", 1, 1, 0),
            (2, 1, "redundant", 0, 1, 0),
            (3, 1, "needed", 1, 1, 1),
            (4, 1, "redundant", 0, 0, 0),
            (5, 1, "unusable", 0, 0, 0),
        ],
    ),
    "activity_latest_version": example(
        activity_snapshots=[
            make_activity_record(9, 7, 1),
            make_activity_record(2, 7, 2, name="a"),
            *[make_activity_record(3, 7, 2)] * 2,
            make_activity_record(4, None, 3),
        ],
        expected=[
            (
                7,
                3,
                1,
                timestamp_for_day(2),
                None,
                None,
                None,
                None,
                timestamp_for_day(1),
                3,
                2,
            )
        ],
    ),
    "activity_edit_log": example(
        activity_snapshots=[
            *[
                make_activity_record(1, 7, 1, name="a"),
                make_activity_record(2, 7, 2, name="passed over"),
            ],
            *[
                make_activity_record(3, 7, 2, name="A", commute=True),
                make_activity_record(4, 7, 3, name="a", commute=True),
            ],
        ],
        expected=[
            (7, timestamp_for_day(2), "name", "a", "A", None, None),
            (7, timestamp_for_day(2), "commute", None, None, None, 1.0),
            (7, timestamp_for_day(3), "name", "A", "a", None, None),
        ],
    ),
    "activities_deleted_at_source": example(
        outings=[
            outing(None),
            outing(1),
            outing(1, last_updated=timestamp_for_day(12)),
            outing(1, athlete_id=2),
        ],
        activity_snapshots=[
            make_activity_record(1, 1, 11),
            make_activity_record(2, None, 12),
        ],
        expected=[
            (1, 1, None, timestamp_for_day(11), timestamp_for_day(12)),
            (2, 1, timestamp_for_day(1), timestamp_for_day(10), timestamp_for_day(12)),
        ],
    ),
    "activity_speed_outliers": example(
        outings=[
            *[outing(1, "Run", speed, 1) for speed in [2] * 5 + [4] * 3 + [6, 7, None]],
            *[outing(1, "Ride", speed, 1) for speed in [1] * 8 + [99]],
        ],
        expected=[(10, 1, "Run", 7.0, 2.0, 3.5)],
    ),
    "sport_category_coverage": example(
        outings=[
            outing(1),
            outing(1, " run "),
            outing(1, " run ", athlete_id=2),
            outing(1, None),
        ],
        expected=[
            ("Run", "Running", 1, 1, 0.25, None),
            (" run ", "Others", 2, 2, 0.5, "Running"),
            ("(none)", "Others", 1, 1, 0.25, None),
        ],
    ),
    "gear_odometer_drops": example(
        gears=[
            make_gear_snapshot("g1", day, km)
            for day, km in enumerate([5, 9, None, 5, 4.996, 4, 0])
        ],
        expected=[
            ("g1", timestamp_for_day(3), timestamp_for_day(1), 9.0, 5.0, "return"),
            ("g1", timestamp_for_day(5), timestamp_for_day(4), 5.0, 4.0, "correction"),
            ("g1", timestamp_for_day(6), timestamp_for_day(5), 4.0, 0.0, "reset"),
        ],
    ),
    "star_orphans": example(
        outings=[
            outing(1, gear_id="g1"),
            *[outing(BEFORE_CALENDAR, gear_id="")] * 2,
            outing(None),
        ],
        gears=[
            make_gear_snapshot("g1", 1, 5),
            make_gear_snapshot("g1", 400, 5),
            make_gear_snapshot("g1", 401, None),
        ],
        expected=[
            *[
                ("activities", dimension, 4, 1, 2, 1)
                for dimension in ("gear", "calendar")
            ],
            ("activities", "snapshot", 4, 1, 0, 0),
            *[("gears", dimension, 2, 0, 0, 0) for dimension in ("gear", "snapshot")],
            ("gears", "calendar", 2, 0, 1, 1),
        ],
    ),
    "step_duration_stats": example(
        step_runs=[
            *[
                make_step_attempt(log_no, timestamp_for_day(1), log_no / 2)
                for log_no in [1, *range(1, 21)]
            ],
            *[
                make_step_attempt(21, timestamp_for_day(0.9), None, None),
                make_step_attempt(22, timestamp_for_day(0.9), -1, "TimedOut"),
            ],
        ],
        expected=[
            ("daily", "bronze", 202602, 20, 0, 105.0, 5.0, 9.5),
            ("daily", "bronze", 202601, 2, 1, *[None] * 3),
        ],
    ),
    "capacity_usage_by_day": example(
        step_runs=[
            make_step_attempt(
                log_no, timestamp_for_day(2) + timedelta(seconds=offset), seconds
            )
            for log_no, offset, seconds in [
                (1, -10, 30),
                (1, -10, 30),
                (2, -5, 2.5),
                (3, 320, 80),
                (4, 900, None),
            ]
        ]
        + [make_step_attempt(5, timestamp_for_day(4), 2 * 86_400 - 300)],
        expected=[
            (date_for_day(1), 12.5, 10.0, 10.0, 2, 1),
            (date_for_day(2), 100.0, 100.0, 700.0, 1, 0),
            (date_for_day(4), 86_400.0, 86_400.0, 86_400.0, 1, 1),
            (date_for_day(5), 86_100.0, 86_100.0, 86_400.0, 1, 0),
        ],
    ),
    "measures_with_subtotals": example(
        outings=[
            *[outing(1, "Run", 1000, 900)] * 2,
            outing(BEFORE_CALENDAR, None, 7000, athlete_id=2),
        ],
        expected=[
            (0, ALL, ALL, ALL, 3, 2, 9.0, 3.0, None, 18.0),
            (1, "2026", ALL, ALL, 2, 1, 2.0, 1.0, None, 4.0),
            (2, "2026", "Running", ALL, 2, 1, 2.0, 1.0, None, 4.0),
            (3, "2026", "Running", "Run", 2, 1, 2.0, 1.0, None, 4.0),
            (1, UNKNOWN, ALL, ALL, 1, 1, 7.0, 7.0, None, 0.0),
            (2, UNKNOWN, "Others", ALL, 1, 1, 7.0, 7.0, None, 0.0),
            (3, UNKNOWN, "Others", "(none)", 1, 1, 7.0, 7.0, None, 0.0),
        ],
    ),
    "visible_field_summaries": example(
        outings=[
            outing(1, "Run", 1005, 1800, 10.5, activity_name=""),
            outing(1.5, None, 1005),
        ],
        expected=[
            *[(field, "none", 1, 1, None) for field in ("activity_name", "sport_type")],
            *[(field, "none", 0, 0, None) for field in ("is_commute", "device")],
            *[
                ("sport_category", "none", 2, 2, None),
                ("activity_date", "none", 2, 1, None),
            ],
            *[
                ("distance_km", "sum", 2, None, 2.02),
                ("moving_time_min", "sum", 1, None, 30.0),
            ],
            *[
                ("elevation_gain_m", "sum", 1, None, 11.0),
                ("vam_mh", "sum", 2, None, 21.0),
            ],
            *[
                (field, "sum", 0, None, None)
                for field in ("avg_heart_rate", "max_heart_rate", "avg_power")
            ],
        ],
    ),
    "real_rides_by_month": example(
        outings=[
            *[outing(1, sport, 10_000, 1800) for sport in ("Ride", "VirtualRide")],
            *[outing(0.9, "EBikeRide", None, 60), outing(None, "Ride", 5000, 0)],
        ],
        expected=[
            (1, 202602, 1, 10.0, 30.0, None, 20.0),
            (1, 202601, 1, None, 1.0, None, None),
            (1, 0, 1, 5.0, 0.0, None, 0.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name: str, folder: str) -> list[tuple]:
        return to_tuples(QUERIES[name](spark, folder))

    folders = {
        name: write_dataset(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_query, name, folder)
            for name, folder in folders.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
