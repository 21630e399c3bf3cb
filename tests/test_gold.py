"""Tests for gold table edge cases and incremental updates."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import collect_set

from tests.rows import (
    REPORTING,
    timestamp_for_day,
    make_activity_record,
    make_gear_snapshot,
    make_staged_activity,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    create_df,
    crash_before_commit,
    write_dataset,
)
from trailhouse.plans import gold, incremental, silver_activities, silver_gears
from trailhouse.plans.queries import gold_calendar_dimension
from trailhouse.plans.sports import default_categories
from trailhouse.reporting import Reporting
from trailhouse.schemas import ACTIVITY_RECORDS, DIM_GEARS, GEAR_RECORDS, STG_ACTIVITIES
from trailhouse.session import settings
from trailhouse.sources.checks import CheckFailed

DECEMBER = datetime(2025, 12, 31, 23, 59)
JANUARY = timestamp_for_day(0.999)
FEBRUARY = timestamp_for_day(1)
MARCH = timestamp_for_day(40)
STAGED_ROWS = [
    make_staged_activity(
        1,
        DECEMBER,
        sport_type="TrailRun",
        distance_m=1005.0,
        moving_time_s=1800,
        gear_id="g1",
    ),
    make_staged_activity(2, JANUARY, sport_type="run", moving_time_s=0, gear_id=""),
    make_staged_activity(3, FEBRUARY, sport_type="Rowing", moving_time_s=1),
    make_staged_activity(4, MARCH, sport_type="Swim"),
    make_staged_activity(5, None),
]


@pytest.fixture
def categories(spark):
    return default_categories(spark)


def publish(lake, categories, month: int = 202602) -> dict:
    staged_df = create_df(lake.spark, STG_ACTIVITIES, STAGED_ROWS)
    silver_activities.seed_activities(lake, staged_df)
    return gold.publish_activity_fact(lake, staged_df, categories, month)


def publish_gears(lake) -> None:
    records_df = create_df(
        lake.spark,
        GEAR_RECORDS,
        [make_gear_snapshot("g1", day, km) for day, km in [(-40, 5), (0, 9), (2, 5)]],
    )
    gold.publish_gear_fact(
        lake, silver_gears.wear_states(silver_gears.readings_from_records(records_df))
    )


def assert_equals_rebuild(lake, categories, month: int = 202602) -> None:
    rebuilt_df = gold.activity_fact(
        silver_activities.read_activities(lake), categories, month
    )
    assert_same_rows(lake.fct_activities.read(), rebuilt_df)


def list_partition_files(lake, month: int) -> set[str]:
    return {
        path for path in lake.fct_activities.read().inputFiles() if f"={month}/" in path
    }


def test_publish_activity_fact_writes_rows_and_returns_control_totals(lake, categories):
    control_totals = publish(lake, categories)
    assert_same_rows(
        lake.fct_activities.read().select(
            "snapshot_activity_key", "snapshot_id", "sport_category", "distance_km"
        ),
        [
            ("1-202512-Historical", "202512-Historical", "Running", 1.01),
            ("2-202601-Historical", "202601-Historical", "Others", None),
            ("3-202602-Current", "202602-Current", "Fitness", None),
            ("4-202603-Current", "202603-Current", "Swimming", None),
            ("5-Historical", None, "Others", None),
        ],
    )
    assert control_totals == {
        "reporting_month": 202602,
        "rows": 5,
        "current_rows": 2,
        "historical_rows": 3,
        "undated_rows": 1,
        "no_time_rows": 3,
        "no_gear_rows": 4,
        "other_sport_rows": 2,
    }


def test_snapshot_dimension_requires_and_covers_both_fact_tables(lake, categories):
    publish(lake, categories)
    with pytest.raises(FileNotFoundError, match="fct_gears"):
        gold.publish_snapshot_dimension(lake)
    publish_gears(lake)
    assert gold.publish_snapshot_dimension(lake) == {"rows": 5}
    january_df = (
        lake.dim_snapshot.read()
        .filter("snapshot_month_key = 202601")
        .select("snapshot_label")
    )
    assert_same_rows(january_df, [("202601 (Current)",), ("202601 (Historical)",)])


def test_gear_dimension_rejects_duplicate_keys(spark, lake):
    with pytest.raises(CheckFailed, match="repeated key"):
        gold.publish_gear_dimension(
            lake, create_df(spark, DIM_GEARS, [{"gear_id": "g1"}] * 2)
        )


def test_calendar_covers_every_day_and_uses_iso_weeks_at_year_boundaries(spark):
    calendar = {
        day.date: day for day in gold.calendar_dimension(spark, REPORTING).collect()
    }
    assert len(calendar) == 1461
    assert sum(day.is_current_month for day in calendar.values()) == 28
    expected = (
        2023,
        1,
        "January",
        "Q1",
        "Q1 23",
        20231,
        "Jan 23",
        202301,
        52,
        "W52 22",
        202252,
        1,
        "Sunday",
        True,
        False,
    )
    assert calendar[date(2023, 1, 1)][1:] == expected
    assert [
        calendar[day].week_year for day in (date(2024, 12, 30), date(2026, 12, 31))
    ] == ["W01 25", "W53 26"]


@pytest.mark.parametrize("day", [date(999, 1, 1), date(2011, 12, 30)])
def test_calendar_handles_early_years_and_dates_skipped_by_session_time_zone(
    spark, day
):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        calendar_df = gold.calendar_dimension(spark, Reporting(day, day, day))
        assert_same_rows(calendar_df.select("date", "day_name"), [(day, f"{day:%A}")])


def test_apply_records_rewrites_only_changed_partitions(spark, lake, categories):
    publish(lake, categories)
    files_before = list_partition_files(lake, 202601) | list_partition_files(
        lake, 202603
    )
    changes = [
        make_activity_record(1, 1, 12, FEBRUARY),
        make_activity_record(2, 4, 12, MARCH, sport_type="Swim"),
        make_activity_record(3, 6, 12, None),
    ]
    records_df = create_df(spark, ACTIVITY_RECORDS, changes)

    report_df = incremental.apply_records(lake, records_df, categories, 202602)
    expected = [
        (0, 1, 2, True),
        (202512, 1, 0, True),
        (202601, 1, 1, False),
        (202602, 1, 2, True),
    ]
    months_df = report_df.select("month_key", "rows_before", "rows_after", "rewritten")
    assert_same_rows(months_df, [*expected, (202603, 1, 1, False)])
    assert len(files_before) == 2 and files_before == list_partition_files(
        lake, 202601
    ) | list_partition_files(lake, 202603)
    assert_equals_rebuild(lake, categories)

    versions = lake.fct_activities.version(), lake.stg_activities.version()
    assert (
        incremental.apply_records(lake, records_df, categories, 202602)
        .filter("rewritten")
        .isEmpty()
    )
    assert (lake.fct_activities.version(), lake.stg_activities.version()) == versions


def test_apply_records_recovers_from_crash_between_fact_and_silver_commits(
    spark, lake, categories
):
    publish(lake, categories)
    records_df = create_df(
        spark, ACTIVITY_RECORDS, [make_activity_record(1, 1, 12, FEBRUARY)]
    )
    with crash_before_commit("stg_activities"), pytest.raises(Stopped):
        incremental.apply_records(lake, records_df, categories, 202602)
    incremental.apply_records(lake, records_df, categories, 202602)
    assert_equals_rebuild(lake, categories)


def test_roll_over_rejects_invalid_or_mismatched_reporting_month(lake, categories):
    publish(lake, categories, 202601)
    with pytest.raises(ValueError, match="yyyyMM"):
        incremental.roll_over(lake, 202601, 202613)
    with pytest.raises(CheckFailed, match="does not stand at 202602"):
        incremental.roll_over(lake, 202602, 202603)
    assert lake.fct_activities.version().number == 1


def test_roll_over_matches_full_rebuild_and_updates_dimensions(lake, categories):
    publish(lake, categories, 202601)
    publish_gears(lake)
    gold.publish_snapshot_dimension(lake)
    gold.publish_calendar(lake, REPORTING)
    files_before = list_partition_files(lake, 202512)

    key_changes_df = incremental.roll_over(lake, 202601, 202603).select(
        "old_activity_key", "new_activity_key"
    )
    assert_same_rows(
        key_changes_df,
        [
            ("2-202601-Current", "2-202601-Historical"),
            ("3-202602-Current", "3-202602-Historical"),
        ],
    )
    assert incremental.roll_over(lake, 202601, 202603).isEmpty()
    assert_equals_rebuild(lake, categories, 202603)
    assert files_before and list_partition_files(lake, 202512) == files_before
    february_df = lake.dim_snapshot.read().filter("snapshot_month_key = 202602")
    assert_same_rows(february_df.select("snapshot_type"), [("Historical",)])
    assert_same_rows(
        lake.dim_calendar.read()
        .filter("is_current_month")
        .agg(collect_set("month_key")),
        [([202603],)],
    )


def test_outlier_dates_do_not_extend_calendar_beyond_published_range(
    spark, lake, tmp_path
):
    activities = [
        make_staged_activity(1, datetime(1, 1, 1)),
        make_staged_activity(2, datetime(9999, 12, 31)),
        make_staged_activity(3, FEBRUARY),
    ]
    calendar_df = gold_calendar_dimension(
        spark, write_dataset(tmp_path, staged_activities=activities, gear_snapshots=[])
    )
    gold.publish_calendar(lake, REPORTING)
    assert_same_rows(
        calendar_df.drop("activities", "gear_snapshots"), lake.dim_calendar.read()
    )
    assert_same_rows(
        calendar_df.filter("activities > 0").select("date", "activities"),
        [(date(2026, 2, 1), 1)],
    )
