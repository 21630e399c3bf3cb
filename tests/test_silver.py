"""Tests for which rows the silver jobs write, quarantine and leave unchanged. Malformed files are synthetic."""

import pytest

from tests.rows import (
    make_activity_file,
    timestamp_for_day,
    make_gear_file,
    make_activity_record,
    make_gear_snapshot,
    make_staged_activity,
)
from tests.support import Stopped, assert_same_rows, create_df, crash_before_commit
from trailhouse.plans import bronze, silver_activities, silver_gears
from trailhouse.schemas import ACTIVITY_RECORDS, GEAR_RECORDS, RAW_FILES, STG_ACTIVITIES
from trailhouse.sources.raw_files import write_files

STAGED_ROWS = [
    make_staged_activity(activity_id, activity_name="staged")
    for activity_id in (1, 2, 3, 4)
]
RECORDS = [
    make_activity_record(1, 1, 9, name="older than the staged row"),
    make_activity_record(2, 2, 10, name="first in its file"),
    make_activity_record(3, 2, 10, name=None),
    make_activity_record(4, 3, 12, name="staged"),
    make_activity_record(5, 5, 2, name="new"),
    *[make_activity_record(6, None, 12, name="no id")] * 2,
]


@pytest.fixture
def records(spark, lake):
    silver_activities.seed_activities(
        lake, create_df(spark, STG_ACTIVITIES, STAGED_ROWS)
    )
    return create_df(spark, ACTIVITY_RECORDS, RECORDS)


def names(lake):
    return silver_activities.read_activities(lake).select(
        "activity_id", "activity_name", "last_updated"
    )


def test_initial_load_keeps_latest_record_per_activity_and_quarantines_invalid_input(
    spark, lake
):
    files = [
        make_activity_file(1, 2, [{"id": 7, "name": "earlier copy of the run"}]),
        make_activity_file(
            2,
            2,
            [
                {"id": 7, "name": "earlier in the file"},
                {"id": "7", "name": "kept"},
                {"id": "x"},
            ],
        ),
        make_activity_file(
            3, 1, [{"id": 7, "name": "older run that landed late"}, {"id": 8}]
        ),
        make_activity_file(4, 3, None, content='[{"id": 7, "na'),
    ]
    write_files(create_df(spark, RAW_FILES, files), lake.raw_activities)
    assert silver_activities.load_all_files(lake) == {
        "rows": 2,
        "unusable_files": 1,
        "without_id": 1,
    }
    assert_same_rows(
        names(lake),
        [(7, "kept", timestamp_for_day(2)), (8, None, timestamp_for_day(1))],
    )
    assert_same_rows(
        lake.unusable_activity_files.read().select("file_id", "reason"),
        [(4, "bad_json")],
    )
    missing_id_df = lake.elements_without_id.read().select(
        "file_id", "element_no", "content", "reason"
    )
    assert_same_rows(missing_id_df, [(2, 3, '{"id":"x"}', "no_id")])


def test_merge_is_atomic_and_idempotent(lake, records):
    with crash_before_commit("stg_activities"), pytest.raises(Stopped):
        silver_activities.merge_activity_records(lake, records)
    assert_same_rows(
        names(lake),
        [
            (activity_id, "staged", timestamp_for_day(10))
            for activity_id in (1, 2, 3, 4)
        ],
    )

    expected = [
        (1, "staged", timestamp_for_day(10)),
        (2, None, timestamp_for_day(10)),
        (3, "staged", timestamp_for_day(12)),
        (4, "staged", timestamp_for_day(10)),
        (5, "new", timestamp_for_day(2)),
    ]
    for _ in range(2):
        assert silver_activities.merge_activity_records(lake, records) == {
            "rows": 5,
            "without_id": 1,
        }
        assert_same_rows(names(lake), expected)
    assert_same_rows(
        lake.records_without_id.read().select("record_no", "name"), [(6, "no id")]
    )


def test_merge_creates_missing_table(spark, lake):
    assert (
        silver_activities.merge_activity_records(
            lake, create_df(spark, ACTIVITY_RECORDS, RECORDS)
        )["rows"]
        == 4
    )


def test_repeated_upsert_detects_no_changes_and_skips_write(lake, records):
    first_result = silver_activities.merge_changed_records(lake, records)
    assert_same_rows(
        first_result,
        enumerate(["stale", "updated", "unchanged", "absent", "inserted"], 1),
    )
    assert_same_rows(
        names(lake).filter("activity_id = 3"), [(3, "staged", timestamp_for_day(10))]
    )

    version = lake.stg_activities.version()
    second_result = silver_activities.merge_changed_records(lake, records)
    assert_same_rows(
        second_result,
        enumerate(["stale", "unchanged", "unchanged", "absent", "unchanged"], 1),
    )
    assert lake.stg_activities.version() == version


def test_gear_rebuild_keeps_first_file_per_distance(spark, lake):
    gears = [
        (1000, "Blue"),
        (1004, "Renamed"),
        (2000, "Renamed"),
        ("1000", "Renamed"),
        ("n/a", "Renamed"),
    ]
    files = [
        make_gear_file(day, day, {"id": "g1", "distance": m, "name": name})
        for day, (m, name) in enumerate(gears)
    ]
    write_files(
        create_df(spark, RAW_FILES, [*files, make_gear_file(9, 9, {"name": "no id"})]),
        lake.raw_gears,
    )
    assert silver_gears.rebuild_gears_from_files(lake) == {"rows": 3}
    assert_same_rows(
        lake.stg_gears.read().select("file_id", "distance_km"),
        [(0, 1.0), (2, 2.0), (4, None)],
    )
    assert_same_rows(
        lake.unusable_gear_files.read().select("file_id", "reason"), [(9, "no_id")]
    )


def test_missing_gear_folder_is_logged_and_table_is_preserved(spark, lake, caplog):
    readings_df = silver_gears.readings_from_records(
        create_df(spark, GEAR_RECORDS, [make_gear_snapshot("g1", 1, 5)])
    )
    silver_gears.rebuild_gears(lake, readings_df)
    assert silver_gears.rebuild_gears_from_files(lake) is None
    assert "no gear folder" in caplog.text
    assert lake.stg_gears.read().count() == 1


def test_gear_history_keeps_reverts_and_renames_omitted_from_wear_states(spark, lake):
    daily_readings = [(5, "Blue"), (5, "Blue"), (9, "Blue"), (5, "Blue"), (5, "Red")]
    records_df = create_df(
        spark,
        GEAR_RECORDS,
        [
            make_gear_snapshot("g1", day, km, name=name)
            for day, (km, name) in enumerate(daily_readings)
        ],
    )
    silver_gears.publish_gear_history(
        lake, silver_gears.readings_from_records(records_df)
    )
    history_df = lake.gear_history.read().select(
        "valid_from", "valid_to", "distance_km", "gear_name"
    )
    closed_versions = [
        (timestamp_for_day(0), timestamp_for_day(2), 5.0, "Blue"),
        (timestamp_for_day(2), timestamp_for_day(3), 9.0, "Blue"),
        (timestamp_for_day(3), timestamp_for_day(4), 5.0, "Blue"),
    ]
    assert_same_rows(
        history_df, [*closed_versions, (timestamp_for_day(4), None, 5.0, "Red")]
    )


def test_late_arriving_reading_splits_interval_despite_crashes_and_replays(spark, lake):
    def merge(*records: dict) -> None:
        silver_gears.merge_wear_history(
            lake,
            silver_gears.readings_from_records(create_df(spark, GEAR_RECORDS, records)),
        )

    merge(
        make_gear_snapshot("g1", 1, 5),
        make_gear_snapshot("g1", 3, 5),
        make_gear_snapshot("g2", 1, 7),
    )
    unchanged_row = ("g2", timestamp_for_day(1), None, 7.0)
    late_reading = make_gear_snapshot("g1", 2, 6)
    for table in ("wear_readings", "wear_history"):
        with crash_before_commit(table), pytest.raises(Stopped):
            merge(late_reading)
        assert_same_rows(
            lake.wear_history.read(),
            [("g1", timestamp_for_day(1), None, 5.0), unchanged_row],
        )

    merge(late_reading)
    version = lake.wear_history.version()
    merge(late_reading)
    split_intervals = [
        ("g1", timestamp_for_day(1), timestamp_for_day(2), 5.0),
        ("g1", timestamp_for_day(2), timestamp_for_day(3), 6.0),
        ("g1", timestamp_for_day(3), None, 5.0),
    ]
    assert_same_rows(lake.wear_history.read(), [*split_intervals, unchanged_row])
    assert lake.wear_history.version() == version


def test_late_arriving_reading_rewrites_only_one_history_bucket(spark, lake):
    def merge_and_list_folders(records: list[dict]) -> set[str]:
        silver_gears.merge_wear_history(
            lake,
            silver_gears.readings_from_records(create_df(spark, GEAR_RECORDS, records)),
        )
        return set(lake.wear_history.version().folders)

    folders_before = merge_and_list_folders(
        [make_gear_snapshot(f"g{number}", 5, number) for number in range(100)]
    )
    assert (
        len(folders_before - merge_and_list_folders([make_gear_snapshot("g7", 1, 2)]))
        == 1
    )
    assert lake.wear_history.read().count() == 101


def test_incremental_gear_load_matches_full_rebuild_after_crash(spark, lake):
    batches = [
        [make_gear_snapshot("g1", 5, 20, name="Red"), make_gear_snapshot("g2", 5, 7)],
        [
            make_gear_snapshot("g1", 2, 20, name="Blue"),
            make_gear_snapshot("g1", 5.5, 30, name="Green"),
            make_gear_snapshot("g3", 1, None),
        ],
    ]
    for records in batches:
        bronze.land_records(
            create_df(spark, GEAR_RECORDS, records),
            lake.gear_records,
            ["gear_id", "snapshot_at"],
        )
        with crash_before_commit("stg_gear_descriptions"), pytest.raises(Stopped):
            silver_gears.load_what_is_new(lake)
        silver_gears.load_what_is_new(lake)
    readings_df = silver_gears.readings_from_records(
        create_df(spark, GEAR_RECORDS, sum(batches, []))
    )
    assert_same_rows(lake.stg_gears.read(), silver_gears.wear_states(readings_df))
    assert_same_rows(lake.gear_days.read(), silver_gears.odometer_days(readings_df))
    assert_same_rows(
        lake.stg_gear_descriptions.read().select("gear_name"),
        [("Green",), (None,), (None,)],
    )
