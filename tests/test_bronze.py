"""Tests for bronze layer output. All API responses, including truncated ones, are synthetic."""

import json
from pathlib import Path

import pytest

from tests.rows import (
    make_activity_file,
    timestamp_for_day,
    make_gear_file,
    make_activity_record,
    make_api_responses,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    create_df,
    count_shuffled_rows,
    crash_before_commit,
    write_dataset,
)
from trailhouse.audits import raw
from trailhouse.plans import bronze
from trailhouse.plans.queries import (
    bronze_gear_refresh_ids,
    silver_activities_first_load,
)
from trailhouse.schemas import ACTIVITY_RECORDS, API_RESPONSES, RAW_FILES
from trailhouse.session import settings
from trailhouse.sources.dataset import Dataset
from trailhouse.sources.raw_files import read_files
from trailhouse.sources.sizes import SMALL_TABLE_BYTES_SETTING


def test_lands_only_complete_runs_preserving_element_content_and_order(spark, lake):
    pages = [
        {"page_no": page_no, "body": f'[{{"id": {page_no}, "km": 1.50}}]\n'}
        for page_no in range(11, 0, -1)
    ]
    responses = make_api_responses(
        {"page_no": 2, "body": '[{"id": "superseded by a later call"}]'},
        *pages,
        {"page_no": 12, "body": "[ ]"},
        {"page_no": 13, "body": '[{"id": "after the end"}]'},
        {"athlete_id": 2, "page_no": 1, "body": "[]"},
        {"athlete_id": 3, "page_no": 1, "body": "[{}]"},
        {"athlete_id": 3, "page_no": 3, "body": "[]"},
        {"athlete_id": 4, "page_no": 1, "body": "[]", "http_status": 429},
        {"athlete_id": 5, "page_no": 1, "body": '[{"id": 1'},
    )
    outcomes_df = bronze.land_activity_pages(
        create_df(spark, API_RESPONSES, responses * 2), lake.raw_activities
    )

    expected = [(1, "landed", 12, 11), (2, "landed", 1, 0), (3, "failed", 2, None)]
    expected += [(4, "failed", 1, None), (5, "failed", 1, None)]
    assert_same_rows(
        outcomes_df.select("athlete_id", "outcome", "stop_page", "activity_count"),
        expected,
    )
    files_by_athlete = {
        file.athlete_id: file for file in read_files(lake.raw_activities).collect()
    }
    assert sorted(files_by_athlete) == [1, 2]
    assert (
        files_by_athlete[1].file_name == "activities_full_history_20260201_000000.json"
    )
    assert json.loads(files_by_athlete[1].content, parse_float=str) == [
        {"id": page_no, "km": "1.50"} for page_no in range(1, 12)
    ]
    assert json.loads(files_by_athlete[2].content) == []


def test_broadcast_size_of_landed_runs_excludes_file_names(spark, lake):
    num_runs = 1000
    file_name = "activities_full_history_20260201_000000.json"
    pages = [
        {"athlete_id": athlete_id, "page_no": 1, "body": "[]"}
        for athlete_id in range(num_runs)
    ]
    responses_df = create_df(spark, API_RESPONSES, make_api_responses(*pages))

    def measure_shuffle() -> int:
        return count_shuffled_rows(
            spark, lambda: bronze.land_activity_pages(responses_df, lake.raw_activities)
        )

    with settings(spark, {SMALL_TABLE_BYTES_SETTING: num_runs * len(file_name)}):
        low_threshold_shuffled_rows = measure_shuffle()
    landed_df = read_files(lake.raw_activities).select("athlete_id", "file_name")
    assert_same_rows(
        landed_df, [(athlete_id, file_name) for athlete_id in range(num_runs)]
    )
    assert low_threshold_shuffled_rows == measure_shuffle()


def test_reports_failed_gear_calls_and_lands_successful_ones(spark, lake):
    responses = make_api_responses(
        {"gear_id": "g1", "http_status": 500},
        {"gear_id": "g1", "body": '{ "name": "Été" }'},
        {"gear_id": "g2", "body": "{}"},
        {"gear_id": "g2", "http_status": None},
        {"gear_id": "g3", "body": "[{}]"},
    )
    report_df = bronze.land_gear_calls(
        create_df(spark, API_RESPONSES, responses), lake.raw_gears
    )
    expected = [("g1", True, 2), ("g2", False, 2), ("g3", False, 1)]
    assert_same_rows(report_df.select("gear_id", "landed", "attempts"), expected)
    files_df = read_files(lake.raw_gears).select("file_name", "content")
    assert_same_rows(files_df, [("gear_g1_20260201_000000.json", '{ "name": "Été" }')])


def test_file_landing_is_idempotent(spark, lake):
    responses_df = create_df(
        spark,
        API_RESPONSES,
        make_api_responses(
            {"page_no": 1, "body": "[]"}, {"gear_id": "g1", "body": "{}"}
        ),
    )

    def land_and_get_mtimes() -> dict[Path, int]:
        bronze.land_activity_pages(responses_df, lake.raw_activities)
        bronze.land_gear_calls(responses_df, lake.raw_gears)
        return {
            file: file.stat().st_mtime_ns
            for file in Path(lake.root.path).rglob("*")
            if file.is_file()
        }

    initial_mtimes = land_and_get_mtimes()
    assert len(initial_mtimes) == 2 and land_and_get_mtimes() == initial_mtimes


def test_gear_refresh_ids_do_not_require_staged_table(spark, tmp_path):
    records = [
        make_activity_record(record_no, None, 1, gear_id=gear_id)
        for record_no, gear_id in enumerate(["g1", "g1", "", None])
    ]
    dataset_dir = write_dataset(tmp_path, activity_snapshots=records)
    assert_same_rows(
        bronze_gear_refresh_ids(spark, dataset_dir), [(1, "g1", True, False)]
    )


def test_skips_already_landed_records(spark, lake):
    def land(*records: dict) -> int:
        return bronze.land_records(
            create_df(spark, ACTIVITY_RECORDS, records),
            lake.activity_records,
            ["record_no"],
        )

    assert (
        land(
            make_activity_record(1, 7, 1),
            make_activity_record(1, 7, 1),
            make_activity_record(2, 8, 5),
        )
        == 3
    )
    assert land(make_activity_record(2, 8, 5), make_activity_record(3, 9, 6)) == 1
    assert land() == 0
    assert_same_rows(
        lake.activity_records.read().select("record_no"), [(1,), (1,), (2,), (3,)]
    )


def test_archives_each_batch_exactly_once_and_unchanged(spark, lake):
    first_batch = [
        make_activity_record(1, None, 1.5, name='two\nlines "é"', distance=0.1 + 0.2)
    ] * 2
    second_batch = [
        make_activity_record(2, 7, 1.25, landed_at=timestamp_for_day(2)),
        make_activity_record(3, 7, 2.000001),
    ]
    all_records_df = create_df(spark, ACTIVITY_RECORDS, first_batch + second_batch)
    assert (
        bronze.archive_batches(
            create_df(spark, ACTIVITY_RECORDS, first_batch), lake.archive
        )
        == 2
    )
    initial_files = set(lake.archive.read().inputFiles())

    with crash_before_commit("archive"), pytest.raises(Stopped):
        bronze.archive_batches(all_records_df, lake.archive)
    assert [bronze.archive_batches(all_records_df, lake.archive) for _ in range(2)] == [
        2,
        0,
    ]

    archived_df = lake.archive.read()
    assert (
        sorted(archived_df.select(*ACTIVITY_RECORDS).collect())
        == all_records_df.collect()
    )
    assert initial_files < set(archived_df.inputFiles())
    assert all("/run_date=2026-02-0" in path for path in archived_df.inputFiles())


def test_late_records_for_archived_date_raise(spark, lake):
    bronze.archive_batches(
        create_df(spark, ACTIVITY_RECORDS, [make_activity_record(1, 7, 1)]),
        lake.archive,
    )
    with pytest.raises(
        ValueError, match="2026-02-01 is archived with 1 records, but has 2"
    ):
        bronze.archive_batches(
            create_df(
                spark,
                ACTIVITY_RECORDS,
                [make_activity_record(1, 7, 1), make_activity_record(2, 7, 1.5)],
            ),
            lake.archive,
        )


def test_files_marked_needed_in_manifest_rebuild_full_silver_table(
    spark, lake, awkward, tmp_path
):
    files_df = Dataset(spark, str(awkward))["activity_files"]
    metrics = raw.publish_retention_manifest(lake, files_df)
    assert (
        metrics["needed"] + metrics["redundant"] + metrics["unusable"]
        == files_df.count()
        > metrics["needed"]
    )
    needed_df = files_df.join(
        lake.retention_manifest.read().filter("status = 'needed'"),
        "file_id",
        "left_semi",
    )
    dataset_dir = write_dataset(
        tmp_path, activity_files=needed_df.toArrow().to_pylist()
    )
    assert_same_rows(
        silver_activities_first_load(spark, dataset_dir),
        silver_activities_first_load(spark, str(awkward)),
    )


def test_quarantine_preserves_content_and_counts_every_file(spark, lake):
    activity_files_df = create_df(
        spark,
        RAW_FILES,
        [
            make_activity_file(1, 1, []),
            make_activity_file(2, 1, None, content="<html>"),
        ],
    )
    gear_files_df = create_df(
        spark,
        RAW_FILES,
        [
            make_gear_file(1, 1, {}),
            make_gear_file(2, 1, {"id": "g1"}),
            make_gear_file(3, 1, {"id": "b"}),
        ],
    )
    counts = raw.quarantine_files(lake, activity_files_df, gear_files_df)
    assert counts == {
        "activity": {"usable": 1, "unusable": 1},
        "gear": {"usable": 2, "unusable": 1},
    }
    quarantined_df = raw.read_quarantined_files(lake).select(
        "kind", "file_id", "content", "reason"
    )
    assert_same_rows(
        quarantined_df,
        [("activity", 2, "<html>", "bad_json"), ("gear", 1, "{}", "no_id")],
    )


def test_rejected_values_are_stored_verbatim_and_counted_per_field(spark, lake):
    elements = [
        {"id": 1, "distance": "12,5", "moving_time": "3600", "commute": None},
        {"distance": [1]},
    ]
    metrics = raw.publish_rejected_values(
        lake, create_df(spark, RAW_FILES, [make_activity_file(9, 1, elements)])
    )
    assert {name: count for name, count in metrics.items() if count} == {
        "rows": 3,
        "distance": 2,
        "id": 1,
    }
    expected = [
        (9, 1, "distance", "string", '"12,5"'),
        (9, 2, "distance", "array", "[1]"),
        (9, 2, "id", "null", None),
    ]
    assert_same_rows(lake.rejected_values.read(), expected)
