"""End-to-end tests for incremental, failed and resumed refreshes. API responses are synthetic."""

import json
from pathlib import Path

import pytest

from tests.rows import (
    REPORTING,
    make_activity_file,
    timestamp_for_day,
    make_gear_file,
    make_activity_record,
    make_api_responses,
    make_gear_snapshot,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    measure_result_bytes,
    create_df,
    crash_before_commit,
    write_dataset,
)
from trailhouse.audits import runs
from trailhouse.plans import refresh
from trailhouse.plans.lake import Lake
from trailhouse.plans.queries import refresh_from_api
from trailhouse.plans.run_log import Run, read_outcomes, read_steps
from trailhouse.sources.dataset import TABLES

MONDAY_BATCH = {
    "activity_files": [
        make_activity_file(
            1, 2, [{"id": 1, "name": "Monday"}, {"id": 2, "sport_type": "Hike"}]
        )
    ],
    "gear_files": [
        make_gear_file(1, 2, {"id": "g1", "name": "Blue", "distance": 5000})
    ],
    "activity_snapshots": [
        make_activity_record(1, 3, 2, timestamp_for_day(-3), name="Monday")
    ],
    "gear_snapshots": [make_gear_snapshot("b1", 2, 100)],
}
TUESDAY_BATCH = {
    "activity_files": [make_activity_file(2, 3, [{"id": 1, "name": "Tuesday"}])],
    "gear_files": [make_gear_file(2, 3, {"id": "g1", "name": "Red", "distance": 5000})],
    "activity_snapshots": [
        make_activity_record(2, 3, 3, timestamp_for_day(1), name="Tuesday"),
        *MONDAY_BATCH["activity_snapshots"],
    ],
    "gear_snapshots": [
        make_gear_snapshot("b1", 3, 130),
        make_gear_snapshot("b1", 0, 90, landed_at=timestamp_for_day(3)),
    ],
}
COMBINED_BATCH = {
    table: MONDAY_BATCH[table] + TUESDAY_BATCH[table] for table in MONDAY_BATCH
}


def delivery(spark, tables: dict[str, list[dict]]) -> refresh.Delivery:
    return refresh.Delivery(
        **{
            table: create_df(spark, TABLES[table], rows)
            for table, rows in tables.items()
        }
    )


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("unbroken")))
    refresh.refresh(lake, REPORTING, delivery(spark, COMBINED_BATCH), "sequential")
    return lake


def assert_same_tables(actual_lake: Lake, expected_lake: Lake) -> None:
    for actual_table, expected_table in zip(
        actual_lake.main_tables, expected_lake.main_tables
    ):
        assert_same_rows(actual_table.read(), expected_table.read())


def test_sequential_refresh_logs_steps_in_order(spark, unbroken):
    steps = read_steps(unbroken).orderBy("started_at").collect()
    assert [(step.step_name, step.row_count) for step in steps] == [
        *zip(refresh.STEP_NAMES, [10, 3, 3, 4, 4, 3, 1461])
    ]
    assert all(
        earlier.ended_at <= later.started_at for earlier, later in zip(steps, steps[1:])
    )
    assert_same_rows(read_outcomes(unbroken), [(1, "sequential", 1, runs.SUCCESS)])
    assert (
        runs.compute_run_outcomes(
            read_steps(unbroken), refresh.step_dependencies(spark)
        )
        .first()
        .outcome
        == runs.SUCCESS
    )


def test_rename_with_unchanged_distance_updates_gear_dimension(unbroken):
    assert_same_rows(
        unbroken.dim_gears.read().select("gear_id", "gear_name"),
        [("g1", "Red"), ("b1", None)],
    )


def test_incremental_refreshes_read_only_new_files_and_match_full_refresh(
    spark, lake, unbroken
):
    refresh.refresh(lake, REPORTING, delivery(spark, MONDAY_BATCH))
    for folder in (lake.raw_activities, lake.raw_gears):
        (loaded_file,) = Path(folder.path).rglob("*.json")
        loaded_file.write_text(
            "spoilt by the test, so that reading it again would show"
        )
    for _ in range(2):
        refresh.refresh(lake, REPORTING, delivery(spark, TUESDAY_BATCH))
        assert_same_tables(lake, unbroken)
    assert (
        lake.unusable_activity_files.read().isEmpty()
        and lake.unusable_gear_files.read().isEmpty()
    )


def test_resume_reruns_only_incomplete_steps(spark, lake, unbroken):
    with crash_before_commit("stg_gears"), pytest.raises(
        refresh.RefreshFailed, match="silver_gears"
    ):
        refresh.refresh(lake, REPORTING, delivery(spark, COMBINED_BATCH))
    assert read_outcomes(lake).first().outcome == runs.FAILURE
    assert not lake.stg_gears.exists()

    run = refresh.resume(Lake(spark, lake.root.path))
    retried_steps = {
        step.step_name for step in run.steps().filter("attempt = 2").collect()
    }
    assert retried_steps == {"silver_gears", "gold_gears", "dim_snapshot"}
    assert lake.fct_activities.version().number == 1
    assert_same_rows(read_outcomes(lake), [(1, "daily", 2, runs.SUCCESS)])
    assert_same_tables(lake, unbroken)


@pytest.mark.parametrize(
    ("graph_name", "still_run"),
    [
        ("sequential", {"bronze"}),
        ("daily", {"bronze", "silver_gears", "gold_gears", "dim_calendar"}),
    ],
)
def test_step_failure_skips_only_downstream_steps(lake, graph_name, still_run):
    completed_steps = set()

    def make_step(name: str):
        def action() -> int:
            if name == "silver_activities":
                raise Stopped(name)
            completed_steps.add(name)
            return 0

        return action

    with pytest.raises(refresh.RefreshFailed, match="silver_activities"):
        refresh.run_steps(
            Run.begin(lake, graph_name, REPORTING),
            {name: make_step(name) for name in refresh.STEP_NAMES},
        )
    assert completed_steps == still_run


def test_resume_requires_delivery_after_interrupted_bronze_step(lake):
    with pytest.raises(FileNotFoundError, match="no run"):
        refresh.resume(lake)
    Run.begin(lake, "daily", REPORTING).record_step(
        1, runs.IN_PROGRESS, step_name="bronze", started_at=timestamp_for_day(1)
    )
    with pytest.raises(ValueError, match="pass the delivery again"):
        refresh.resume(lake)


def test_unknown_graph_is_rejected_before_any_write(lake):
    with pytest.raises(ValueError, match="unknown graph"):
        refresh.refresh(lake, REPORTING, graph_name="hourly")
    assert not lake.root.exists()


def test_only_complete_api_runs_are_loaded_into_star_schema(spark, tmp_path):
    def make_page(page_no: int, day: int, *activities: tuple) -> dict:
        elements = [
            dict(zip(["id", "start_date_local", "distance"], activity))
            for activity in activities
        ]
        return {
            "run_at": timestamp_for_day(day),
            "page_no": page_no,
            "body": json.dumps(elements),
        }

    january = "2026-01-20T07:00:00Z"
    february = "2026-02-01T07:00:00Z"
    responses = make_api_responses(
        *[make_page(1, 1, (1, january, 1005), (2, february, 9000)), make_page(2, 1)],
        *[
            make_page(1, 2, (2, february, "2000"), (None, february, 1)),
            make_page(2, 2, (3, "soon", "n/a")),
            make_page(3, 2),
        ],
        *[make_page(1, 3, (4, february, 4000)), make_page(2, 3) | {"http_status": 503}],
        {
            "gear_id": "g1",
            "run_at": timestamp_for_day(0),
            "body": '{"id": "g1", "distance": 1005}',
        },
        {
            "gear_id": "g1",
            "run_at": timestamp_for_day(2),
            "body": '{"id": "g1", "distance": 3005}',
        },
        {"gear_id": "g1", "run_at": timestamp_for_day(3), "body": '{"id": "g1", "dist'},
    )
    totals_df = refresh_from_api(
        spark, write_dataset(tmp_path, api_responses=responses * 2, sport_categories=[])
    )
    expected = [
        ("202601-Historical", 1, 1, 1.01),
        ("202602-Current", 1, 1, 2.0),
        ("(unknown)", 1, 0, None),
    ]
    assert_same_rows(totals_df, expected)


def test_driver_result_size_does_not_scale_with_api_run_count(spark, tmp_path_factory):
    def measure_refresh_bytes(count: int) -> int:
        responses = [
            {"athlete_id": number % 40, "run_at": timestamp_for_day(1 + number / 1440)}
            | response
            for number in range(count)
            for response in (
                {"page_no": 1, "body": json.dumps([{"id": number}])},
                {"page_no": 2, "body": "[]"},
                {"gear_id": f"g{number}", "body": json.dumps({"id": f"g{number}"})},
            )
        ]
        folder = write_dataset(
            tmp_path_factory.mktemp("calls"),
            api_responses=make_api_responses(*responses),
            sport_categories=[],
        )
        expected = [("(unknown)", count, 0, None), ("202602-Current", 0, count, None)]
        return measure_result_bytes(
            spark, lambda: assert_same_rows(refresh_from_api(spark, folder), expected)
        )

    assert measure_refresh_bytes(1000) - measure_refresh_bytes(40) < 200_000
