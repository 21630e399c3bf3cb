"""End-to-end CLI tests, from an empty directory to query results."""

from pathlib import Path

import pytest

from tests.rows import (
    make_activity_file,
    timestamp_for_day,
    make_activity_record,
    make_gear_snapshot,
)
from tests.support import assert_same_rows, write_dataset
from trailhouse.catalog import QUERIES
from trailhouse.cli import main


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout with table padding stripped."""

    def run_command(*args: object) -> str:
        main([str(arg) for arg in args])
        return "|".join(cell.strip(" ") for cell in capsys.readouterr().out.split("|"))

    return run_command


@pytest.fixture
def dataset(tmp_path) -> str:
    return write_dataset(
        tmp_path,
        activity_snapshots=[
            make_activity_record(
                1,
                7,
                2,
                timestamp_for_day(1),
                sport_type="Run",
                distance=1e4,
                moving_time=3300,
                gear_id="g1",
            )
        ],
        activity_files=[make_activity_file(1, 2, [{"id": 8}])],
        gear_snapshots=[make_gear_snapshot("g1", 2, 10, name="Blue")],
    )


def test_cli_loads_queries_and_maintains_lake(run, dataset, tmp_path):
    lake = tmp_path / "lake"
    assert "|fct_activities|2|" in run(
        "refresh", lake, "--delivery", dataset, "--as-of", "2026-02-28"
    )
    assert "|dim_calendar|1461|" in run("resume", lake)
    assert "|1|daily|2|Success|" in run("status", lake)

    measure_args = [
        "pace_text",
        "--by",
        "gear.gear_name",
        "--where",
        "activities.sport_category=Running",
    ]
    assert "|Blue|5:30 min/km|" in run("measure", lake, *measure_args)
    assert "|Week|202605|W05 26|10.0|" in run(
        "measure", lake, "total_distance", "--grain", "Week"
    )
    assert "|1|1|0|1|1|2026-02-02 00:00:00|" in run("stream", lake, "file_intake")

    assert run("roll-over", lake, 202602, 202603).startswith("1 activities")
    assert "|7-202602-Historical|" in run(
        "sql", lake, "SELECT snapshot_activity_key FROM fct_activities"
    )
    superseded_dirs = run("superseded", lake).splitlines()
    assert any("fct_activities" in path for path in superseded_dirs) and all(
        map(Path.is_dir, map(Path, superseded_dirs))
    )


def test_query_writes_full_result_for_as_of_date(spark, run, dataset, tmp_path):
    run(
        "run",
        "gear_snapshot_gaps",
        dataset,
        "--as-of",
        "2026-02-12",
        "--output",
        tmp_path / "gaps",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "gaps")).select("gear_id", "stale_days"),
        [("g1", 10)],
    )
    assert "|0|26|" in run("run", "gear_snapshot_gaps", dataset)


def test_every_query_is_listed_and_described(run):
    assert set(QUERIES) <= set(run("list").split())
    assert "ratio of totals" in run("describe", "run_pace_by_week")


def test_user_errors_exit_with_message_and_no_traceback(run, tmp_path):
    with pytest.raises(SystemExit, match="unknown query"):
        run("describe", "calories")
    with pytest.raises(SystemExit, match="no table has been published"):
        run("measure", tmp_path, "pace")
    with pytest.raises(SystemExit, match="does not exist"):
        run("run", "measure_cards", tmp_path)
    with pytest.raises(SystemExit, match="no table that can be landed"):
        run("refresh", tmp_path / "lake", "--delivery", tmp_path)
