"""Tests for writing, reading and validating raw JSON files. Malformed contents and unsafe names are synthetic."""

import json
import os
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from tests.rows import make_activity_file, make_gear_file, make_api_responses
from tests.support import (
    assert_same_rows,
    measure_result_bytes,
    fail_first_task_attempt,
    create_df,
    write_dataset,
)
from trailhouse.catalog import QUERIES
from trailhouse.plans import silver_activities, silver_gears
from trailhouse.plans.lake import Lake
from trailhouse.schemas import RAW_FILES
from trailhouse.session import settings
from trailhouse.sources import documents
from trailhouse.sources.feeds import consume
from trailhouse.sources.json_arrays import split_array
from trailhouse.sources.raw_files import read_files, stream_files, write_files
from trailhouse.streaming.files import FileIngestion

FILE_NAMES = [
    "a.json",
    "a.json",
    "a (1).json",
    "../../up.json",
    "_hidden",
    ".dot",
    "",
    "é/\n*?[%20",
    "~41",
    "x" * 700,
]
FILES = [
    (number - 2, number % 3 - 1, name, f'{{"n": {number},\r\n "é": "朝"}}')
    for number, name in enumerate(FILE_NAMES)
]


def test_files_with_any_name_round_trip_without_path_traversal(spark, lake):
    assert write_files(create_df(spark, RAW_FILES, FILES), lake.raw_gears) == len(FILES)
    assert_same_rows(read_files(lake.raw_gears), FILES)
    assert os.listdir(lake.raw_gears.parent.path) == [lake.raw_gears.name]


def test_existing_file_is_not_overwritten(spark, lake):
    write_files(
        create_df(spark, RAW_FILES, [(1, 1, "a.json", "first")]), lake.raw_gears
    )
    second_batch = [(1, 1, "a.json", "second"), (2, 1, "a.json", "other")]
    assert write_files(create_df(spark, RAW_FILES, second_batch), lake.raw_gears) == 1
    assert_same_rows(
        read_files(lake.raw_gears),
        [(1, 1, "a.json", "first"), (2, 1, "a.json", "other")],
    )


def test_duplicate_files_in_one_batch_are_written_once(spark, lake):
    assert write_files(create_df(spark, RAW_FILES, FILES[:1] * 3), lake.raw_gears) == 1
    assert_same_rows(read_files(lake.raw_gears), FILES[:1])


def test_files_are_written_once_when_tasks_are_retried(spark, lake):
    write_files(
        fail_first_task_attempt(create_df(spark, RAW_FILES, FILES)), lake.raw_gears
    )
    assert_same_rows(read_files(lake.raw_gears), FILES)


def test_missing_folder_raises_unless_if_missing_is_empty(lake):
    with pytest.raises(FileNotFoundError):
        read_files(lake.raw_gears)
    empty_df = read_files(lake.raw_gears, if_missing="empty")
    assert (dict(empty_df.dtypes), empty_df.count()) == (RAW_FILES, 0)


def test_externally_written_files_are_read_by_glob(lake):
    folder = Path(lake.raw_activities.path)
    (folder / "athlete_id=7").mkdir(parents=True)
    name = "activities_full_history_20260201_070000.json"
    for path in (name, f"athlete_id=7/{name}", "athlete_id=7/notes.json"):
        (folder / path).write_text("[]")
    matched_df = read_files(lake.raw_activities, names=documents.ACTIVITY_FILE_GLOB)
    assert_same_rows(matched_df, [(0, 0, name, "[]"), (0, 7, name, "[]")])


def test_stream_reads_each_file_once_regardless_of_modification_time(lake):
    folder, seen = Path(lake.raw_gears.path), []
    folder.mkdir(parents=True)
    for name, mtime in (("new.json", 1_700_000_000), ("old.json", 1_000_000_000)):
        (folder / name).write_text("{}")
        os.utime(folder / name, (mtime, mtime))
        consume(
            stream_files(lake.raw_gears),
            lake.streams / "names",
            lambda batch_df, _: seen.extend(batch_df.collect()),
        )
    assert [file.file_name for file in seen] == ["new.json", "old.json"]


@pytest.mark.parametrize(
    "load", [silver_gears.load_what_is_new, silver_gears.rebuild_gears_from_files]
)
def test_driver_result_size_does_not_scale_with_file_count(spark, tmp_path, load):
    def measure_load_bytes(count: int) -> int:
        lake = Lake(spark, str(tmp_path / str(count)))
        files = [
            make_gear_file(number, 1, {"id": f"g{number}"})
            | {"athlete_id": number % 40}
            for number in range(count)
        ]
        write_files(create_df(spark, RAW_FILES, files), lake.raw_gears)
        result_bytes = measure_result_bytes(spark, lambda: load(lake))
        assert lake.stg_gears.read().count() == count
        return result_bytes

    assert measure_load_bytes(2000) - measure_load_bytes(40) < 100_000


def test_recursive_listing_skips_hidden_files_and_folders(lake):
    visible = [
        "a.json",
        "b %41.txt",
        "x/y/c.json",
        "athlete_id=7/3-d.json",
        "_day=1/e.json",
    ]
    hidden = [
        "_f.json",
        ".g.json",
        "_x/h.json",
        "x/_y/i.json",
        "x/.y/j.json",
        "x/k.json._COPYING_",
    ]
    folder = lake.root / "_raw é"
    for path in visible + hidden:
        Path(folder.path, path).parent.mkdir(parents=True, exist_ok=True)
        Path(folder.path, path).write_text(path)
    assert_same_rows(read_files(folder).select("content"), zip(visible))
    assert_same_rows(
        read_files(folder, names="{.txt,[cd].json}").select("content"),
        zip(visible[1:4]),
    )
    assert_same_rows(
        read_files(folder / "athlete_id=7"), [(3, 7, "d.json", visible[3])]
    )


def test_file_deleted_after_listing_raises_unless_ignore_missing_files_is_set(
    spark, lake
):
    write_files(
        create_df(
            spark, RAW_FILES, [(1, 1, "a.json", "gone"), (2, 1, "a.json", "kept")]
        ),
        lake.raw_gears,
    )
    strict_df = read_files(lake.raw_gears)
    with settings(spark, {"spark.sql.files.ignoreMissingFiles": True}):
        lenient_df = read_files(lake.raw_gears)
        Path(lake.raw_gears.path, "athlete_id=1", "1-a.json").unlink()
        assert_same_rows(lenient_df, [(2, 1, "a.json", "kept")])
    with pytest.raises(PythonException, match="FileNotFoundError"):
        strict_df.collect()


def test_invalid_activity_files_get_first_matching_rejection_reason(spark):
    contents_by_reason = {
        None: ["[]", ' [{"id": "n/a"}, {}]\n'],
        "empty": [None, "", " \t\r\n"],
        "bad_json": [
            '[{"id": 1}',
            "[] and more",
            "[],[]",
            "[{'id': 1}]",
            '[{"id": NaN}]',
            "[{},]",
            "<html>",
        ],
        "wrong_shape": ["{}", "null", "7", '"[]"', "[1]", "[{}, null]", "[[]]"],
    }
    cases = [
        (content, reason)
        for reason, contents in contents_by_reason.items()
        for content in contents
    ]
    files = [make_activity_file(0, 1, None, content=content) for content, _ in cases]
    files.append(
        make_activity_file(
            0,
            1,
            None,
            content="",
            file_name="activities_full_history_20250230_070000.json",
        )
    )
    inspected_df = documents.inspect_activity_files(create_df(spark, RAW_FILES, files))
    assert_same_rows(
        inspected_df.select("content", "reason"), [*cases, ("", "bad_name")]
    )


def test_gear_file_must_be_single_object_with_id(spark):
    gears = [{"id": "g1"}, {"id": ""}, {"id": 5}, {}, [{"id": "g1"}]]
    files_df = create_df(
        spark,
        RAW_FILES,
        [make_gear_file(number, 1, gear) for number, gear in enumerate(gears)],
    )
    reasons = [None, "no_id", "no_id", "no_id", "wrong_shape"]
    assert_same_rows(
        documents.inspect_gear_files(files_df).select("file_id", "reason"),
        enumerate(reasons),
    )


def parse_json_objects(payload: bytes) -> list[dict] | None:
    try:
        items = json.loads(payload.decode())
    except ValueError:
        return None
    return (
        items
        if isinstance(items, list) and all(isinstance(item, dict) for item in items)
        else None
    )


SPECIAL_CHAR_STRINGS = st.text('{}[],"\\é', max_size=4)
JSON_OBJECT_LISTS = st.lists(
    st.dictionaries(
        SPECIAL_CHAR_STRINGS, SPECIAL_CHAR_STRINGS | st.just([{}, {}]), max_size=2
    ),
    max_size=6,
)


@given(
    JSON_OBJECT_LISTS,
    st.integers(1, 30),
    st.integers(0, 60),
    st.sampled_from([b"", b",", b"]", b'"', b"{", b"1,"]),
)
def test_split_array_preserves_validity_and_elements(
    objects, chunk_size, position, corruption
):
    payload = json.dumps(objects, ensure_ascii=False).encode()
    payload = payload[:position] + corruption + payload[position:]
    parts = list(
        split_array(
            (payload[i : i + chunk_size] for i in range(0, len(payload), chunk_size)),
            chunk_size,
        )
    )
    expected = parse_json_objects(payload)
    parsed_parts = [parse_json_objects(part) for _, part in parts]
    assert (None if None in parsed_parts else sum(parsed_parts, [])) == expected
    assert expected is None or all(
        expected[offset:][: len(items)] == items
        for (offset, _), items in zip(parts, parsed_parts)
    )


@pytest.mark.parametrize(
    "load", [silver_activities.load_all_files, silver_activities.load_what_is_new]
)
def test_oversized_file_is_split_across_partitions_and_loaded_atomically(
    spark, lake, load
):
    history = [{"id": number % 400, "name": f"}},{{ {number}"} for number in range(500)]
    truncated_json = json.dumps([{"id": 1000 + number} for number in range(500)])[:-9]
    files = [
        make_activity_file(1, 1, history),
        make_activity_file(2, 1, None, content=truncated_json),
    ]
    files.append(make_activity_file(3, 1, history, file_name="a (1).json"))
    write_files(create_df(spark, RAW_FILES, files), lake.raw_activities)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": 1000}):
        parts_df = read_files(lake.raw_activities, in_parts=True).filter("file_id = 1")
        assert parts_df.select(spark_partition_id()).distinct().count() > 3
        load(lake)
    loaded_df = silver_activities.read_activities(lake).select(
        "activity_id", "activity_name"
    )
    assert_same_rows(
        loaded_df, {element["id"]: element["name"] for element in history}.items()
    )
    quarantined_df = lake.unusable_activity_files.read().select("file_id", "reason")
    assert_same_rows(quarantined_df, [(2, "bad_json"), (3, "bad_name")])


def test_zero_byte_files_are_quarantined_once(lake):
    for folder, file in (
        (lake.raw_activities, make_activity_file(5, 1, [])),
        (lake.raw_gears, make_gear_file(5, 1, {})),
    ):
        Path(folder.path, "athlete_id=3").mkdir(parents=True)
        Path(folder.path, "athlete_id=3", f"5-{file['file_name']}").touch()
    ingestion = FileIngestion(lake)
    for _ in range(2):
        silver_activities.load_what_is_new(lake)
        silver_gears.load_what_is_new(lake)
        ingestion.catch_up()
    for table in (
        lake.unusable_activity_files,
        lake.unusable_gear_files,
        ingestion.unusable_files,
    ):
        assert_same_rows(
            table.read().select("file_id", "athlete_id", "reason"), [(5, 3, "empty")]
        )
    assert_same_rows(ingestion.read(), [(3, 0, 1, 0, 0, None)])


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("bronze_file_quarantine", ["reason"], []),
        (
            "bronze_schema_drift",
            ["field_name", "json_type"],
            [("id", "number"), ("distance", "object")],
        ),
        (
            "activity_cast_rejects",
            ["field_name", "json_type"],
            [("distance", "object")],
        ),
        ("activity_files_read", ["activity_id"], [(5,)]),
        ("silver_activities_first_load", ["activity_id", "distance_m"], [(5, None)]),
        ("silver_gears_rebuild", ["gear_id", "distance_km"], [("g1", None)]),
        ("bronze_land_gears", ["landed"], [(True,)]),
        ("stream_file_intake", ["activities"], [(1,)]),
        ("refresh_from_api", ["activities", "gear_states"], [(1, 0), (0, 1)]),
    ],
)
def test_duplicate_keys_in_nested_objects_are_accepted_in_new_session(
    spark, tmp_path, name, columns, expected
):
    nested_field = '"distance": {"x": {"a": 1, "a": 2}, "id": 77}'
    history = f'[{{"id": 5, {nested_field}}}]'
    gear = f'{{"id": "g1", {nested_field}}}'
    pages = [{"page_no": 1, "body": history}, {"page_no": 2, "body": "[]"}]
    folder = write_dataset(
        tmp_path,
        activity_files=[make_activity_file(1, 1, None, content=history)],
        gear_files=[make_gear_file(1, 1, None, content=gear)],
        api_responses=make_api_responses(*pages, {"gear_id": "g1", "body": gear}),
        sport_categories=[],
    )
    assert_same_rows(
        QUERIES[name](spark.newSession(), folder).select(*columns), expected
    )
