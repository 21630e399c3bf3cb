"""Tests for versioned tables and scratch storage, including read isolation before, during and after a write."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, raise_error, when, xxhash64

from tests.support import (
    assert_same_rows,
    fail_first_task_attempt,
    create_df,
    count_shuffled_rows,
)
from trailhouse.session import settings
from trailhouse.sources.checks import (
    CheckFailed,
    has_unique_key,
    has_schema,
    one_per_key,
)
from trailhouse.sources.scratch import materialize, create_scratch_folder, workspace
from trailhouse.sources.tables import BUCKETS_SETTING, Batch, KeyedTable, Table

SCHEMA = {"key": "int", "amount": "bigint"}
INITIAL_ROWS = [(1, 10), (2, 20), (None, 30)]


@pytest.fixture
def table(spark, lake) -> Table:
    table = Table(lake.root / "amounts")
    table.publish(create_df(spark, SCHEMA, INITIAL_ROWS))
    return table


@pytest.fixture
def sums(lake) -> KeyedTable:
    return KeyedTable(
        lake.root / "sums",
        lambda df: df.groupBy("key").agg(F.sum("amount").alias("amount")),
    )


def test_reading_missing_table_raises_or_returns_empty_df(lake):
    with pytest.raises(FileNotFoundError):
        lake.stg_gears.read()
    empty_df = lake.stg_gears.read(if_missing=SCHEMA)
    assert (dict(empty_df.dtypes), empty_df.count()) == (SCHEMA, 0)


def test_table_can_be_overwritten_from_itself_with_new_schema(table):
    original_df = table.read()
    table.publish(original_df.select((col("amount") / 4).alias("quarter")))
    assert_same_rows(table.read(), [(2.5,), (5.0,), (7.5,)])
    assert_same_rows(original_df, INITIAL_ROWS)


def test_publish_collects_metrics_and_drops_helper_columns(table):
    df = table.read().withColumn("_is_large", col("amount") > 10)
    assert table.publish(df, figures={"large": count_if("_is_large")}) == {
        "rows": 3,
        "large": 2,
    }
    assert table.read().columns == list(SCHEMA)


@pytest.mark.parametrize(
    ("rows", "make_check"),
    [
        ([(1, 1), (1, 2)], lambda: has_unique_key("key")),
        ([(None, 1)], lambda: has_unique_key("key")),
        ([(1, 1)], lambda: has_schema({"key": "bigint", "amount": "bigint"})),
        ([(1, 1), (2, 0)], lambda: one_per_key("key", col("amount") > 0)),
    ],
)
def test_version_failing_validation_is_not_published(spark, table, rows, make_check):
    with pytest.raises(CheckFailed):
        table.publish(create_df(spark, SCHEMA, rows), [make_check()])
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_failed_write_preserves_previous_version(table):
    failing_df = table.read().withColumn(
        "amount", when(col("key") == 1, 0).otherwise(raise_error("disk full"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.publish(failing_df)
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_retried_task_writes_and_counts_rows_once(table):
    assert table.publish(fail_first_task_attempt(table.read())) == {"rows": 3}
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_concurrent_write_conflict_rejects_later_commit(spark, table):
    def publish_concurrently(_):
        table.publish(create_df(spark, SCHEMA, [(8, 8)]))

    with pytest.raises(FileExistsError):
        table.publish(create_df(spark, SCHEMA, [(9, 9)]), [publish_concurrently])
    assert_same_rows(table.read(), [(8, 8)])


def test_batch_append_is_idempotent_per_source(spark, table):
    for source in ("feed", "feed", "other feed"):
        table.append(create_df(spark, SCHEMA, [(4, 40)]), Batch(source, 0))
    assert_same_rows(table.read(), [*INITIAL_ROWS, (4, 40), (4, 40)])
    assert_same_rows(table.read_appended(after=1, until=2), [(4, 40)])


def test_append_rejects_schema_change(table):
    with pytest.raises(CheckFailed):
        table.append(table.read().drop("amount"))


def test_partition_overwrite_preserves_files_of_other_partitions(spark, lake):
    table = Table(lake.root / "by_key", ["key"])
    table.publish(create_df(spark, SCHEMA, INITIAL_ROWS))
    untouched_files = {path for path in table.read().inputFiles() if "key=2" in path}

    table.replace_partitions(create_df(spark, SCHEMA, [(1, 11)]), [1, None])
    assert_same_rows(table.read(), [(1, 11), (2, 20)])
    assert untouched_files and untouched_files < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_partitions(create_df(spark, SCHEMA, [(2, 22)]), [1])
    assert table.partitions() == {"1", "2"}


def test_write_splits_skewed_partition_across_tasks_but_not_small_partition(
    spark, lake
):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 20 + 1)
    table = Table(lake.root / "by_key", ["key"])
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k"}):
        table.publish(
            spark.range(300_000, numPartitions=8).select(
                skewed_key.alias("key"), xxhash64("id").alias("amount")
            )
        )
    files_per_partition = Counter(
        Path(path).parent.name for path in table.read().inputFiles()
    )
    assert files_per_partition["key=0"] > 2 and min(files_per_partition.values()) == 1


def test_only_unreferenced_folders_are_superseded(spark, lake):
    table = Table(lake.root / "by_key", ["key"])
    for _ in range(2):
        table.publish(create_df(spark, SCHEMA, INITIAL_ROWS))
    table.replace_partitions(create_df(spark, SCHEMA, [(1, 11)]), [1])

    all_files = {file.as_uri() for file in Path(table.location.path).rglob("*.parquet")}
    stale_files = {
        file.as_uri()
        for folder in table.superseded_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    assert {uri.replace("%3D", "=") for uri in all_files - stale_files} == set(
        table.read().inputFiles()
    )


def test_json_table_round_trips_values_and_special_characters(spark, lake):
    schema = {"text": "string", "moment": "timestamp_ntz", "number": "double"}
    rows = [
        ('two\nlines "quoted" \\ 朝', datetime(2025, 3, 9, 2, 30, 0, 1), 0.1 + 0.2),
        ("", None, 1e300),
        (None,) * 3,
    ]
    table = Table(lake.root / "archive", file_format="json")
    table.publish(create_df(spark, schema, rows))
    assert set(map(tuple, table.read().collect())) == set(rows)


def test_keyed_table_is_consistent_across_replay_and_compaction(spark, sums):
    for batch_id in (0, 1, 1, 2):
        sums.upsert(
            create_df(spark, SCHEMA, [(1, 1), (1, 1), (batch_id, 10)]),
            Batch("feed", batch_id),
        )
    expected = [(0, 10), (1, 16), (2, 10)]
    assert_same_rows(sums.read(), expected)
    assert_same_rows(
        sums.read_keys(create_df(spark, {"key": "int"}, [(1,), (1,), (7,)]), SCHEMA),
        [(1, 16)],
    )

    sums.compact()
    assert len(sums.version().folders) == 1 and sums.has_taken(Batch("feed", 2))
    assert_same_rows(sums.read(), expected)


def test_keyed_table_compacts_only_when_updates_exceed_threshold(spark, sums):
    folder_counts = []
    for _ in range(5):
        sums.upsert(create_df(spark, SCHEMA, [(1, 1)]))
        folder_counts.append(len(sums.version().folders))
    assert folder_counts == [1, 2, 3, 4, 2]
    assert_same_rows(sums.read(), [(1, 5)])


def test_small_merge_rewrites_only_affected_buckets_and_shuffles_only_changed_rows(
    spark, lake, sums
):
    with settings(spark, {BUCKETS_SETTING: 5}):
        initial_table = KeyedTable(sums.location, sums.combine, bucket_by="key")
        initial_table.publish(
            spark.range(20_000).select(
                col("id").cast("int").alias("key"), col("id").alias("amount")
            )
        )
    table = KeyedTable(sums.location, sums.combine, bucket_by="key")
    files = set(table.read().inputFiles())
    assert (
        len(files) == 5
        and len(
            table.read_keys(
                create_df(spark, {"key": "int"}, [(7,)]), SCHEMA
            ).inputFiles()
        )
        == 1
    )

    assert (
        count_shuffled_rows(
            spark, lambda: table.merge(create_df(spark, SCHEMA, [(7, 1), (-1, 1)]))
        )
        < 100
    )
    assert len(files & set(table.read().inputFiles())) >= 3
    assert_same_rows(
        table.read().filter("key IN (-1, 7, 8)"), [(-1, 1), (7, 8), (8, 8)]
    )
    assert table.read().count() == 20_001
    assert len(Table(sums.location).superseded_folders()) == len(
        files - set(table.read().inputFiles())
    )


def test_reads_latest_version_when_old_version_file_is_missing(spark, table):
    table.publish(create_df(spark, SCHEMA, [(8, 8)]))
    Path(table.location.path, "versions", "0000000001.json").unlink()
    table.append(create_df(spark, SCHEMA, [(9, 9)]))
    assert_same_rows(table.read(), [(8, 8), (9, 9)])


def test_other_session_reads_latest_committed_version_from_catalog(spark, lake):
    spark.sql(f"CREATE DATABASE served LOCATION '{(lake.root / 'catalog').path}'")
    table = Table(lake.root / "with space" / "amounts", ["key"], database="served")
    other_session = spark.newSession()
    table.publish(create_df(spark, SCHEMA, []))
    assert (
        dict(other_session.table("served.amounts").dtypes) == SCHEMA
        and other_session.table("served.amounts").isEmpty()
    )

    table.publish(create_df(spark, SCHEMA, INITIAL_ROWS))
    table.replace_partitions(create_df(spark, SCHEMA, [(None, 33)]), [None, 1])
    with pytest.raises(CheckFailed):
        table.publish(create_df(spark, SCHEMA, INITIAL_ROWS), [has_unique_key("key")])
    assert_same_rows(
        other_session.sql("SELECT * FROM served.amounts"), [(2, 20), (None, 33)]
    )

    table.publish(table.read().select("key", (col("amount") / 4).alias("quarter")))
    assert_same_rows(
        other_session.table("served.amounts").select("quarter"), [(5.0,), (8.25,)]
    )


def test_workspace_deletes_materialized_data_on_exit(spark):
    with workspace(spark) as materialize_temp:
        scratch_file = Path(
            materialize_temp(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists()
    assert not scratch_file.parents[1].exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(create_df(spark, SCHEMA, INITIAL_ROWS))
    assert_same_rows(materialized_df, INITIAL_ROWS)
    assert all(
        path.startswith(tmp_path.as_uri()) for path in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "rows")
