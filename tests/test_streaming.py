"""Streaming jobs produce the same output regardless of arrival order or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    REPORTING,
    make_activity_file,
    timestamp_for_day,
    make_activity_record,
    make_gear_snapshot,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    measure_result_bytes,
    create_df,
    run_sql,
    crash_after_each_commit,
    to_tuples,
)
from trailhouse.plans.lake import Lake
from trailhouse.plans.silver_activities import seed_activities
from trailhouse.plans.sports import default_categories
from trailhouse.schemas import RAW_FILES
from trailhouse.sources import listings
from trailhouse.sources.feeds import consume
from trailhouse.sources.raw_files import read_files, stream_files, write_files
from trailhouse.sources.tables import Batch
from trailhouse.statements import build_sql_statement
from trailhouse.streaming import queries
from trailhouse.streaming.activities import (
    ActivityUpsert,
    HourlyIngestionStats,
    WeeklyTotals,
)
from trailhouse.streaming.files import FileIngestion
from trailhouse.streaming.gears import GearReconciliation, ServiceAlerts, WearStates
from trailhouse.streaming.job import ACTIVITY_FEED, GEAR_FEED, StreamJob
from trailhouse.streaming.ledger import DeduplicationStore

QUERY_BY_JOB = {
    FileIngestion: queries.stream_file_intake,
    ActivityUpsert: queries.stream_activity_upsert,
    WeeklyTotals: queries.stream_weekly_totals,
    HourlyIngestionStats: queries.stream_intake_windows,
    WearStates: queries.stream_gear_wear_states,
    ServiceAlerts: queries.stream_gear_service_alerts,
    GearReconciliation: queries.stream_activity_gear_match,
}


def write_feed_batch(lake: Lake, table: str, *rows: dict) -> None:
    feed = lake.feeds.feed(table)
    folder = Path(feed.folder.path)
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(feed.schema, rows),
        folder / f"{len(feed.folder.names())}.parquet",
    )


def run_with_restarts(job: StreamJob) -> int:
    """Crash and restart the job after each commit until it completes. Return the number of restarts."""
    with crash_after_each_commit():
        for restarts in range(8):
            try:
                job.catch_up()
            except StreamingQueryException as exc:
                assert "Stopped" in str(exc)
            else:
                return restarts
    raise AssertionError("the job writes again every time its batch is replayed")


def test_multi_file_tables_are_streamed_in_place(spark, lake, awkward):
    for table in GearReconciliation.reads:
        rows = pq.read_table(awkward / f"{table}.parquet").to_pylist()
        for part in range(4):
            write_feed_batch(lake, table, *rows[part::4])
    job = GearReconciliation(Lake.temporary(spark, feeds=lake.feeds.folder.path))
    job.catch_up(files_per_batch=2)
    assert_same_rows(
        job.read(),
        to_tuples(
            run_sql(build_sql_statement(QUERY_BY_JOB[GearReconciliation]), awkward)
        ),
    )
    assert (job.home / "checkpoint" / "commits").names() == ["0", "1"]
    assert job.lake.root.names() == ["streams"]


def test_deduplication_is_idempotent_across_replays_and_compaction(spark, lake):
    store = DeduplicationStore(lake.root / "seen", dated_by="moment")
    for batch_id in range(5):
        batch_df = create_df(
            spark,
            {"moment": "timestamp_ntz"},
            [(timestamp_for_day(day),) for day in range(batch_id + 1)] * 2,
        )
        for _ in range(2):
            assert_same_rows(
                store.admit(batch_df, Batch("feed", batch_id)),
                [(timestamp_for_day(batch_id),)],
            )


def test_batch_reads_only_matching_state_buckets(spark, lake):
    store = DeduplicationStore(lake.root / "seen", bucket_by="athlete_id")
    schema = {"athlete_id": "bigint", "id": "bigint"}
    store.admit(
        create_df(spark, schema, [(athlete_id, 1) for athlete_id in range(200)]),
        Batch("feed", 0),
    )
    batch_df = create_df(spark, schema, [(7, 1), (7, 2)])
    assert (
        len(store.around(batch_df).inputFiles()) == 1
        and store.around(batch_df).count() < 200
    )
    assert_same_rows(store.admit(batch_df, Batch("feed", 1)), [(7, 2)])


def test_weekly_totals_move_updated_activity_and_ignore_late_stale_record(spark, lake):
    job = WeeklyTotals(lake, default_categories(spark), REPORTING)
    versions = [
        (
            make_activity_record(
                2, 7, 2, timestamp_for_day(2), sport_type="Run", distance=3e15
            ),
            (1, 202606, "Running", 1, 3e12, None),
        ),
        (
            make_activity_record(
                3, 7, 3, timestamp_for_day(9), sport_type="Hike", distance=1005.0
            ),
            (1, 202607, "Walking", 1, 1.01, None),
        ),
        (
            make_activity_record(
                1, 7, 1, timestamp_for_day(2), sport_type="Run", distance=9000.0
            ),
            (1, 202607, "Walking", 1, 1.01, None),
        ),
    ]
    for version, expected in versions:
        write_feed_batch(lake, ACTIVITY_FEED, version)
        job.catch_up()
        assert_same_rows(job.read(), [expected])


def test_unmatched_gear_reference_is_matched_when_snapshot_arrives(lake):
    job = GearReconciliation(lake)
    write_feed_batch(
        lake,
        ACTIVITY_FEED,
        make_activity_record(1, 7, 1, gear_id="g1"),
        make_activity_record(2, 7, 1, gear_id="g1"),
    )
    job.catch_up()
    assert_same_rows(job.read(), [(1, timestamp_for_day(1), "g1", 1, False, None)])
    write_feed_batch(
        lake,
        GEAR_FEED,
        make_gear_snapshot("g1", 1, 12.5, landed_at=timestamp_for_day(90)),
        make_gear_snapshot("g1", 2, 20),
    )
    job.catch_up()
    assert_same_rows(job.read(), [(1, timestamp_for_day(1), "g1", 1, True, 12.5)])


def test_service_alert_fires_once_per_milestone(lake):
    job = ServiceAlerts(lake)
    write_feed_batch(lake, GEAR_FEED, make_gear_snapshot("g2", 1, 900, retired=True))
    for readings in ([(1, 499.9), (2, 500), (3, 0)], [(4, 600), (5, 1700), (6, 1000)]):
        write_feed_batch(
            lake,
            GEAR_FEED,
            *[make_gear_snapshot("g1", day, km) for day, km in readings],
        )
        job.catch_up()
    assert_same_rows(
        job.read().select("snapshot_at", "milestone_km"),
        [(timestamp_for_day(2), 500.0), (timestamp_for_day(5), 1500.0)],
    )


def test_upsert_quarantines_records_without_id_once(lake):
    for _ in range(2):
        write_feed_batch(
            lake,
            ACTIVITY_FEED,
            make_activity_record(1, None, 1),
            make_activity_record(2, 7, 1),
        )
    job = ActivityUpsert(lake)
    job.catch_up(files_per_batch=1)
    assert_same_rows(job.read().select("activity_id"), [(7,)])
    assert_same_rows(lake.records_without_id.read().select("record_no"), [(1,)])


def test_upsert_loses_no_data_after_checkpoint_loss(lake):
    for run_no in (1, 2):
        write_feed_batch(lake, ACTIVITY_FEED, make_activity_record(run_no, run_no, 1))
        job = ActivityUpsert(lake)
        job.home = lake.root / f"progress-{run_no}" / job.name
        job.catch_up()
    assert_same_rows(job.read().select("activity_id"), [(1,), (2,)])


def test_file_ingestion_tracks_element_lineage_and_quarantines_unusable_files(
    spark, lake
):
    files = [
        make_activity_file(1, 5, [{"id": 7}, {}]),
        make_activity_file(2, 6, {"id": 7}),
    ]
    write_files(create_df(spark, RAW_FILES, files), lake.raw_activities)
    job = FileIngestion(lake)
    job.catch_up()
    elements_df = job.elements.read().select(
        "file_id", "snapshot_at", "element_no", "activity_id"
    )
    assert_same_rows(
        elements_df,
        [(1, timestamp_for_day(5), 1, 7), (1, timestamp_for_day(5), 2, None)],
    )
    assert_same_rows(
        job.unusable_files.read().select("file_id", "reason"), [(2, "wrong_shape")]
    )


def test_file_ingestion_driver_result_size_does_not_scale_with_file_count(
    spark, tmp_path
):
    def measure_collected_bytes(file_count: int) -> int:
        job = FileIngestion(Lake(spark, str(tmp_path / str(file_count))))
        files = [
            make_activity_file(file_id, 1, [{"id": file_id}], athlete_id=file_id % 40)
            for file_id in range(file_count)
        ]
        write_files(create_df(spark, RAW_FILES, files), job.lake.raw_activities)
        result_bytes = measure_result_bytes(
            spark, lambda: job.catch_up(files_per_batch=file_count // 2)
        )
        assert (job.home / "checkpoint" / "commits").names() == ["0", "1"]
        per_athlete = file_count // 40
        assert_same_rows(
            job.read(),
            [
                (
                    athlete_id,
                    per_athlete,
                    0,
                    per_athlete,
                    per_athlete,
                    timestamp_for_day(1),
                )
                for athlete_id in range(40)
            ],
        )
        return result_bytes

    assert measure_collected_bytes(2000) - measure_collected_bytes(40) < 100_000


def test_batches_fill_across_listings_and_process_each_file_once(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(listings, "FILES_PER_LIST", 4)
    stream_dir, batches = lake.streams / "names", []
    for file_count in (29, 31):
        write_files(
            create_df(
                spark,
                RAW_FILES,
                [make_activity_file(n, 1, []) for n in range(file_count)],
            ),
            lake.raw_activities,
        )
        stream_df = stream_files(
            lake.raw_activities, files_per_batch=12, home=stream_dir
        )
        consume(
            stream_df,
            stream_dir,
            lambda batch_df, _: batches.append(
                [row.file_id for row in batch_df.collect()]
            ),
        )
    assert len(batches) == 4 and max(map(len, batches)) == 12
    assert sorted(sum(batches, [])) == list(range(31))


def test_file_ingestion_raises_on_missing_listing_to_avoid_double_counting(spark, lake):
    write_files(
        create_df(spark, RAW_FILES, [make_activity_file(1, 5, [{"id": 7}])]),
        lake.raw_activities,
    )
    job = FileIngestion(lake)
    job.take(read_files(lake.raw_activities, in_parts=True), Batch("earlier", 0))
    with pytest.raises(FileNotFoundError, match="count them again"):
        job.catch_up()
    assert_same_rows(job.read(), [(1, 1, 0, 1, 1, timestamp_for_day(5))])
