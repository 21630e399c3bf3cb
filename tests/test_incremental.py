"""Tests for syncing the activity fact table from silver by month partition, using synthetic records."""

import pytest
from pyspark.sql.functions import col

from tests.rows import timestamp_for_day, make_activity_record
from tests.support import assert_same_rows, create_df
from trailhouse.plans import gold, silver_activities
from trailhouse.plans.incremental import sync_fact_from_silver
from trailhouse.plans.lake import Lake
from trailhouse.plans.sports import default_categories
from trailhouse.schemas import ACTIVITY_RECORDS

DECEMBER = timestamp_for_day(-40)
JANUARY = timestamp_for_day(-10)
FEBRUARY = timestamp_for_day(5)
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def merge(lake: Lake, *records: dict) -> None:
    lake.stg_activities.merge(
        silver_activities.conform_records(
            create_df(lake.spark, ACTIVITY_RECORDS, records)
        )
    )


def update_and_get_written_months(
    lake: Lake, reporting_month: int = 202602, without_rule: str = ""
) -> set[str]:
    """Sync the fact table from silver, assert it matches a full rebuild, and return the month partitions written."""
    categories_df = default_categories(lake.spark).filter(
        col("sport_type") != without_rule
    )
    folders_before = set(lake.fct_activities.version().folders)
    assert sync_fact_from_silver(lake, categories_df, reporting_month) == 4
    rebuilt_df = gold.activity_fact(
        silver_activities.read_activities(lake), categories_df, reporting_month
    )
    assert_same_rows(lake.fct_activities.read(), rebuilt_df)
    return {
        folder.rpartition("=")[2]
        for folder in set(lake.fct_activities.version().folders) - folders_before
    }


@pytest.fixture
def filled(lake) -> Lake:
    dated_records = [
        make_activity_record(1, 1, 6, DECEMBER, sport_type="Run"),
        make_activity_record(2, 2, 6, JANUARY, average_heartrate=150.0),
    ]
    merge(
        lake,
        *dated_records,
        make_activity_record(3, 3, 6, FEBRUARY),
        make_activity_record(4, 4, 6)
    )
    assert update_and_get_written_months(lake) == {
        "202512",
        "202601",
        "202602",
        NULL_PARTITION,
    }
    return lake


def test_sync_writes_only_changed_partitions(filled):
    merge(filled, make_activity_record(5, 1, 7, DECEMBER, sport_type="Run"))
    assert (
        update_and_get_written_months(filled) == set()
        and filled.fct_activities.version().number == 1
    )
    merge(
        filled,
        make_activity_record(6, 2, 8, JANUARY, max_heartrate=150.0),
        make_activity_record(7, 4, 8, name="Renamed"),
    )
    assert update_and_get_written_months(filled) == {"202601", NULL_PARTITION}
    merge(filled, make_activity_record(8, 1, 9, FEBRUARY))
    assert (
        update_and_get_written_months(filled) == {"202602"}
        and "202512" not in filled.fct_activities.partitions()
    )


def test_sync_propagates_reporting_month_rule_and_schema_changes(filled):
    assert update_and_get_written_months(filled, 202603) == {"202602"}
    assert update_and_get_written_months(filled, 202603, without_rule="Run") == {
        "202512"
    }
    filled.fct_activities.publish(filled.fct_activities.read().drop("device"))
    assert len(update_and_get_written_months(filled)) == 4
