"""Tests comparing each query with its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import LARGE_DATA_CONF, get_physical_plan, to_tuples
from trailhouse.catalog import QUERIES
from trailhouse.session import settings

# Approximations, ML models, generated text, and a pipeline of jobs that have their own SQL. Each is tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_active_athletes",
    "approx_pace_percentiles",
    "athlete_segments",
    "coach_insight_notes",
    "gear_retirement_score",
    "measure_card_texts",
    "refresh_from_api",
    "ride_power_estimate",
    "sport_category_classifier",
}


class SubmittedQueries(NamedTuple):
    folder: Path
    results: dict[str, Future[pa.Table]]


def validate_plan(df: DataFrame) -> DataFrame:
    plan = get_physical_plan(df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]
    return df


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def started(request, spark):
    """Run the selected queries concurrently, since a single query leaves most cores idle.

    Validate the physical plan of every result DataFrame and intermediate write.
    """
    dataset_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "started" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["started"] == request.param]

    def run_query(name: str) -> pa.Table:
        return validate_plan(QUERIES[name](spark, str(dataset_dir))).toArrow()

    write_patch = patch.object(
        DataFrame, "write", property(lambda df: DataFrameWriter(validate_plan(df)))
    )
    conf_overrides = settings(
        spark, LARGE_DATA_CONF if request.param == "awkward" else {}
    )
    with write_patch, conf_overrides, ThreadPoolExecutor(5) as pool:
        yield SubmittedQueries(
            dataset_dir, {name: pool.submit(run_query, name) for name in query_names}
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL - {"measure_card_texts"}))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty, name):
    assert QUERIES[name](spark, str(empty)).collect() == []


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
