"""Test helpers for building small tables, comparing results and injecting failures."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import takewhile
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from trailhouse.operators.skew import MIN_SLICE_ROWS_SETTING
from trailhouse.schemas import Schema, to_ddl
from trailhouse.sources.dataset import TABLES
from trailhouse.sources.sizes import SMALL_TABLE_BYTES_SETTING
from trailhouse.sources.tables import Table

# Force large-table code paths on small inputs: disable broadcasts and treat frequent keys as skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SMALL_TABLE_BYTES_SETTING: "-1",
    MIN_SLICE_ROWS_SETTING: "4",
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: Schema, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples in column order or from dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({column: ARROW_TYPES[dtype] for column, dtype in schema.items()}),
    )


def create_df(
    spark: SparkSession, schema: Schema, rows: Iterable[dict | Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), to_ddl(schema))


def write_dataset(dataset_dir: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write only the given source tables to ``dataset_dir`` as Parquet and return its path."""
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(TABLES[table_name], rows),
            dataset_dir / f"{table_name}.parquet",
        )
    return str(dataset_dir)


def run_sql(statement: str, dataset_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in dataset_dir.glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(statement))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and allowing for floating-point error."""
    actual_rows, expected_rows = (
        sorted(to_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


def measure_result_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total task result size in bytes, including its streaming queries and threads."""
    sc = spark.sparkContext

    def iter_stage_result_sizes() -> Iterator[tuple[int, int]]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        empty_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        stages_desc = (
            sc._jsc.sc()
            .statusStore()
            .stageList(None, False, False, empty_quantiles, [])
            .iterator()
        )
        while stages_desc.hasNext():
            stage = stages_desc.next()
            yield stage.stageId(), stage.resultSize()

    last_stage_id, _ = next(iter_stage_result_sizes(), (-1, 0))
    action()
    return sum(
        size
        for _, size in takewhile(
            lambda stage: stage[0] > last_stage_id, iter_stage_result_sizes()
        )
    )


class Stopped(Exception):
    """Raised to simulate an application crash."""


def crash_before_commit(table_name: str):
    """Return a context manager that crashes each write to the table after its files are written but before commit."""
    original_commit = Table._commit

    def crash_or_commit(table: Table, *args, **kwargs) -> None:
        if table.name == table_name:
            raise Stopped(table.name)
        original_commit(table, *args, **kwargs)

    return patch.object(Table, "_commit", crash_or_commit)


def crash_after_each_commit():
    """Return a context manager that crashes the job immediately after any table commit."""
    original_commit = Table._commit

    def commit_and_crash(table: Table, *args, **kwargs) -> None:
        original_commit(table, *args, **kwargs)
        raise Stopped(table.name)

    return patch.object(Table, "_commit", commit_and_crash)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task at the end of its first attempt to simulate executor loss."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]
