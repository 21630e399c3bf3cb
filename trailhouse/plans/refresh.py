"""Orchestrate the end-to-end lake refresh: seven steps, each reading only the persisted output of upstream steps."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from trailhouse.audits.runs import (
    FAILURE,
    IN_PROGRESS,
    SUCCEEDED,
    SUCCESS,
    find_steps_to_rerun,
)
from trailhouse.functions.sums import exact_sum
from trailhouse.functions.text import or_unknown
from trailhouse.operators.joins import union_all
from trailhouse.plans import bronze, gold, incremental, silver_activities, silver_gears
from trailhouse.plans.lake import Lake
from trailhouse.plans.run_log import Run
from trailhouse.plans.sports import read_categories
from trailhouse.reporting import Reporting
from trailhouse.schemas import DIM_GEARS, STEP_DEPENDENCIES
from trailhouse.session import run_concurrently
from trailhouse.sources.raw_files import write_files
from trailhouse.sources.tables import create_literal_df

log = logging.getLogger(__name__)

Steps = Mapping[str, Callable[[], int]]

STEP_NAMES = (
    "bronze",
    "silver_activities",
    "gold_activities",
    "silver_gears",
    "gold_gears",
    "dim_snapshot",
    "dim_calendar",
)

# One DAG per refresh mode, mapping each step to its upstream dependencies.
GRAPHS: dict[str, dict[str, tuple[str, ...]]] = {
    "sequential": {"bronze": ()}
    | {step: (upstream,) for upstream, step in pairwise(STEP_NAMES)},
    "daily": {
        "bronze": (),
        "silver_activities": ("bronze",),
        "gold_activities": ("silver_activities",),
        "silver_gears": ("bronze",),
        "gold_gears": ("silver_gears",),
        "dim_snapshot": ("gold_activities", "gold_gears"),
        "dim_calendar": ("bronze",),
    },
}


class RefreshFailed(RuntimeError):
    """Raised when a step fails. The run is logged and can be continued with :func:`resume`."""


@dataclass(frozen=True)
class Delivery:
    """Input data for the bronze step to land. All fields are optional."""

    api_responses: DataFrame | None = None
    activity_files: DataFrame | None = None
    gear_files: DataFrame | None = None
    activity_snapshots: DataFrame | None = None
    gear_snapshots: DataFrame | None = None
    sport_categories: DataFrame | None = None


def refresh(
    lake: Lake,
    reporting: Reporting,
    delivery: Delivery | None = None,
    graph_name: str = "daily",
) -> Run:
    """Land the delivery in bronze, then update the silver and gold tables.

    'sequential' runs the steps one at a time; 'daily' runs the activity, gear and calendar branches in parallel.
    If a step fails, its downstream steps are skipped and :class:`RefreshFailed` is raised once the other steps
    have finished.
    """
    if graph_name not in GRAPHS:
        raise ValueError(f"unknown graph {graph_name!r}; choose from {sorted(GRAPHS)}")
    run = Run.begin(lake, graph_name, reporting)
    run_steps(run, refresh_steps(lake, reporting, delivery or Delivery()))
    return run


def resume(lake: Lake, delivery: Delivery | None = None) -> Run:
    """Resume the lake's latest run from its log, rerunning only the incomplete steps.

    ``delivery`` is required only if the bronze step must be rerun.
    """
    run = Run.last(lake)
    step_log = run.steps()
    pending_steps = {
        row.step_name
        for row in find_steps_to_rerun(
            step_log, step_dependencies(lake.spark)
        ).collect()
    }
    if not pending_steps and step_log.isEmpty():
        pending_steps = set(STEP_NAMES)
    if "bronze" in pending_steps and delivery is None:
        raise ValueError(
            "the run stopped before its delivery had landed; pass the delivery again"
        )
    steps = refresh_steps(lake, run.reporting, delivery or Delivery())
    run_steps(
        run, {name: step_fn for name, step_fn in steps.items() if name in pending_steps}
    )
    return run


def refresh_steps(lake: Lake, reporting: Reporting, delivery: Delivery) -> Steps:
    """Build the seven step functions, keyed by name. Each returns the number of rows it stored."""
    return {
        "bronze": lambda: _land(lake, delivery),
        "silver_activities": lambda: silver_activities.load_what_is_new(lake),
        "gold_activities": lambda: incremental.sync_fact_from_silver(
            lake, read_categories(lake), reporting.month
        ),
        "silver_gears": lambda: silver_gears.load_what_is_new(lake)["rows"],
        "gold_gears": lambda: _publish_gears(lake),
        "dim_snapshot": lambda: gold.publish_snapshot_dimension(lake)["rows"],
        "dim_calendar": lambda: gold.publish_calendar(lake, reporting)["rows"],
    }


def run_steps(run: Run, steps: Steps) -> None:
    """Run and log ``steps`` in the dependency order of the run's DAG. Omitted steps are treated as complete."""
    graph = GRAPHS[run.graph_name]
    attempt = run.begin_attempt()

    def run_after_dependencies(name: str, dependencies: list[Future]) -> None:
        for dependency in dependencies:
            dependency.result()
        _run_step(run, attempt, name, steps[name])

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(graph)) as pool:
        for name in filter(steps.__contains__, graph):
            dependencies = [
                futures[dependency]
                for dependency in graph[name]
                if dependency in futures
            ]
            futures[name] = pool.submit(
                inheritable_thread_target(run.lake.spark)(run_after_dependencies),
                name,
                dependencies,
            )
    failed_step = next(
        (name for name, future in futures.items() if future.exception()), None
    )
    run.record_outcome(attempt, FAILURE if failed_step else SUCCESS)
    if failed_step:
        raise RefreshFailed(f"run {run.run_id} failed in {failed_step}") from futures[
            failed_step
        ].exception()


def step_dependencies(spark: SparkSession) -> DataFrame:
    """Return ``GRAPHS`` as a DataFrame of dependency edges. Root steps have a null dependency."""
    edges = [
        (name, step, dep)
        for name, graph in GRAPHS.items()
        for step in graph
        for dep in graph[step] or [None]
    ]
    return create_literal_df(spark, STEP_DEPENDENCIES, edges)


def table_counts(lake: Lake) -> DataFrame:
    """Return the row count of each of the lake's main tables, computed from its data files."""
    row_count = count("*").alias("row_count")
    counts = [
        table.read().select(lit(table.name).alias("table_name"), row_count)
        for table in lake.main_tables
    ]
    return union_all(counts)


def snapshot_totals(lake: Lake) -> DataFrame:
    """Return the activity count, wear state count and total distance per snapshot in the stored fact tables."""
    activities = lake.fct_activities.read().select(
        "snapshot_id", "distance_km", lit(True).alias("is_activity")
    )
    wear_states = lake.fct_gears.read().select(
        "snapshot_id", lit(False).alias("is_activity")
    )
    return (
        activities.unionByName(wear_states, allowMissingColumns=True)
        .groupBy(or_unknown("snapshot_id").alias("snapshot_id"))
        .agg(
            count_if("is_activity").alias("activities"),
            count_if(~col("is_activity")).alias("gear_states"),
            exact_sum(col("distance_km")).alias("distance_km"),
        )
    )


def _run_step(run: Run, attempt: int, name: str, step_fn: Callable[[], int]) -> None:
    # Unique within the lake and increasing across attempts, without a counter shared between parallel steps.
    log_no = (run.run_id * 1000 + attempt) * 10 + STEP_NAMES.index(name)
    entry = {"step_name": name, "attempt": attempt, "started_at": _now()}
    run.record_step(log_no, IN_PROGRESS, **entry)
    try:
        row_count = step_fn()
    except Exception as error:
        log.warning("run %d: %s failed: %s", run.run_id, name, error)
        run.record_step(
            log_no, "Failed", **entry, ended_at=_now(), error_text=str(error)
        )
        raise
    log.info("run %d: %s stored %d rows", run.run_id, name, row_count)
    run.record_step(log_no, SUCCEEDED, **entry, ended_at=_now(), row_count=row_count)


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _land(lake: Lake, delivery: Delivery) -> int:
    """Write the delivery to bronze and return the number of files and records landed."""
    if delivery.sport_categories is not None:
        lake.sport_categories.publish(delivery.sport_categories)
    load_specs = [
        (_land_responses, delivery.api_responses, lake),
        (write_files, delivery.activity_files, lake.raw_activities),
        (write_files, delivery.gear_files, lake.raw_gears),
        (
            bronze.land_records,
            delivery.activity_snapshots,
            lake.activity_records,
            ["record_no"],
        ),
        (
            bronze.land_records,
            delivery.gear_snapshots,
            lake.gear_records,
            ["gear_id", "snapshot_at"],
        ),
    ]
    tasks = [
        partial(load_fn, df, *args)
        for load_fn, df, *args in load_specs
        if df is not None
    ]
    return sum(run_concurrently(lake.spark, *tasks))


def _land_responses(responses: DataFrame, lake: Lake) -> int:
    activity_runs, gear_calls = run_concurrently(
        lake.spark,
        lambda: bronze.land_activity_pages(responses, lake.raw_activities),
        lambda: bronze.land_gear_calls(responses, lake.raw_gears),
    )
    return (
        activity_runs.select("file_name")
        .union(gear_calls.select("file_name"))
        .dropna()
        .count()
    )


def _publish_gears(lake: Lake) -> int:
    metrics, _ = run_concurrently(
        lake.spark,
        lambda: gold.publish_gear_fact(lake, lake.stg_gears.read()),
        lambda: gold.publish_gear_dimension(
            lake, lake.stg_gear_descriptions.read().select(*DIM_GEARS)
        ),
    )
    return metrics["rows"]
