"""Step log audits for refresh runs: outcomes, steps to rerun, durations and capacity usage.

A step's *state* in a run is its latest logged attempt.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    element_at,
    exists,
    explode,
    flatten,
    greatest,
    least,
    lit,
    map_from_entries,
    min_by,
    pmod,
    sequence,
    stack,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from trailhouse.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    epoch_micros,
    micros_between,
    month_key,
)
from trailhouse.operators.joins import flag_members, lookup
from trailhouse.operators.quantiles import exact_percentiles
from trailhouse.operators.ranking import latest_per_key
from trailhouse.operators.timeline import Timeline, following, sum_before
from trailhouse.sources.scratch import materialize_if_large

SUCCEEDED = "Succeeded"
IN_PROGRESS = "InProgress"

SUCCESS = "Success"
FAILURE = "Failure"
INCOMPLETE = "Incomplete"

RUN_KEYS = ["run_id", "graph_name"]

SESSION_TIMEOUT_S = 300


def compute_run_outcomes(step_runs: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Classify each run as 'Failure' if any step in its graph failed, 'Success' if all succeeded, else 'Incomplete'."""
    status = col("status")
    is_required = col("is_required")
    has_failed = is_required & _is_failure(status)
    step_counts = (
        _states(step_runs, dependencies)
        .groupBy(*RUN_KEYS)
        .agg(
            count_if(is_required).alias("logged_steps"),
            count_if(is_required & (status == SUCCEEDED)).alias("succeeded_steps"),
            count_if(has_failed).alias("failed_steps"),
            min_by("step_name", when(has_failed, col("log_no"))).alias(
                "first_failed_step"
            ),
        )
    )
    graph_sizes = dependencies.groupBy("graph_name").agg(
        count_distinct("step_name").alias("required_steps")
    )
    logged = col("logged_steps")
    succeeded = col("succeeded_steps")
    failed = col("failed_steps")
    outcome = (
        when(failed > 0, FAILURE)
        .when(succeeded == col("required_steps"), SUCCESS)
        .otherwise(INCOMPLETE)
    )
    return lookup(
        step_counts, graph_sizes, ["graph_name"], spread_by=["run_id"]
    ).select(
        *RUN_KEYS,
        outcome.alias("outcome"),
        succeeded,
        (logged - succeeded - failed).alias("open_steps"),
        failed,
        (zeroifnull("required_steps") - logged).alias("skipped_steps"),
        "first_failed_step",
    )


def find_steps_to_rerun(step_runs: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Find the steps in each run that are 'unfinished', 'stale', or ``depth`` edges 'downstream' of such a step.

    A step is stale if it started before one of its dependencies finished. Each run's states are collected into one
    row, whose size is bounded by the number of steps in the graph.
    """
    state_entry = struct("step_name", struct("status", "started_at", "ended_at"))
    runs = (
        _states(step_runs, dependencies)
        .groupBy(*RUN_KEYS)
        .agg(
            map_from_entries(collect_list(when(col("is_required"), state_entry))).alias(
                "states"
            )
        )
    )

    def get_state(step_name: Column) -> Column:
        return try_element_at("states", step_name)

    def get_rerun_reason(step: Column) -> Column:
        state = get_state(step["step_name"])
        is_stale = exists(
            step["needs"],
            lambda dependency: state["started_at"] < get_state(dependency)["ended_at"],
        )
        return when(~state["status"].eqNullSafe(SUCCEEDED), "unfinished").when(
            is_stale, "stale"
        )

    invalid_steps = F.filter("steps", lambda step: get_rerun_reason(step).isNotNull())[
        "step_name"
    ]
    step = col("step")
    nearest_pos = array_position(
        transform(step["upstream"], lambda level: arrays_overlap(level, "at_fault")),
        True,
    )
    return (
        lookup(
            runs,
            _build_dependency_graphs(dependencies),
            ["graph_name"],
            spread_by=["run_id"],
        )
        .withColumn("at_fault", invalid_steps)
        .withColumn("step", explode("steps"))
        .select(
            *RUN_KEYS,
            "step.step_name",
            coalesce(get_rerun_reason(step), lit("downstream")).alias("reason"),
            (nearest_pos - 1).cast("int").alias("depth"),
        )
        .filter(col("depth") >= 0)
    )


def compute_duration_stats(step_runs: DataFrame) -> DataFrame:
    """Compute attempt and failure counts and the total, median and p95 duration per graph, step and month."""
    group_cols = ["graph_name", "step_name", "month_key"]
    micros = micros_between(col("started_at"), col("ended_at"))
    with_duration = step_runs.withColumns(
        {"month_key": month_key("started_at"), "micros": when(micros >= 0, micros)}
    )
    attempts = materialize_if_large(
        with_duration.select("log_no", *group_cols, "status", "micros").distinct()
    )
    totals = attempts.groupBy(*group_cols).agg(
        count("*").alias("attempts"),
        count_if(_is_failure(col("status"))).alias("failures"),
        F.sum(col("micros").cast("double")).alias("total"),
    )
    percentiles = exact_percentiles(attempts, group_cols, "micros", median=50, p95=95)
    duration_cols = [
        (col(name) / MICROS_PER_SECOND).alias(f"{name}_seconds")
        for name in ("total", "median", "p95")
    ]
    return totals.join(percentiles, group_cols, "left").select(
        *group_cols, "attempts", "failures", *duration_cols
    )


def compute_capacity_usage(
    step_runs: DataFrame, timeout_s: int = SESSION_TIMEOUT_S
) -> DataFrame:
    """Compute daily step runtime and shared session uptime, given an idle timeout of ``timeout_s`` seconds.

    A sweep line over start and end events yields intervals of constant concurrency. These never overlap, so splitting
    them at midnight adds at most one row per day, even if many attempts span years.
    """
    attempts = step_runs.filter(col("ended_at") > col("started_at")).distinct()
    start_micros = epoch_micros(col("started_at"))
    end_micros = epoch_micros(col("ended_at"))
    events = [
        (start_micros, 1, 1),
        (end_micros, -1, 0),
        (end_micros + timeout_s * MICROS_PER_SECOND, 0, -1),
    ]
    stacked_events = stack(
        lit(len(events)), *(lit(value) for event in events for value in event)
    )
    deltas = attempts.select(stacked_events.alias("at", "steps", "holds")).groupBy(
        lit(0).alias("session"), "at"
    )
    deltas = materialize_if_large(
        deltas.agg(F.sum("steps").alias("steps"), F.sum("holds").alias("holds"))
    )
    event_time = col("at")
    step_delta = col("steps")
    refcount_delta = col("holds")
    intervals = Timeline(deltas, ["session"], ["at"]).scan(
        deltas,
        steps_before=sum_before(step_delta),
        holds_before=sum_before(refcount_delta),
        until=following(event_time),
    )

    day_start = col("midnight")
    interval_end = col("until")
    running_steps = col("steps_before") + step_delta
    day_starts = sequence(
        event_time - pmod(event_time, lit(MICROS_PER_DAY)),
        interval_end - 1,
        lit(MICROS_PER_DAY),
    )
    overlap_micros = least(interval_end, day_start + MICROS_PER_DAY) - greatest(
        event_time, day_start
    )
    return (
        intervals.filter(col("holds_before") + refcount_delta > 0)
        .withColumn("midnight", explode(day_starts))
        .groupBy(
            date_from_unix_date((day_start / MICROS_PER_DAY).cast("int")).alias(
                "usage_date"
            )
        )
        .agg(
            (
                F.sum(running_steps.cast("double") * overlap_micros) / MICROS_PER_SECOND
            ).alias("step_seconds"),
            (
                F.sum(when(running_steps > 0, overlap_micros).otherwise(0))
                / MICROS_PER_SECOND
            ).alias("busy_seconds"),
            (F.sum(overlap_micros) / MICROS_PER_SECOND).alias("session_seconds"),
            F.max(running_steps).alias("peak_steps"),
            count_if((col("holds_before") == 0) & (event_time >= day_start)).alias(
                "cold_starts"
            ),
        )
    )


def _is_failure(status: Column) -> Column:
    return ~status.isin(SUCCEEDED, IN_PROGRESS)


def _states(step_runs: DataFrame, dependencies: DataFrame) -> DataFrame:
    states = latest_per_key(step_runs, [*RUN_KEYS, "step_name"], ["log_no"])
    return flag_members(
        states,
        dependencies.select("graph_name", "step_name").distinct(),
        "is_required",
        ["run_id"],
    )


def _build_dependency_graphs(dependencies: DataFrame) -> DataFrame:
    """Return one row per graph with its ``steps``: name, direct dependencies (``needs``) and ``upstream`` levels.

    Levels are built breadth-first: level n holds the steps at a shortest distance of n, so level 0 is the step itself.
    """
    direct_deps = dependencies.groupBy("graph_name", "step_name").agg(
        collect_set("needs_step").alias("needs")
    )
    graphs = direct_deps.groupBy("graph_name").agg(
        collect_list(struct("step_name", "needs")).alias("steps")
    )

    def add_level(levels: Column, _: Column) -> Column:
        frontier = F.filter(
            "steps",
            lambda step: array_contains(element_at(levels, -1), step["step_name"]),
        )
        return concat(
            levels, array(array_except(flatten(frontier["needs"]), flatten(levels)))
        )

    def with_upstream(step: Column) -> Column:
        initial_levels = array(array(step["step_name"])).cast("array<array<string>>")
        return step.withField("upstream", aggregate("steps", initial_levels, add_level))

    return graphs.withColumn("steps", transform("steps", with_upstream))
