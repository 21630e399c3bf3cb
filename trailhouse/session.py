"""Spark session configuration for the lake's jobs, with helpers for concurrent actions and temporary settings."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affects results, so the library also works with an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches per month and sport produce a few hundred groups. Above this threshold, Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # The JVM does not JIT-compile methods above this size, so skip whole-stage codegen for such stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A refresh runs many short jobs. These two settings let them and streaming sessions share generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("trailhouse").config(
        map=SETTINGS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns their results in input order. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing tasks at the default parallelism, unless the session already sets a limit.

    By default Spark runs one listing task per path, up to 10,000, which can take longer than reading the files.
    """
    is_configured = spark.conf.get(_LISTING_TASKS_SETTING, None) is not None
    return settings(
        spark,
        (
            {}
            if is_configured
            else {_LISTING_TASKS_SETTING: spark.sparkContext.defaultParallelism}
        ),
    )
