"""Materialize intermediate results in the cluster's shared checkpoint folder, or cache them on the executors."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trailhouse.sources.sizes import is_small
from trailhouse.sources.storage import Location

Materializer = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _get_scratch_root(spark).new_temporary_folder(f"trailhouse-{purpose}")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to temporary Parquet files and reading them back.

    Unlike a cache, this survives executor loss, truncates the lineage, supports column pruning and has a known size.
    """
    return _materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, "rows")
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose files are deleted when the ``with`` block exits."""
    with _get_scratch_root(spark).passing_folder("trailhouse-work") as folder:
        yield lambda rows: _materialize_to_parquet(rows, folder)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Call :func:`materialize` on a reused DataFrame, unless it is small enough that recomputing it is cheaper."""
    return rows if is_small(rows) else materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes without leaving files behind. Losing an executor causes recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _materialize_to_parquet(rows: DataFrame, folder: Location) -> DataFrame:
    path = (folder / uuid.uuid4().hex).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> Location:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not re.fullmatch(
        r"local(\[.*])?", spark.sparkContext.master
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Location(spark, checkpoint_dir or tempfile.gettempdir())
