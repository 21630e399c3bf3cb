"""Fit a model on a bounded sample in a single task, so only the model is collected to the driver."""

import io
import pickle
from collections.abc import Callable, Iterator
from pkgutil import resolve_name
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

from trailhouse.llm.frames import uniform
from trailhouse.llm.tasks import Columns, map_partitions

Model = TypeVar("Model")


def bounded_sample(
    df: DataFrame, key: str, limit: int, total_rows: int | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows by hashing ``key``. A pre-filter limits the shuffle to roughly that many rows."""
    total_rows = df.count() if total_rows is None else total_rows
    random_value = uniform(key)
    return (
        df.filter(random_value * total_rows < 1.2 * limit + 100)
        .orderBy(random_value)
        .limit(limit)
    )


def fit_in_task(
    sample: DataFrame, order_by: str, fit: Callable[[pa.Table], Model]
) -> Model:
    """Run ``fit`` on ``sample``, sorted by the unique column ``order_by``. The caller must bound the sample size."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if batches := list(batches):
            buffer = io.BytesIO()
            _ModelPickler(buffer).dump(
                fit(pa.Table.from_batches(batches).sort_by(order_by))
            )
            yield ([buffer.getvalue()],)

    model_rows = map_partitions(
        sample.repartition(1), fit_partition, "model binary"
    ).collect()
    return (
        _ModelUnpickler(io.BytesIO(model_rows[0].model)).load()
        if model_rows
        else fit(sample.limit(0).toArrow())
    )


class _ModelPickler(pickle.Pickler):
    """Pickles this package's classes by name, because tasks only have copies of them."""

    def persistent_id(self, value: object) -> str | None:
        is_package_class = isinstance(value, type) and value.__module__.startswith(
            "trailhouse."
        )
        return f"{value.__module__}:{value.__qualname__}" if is_package_class else None


class _ModelUnpickler(pickle.Unpickler):
    def persistent_load(self, name: str) -> type:
        return resolve_name(name)
