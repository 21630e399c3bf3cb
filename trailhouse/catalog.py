"""Registry of queries by name. Each takes a SparkSession and a dataset folder and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trailhouse.audits import queries as audits
from trailhouse.learning import queries as learning
from trailhouse.plans import queries as plans
from trailhouse.reports import queries as reports
from trailhouse.semantic import queries as semantic
from trailhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, semantic, reports, audits, streaming, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
