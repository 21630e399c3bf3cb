"""DataFrame size estimates: from plan statistics, which need no Spark job, and as decoded size, for broadcasts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType

SMALL_TABLE_BYTES_SETTING = "spark.trailhouse.smallTableBytes"

_DEFAULT_SMALL_TABLE_BYTES = str(10 * 2**20)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on compressed file sizes.

    Spark estimates a join as the product of its sides, so no result of a lookup join would count as small.
    All joins here are many-to-one, so the estimate is capped at the total size of the plan's inputs.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return min(plan.stats().sizeInBytes(), input_bytes)


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is estimated to fit in ``spark.trailhouse.smallTableBytes``, so is cheap to recompute."""
    return estimated_bytes(df) <= _limit(df)


def fits_broadcast(df: DataFrame, at_most: float = math.inf) -> bool:
    """Return whether the estimated and decoded sizes of ``df`` are within the :func:`is_small` limit and ``at_most``.

    Takes one scan: a long string repeated across a million rows is tiny in Parquet but gigabytes in a broadcast.
    """
    max_bytes = min(_limit(df), at_most)
    if estimated_bytes(df) > max_bytes:
        return False
    var_length_cols = [
        F.col(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    nested_cols = [
        to_json(field.name)
        for field in df.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    row_bytes = sum(
        (zeroifnull(octet_length(col)) for col in var_length_cols + nested_cols),
        lit(8 * len(df.columns)),
    )
    return (
        df.select(row_bytes.alias("bytes")).coalesce(1).groupBy().sum().collect()[0][0]
        or 0
    ) <= max_bytes


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, or a sort-merge hint otherwise, overriding Spark's choice."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to one partition per core if it has fewer input files than there are cores.

    A Parquet row group is read by a single task. Use this before work that costs far more than a shuffle, like parsing.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df._jdf.inputFiles()) < num_cores else df


def _limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SMALL_TABLE_BYTES_SETTING, _DEFAULT_SMALL_TABLE_BYTES)
    )
