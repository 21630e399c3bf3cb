"""Detect skewed keys: those with more rows than a single task should process.

A small sample determines how work is split, as in Spark's range partitioning. Sampling never affects
results: every row is processed regardless of which keys are detected.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

MIN_SLICE_ROWS_SETTING = "spark.trailhouse.minSliceRows"
MAX_SLICE_ROWS = 5_000_000

_DEFAULT_MIN_SLICE_ROWS = "10000"
_SLICES_PER_PARTITION = 4
_SAMPLED_PER_SLICE = 32


class SkewedKeys(NamedTuple):
    """A table's skewed keys and their split points. There are at most two split points per slice of the table.

    ``cuts`` has one row per skewed key, with its ``_key_hash`` and a sorted array of split points in ``_cuts``.
    ``has_heavy_ties`` is true if more rows than fit in a slice share a key and sort value, and so cannot be split.
    """

    hashes: list[int]
    cuts: DataFrame
    most_cuts: int
    has_heavy_ties: bool


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to one value. Collisions are harmless: a key colliding with a skewed one is split too."""
    return xxhash64(*keys)


def choose_slice_count(spark: SparkSession, row_count: int = 0) -> int:
    """Return the number of slices for a table: a few per shuffle partition, or more if they would be too large."""
    return max(
        _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // MAX_SLICE_ROWS,
    )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> SkewedKeys | None:
    """Find skewed keys and the points along ``order_by`` that split them into roughly equal slices.

    Return None if every key fits in one slice.
    """
    spark = df.sparkSession
    row_count = df.count()
    num_slices = min(
        choose_slice_count(spark, row_count),
        row_count
        // int(spark.conf.get(MIN_SLICE_ROWS_SETTING, _DEFAULT_MIN_SLICE_ROWS)),
    )
    if num_slices < 2:
        return None

    stride = min(_SAMPLED_PER_SLICE, row_count // num_slices)
    sort_key = struct(*order_by) if order_by else lit(0)
    split_points = (
        df.select(key_hash(keys).alias("_key_hash"), sort_key.alias("place"))
        .sample(stride * num_slices / row_count, seed=0)
        .withColumn(
            "number",
            row_number().over(Window.partitionBy("_key_hash").orderBy("place")),
        )
        .filter(col("number") % stride == 0)
        .limit(2 * num_slices)
        .groupBy("_key_hash")
        .agg(
            sort_array(collect_list("place")).alias("_cuts"),
            count("*").alias("cut_count"),
        )
        .withColumn("is_tied", size(array_distinct("_cuts")) < col("cut_count"))
    )
    # Collect once so that every plan branch and task retry uses the same split points.
    collected = split_points.toArrow()
    if not collected.num_rows:
        return None
    return SkewedKeys(
        hashes=collected["_key_hash"].to_pylist(),
        cuts=spark.createDataFrame(collected, split_points.schema).select(
            "_key_hash", "_cuts"
        ),
        most_cuts=max(collected["cut_count"].to_pylist()),
        has_heavy_ties=any(collected["is_tied"].to_pylist()),
    )
