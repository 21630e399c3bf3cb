"""Per-key ranking: deduplication and top-k.

Spark applies a small ``row_number`` limit in every map task before the shuffle (a partial
``WindowGroupLimit``), so a reducer receives at most ``k`` rows per key from each map task, regardless of skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from trailhouse.operators.skew import choose_slice_count


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in ``rank_no``. ``order_by`` must break all ties."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark skips the map-side limit for a k this large, so take the top k of each salted bucket first.
        salt = pmod(xxhash64(*df.columns), lit(choose_slice_count(df.sparkSession)))
        df = _rank_and_limit(df, [*keys, salt], order_by, k)
    return _rank_and_limit(df, keys, order_by, k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Nulls sort lowest."""
    return top_per_key(df, keys, [desc(column) for column in order_by], 1).drop(
        "rank_no"
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by`` values. Nulls sort lowest."""
    return top_per_key(df, keys, [asc(column) for column in order_by], 1).drop(
        "rank_no"
    )


def flag_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Keep all rows and add a boolean ``flag_col`` marking each key's row with the highest ``order_by`` values.

    The latest rows are joined back on both the key and ordering columns, which spreads a skewed key across
    partitions. There is one per key, so they are never broadcast: Spark would estimate their size from compressed
    files and collect many times its broadcast threshold.
    """
    with_sort_key = df.withColumn("_place", struct(*keys, *order_by))
    latest = (
        with_sort_key.groupBy(*keys)
        .agg(F.max("_place").alias("_place"))
        .select("_place", lit(True).alias(flag_col))
    )
    return (
        with_sort_key.join(latest.hint("merge"), "_place", "left")
        .drop("_place")
        .fillna({flag_col: False})
    )


def _rank_and_limit(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column], k: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)
