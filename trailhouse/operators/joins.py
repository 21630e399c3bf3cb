"""Join and union helpers, including many-to-one joins that scale to any size on either side."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, when

from trailhouse.operators.skew import SkewedKeys, find_skewed_keys, key_hash
from trailhouse.sources.scratch import materialize
from trailhouse.sources.sizes import fits_broadcast, is_small


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have one row per join key.

    ``lookup_df`` is broadcast if it passes :func:`fits_broadcast`. Otherwise both sides are shuffled, and skewed
    keys are salted by ``spread_by``, the columns that distinguish rows within a key. Only the lookup rows for
    those few keys are replicated. Leave ``spread_by`` empty if the number of rows per key is bounded.

    Skewed keys are detected by sampling ``df``. Pass ``like`` to sample a cheaper DataFrame with the same keys.
    """
    join_keys = list(join_keys)
    if spread_by and not is_small(lookup_df):
        # Spark estimates an aggregate's size from its input. Materializing exposes the actual size, which may
        # avoid shuffling `df`.
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, "left")
    skewed_keys = (
        find_skewed_keys(df if like is None else like, join_keys) if spread_by else None
    )
    if not skewed_keys:
        return df.join(lookup_df.hint("merge"), join_keys, "left")
    return _salted_join(df, lookup_df, join_keys, spread_by, skewed_keys)


def flag_members(
    df: DataFrame, members: DataFrame, flag_col: str, spread_by: Sequence[str]
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true when the row's key is in ``members``, a DataFrame of distinct keys."""
    flagged = lookup(
        df, members.withColumn(flag_col, lit(True)), members.columns, spread_by
    )
    return flagged.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def filter_to_matching_days(
    existing: DataFrame, incoming: DataFrame, day_col: str
) -> DataFrame:
    """Semi-join on the integer ``day_col`` using an IN filter, so the scan can skip data using Parquet statistics.

    The distinct days in ``incoming`` are collected to the driver; there is at most one value per calendar day.
    """
    in_list = ", ".join(
        str(day) for (day,) in incoming.select(day_col).dropna().distinct().collect()
    )
    return existing.filter(f"{day_col} IN ({in_list or 'NULL'})")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    spread_by: Sequence[str],
    skewed_keys: SkewedKeys,
) -> DataFrame:
    num_salts = skewed_keys.most_cuts + 1
    is_skewed = key_hash(join_keys).isin(skewed_keys.hashes)
    salt = when(is_skewed, pmod(F.hash(*spread_by), lit(num_salts))).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_skewed, num_salts - 1).otherwise(0)))
    # Align the join key types, since equal values only hash the same when their types match.
    lookup_df = lookup_df.withColumns(
        {key: col(key).try_cast(dtype) for key, dtype in df.dtypes if key in join_keys}
    )
    replicated = lookup_df.withColumn("_salt", all_salts)
    return (
        df.withColumn("_salt", salt)
        .join(replicated.hint("merge"), [*join_keys, "_salt"], "left")
        .drop("_salt")
    )
