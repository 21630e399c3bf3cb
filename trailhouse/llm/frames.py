"""DataFrame helpers shared by the corpus operators. All of them tolerate heavily skewed keys."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from trailhouse.llm.arrays import label_components
from trailhouse.llm.tasks import Columns, map_partitions
from trailhouse.operators.components import connected_components
from trailhouse.operators.ranking import earliest_per_key
from trailhouse.session import settings
from trailhouse.sources.scratch import Materializer, workspace
from trailhouse.sources.sizes import fits_broadcast

HOT_KEY_ROWS = 1000
EDGES_PER_TASK = 2_000_000

_MAX_HOT_KEYS = 4096
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, treating null as an empty string."""
    return unhex(sha2(coalesce("text", lit("")), 256))


def document_key() -> Column:
    """Return a non-null hash that distinguishes rows with the same ``doc_id`` but different text."""
    return xxhash64("doc_id", "text")


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


@contextmanager
def written_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Open a workspace for a multi-step job. Each step's shuffle files are deleted once its result is materialized."""
    with settings(spark, _SHUFFLE_CLEANUP_CONF), workspace(spark) as checkpoint:
        yield checkpoint


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the first row per key by ``order_by``, reducing map-side first. ``keys`` must start with an id column.

    Checking the ids up front avoids shuffling full rows in the common case where they are already unique.
    """
    is_unique = rows.groupBy(keys[0]).count().filter(col("count") > 1).isEmpty()
    return rows if is_unique else earliest_per_key(rows, keys, [order_by])


def filter_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], checkpoint: Materializer, **figures: Column
) -> DataFrame:
    """Return rows with duplicate keys, adding the per-key row count ``members`` and the aggregates in ``figures``.

    ``rows`` is scanned twice.
    """
    aggregates = [
        expr.alias(name) for name, expr in {"members": count("*"), **figures}.items()
    ]
    return join_groups(
        rows,
        checkpoint(rows.groupBy(*keys).agg(*aggregates).filter(col("members") > 1)),
        keys,
    )


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``groups``, a materialized table with one row per key and its row count in ``members``.

    ``groups`` is broadcast if it fits in 256 KB. Otherwise, hot keys are salted across all partitions. Every other
    key has at most ``HOT_KEY_ROWS`` rows or 1/4096 of the total, and adaptive query execution can split it.
    """
    if fits_broadcast(groups, at_most=2**18):
        return rows.join(broadcast(groups), list(keys), how)
    key_hash = xxhash64(*keys)
    hot_groups = (
        groups.filter(col("members") > HOT_KEY_ROWS)
        .orderBy(desc("members"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_key_hashes = ", ".join(
        f"{hash_value}L" for (hash_value,) in hot_groups.select(key_hash).collect()
    )
    if not hot_key_hashes:
        return rows.join(groups.hint("merge"), list(keys), how)
    is_hot_key = F.expr(f"xxhash64({', '.join(keys)}) IN ({hot_key_hashes})")
    num_salts = when(
        is_hot_key, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).otherwise(1)
    replicated = groups.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    salted = rows.withColumn("salt", pmod(F.hash(*rows.columns), num_salts))
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def salt_groups(
    rows: DataFrame, row_hash: Column, num_slices: Column, sample_size: Column | int
) -> DataFrame:
    """Split each group of ``members`` rows into ``num_slices`` slices by ``row_hash``, adding a ``slice`` column.

    A sample of about ``sample_size`` rows is also replicated to every slice and flagged ``in_panel``, so all slices
    of a group can compute the same group-level estimate.
    """
    is_sampled = pmod(xxhash64(row_hash), col("members")) < sample_size
    replicated = rows.withColumn(
        "seat",
        explode(sequence(lit(-1), when(is_sampled, num_slices - 1).otherwise(-1))),
    )
    is_replica = col("seat") >= 0
    slice_cols = {
        "slice": when(is_replica, col("seat")).otherwise(pmod(row_hash, num_slices)),
        "in_panel": is_replica,
    }
    return replicated.withColumns(slice_cols).drop("seat")


def with_findings(docs: DataFrame, findings: DataFrame, column: str) -> DataFrame:
    """Left-join the array ``column`` from ``findings`` on ``doc_id`` and :func:`document_key`, defaulting to empty."""
    keyed = docs.drop(column).select(
        struct("*").alias("row"), document_key().alias("own_key")
    )
    join_condition = (col("own_key") == col("key")) & col("row.doc_id").eqNullSafe(
        col("doc_id")
    )
    # A hash join avoids sorting the texts, and no partition has more findings than documents.
    joined = keyed.join(findings.hint("shuffle_hash"), join_condition, "left")
    return joined.select("row.*", coalesce(column, array()).alias(column))


def find_connected_components(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Label each ``node`` in the materialized ``edges`` (node, neighbour) with the minimum node of its ``component``.

    Each task first contracts its edges to stars, so the distributed algorithm needs few iterations, if any.
    """
    num_partitions = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    star_edges = map_partitions(
        edges.select("node", "neighbour").repartition(num_partitions),
        _contract_to_stars,
        "node long, neighbour long",
    )
    return (
        checkpoint(star_edges.toDF("node", "component"))
        if num_partitions == 1
        else connected_components(star_edges)
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edge_arrays = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if edge_arrays:
        nodes, indices = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        yield nodes, nodes[label_components(len(nodes), indices[::2], indices[1::2])]
