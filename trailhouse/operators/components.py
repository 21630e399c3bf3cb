"""Connected components of a graph represented as an edge list."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from trailhouse.operators.joins import lookup
from trailhouse.sources.scratch import materialize, workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` (node, neighbour) with the smallest node in its ``component``, ignoring self-loops.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a chain converges in a number of iterations logarithmic in its
    length. Every step is materialized to truncate lineage and survive executor loss; an iteration's files are
    deleted once the next iteration has been written.
    """
    node = col("node")
    neighbour = col("neighbour")
    oriented_edges = edges.select(
        greatest(node, neighbour).alias("node"),
        least(node, neighbour).alias("neighbour"),
    )
    with ExitStack() as stack:
        checkpoint = stack.enter_context(workspace(edges.sparkSession))
        current_edges = checkpoint(oriented_edges.filter(node != neighbour).distinct())
        while not _is_star_forest(current_edges):
            with stack.pop_all():
                checkpoint = stack.enter_context(workspace(edges.sparkSession))
                current_edges = checkpoint(
                    _small_star(checkpoint(_large_star(current_edges)))
                )
        return materialize(
            current_edges.union(
                current_edges.select(neighbour, neighbour).distinct()
            ).toDF("node", "component")
        )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(df: DataFrame, edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    return lookup(df, min_neighbours, ["node"], spread_by=["neighbour"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    reversed_edges = edges.select(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    new_edges = _with_min_neighbour(reversed_edges, edges).select(
        "neighbour", least("node", "least")
    )
    return new_edges.toDF("node", "neighbour").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    return (
        _with_min_neighbour(edges, edges)
        .select(source_node, "least")
        .toDF("node", "neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    degrees = (
        _both_ways(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()
