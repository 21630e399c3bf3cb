"""Verify and count links between near-duplicate candidates without materializing pairs.

A *cluster* is a connected component of candidates. A small cluster is a single *tile*: its texts go to one task, where
one matrix product computes all pairwise overlaps. A large cluster is partitioned into blocks, and each tile is a pair
of blocks. Two optimizations avoid quadratic cost:

- A text is sent only to tiles where it has a candidate, so the cost of a long edit chain scales with its link count.
- Jaccard distance is a metric. Texts within half the maximum distance of the cluster's consensus form its *core* and
  are all linked by the triangle inequality, so large groups of near-identical texts need no pairwise comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    size,
    stack,
    when,
    xxhash64,
)

from trailhouse.llm.arrays import (
    between,
    label_components,
    chunk_by_size,
    unpack_binary,
)
from trailhouse.llm.frames import filter_duplicate_keys, salt_groups, join_groups
from trailhouse.llm.shingles import compute_shingles
from trailhouse.llm.tasks import CHUNK_BYTES, Columns, map_groups
from trailhouse.sources.scratch import Materializer

_BLOCK_BYTES = 4 * 2**20
_SAMPLE_ROWS = 9


@dataclass(frozen=True)
class ExactSimilarityJoin:
    threshold: float
    shingle_words: int
    block_rows: int

    def count(
        self, texts: DataFrame, star_edges: DataFrame, checkpoint: Materializer
    ) -> DataFrame:
        """Return rows of ``node``, a ``neighbour`` in the same similarity class, and a partial ``links`` count.

        Summing ``links`` per node gives the total ``copies`` of the nodes linked to it. ``texts`` is a materialized
        table with the ``node``, ``cluster``, ``copies``, ``bytes`` and ``text`` of each candidate.
        """
        with_sizes = filter_duplicate_keys(
            texts, ["cluster"], checkpoint, all_bytes=F.sum("bytes")
        )
        single_tile_cols = {
            column: lit(0).cast("long") for column in ("block", "low", "high")
        }
        links = self._compare_in_tiles(
            with_sizes.filter(self._blocks() == 1).withColumns(single_tile_cols)
        )
        large_clusters = with_sizes.filter(self._blocks() > 1)
        return (
            links
            if large_clusters.select("node").isEmpty()
            else links.union(
                self._count_large(large_clusters, texts, star_edges, checkpoint)
            )
        )

    def _blocks(self) -> Column:
        return ceil(
            greatest(col("members") / self.block_rows, col("all_bytes") / _BLOCK_BYTES)
        )

    def _count_large(
        self,
        large_clusters: DataFrame,
        texts: DataFrame,
        star_edges: DataFrame,
        checkpoint: Materializer,
    ) -> DataFrame:
        salted = salt_groups(
            large_clusters, xxhash64("node"), self._blocks(), _SAMPLE_ROWS
        )
        schema = "cluster long, node long, copies long, bytes long, in_core boolean"
        flagged = checkpoint(
            map_groups(
                salted, ["cluster", "slice"], ["in_panel"], self._mark_core, schema
            )
        )
        group_stats = flagged.groupBy("cluster", "in_core").agg(
            F.count("*").alias("members"),
            F.sum("bytes").alias("all_bytes"),
            F.sum("copies").alias("all_copies"),
            F.min("node").alias("neighbour"),
        )
        # Core blocks get negative ids.
        block_index = pmod(xxhash64("node"), self._blocks())
        node_blocks = join_groups(
            flagged, checkpoint(group_stats), ["cluster", "in_core"]
        )
        node_blocks = checkpoint(
            node_blocks.withColumn(
                "block", when(col("in_core"), -1 - block_index).otherwise(block_index)
            )
        )
        core_links = node_blocks.filter("in_core").select(
            "node", "neighbour", col("all_copies") - col("copies")
        )

        star_members = checkpoint(
            star_edges.distinct().join(
                node_blocks.select("node", "block", "in_core"), "node"
            )
        )
        with_candidates = join_groups(
            star_members,
            checkpoint(_get_candidate_blocks(star_members)),
            ["neighbour", "in_core"],
        )
        candidate_blocks = flatten(collect_set("others"))
        assignments = with_candidates.groupBy("node").agg(
            F.max("block").alias("block"), candidate_blocks.alias("others")
        )
        replicated = texts.join(assignments, "node").withColumn(
            "other", explode(array_distinct("others"))
        )
        tile_cols = {"low": least("block", "other"), "high": greatest("block", "other")}
        return self._compare_in_tiles(replicated.withColumns(tile_cols)).union(
            core_links
        )

    def _mark_core(
        self, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[Columns]:
        for group in (batch[rows] for rows in between(bounds)):
            sample_start = len(group) - group["in_panel"].true_count
            hashes, rows = compute_shingles(
                group["text"], self.shingle_words
            ).distinct()
            sample_hashes, doc_freqs = np.unique(
                hashes[rows >= sample_start], return_counts=True
            )
            consensus = sample_hashes[2 * doc_freqs > len(group) - sample_start]
            overlaps = np.bincount(rows, np.isin(hashes, consensus))
            distances = 1 - overlaps / (np.bincount(rows) + len(consensus) - overlaps)
            in_core = 2 * distances < 1 - self.threshold
            yield *group[:sample_start].select(
                ["cluster", "node", "copies", "bytes"]
            ).columns, in_core[:sample_start]

    def _compare_in_tiles(self, texts: DataFrame) -> DataFrame:
        tile_keys = ["cluster", "low", "high"]
        rows = texts.select(*tile_keys, "block", "node", "copies", "text")
        return map_groups(
            rows,
            tile_keys,
            ["node"],
            self._compare,
            "node long, neighbour long, links long",
        )

    def _compare(self, batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        low, high, blocks = (
            batch[column].to_numpy() for column in ("low", "high", "block")
        )
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        neighbours = nodes.copy()
        links = np.zeros_like(copies)
        for tiles in chunk_by_size(
            np.diff(unpack_binary(batch["text"])[1][bounds]), CHUNK_BYTES
        ):
            chunk_start = bounds[tiles.start]
            tile_bounds = bounds[tiles.start : tiles.stop + 1]
            shingles = compute_shingles(
                batch["text"][chunk_start : tile_bounds[-1]], self.shingle_words
            )
            for rows, chunk_rows in zip(
                between(tile_bounds), between(tile_bounds - chunk_start)
            ):
                is_linked = shingles.of(chunk_rows).similarities() >= self.threshold
                if low[rows.start] != high[rows.start]:
                    is_linked &= blocks[rows, None] != blocks[rows]
                links[rows] = is_linked @ copies[rows]
                neighbours[rows] = nodes[rows][
                    label_components(len(is_linked), *np.nonzero(is_linked))
                ]
        yield nodes[links > 0], neighbours[links > 0], links[links > 0]


def _get_candidate_blocks(star_members: DataFrame) -> DataFrame:
    """Return the blocks to compare each star's members against, in separate rows for core and non-core members.

    With both lists in one row, the join would replicate a large core's block list to every member of that core.
    """
    stars = star_members.groupBy("neighbour").agg(
        F.count("*").alias("members"),
        collect_set("block").alias("blocks"),
        collect_set(when(~col("in_core"), col("block"))).alias("outer_blocks"),
    )
    unpivoted = stack(lit(2), lit(True), "outer_blocks", lit(False), "blocks").alias(
        "in_core", "others"
    )
    return (
        stars.filter(col("members") > 1)
        .select("neighbour", "members", unpivoted)
        .filter(size("others") > 0)
    )
