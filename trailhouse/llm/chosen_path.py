"""Generate similarity join candidates with the Chosen Path method (Christiani, Pagh and Sivertsen, ICDE 2018).

Every set is first reduced to a fixed number of MinHash tokens. A bucket samples about ``1 / threshold`` token positions
and assigns each set to one child bucket per sampled token, so that a pair at the threshold collides in one child on
average while less similar pairs are separated. Buckets are split until they are small enough for brute force: by one
Spark job per level while they are too large for a task, and within a single task after that. Independent runs are
repeated until the target recall is reached.

Splitting never shrinks a dense cluster of near-duplicates. Such clusters are detected from a sample of the bucket
(``in_panel``) that is replicated to all its slices. The cluster's members, and any set that could be similar to one of
them, become mutual candidates without pairwise comparison. Sets outside the cluster continue to the next level.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, when, xxhash64

from trailhouse.llm.arrays import (
    between,
    label_components,
    mix64,
    ragged_indices,
    find_run_offsets,
    unpack_binary,
)
from trailhouse.llm.frames import filter_duplicate_keys, salt_groups
from trailhouse.llm.shingles import SKETCH_SIZE
from trailhouse.llm.tasks import Columns, map_batches, map_groups
from trailhouse.operators.joins import union_all
from trailhouse.sources.scratch import Materializer

_EXPECTED_DEPTH = 6
_BUCKETS_PER_SLICE = 4
_SAMPLE_ROWS = 32
_DENSE_CLUSTER_FRACTION = 0.25


@dataclass(frozen=True)
class ChosenPath:
    """Finds pairs at Jaccard similarity ``threshold`` with probability ``recall``, and more similar pairs more often."""

    threshold: float
    recall: float
    bucket_rows: int

    def candidates(self, sets: DataFrame, materializer: Materializer) -> DataFrame:
        """Return candidates as star graph edges: any two ``node`` values with the same ``neighbour`` may be similar.

        ``sets`` is a materialized table with each set's 32-bit ``tokens`` and a ``sketch`` of one byte per token.
        """
        edge_dfs, depths = [], []
        while num_runs := self.runs_wanted(depths):
            paths = filter_duplicate_keys(
                materializer(
                    self._first_paths(sets, range(len(depths), len(depths) + num_runs))
                ),
                ["path"],
                materializer,
            )
            members = paths.join(
                sets.select("node", "sketch").hint("merge"), "node"
            ).withColumn("depth", lit(1))
            max_depth = 1
            while members is not None:
                level_df = materializer(self._search_level(members))
                edge_dfs.append(
                    level_df.filter(col("neighbour").isNotNull()).select(
                        "node", "neighbour"
                    )
                )
                max_depth, num_pending = level_df.agg(
                    greatest(F.max("depth"), lit(max_depth)), count("path")
                ).first()
                members = (
                    filter_duplicate_keys(
                        level_df.drop("neighbour").dropna(), ["path"], materializer
                    )
                    if num_pending
                    else None
                )
            depths += [max_depth] * num_runs
        return union_all(edge_dfs)

    def runs_wanted(self, depths: Sequence[int]) -> int:
        """Estimate how many more runs are needed to reach the target recall, given the depths of completed runs."""
        extra_depths = []
        while self.recall_of([*depths, *extra_depths]) < self.recall:
            extra_depths.append(max(depths, default=_EXPECTED_DEPTH - 2) + 2)
        return len(extra_depths)

    def recall_of(self, depths: Sequence[int]) -> float:
        """Return the probability of finding a pair at the threshold, if it must collide at every level of a run."""
        similarities = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        min_branches, p_extra_branch = divmod(1 / self.threshold, 1)
        p_collision = [np.ones_like(similarities)]
        for _ in range(max(depths, default=0)):
            p_miss = 1 - similarities * p_collision[-1]
            p_collision.append(
                1
                - p_miss**min_branches * (1 - p_extra_branch + p_extra_branch * p_miss)
            )
        p_found = 1 - math.prod(1 - p_collision[depth] for depth in depths)
        return float(
            (self._agreement_chances() * p_found)[self._least_agreement() :].sum()
        )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching tokens for a pair at the threshold."""
        p, n = self.threshold, SKETCH_SIZE
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _least_agreement(self) -> int:
        """Return the minimum number of matching tokens for a candidate, using up to half the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances()), (1 - self.recall) / 2)
        )

    def _first_paths(self, sets: DataFrame, run_ids: range) -> DataFrame:
        def split_roots(batch: pa.RecordBatch) -> Iterator[Columns]:
            tokens = (
                unpack_binary(batch["tokens"])[0]
                .view(np.uint32)
                .reshape(-1, SKETCH_SIZE)
            )
            for root in mix64(np.array(run_ids)):
                rows, paths = self._split(np.full(len(batch), root), tokens)
                yield batch["node"].take(rows), paths

        return map_batches(
            sets.select("node", "tokens"), split_roots, "node long, path long"
        )

    @property
    def _slice_rows(self) -> int:
        return _BUCKETS_PER_SLICE * self.bucket_rows

    def _search_level(self, members: DataFrame) -> DataFrame:
        """Search one level, returning star edges (``neighbour``), pending bucket rows (``path``) and depths reached."""
        num_slices = ceil(col("members") / self._slice_rows)
        salted_df = salt_groups(
            members,
            xxhash64("path", "node"),
            num_slices,
            when(num_slices > 1, _SAMPLE_ROWS).otherwise(0),
        )
        schema = "node long, neighbour long, path long, sketch binary, depth int"
        return map_groups(salted_df, ["path", "slice"], ["node"], self._search, schema)

    def _split(
        self, paths: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's row index and path in each child bucket. Sampled positions depend only on the parent path."""
        rows, branches = ragged_indices(
            (1 / self.threshold + mix64(paths) / 2**64).astype(np.int64)
        )
        branch_hashes = mix64(mix64(paths[rows]) + branches.view(np.uint64))
        return rows, mix64(
            branch_hashes + tokens[rows, branch_hashes % SKETCH_SIZE]
        ).view(np.int64)

    def _search(self, batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        nodes, paths, bucket_sizes, depths = (
            batch[column].to_numpy() for column in ("node", "path", "members", "depth")
        )
        in_sample = batch["in_panel"].to_numpy(zero_copy_only=False)
        sketches = unpack_binary(batch["sketch"])[0].reshape(-1, SKETCH_SIZE)
        max_distance = SKETCH_SIZE - self._least_agreement()
        is_salted = bucket_sizes > self._slice_rows
        yield *[[None]] * 4, [depths.max()]

        leaf_rows = np.flatnonzero(bucket_sizes <= self.bucket_rows)
        roots = label_components(
            len(leaf_rows),
            *_find_close_pairs(paths[leaf_rows], sketches[leaf_rows], max_distance),
        )
        in_star = np.bincount(roots)[roots] > 1
        yield _build_star_edges(
            nodes[leaf_rows[in_star]], nodes[leaf_rows[roots[in_star]]]
        )

        needs_split = (bucket_sizes > self.bucket_rows) & ~in_sample
        for group in (
            group
            for group in between(offsets)
            if bucket_sizes[group.start] > self.bucket_rows
        ):
            sample, members = (
                group.start + np.flatnonzero(in_sample[group] == flag)
                for flag in (True, False)
            )
            if not is_salted[group.start]:
                sample = members[
                    np.argsort(mix64(paths[members] + nodes[members]))[:_SAMPLE_ROWS]
                ]
            if (
                centre := _find_dense_cluster_centre(sketches[sample], max_distance)
            ) is not None:
                distances = _hamming_distances(
                    sketches[members], sketches[sample[centre]]
                )
                yield _build_star_edges(
                    *np.broadcast_arrays(
                        nodes[members[distances <= 2 * max_distance]],
                        nodes[sample[centre]],
                    )
                )
                needs_split[members[distances <= max_distance]] = False

        rows, child_paths = self._split(paths[needs_split], sketches[needs_split])
        rows = np.flatnonzero(needs_split)[rows]
        children = {
            "node": nodes[rows],
            "path": child_paths,
            "sketch": batch["sketch"].take(rows),
        }
        children = pa.record_batch(
            children | {"depth": depths[rows] + 1, "in_panel": in_sample[rows]}
        )
        deferred = children.filter(is_salted[rows])
        local = children.filter(~is_salted[rows]).sort_by("path")
        yield deferred["node"], pa.nulls(len(deferred)), deferred["path"], deferred[
            "sketch"
        ], deferred["depth"]
        if len(local):
            sizes = np.diff(offsets := find_run_offsets(local["path"].to_numpy()))
            yield from self._search(
                local.append_column("members", pa.array(np.repeat(sizes, sizes))),
                offsets,
            )


def _build_star_edges(nodes: np.ndarray, centres: np.ndarray) -> Columns:
    return nodes, centres, *[pa.nulls(len(nodes))] * 3


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left != right).view(np.uint8).sum(axis=-1, dtype=np.uint8)


def _find_close_pairs(
    paths: np.ndarray, sketches: np.ndarray, max_distance: int
) -> np.ndarray:
    """Find pairs within ``max_distance`` in each bucket by vectorized brute force. ``paths`` must be sorted."""
    pairs = [np.empty((2, 0), np.int64)]
    rows = np.arange(len(paths))
    bucket_ends = np.searchsorted(paths, paths, side="right")
    offset = 1
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        matches = rows[
            _hamming_distances(
                sketches.take(rows, axis=0), sketches.take(rows + offset, axis=0)
            )
            <= max_distance
        ]
        pairs.append(np.stack([matches, matches + offset]))
        offset += 1
    return np.concatenate(pairs, axis=1)


def _find_dense_cluster_centre(sample: np.ndarray, max_distance: int) -> int | None:
    """Return the index of the sketch with the most neighbours, or None if it has too few to form a dense cluster."""
    degrees = (_hamming_distances(sample[:, None], sample) <= max_distance).sum(axis=1)
    return (
        int(degrees.argmax())
        if degrees.max(initial=0) >= max(2, _DENSE_CLUSTER_FRACTION * len(sample))
        else None
    )
