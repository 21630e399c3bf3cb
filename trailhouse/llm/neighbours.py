"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest and exact reranking.

Input rows have an integer ``vec_id`` and an array ``embedding``. Rows are ignored if the id is null, or if the vector
is null, all zeros, or contains a null or non-finite value. Shorter vectors are zero-padded.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from trailhouse.llm.arrays import chunk_by_size, ragged_indices, find_run_offsets
from trailhouse.llm.fitting import bounded_sample, fit_in_task
from trailhouse.llm.forest import RandomProjectionForest
from trailhouse.llm.frames import deduplicate_by_key, written_steps
from trailhouse.llm.tasks import Columns, map_batches
from trailhouse.operators.joins import union_all
from trailhouse.operators.ranking import top_per_key
from trailhouse.sources.scratch import Materializer, materialize

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_MAX_BATCH_ELEMENTS = 2**20
_ROUNDING_TOLERANCE = 1e-12


class ForestIndex:
    """Index that assigns each valid vector to one leaf per tree. For duplicate ids, the smallest vector is kept.

    Splits are fitted on at most ``sample_rows`` rows. The number of leaves per tree is about the square root of the
    row count, capped at an eighth of the sample size, which bounds the data sent to the tasks.
    """

    def __init__(
        self,
        vectors: DataFrame,
        trees: int = 8,
        sample_rows: int = 32_768,
        seed: int = 0,
    ):
        valid_df = _clean_vectors(vectors)
        row_count, self.width = valid_df.agg(
            count("*"), zeroifnull(F.max(size("embedding")))
        ).first()
        depth = round(
            math.log2(
                max(1, min(math.sqrt(row_count), min(row_count, sample_rows) / 8))
            )
        )
        fit_fn = partial(_fit_forest, self.width, trees, depth, seed)
        self.forest = fit_in_task(
            bounded_sample(valid_df, "vec_id", sample_rows, row_count), "vec_id", fit_fn
        )

        schema = f"vec_id long, embedding {dict(valid_df.dtypes)['embedding']}, leaves array<int>"
        self._placed = materialize(
            map_batches(
                valid_df, partial(_assign_leaves, self.forest, self.width), schema
            )
        )
        self._leaf_rows = dict(
            self._placed.select(explode("leaves").alias("leaf"))
            .groupBy("leaf")
            .count()
            .collect()
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        trial_queries: int = 256,
        tile_rows: int = 2048,
        trees_at_once: int = 2,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query as (query_id, rank, vec_id, score).

        ``score`` is the cosine similarity in double precision, with ties broken by the smaller id. A query's own id is
        excluded, and each query gets ``k`` rows unless the index has fewer. The number of leaves to probe is tuned to
        reach ``recall`` against brute force on a sample of ``trial_queries`` queries. Large leaves are split into
        tiles of about ``tile_rows`` rows by ``tile_rows`` queries.

        Leaves are selected across all trees, then reranked in batches of ``trees_at_once`` trees. This limits how many
        shuffled copies of the vectors are on executor disks at a time, and does not affect the result.
        """
        with written_steps(queries.sparkSession) as checkpoint:
            queries = checkpoint(_clean_vectors(queries))
            visits = self.leaves_for(
                bounded_sample(queries, "vec_id", trial_queries).toArrow(), k, recall
            )
            choose_leaves = partial(
                _choose_leaves, self.forest, self.width, self._leaf_rows, visits, k
            )
            schema = f"vec_id long, embedding {dict(queries.dtypes)['embedding']}, leaves array<int>"
            probes = _explode_leaves(
                checkpoint(map_batches(queries, choose_leaves, schema))
            )
            # Duplicate vectors tie, so only the first k of them, excluding the query itself, can appear in a result.
            candidates = _explode_leaves(self._with_few_copies(k + 1, checkpoint))

            def count_blocks(rows: DataFrame, output_col: str) -> DataFrame:
                return rows.groupBy("leaf").agg(
                    ceil(count("*") / tile_rows).alias(output_col)
                )

            # One row per leaf.
            blocks = checkpoint(
                count_blocks(probes, "query_blocks").join(
                    count_blocks(candidates, "row_blocks"), "leaf"
                )
            )
            tree_id = floor(col("leaf") / self.forest.leaves_per_tree)
            matches = []
            for first_tree in range(0, self.forest.trees, trees_at_once):
                batch_blocks = blocks.filter(
                    tree_id.between(first_tree, first_tree + trees_at_once - 1)
                )
                # Each tree returns a row at most once, so the top k * trees_at_once contain the top k distinct rows.
                matches.append(
                    checkpoint(
                        _top_k(
                            _rank_tiles(probes, candidates, batch_blocks, k),
                            k * trees_at_once,
                        )
                    )
                )
            return materialize(_distinct_top_k(union_all(matches), k))

    def leaves_for(self, query_sample: pa.Table, k: int, recall: float) -> int:
        """Return the number of leaves to probe per query to reach the target recall@k on ``query_sample``."""
        ground_truth = _top_k(
            map_batches(
                self._placed.drop("leaves"),
                lambda rows: [_find_exact_neighbours(query_sample, rows, k)],
                _MATCHES_SCHEMA,
            ),
            k,
        )
        # Safe to broadcast and collect: at most k rows per sampled query.
        target_leaves = (
            self._placed.join(broadcast(ground_truth), "vec_id")
            .groupBy("query_id")
            .agg(collect_list("leaves"))
        )
        vectors_by_id = dict(zip(*_to_matrix(query_sample, self.width)))
        first_hit_ranks = []
        for query_id, neighbour_leaves in target_leaves.collect():
            leaf_ranks = np.argsort(
                list(self.forest.best_first(_l2_normalize(vectors_by_id[query_id])))
            )
            first_hit_ranks += (
                leaf_ranks[np.array(neighbour_leaves)].min(axis=1).tolist()
            )
        return max(
            self.forest.trees,
            1 + int(np.quantile(first_hit_ranks or [0], recall, method="higher")),
        )

    def _with_few_copies(self, max_copies: int, checkpoint: Materializer) -> DataFrame:
        """Keep at most ``max_copies`` rows per vector. Counting hashes first usually avoids shuffling the vectors."""
        frequent_hashes = (
            self._placed.groupBy(xxhash64("embedding"))
            .count()
            .filter(col("count") > max_copies)
        )
        if frequent_hashes.isEmpty():
            return self._placed
        return checkpoint(
            top_per_key(self._placed, ["embedding"], [asc("vec_id")], max_copies)
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .dropna()
        .filter(is_finite & is_nonzero)
    )
    return deduplicate_by_key(valid_df, ["vec_id"], "embedding")


def _explode_leaves(rows: DataFrame) -> DataFrame:
    return rows.select(explode("leaves").alias("leaf"), "vec_id", "embedding")


def _rank_tiles(
    probes: DataFrame, candidates: DataFrame, blocks: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` nearest candidates per query within each tile of the leaves in ``blocks``."""

    def group_by_tile(
        rows: DataFrame, salt_col: str, replicate_col: str
    ) -> GroupedData:
        salted_df = rows.join(broadcast(blocks), "leaf").select(
            "leaf",
            pmod(xxhash64("vec_id"), f"{salt_col}s").alias(salt_col),
            explode(sequence(lit(0), col(f"{replicate_col}s") - 1)).alias(
                replicate_col
            ),
            "vec_id",
            "embedding",
        )
        return salted_df.groupBy("leaf", "query_block", "row_block")

    def rerank(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return pa.table(
            list(_find_exact_neighbours(tile_queries, tile_candidates, k)),
            ["query_id", "vec_id", "score"],
        )

    tiles = group_by_tile(probes, "query_block", "row_block").cogroup(
        group_by_tile(candidates, "row_block", "query_block")
    )
    return tiles.applyInArrow(rerank, _MATCHES_SCHEMA)


def _top_k(matches: DataFrame, k: int) -> DataFrame:
    return top_per_key(matches, ["query_id"], [desc("score"), asc("vec_id")], k)


def _distinct_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate matches found in multiple trees and return the top ``k`` per query."""
    distinct_matches = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return _top_k(distinct_matches, k).select(
        "query_id", col("rank_no").alias("rank"), "vec_id", "score"
    )


def _to_matrix(
    rows: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a matrix of the vectors, padded or truncated to ``width`` columns.

    Each vector is scaled by a power of two, which does not affect cosine similarity.
    """
    vectors = pa.table(rows)["embedding"].combine_chunks()
    row_idx, col_idx = ragged_indices(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), max(width, col_idx.max(initial=0) + 1)))
    matrix[row_idx, col_idx] = vectors.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return rows["vec_id"].to_numpy(), np.ldexp(matrix, -exponents)[:, :width]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.finfo(float).tiny
    )


def _fit_forest(
    width: int, trees: int, depth: int, seed: int, sample: pa.Table
) -> RandomProjectionForest:
    return RandomProjectionForest(
        _l2_normalize(_to_matrix(sample, width)[1]), trees, depth, seed
    )


def _assign_leaves(
    forest: RandomProjectionForest, width: int, rows: pa.RecordBatch
) -> Iterator[Columns]:
    yield rows["vec_id"], rows["embedding"], list(
        forest.leaves_of(_l2_normalize(_to_matrix(rows, width)[1]))
    )


def _choose_leaves(
    forest: RandomProjectionForest,
    width: int,
    leaf_rows: dict[int, int],
    visits: int,
    k: int,
    queries: pa.RecordBatch,
) -> Iterator[Columns]:
    def probe_leaves(vector: np.ndarray) -> Iterator[int]:
        """Probe at least ``visits`` leaves best-first, yielding the non-empty ones.

        The leaves of a tree are disjoint, so more than ``k`` rows from a single tree guarantee ``k`` results.
        """
        rows_by_tree = Counter()
        for num_probed, leaf in enumerate(forest.best_first(vector), 1):
            if leaf in leaf_rows:
                rows_by_tree[leaf // forest.leaves_per_tree] += leaf_rows[leaf]
                yield leaf
            if num_probed >= visits and max(rows_by_tree.values(), default=0) > k:
                return

    vectors = _l2_normalize(_to_matrix(queries, width)[1])
    yield queries["vec_id"], queries["embedding"], [
        list(probe_leaves(vector)) for vector in vectors
    ]


def _find_exact_neighbours(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int
) -> Columns:
    """Return the exact ``k`` nearest neighbours in ``rows`` for each query.

    A matrix product shortlists candidates. Its rounding error depends on a row's position in the matrix, so the final
    scores are recomputed pairwise to ensure that identical vectors tie.
    """
    lengths = [
        pa.table(side)["embedding"].combine_chunks().value_lengths().to_numpy()
        for side in (queries, rows)
    ]
    width = np.concatenate(lengths).max(initial=0)
    (query_ids, query_matrix), (candidate_ids, candidate_matrix) = _to_matrix(
        queries, width
    ), _to_matrix(rows, width)
    approx_scores = _l2_normalize(query_matrix) @ _l2_normalize(candidate_matrix).T
    approx_scores[query_ids[:, None] == candidate_ids] = -np.inf
    threshold = (
        np.partition(approx_scores, -k, axis=1)[:, -k, None]
        if len(candidate_ids) > k
        else -2
    )
    query_idx, candidate_idx = np.nonzero(
        approx_scores >= threshold - _ROUNDING_TOLERANCE
    )

    scores = np.empty(len(query_idx))
    for chunk in chunk_by_size(np.full(len(query_idx), width), _MAX_BATCH_ELEMENTS):
        left = query_matrix[query_idx[chunk]]
        right = candidate_matrix[candidate_idx[chunk]]
        scores[chunk] = (left * right).sum(axis=1) / (
            np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        )
    order = np.lexsort([candidate_ids[candidate_idx], -scores, query_idx])
    top_idx = order[ragged_indices(np.diff(find_run_offsets(query_idx)))[1] < k]
    return (
        query_ids[query_idx[top_idx]],
        candidate_ids[candidate_idx[top_idx]],
        scores[top_idx],
    )
