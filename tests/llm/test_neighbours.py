import math

import numpy as np
import pytest

from trailhouse.llm.forest import RandomProjectionForest
from trailhouse.llm.neighbours import ForestIndex


def table(spark, rows):
    return spark.createDataFrame(
        [(*row, "own") for row in rows],
        "vec_id long, embedding array<double>, leaf string",
    )


def test_best_first_visits_each_leaf_once_starting_with_assigned_leaves():
    vectors = np.random.default_rng(0).normal(size=(500, 8))
    forest = RandomProjectionForest(vectors[100:], trees=3, depth=4, seed=0)
    for vector, assigned_leaves in zip(
        vectors[:100], forest.leaves_of(vectors[:100]).tolist()
    ):
        leaves = list(forest.best_first(vector))
        assert leaves[:3] == assigned_leaves and sorted(leaves) == list(range(48))


def test_search_on_clustered_vectors_meets_recall_with_few_leaves_and_exact_scores(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(30, 16)).repeat(60, axis=0) + 0.3 * rng.normal(size=(1800, 16))
    ) * 7
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    index = ForestIndex(embeddings_df, sample_rows=600)
    queries_df = embeddings_df.filter("vec_id % 5 = 0")
    results = index.search(queries_df, 5, trial_queries=60, tile_rows=30).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 1800, 5)
        for vec_id in np.argsort(-similarities[query_id])[1:6]
    }
    assert len(results) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.9 * len(ground_truth)
    assert all(
        row.score == pytest.approx(similarities[row.query_id, row.vec_id], abs=1e-14)
        for row in results
    )
    assert (
        index.leaves_for(queries_df.toArrow(), 5, 0.97)
        < index.forest.leaves_per_tree / 2
    )


def test_search_results_are_independent_of_tree_batch_size(spark):
    embeddings_df = table(
        spark, enumerate(np.random.default_rng(2).normal(size=(400, 12)).tolist())
    )
    index = ForestIndex(embeddings_df, trees=3)
    queries_df = embeddings_df.filter("vec_id % 4 = 0")
    multi_batch, single_batch = (
        sorted(index.search(queries_df, 4, trees_at_once=batch_size).collect())
        for batch_size in (2, 3)
    )
    assert multi_batch == single_batch and len(multi_batch) == 400


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 9))
    vectors[::3] = vectors[0]
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    results = (
        ForestIndex(embeddings_df)
        .search(embeddings_df.filter("vec_id IN (0, 597)"), 3, tile_rows=50)
        .collect()
    )
    assert sorted(row[:3] for row in results) == [
        (0, 1, 3),
        (0, 2, 6),
        (0, 3, 9),
        (597, 1, 0),
        (597, 2, 3),
        (597, 3, 6),
    ]


def test_search_skips_invalid_vectors_and_returns_fewer_than_k_for_small_index(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_vector_rows = [
        (10, [1e300, 0.0]),
        (11, [3e-300, 4e-300]),
        (11, [3e-300, 4e-300]),
        (12, [-2.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = table(spark, [*enumerate(invalid_vectors), *valid_vector_rows])
    results = sorted(
        (*row[:3], round(row.score, 9))
        for row in ForestIndex(embeddings_df).search(embeddings_df, 5).collect()
    )
    assert results[:2] == [(10, 1, 11, 0.6), (10, 2, 12, -1.0)] and [
        row[0] for row in results
    ] == [10, 10, 11, 11, 12, 12]


@pytest.mark.parametrize(("indexed", "asked"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_search_returns_no_neighbours_for_empty_or_single_row_inputs(
    spark, indexed, asked
):
    embeddings_df = table(spark, [(1, [1.0, 2.0])])
    assert (
        ForestIndex(embeddings_df.limit(indexed))
        .search(embeddings_df.limit(asked), 5)
        .collect()
        == []
    )
