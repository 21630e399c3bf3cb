from collections import defaultdict

import pytest

from tests.llm.corpora import mutate_text, create_corpus_from_texts, generate_text
from tests.support import fail_first_task_attempt
from trailhouse.llm import frames
from trailhouse.llm.chosen_path import ChosenPath
from trailhouse.llm.exact_links import ExactSimilarityJoin
from trailhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def cluster_brute_force(texts: list[str]) -> list[tuple[int, int, int]]:
    tokenized_texts = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        for words in tokenized_texts
    ]
    degrees, cluster_ids = defaultdict(int), list(range(len(texts)))
    for left_id, left in enumerate(shingle_sets):
        for right_id, right in enumerate(shingle_sets[:left_id]):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                degrees[left_id] += 1
                degrees[right_id] += 1
                if cluster_ids[left_id] != cluster_ids[right_id]:
                    min_id, max_id = sorted(
                        (cluster_ids[left_id], cluster_ids[right_id])
                    )
                    cluster_ids = [
                        min_id if cluster_id == max_id else cluster_id
                        for cluster_id in cluster_ids
                    ]
    return [
        (doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in range(len(texts))
    ]


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    texts = []
    for i in range(100):
        words = generate_text(i, 104).split()
        texts += [" ".join(words), " ".join(words[:84]).upper(), " ".join(words[21:])]
    expected = cluster_brute_force(texts)
    assert [degree for _, _, degree in expected] == [1, 1, 0] * 100
    assert (
        sorted(
            cluster_near_duplicates(
                fail_first_task_attempt(create_corpus_from_texts(spark, texts))
            ).collect()
        )
        == expected
    )


def test_bucket_splitting_preserves_matches_for_dense_clusters_chains_and_boilerplate(
    spark, tiny_batches, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "EDGES_PER_TASK", 2000)
    original = generate_text("crowd", 150)
    boilerplate = generate_text("boilerplate", 25)
    chain = [generate_text("chain", 100)]
    for i in range(60):
        chain.append(mutate_text(chain[-1], i, 1))
    variants = [mutate_text(original, i, 1 + i % 3) for i in range(120)]
    texts = [
        *chain,
        *variants,
        *[original] * 100,
        *variants[:10],
        *(f"{boilerplate} {generate_text(i, 80)}" for i in range(100)),
    ]
    assert sorted(
        cluster_near_duplicates(
            create_corpus_from_texts(spark, texts), bucket_rows=24
        ).collect()
    ) == cluster_brute_force(texts)


def test_dense_cluster_matches_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_on_compare(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(ExactSimilarityJoin, "_compare", fail_on_compare)
    texts = [f"{generate_text('crowd', 200)} ending{i}" for i in range(150)]
    clusters_df = cluster_near_duplicates(
        create_corpus_from_texts(spark, texts), bucket_rows=24
    )
    assert sorted(clusters_df.collect()) == [(doc_id, 0, 149) for doc_id in range(150)]


def test_required_runs_increase_with_depth_and_target_recall():
    baseline = ChosenPath(0.8, 0.99, 512)
    high_recall = ChosenPath(0.8, 0.9999, 512)
    initial_runs = baseline.runs_wanted([])
    assert initial_runs < high_recall.runs_wanted([])
    assert (
        baseline.runs_wanted([1] * initial_runs)
        == 0
        < baseline.runs_wanted([20] * initial_runs)
    )


def test_edge_case_rows_get_one_cluster_assignment_per_id(odd_docs, no_docs):
    singletons = [
        (doc_id, doc_id, 0) for doc_id in (-(2**63), 1, 2, 3, 4, 7, 8, 2**63 - 1)
    ]
    assert sorted(cluster_near_duplicates(odd_docs).collect()) == sorted(
        [*singletons, (5, 5, 1), (6, 5, 1)]
    )
    assert cluster_near_duplicates(no_docs).collect() == []


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = [None, None, -(2**63), 1, 2, 3, 4, 5, 7, 8, 2**63 - 1]
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_rejects_target_recall_of_one(no_docs):
    with pytest.raises(ValueError, match="recall"):
        cluster_near_duplicates(no_docs, recall=1)
