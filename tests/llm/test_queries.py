"""Test the corpus queries and pipeline on the sample data against simple reference implementations."""

import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import cluster_brute_force
from tests.support import assert_same_rows, create_df, run_sql, to_tuples
from trailhouse.llm import queries
from trailhouse.sources.scratch import materialize
from trailhouse.statements import build_sql_statement

ROW_PRESERVING_QUERIES = [
    queries.secret_spans,
    queries.token_record_round_trip,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.unigram_token_counts,
    queries.balanced_shards,
    queries.benchmark_contamination,
    queries.mixing_rates,
]


@pytest.fixture(scope="module")
def texts(sample) -> list[str]:
    documents = pq.read_table(sample / "documents.parquet").sort_by("doc_id")
    assert documents["doc_id"].to_pylist() == list(range(len(documents)))
    return documents["text"].to_pylist()


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, sample, query):
    actual = query(spark, str(sample)).toArrow()
    expected = run_sql(build_sql_statement(query), sample)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def test_secret_spans(spark, sample, texts):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    for row in queries.secret_spans(spark, str(sample)).collect():
        spans_by_rule = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, texts[row.doc_id])
                if len(match[group]) >= min_length
            ]
            for kind, pattern, group, min_length in rules
        ]
        serialized_spans = ",".join(
            ":".join(map(str, span))
            for span in sorted(sum(spans_by_rule, []), key=lambda span: span[1])
        )
        assert row[1:6] == (
            *map(len, spans_by_rule),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_token_record_round_trip(spark, sample, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    offset = 0
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_same_rows(queries.token_record_round_trip(spark, str(sample)), expected)


def test_toxicity_scores_meet_precision_and_recall_on_held_out_documents(
    spark, datasets
):
    sf_dir = str(datasets / "sf0.1")
    scores_df = queries.toxicity_scores(spark, sf_dir).filter("held_out")
    rows = scores_df.join(
        queries.read_table(spark, sf_dir, "labels"), "doc_id"
    ).collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    confusion_matrix = Counter((row.toxic, row.predicted) for row in rows)
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_balanced_shards(spark, sample, texts):
    rows = sorted(queries.balanced_shards(spark, str(sample)).collect())
    assert [row[1:3] for row in rows] == [
        (len(data) + 8, zlib.crc32(data)) for data in map(str.encode, texts)
    ]
    shard_sizes, group_sizes = Counter(), Counter()
    for row, text in zip(rows, texts):
        shard_sizes[row.shard] += row.size
        group_sizes[text, row.shard] += row.size
    assert len(group_sizes) == len(set(texts)) and sorted(shard_sizes) == list(
        range(24)
    )
    assert all(
        abs(size - shard_sizes.total() / 24) < max(group_sizes.values())
        for size in shard_sizes.values()
    )


def test_near_duplicate_classes(spark, sample, texts):
    assert sorted(
        queries.near_duplicate_classes(spark, str(sample)).collect()
    ) == cluster_brute_force(texts)


def test_nearest_neighbours_meet_target_recall(spark, datasets):
    vectors = np.array(
        pq.read_table(datasets / "sf0.1/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    similarities = vectors @ vectors.T / np.linalg.norm(vectors, axis=1)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 50)
        for vec_id in np.argsort(-similarities[query_id])[1:6]
    }
    results = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, str(datasets / "sf0.1")).collect()
    }
    assert len(results) == len(ground_truth) and len(
        results & ground_truth
    ) >= 0.9 * len(ground_truth)


def test_mixing_rates_meet_target_weights(spark, sample):
    rows = queries.mixing_rates(spark, str(sample)).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        assert sum(
            row.rate * row.n_tokens * row[f"p_{domain}"] for row in rows
        ) == pytest.approx(weight * total_tokens, 0.01)


def test_each_pipeline_stage_retains_expected_documents(spark, sample, texts):
    sf_dir = str(sample)
    docs, ids_by_stage = queries.read_table(spark, sf_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, sf_dir))
        assert docs.drop("shard", "slot").dtypes == input_dtypes
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())

    toxicity_labels = dict(
        queries.read_table(spark, sf_dir, "labels").select("doc_id", "toxic").collect()
    )
    assert sum(
        (doc_id in ids_by_stage["toxicity"]) == bool(label)
        for doc_id, label in toxicity_labels.items()
    ) < 0.05 * len(toxicity_labels)
    clusters = cluster_brute_force(
        [texts[doc_id] for doc_id in ids_by_stage["toxicity"]]
    )
    assert ids_by_stage["near_duplicates"] == [
        ids_by_stage["toxicity"][index]
        for index, cluster_id, _ in clusters
        if index == cluster_id
    ]
    contaminated_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sf_dir).collect()
        if row.contaminated
    }
    assert ids_by_stage["decontamination"] == [
        doc_id
        for doc_id in ids_by_stage["near_duplicates"]
        if doc_id not in contaminated_ids
    ]
    assert (
        set() < set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
        and ids_by_stage["sharding"] == ids_by_stage["mixing"]
    )


@pytest.fixture(scope="module", params=["odd", "empty"])
def trying(request, spark, tmp_path_factory, odd_docs) -> Path:
    """Write edge-case or empty tables and return the dataset directory, named ``odd`` or ``empty`` respectively."""
    labels = [
        (4, 1, 0, "own"),
        *[(5, 1, 0, "own")] * 2,
        (7, 0, None, None),
        (None, None, 1, None),
    ]
    items = [(1, "one"), (None, None)]
    vectors = [(0, [1.0, 0.0]), *[(1, [1.0, 1.0])] * 2, (50, None), (None, [1.0, 0.0])]
    tables = {
        "documents": odd_docs.selectExpr(
            "*", "IF(doc_id > 4, 'en', NULL) AS lang", "BIGINT(NULL) AS n_chars"
        ),
        "labels": create_df(
            spark,
            {"doc_id": "bigint", "quality": "int", "toxic": "int", "lang": "string"},
            labels,
        ),
        "benchmark": with_conflicting_columns(
            create_df(spark, {"item_id": "bigint", "text": "string"}, items)
        ),
        "embeddings": with_conflicting_columns(
            spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
        ),
    }
    sf_dir = tmp_path_factory.mktemp("corpus") / request.param
    for name, df in tables.items():
        (df.limit(0) if request.param == "empty" else df).write.parquet(
            str(sf_dir / f"{name}.parquet")
        )
    return sf_dir


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        *[(query, len(EDGE_CASE_ROWS)) for query in ROW_PRESERVING_QUERIES],
        (
            queries.near_duplicate_classes,
            len({doc_id for doc_id, _ in EDGE_CASE_ROWS} - {None}),
        ),
        (queries.nearest_neighbours, 1),
    ],
)
def test_query_handles_edge_case_and_empty_tables(spark, trying, query, rows):
    assert len(query(spark, str(trying)).collect()) == (
        rows if trying.name == "odd" else 0
    )


def test_pipeline_handles_edge_case_and_empty_tables(spark, trying):
    rows = corpus_pipeline.run(spark, str(trying)).collect()
    assert bool(rows) == (trying.name == "odd") and not {1, 2, 3, 4, 6} & {
        row.doc_id for row in rows
    }
    assert all(
        row["odd.name"] == "own odd.name" and row.n_chars == len(row.text)
        for row in rows
    )
