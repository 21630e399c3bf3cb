"""The toxic words in this module are synthetic test data."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_from_texts, generate_text
from tests.support import create_df, get_physical_plan
from trailhouse.llm import word_vectors
from trailhouse.llm.recurrent import AttentiveGru
from trailhouse.llm.toxicity import Training, drop_toxic, score_toxicity, train_toxicity

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
SMALL_TRAINING_CONFIG = Training(window=24, stride=16)


def generate_toxic_text(seed: object, num_words: int, endings: str = "abcdef") -> str:
    rng = random.Random(str(seed))
    words = generate_text(seed, num_words, 300).split()
    for _ in range(3):
        words.insert(rng.randrange(num_words), f"grumbl{rng.choice(endings)}")
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_toxic_text(doc_id, 60)
            if doc_id % 5 == 0
            else generate_text(doc_id, 60, 300)
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity(
        create_corpus_from_texts(spark, texts),
        create_df(spark, LABELS_SCHEMA, labels),
        SMALL_TRAINING_CONFIG,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentiveGru(3, 4, rng)
    network.weights = {
        name: rng.normal(size=values.shape) for name, values in network.weights.items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    labels = np.array([1.0, 0.0])

    def compute_loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels) * network.logits(inputs, mask)).mean()

    weight_grads, input_grads = network.gradients(inputs, mask, labels)
    for values, gradient in [
        (inputs, input_grads),
        *((network.weights[name], weight_grads[name]) for name in weight_grads),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_generalizes_to_unseen_texts_and_spellings(model):
    assert (
        model.scores(
            pa.array([generate_text(f"new {i}", 80, 300) for i in range(50)])
        ).max()
        < 0.5
    )
    assert (
        model.scores(
            pa.array([generate_toxic_text(f"new {i}", 80).upper() for i in range(50)])
        ).min()
        > 0.5
    )
    assert (
        model.scores(
            pa.array(
                [generate_toxic_text(f"new {i}", 20, endings="xyz") for i in range(50)]
            )
        ).min()
        > 0.5
    )


def test_detects_toxic_passage_at_any_position_in_long_text(model):
    words = generate_text("long", 20_000, 300).split()
    texts = [
        " ".join([*words[:pos], generate_toxic_text(0, 5), *words[pos:]])
        for pos in (0, 13, 9_999, 19_999, 20_000)
    ]
    assert (
        model.scores(pa.array(texts)).min()
        > 0.5
        > model.scores(pa.array([" ".join(words)]))[0]
    )


def test_text_without_spaces_is_fully_scored_with_bounded_memory(model):
    texts = pa.array(["語" * 1_000_000 + suffix for suffix in ("", "grumbla")])
    tracemalloc.start()
    clean_score, toxic_score = model.scores(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert toxic_score > clean_score and peak_bytes < 15 * texts.nbytes


def test_scores_are_independent_of_feature_chunk_size(model, monkeypatch):
    texts = pa.array(
        [generate_toxic_text(i, 30).replace(" ", "", i) for i in range(30)]
    )
    expected = model.scores(texts)
    monkeypatch.setattr(word_vectors, "_BYTES_AT_ONCE", 7)
    assert model.scores(texts).tolist() == expected.tolist()


def test_drops_only_toxic_rows_and_scores_each_row_once(spark, model):
    filtered_df = drop_toxic(
        create_corpus_from_texts(
            spark,
            [None, generate_toxic_text("drop", 30), generate_text("keep", 30, 300)],
        ),
        model,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 2]
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_training_and_scoring_handle_edge_case_rows(spark, odd_docs, no_docs):
    model = train_toxicity(
        odd_docs,
        create_df(
            spark,
            LABELS_SCHEMA,
            [(doc_id, int(doc_id in (2, 5))) for doc_id, _ in EDGE_CASE_ROWS],
        ),
        SMALL_TRAINING_CONFIG,
    )
    rows = score_toxicity(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (not (row.text or "").strip())
        for row in rows
    )
    assert score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_score_falls_back_to_toxic_label_rate_when_a_class_is_missing(
    spark, labels, score
):
    model = train_toxicity(
        create_corpus_from_texts(spark, ["some words"]),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    assert model.scores(pa.array(["other words", ""])).tolist() == [score, 0]
