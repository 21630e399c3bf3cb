import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_from_texts
from tests.support import create_df, get_physical_plan
from trailhouse.llm.domains import train_domain_classifier
from trailhouse.llm.mixing import fit_mixture, resample, with_sampling_rates

DOMAIN_LABELS_SCHEMA = {"doc_id": "bigint", "domain": "string"}
DOMAIN_ALPHABETS = {"news": "abcdefgh", "code": "efghijkl", "chat": "ijklmnop"}
WEIGHTS = {"news": 2, "code": 1, "chat": 1}
DOMAINS = random.Random(0).choices(list(DOMAIN_ALPHABETS), [7, 2, 1], k=1500)


def written_in(domain: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(DOMAIN_ALPHABETS[domain], k=4))
        for _ in range(rng.randint(1, 40))
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus of single-domain documents followed by documents that mix two domains."""
    mixed_texts = [
        f"{written_in('news', seed)} {written_in('chat', -seed)}" for seed in range(200)
    ]
    return create_corpus_from_texts(
        spark, [*map(written_in, DOMAINS, range(len(DOMAINS))), *mixed_texts]
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    return train_domain_classifier(
        docs,
        create_df(spark, DOMAIN_LABELS_SCHEMA, enumerate(DOMAINS[:1000])),
        list(DOMAIN_ALPHABETS),
        examples=400,
    )


def expected_tokens(rows: list) -> dict[str, float]:
    return {
        domain: sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)
        for domain in DOMAIN_ALPHABETS
    }


def test_classifier_is_accurate_on_held_out_texts(classifier):
    posteriors = classifier.posteriors(
        pa.array(map(written_in, DOMAINS[1000:], range(1000, 1500)))
    )
    assert (
        np.mean(
            np.array(classifier.domains)[posteriors.argmax(axis=1)] == DOMAINS[1000:]
        )
        > 0.95
    )


@pytest.mark.parametrize(("budget", "max_rate"), [(1.0, 4.0), (0.5, 1.0)])
def test_expected_and_sampled_token_counts_match_targets_within_tolerance(
    docs, classifier, budget, max_rate
):
    mixture = fit_mixture(docs, classifier, WEIGHTS, budget, max_rate)
    rows = with_sampling_rates(docs, mixture).collect()
    target_tokens = budget * sum(row.n_tokens for row in rows)
    assert expected_tokens(rows) == pytest.approx(
        {domain: target_tokens * weight / 4 for domain, weight in WEIGHTS.items()}, 1e-3
    )
    assert expected_tokens(rows) == pytest.approx(mixture.expected)
    assert all(
        0 <= row.rate <= max_rate and abs(row.copies - row.rate) < 1 for row in rows
    )
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        target_tokens, rel=0.06
    )

    sampled_df = resample(docs, mixture)
    assert "Exchange" not in get_physical_plan(sampled_df)
    assert Counter(row.doc_id for row in sampled_df.collect()) == Counter(
        {row.doc_id: row.copies for row in rows}
    )


def test_expandable_budget_uses_most_of_limiting_domain_and_preserves_weights(
    docs, classifier, caplog
):
    rows = with_sampling_rates(
        docs, fit_mixture(docs, classifier, WEIGHTS, 0.1, max_rate=1, or_more=True)
    ).collect()
    domain_tokens = expected_tokens(rows)
    total_tokens = sum(domain_tokens.values())
    assert domain_tokens == pytest.approx(
        {domain: total_tokens * weight / 4 for domain, weight in WEIGHTS.items()}, 1e-3
    )
    sampled_fractions = [
        domain_tokens[domain]
        / sum(row.n_tokens * row.posteriors[domain] for row in rows)
        for domain in WEIGHTS
    ]
    assert (
        max(sampled_fractions) > 0.85
        and max(row.rate for row in rows) <= 1
        and "of the wanted" not in caplog.text
    )


def test_expandable_budget_stays_at_minimum_when_weights_are_infeasible(spark, docs):
    untrained_classifier = train_domain_classifier(
        docs, create_df(spark, DOMAIN_LABELS_SCHEMA, []), list(DOMAIN_ALPHABETS)
    )
    rows = with_sampling_rates(
        docs,
        fit_mixture(
            docs,
            untrained_classifier,
            WEIGHTS,
            0.6,
            max_rate=1,
            max_steps=4,
            or_more=True,
        ),
    ).collect()
    assert all(row.rate == pytest.approx(0.6, abs=1e-3) for row in rows)


def test_infeasible_targets_are_logged_and_rates_stay_within_bounds(
    docs, classifier, caplog
):
    mixture = fit_mixture(docs, classifier, {"chat": 1}, max_rate=2, max_steps=8)
    rates = [row.rate for row in with_sampling_rates(docs, mixture).collect()]
    assert (min(rates), max(rates)) == (0, 2) and "of the wanted" in caplog.text


def test_handles_edge_case_rows_and_never_samples_blank_texts(spark, odd_docs, no_docs):
    labels_df = create_df(
        spark,
        DOMAIN_LABELS_SCHEMA,
        [(1, "news"), (5, "code"), (5, "news"), (7, "news"), (4, None), (None, "chat")],
    )
    classifier = train_domain_classifier(odd_docs, labels_df, list(DOMAIN_ALPHABETS))
    mixture = fit_mixture(odd_docs, classifier, WEIGHTS, max_steps=3)
    rows = with_sampling_rates(odd_docs, mixture).collect()
    assert classifier.domains == ["code", "news"] and len(rows) == len(EDGE_CASE_ROWS)
    assert {row.copies for row in rows if not (row.text or "").strip()} == {0}
    assert resample(odd_docs, mixture).columns == odd_docs.columns

    untrained_classifier = train_domain_classifier(
        no_docs, labels_df, list(DOMAIN_ALPHABETS)
    )
    assert (
        resample(no_docs, fit_mixture(no_docs, untrained_classifier, WEIGHTS)).collect()
        == []
    )
