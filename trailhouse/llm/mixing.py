"""Resample a corpus to match target domain weights when domain membership is probabilistic.

A document with ``t`` tokens, domain posteriors ``p`` and sampling rate ``r`` contributes an expected ``r t p`` tokens
to the domains. Rates are fitted by least squares so that the per-domain totals match the targets, using projected
gradient descent to keep each rate between 0 and a maximum.

A document's gradient is the product of its posteriors and one small vector shared by the whole corpus. Each step is
therefore a single aggregation, and rates can be recomputed from the step history with no per-document state or joins.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    floor,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from trailhouse.llm.domains import DomainClassifier
from trailhouse.llm.frames import uniform
from trailhouse.llm.tasks import (
    Columns,
    map_batches,
    apply_text_udf,
    with_struct_fields,
)
from trailhouse.llm.words import split_words
from trailhouse.sources.scratch import workspace

log = logging.getLogger(__name__)

_RIDGE = 1e-3


@dataclass
class Mixture:
    """Assigns sampling rates to texts. ``targets`` and ``expected`` are tokens per domain for the training corpus."""

    classifier: DomainClassifier
    first_rate: float
    max_rate: float
    steps: list[np.ndarray] = field(default_factory=list)
    targets: dict[str, float] = field(default_factory=dict)
    expected: dict[str, float] = field(default_factory=dict)

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = np.full(len(posteriors), self.first_rate, np.float64)
        for step in self.steps:
            rates = np.clip(rates - posteriors @ step, 0, self.max_rate)
        return rates

    def assessment(self) -> Column:
        """Return a struct column of ``n_tokens``, ``posteriors`` (in the classifier's domain order) and ``rate``."""
        return apply_text_udf(
            self._assess, "n_tokens long, posteriors array<double>, rate double"
        )

    def _assess(self, texts: pa.Array) -> Columns:
        token_counts = split_words(texts).counts
        posteriors = self.classifier.posteriors(texts)
        return (
            token_counts,
            list(posteriors),
            self.rates(posteriors) * (token_counts > 0),
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 50,
    or_more: bool = False,
) -> Mixture:
    """Fit sampling rates that distribute ``budget`` times the corpus token count across domains by ``weights``.

    Tokens are whitespace-delimited words. Weights are normalized over the classifier's domains, and missing weights
    default to 0. Rates start out equal and are capped at ``max_rate``. Fitting stops when every domain total is within
    ``tolerance`` (as a fraction of the budget) of its target. If it does not converge, it logs a warning and returns a
    best-effort fit.

    With ``or_more``, the budget is a lower bound and only as much data is dropped as the weights require: rates start
    at ``max_rate``, and each step targets the largest total at which the scarcest domain still meets its share.
    """
    shares = np.array(
        [weights.get(domain, 0) for domain in classifier.domains], np.float64
    )
    if shares.min() < 0 or not shares.sum() > 0 or budget < 0:
        raise ValueError(
            "the budget and the weights must not be negative, and some domain needs a weight"
        )
    shares /= shares.sum()
    mixture = Mixture(
        classifier, max_rate if or_more else min(budget, max_rate), max_rate
    )
    with workspace(docs.sparkSession) as checkpoint:
        scored = checkpoint(
            docs.select(mixture.assessment().alias("found")).select(
                "found.n_tokens", "found.posteriors"
            )
        )
        overlaps = _sum_weighted_tokens(
            scored, lambda posteriors: posteriors, len(shares), len(shares)
        )
        available = overlaps.sum(axis=1)

        def compute_targets(token_counts: np.ndarray) -> np.ndarray:
            feasible_total = (
                np.min(token_counts[shares > 0] / shares[shares > 0]) if or_more else 0
            )
            return shares * max(budget * available.sum(), feasible_total)

        expected, max_change = mixture.first_rate * available, np.inf
        targets = compute_targets(expected)
        # Preconditioning with the inverse domain overlap matrix gives unit curvature, so a full step is safe.
        preconditioner = np.linalg.pinv(overlaps + _RIDGE * np.diag(available))
        while np.abs(expected - targets).max() > (
            abs_tolerance := tolerance * targets.sum()
        ):
            if max_change <= abs_tolerance / 10 or len(mixture.steps) == max_steps:
                log.warning(
                    "the mixture reaches %s of the wanted %s tokens",
                    expected.round(),
                    targets.round(),
                )
                break
            mixture.steps.append(preconditioner @ (expected - targets))
            updated = _sum_weighted_tokens(scored, mixture.rates, len(shares), 1)[:, 0]
            expected, targets, max_change = (
                updated,
                compute_targets(updated),
                np.abs(updated - expected).max(),
            )
    mixture.targets, mixture.expected = (
        dict(zip(classifier.domains, sums.tolist())) for sums in (targets, expected)
    )
    return mixture


def with_sampling_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, ``posteriors`` (a map keyed by domain), ``rate`` and the sampled number of ``copies``.

    Texts that are null or have no words get rate 0. Sampling is deterministic given the id, text and ``seed``, so
    duplicate rows get the same number of copies.
    """
    posteriors = map_from_arrays(lit(mixture.classifier.domains), "posteriors")
    scored = with_struct_fields(docs, mixture.assessment())
    return scored.withColumns(
        {"posteriors": posteriors, "copies": _sample_copy_count(col("rate"), seed)}
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Emit each row, unchanged, once per copy that :func:`with_sampling_rates` would assign to it."""
    with_copies = docs.select(
        struct("*").alias("row"),
        _sample_copy_count(mixture.assessment()["rate"], seed).alias("copies"),
    )
    return with_copies.select(inline(array_repeat("row", "copies")))


def _sample_copy_count(rate: Column, seed: int) -> Column:
    return floor(rate + uniform("doc_id", "text", lit(seed))).cast("int")


def _sum_weighted_tokens(
    df: DataFrame,
    weight_fn: Callable[[np.ndarray], np.ndarray],
    num_domains: int,
    num_weights: int,
) -> np.ndarray:
    """Sum expected tokens per domain, weighting rows by ``weight_fn``. The shape is ``(num_domains, num_weights)``."""

    def sum_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        posteriors = batch["posteriors"].flatten().to_numpy().reshape(-1, num_domains)
        sums = (
            (posteriors.T * batch["n_tokens"].to_numpy()) @ weight_fn(posteriors)
        ).ravel()
        yield np.arange(len(sums)), sums

    sums = dict(
        map_batches(df, sum_batch, "cell long, part double")
        .groupBy("cell")
        .sum("part")
        .collect()
    )
    return np.array(
        [sums.get(cell, 0.0) for cell in range(num_domains * num_weights)]
    ).reshape(num_domains, num_weights)
