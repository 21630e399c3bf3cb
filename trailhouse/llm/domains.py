"""A text classifier that predicts a probability distribution over domains."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from trailhouse.llm.arrays import between, mix64, unpack_binary
from trailhouse.llm.fitting import bounded_sample, fit_in_task
from trailhouse.llm.recurrent import Adam
from trailhouse.llm.tasks import apply_text_udf
from trailhouse.operators.ranking import earliest_per_key
from trailhouse.sources.scratch import workspace

_NUM_BUCKETS = 1024
_TRAINING_STEPS = 200
_REG_PARAM = 1e-2


class DomainClassifier:
    """Multinomial logistic regression on text length and hashed byte-bigram frequencies."""

    def __init__(
        self, domains: Sequence[str], features: np.ndarray, labels: np.ndarray
    ):
        """``labels`` are indices into ``domains``. With no training examples, predictions are uniform."""
        self.domains = list(domains)
        self._weights = np.zeros((features.shape[1], len(domains)), np.float32)
        self._bias = np.zeros(len(domains), np.float32)
        if len(labels):
            self._fit(features, np.eye(len(domains), dtype=np.float32)[labels])

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return one row of domain probabilities per text. Each row sums to 1."""
        return _softmax(
            _extract_features(texts).astype(np.float64) @ self._weights + self._bias
        )

    def _fit(self, features: np.ndarray, targets: np.ndarray) -> None:
        mean = features.mean(axis=0)
        std = features.std(axis=0) + 0.01
        scaled = (features - mean) / std
        optimizer = Adam({"weights": self._weights, "bias": self._bias})
        for learning_rate in np.linspace(0.05, 0.002, _TRAINING_STEPS).tolist():
            errors = (_softmax(scaled @ self._weights + self._bias) - targets) / len(
                targets
            )
            optimizer.step(
                {
                    "weights": scaled.T @ errors + _REG_PARAM * self._weights,
                    "bias": errors.sum(axis=0),
                },
                learning_rate,
            )
        self._weights /= std[:, None]
        self._bias -= mean @ self._weights


def train_domain_classifier(
    docs: DataFrame, labels_df: DataFrame, domains: Sequence[str], examples: int = 4000
) -> DomainClassifier:
    """Train a classifier on at most ``examples`` documents labeled in ``labels_df`` (``doc_id``, ``domain``).

    Only a fixed-size feature vector is collected per example. Labels that are null, not in ``domains`` or have no
    matching document are ignored, and an id with multiple labels uses the minimum. The classifier covers only the
    domains in the training sample, or all of ``domains`` if the sample is empty.
    """
    valid_labels = (
        labels_df.filter(col("domain").isin(*domains))
        .groupBy("doc_id")
        .agg(F.min("domain").alias("domain"))
    )
    with workspace(docs.sparkSession) as checkpoint:
        valid_labels = checkpoint(
            valid_labels.join(
                docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
            )
        )
        sampled = docs.select("doc_id", "text").join(
            broadcast(bounded_sample(valid_labels, "doc_id", examples)), "doc_id"
        )
        featurized = apply_text_udf(
            lambda texts: ([row.tobytes() for row in _extract_features(texts)],),
            "features binary",
        )
        featurized = sampled.select(
            "doc_id", "domain", featurized["features"].alias("features")
        )
        return fit_in_task(
            earliest_per_key(featurized, ["doc_id"], ["features"]),
            "doc_id",
            partial(_fit, domains),
        )


def _fit(domains: Sequence[str], sample: pa.Table) -> DomainClassifier:
    seen_domains, labels = np.unique(sample["domain"].to_pylist(), return_inverse=True)
    features = (
        unpack_binary(sample["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, _NUM_BUCKETS + 1)
    )
    return DomainClassifier(seen_domains.tolist() or domains, features, labels)


def _extract_features(texts: pa.Array) -> np.ndarray:
    data, bounds = unpack_binary(texts)
    bigram_buckets = (mix64(np.arange(2**16)) % _NUM_BUCKETS).astype(np.int64)
    features = np.zeros((len(texts), _NUM_BUCKETS + 1), np.float32)
    for row, span in zip(features, between(bounds)):
        bigrams = (data[span][:-1].astype(np.int64) << 8) | data[span][1:]
        row[:-1] = np.sqrt(
            np.bincount(bigram_buckets[bigrams], minlength=_NUM_BUCKETS)
            / max(1, len(bigrams))
        )
    features[:, -1] = np.log1p(np.diff(bounds))
    return features


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
