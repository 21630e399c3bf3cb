"""Score texts for toxicity with a recurrent network over sliding windows that cover the full text."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from trailhouse.llm.arrays import (
    between,
    counts_to_offsets,
    ragged_indices,
    find_run_offsets,
)
from trailhouse.llm.fitting import bounded_sample, fit_in_task
from trailhouse.llm.recurrent import Adam, AttentiveGru, sigmoid
from trailhouse.llm.tasks import apply_text_udf, sanitized_text
from trailhouse.llm.word_vectors import (
    Embedding,
    Features,
    SubwordFeaturizer,
    count_features,
    iter_word_batches,
)
from trailhouse.llm.words import LETTERS_AND_DIGITS, split_words
from trailhouse.sources.scratch import workspace

_WINDOW_BATCH_SIZE = 384


@dataclass(frozen=True)
class Training:
    """Model hyperparameters and training sample limits.

    At most ``texts_per_class`` complete texts are sampled per class, totalling at most ``bytes_per_class``.
    Texts larger than an eighth of that byte limit are excluded from training but scored normally.
    """

    texts_per_class: int = 2000
    bytes_per_class: int = 6 * 2**20
    window: int = 96
    stride: int = 64
    embedding: int = 8
    hidden: int = 16
    passes: int = 3
    steps_per_pass: int = 100
    batch_per_class: int = 24
    rate: float = 0.02
    embedding_rate: float = 0.3
    seed: int = 0


class ToxicityModel:
    """Score each text by its most toxic window. Falls back to the toxic class prior if a class has no examples."""

    def __init__(
        self, texts: pa.Array, labels: np.ndarray, toxic_prior: float, config: Training
    ):
        self._training = config
        self._toxic_share = toxic_prior
        self._network = None
        windows = _Windows(texts, config)
        if len(set(labels[windows.has_words])) == 2:
            self._fit(windows, labels.astype(np.int64))

    def scores(self, texts: pa.Array) -> np.ndarray:
        windows = _Windows(texts, self._training)
        scores = windows.has_words * self._toxic_share
        if self._network and windows.has_words.any():
            max_logits = np.maximum.reduceat(
                self._logits(windows), windows.bounds[:-1]
            ).astype(np.float64)
            # Add the prior log-odds because the network was trained on class-balanced batches.
            scores[windows.has_words] = sigmoid(
                max_logits + math.log(self._toxic_share / (1 - self._toxic_share))
            )
        return scores

    def score(self) -> Column:
        """Return the probability that each row's ``text`` is toxic, or 0 if it has no words."""
        return apply_text_udf(lambda texts: (self.scores(texts),), "score double")[
            "score"
        ]

    def _vectors(self, words: pa.Array) -> np.ndarray:
        batches = (words[rows] for rows in iter_word_batches(words))
        return np.vstack(
            [np.hstack(self._pool(self._known(batch), len(batch))) for batch in batches]
        )

    def _known(self, words: pa.Array) -> list[Iterator[Features]]:
        """Return the in-vocabulary features of ``words`` for each embedding."""
        return [
            map(embedding.known, features)
            for embedding, features in zip(
                self._embeddings, SubwordFeaturizer(words).features()
            )
        ]

    def _pool(
        self, known_features: list[Iterable[Features]], num_words: int
    ) -> list[np.ndarray]:
        return [
            embedding.pool(features, num_words)
            for embedding, features in zip(self._embeddings, known_features)
        ]

    def _logits(self, windows: "_Windows") -> np.ndarray:
        vectors = _append_padding_row(self._vectors(windows.distinct))
        logits = []
        for batch_start in range(0, len(windows.starts), _WINDOW_BATCH_SIZE):
            word_ids = windows.word_numbers(
                slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            )
            logits.append(
                self._network.logits(vectors.take(word_ids, axis=0), word_ids >= 0)
            )
        return np.concatenate(logits)

    def _fit(self, windows: "_Windows", labels: np.ndarray) -> None:
        """Train each epoch on every text's currently highest-scoring window, since labels apply to whole texts."""
        config = self._training
        rng = np.random.default_rng(self._training.seed)
        # Sort the words so that those in the same batch share most of their features.
        order = pc.sort_indices(windows.distinct).to_numpy()
        feature_counts = count_features(
            windows.distinct.take(order), windows.texts_per_word(labels)[:, order]
        )
        self._embeddings = [
            Embedding(*counts, config.embedding, rng) for counts in feature_counts
        ]
        self._network = AttentiveGru(2 * config.embedding, config.hidden, rng)
        optimiser = Adam(self._network.weights)

        # The first epoch ranks windows with a heuristic: a few strongly predictive words outweigh many weak ones.
        word_scores = (
            self._vectors(windows.distinct)[:, :: config.embedding].astype(np.float64)
            ** 4
        ).sum(1)
        prefix_sums = np.append(0, np.cumsum(word_scores[windows.numbers]))
        labels = labels[windows.has_words]
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        lr_schedule = np.linspace(
            config.rate, config.rate / 10, config.passes * config.steps_per_pass
        )
        for epoch, epoch_lrs in enumerate(np.split(lr_schedule, config.passes)):
            window_scores = (
                self._logits(windows)
                if epoch
                else prefix_sums[windows.ends] - prefix_sums[windows.starts]
            )
            top_windows = np.array(
                [
                    span.start + window_scores[span].argmax()
                    for span in between(windows.bounds)
                ]
            )
            for lr in epoch_lrs.tolist():
                batch = np.concatenate(
                    [
                        rng.choice(indices, config.batch_per_class)
                        for indices in class_indices
                    ]
                )
                optimiser.step(
                    self._learn_from(
                        windows, top_windows[batch], labels[batch].astype(np.float32)
                    ),
                    lr,
                )

    def _learn_from(
        self, windows: "_Windows", window_indices: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Update the embeddings of the words in the selected windows, and return the network's gradients."""
        word_ids = windows.word_numbers(window_indices)
        mask = word_ids >= 0
        unique_ids, word_ids[mask] = np.unique(word_ids[mask], return_inverse=True)
        known_features = [
            list(features)
            for features in self._known(windows.distinct.take(unique_ids))
        ]
        pooled = self._pool(known_features, len(unique_ids))

        grads, input_grads = self._network.gradients(
            _append_padding_row(np.hstack(pooled))[word_ids], mask, labels
        )
        word_grads = np.column_stack(
            [np.bincount(word_ids[mask], column) for column in input_grads[mask].T]
        )
        updates = np.hsplit(
            (self._training.embedding_rate * word_grads).astype(np.float32), 2
        )
        for embedding, *update_args in zip(
            self._embeddings, known_features, pooled, updates
        ):
            embedding.descend(*update_args)
        return grads


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Train a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null labels and labels with no matching document are ignored. An id or text with conflicting labels counts as
    toxic, and texts are deduplicated. The sample does not depend on row order or partitioning.
    """
    doc_labels = (
        labels.dropna(subset="toxic")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    with workspace(docs.sparkSession) as materializer:
        doc_labels = materializer(
            doc_labels.join(
                docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
            )
        )
        class_counts = {False: 0, True: 0} | dict(
            doc_labels.groupBy("toxic").count().collect()
        )
        non_toxic_df, toxic_df = (
            bounded_sample(
                doc_labels.filter(col("toxic") == label),
                "doc_id",
                config.texts_per_class,
                count,
            )
            for label, count in class_counts.items()
        )
        sample_df = docs.select("doc_id", "text").join(
            broadcast(non_toxic_df.union(toxic_df)), "doc_id"
        )
        sample_df = sample_df.filter(
            octet_length("text") <= config.bytes_per_class // 8
        ).withColumn("text", sanitized_text())
        cumulative_bytes = F.sum(octet_length("text")).over(
            Window.partitionBy("toxic").orderBy(xxhash64("text"))
        )
        deduped_df = (
            sample_df.groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("bytes_so_far", cumulative_bytes)
        )
        toxic_prior = class_counts[True] / max(1, sum(class_counts.values()))

        def fit(sample: pa.Table) -> ToxicityModel:
            return ToxicityModel(
                sample["text"].combine_chunks(),
                sample["toxic"].to_numpy(),
                toxic_prior,
                config,
            )

        return fit_in_task(
            deduped_df.filter(col("bytes_so_far") <= config.bytes_per_class),
            "text",
            fit,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1. Rows are scored independently, without a shuffle; null or empty text scores 0."""
    return docs.withColumn("score", model.score())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score() < threshold)


class _Windows:
    """Sliding windows covering every word in a batch of texts. ``bounds`` holds window offsets for texts with words."""

    def __init__(self, texts: pa.Array, config: Training):
        words = split_words(texts, LETTERS_AND_DIGITS)
        self.distinct, self.numbers = words.distinct()
        self._size = config.window
        self._counts = words.counts
        self.has_words = self._counts > 0
        # Align the last window with the end of the text, so only texts shorter than a window need padding.
        last_start = np.maximum(self._counts - self._size, 0)
        window_counts = self.has_words * (1 - (-last_start // config.stride))
        rows, positions = ragged_indices(window_counts)
        self.starts = words.bounds[rows] + np.minimum(
            positions * config.stride, last_start[rows]
        )
        self.ends = np.minimum(self.starts + self._size, words.bounds[rows + 1])
        self.bounds = counts_to_offsets(window_counts[self.has_words])

    def word_numbers(self, window_indices: np.ndarray | slice) -> np.ndarray:
        """Return the word's index in ``distinct`` for each time step and selected window, or -1 for padding."""
        positions = self.starts[window_indices] + np.arange(self._size)[:, None]
        return np.where(
            positions < self.ends[window_indices],
            self.numbers.take(positions, mode="clip"),
            -1,
        )

    def texts_per_word(self, labels: np.ndarray) -> np.ndarray:
        """Return the document frequency of each distinct word, with one row per label."""
        pairs = np.sort(
            np.repeat(np.arange(len(labels)), self._counts) * len(self.distinct)
            + self.numbers
        )
        rows, word_ids = np.divmod(
            pairs[find_run_offsets(pairs)[:-1]], len(self.distinct)
        )
        return np.bincount(
            labels[rows] * len(self.distinct) + word_ids,
            minlength=2 * len(self.distinct),
        ).reshape(2, -1)


def _append_padding_row(vectors: np.ndarray) -> np.ndarray:
    """Append a row of zeros as the vector for the padding index, -1."""
    return np.pad(vectors, [(0, 1), (0, 0)])
