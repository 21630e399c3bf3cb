"""Input embeddings for the toxicity network: a learned vector per word, plus one pooled from its character n-grams."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from trailhouse.llm.arrays import (
    ragged_indices,
    find_run_offsets,
    pack_prefixes,
    unpack_binary,
)
from trailhouse.llm.tasks import chunk_texts
from trailhouse.llm.words import Words

GRAM_BYTES = (5, 6, 8)

_VOCABULARY_SIZE = 2**16
_PRIOR_DOCUMENTS = 8
_BYTES_AT_ONCE = 2**16


class Features(NamedTuple):
    """Feature ``keys`` for a batch of words. ``owners`` holds the word index of each feature, in ascending order."""

    owners: np.ndarray
    keys: np.ndarray


class SubwordFeaturizer:
    """Extracts whole-word and character n-gram features from lowercased words wrapped in boundary markers."""

    def __init__(self, words: pa.Array):
        markers = [pa.scalar(marker, pa.large_string()) for marker in ("<", ">", "")]
        self._data, self._bounds = unpack_binary(
            pc.binary_join_element_wise(markers[0], pc.utf8_lower(words), *markers[1:])
        )

    def features(self) -> tuple[Iterable[Features], Iterable[Features]]:
        """Return word and n-gram features in bounded chunks, as a text without spaces is one arbitrarily long word."""
        hashes = Words(
            self._data, self._bounds, self._bounds[:-1], self._bounds[1:]
        ).hashes()
        return [Features(np.arange(len(hashes)), hashes)], map(
            self._grams, range(0, len(self._data), _BYTES_AT_ONCE)
        )

    def _grams(self, chunk_start: int) -> Features:
        """Return the n-grams that start in the given byte chunk. They may extend past its end."""
        sizes = np.array(GRAM_BYTES)
        starts = np.maximum(self._bounds[:-1], chunk_start)
        stops = np.minimum(
            self._bounds[1:, None] - sizes + 1, chunk_start + _BYTES_AT_ONCE
        )
        group_indices, offsets = ragged_indices(
            np.maximum(stops - starts[:, None], 0).ravel()
        )
        word_indices, size_indices = np.divmod(group_indices, len(sizes))
        data = self._data[chunk_start : chunk_start + _BYTES_AT_ONCE + max(GRAM_BYTES)]
        return Features(
            word_indices,
            pack_prefixes(
                data, starts[word_indices] + offsets - chunk_start, sizes[size_indices]
            ),
        )


def iter_word_batches(words: pa.Array) -> Iterator[slice]:
    """Split a vocabulary into batches to bound memory use, since each byte produces three features."""
    return chunk_texts(words, _BYTES_AT_ONCE)


def count_features(
    words: pa.Array, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield its keys and, per key, the sums of ``counts`` over the words that contain it."""
    partial_sums = [], []
    for batch in iter_word_batches(words):
        for type_sums, chunks in zip(
            partial_sums, SubwordFeaturizer(words[batch]).features()
        ):
            type_sums += [
                _sum_by_key(features.keys, counts[:, batch][:, features.owners])
                for features in chunks
            ]
    return (_sum_by_key(*map(np.hstack, zip(*type_sums))) for type_sums in partial_sums)


class Embedding:
    """Embedding table for the features seen in training. A word's vector is max-pooled over its features.

    The first dimension is initialized to the log ratio of a feature's frequency in toxic versus non-toxic texts, so
    a few hundred labels are enough to identify the informative words in a text. One toxic text is left out of each
    count so that a text's own label does not leak into its features.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        embedding_dim: int,
        rng: np.random.Generator,
    ):
        """``counts`` holds the document frequency of each key in non-toxic (row 0) and toxic (row 1) texts."""
        toxic_prior = (counts[1].sum() + 1) / (counts.sum() + 2)
        is_recurring = counts.sum(axis=0) > 1
        non_toxic, toxic = counts[:, is_recurring]
        toxic_score = np.log1p(
            np.maximum(toxic - 1, 0) / (_PRIOR_DOCUMENTS * toxic_prior)
        )
        log_ratio = np.maximum(
            toxic_score - np.log1p(non_toxic / (_PRIOR_DOCUMENTS * (1 - toxic_prior))),
            0,
        )
        top_indices = np.lexsort([-(non_toxic + toxic), -log_ratio])[:_VOCABULARY_SIZE]

        self._keys = pd.Index(keys[is_recurring][top_indices])
        self.table = rng.normal(0, 0.01, (embedding_dim, len(top_indices))).astype(
            np.float32
        )
        self.table[0] = log_ratio[top_indices]

    def known(self, features: Features) -> Features:
        """Drop out-of-vocabulary features and replace the remaining keys with their embedding indices."""
        indices = self._keys.get_indexer(features.keys)
        return Features(features.owners[indices >= 0], indices[indices >= 0])

    def pool(self, known_features: Iterable[Features], num_words: int) -> np.ndarray:
        """Max-pool the feature vectors into one row per word. Words with no known features get a zero vector."""
        vectors = np.full((num_words, len(self.table)), -np.inf, np.float32)
        for word_indices, keys in known_features:
            starts = find_run_offsets(word_indices)[:-1]
            chunk_max = np.maximum.reduceat(
                self.table.take(keys, axis=1), starts, axis=1
            ).T
            vectors[word_indices[starts]] = np.maximum(
                vectors[word_indices[starts]], chunk_max
            )
        vectors[np.isneginf(vectors[:, 0])] = 0
        return vectors

    def descend(
        self, known_features: Iterable[Features], pooled: np.ndarray, step: np.ndarray
    ) -> None:
        """Subtract the gradient ``step`` (one row per word) from the entries that max pooling chose for ``pooled``."""
        word_indices, keys = map(np.concatenate, zip(*known_features))
        dims, feature_indices = np.nonzero(
            self.table.take(keys, axis=1) == pooled[word_indices].T
        )
        np.subtract.at(
            self.table,
            (dims, keys[feature_indices]),
            step[word_indices[feature_indices], dims],
        )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    starts = find_run_offsets(keys[order])[:-1]
    return keys[order[starts]], np.add.reduceat(
        counts[:, order], starts, axis=1, dtype=np.int32
    )
