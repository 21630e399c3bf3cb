"""Word n-gram shingles: hashing, MinHash signatures and exact Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailhouse.llm.arrays import (
    between,
    counts_to_offsets,
    hash_ngrams,
    mix64,
    ragged_indices,
    find_run_offsets,
)
from trailhouse.llm.words import split_words

SKETCH_SIZE = 128

_COLUMN_BATCH_SIZE = 2048


class Shingles(NamedTuple):
    """The 64-bit shingle hashes of a batch of texts, including duplicates, and the offsets that delimit each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    def minhashes(self) -> np.ndarray:
        """Return a MinHash signature of ``SKETCH_SIZE`` values for each text.

        The probability that two signatures match at a position equals the Jaccard similarity of their texts.
        """
        hashes32 = (self.hashes >> 32).astype(np.uint32)
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        signatures = np.zeros((len(self.bounds) - 1, SKETCH_SIZE), np.uint32)
        for i, multiplier in enumerate(
            mix64(np.arange(SKETCH_SIZE)).astype(np.uint32) | 1
        ):
            signatures[nonempty_rows, i] = np.minimum.reduceat(
                hashes32 * multiplier, self.bounds[nonempty_rows]
            )
        return signatures

    def of(self, text_slice: slice) -> "Shingles":
        offsets = self.bounds[text_slice.start : text_slice.stop + 1]
        return Shingles(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle hash, text index) pairs as two arrays, sorted by hash."""
        order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[order]
        rows = ragged_indices(np.diff(self.bounds))[0][order]
        run_starts = find_run_offsets(hashes, rows)[:-1]
        return hashes[run_starts], rows[run_starts]

    def similarities(self) -> np.ndarray:
        """Return the exact pairwise Jaccard similarity matrix with a zero diagonal. All texts must be non-empty."""
        hashes, rows = self.distinct()
        set_sizes = np.bincount(rows)
        doc_freqs = np.diff(find_run_offsets(hashes))
        rows, (columns, _) = rows[np.repeat(doc_freqs > 1, doc_freqs)], ragged_indices(
            doc_freqs[doc_freqs > 1]
        )
        intersections = np.zeros((len(set_sizes), len(set_sizes)))
        for batch in between(find_run_offsets(columns // _COLUMN_BATCH_SIZE)):
            batch_columns = columns[batch] % _COLUMN_BATCH_SIZE
            incidence = np.zeros((len(set_sizes), batch_columns[-1] + 1), np.float32)
            incidence[rows[batch], batch_columns] = 1
            intersections += incidence @ incidence.T
        np.fill_diagonal(intersections, 0)
        return intersections / (set_sizes[:, None] + set_sizes - intersections)


def compute_shingles(texts: pa.Array, ngram_size: int) -> Shingles:
    """Hash lowercased n-grams of ``ngram_size`` words. A shorter text has one shingle, or none if it has no words."""
    words = split_words(pc.utf8_lower(texts))
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], ngram_size - 1), 0
    )
    counts = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
    rows, positions = ragged_indices(counts)
    text_starts = words.bounds[:-1] + (ngram_size - 1) * np.arange(len(counts))
    return Shingles(
        hash_ngrams(padded_hashes, ngram_size)[text_starts[rows] + positions],
        counts_to_offsets(counts),
    )
