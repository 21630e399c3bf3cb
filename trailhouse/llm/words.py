"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trailhouse.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mix64,
    pack_binary,
    ragged_indices,
    pack_prefixes,
    unpack_binary,
)


def build_alphabet(pattern: bytes) -> bytes:
    """Build a lookup table that flags each byte value matching the character class ``pattern``."""
    return bytes(re.match(pattern, bytes([byte])) is not None for byte in range(256))


NOT_WHITE_SPACE = build_alphabet(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = build_alphabet(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word ``n`` is ``data[starts[n]:ends[n]]``.

    ``bounds`` holds the text boundaries as word offsets, and ``text_bounds`` holds them as byte offsets.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.text_bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(pack_prefixes(self.data, self.starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_indices = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_indices] - 1) // 8
        group_indices, block_indices = ragged_indices(extra_block_counts)
        word_indices = long_indices[group_indices]
        offsets = 8 * (block_indices + 1)
        blocks = pack_prefixes(
            self.data,
            self.starts[word_indices] + offsets,
            lengths[word_indices] - offsets,
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(mix64(blocks) + offsets.view(np.uint64)),
            counts_to_offsets(extra_block_counts)[:-1],
        )
        return hashes

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        words_and_gaps = pack_binary(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(
    texts: pa.Array,
    alphabet: bytes = NOT_WHITE_SPACE,
    cut: tuple[bytes, bytes] | None = None,
) -> Words:
    """Tokenize each text into maximal runs of bytes from ``alphabet``.

    If ``cut`` is given, also split wherever a byte from its first alphabet is followed by one from its second.
    """
    data, text_bounds = unpack_binary(texts)

    def build_mask(lookup_table: bytes) -> np.ndarray:
        return np.frombuffer(
            b"\0" + data.tobytes().translate(lookup_table) + b"\0", bool
        )

    in_word = build_mask(alphabet)
    prev_in_word = in_word[:-1]
    curr_in_word = in_word[1:]
    is_boundary = prev_in_word != curr_in_word
    is_boundary[text_bounds] = True
    if cut:
        is_boundary |= build_mask(cut[0])[:-1] & build_mask(cut[1])[1:]
    return Words(
        data,
        text_bounds,
        np.flatnonzero(is_boundary & curr_in_word),
        np.flatnonzero(is_boundary & prev_in_word),
    )


class WordCache:
    """Memoizes ``compute`` per word. The cache is cleared once its estimated size exceeds ``limit`` bytes."""

    _BYTES_PER_ENTRY = 120

    def __init__(
        self, compute: Callable[[list[str]], Iterable], limit: int = 100 * 2**20
    ):
        self._compute = compute
        self._limit = limit
        self._known = {}
        self._size = 0

    def __call__(self, distinct_words: pa.Array) -> list:
        if self._size > self._limit:
            self._known, self._size = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False)
        results = list(map(self._known.get, words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        uncached_words = words[miss_indices].tolist()
        for index, word, result in zip(
            miss_indices, uncached_words, self._compute(uncached_words), strict=True
        ):
            results[index] = self._known[word] = result
        self._size += self._BYTES_PER_ENTRY * len(uncached_words) + 2 * sum(
            map(len, uncached_words)
        )
        return results
