"""Encode texts as token ids using the ``tokenizers`` library."""

import re
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trailhouse.llm.arrays import between, unpack_binary
from trailhouse.llm.words import WordCache, Words, build_alphabet, split_words

_WORDS_PER_CALL = 64
_PROBE_TEXT = " ".join(
    map(
        "".join,
        product(
            ["a", "Ab", "1", ".", "é"], string.whitespace + string.punctuation, "s1.é"
        ),
    )
)


class Encoder:
    """Produces the same ids as the wrapped tokenizer, without special tokens, truncation or padding.

    If the tokenizer drops whitespace, splits on punctuation and is case-insensitive, each distinct word is encoded
    once per task and cached, which is several times faster. Otherwise, each text is encoded in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 2**16 else "<u4")
        self._word_ends = np.array(
            [
                vocabulary[token]
                for token in vocabulary
                if suffix and token.endswith(suffix)
            ]
        )

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        delimiters = set(string.punctuation).difference(*added_tokens)
        self._cut = build_alphabet(rb"[0-9A-Za-z]"), bytes(
            chr(byte) in delimiters for byte in range(256)
        )
        preserves_added_tokens = not any(
            re.search(r"\s|^[A-Za-z]+$", token) for token in added_tokens
        )
        self._of_words = (
            WordCache(self._encode_words)
            if preserves_added_tokens and self._sees_words_alone()
            else None
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as ``id_type`` integers."""
        if not self._of_words:
            return [self._encode(text) for text in texts.to_pylist()]
        words, unique_words, indices = self._words_of(texts)
        ids, bounds = unpack_binary(
            pa.array(self._of_words(unique_words), pa.large_binary()).take(indices)
        )
        return [ids[span].tobytes() for span in between(bounds[words.bounds])]

    def _words_of(self, texts: pa.Array) -> tuple[Words, pa.Array, pa.Array]:
        """Split texts into words and dictionary-encode them.

        Only ASCII-alphabetic words are lowercased, since lowercasing others could change how accents compose.
        """
        words = split_words(texts, cut=self._cut)
        unique_words, indices = words.distinct()
        normalized = pc.if_else(
            pc.ascii_is_alpha(unique_words), pc.ascii_lower(unique_words), unique_words
        ).dictionary_encode()
        return words, normalized.dictionary, normalized.indices.take(indices)

    def _sees_words_alone(self) -> bool:
        """Return whether the probe text yields the same pre-tokens when processed whole and word by word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return False

        def pre_tokenize(*texts: str) -> list[str]:
            return [
                token
                for text in texts
                for token, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        _, unique_words, indices = self._words_of(pa.array([_PROBE_TEXT]))
        return pre_tokenize(_PROBE_TEXT) == pre_tokenize(
            *unique_words.take(indices).to_pylist()
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        batch_encoded = iter(self._encode_together(list(filter(str.isalpha, words))))
        return [
            next(batch_encoded) if word.isalpha() else self._encode(word)
            for word in words
        ]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode words in batches to amortize call overhead, then split the ids on end-of-word tokens.

        Falls back to one call per word if the number of end-of-word tokens differs from the number of words.
        """
        ids = []
        for offset in range(0, len(words), _WORDS_PER_CALL):
            ids += self._ids(" ".join(words[offset : offset + _WORDS_PER_CALL]))
        ids = np.array(ids, self.id_type)
        ends = (
            (np.flatnonzero(np.isin(ids, self._word_ends)) + 1) * ids.itemsize
        ).tolist()
        if len(ends) != len(words):
            return [self._encode(word) for word in words]
        data = ids.tobytes()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _encode(self, text: str) -> bytes:
        return np.array(self._ids(text), self.id_type).tobytes()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
