"""Compute token counts for a unigram tokenizer without materialising the tokens."""

import heapq
import math
import re
from collections.abc import Iterable, Mapping
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from trailhouse.llm.arrays import counts_to_offsets, unpack_binary
from trailhouse.llm.tasks import Columns, apply_text_udf, with_struct_fields
from trailhouse.llm.words import WordCache, Words

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for an unknown character.
SPACE_MARK = "\u2581"
UNKNOWN_PENALTY = 10.0

# (index of the piece's last character, (length, score, token count)). The count is 0 if it depends on the path.
_Match = tuple[int, tuple[int, float, int]]


class UnigramCounter:
    """Count the pieces in the best unigram segmentation of a normalised text.

    The best segmentation has the highest total score, in double precision. Ties at a position go to the path with the
    longest final piece. An out-of-vocabulary character is unknown: with ``byte_fallback`` it counts as one token per
    UTF-8 byte; otherwise each run of unknown characters counts as one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self.spans_words = any(re.search("[^ ] ", piece) for piece in scores)

    def count(self, text: str) -> int:
        """Count tokens with the Viterbi algorithm, tracking counts instead of backpointers."""
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * len(best_scores)
        unknown_run_end = None
        # The automaton yields matches ordered by end position, longest first for the same end.
        matches = self._pieces.iter(text)
        if not self._characters.issuperset(text):
            matches = heapq.merge(
                matches, self._unknown(text), key=lambda match: match[0]
            )
        for last_index, (length, score, num_tokens) in matches:
            end = last_index + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                if not num_tokens:
                    num_tokens = int(unknown_run_end != last_index)
                    unknown_run_end = end
                best_scores[end] = path_score
                counts[end] = counts[end - length] + num_tokens
        return counts[-1]

    def _unknown(self, text: str) -> Iterable[_Match]:
        for index, character in enumerate(text):
            if character not in self._characters:
                yield index, (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                )


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``, the unigram token count of the full text, excluding BOS and EOS tokens.

    Pieces, scores and normalisation come from the SentencePiece model in ``model_file``; see :class:`UnigramCounter`
    for ties and unknown characters. Rows are counted independently, without a shuffle. Null or empty text has 0 tokens.
    """
    model = SentencePieceProcessor(model_file=model_file)
    piece_ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        piece_id
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    counter = UnigramCounter(scores, byte_fallback=any(map(model.is_byte, piece_ids)))
    count_cache = WordCache(partial(map, counter.count))

    def count_batch(texts: pa.Array) -> Columns:
        normalised = [
            model.normalize(text).replace(SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        if counter.spans_words:
            return ([counter.count(text) for text in normalised],)
        # Every segmentation splits at the start of a run of spaces, so each distinct word is counted only once.
        words = _with_leading_spaces(pa.array(normalised, pa.large_string()))
        vocab, word_ids = words.distinct()
        return (
            np.diff(
                counts_to_offsets(np.array(count_cache(vocab), np.int64)[word_ids])[
                    words.bounds
                ]
            ),
        )

    return with_struct_fields(docs, apply_text_udf(count_batch, "n_tokens long"))


def _with_leading_spaces(texts: pa.Array) -> Words:
    data, text_offsets = unpack_binary(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words(data, text_offsets, word_offsets[:-1], word_offsets[1:])
