"""Find and remove passages that occur earlier in the corpus, using seed-and-extend matching.

A *window* is a word n-gram of the minimum repeat length. Winnowing assigns each window an *anchor*: the shorter n-gram
within it that has the smallest hash. Identical windows have the same anchor at the same offset, and adjacent windows
usually share an anchor, so only a fraction of the positions in the corpus is shuffled:

1. Count the anchors. Windows whose anchor occurs only once cannot be repeats.
2. Treat each remaining occurrence as a *seed*. Group the seeds by anchor, along with the words of their windows.
3. Extend each seed left and right, word by word, against the earliest seed. A match of a full window is a repeat.
4. Compare unmatched windows by fingerprint, since they may still equal a window of a seed other than the earliest.
5. Merge each document's matches into maximal repeats.

To limit skew, the seeds of a frequent anchor are salted into slices. Each slice has its own earliest seed, whose
windows go to step 4. This avoids large groups in a single task and pair enumeration, without missing any repeats.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, struct

from trailhouse.llm.arrays import hash_ngrams, mix64, ragged_indices, find_run_offsets
from trailhouse.llm.frames import (
    document_key,
    filter_duplicate_keys,
    with_findings,
    deduplicate_by_key,
    written_steps,
)
from trailhouse.llm.spans import merge_spans, remove_spans, count_span_words
from trailhouse.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    apply_text_udf,
    chunk_texts,
    sanitized_text,
    with_struct_fields,
)
from trailhouse.llm.words import Words, split_words
from trailhouse.sources.scratch import materialize, workspace

_SEEDS_SCHEMA = "anchor long, slice int, is_sliced boolean, doc_id long, key long, start int, offset int, passage string"
_OUTCOMES_SCHEMA = (
    "doc_id long, key long, start int, end int, anchor long, fingerprint long"
)
_POSITION_MASK = np.uint64(2**32 - 1)


def find_repeats(
    docs: DataFrame,
    min_words: int = 20,
    anchor_words: int = 8,
    seeds_per_slice: int = 1000,
) -> DataFrame:
    """Add ``repeats``: the maximal word spans covered by n-grams of length ``min_words`` that also occur earlier.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalisation. Earlier means a smaller
    ``doc_id`` (nulls first) or a smaller start position in the same document. Rows with the same id and text count as
    one document and get the same spans; different texts with the same id are ordered by hash. Null texts and texts
    shorter than ``min_words`` have no repeats. ``anchor_words`` and ``seeds_per_slice`` only affect performance.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError(
            f"an anchor must have 1 to {min_words} words, not {anchor_words}"
        )
    spark = docs.sparkSession
    search = _Search(min_words, anchor_words)
    texts = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        sanitized_text().alias("text"),
    )
    texts = deduplicate_by_key(texts, ["doc_id", "key"], "key")
    with written_steps(spark) as checkpoint:
        with workspace(spark) as temp_checkpoint:
            anchors = temp_checkpoint(
                map_batches(texts, search.anchors, "key long, anchor long")
            )
            num_slices = ceil(col("members") / seeds_per_slice).alias("slices")
            shared_anchors = (
                filter_duplicate_keys(anchors, ["anchor"], temp_checkpoint)
                .select("key", "anchor", num_slices)
                .repartition("key")
            )
            shared_anchors = checkpoint(
                shared_anchors.groupBy("key").agg(
                    collect_list(struct("anchor", "slices")).alias("shared")
                )
            )

        position_cols = ["doc_id", "key", "start"]
        seeds = map_batches(
            texts.join(shared_anchors.hint("shuffle_hash"), "key"),
            search.seeds,
            _SEEDS_SCHEMA,
        )
        outcomes = checkpoint(
            map_groups(
                seeds,
                ["anchor", "slice"],
                position_cols,
                search.extend,
                _OUTCOMES_SCHEMA,
            )
        )

        is_match = col("fingerprint").isNull()
        duplicate_windows = filter_duplicate_keys(
            outcomes.filter(~is_match),
            ["anchor", "fingerprint"],
            checkpoint,
            first=F.min(struct(*position_cols)),
        )
        later_windows = duplicate_windows.filter(struct(*position_cols) > col("first"))
        matches = (
            outcomes.filter(is_match)
            .select(*position_cols, "end")
            .union(later_windows.select(*position_cols, "end"))
        )
        repeats = materialize(merge_spans(matches, ["doc_id", "key"], "repeats"))
    return with_findings(docs, repeats, "repeats")


def remove_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping the first occurrence of each passage.

    Adds ``n_words``, counted before removal, and ``n_removed``. No rows are dropped, and null texts become empty.
    """
    annotated_df = find_repeats(docs, min_words, anchor_words)
    deduplicated_df = with_struct_fields(
        annotated_df,
        apply_text_udf(_cut, "text string, n_words long", sanitized_text(), "repeats"),
    )
    return deduplicated_df.withColumn("n_removed", count_span_words("repeats"))


def _cut(texts: pa.Array, repeats: pa.ListArray) -> Columns:
    words = split_words(texts)
    return remove_spans(words, repeats), words.counts


class _Anchors(NamedTuple):
    """Parallel arrays of each anchor's hash, row index, word position, and the word span covered by its windows."""

    hashes: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class _Search:
    window: int
    anchor: int

    def anchors(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows in chunk_texts(batch["text"]):
            anchors = self._winnow(split_words(batch["text"][rows]))
            yield batch["key"][rows].take(anchors.rows), anchors.hashes

    def seeds(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in (batch[rows] for rows in chunk_texts(batch["text"])):
            shared_hashes, slice_counts = (
                field.to_numpy() for field in chunk["shared"].flatten().flatten()
            )
            order = np.argsort(shared_hashes)
            words = split_words(chunk["text"])
            anchors = self._winnow(words)
            shared_idx = order[
                np.searchsorted(shared_hashes[order], anchors.hashes) % len(order)
            ]
            is_seed = shared_hashes[shared_idx] == anchors.hashes
            hashes, rows, positions, starts, ends = (
                column[is_seed] for column in anchors
            )

            num_slices = slice_counts[shared_idx[is_seed]]
            keys = chunk["key"].to_numpy()[rows]
            starts_in_doc = starts - words.bounds[rows]
            slice_ids = mix64(keys + starts_in_doc).view(np.int64) % num_slices
            data = words.data.tobytes()
            byte_ranges = zip(
                words.starts[starts].tolist(), words.ends[ends - 1].tolist()
            )
            passages = [data[start:end] for start, end in byte_ranges]
            yield hashes, slice_ids, num_slices > 1, chunk["doc_id"].take(
                rows
            ), keys, starts_in_doc, positions - starts, passages

    def extend(self, seeds: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        """Yield each seed's match with the earliest in its group, then the unresolved windows with fingerprints."""
        keys, starts, offsets = (
            seeds[column].to_numpy() for column in ("key", "start", "offset")
        )
        words = split_words(seeds["passage"])
        hashes = words.hashes()
        passage_starts = words.bounds[:-1]
        word_counts = words.counts
        earliest = np.repeat(bounds[:-1], np.diff(bounds))
        is_earliest = (keys == keys[earliest]) & (starts == starts[earliest])

        positions = passage_starts + offsets
        remaining = word_counts - offsets
        match_start = offsets - _match_lengths(
            hashes, positions - 1, earliest, np.minimum(offsets, offsets[earliest]), -1
        )
        match_end = offsets + _match_lengths(
            hashes, positions, earliest, np.minimum(remaining, remaining[earliest]), 1
        )
        rows = np.flatnonzero(~is_earliest & (match_end - match_start >= self.window))
        span = ((starts + match_start)[rows], (starts + match_end)[rows])
        nulls = pa.nulls(len(rows))
        yield seeds["doc_id"].take(rows), keys[rows], *span, nulls, nulls

        needs_cross_slice_check = is_earliest & seeds["is_sliced"].to_numpy(
            zero_copy_only=False
        )
        rows, windows = ragged_indices(word_counts - self.window + 1)
        is_unresolved = (
            needs_cross_slice_check[rows]
            | (windows < match_start[rows])
            | (windows + self.window > match_end[rows])
        )
        rows = rows[is_unresolved]
        windows = windows[is_unresolved]
        span = starts[rows] + windows, starts[rows] + windows + self.window
        fingerprints = hash_ngrams(
            hashes, self.window, passage_starts[rows] + windows
        ).view(np.int64)
        yield seeds["doc_id"].take(rows), keys[rows], *span, seeds["anchor"].take(
            rows
        ), fingerprints

    def _winnow(self, words: Words) -> _Anchors:
        ngram_hashes = hash_ngrams(words.hashes(), self.anchor)
        # Pack the position into the low bits so that the minimum also gives the argmin, with ties going to the leftmost.
        min_hashes = (ngram_hashes & ~_POSITION_MASK) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        covered = 1
        ngrams_per_window = self.window - self.anchor + 1
        while step := min(covered, ngrams_per_window - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        rows, windows = ragged_indices(np.maximum(words.counts - self.window + 1, 0))
        windows += words.bounds[rows]
        min_positions = (min_hashes[windows] & _POSITION_MASK).view(np.int64)
        run_offsets = find_run_offsets(min_positions)
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        positions = min_positions[first]
        return _Anchors(
            ngram_hashes[positions].view(np.int64),
            rows[first],
            positions,
            windows[first],
            windows[last] + self.window,
        )


def _match_lengths(
    hashes: np.ndarray,
    positions: np.ndarray,
    reference_idx: np.ndarray,
    max_lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count each seed's consecutive words from ``positions`` that match its reference seed, up to ``max_lengths``."""
    lengths = np.zeros(len(positions), np.int64)
    active, step = np.arange(len(positions)), 0
    while len(active := active[max_lengths[active] > step]):
        active = active[
            hashes[positions[active] + direction * step]
            == hashes[positions[reference_idx[active]] + direction * step]
        ]
        step += 1
        lengths[active] = step
    return lengths
