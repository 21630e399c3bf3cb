"""Find and remove benchmark text in a corpus, by streaming its words through a suffix automaton of the test items."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from trailhouse.llm.arrays import between
from trailhouse.llm.frames import document_key, with_findings
from trailhouse.llm.spans import ARROW_SPANS, SPANS, remove_spans, count_span_words
from trailhouse.llm.suffix_automaton import SuffixAutomaton
from trailhouse.llm.tasks import (
    Columns,
    apply_text_udf,
    sanitized_text,
    with_struct_fields,
)
from trailhouse.llm.words import LETTERS_AND_DIGITS, Words, split_words
from trailhouse.operators.joins import union_all
from trailhouse.sources.scratch import materialize

_FINDINGS_SCHEMA = f"n_words long, hits {SPANS}, items array<string>, longest_match long, without_hits string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_share: float = 0.05,
    part_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Add columns describing each document's n-gram overlap with the items (``item_id``, ``text``) of ``benchmark``.

    Words are runs of ASCII letters, digits and other scripts' characters, with A to Z lowercased. A word is a hit if it
    lies in a match of ``window`` consecutive words of an item, or of an entire shorter item. The columns are ``n_words``,
    ``hits`` (merged word spans), ``n_hit`` (words in those spans), ``items`` (matched item IDs as sorted strings),
    ``longest_match`` (in words), ``without_hits`` (the text with hits removed, or null if it has none) and
    ``contaminated`` (whether there are hits and they cover at least ``max_share`` of the words).

    Null and empty texts have no words in either input. Items are deduplicated, and an item with a null ID produces hits
    but is not listed in ``items``. Each row is evaluated independently.

    Each task receives an automaton built from about ``part_bytes`` of items, which takes roughly fifty times that in
    memory, and the corpus is not shuffled. A larger benchmark is sharded, costing one corpus scan per extra shard and
    one join.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    item_bytes = octet_length("text") + zeroifnull(octet_length("item_id"))
    num_shards = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / part_bytes)

    def match_shard(shard: int, *earlier: str) -> Column:
        matcher = _NgramMatcher(
            items.where(
                pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
            ).toArrow(),
            window,
        )
        return apply_text_udf(matcher, _FINDINGS_SCHEMA, sanitized_text(), *earlier)

    def find_matching_docs(shard: int) -> DataFrame:
        findings_df = docs.select(
            "doc_id", document_key().alias("key"), match_shard(shard).alias("found")
        )
        return materialize(findings_df.where(col("found.longest_match") > 0))

    if num_shards == 1:
        findings_df = with_struct_fields(docs, match_shard(0))
    else:
        shard_matches = union_all(
            [find_matching_docs(shard) for shard in range(1, num_shards)]
        )
        matches_by_doc = shard_matches.groupBy("doc_id", "key").agg(
            collect_set("found").alias("hits")
        )
        findings_df = with_struct_fields(
            with_findings(docs, matches_by_doc, "hits"), match_shard(0, "hits")
        )
    is_contaminated = (col("n_hit") > 0) & (try_divide("n_hit", "n_words") >= max_share)
    return findings_df.withColumn("n_hit", count_span_words("hits")).withColumn(
        "contaminated", is_contaminated
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Drop contaminated documents and remove the matched spans from the rest. Texts without hits are unchanged.

    The result has the columns of ``docs``. ``options`` are passed to :func:`find_contamination`.
    """
    findings_df = find_contamination(
        docs.select("doc_id", "text", struct("*").alias("row")), benchmark, **options
    )
    cleaned_row = col("row").withField("text", coalesce("without_hits", "text"))
    return (
        findings_df.where(~col("contaminated"))
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _split_normalized_words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), LETTERS_AND_DIGITS)


class _NgramMatcher:
    """Matches benchmark n-grams in texts. An n-gram is identified by its automaton state and its length."""

    def __init__(self, items: pa.Table, window: int):
        words = _split_normalized_words(items["text"].combine_chunks())
        tokens, vocabulary = pd.factorize(words.hashes())
        sequences = [
            tokens[item_slice].tolist() for item_slice in between(words.bounds)
        ]
        self._vocabulary = pd.Index(vocabulary)
        self._automaton = SuffixAutomaton(sequences)
        self._window = window

        self._items_of = defaultdict(set)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            size = min(window, len(sequence))
            for _, _, state in self._automaton.walk(sequence, at_least=size):
                while self._automaton.longest[self._automaton.links[state]] >= size:
                    state = self._automaton.links[state]
                self._items_of[state, size].add(item_id)
        self._shortest = min((size for _, size in self._items_of), default=window)

        # Per state, the n-grams that are suffixes of its longest sequence: its own and those reached via suffix links.
        self._windows_at = [()] * len(self._automaton.links)
        for state, size in self._items_of:
            self._windows_at[state] += ((state, size),)
        for state in self._automaton.shortest_first():
            self._windows_at[state] += self._windows_at[self._automaton.links[state]]

    def __call__(self, texts: pa.Array, earlier: pa.ListArray | None = None) -> Columns:
        """Return the findings for each text, merged with the ``earlier`` findings from other benchmark shards."""
        words = _split_normalized_words(texts)
        spans = defaultdict(list)
        ngrams = defaultdict(set)
        longest_match = [0] * len(texts)
        for row, offset, tokens in self._known_runs(words):
            for end, length, state in self._automaton.walk(tokens, self._shortest):
                for ngram in self._windows_at[state]:
                    if (size := ngram[1]) <= length:
                        spans[row].append((offset + end - size, offset + end))
                        ngrams[row].add(ngram)
                        longest_match[row] = max(
                            longest_match[row], length if size == self._window else size
                        )
        item_ids = [
            set().union(*(self._items_of[ngram] for ngram in ngrams[row]))
            for row in range(len(texts))
        ]
        for row, findings in enumerate([] if earlier is None else earlier.to_pylist()):
            for finding in findings:
                spans[row] += [(hit["start"], hit["end"]) for hit in finding["hits"]]
                item_ids[row].update(finding["items"])
                longest_match[row] = max(longest_match[row], finding["longest_match"])
        hits = pa.array(
            [_merge_spans(spans[row]) for row in range(len(texts))], ARROW_SPANS
        )
        has_hits = pc.greater(hits.value_lengths(), 0)
        cleaned_texts = remove_spans(
            split_words(texts.filter(has_hits), LETTERS_AND_DIGITS),
            hits.filter(has_hits),
        )
        without_hits = pc.replace_with_mask(
            pa.nulls(len(texts), cleaned_texts.type), has_hits, cleaned_texts
        )
        return (
            words.counts,
            hits,
            [sorted(ids - {None}) for ids in item_ids],
            longest_match,
            without_hits,
        )

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the row index, word offset and tokens of each run of in-vocabulary words long enough to match.

        An out-of-vocabulary word would reset the automaton to its initial state, so only these runs need scanning.
        """
        tokens = self._vocabulary.get_indexer(words.hashes())
        offsets = words.bounds
        oov_indices = np.flatnonzero(tokens < 0)
        starts, ends = np.sort(np.append(oov_indices + 1, offsets[:-1])), np.sort(
            np.append(oov_indices, offsets[1:])
        )
        is_long_enough = ends - starts >= self._shortest
        starts, ends = starts[is_long_enough], ends[is_long_enough]
        rows = np.searchsorted(offsets, starts, side="right") - 1
        for row, word_offset, start, end in zip(
            *(
                column.tolist()
                for column in (rows, starts - offsets[rows], starts, ends)
            )
        ):
            yield row, word_offset, tokens[start:end].tolist()


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
