"""Word spans within a text, stored as arrays of zero-based ``start`` (inclusive) and ``end`` (exclusive) indices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    collect_list,
    get,
    lit,
    sort_array,
)

from trailhouse.llm.arrays import counts_to_offsets, pack_binary
from trailhouse.llm.words import Words

SPANS = "array<struct<start: int, end: int>>"
ARROW_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def merge_spans(spans_df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted array per key."""
    sorted_endpoints = [
        sort_array(collect_list(field)).alias(f"{field}s") for field in ("start", "end")
    ]
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > get("ends", i - 1))
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(get("starts", i + 1) > end, lit(True))
    )
    merged = arrays_zip(starts, ends).cast(SPANS)
    return (
        spans_df.repartition(*keys)
        .groupBy(*keys)
        .agg(*sorted_endpoints)
        .select(*keys, merged.alias(output_col))
    )


def count_span_words(spans: Column | str) -> Column:
    """Count the words covered by ``spans``, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def remove_spans(words: Words, spans: pa.ListArray) -> pa.Array:
    """Return the texts of ``words`` with their ``spans`` removed. Spans must be sorted and disjoint.

    Everything before a span's first word and after its last is preserved, so neighbouring words stay separated.
    """
    span_counts = spans.value_lengths().to_numpy()
    word_offsets = np.repeat(words.bounds[:-1], span_counts)
    starts, ends = (
        word_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    byte_ranges = np.column_stack([words.starts[starts], words.ends[ends - 1]])
    segment_lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_bytes_before = counts_to_offsets(segment_lengths[1::2])[
        counts_to_offsets(span_counts)
    ]
    return pack_binary(words.data[keep_mask], words.text_bounds - removed_bytes_before)
