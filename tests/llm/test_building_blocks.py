import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from tests.support import get_physical_plan
from trailhouse.llm.arrays import between, label_components
from trailhouse.llm.fitting import bounded_sample
from trailhouse.llm.frames import HOT_KEY_ROWS, filter_duplicate_keys
from trailhouse.llm.secret_scan import find_secrets
from trailhouse.llm.words import WordCache, split_words
from trailhouse.sources.scratch import materialize


@given(st.lists(st.text("ab \n\x00é漢", max_size=40), max_size=6))
def test_split_words_tokenizes_each_text_and_hashes_all_bytes(texts):
    words = split_words(pa.array(["left out", *texts], pa.string())[1:])
    vocab, word_ids = words.distinct()
    tokens = vocab.take(word_ids).to_pylist()
    assert [tokens[span] for span in between(words.bounds)] == [
        re.findall("[^ \n]+", text) for text in texts
    ]
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_connected_components_are_labelled_with_min_node_id(edges):
    expected = list(range(20))
    for left, right in edges * 20:
        expected[left] = expected[right] = min(expected[left], expected[right])
    assert (
        label_components(20, *np.array(edges, np.int64).reshape(-1, 2).T).tolist()
        == expected
    )


def test_word_cache_clears_when_full_without_losing_results():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(len, words), limit=300
    )
    results = [cache(pa.array(words)) for words in (["a", "bb"], ["a", "ccc"], ["a"])]
    assert results == [[1, 2], [1, 3], [1]]
    assert cache_misses == ["a", "bb", "ccc", "a"]


def test_hot_key_is_distributed_across_partitions(spark, tiny_batches, as_if_large):
    key = when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 3))
    skewed_df = spark.range(9 * HOT_KEY_ROWS).withColumn("key", key)
    hot_key_df = filter_duplicate_keys(skewed_df, ["key"], materialize).filter(
        col("members") == 3 * HOT_KEY_ROWS
    )
    assert "Broadcast" not in get_physical_plan(hot_key_df)
    partition_counts = [
        count for _, count in hot_key_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_counts) == 3 * HOT_KEY_ROWS
        and max(partition_counts) < 1.5 * HOT_KEY_ROWS
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(
            spark.range(5000, numPartitions=num_partitions), "id", 100
        ).collect()
        for num_partitions in (1, 7)
    )
    assert len(sample_a) == 100 and sample_a == sample_b


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8, and the credential is fake.
    docs = spark.range(1).select(
        col("id").alias("doc_id"),
        lit(b"\xff token=abcdef").cast("string").alias("text"),
    )
    assert find_secrets(docs).select("secrets").first().secrets == [("assign", 2, 14)]
