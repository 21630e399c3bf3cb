"""Queries that apply the corpus operators to the full tables in a dataset folder.

The folder contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) for a subset of documents,
``benchmark`` test items (item_id, text) and ``embeddings`` (vec_id, embedding). Tokenizer files are loaded from the
directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
    zeroifnull,
)

from trailhouse.llm.decontamination import find_contamination
from trailhouse.llm.domains import DomainClassifier, train_domain_classifier
from trailhouse.llm.frames import text_digest
from trailhouse.llm.mixing import fit_mixture, with_sampling_rates
from trailhouse.llm.near_duplicates import cluster_near_duplicates
from trailhouse.llm.neighbours import ForestIndex
from trailhouse.llm.repeats import remove_repeats
from trailhouse.llm.secret_scan import PATTERN_KINDS, find_secrets
from trailhouse.llm.sharding import assign_shards, stored_size
from trailhouse.llm.token_counts import count_tokens
from trailhouse.llm.token_records import read_records, write_records
from trailhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from trailhouse.sources.scratch import create_scratch_folder

NUM_SHARDS = 24
EOS_TOKEN_ID = 1
NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50

# A document's domain is its language, unless it is labelled as low quality.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.14, LOW_QUALITY: 0.05}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def build_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    return train_toxicity(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~is_held_out())
    )


def build_domain_classifier(docs: DataFrame, folder: str) -> DomainClassifier:
    labels = (
        read_table(docs.sparkSession, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", "quality")
    )
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    labelled_df = (
        labels.distinct()
        .join(docs.select("doc_id", "lang"), "doc_id")
        .withColumn("domain", domain)
    )
    return train_domain_classifier(docs, labelled_df, list(DOMAIN_WEIGHTS))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the secrets in each document: counts, a hash of the pattern matches, and all ``spans``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(filter_by_kind(*PATTERN_KINDS)))
        .cast("long")
        .alias("n_confirmed"),
    )


def token_record_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write each document's token ids as framed records, read them back, and return offsets, lengths and checksums."""
    records_folder = create_scratch_folder(spark, "records")
    write_records(
        read_table(spark, folder, "documents"),
        records_folder,
        _get_tokenizer_path("word_bpe_49k.json"),
        EOS_TOKEN_ID,
    )
    return read_records(records_folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the ``held_out`` labels."""
    docs = read_table(spark, folder, "documents")
    scored_df = score_toxicity(docs, build_toxicity_model(docs, folder))
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that repeat an earlier 20-gram, and hash the remaining words."""
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
    deduplicated_df = remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document using the pieces and scores of a SentencePiece vocabulary."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, _get_tokenizer_path("piece_bpe_32k.model")).select(
        "doc_id", "n_tokens"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size while keeping identical texts together."""
    checksum = crc32(coalesce("text", lit("")))
    metadata_df = read_table(spark, folder, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        checksum.alias("text_crc32"),
        text_digest().alias("digest"),
    )
    sharded_df = assign_shards(
        metadata_df, NUM_SHARDS, group=col("digest"), size=col("size")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of similar documents."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 5 nearest neighbours by cosine similarity for each vector whose id is a multiple of 50."""
    vectors = read_table(spark, folder, "embeddings")
    return ForestIndex(vectors).search(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), NUM_NEIGHBOURS
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a hash of the matched items, and a contamination flag."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-document sampling rates, capped at 4, for a same-size corpus with the target domain weights."""
    docs = read_table(spark, folder, "documents")
    mixture = fit_mixture(docs, build_domain_classifier(docs, folder), DOMAIN_WEIGHTS)
    posteriors = [
        zeroifnull(col("posteriors")[domain]).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    ]
    return with_sampling_rates(docs, mixture).select(
        "doc_id", "n_tokens", *posteriors, "rate", "copies"
    )


def _get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
