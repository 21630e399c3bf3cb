"""Find and remove near-duplicate documents using a self-join on the Jaccard similarity of word n-grams."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, octet_length, struct, zeroifnull

from trailhouse.llm.chosen_path import ChosenPath
from trailhouse.llm.exact_links import ExactSimilarityJoin
from trailhouse.llm.frames import (
    find_connected_components,
    join_groups,
    text_digest,
    deduplicate_by_key,
    written_steps,
)
from trailhouse.llm.shingles import compute_shingles
from trailhouse.llm.tasks import (
    Columns,
    apply_text_udf,
    sanitized_text,
    with_struct_fields,
)
from trailhouse.sources.scratch import Materializer, materialize, workspace


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    bucket_rows: int = 512,
) -> DataFrame:
    """Return one row per ``doc_id`` with its link count (``n_links``) and its component's minimum id (``class_id``).

    Two documents are linked if their sets of lowercased ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``threshold``. Exact duplicates are always linked and are searched as one text. :class:`ChosenPath` finds
    the other links, with probability at least ``recall`` for a pair exactly at the threshold. Every link is verified
    exactly, so there are no false positives.

    A text shorter than ``shingle_words`` words is a single shingle. Texts that are null or have no words have no
    links. Rows with a null id are dropped, and rows sharing an id are deduplicated to the text with the lowest SHA-256.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    valid_docs = docs.dropna(subset="doc_id").select(
        col("doc_id").cast("long"), "text", text_digest().alias("digest")
    )
    valid_docs = deduplicate_by_key(valid_docs, ["doc_id"], "digest")
    with written_steps(docs.sparkSession) as checkpoint:
        doc_digests, sketches = _sketch_distinct_texts(
            valid_docs, shingle_words, checkpoint
        )
        star_edges = ChosenPath(threshold, recall, bucket_rows).candidates(
            sketches, checkpoint
        )

        clustered = sketches.join(
            find_connected_components(star_edges, checkpoint), "node"
        ).select("node", "component", "members")
        candidates = clustered.toDF("doc_id", "cluster", "copies").hint("shuffle_hash")
        candidate_docs = valid_docs.join(candidates, "doc_id")
        texts = candidate_docs.select(
            col("doc_id").alias("node"),
            "cluster",
            "copies",
            sanitized_text().alias("text"),
        )
        texts = checkpoint(texts.withColumn("bytes", octet_length("text")))
        links = checkpoint(
            ExactSimilarityJoin(threshold, shingle_words, bucket_rows).count(
                texts, star_edges, checkpoint
            )
        )

        link_counts = (
            links.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(find_connected_components(links, checkpoint), "node")
        )
        classes = checkpoint(
            sketches.select("node", "digest", "members").join(
                link_counts, "node", "left"
            )
        )
        return materialize(
            join_groups(doc_digests, classes, ["digest"], "left").select(
                "doc_id",
                coalesce("component", "node", "doc_id").alias("class_id"),
                (zeroifnull("links") + zeroifnull(col("members") - 1)).alias("n_links"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **kwargs: float) -> DataFrame:
    """Keep the row with the lowest id in each :func:`cluster_near_duplicates` cluster, plus all rows with a null id."""
    canonical_ids = (
        cluster_near_duplicates(docs, **kwargs)
        .filter(col("doc_id") == col("class_id"))
        .select("doc_id")
    )
    rows = docs.dropna(subset="doc_id").select(
        "doc_id", text_digest().alias("digest"), struct("*").alias("row")
    )
    deduplicated = deduplicate_by_key(rows, ["doc_id"], "digest").join(
        canonical_ids.hint("shuffle_hash"), "doc_id", "left_semi"
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _sketch_distinct_texts(
    docs: DataFrame, shingle_words: int, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return per-document digests and one sketch per distinct text with words, using its lowest id as ``node``."""
    sketch_col = apply_text_udf(
        partial(_compute_sketches, shingle_words),
        "has_words boolean, tokens binary, sketch binary",
    )
    with workspace(docs.sparkSession) as temp_checkpoint:
        sketched_docs = temp_checkpoint(
            with_struct_fields(docs, sketch_col).drop("text")
        )
        sketches = sketched_docs.filter("has_words").groupBy(
            "digest", "tokens", "sketch"
        )
        sketches = sketches.agg(
            F.min("doc_id").alias("node"), count("*").alias("members")
        )
        return checkpoint(sketched_docs.select("doc_id", "digest")), checkpoint(
            sketches
        )


def _compute_sketches(shingle_words: int, texts: pa.Array) -> Columns:
    shingles = compute_shingles(texts, shingle_words)
    minhashes = shingles.minhashes()
    return (
        np.diff(shingles.bounds) > 0,
        list(map(bytes, minhashes)),
        list(map(bytes, minhashes.astype(np.uint8))),
    )
