"""Build training shards from raw documents: toxicity filtering, deduplication, decontamination, mixing and sharding.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All but the last preserve
their input columns. Handling of null, empty and duplicate rows is determined by each stage's underlying operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from trailhouse.llm.decontamination import decontaminate
from trailhouse.llm.mixing import fit_mixture, resample
from trailhouse.llm.near_duplicates import drop_near_duplicates
from trailhouse.llm.queries import (
    DOMAIN_WEIGHTS,
    NUM_SHARDS,
    build_domain_classifier,
    read_table,
    build_toxicity_model,
)
from trailhouse.llm.sharding import assign_shards
from trailhouse.llm.toxicity import drop_toxic
from trailhouse.session import build_session
from trailhouse.sources.scratch import materialize, workspace

# Minimum token budget for the mixture, as a fraction of the cleaned corpus, even if a domain is underrepresented.
MIN_TOKEN_BUDGET = 0.5


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table. Texts with no words are kept."""
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, choosing the lowest ID. Rows with a null ID are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% ``benchmark`` overlap and remove the matching spans from the rest.

    ``n_chars`` is recomputed unless the text is null.
    """
    decontaminated_df = decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    return decontaminated_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to the target domain weights, retaining as much data as possible.

    Rows are sampled at most once to avoid reintroducing duplicates. Texts with no words are dropped.
    """
    mixture = fit_mixture(
        docs,
        build_domain_classifier(docs, sf_dir),
        DOMAIN_WEIGHTS,
        MIN_TOKEN_BUDGET,
        max_rate=1,
        or_more=True,
    )
    return resample(docs, mixture)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, balancing the shards by size in bytes."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_domains),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "dataset",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder, which gets one subfolder per shard"
    )
    args = parser.parse_args()
    sharded_df = run(build_session(), args.dataset)
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
