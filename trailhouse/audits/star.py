"""Referential integrity checks between the star schema's fact and dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from trailhouse.operators.joins import union_all
from trailhouse.sources.checks import has_unique_key
from trailhouse.sources.scratch import materialize
from trailhouse.sources.tables import Table, create_literal_df

DIMENSION_KEYS = {"gear": "gear_id", "calendar": "date", "snapshot": "snapshot_id"}

# Fact table -> dimension -> foreign key column.
RELATIONSHIPS = {
    "activities": {
        "gear": "gear_id",
        "calendar": "activity_date",
        "snapshot": "snapshot_id",
    },
    "gears": {
        "gear": "gear_id",
        "calendar": "ingested_date",
        "snapshot": "snapshot_id",
    },
}


def check_relationships(
    facts: dict[str, DataFrame], dimensions: dict[str, DataFrame], orphan_table: Table
) -> DataFrame:
    """Count null and orphaned foreign keys per relationship, and publish the orphaned keys with their row counts.

    Raises ``CheckFailed`` if a dimension key is null or duplicated. Each fact table is scanned once and aggregated
    to its distinct keys before being joined to the dimensions.
    """
    relationship_cols = ["fact_name", "dimension_name"]
    dimension_keys = materialize(
        union_all(
            [
                dimensions[name].select(
                    lit(name).alias("dimension_name"),
                    col(key).cast("string").alias("key"),
                )
                for name, key in DIMENSION_KEYS.items()
            ]
        )
    )
    has_unique_key("dimension_name", "key")(dimension_keys)

    foreign_keys = union_all(
        [_unpivot_foreign_keys(facts[name], name) for name in RELATIONSHIPS]
    )
    key_counts = foreign_keys.groupBy(*relationship_cols, "key").agg(
        count("*").alias("fact_rows")
    )
    joined = materialize(
        key_counts.join(
            dimension_keys.withColumn("is_known", lit(True)),
            ["dimension_name", "key"],
            "left",
        )
    )
    is_null = col("key").isNull()
    is_orphan = col("key").isNotNull() & col("is_known").isNull()
    orphan_table.publish(
        joined.filter(is_orphan).select(*relationship_cols, "key", "fact_rows")
    )

    # Report every relationship, even if its fact table is empty.
    pairs = [
        (fact, dimension) for fact, keys in RELATIONSHIPS.items() for dimension in keys
    ]
    all_relationships = create_literal_df(
        joined.sparkSession, dict.fromkeys(relationship_cols, "string"), pairs
    )
    row_count = col("fact_rows")
    return (
        union_all([joined, all_relationships])
        .groupBy(*relationship_cols)
        .agg(
            F.sum(row_count).alias("fact_rows"),
            F.sum(when(is_null, row_count)).alias("null_rows"),
            F.sum(when(is_orphan, row_count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
        .fillna(0)
    )


def _unpivot_foreign_keys(fact: DataFrame, fact_name: str) -> DataFrame:
    keys = [
        col(column).cast("string").alias(dimension)
        for dimension, column in RELATIONSHIPS[fact_name].items()
    ]
    return fact.select(lit(fact_name).alias("fact_name"), *keys).unpivot(
        "fact_name", None, "dimension_name", "key"
    )
