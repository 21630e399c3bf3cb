"""Sport category mappings and related search terms and filters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from trailhouse.operators.joins import lookup
from trailhouse.plans.lake import Lake
from trailhouse.schemas import SPORT_CATEGORIES
from trailhouse.sources.dataset import Dataset
from trailhouse.sources.tables import create_literal_df

OTHERS = "Others"
VIRTUAL_RIDE = "VirtualRide"

# API sport types per category, used when a lake has no category lookup table of its own.
DEFAULT_CATEGORIES = {
    "Running": ("Run", "TrailRun"),
    "Cycling": ("Ride", "EBikeRide", "VirtualRide"),
    "Swimming": ("Swim",),
    "Walking": ("Hike", "Walk"),
    "Fitness": ("Workout", "HighIntensityIntervalTraining", "Rowing"),
}


def default_categories(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_CATEGORIES`` as a lookup table."""
    rows = [
        (sport_type, category)
        for category, types in DEFAULT_CATEGORIES.items()
        for sport_type in types
    ]
    return create_literal_df(spark, SPORT_CATEGORIES, rows)


def read_categories(lake: Lake) -> DataFrame:
    """Read the lake's latest category lookup table, falling back to the defaults."""
    return (
        lake.sport_categories.read()
        if lake.sport_categories.exists()
        else default_categories(lake.spark)
    )


def with_sport_category(activities: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``sport_category`` by exact match on sport type, defaulting to 'Others'. ``is_listed`` flags the matches."""
    non_key_cols = [column for column in activities.columns if column != "sport_type"]
    spread_by = ["activity_id"] if "activity_id" in non_key_cols else non_key_cols
    return lookup(activities, categories, ["sport_type"], spread_by).withColumns(
        {
            "is_listed": col("sport_category").isNotNull(),
            "sport_category": coalesce("sport_category", lit(OTHERS)),
        }
    )


def categorized_activities(dataset: Dataset) -> DataFrame:
    """Return the dataset's staged activities with their sport category."""
    return with_sport_category(
        dataset["staged_activities"], dataset["sport_categories"]
    )


def is_real(sport_type: Column) -> Column:
    """Return a predicate that is true unless the sport type is a virtual ride."""
    return ~sport_type.eqNullSafe(VIRTUAL_RIDE)
