"""Train each model on a dataset folder and score its rows. The reporting year is held out for testing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trailhouse.learning.gear_retirement import train_retirement_model
from trailhouse.learning.ride_power import train_power_model
from trailhouse.learning.segments import segment_athletes
from trailhouse.learning.sport_category import train_category_model
from trailhouse.plans.lake import Lake
from trailhouse.plans.sports import categorized_activities
from trailhouse.sources.dataset import Dataset
from trailhouse.sources.tables import Table


def sport_category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for every activity, mainly to cover those that the rules assign to Others.

    A decision tree is trained on distance, durations, elevation gain, speed, heart rate and power. ``data_role``
    marks the training and test rows.
    """
    dataset = Dataset(spark, folder)
    lake = Lake.temporary(spark)
    result = train_category_model(
        categorized_activities(dataset),
        _get_test_start_date(dataset),
        lake.models / "sport_category",
    )
    return result.rows.select(
        "activity_id", "data_role", "known_category", "predicted_category", "confidence"
    )


def ride_power_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the average power of every ride.

    Most rides have no power meter. A linear model of speed, climb rate and heart rate is trained on those that have
    one.
    """
    dataset = Dataset(spark, folder)
    lake = Lake.temporary(spark)
    result = train_power_model(
        dataset["staged_activities"],
        _get_test_start_date(dataset),
        lake.models / "ride_power",
    )
    return result.rows.select(
        "activity_id", "data_role", "avg_power", "estimated_power"
    )


def athlete_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster athletes by sport mix into up to five segments, such as runners, cyclists and all-rounders.

    Returns one row per athlete, with the share of their activities in each sport category.
    """
    profiles_table = Table(Lake.temporary(spark).models / "athlete_segments")
    return segment_athletes(
        categorized_activities(Dataset(spark, folder)), profiles_table
    )


def gear_retirement_score(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the wear of each gear item as a retirement score.

    Scores range from 0 to 1 and are learned from the mileage and terrain of retired gear. They are out-of-fold
    predictions, so no item is scored by a model trained on its own label.
    """
    dataset = Dataset(spark, folder)
    return train_retirement_model(
        dataset["gear_snapshots"], dataset["staged_activities"]
    ).rows


def _get_test_start_date(dataset: Dataset) -> date:
    return date(dataset.reporting.as_of.year, 1, 1)
