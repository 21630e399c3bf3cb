"""Predict an activity's sport category from its numeric features alone."""

import logging
import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, lit, try_divide, when

from trailhouse.learning.training import (
    TEST,
    TRAIN,
    TrainingResult,
    data_role,
    save_model,
)
from trailhouse.sources.storage import Location

log = logging.getLogger(__name__)

FEATURE_COLUMNS = (
    "distance_m",
    "moving_time_s",
    "elapsed_time_s",
    "elevation_gain_m",
    "avg_speed_ms",
    "avg_heart_rate",
    "max_heart_rate",
    "avg_power",
)


def train_category_model(
    categorized_df: DataFrame, test_start_date: date, models_dir: Location
) -> TrainingResult:
    """Train on the activities that the rules categorize, save the model, and score every activity with it.

    A decision tree is used because sports differ by thresholds on speed and steepness, and by which sensors report.
    """
    activities = categorized_df.withColumns(
        {
            "data_role": data_role(col("is_listed"), test_start_date),
            "known_category": when(col("is_listed"), col("sport_category")),
        }
    )
    train_df = activities.filter(col("data_role") == TRAIN)
    if train_df.isEmpty():
        null_columns = {
            "predicted_category": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return TrainingResult(activities.withColumns(null_columns), {})

    # "keep" adds an extra class, without which training would fail when there is only one known category.
    indexer = StringIndexer(
        inputCol="known_category", outputCol="label", handleInvalid="keep"
    ).fit(train_df)
    features = _build_features()
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        DecisionTreeClassifier(maxDepth=8, maxBins=64, minInstancesPerNode=3, seed=0),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    model_path = save_model(
        Pipeline(stages=stages).fit(indexer.transform(train_df).withColumns(features)),
        models_dir,
    )
    scored_df = predict_categories(activities, model_path)

    known_category = col("known_category")
    majority_class = indexer.labels[0]
    metrics_df = scored_df.filter(col("data_role") == TEST).agg(
        avg((known_category == col("predicted_category")).cast("int")).alias(
            "test_accuracy"
        ),
        avg((known_category == majority_class).cast("int")).alias("baseline_accuracy"),
    )
    metrics = metrics_df.first().asDict()
    log.info("sport categories: %s", metrics)
    return TrainingResult(scored_df, metrics, model_path)


def predict_categories(activities: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``predicted_category`` and its ``confidence``."""
    scored_df = PipelineModel.load(model_path).transform(
        activities.withColumns(_build_features())
    )
    confidence = array_max(vector_to_array(col("probability")))
    return scored_df.select(
        *activities.columns, "predicted_category", confidence.alias("confidence")
    )


def _build_features() -> dict[str, Column]:
    """Build the features, with -1 as a missing-value sentinel. Trees split on order, so outliers need no clipping."""
    values = {column: col(column).cast("double") for column in FEATURE_COLUMNS} | {
        "speed": try_divide("distance_m", "moving_time_s"),
        "steepness": try_divide("elevation_gain_m", "distance_m"),
        "moving_share": try_divide("moving_time_s", "elapsed_time_s"),
    }
    return {
        f"feature_{name}": when(F.abs(value) < math.inf, value).otherwise(-1.0)
        for name, value in values.items()
    }
