"""Estimate the average power of rides that had no power meter."""

import logging
from datetime import date

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from trailhouse.learning.training import (
    TEST,
    TRAIN,
    TrainingResult,
    data_role,
    save_model,
)
from trailhouse.plans.sports import VIRTUAL_RIDE
from trailhouse.sources.storage import Location

log = logging.getLogger(__name__)

# Values outside these bounds are sensor faults and are treated as missing. The ride is still used and scored.
MAX_SPEED_MS = 17.0
MAX_CLIMB_MS = 0.6
HEART_RATE_RANGE_BPM = (60.0, 210.0)

# Residuals above this threshold are penalized linearly rather than quadratically.
_HUBER_DELTA_W = 30.0
_MAX_ITERATIONS = 50


def train_power_model(
    staged_activities: DataFrame, test_start_date: date, models_dir: Location
) -> TrainingResult:
    """Train on unassisted rides with a power reading, save the model, and score all unassisted rides.

    A rider works against rolling resistance (speed), drag (speed cubed) and gravity (climb rate), so power is
    close to linear in those features. Huber loss makes the fit robust to outliers in the power readings.
    """
    is_ride = (
        col("sport_type").isin("Ride", VIRTUAL_RIDE)
        & (col("distance_m") > 0)
        & (col("moving_time_s") > 0)
    )
    power = col("avg_power")
    rides = staged_activities.filter(is_ride).withColumn(
        "data_role", data_role(power > 0, test_start_date)
    )
    train_df = rides.filter(col("data_role") == TRAIN)
    mean_power, median_power = train_df.agg(
        avg(power), percentile_approx(power, 0.5)
    ).first()
    if mean_power is None:
        return TrainingResult(
            rides.withColumn("estimated_power", lit(None).cast("double")), {}
        )

    model_path = save_model(_fit(train_df, median_power), models_dir)
    scored_df = estimate_power(rides, model_path)

    metrics_df = scored_df.filter(col("data_role") == TEST).agg(
        avg(F.abs(power - col("estimated_power"))).alias("test_error_w"),
        avg(F.abs(power - mean_power)).alias("baseline_error_w"),
    )
    metrics = metrics_df.first().asDict()
    log.info("ride power: %s", metrics)
    return TrainingResult(scored_df, metrics, model_path)


def estimate_power(rides: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``estimated_power`` in watts, which is never negative."""
    scored_df = PipelineModel.load(model_path).transform(
        rides.withColumns(_build_features())
    )
    return scored_df.select(
        *rides.columns, greatest("prediction", lit(0.0)).alias("estimated_power")
    )


def _fit(train_df: DataFrame, median_power: float) -> PipelineModel:
    """Fit a Huber regression by iteratively reweighted least squares (IRLS), stopping on convergence."""
    features = _build_features()
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LinearRegression(
            labelCol="avg_power", weightCol="weight", regParam=0.01, solver="normal"
        ),
    ]
    weight = _HUBER_DELTA_W / greatest(
        F.abs(col("avg_power") - col("prediction")), lit(_HUBER_DELTA_W)
    )
    examples = train_df.withColumns(features)
    scored_df = examples.withColumn("prediction", lit(median_power))
    coefs = 0
    for _ in range(_MAX_ITERATIONS):
        model = Pipeline(stages=stages).fit(
            scored_df.withColumn("weight", weight).drop("features", "prediction")
        )
        prev_coefs = coefs
        coefs = np.append(model.stages[-1].coefficients, model.stages[-1].intercept)
        if np.linalg.norm(coefs - prev_coefs) <= 0.01 * np.linalg.norm(coefs):
            return model
        scored_df = model.transform(examples)
    log.warning("ride power has not settled in %d passes", _MAX_ITERATIONS)
    return model


def _build_features() -> dict[str, Column]:
    """Build the features. Invalid readings become 0, with a missing indicator so the model can impute an average."""
    speed = try_divide("distance_m", "moving_time_s")
    climb_rate = try_divide("elevation_gain_m", "moving_time_s")
    heart_rate = col("avg_heart_rate")
    readings = {
        "speed": when(speed <= MAX_SPEED_MS, speed),
        "climb": when(climb_rate.between(0, MAX_CLIMB_MS), climb_rate),
        "heart_rate": when(heart_rate.between(*HEART_RATE_RANGE_BPM), heart_rate),
    }
    features = {
        **readings,
        **{f"no_{name}": reading.isNull() for name, reading in readings.items()},
        "drag": F.pow(readings["speed"], 3),
        "is_virtual": col("sport_type") == VIRTUAL_RIDE,
        "is_commute": col("is_commute"),
    }
    return {
        f"feature_{name}": zeroifnull(feature.cast("double"))
        for name, feature in features.items()
    }
