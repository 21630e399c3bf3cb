"""Score how closely each gear item resembles retired gear."""

import logging
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exp,
    lit,
    max_by,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from trailhouse.learning.training import TrainingResult, clip_to_range
from trailhouse.reports.gear import GEAR_KIND_BY_ID_PREFIX, gear_kind, terrain_per_gear
from trailhouse.session import run_concurrently
from trailhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

NUM_FOLDS = 3

# Features are clipped to these bounds so that a single faulty reading cannot skew the model.
MAX_ODOMETER_KM = 100_000.0
MAX_STEEPNESS = 0.3


def train_retirement_model(
    gear_snapshots: DataFrame, staged_activities: DataFrame
) -> TrainingResult:
    """Compute a ``score`` from 0 to 1 per gear item using logistic regression on its kind, mileage and terrain.

    Scores are out-of-fold predictions: each fold is scored by a model trained on the others, which avoids label
    leakage. The metric is ROC AUC, the fraction of (retired, active) pairs in which the retired item scores higher.
    """
    features_df = materialize(_build_gear_features(gear_snapshots, staged_activities))
    fold_labels = {
        (row.fold, row.is_retired)
        for row in features_df.select("fold", "is_retired").distinct().collect()
    }

    def fit_fold(fold: int) -> Column:
        train_labels = {
            label for other_fold, label in fold_labels if other_fold != fold
        }
        if len(train_labels) < 2:
            return lit(float(train_labels.pop()) if train_labels else 0.5)
        return _fit(features_df.filter(col("fold") != fold))

    fold_scores = run_concurrently(
        features_df.sparkSession,
        *[partial(fit_fold, fold) for fold in range(NUM_FOLDS)],
    )
    scored_df = features_df.select(
        "gear_id", "is_retired", array(*fold_scores)[col("fold")].alias("score")
    )

    metrics = {"ordered_pairs": None}
    if len({label for _, label in fold_labels}) == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        metrics["ordered_pairs"] = evaluator.evaluate(_with_label(scored_df))
    log.info("gear retirement: %s", metrics)
    return TrainingResult(scored_df, metrics)


def _fit(train_df: DataFrame) -> Column:
    """Fit a logistic regression on ``train_df`` and return its predicted probability as a column expression."""
    examples = _with_label(train_df).withColumn(
        "features", array_to_vector(col("terms"))
    )
    model = LogisticRegression(regParam=0.001, maxIter=500, tol=1e-3).fit(examples)
    if model.summary.totalIterations >= model.getMaxIter():
        log.warning(
            "gear retirement has not converged in %d iterations", model.getMaxIter()
        )
    margin = model.intercept + sum(
        col("terms")[index] * weight for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-margin))


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", col("is_retired").cast("double"))


def _build_gear_features(
    gear_snapshots: DataFrame, staged_activities: DataFrame
) -> DataFrame:
    """Return each gear item's label, fold and feature array (``terms``). Shoes and bikes get separate coefficients."""
    gear_df = gear_snapshots.groupBy("gear_id").agg(
        max_by("retired", "snapshot_at").eqNullSafe(True).alias("is_retired"),
        max_by("distance", when(col("distance") > 0, col("snapshot_at"))).alias(
            "odometer_m"
        ),
    )
    mileage = sqrt(
        clip_to_range(col("odometer_m") / 1000, 0.0, MAX_ODOMETER_KM, missing=0.0)
    )
    steepness = clip_to_range(col("steepness"), 0.0, MAX_STEEPNESS, missing=0.0)
    features = [
        when(gear_kind().eqNullSafe(kind), feature).otherwise(0.0)
        for kind in (*GEAR_KIND_BY_ID_PREFIX.values(), None)
        for feature in (lit(1.0), mileage, mileage * steepness)
    ]
    return gear_df.join(terrain_per_gear(staged_activities), "gear_id", "left").select(
        "gear_id",
        "is_retired",
        pmod(xxhash64("gear_id"), lit(NUM_FOLDS)).alias("fold"),
        array(*features).alias("terms"),
    )
