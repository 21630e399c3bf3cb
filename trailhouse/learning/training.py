"""Shared helpers for the supervised models: time-based train/test split, feature clipping and model persistence."""

import uuid
from datetime import date
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, isnan, least, lit, to_date, when

from trailhouse.sources.storage import Location

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


class TrainingResult(NamedTuple):
    """The scored rows, evaluation metrics on held-out data, and the model path if the model was saved."""

    rows: DataFrame
    quality: dict[str, float | None]
    model_path: str | None = None


def data_role(is_labelled: Column, test_start_date: date) -> Column:
    """Split labelled activities into train and test at ``test_start_date``, as a deployed model sees only later data."""
    role = when(to_date("start_date_time") >= lit(test_start_date), TEST).otherwise(
        TRAIN
    )
    return when(is_labelled, role).otherwise(UNLABELLED)


def clip_to_range(value: Column, low: float, high: float, missing: float) -> Column:
    """Clip ``value`` to ``[low, high]`` so that outliers cannot skew a model. Null and NaN become ``missing``."""
    clipped = least(greatest(value, lit(low)), lit(high))
    return when(value.isNull() | isnan(value), missing).otherwise(clipped)


def save_model(model: PipelineModel, models_dir: Location) -> str:
    """Save the model under a unique name, leaving earlier models in place, and return its path."""
    path = (models_dir / uuid.uuid4().hex).path
    model.save(path)
    return path
