"""Shared helpers for the employee models: holdout split, features and model storage paths."""

from __future__ import annotations

import uuid

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, col, greatest, least, lit, ln, when

from staffledger.sources.warehouse import Warehouse

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether an employee is in the holdout set, which is scored but not trained on."""
    return col("employee_id") % HOLDOUT_MODULUS == 0


def build_feature_vector(*features: Column) -> Column:
    """Assemble the ``features`` vector column that MLlib expects."""
    return array_to_vector(array(*(value.cast("double") for value in features))).alias(
        "features"
    )


def log_salary() -> Column:
    """Return the log of a positive salary, else null, since pay differences are multiplicative."""
    return when(col("salary") > 0, ln("salary"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to ``[low, high]`` so that outliers can't dominate a fit."""
    return least(greatest(value, lit(low)), lit(high))


def new_model_folder(warehouse: Warehouse, name: str) -> str:
    """Return a unique directory path for a training run. It is recorded with the run's metrics."""
    return f"{warehouse.path}/models/{name}-{uuid.uuid4().hex}"
