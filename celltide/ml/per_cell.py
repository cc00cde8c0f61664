"""Per-cell load forecasting for the next quarter hour.

Each cell gets its own ridge regression. Spark aggregates the normal equations per cell, so Python
only receives one small matrix per cell, regardless of the length of the history.
"""

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import DAY, QUARTER_HOUR, hour_angle, timestamp_literal
from celltide.operators.joins import join_dimension
from celltide.plans.history import (
    SLOT_LOAD,
    lag_slot_load,
    build_slot_series,
    slot_start,
)
from celltide.schemas import CELL

MIN_EXAMPLES = 672  # One week of quarter hours.
RIDGE_PENALTY = (
    0.01  # L2 penalty per weight, as a fraction of its feature's sum of squares.
)


def forecast_cells(
    history: DataFrame, forecast_from: datetime, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Fit a model per cell on the slots before ``forecast_from`` and predict the remaining slots.

    Cells with fewer than ``min_examples`` training examples get no model and no output rows.
    """
    previous_load = lag_slot_load(QUARTER_HOUR)
    features = _build_features(previous_load)
    examples = (
        build_slot_series(history)
        .select(
            CELL,
            slot_start(),
            F.col(SLOT_LOAD).alias("actual"),
            previous_load.alias("previous_load"),
            *(column.alias(name) for name, column in features.items()),
        )
        .where(F.isnotnull("previous_load"))
    )
    is_train = F.col("slot_start") < timestamp_literal(forecast_from)
    models = _fit(examples.where(is_train), list(features), min_examples)
    predicted_delta = sum(
        F.col("weights")[index] * F.col(name) for index, name in enumerate(features)
    )
    return join_dimension(
        examples.where(~is_train), models, [CELL], salt_by=None
    ).select(
        CELL,
        "slot_start",
        "actual",
        "previous_load",
        "train_examples",
        (F.col("previous_load") + predicted_delta).alias("predicted"),
    )


def _build_features(previous_load: Column) -> dict[str, Column]:
    """Build the features that predict the change in load: lag differences and time of day."""
    lag_seconds = {f"gap_{slots}": slots * QUARTER_HOUR for slots in (2, 3, 4)} | {
        "gap_day": DAY
    }
    lag_diffs = {
        name: F.coalesce(lag_slot_load(seconds) - previous_load, F.lit(0.0))
        for name, seconds in lag_seconds.items()
    }
    angle = hour_angle(slot_start())
    return lag_diffs | {"hour_sin": F.sin(angle), "hour_cos": F.cos(angle)}


def _fit(examples: DataFrame, feature_cols: list[str], min_examples: int) -> DataFrame:
    n_features = len(feature_cols)
    penalty = RIDGE_PENALTY

    # Nested so that it is pickled by value and executors do not need this package installed.
    @F.pandas_udf("array<double>")
    def solve(grams: pd.Series, moments: pd.Series) -> pd.Series:
        lhs = np.stack(grams).reshape(-1, n_features, n_features)
        lhs = lhs + np.eye(n_features) * (penalty * lhs + 1e-9)
        return pd.Series(
            list(np.linalg.solve(lhs, np.stack(moments)[..., None])[..., 0])
        )

    gram_sql = ", ".join(f"sum({a} * {b})" for a in feature_cols for b in feature_cols)
    moments_sql = ", ".join(
        f"sum({a} * (actual - previous_load))" for a in feature_cols
    )
    return (
        examples.groupBy(CELL)
        .agg(
            F.count("*").alias("train_examples"),
            F.expr(f"array({gram_sql}) AS gram"),
            F.expr(f"array({moments_sql}) AS moments"),
        )
        .where(F.col("train_examples") >= min_examples)
        .select(CELL, "train_examples", solve("gram", "moments").alias("weights"))
    )
