"""Naive persistence baselines for benchmarking models, using a lagged load as the prediction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import MINUTE
from celltide.functions.radio import SATURATED_LOAD
from celltide.operators.layout import create_literal_df
from celltide.operators.metrics import (
    mean_absolute_error,
    mean_percentage_error,
    roc_auc,
)
from celltide.plans.features import LAG_ROWS, with_load_history
from celltide.plans.history import (
    SLOT_LOAD,
    select_columns_through,
    exclude_outages,
    lag_slot_load,
    build_slot_series,
)
from celltide.schemas import INT, LOAD, columns

LEAD_MINUTES = (15, 60, 120, 1440)


def compute_naive_forecast_errors(
    history: DataFrame, lags: Sequence[int] = LAG_ROWS
) -> DataFrame:
    """Return MAPE and MAE per market and lag (in rows), using the lagged load as the forecast."""
    lagged_df = with_load_history(
        select_columns_through(exclude_outages(history), LOAD), lags, rolling={}
    )
    actual, forecast = F.col(LOAD), F.col("forecast")
    forecast_by_lag = F.create_map(
        *(arg for lag in lags for arg in (F.lit(lag), f"prb_lag_{lag}"))
    )
    return (
        lagged_df.select(
            "market", LOAD, F.explode(forecast_by_lag).alias("lag_rows", "forecast")
        )
        .filter(forecast.isNotNull() & (actual != 0))
        .groupBy("market", "lag_rows")
        .agg(
            F.count("*").alias("scored_rows"),
            mean_percentage_error(actual, forecast).alias("mape"),
            mean_absolute_error(actual, forecast).alias("mae"),
        )
    )


def compute_early_warning_auc(
    history: DataFrame, leads: Sequence[int] = LEAD_MINUTES
) -> DataFrame:
    """Return the ROC AUC of lagged load as a predictor of saturation, per lead time in minutes."""
    scores = {f"score_{lead}": lag_slot_load(lead * MINUTE) for lead in leads}
    score_by_lead = F.create_map(
        *(arg for lead in leads for arg in (F.lit(lead), f"score_{lead}"))
    )
    examples = (
        build_slot_series(history)
        .withColumns(scores)
        .select(SLOT_LOAD, F.explode(score_by_lead).alias("lead_minutes", "score"))
        .filter(F.isnotnull("score"))
    )
    auc_df = roc_auc(
        examples, "lead_minutes", "score", F.col(SLOT_LOAD) >= SATURATED_LOAD
    )
    lead_rows = [{"lead_minutes": lead} for lead in leads]
    leads_df = create_literal_df(
        history.sparkSession, columns(lead_minutes=INT), lead_rows
    )
    return leads_df.join(auc_df, "lead_minutes", "left").fillna(
        0, ["positives", "negatives"]
    )
