"""Nightly KPI aggregation job for the dashboard."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.plans.history import filter_by_collection_date
from celltide.plans.windows import KPI_WINDOW, kpi_windows
from celltide.schemas import KPI_WINDOWS
from celltide.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def add_kpi_day(
    history: DataFrame,
    warehouse: Warehouse,
    day: date,
    window_seconds: int = KPI_WINDOW,
    anomaly_above: float | None = None,
) -> None:
    """Write the KPI windows for collection date ``day``, overwriting any earlier run for it."""
    day_df = filter_by_collection_date(history, day)
    if day_df.isEmpty():
        logger.warning(
            "No measurements are filed under %s; no KPI windows written", day
        )
        return
    kpi_df = kpi_windows(day_df, window_seconds, anomaly_above).withColumn(
        "run_date", F.lit(day)
    )
    warehouse.table(KPI_WINDOWS).create().overwrite_partitions(
        F.col("run_date") == day, kpi_df
    )
