"""Orchestration of the nightly batch pipeline for a single date."""

import logging
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.jobs.events import ingest_event_day
from celltide.jobs.features import add_feature_day
from celltide.jobs.kpis import add_kpi_day
from celltide.plans.event_effects import NO_UPCOMING_EVENT
from celltide.plans.history import filter_by_collection_date
from celltide.plans.network import Network
from celltide.schemas import (
    CALENDAR,
    CELL,
    EVENT_FEATURES,
    EVENT_FEED,
    HISTORY,
    KPI_WINDOWS,
)
from celltide.session import run_concurrently
from celltide.sinks.messages import MessageSink
from celltide.storage.warehouse import TableSource, Warehouse

logger = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 30.0


def run_nightly_pipeline(
    source: TableSource,
    warehouse: Warehouse,
    day: date,
    sink: MessageSink,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> None:
    """Merge the day's events, then build its features and KPIs concurrently.

    Inputs are read from ``source``, which in production is ``warehouse`` itself. Each task
    overwrites its previous output for the date, so an interrupted run is safe to rerun.
    """

    def run_with_retries(task: Callable[..., None], *args: object) -> None:
        for retries_left in reversed(range(MAX_RETRIES + 1)):
            try:
                return task(*args)
            except Exception:
                if not retries_left:
                    raise
                logger.exception(
                    "A task for %s failed; %d retries left", day, retries_left
                )
                time.sleep(retry_delay_seconds)

    run_with_retries(ingest_event_day, source.read(EVENT_FEED), warehouse, day, sink)
    history_df = source.read(HISTORY)
    network = replace(Network.read(source), calendar=warehouse.read(CALENDAR))
    run_concurrently(
        warehouse.spark,
        [
            partial(
                run_with_retries, add_feature_day, history_df, network, warehouse, day
            ),
            partial(run_with_retries, add_kpi_day, history_df, warehouse, day),
        ],
    )


def summarize_nightly_run(warehouse: Warehouse, day: date) -> DataFrame:
    """Summarize the feature store and KPI rows written for ``day``, per cell."""
    hours_to_event = F.nullif("hours_to_next_event", F.lit(NO_UPCOMING_EVENT))
    feature_stats_df = (
        filter_by_collection_date(warehouse.read(EVENT_FEATURES), day)
        .groupBy(CELL)
        .agg(
            F.count("*").alias("feature_rows"),
            F.sum("active_event_flag").alias("event_rows"),
            F.sum("active_attendance").alias("attendance_total"),
            F.avg(hours_to_event).alias("mean_hours_to_next_event"),
            F.avg("neighbor_avg_prb_util_t1").alias("mean_neighbor_load"),
        )
    )
    kpi_stats_df = (
        warehouse.read_or_empty(KPI_WINDOWS)
        .filter(F.col("run_date") == day)
        .groupBy(CELL)
        .agg(
            F.count("*").alias("kpi_windows"),
            F.max("dl_prb_util_max").alias("peak_load"),
        )
    )
    count_columns = ["feature_rows", "event_rows", "attendance_total", "kpi_windows"]
    return feature_stats_df.join(kpi_stats_df, CELL, "full").fillna(0, count_columns)
