"""End-of-day processing, from the message streams through to the nightly tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.jobs.nightly import run_nightly_pipeline
from celltide.plans.history import filter_by_collection_date
from celltide.schemas import (
    CELL,
    COLLECTION_DATE,
    EVENT_FEATURES,
    HISTORY,
    KPI_WINDOWS,
    TOPOLOGY,
)
from celltide.sinks.messages import MessageSink
from celltide.storage.warehouse import Warehouse
from celltide.streaming.ingest import start_json_ingest, start_tower_archive
from celltide.streaming.runner import StreamRunner, run_concurrently


def close_day(
    runner: StreamRunner,
    json_messages_df: DataFrame,
    tower_messages_df: DataFrame,
    run_date: date,
    sink: MessageSink,
) -> None:
    """Drain the JSON and tower streams into the fact table, then run the nightly pipeline."""
    runner, warehouse = replace(runner, drain=True), runner.warehouse
    run_concurrently(
        lambda: start_json_ingest(runner, json_messages_df),
        lambda: start_tower_archive(
            runner, tower_messages_df, warehouse.read(TOPOLOGY)
        ),
    )
    run_nightly_pipeline(warehouse, warehouse, run_date, sink)


def build_day_summary(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return per-cell fact row counts with the nightly feature and KPI statistics for ``run_date``."""
    facts_by_cell = warehouse.read(HISTORY).groupBy(CELL)
    features_by_cell = filter_by_collection_date(
        warehouse.read(EVENT_FEATURES), run_date
    ).groupBy(CELL)
    kpis_by_cell = (
        warehouse.read_or_empty(KPI_WINDOWS)
        .filter(F.col("run_date") == run_date)
        .groupBy(CELL)
    )
    fact_stats_df = facts_by_cell.agg(
        F.count("*").alias("curated_rows"),
        F.count_if(F.col(COLLECTION_DATE) == run_date).alias("day_rows"),
    )
    feature_stats_df = features_by_cell.agg(
        F.count("*").alias("feature_rows"),
        F.sum("active_event_flag").alias("event_rows"),
        F.avg("prb_lag_1").alias("mean_lag_1"),
        F.avg("prb_lag_672").alias("mean_lag_672"),
        F.avg("prb_roll_mean_24hr").alias("mean_roll_24hr"),
        F.avg("neighbor_avg_prb_util_t1").alias("mean_neighbor_load"),
    )
    kpi_stats_df = kpis_by_cell.agg(
        F.count("*").alias("kpi_windows"), F.max("dl_prb_util_max").alias("peak_load")
    )
    summary_df = fact_stats_df.join(feature_stats_df, CELL, "left").join(
        kpi_stats_df, CELL, "left"
    )
    return summary_df.fillna(0, ["feature_rows", "event_rows", "kpi_windows"])
