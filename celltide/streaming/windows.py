"""Streaming queries that aggregate readings into windows and write each window when it closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celltide.plans.windows import (
    KPI_WATERMARK_DELAY,
    LIVE_WATERMARK_DELAY,
    kpi_windows,
    live_windows,
)
from celltide.schemas import KPI_WINDOWS, LIVE_WINDOWS
from celltide.sources.json_records import parse_json_records
from celltide.sources.tower_csv import parse_timestamped_readings
from celltide.streaming.ingest import start_tower_archive
from celltide.streaming.runner import StreamRunner, run_concurrently

ANOMALOUS_LOAD_THRESHOLD = 85.0


def start_live_windows(
    runner: StreamRunner,
    messages_df: DataFrame,
    watermark_delay: str = LIVE_WATERMARK_DELAY,
) -> StreamingQuery:
    """Append per-cell 15-minute sliding-window averages of the tower readings to the live table."""
    windows_df = live_windows(parse_timestamped_readings(messages_df), watermark_delay)
    return runner.append("live_windows", windows_df, LIVE_WINDOWS)


def start_kpi_windows(
    runner: StreamRunner,
    messages_df: DataFrame,
    watermark_delay: str = KPI_WATERMARK_DELAY,
) -> StreamingQuery:
    """Append the five-minute KPIs of the JSON feed to the KPI table, flagging saturated windows."""
    records_df = parse_json_records(messages_df)
    windows_df = kpi_windows(
        records_df, anomaly_above=ANOMALOUS_LOAD_THRESHOLD, lateness=watermark_delay
    )
    return runner.append(
        "kpi_windows", windows_df.withColumn("run_date", F.lit(None)), KPI_WINDOWS
    )


def run_speed_layer(
    runner: StreamRunner,
    messages_df: DataFrame,
    topology_df: DataFrame,
    watermark_delay: str = LIVE_WATERMARK_DELAY,
) -> None:
    """Run the tower archive and live window queries until both terminate or either fails.

    They are separate queries with their own checkpoints: the archive stores every reading, while
    the windowed aggregation drops readings that arrive behind the watermark.
    """
    run_concurrently(
        lambda: start_tower_archive(runner, messages_df, topology_df),
        lambda: start_live_windows(runner, messages_df, watermark_delay),
    )
