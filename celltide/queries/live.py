"""Batch queries over the live windows.

``windows_from`` names the source table for the windows; see :func:`.inputs.load_live_windows`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from celltide.jobs.maintenance import override_live_cell
from celltide.operators.layout import repartition_if_small
from celltide.plans import operations
from celltide.plans.feed_audits import audit_late_readings, audit_payload_layouts
from celltide.plans.windows import filter_finished_windows, live_windows
from celltide.queries.defaults import NOW, OPERATIONS_ZONE, STADIUM_CELL
from celltide.queries.inputs import load_live_windows, load_timestamped_readings
from celltide.schemas import (
    CALENDAR,
    HISTORY,
    LIVE_WINDOWS,
    SCORE_REQUESTS,
    TOPOLOGY,
    TOWER_MESSAGES,
)
from celltide.sources.tower_csv import parse_readings
from celltide.storage.warehouse import Warehouse, open_tables


def latest_live_windows(
    spark: SparkSession,
    source: str,
    now: datetime = NOW,
    zone: str = OPERATIONS_ZONE,
    windows_from: str = TOWER_MESSAGES.name,
) -> DataFrame:
    """Return the three latest live windows per cell, with the window start in local time."""
    windows_df = load_live_windows(open_tables(spark, source), windows_from)
    return operations.get_latest_windows(windows_df, now, zone)


def cell_live_status(
    spark: SparkSession,
    source: str,
    cell_id: str = STADIUM_CELL,
    now: datetime = NOW,
    windows_from: str = TOWER_MESSAGES.name,
) -> DataFrame:
    """Return one cell's three latest live windows with its venue and the venue's active event."""
    tables = open_tables(spark, source)
    windows_df = load_live_windows(tables, windows_from)
    return operations.get_cell_status(
        windows_df, tables.read(TOPOLOGY), tables.read(CALENDAR), cell_id, now
    )


def live_event_report(
    spark: SparkSession,
    source: str,
    now: datetime = NOW,
    windows_from: str = TOWER_MESSAGES.name,
) -> DataFrame:
    """Return the top five live windows by recency and load at venues with an active event."""
    tables = open_tables(spark, source)
    windows_df = load_live_windows(tables, windows_from)
    return operations.build_event_report(
        windows_df, tables.read(TOPOLOGY), tables.read(CALENDAR), now
    )


def request_context_lookup(
    spark: SparkSession, source: str, windows_from: str = TOWER_MESSAGES.name
) -> DataFrame:
    """Enrich each scoring request with its cell's latest window and active event at request time."""
    tables = open_tables(spark, source)
    requests_df = tables.read(SCORE_REQUESTS)
    windows_df = load_live_windows(tables, windows_from)
    return operations.enrich_requests(
        requests_df, windows_df, tables.read(TOPOLOGY), tables.read(CALENDAR)
    )


def live_windows_override(
    spark: SparkSession,
    source: str,
    now: datetime = NOW,
    cell_id: str = STADIUM_CELL,
    windows_from: str = TOWER_MESSAGES.name,
) -> DataFrame:
    """Replace one cell's windows with a synthetic spike and return the live windows table."""
    warehouse = Warehouse.scratch(spark)
    windows_df = load_live_windows(open_tables(spark, source), windows_from)
    warehouse.table(LIVE_WINDOWS).replace(filter_finished_windows(windows_df, now))
    override_live_cell(warehouse, cell_id, now)
    return warehouse.read(LIVE_WINDOWS).drop("readings", "window_date")


def rolling_windows_replay(spark: SparkSession, source: str) -> DataFrame:
    """Recompute the speed layer's sliding windows from the fact table."""
    history_df = open_tables(spark, source).read(HISTORY)
    return live_windows(history_df, size=history_df.count()).drop("window_date")


def late_reading_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report per cell the late readings that live windows drop with 1- and 10-minute watermarks."""
    return audit_late_readings(load_timestamped_readings(open_tables(spark, source)))


def tower_layout_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the payload layouts of tower readings and how each differs from the standard layout."""
    messages_df = repartition_if_small(open_tables(spark, source).read(TOWER_MESSAGES))
    return audit_payload_layouts(parse_readings(messages_df, keep=["layout"]))
