"""Streaming queries that replay recorded input until all of it has been processed."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from celltide.jobs.events import OUTBOX_FOLDER
from celltide.plans.windows import ROLLING_MEANS, live_windows
from celltide.queries.defaults import (
    COUNTER_RESTART_TIME,
    STREAMED_DATE,
    TOWER_RESTART_TIME,
)
from celltide.queries.inputs import copy_to_scratch_warehouse
from celltide.schemas import (
    ALERT_TRANSITIONS,
    CALENDAR,
    CELL,
    COUNTER_FILES,
    COLLECTION_DATE,
    DISTINCT_READINGS,
    EVENT_FEED,
    EVENT_LOAD,
    FILE_LEDGER,
    HISTORY,
    JSON_MESSAGES,
    KPI_WINDOWS,
    LIVE_WINDOWS,
    NEIGHBORS,
    REJECTS,
    TOPOLOGY,
    TOWER_MESSAGES,
)
from celltide.sinks.messages import folder_sink
from celltide.storage.warehouse import Warehouse, open_tables
from celltide.streaming import alerts, events, ingest, windows
from celltide.streaming.day_close import close_day, build_day_summary
from celltide.streaming.replay import replay_as_stream, replay_with_pause
from celltide.streaming.runner import StreamRunner, await_all


def json_stream_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the JSON message stream and return the resulting fact rows."""
    tables, runner = _setup(spark, source)
    await_all(ingest.start_json_ingest(runner, replay_as_stream(tables, JSON_MESSAGES)))
    return runner.warehouse.read(HISTORY).drop("load_ts")


def tower_stream_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the tower reading stream and return the enriched, flagged fact rows."""
    tables, runner = _setup(spark, source)
    await_all(
        ingest.start_tower_archive(
            runner, replay_as_stream(tables, TOWER_MESSAGES), tables.read(TOPOLOGY)
        )
    )
    return runner.warehouse.read(HISTORY).drop("load_ts")


def tower_stream_rolling_windows(spark: SparkSession, source: str) -> DataFrame:
    """Return the finalized 15-minute sliding windows from the tower reading stream."""
    tables, runner = _setup(spark, source)
    await_all(
        windows.start_live_windows(runner, replay_as_stream(tables, TOWER_MESSAGES))
    )
    return runner.warehouse.read(LIVE_WINDOWS).drop("readings", "window_date")


def speed_layer_restart(
    spark: SparkSession, source: str, pause: datetime = TOWER_RESTART_TIME
) -> DataFrame:
    """Compare streamed and archived reading counts per finalized window after a restart.

    The speed layer is stopped and restarted at ``pause``.
    """
    tables, runner = _setup(spark, source)
    for message_stream in replay_with_pause(tables.read(TOWER_MESSAGES), pause):
        windows.run_speed_layer(runner, message_stream, tables.read(TOPOLOGY))
    join_keys = [CELL, "window_start", "window_end"]
    finalized_df = runner.warehouse.read(LIVE_WINDOWS)
    archived_df = live_windows(runner.warehouse.read(HISTORY))
    return finalized_df.selectExpr(
        *join_keys, *ROLLING_MEANS, "readings AS counted_readings"
    ).join(
        archived_df.selectExpr(*join_keys, "readings AS archived_readings"),
        join_keys,
        "left",
    )


def stream_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Return unparseable records from both ingest streams, with their source and reject reason."""
    tables, runner = _setup(spark, source)
    await_all(
        ingest.start_json_rejects(runner, replay_as_stream(tables, JSON_MESSAGES)),
        ingest.start_tower_rejects(runner, replay_as_stream(tables, TOWER_MESSAGES)),
    )
    return runner.warehouse.read(REJECTS)


def stream_dedup_readings(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the tower reading stream and return the distinct readings."""
    tables, runner = _setup(spark, source)
    await_all(
        ingest.start_reading_dedup(runner, replay_as_stream(tables, TOWER_MESSAGES))
    )
    return runner.warehouse.read(DISTINCT_READINGS).drop(COLLECTION_DATE)


def stream_kpi_windows(spark: SparkSession, source: str) -> DataFrame:
    """Return the finalized five-minute KPI windows from the JSON message stream."""
    tables, runner = _setup(spark, source)
    await_all(
        windows.start_kpi_windows(runner, replay_as_stream(tables, JSON_MESSAGES))
    )
    return runner.warehouse.read(KPI_WINDOWS).drop("window_date", "run_date")


def stream_alert_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return each cell's uplink alert and recovery state transitions."""
    tables, runner = _setup(spark, source)
    await_all(
        alerts.start_uplink_alerts(runner, replay_as_stream(tables, TOWER_MESSAGES))
    )
    return runner.warehouse.read(ALERT_TRANSITIONS)


def stream_event_load(spark: SparkSession, source: str) -> DataFrame:
    """Return five-minute load metrics per active event, updated incrementally by the stream."""
    tables, runner = _setup(spark, source)
    message_stream = replay_as_stream(tables, TOWER_MESSAGES)
    await_all(
        events.start_event_load(
            runner, message_stream, tables.read(TOPOLOGY), tables.read(CALENDAR)
        )
    )
    return runner.warehouse.read(EVENT_LOAD).drop("window_hour")


def events_stream_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert all daily batches of the event feed and return the updated calendar."""
    tables = open_tables(spark, source)
    runner = StreamRunner(copy_to_scratch_warehouse(tables, CALENDAR), drain=True)
    await_all(
        events.start_calendar_updates(runner, replay_as_stream(tables, EVENT_FEED))
    )
    return runner.warehouse.read(CALENDAR)


def counter_files_incremental_load(
    spark: SparkSession, source: str, pause: datetime = COUNTER_RESTART_TIME
) -> DataFrame:
    """Load counter files incrementally, restarting at ``pause``, and return the file ledger."""
    tables, runner = _setup(spark, source)
    for file_stream in replay_with_pause(tables.read(COUNTER_FILES), pause):
        await_all(ingest.start_counter_load(runner, file_stream, tables.read(TOPOLOGY)))
    return runner.warehouse.read(FILE_LEDGER)


def streamed_day_close(
    spark: SparkSession, source: str, day: date = STREAMED_DATE
) -> DataFrame:
    """Run both ingest streams and the nightly batch, then summarize the shared tables per cell."""
    tables = open_tables(spark, source)
    warehouse = copy_to_scratch_warehouse(
        tables, HISTORY, TOPOLOGY, NEIGHBORS, CALENDAR, EVENT_FEED
    )
    input_streams = replay_as_stream(tables, JSON_MESSAGES), replay_as_stream(
        tables, TOWER_MESSAGES
    )
    close_day(
        StreamRunner(warehouse),
        *input_streams,
        day,
        folder_sink(warehouse.path(OUTBOX_FOLDER))
    )
    return build_day_summary(warehouse, day)


def _setup(spark: SparkSession, source: str) -> tuple[Warehouse, StreamRunner]:
    return open_tables(spark, source), StreamRunner(
        Warehouse.scratch(spark), drain=True
    )
