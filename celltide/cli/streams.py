"""CLI commands for streaming jobs. ``messages`` is a Kafka topic or a folder, see ``endpoints``."""

from datetime import date

from pyspark.sql import DataFrame

from celltide.cli.endpoints import create_event_sink, read_message_stream
from celltide.plans.windows import KPI_WATERMARK_DELAY, LIVE_WATERMARK_DELAY
from celltide.schemas import CALENDAR, EVENT_FEED, TOPOLOGY
from celltide.sources.counter_xml import read_counter_folder
from celltide.sources.streams import read_parquet_stream
from celltide.streaming import alerts, day_close, events, ingest, scoring, windows
from celltide.streaming.runner import StreamRunner, await_all


def json_ingest(runner: StreamRunner, messages: str) -> None:
    """Append JSON measurements to the fact table, and malformed messages to the rejects table."""
    await_all(ingest.start_json_ingest(runner, _read_source(runner, messages)))


def speed_layer(
    runner: StreamRunner, messages: str, lateness: str = LIVE_WATERMARK_DELAY
) -> None:
    """Archive tower readings in the fact table and maintain the live windows."""
    topology = runner.warehouse.read(TOPOLOGY)
    windows.run_speed_layer(runner, _read_source(runner, messages), topology, lateness)


def tower_rejects(runner: StreamRunner, messages: str) -> None:
    """Store the tower messages and lines that cannot be parsed."""
    await_all(ingest.start_tower_rejects(runner, _read_source(runner, messages)))


def distinct_readings(
    runner: StreamRunner, messages: str, horizon: str = ingest.DEDUP_WATERMARK_DELAY
) -> None:
    """Deduplicate redelivered tower readings and store the result."""
    await_all(
        ingest.start_reading_dedup(runner, _read_source(runner, messages), horizon)
    )


def kpi_windows(
    runner: StreamRunner, messages: str, lateness: str = KPI_WATERMARK_DELAY
) -> None:
    """Append five-minute KPIs of the JSON feed to the KPI table as their windows close."""
    await_all(
        windows.start_kpi_windows(runner, _read_source(runner, messages), lateness)
    )


def uplink_alerts(
    runner: StreamRunner,
    messages: str,
    raise_at: float = alerts.ALERT_RAISE_THRESHOLD,
    clear_at: float = alerts.ALERT_CLEAR_THRESHOLD,
    lateness_seconds: int = 0,
) -> None:
    """Record when a cell's uplink alert is raised and when it clears."""
    source = _read_source(runner, messages)
    await_all(
        alerts.start_uplink_alerts(runner, source, raise_at, clear_at, lateness_seconds)
    )


def event_load(
    runner: StreamRunner, messages: str, lateness: str = KPI_WATERMARK_DELAY
) -> None:
    """Maintain five-minute load metrics for each active event."""
    tables = map(runner.warehouse.read, (TOPOLOGY, CALENDAR))
    await_all(
        events.start_event_load(
            runner, _read_source(runner, messages), *tables, lateness
        )
    )


def meltdown_scoring(
    runner: StreamRunner, messages: str, lateness: str = LIVE_WATERMARK_DELAY
) -> None:
    """Score each live window with the saved meltdown model as it closes."""
    source = _read_source(runner, messages)
    await_all(
        scoring.start_meltdown_scoring(runner, source, runner.warehouse, lateness)
    )


def calendar_updates(runner: StreamRunner, folder: str) -> None:
    """Merge Parquet batches of the event feed into the calendar as they land in a folder."""
    feed = read_parquet_stream(runner.warehouse.spark, folder, EVENT_FEED.schema)
    await_all(events.start_calendar_updates(runner, feed))


def counter_files(runner: StreamRunner, folder: str) -> None:
    """Curate each XML counter file once as it lands under a folder."""
    files = read_counter_folder(runner.warehouse.spark, folder, streaming=True)
    await_all(ingest.start_counter_load(runner, files, runner.warehouse.read(TOPOLOGY)))


def close_day(
    runner: StreamRunner,
    records: str,
    readings: str,
    day: date,
    publish_to: str | None = None,
) -> None:
    """Drain JSON records and tower readings into the fact table, then run the nightly pipeline."""
    feeds = _read_source(runner, records), _read_source(runner, readings)
    day_close.close_day(
        runner, *feeds, day, create_event_sink(runner.warehouse, publish_to)
    )


def _read_source(runner: StreamRunner, address: str) -> DataFrame:
    return read_message_stream(runner.warehouse.spark, address)


COMMANDS = (
    json_ingest,
    speed_layer,
    tower_rejects,
    distinct_readings,
    kpi_windows,
    uplink_alerts,
    event_load,
    meltdown_scoring,
    calendar_updates,
    counter_files,
    close_day,
)
