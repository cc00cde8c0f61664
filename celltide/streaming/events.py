"""Streaming jobs for venue events: live network load metrics and calendar updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celltide.functions.clock import format_iso_timestamp
from celltide.jobs.events import merge_into_calendar
from celltide.operators.layout import cached
from celltide.plans.calendar import EVENT_ID, event_intervals, cast_event_feed
from celltide.plans.network import with_venue
from celltide.plans.windows import (
    KPI_WATERMARK_DELAY,
    KPI_WINDOW,
    aggregate_windows,
    assign_windows,
)
from celltide.schemas import DEVICES, EVENT_LOAD, COLLECTION_TIMESTAMP, UPLINK
from celltide.sources.tower_csv import parse_timestamped_readings
from celltide.streaming.runner import MicroBatch, StreamRunner


def start_event_load(
    runner: StreamRunner,
    messages_df: DataFrame,
    topology_df: DataFrame,
    calendar_df: DataFrame,
    watermark_delay: str = KPI_WATERMARK_DELAY,
) -> StreamingQuery:
    """Upsert one row of load metrics per active event and five-minute window.

    Every micro-batch that contributes to a window updates its row, without waiting for it to close.
    """
    intervals = event_intervals(
        calendar_df.filter(F.isnotnull(EVENT_ID))
    ).without_overlaps(EVENT_ID)
    event_readings_df = intervals.pairs(
        with_venue(parse_timestamped_readings(messages_df), topology_df),
        COLLECTION_TIMESTAMP,
    )
    metrics_df = aggregate_windows(
        assign_windows(event_readings_df, KPI_WINDOW, None, watermark_delay),
        [EVENT_ID],
        readings=F.count("*"),
        mean_uplink=F.avg(UPLINK),
        peak_uplink=F.max(UPLINK),
        peak_devices=F.max(DEVICES),
    )
    table = runner.warehouse.table(EVENT_LOAD).create()

    def process_batch(batch: MicroBatch) -> None:
        window_hour = F.substring_index(
            format_iso_timestamp(F.col("window_start")), ":", 1
        )
        with cached(batch.rows.withColumn("window_hour", window_hour)) as updates_df:
            table.upsert(updates_df, ["window_hour", EVENT_ID, "window_start"])

    return runner.start("event_load", metrics_df, process_batch, mode="update")


def start_calendar_updates(runner: StreamRunner, feed_df: DataFrame) -> StreamingQuery:
    """Merge the daily batches of the event feed into the calendar as they arrive, oldest first.

    Each daily batch must arrive atomically. The merge is idempotent, so an interrupted
    micro-batch is simply retried on restart.
    """
    return runner.start(
        "calendar_updates",
        cast_event_feed(feed_df),
        lambda batch: merge_into_calendar(batch.rows, runner.warehouse),
    )
