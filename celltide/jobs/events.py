"""Upsert new and updated events into the calendar and publish them downstream."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.operators.layout import create_literal_df
from celltide.plans.calendar import (
    EVENT_END,
    EVENT_ID,
    FEED_DATE,
    EVENT_START,
    merge_batches,
    validate_batches,
    cast_event_feed,
)
from celltide.schemas import CALENDAR, REJECTED_EVENTS
from celltide.sinks.messages import (
    MessageSink,
    archive_day,
    archive_days,
    to_json_messages,
)
from celltide.storage.scratch import materialize_and_measure
from celltide.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

ARCHIVE_FOLDER = "event_archive"
OUTBOX_FOLDER = "event_messages"


@dataclass(frozen=True)
class Drill:
    """A large synthetic event for testing live reports and alerts."""

    event_id: str = "DRILL-01"
    venue_id: str = "VEN0001"
    event_name: str = "Readiness drill"
    event_category: str = "Concert"
    expected_attendance: int = 55_000
    surge_multiplier_estimate: float = 2.5
    running_for: timedelta = timedelta(hours=1)
    remaining: timedelta = timedelta(hours=3)


def ingest_event_day(
    feed: DataFrame, warehouse: Warehouse, day: date, sink: MessageSink
) -> None:
    """Cast, archive and publish one day's event batch, then merge it into the calendar."""
    batch = get_typed_batch(feed, day)
    publish_batch(batch, warehouse, day, sink)
    merge_into_calendar(batch, warehouse)


def publish_feed(feed: DataFrame, warehouse: Warehouse, sink: MessageSink) -> None:
    """Archive and publish all feed batches in two writes, regardless of the number of dates."""
    events = cast_event_feed(feed).select(*CALENDAR.schema.names, FEED_DATE)
    archive_days(events, warehouse.path(ARCHIVE_FOLDER), FEED_DATE, warehouse.database)
    # Partition by event id so that one task publishes all versions of an event, oldest first.
    partition_key = F.coalesce(EVENT_ID, F.xxhash64(*events.columns).cast("string"))
    sorted_df = events.repartition(partition_key).sortWithinPartitions(FEED_DATE)
    sink(to_json_messages(sorted_df, FEED_DATE), F.col(FEED_DATE).cast("string"))


def insert_test_event(warehouse: Warehouse, drill: Drill, now: datetime) -> None:
    """Append the drill to the calendar as an event that is active at ``now``."""
    row = {
        **vars(drill),
        EVENT_START: now - drill.running_for,
        EVENT_END: now + drill.remaining,
    }
    warehouse.table(CALENDAR).append(
        create_literal_df(warehouse.spark, CALENDAR.schema, [row])
    )


def get_typed_batch(feed: DataFrame, day: date) -> DataFrame:
    return cast_event_feed(feed.filter(F.col(FEED_DATE) == day))


def publish_batch(
    batch: DataFrame, warehouse: Warehouse, day: date, sink: MessageSink
) -> None:
    """Archive the batch under its date and send one JSON message per row."""
    events = batch.select(CALENDAR.schema.names)
    archive_day(events, warehouse.path(ARCHIVE_FOLDER), day)
    sink(to_json_messages(events), day.isoformat())


def merge_into_calendar(typed_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert typed batches by event id. Rejected rows are written to ``refused_events``."""
    validated_df, metrics = materialize_and_measure(
        validate_batches(typed_df),
        "batches",
        days=F.collect_set(FEED_DATE),
        refused=F.count("refusal"),
    )
    rejects_table = warehouse.table(REJECTED_EVENTS).create()
    rejected_df = validated_df.filter(F.isnotnull("refusal"))
    rejects_table.overwrite_partitions(F.col(FEED_DATE).isin(metrics.days), rejected_df)
    if metrics.refused:
        logger.warning(
            "Refused %d event rows, listed in %s", metrics.refused, rejects_table.name
        )
    calendar = warehouse.table(CALENDAR).create()
    calendar.replace(merge_batches(calendar.read(), validated_df))
