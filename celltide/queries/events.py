"""Queries for loading and updating the event calendar and measuring event impact on the network."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.jobs.events import (
    OUTBOX_FOLDER,
    Drill,
    ingest_event_day,
    insert_test_event,
    publish_feed,
)
from celltide.jobs.loads import load_calendar
from celltide.plans import calendar, event_effects
from celltide.queries.defaults import NOW, RUN_DATE
from celltide.queries.inputs import copy_to_scratch_warehouse
from celltide.schemas import CALENDAR, EVENT_FEED, EXPORT_FILES, HISTORY, TOPOLOGY
from celltide.sinks.messages import JSON_OPTIONS, folder_sink, read_sent_messages
from celltide.sources.files import filter_by_folders
from celltide.storage.warehouse import Warehouse, open_tables


def load_events(spark: SparkSession, source: str) -> DataFrame:
    """Load the typed event calendar from its JSON exports."""
    warehouse = Warehouse.scratch(spark)
    load_calendar(
        filter_by_folders(open_tables(spark, source).read(EXPORT_FILES), "events"),
        warehouse,
    )
    return warehouse.read(CALENDAR)


def events_daily_upsert(
    spark: SparkSession, source: str, day: date = RUN_DATE
) -> DataFrame:
    """Archive, publish and upsert one day's event batch, and return the updated calendar."""
    tables = open_tables(spark, source)
    warehouse = copy_to_scratch_warehouse(tables, CALENDAR)
    outbox_sink = folder_sink(warehouse.path(OUTBOX_FOLDER))
    ingest_event_day(tables.read(EVENT_FEED), warehouse, day, outbox_sink)
    return warehouse.read(CALENDAR)


def events_publish_messages(spark: SparkSession, source: str) -> DataFrame:
    """Publish each feed row and return the consumer-parsed message with its archive folder."""
    warehouse = Warehouse.scratch(spark)
    outbox_path = warehouse.path(OUTBOX_FOLDER)
    publish_feed(
        open_tables(spark, source).read(EVENT_FEED), warehouse, folder_sink(outbox_path)
    )
    parsed_event = F.from_json("message", CALENDAR.schema, JSON_OPTIONS)
    archive_folder = F.translate("batch", "-", "/").alias("archive_folder")
    messages_df = read_sent_messages(spark, outbox_path).withColumn(
        "event", parsed_event
    )
    return messages_df.select(archive_folder, "event.*", "message")


def inject_event(
    spark: SparkSession, source: str, now: datetime = NOW, drill: Drill | None = None
) -> DataFrame:
    """Insert a drill event that is active at ``now`` and return the updated calendar."""
    warehouse = copy_to_scratch_warehouse(open_tables(spark, source), CALENDAR)
    insert_test_event(warehouse, drill or Drill(), now)
    return warehouse.read(CALENDAR)


def event_category_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the event count, mean attendance and mean surge per category."""
    return calendar.profile_event_categories(open_tables(spark, source).read(CALENDAR))


def active_events_now(
    spark: SparkSession, source: str, now: datetime = NOW
) -> DataFrame:
    """Return the events active at ``now`` with the number of cells serving each venue."""
    tables = open_tables(spark, source)
    return calendar.summarize_active_events(
        tables.read(CALENDAR), tables.read(TOPOLOGY), now
    )


def overlapping_events(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of events that overlap in time at the same venue."""
    return calendar.find_overlapping_bookings(open_tables(spark, source).read(CALENDAR))


def zero_surge_probe(spark: SparkSession, source: str) -> DataFrame:
    """Find feature rows with an invalid surge multiplier of zero, along with the source event."""
    return event_effects.find_zero_surge_rows(*_read_event_inputs(spark, source))


def event_load_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare each event's estimated surge with the observed surge over the previous day's load."""
    return event_effects.compute_load_impact(*_read_event_inputs(spark, source))


def event_aligned_load_profile(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate venue traffic by event category and hour offset from the event start."""
    return event_effects.build_aligned_load_profile(*_read_event_inputs(spark, source))


def _read_event_inputs(spark: SparkSession, source: str) -> list[DataFrame]:
    tables = open_tables(spark, source)
    return [tables.read(HISTORY), tables.read(TOPOLOGY), tables.read(CALENDAR)]
