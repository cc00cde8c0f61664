"""Merge feed updates into the venue event calendar and build calendar reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import timestamp_literal
from celltide.functions.numeric import finite_or_null
from celltide.functions.parsing import read_text
from celltide.operators.intervals import Intervals
from celltide.operators.joins import join_dimension
from celltide.operators.merge import upsert_rows
from celltide.operators.quality import all_not_null, first_failed_rule
from celltide.plans.network import VENUE_ID
from celltide.schemas import FLOAT, INT, TIMESTAMP

EVENT_ID = "event_id"
EVENT_START = "event_start_ts"
EVENT_END = "event_end_ts"
ATTENDANCE = "expected_attendance"
SURGE_MULTIPLIER = "surge_multiplier_estimate"
FEED_DATE = "feed_date"

# Columns an upsert may update. Venue, name and category keep their originally inserted values.
UPDATABLE_COLUMNS = (ATTENDANCE, EVENT_START, EVENT_END, SURGE_MULTIPLIER)


def event_intervals(events: DataFrame) -> Intervals:
    return Intervals(events, VENUE_ID, EVENT_START, EVENT_END)


def cast_event_feed(feed: DataFrame) -> DataFrame:
    """Cast feed rows to the calendar schema; unparseable and overflowing values become null."""
    return feed.withColumns(
        {
            ATTENDANCE: F.col(ATTENDANCE).try_cast(INT),
            EVENT_START: read_text(F.col(EVENT_START), TIMESTAMP),
            EVENT_END: read_text(F.col(EVENT_END), TIMESTAMP),
            SURGE_MULTIPLIER: finite_or_null(F.col(SURGE_MULTIPLIER).cast(FLOAT)),
        }
    )


def validate_batches(typed_feed: DataFrame) -> DataFrame:
    """Deduplicate each typed batch and add a ``refusal`` reason to rows that cannot be merged.

    If a batch contains conflicting rows for an event, all of those rows are rejected.
    """
    deduplicated = typed_feed.distinct()
    key_cols = [FEED_DATE, EVENT_ID]
    version_counts = deduplicated.groupBy(key_cols).agg(F.count("*").alias("versions"))
    conflicts = version_counts.filter(F.col("versions") > 1)
    rejection_reason = first_failed_rule(
        {"no_event_id": F.isnull(EVENT_ID), "conflicting_rows": F.isnotnull("versions")}
    )
    return (
        deduplicated.join(conflicts, key_cols, "left")
        .withColumn("refusal", rejection_reason)
        .drop("versions")
    )


def merge_batches(calendar: DataFrame, validated_feed: DataFrame) -> DataFrame:
    """Upsert the valid rows of each batch into the calendar, oldest batch first.

    An event's first row inserts it and later rows update it. The rows can therefore be reduced to
    one change per event, so a backlog of any size needs only a single pass over the calendar.
    """
    agg_funcs = {
        name: F.max_by if name in UPDATABLE_COLUMNS else F.min_by
        for name in calendar.columns
    }
    changes = (
        validated_feed.filter(F.isnull("refusal"))
        .groupBy(EVENT_ID)
        .agg(
            *(
                agg_funcs[name](name, FEED_DATE).alias(name)
                for name in agg_funcs
                if name != EVENT_ID
            )
        )
    )
    return upsert_rows(calendar, changes, EVENT_ID, UPDATABLE_COLUMNS)


def filter_active_events(calendar: DataFrame, now: datetime) -> DataFrame:
    """Return the events that are active at ``now``, with start and end both inclusive."""
    return calendar.filter(
        timestamp_literal(now).between(F.col(EVENT_START), F.col(EVENT_END))
    )


def summarize_active_events(
    calendar: DataFrame, topology: DataFrame, now: datetime
) -> DataFrame:
    """Return each active event with the number of cells that serve its venue."""
    cell_counts = topology.groupBy(F.col("special_venue_id").alias(VENUE_ID)).count()
    events = join_dimension(
        filter_active_events(calendar, now),
        cell_counts,
        [VENUE_ID],
        "left",
        salt_by=EVENT_ID,
    )
    serving_cells = F.coalesce("count", F.lit(0)).alias("serving_cells")
    return events.select(
        EVENT_ID, VENUE_ID, "event_name", EVENT_START, EVENT_END, serving_cells
    )


def profile_event_categories(calendar: DataFrame) -> DataFrame:
    return calendar.groupBy("event_category").agg(
        F.count("*").alias("n_events"),
        F.avg(ATTENDANCE).alias("avg_attendance"),
        F.avg(SURGE_MULTIPLIER).alias("avg_surge"),
    )


def get_valid_bookings(calendar: DataFrame) -> DataFrame:
    """Return each event's distinct, valid venue bookings with their ``estimated_surge``."""
    key_cols = [EVENT_ID, VENUE_ID, EVENT_START, EVENT_END]
    valid_events = calendar.filter(
        all_not_null(*key_cols) & (F.col(EVENT_START) <= F.col(EVENT_END))
    )
    return valid_events.groupBy(key_cols).agg(
        F.max(SURGE_MULTIPLIER).alias("estimated_surge")
    )


def find_overlapping_bookings(calendar: DataFrame) -> DataFrame:
    """Return pairs of bookings for different events that overlap at the same venue.

    Two bookings overlap exactly when one starts during the other, so only start times are joined
    to the intervals.
    """
    bookings = get_valid_bookings(calendar).select(
        VENUE_ID, EVENT_ID, EVENT_START, EVENT_END
    )
    earlier = F.struct(EVENT_ID, EVENT_START, EVENT_END)
    later = F.col("later")
    starts = bookings.select(
        VENUE_ID, F.col(EVENT_START).alias("overlap_start"), earlier.alias("later")
    )
    pairs = (
        event_intervals(bookings)
        .pairs(starts, "overlap_start")
        .filter(later[EVENT_ID] != F.col(EVENT_ID))
        .filter(
            (F.col(EVENT_START) < later[EVENT_START])
            | (F.col(EVENT_ID) < later[EVENT_ID])
        )
    )
    bookings_by_suffix = {"a": F.least(earlier, later), "b": F.greatest(earlier, later)}
    return pairs.select(
        VENUE_ID,
        *(
            booking[field].alias(f"{name}_{suffix}")
            for suffix, booking in bookings_by_suffix.items()
            for name, field in (
                (EVENT_ID, EVENT_ID),
                ("start", EVENT_START),
                ("end", EVENT_END),
            )
        ),
        "overlap_start",
        F.least(EVENT_END, later[EVENT_END]).alias("overlap_end"),
    )
