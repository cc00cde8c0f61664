"""Enrich measurements with venue event features and report the impact of events on load."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import (
    DAY,
    HOUR,
    add_seconds,
    epoch_seconds,
    one_microsecond,
)
from celltide.functions.radio import SATURATED_LOAD
from celltide.operators.asof import with_next_mark
from celltide.operators.quality import all_not_null
from celltide.plans.calendar import (
    ATTENDANCE,
    EVENT_END,
    EVENT_ID,
    EVENT_START,
    SURGE_MULTIPLIER,
    get_valid_bookings,
    event_intervals,
)
from celltide.plans.history import exclude_outages
from celltide.plans.network import VENUE_ID, with_venue_lookup, with_venue
from celltide.schemas import CELL, DEVICES, LOAD, COLLECTION_TIMESTAMP, UPLINK

NO_UPCOMING_EVENT = -1.0
NO_EVENT_DEFAULTS = {
    "active_event_flag": 0,
    "active_surge_multiplier": 1.0,
    "active_attendance": 0,
}


def with_active_events(
    rows: DataFrame,
    topology: DataFrame | None,
    calendar: DataFrame,
    time: str = COLLECTION_TIMESTAMP,
) -> DataFrame:
    """Add or replace the flag, maximum surge multiplier and total attendance of active events.

    These default to 0, 1 and 0 when no event is active. Overlapping events never duplicate rows.
    """
    feature_aggs = {
        "active_event_flag": (F.max, F.lit(1)),
        "active_surge_multiplier": (F.max, F.col(SURGE_MULTIPLIER).cast("double")),
        "active_attendance": (F.sum, F.col(ATTENDANCE)),
    }
    lookup_fn = partial(
        event_intervals(calendar.distinct()).annotate, time=time, **feature_aggs
    )
    rows = rows.drop(*feature_aggs)
    feature_cols = (
        F.coalesce(name, F.lit(default)).alias(name)
        for name, default in NO_EVENT_DEFAULTS.items()
    )
    return with_venue_lookup(rows, topology, calendar, time, lookup_fn).select(
        *rows.columns, *feature_cols
    )


def with_hours_to_next_event(
    rows: DataFrame, topology: DataFrame | None, calendar: DataFrame
) -> DataFrame:
    """Add the hours until the next event starts at each row's venue, or -1 if there is none.

    Both timestamps are truncated to whole seconds first.
    """
    event_starts = calendar.select(
        VENUE_ID, epoch_seconds(EVENT_START).alias("start_second")
    )

    def add_next_event_start(venue_rows: DataFrame) -> DataFrame:
        with_seconds = venue_rows.withColumn(
            "second", epoch_seconds(COLLECTION_TIMESTAMP)
        )
        return with_next_mark(
            with_seconds, event_starts, VENUE_ID, "second", "start_second"
        )

    hours = F.coalesce(
        (F.col("start_second") - F.col("second")) / HOUR, F.lit(NO_UPCOMING_EVENT)
    )
    enriched = with_venue_lookup(
        rows, topology, calendar, COLLECTION_TIMESTAMP, add_next_event_start
    )
    return enriched.select(*rows.columns, hours.alias("hours_to_next_event"))


def find_zero_surge_rows(
    history: DataFrame, topology: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return measurements with an invalid surge multiplier of zero and the event that caused it."""
    venue_rows = with_venue(exclude_outages(history), topology)
    zero_surge_event_id = F.when(F.col(SURGE_MULTIPLIER) == 0, F.col(EVENT_ID))
    annotated = event_intervals(calendar).annotate(
        venue_rows,
        COLLECTION_TIMESTAMP,
        surge=(F.max, F.col(SURGE_MULTIPLIER)),
        blamed=(F.min, zero_surge_event_id),
    )
    zero_surge_rows = annotated.filter(F.col("surge") == 0)
    return zero_surge_rows.select(
        CELL, COLLECTION_TIMESTAMP, "market", LOAD, F.col("blamed").alias(EVENT_ID)
    )


def compute_load_impact(
    history: DataFrame, topology: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compare venue load during each booking with a baseline of the same hours a day earlier."""
    bookings = get_valid_bookings(calendar)
    is_event_period = F.col("shift") == 0
    periods = bookings.select(
        VENUE_ID,
        F.struct(*bookings.columns).alias("booking"),
        F.explode(F.lit([0, -DAY])).alias("shift"),
    ).withColumns(
        {
            name: add_seconds(F.col("booking")[name], F.col("shift"))
            for name in (EVENT_START, EVENT_END)
        }
    )
    partial_aggs = event_intervals(periods).partial_aggregates(
        with_venue(exclude_outages(history), topology),
        COLLECTION_TIMESTAMP,
        saturated=F.count_if(F.col(LOAD) >= SATURATED_LOAD),
        peak=F.max(LOAD),
        **_partial_mean_aggregates(LOAD),
    )

    def count_during_event(count_col: str) -> Column:
        return F.coalesce(F.sum(F.when(is_event_period, F.col(count_col))), F.lit(0))

    # Union in the periods so that bookings without measurements still appear in the output.
    impact = (
        partial_aggs.unionByName(periods, allowMissingColumns=True)
        .groupBy(*(f"booking.{name}" for name in bookings.columns))
        .agg(
            count_during_event(f"{LOAD}_count").alias("samples"),
            count_during_event("saturated").alias("saturated_samples"),
            _combine_partial_means(LOAD, is_event_period).alias("mean_load"),
            F.max(F.when(is_event_period, F.col("peak"))).alias("peak_load"),
            _combine_partial_means(LOAD, ~is_event_period).alias("baseline_load"),
        )
    )
    return impact.withColumn(
        "observed_surge", F.try_divide("mean_load", "baseline_load")
    )


def build_aligned_load_profile(
    history: DataFrame, topology: DataFrame, calendar: DataFrame, hours: int = 12
) -> DataFrame:
    """Average venue traffic by event category and hour offset from the event start."""
    event_starts = calendar.filter(all_not_null(VENUE_ID, EVENT_START)).select(
        EVENT_ID, VENUE_ID, "event_category", EVENT_START
    )
    hourly_intervals = (
        event_starts.distinct()
        .withColumn(
            "hour_offset", F.explode(F.sequence(F.lit(-hours), F.lit(hours - 1)))
        )
        .withColumn(
            EVENT_START, add_seconds(F.col(EVENT_START), F.col("hour_offset") * HOUR)
        )
        .withColumn(
            EVENT_END, add_seconds(F.col(EVENT_START), HOUR) - one_microsecond()
        )
    )
    metric_cols = {"mean_load": LOAD, "mean_uplink": UPLINK, "mean_devices": DEVICES}
    partial_aggs = event_intervals(hourly_intervals).partial_aggregates(
        with_venue(exclude_outages(history), topology),
        COLLECTION_TIMESTAMP,
        pairs=F.count("*"),
        **_partial_mean_aggregates(*metric_cols.values()),
    )
    return partial_aggs.groupBy("event_category", "hour_offset").agg(
        F.sum("pairs").alias("pairs"),
        F.count_distinct(EVENT_ID).alias("event_count"),
        *(
            _combine_partial_means(metric_col, F.lit(True)).alias(name)
            for name, metric_col in metric_cols.items()
        ),
    )


def _partial_mean_aggregates(*metric_cols: str) -> dict[str, Column]:
    sums = {f"{name}_sum": F.sum(name) for name in metric_cols}
    return sums | {f"{name}_count": F.count(name) for name in metric_cols}


def _combine_partial_means(metric_col: str, condition: Column) -> Column:
    total, count = (
        F.sum(F.when(condition, F.col(f"{metric_col}_{suffix}")))
        for suffix in ("sum", "count")
    )
    return F.try_divide(total, count)
