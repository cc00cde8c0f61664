"""Operations center queries over the live windows."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import to_local
from celltide.operators.asof import with_latest_row
from celltide.operators.joins import join_dimension
from celltide.operators.layout import create_literal_df
from celltide.operators.ranking import top_n, top_n_per_key
from celltide.plans.calendar import (
    ATTENDANCE,
    SURGE_MULTIPLIER,
    event_intervals,
    filter_active_events,
)
from celltide.plans.network import VENUE_ID, with_venue_lookup
from celltide.plans.windows import (
    ROLLING_DEVICES,
    ROLLING_MEANS,
    ROLLING_UPLINK,
    filter_finished_windows,
)
from celltide.schemas import CELL, STRING, columns


def get_latest_windows(
    windows: DataFrame, now: datetime, time_zone: str, limit: int = 3
) -> DataFrame:
    """Return each cell's latest finished windows, with their local start time in ``time_zone``."""
    latest = top_n_per_key(
        filter_finished_windows(windows, now),
        [CELL],
        [F.desc("window_start")],
        limit,
        "recency",
    )
    local_start = to_local("window_start", time_zone).alias("local_window_start")
    return latest.select(CELL, "recency", "window_start", local_start, *ROLLING_MEANS)


def get_cell_status(
    windows: DataFrame,
    topology: DataFrame,
    calendar: DataFrame,
    cell_id: str,
    now: datetime,
    limit: int = 3,
) -> DataFrame:
    """Return a cell's latest finished windows, its venue and the highest-surge active event there.

    A cell with no windows gets one row with ``recency`` 0. If ``windows`` is not yet materialized,
    the cell filter is pushed down below the aggregation.
    """
    cell_filter = F.col(CELL) == cell_id
    venue_column = "special_venue_id"
    latest = top_n(
        filter_finished_windows(windows.filter(cell_filter), now),
        [F.desc("window_start")],
        limit,
        "recency",
    )
    events = filter_active_events(calendar, now).withColumnRenamed(
        VENUE_ID, venue_column
    )
    venue_events = (
        topology.filter(cell_filter)
        .select(CELL, venue_column)
        .join(events, venue_column, "left")
    )
    top_event = venue_events.orderBy(
        F.desc_nulls_last(SURGE_MULTIPLIER), F.asc_nulls_last("event_name")
    ).limit(1)
    cell_df = create_literal_df(
        windows.sparkSession, columns(cell_id=STRING), [{CELL: cell_id}]
    )
    status = (
        cell_df.join(latest, CELL, "left")
        .join(top_event, CELL, "left")
        .fillna(0, "recency")
    )
    event_columns = venue_column, "event_name", SURGE_MULTIPLIER
    return status.select(
        CELL, "recency", "window_start", *ROLLING_MEANS, *event_columns
    )


def build_event_report(
    windows: DataFrame,
    topology: DataFrame,
    calendar: DataFrame,
    now: datetime,
    limit: int = 5,
) -> DataFrame:
    """Return the top (finished window, active venue event) pairs by recency, then uplink load.

    The top pairs can only come from the top windows and each venue's top events, so both sides
    are truncated to ``limit`` before the join.
    """
    window_order = [
        F.desc("window_start"),
        F.desc_nulls_last(ROLLING_UPLINK),
        F.asc(CELL),
    ]
    event_order = [F.asc_nulls_last("event_name"), F.asc_nulls_last(ATTENDANCE)]
    active_events = filter_active_events(calendar, now).select(
        VENUE_ID, "event_name", ATTENDANCE
    )
    cells = topology.select(CELL, "market", F.col("special_venue_id").alias(VENUE_ID))
    event_cells = cells.join(active_events, VENUE_ID, "left_semi")
    event_windows = join_dimension(
        filter_finished_windows(windows, now), event_cells, [CELL], salt_by=None
    )
    pairs = top_n_per_key(
        active_events, [VENUE_ID], event_order, limit, "event_rank"
    ).join(event_windows.orderBy(*window_order).limit(limit), VENUE_ID)
    return top_n(pairs, [*window_order, *event_order], limit, "report_rank").select(
        "report_rank",
        CELL,
        "market",
        "event_name",
        ATTENDANCE,
        ROLLING_UPLINK,
        ROLLING_DEVICES,
        "window_start",
    )


def enrich_requests(
    requests: DataFrame, windows: DataFrame, topology: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add the cell's latest finished window and highest-surge event as of each request's time."""
    time_column = "requested_at"
    event_sort_key = F.struct(
        F.isnull(SURGE_MULTIPLIER),
        -F.col(SURGE_MULTIPLIER),
        F.isnull("event_name"),
        "event_name",
        SURGE_MULTIPLIER,
    )
    lookup_fn = partial(
        event_intervals(calendar).annotate,
        time=time_column,
        top=(F.min, event_sort_key),
    )
    with_event = with_venue_lookup(requests, topology, calendar, time_column, lookup_fn)
    window_metrics = windows.select(CELL, "window_end", "window_start", *ROLLING_MEANS)
    enriched = with_latest_row(
        with_event, window_metrics, CELL, time_column, "window_end"
    )
    added_columns = [
        "window_start",
        *ROLLING_MEANS,
        "top.event_name",
        f"top.{SURGE_MULTIPLIER}",
    ]
    return enriched.select(*requests.columns, *added_columns)
