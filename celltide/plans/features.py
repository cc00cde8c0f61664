"""Build point-in-time features for each cell measurement in the feature store.

Features use only past data, except for the event calendar, which is known in advance.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from celltide.functions.clock import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    epoch_seconds,
    from_epoch_seconds,
    hour_angle,
    timestamp_literal,
    weekday_angle,
)
from celltide.functions.numeric import snap_to_zero
from celltide.operators.joins import join_by_day, join_dimension
from celltide.operators.ordered import with_lookback_columns
from celltide.operators.rolling import with_rolling_stats
from celltide.operators.skew import find_hot_keys, repartition_by_key
from celltide.operators.timeseries import trailing_stats
from celltide.plans.event_effects import (
    NO_UPCOMING_EVENT,
    NO_EVENT_DEFAULTS,
    with_active_events,
    with_hours_to_next_event,
)
from celltide.plans.history import (
    GRAIN,
    SLOT,
    SLOT_LOAD,
    filter_by_collection_date,
    exclude_outages,
    lag_slot_load,
    build_slot_series,
    slot_start,
)
from celltide.plans.network import VENUE_ID, Network, get_venue_cell_timestamps
from celltide.schemas import CELL, LOAD, NEIGHBOR_CELL_ID, COLLECTION_TIMESTAMP
from celltide.storage.scratch import materialize, releasing_shuffles

# At one row per 15 minutes, these lags equal 15 minutes, 1 hour, 2 hours, a day and a week.
LAG_ROWS = (1, 4, 8, 96, 672)
ROLLING_ROWS = {"1hr": 4, "24hr": 96}
LAG_SECONDS = {
    "15m": QUARTER_HOUR,
    "1h": HOUR,
    "2h": 2 * HOUR,
    "24h": DAY,
    "7d": 7 * DAY,
}
ROLLING_SECONDS = {"1hr": HOUR, "24hr": DAY}
LOOK_BACK_DAYS = 8
CONFIDENCE_TIER = "HIGH"

_NEIGHBOR_FEATURES = ("neighbor_avg_prb_util_t1", "neighbor_max_prb_util_t1")
LOAD_FEATURES = (
    *(f"prb_lag_{lag}" for lag in LAG_ROWS),
    *(
        f"prb_roll_{statistic}_{span}"
        for span in ROLLING_ROWS
        for statistic in ("mean", "std")
    ),
    *_NEIGHBOR_FEATURES,
)


def build_features(
    history: DataFrame,
    network: Network,
    position: str | None = None,
    since: datetime | None = None,
    include_active_events: bool = False,
) -> DataFrame:
    """Build one feature row per non-outage measurement.

    ``position`` names an optional per-cell row number column. Measurements before ``since`` are
    used only as lookback data. ``include_active_events`` adds the active event columns without
    shuffling the rows again.
    """

    def build_event_features(df: DataFrame) -> DataFrame:
        cell_timestamps = get_venue_cell_timestamps(df, network.topology)
        if include_active_events:
            cell_timestamps = with_active_events(
                cell_timestamps, None, network.calendar
            )
        return with_hours_to_next_event(cell_timestamps, None, network.calendar).drop(
            VENUE_ID
        )

    features = build_load_features(
        history, network.neighbors, position, since, build_event_features
    )
    event_defaults = NO_EVENT_DEFAULTS if include_active_events else {}
    features = features.fillna(
        {"hours_to_next_event": NO_UPCOMING_EVENT, **event_defaults}
    )
    return features.withColumns(
        {**cyclical_time_features(), "confidence_tier": F.lit(CONFIDENCE_TIER)}
    )


def build_load_features(
    history: DataFrame,
    neighbors: DataFrame,
    position: str | None = None,
    since: datetime | None = None,
    lookup_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the non-outage measurements with their ``LOAD_FEATURES``, clustered by day.

    The fact table is scanned to count rows per cell and to sort them. All later steps read the
    materialized result of that sort, including ``lookup_fn``, which returns additional columns
    keyed by cell and timestamp.
    """
    measurements = exclude_outages(history)
    row_count = history.count()
    hot_keys = find_hot_keys(measurements, CELL, row_count)
    with releasing_shuffles(history.sparkSession):
        lagged = with_load_history(
            measurements, position=position, since=since, heavy=hot_keys, size=row_count
        )
        lagged = materialize(lagged, "lagged-rows")
        row_count = lagged.count()
        neighbor_load = aggregate_neighbor_load(
            lagged,
            neighbors,
            COLLECTION_TIMESTAMP,
            "prb_lag_1",
            *_NEIGHBOR_FEATURES,
            hot_keys,
            row_count,
        )
        lookups = [neighbor_load, lookup_fn(lagged)] if lookup_fn else [neighbor_load]
        lookups = [materialize(lookup, "lookup") for lookup in lookups]
    return join_by_day(lagged, lookups, CELL, COLLECTION_TIMESTAMP, row_count)


def build_daily_features(
    history: DataFrame, network: Network, day: date, lookback_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Build one day's feature rows, including active events, from a bounded lookback window."""
    # A row's timestamp may fall outside its collection date.
    (min_ts,) = (
        exclude_outages(filter_by_collection_date(history, day))
        .agg(F.min(COLLECTION_TIMESTAMP))
        .first()
    )
    features = build_features(
        filter_by_collection_date(history, day, lookback_days), network, since=min_ts
    )
    return with_active_events(
        filter_by_collection_date(features, day), network.topology, network.calendar
    )


def cyclical_time_features(
    time: Column | str = COLLECTION_TIMESTAMP,
) -> dict[str, Column]:
    """Encode hour and weekday as sine/cosine pairs, so that midnight is adjacent to 23:00."""
    angles = {"hour": hour_angle(time), "dow": weekday_angle(time)}
    return {
        f"{name}_{trig_fn.__name__}": snap_to_zero(trig_fn(angle))
        for name, angle in angles.items()
        for trig_fn in (F.sin, F.cos)
    }


def with_load_history(
    df: DataFrame,
    lags: Sequence[int] = LAG_ROWS,
    rolling: Mapping[str, int] = ROLLING_ROWS,
    position: str | None = None,
    since: datetime | None = None,
    heavy: Mapping[str, float] | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add each cell's lagged load and its rolling mean and standard deviation over preceding rows.

    Timestamp ties are broken by the remaining columns, so the features are deterministic. If
    ``since`` is set, only rows at or after it are returned. Pass the row count as ``size`` to
    avoid recomputing it.
    """
    max_frame_rows = max(rolling.values(), default=0)

    def add_window_features(ordered_df: DataFrame, window: WindowSpec) -> DataFrame:
        lagged = ordered_df.withColumns(
            {f"prb_lag_{n}": F.lag(LOAD, n).over(window) for n in lags}
        )
        if since:
            # Window frames are expensive, so first drop rows that are in no output row's frame.
            last_dependent_ts = F.lead(COLLECTION_TIMESTAMP, max_frame_rows).over(
                window
            )
            lagged = lagged.withColumn(
                "_idle", last_dependent_ts < timestamp_literal(since)
            )
            lagged = lagged.filter("_idle IS NOT TRUE").drop("_idle")
        return with_rolling_stats(lagged, window, LOAD, "prb_roll", rolling)

    order_by = [
        COLLECTION_TIMESTAMP,
        *(name for name in df.columns if name not in GRAIN),
    ]
    max_lookback_rows = max([max_frame_rows, *lags])
    size = df.count() if size is None else size
    if since:
        # Lookback rows only contribute their load, so the sort columns after it can be nulled out.
        is_output_row = F.col(COLLECTION_TIMESTAMP) >= timestamp_literal(since)
        unused_cols = order_by[order_by.index(LOAD) + 1 :]
        df = df.withColumns(
            {name: F.when(is_output_row, F.col(name)) for name in unused_cols}
        )
    result = with_lookback_columns(
        df,
        CELL,
        order_by,
        add_window_features,
        max_lookback_rows,
        position,
        heavy,
        size,
    )
    return (
        result.filter(F.col(COLLECTION_TIMESTAMP) >= timestamp_literal(since))
        if since
        else result
    )


def aggregate_neighbor_load(
    df: DataFrame,
    neighbors: DataFrame,
    time: str,
    value_col: str,
    mean_col: str,
    peak_col: str,
    heavy: Mapping[str, float],
    size: int = 0,
) -> DataFrame:
    """Compute the mean and peak of ``value_col`` over each cell's neighbors, to join back to ``df``.

    Rows are pre-aggregated by cell and ``time``, then packed into arrays per series, which take
    only a few bytes per value, before fanning out to the cells that list them as a neighbor.
    ``heavy`` maps each hot key (a cell too large for one task) to its share of the rows, and
    ``size`` is the row count.
    """
    df = df.withColumn("start", _series_start(time))
    neighbor_key = [NEIGHBOR_CELL_ID, "start"]
    cell_key = [CELL, "start"]
    value_count = F.col("n")
    values = df.filter(F.isnotnull(value_col)).select(
        F.col(CELL).alias(NEIGHBOR_CELL_ID),
        "start",
        (F.col(time) - F.col("start")).alias("offset"),
        value_col,
    )
    # For a single value the total equals the peak, so store a zero, which compresses well.
    entry = F.struct(
        "offset", "n", "peak", F.expr("if(n > 1, total, 0D)").alias("total")
    )
    fields = ("offset", "n", "peak", "total")
    series = (
        repartition_by_key(values, neighbor_key, size)
        .groupBy(*neighbor_key, "offset")
        .agg(
            F.sum(value_col).alias("total"),
            F.count(value_col).alias("n"),
            F.max(value_col).alias("peak"),
        )
        .groupBy(neighbor_key)
        .agg(F.collect_list(entry).alias("entries"))
        .select(
            *neighbor_key, *(F.col("entries")[field].alias(field) for field in fields)
        )
    )
    neighbor_pairs = neighbors.dropna().distinct()
    neighbor_series = join_dimension(
        series, neighbor_pairs, [NEIGHBOR_CELL_ID], salt_by="start", heavy=heavy
    )
    total = F.when(value_count > 1, F.col("total")).otherwise(F.col("peak"))
    return (
        repartition_by_key(neighbor_series.drop(NEIGHBOR_CELL_ID), cell_key, size)
        .join(
            repartition_by_key(df.select(cell_key).distinct(), cell_key, size), cell_key
        )
        .select(*cell_key, F.inline(F.arrays_zip(*fields)))
        .groupBy(*cell_key, "offset")
        .agg(
            snap_to_zero(F.try_divide(F.sum(total), F.sum(value_count))).alias(
                mean_col
            ),
            F.max("peak").alias(peak_col),
        )
        .select(
            CELL, (F.col("start") + F.col("offset")).alias(time), mean_col, peak_col
        )
    )


def _series_start(time: str) -> Column:
    """Return the start of the series that a row belongs to.

    A series is one day's timestamps with the same offset in seconds within their 15-minute slot.
    A cell that reports every 15 minutes has one series per day, and a faster one has up to 900.
    """
    if time == SLOT:
        return F.col(SLOT) - F.pmod(SLOT, F.lit(DAY // QUARTER_HOUR))
    seconds = epoch_seconds(time)
    midnight = seconds - F.pmod(seconds, F.lit(DAY))
    return from_epoch_seconds(midnight + F.pmod(seconds, F.lit(QUARTER_HOUR)))


def compute_time_based_lags(
    history: DataFrame, lags: Mapping[str, int] = LAG_SECONDS
) -> DataFrame:
    """Compute time-based lags per cell and 15-minute slot, unaffected by gaps or reporting rate."""
    lag_cols = (
        lag_slot_load(seconds).alias(f"lag_{name}") for name, seconds in lags.items()
    )
    return build_slot_series(history).select(CELL, slot_start(), SLOT_LOAD, *lag_cols)


def compute_time_based_rolling_stats(
    history: DataFrame, spans: Mapping[str, int] = ROLLING_SECONDS
) -> DataFrame:
    """Compute rolling load statistics per cell and timestamp over time ranges, not row counts."""
    return trailing_stats(
        exclude_outages(history), CELL, COLLECTION_TIMESTAMP, LOAD, spans
    )
