"""Event-time window aggregations over measurements, for both batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    epoch_seconds,
    from_instant,
    timestamp_literal,
    to_instant,
)
from celltide.operators.quality import all_not_null
from celltide.operators.skew import repartition_by_key, estimate_num_partitions
from celltide.schemas import (
    CELL,
    DEVICES,
    LOAD,
    THROUGHPUT,
    COLLECTION_TIMESTAMP,
    UPLINK,
)

KPI_WINDOW = 5 * MINUTE
LIVE_WINDOW = 15 * MINUTE
LIVE_SLIDE = 5 * MINUTE
LIVE_WATERMARK_DELAY = "1 minute"
KPI_WATERMARK_DELAY = "10 minutes"

ROLLING_UPLINK = "rolling_ul_utilization_pct"
ROLLING_DEVICES = "rolling_active_ue_count"
ROLLING_MEANS = {
    ROLLING_UPLINK: UPLINK,
    "rolling_dl_throughput_mbps": THROUGHPUT,
    ROLLING_DEVICES: DEVICES,
}

# Spark's initial watermark is the Unix epoch, which would drop readings from a tower whose clock
# was reset. Event time is shifted forward by 2,000 years to avoid this.
_EVENT_TIME_OFFSET = 730_485 * DAY


def with_event_time(df: DataFrame, lateness: str) -> DataFrame:
    """Add the shifted event-time column ``instant`` and set a watermark on it."""
    instant = to_instant(add_seconds(F.col(COLLECTION_TIMESTAMP), _EVENT_TIME_OFFSET))
    return df.withColumn("instant", instant).withWatermark("instant", lateness)


def assign_windows(
    df: DataFrame, seconds: int, slide: int | None, lateness: str
) -> DataFrame:
    """Emit each row once per ``window`` that contains its ``instant``.

    In streaming, a window closes and its state is evicted once a row arrives with an event time
    ``lateness`` past the window end. In batch, ``lateness`` has no effect.
    """
    slide = slide or seconds
    window = F.window(
        "instant",
        *(
            f"{duration} seconds"
            for duration in (seconds, slide, _EVENT_TIME_OFFSET % slide)
        ),
    )
    return with_event_time(df, lateness).withColumn("window", window)


def aggregate_windows(
    windowed: DataFrame, key: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate by key and window, adding ``window_start``, ``window_end`` and ``window_date``."""
    start, end = (
        add_seconds(from_instant(f"window.{field}"), -_EVENT_TIME_OFFSET)
        for field in ("start", "end")
    )
    return (
        windowed.groupBy(*key, "window")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(
            *key,
            start.alias("window_start"),
            end.alias("window_end"),
            *measures,
            start.cast("date").alias("window_date"),
        )
    )


def live_windows(
    measurements: DataFrame, lateness: str = LIVE_WATERMARK_DELAY, size: int = 0
) -> DataFrame:
    """Average uplink, throughput and devices per cell over 15-minute windows with a 5-minute slide.

    ``size`` is the row count of a batch input, used to limit the number of windows per task.
    """
    valid_df = measurements.filter(all_not_null(CELL, COLLECTION_TIMESTAMP))
    means = {name: F.avg(measure) for name, measure in ROLLING_MEANS.items()}
    size = size * LIVE_WINDOW // LIVE_SLIDE
    if estimate_num_partitions(valid_df, size) > 1:
        windowed = _assign_windows_partitioned_by_hour(valid_df, lateness, size)
        key = [CELL, "_hour"]
    else:
        windowed = assign_windows(valid_df, LIVE_WINDOW, LIVE_SLIDE, lateness)
        key = [CELL]
    return aggregate_windows(windowed, key, **means, readings=F.count("*")).drop(
        "_hour"
    )


def _assign_windows_partitioned_by_hour(
    df: DataFrame, lateness: str, size: int
) -> DataFrame:
    """Emit each row once per live window, partitioned by cell and the window's start ``_hour``.

    The input is exploded to ``size`` rows only after the shuffle, so shuffle writers do not have to
    buffer every copy. Only rows from the first minutes of an hour also go to the previous hour.
    """
    overlap = LIVE_WINDOW - LIVE_SLIDE
    event_seconds = epoch_seconds(COLLECTION_TIMESTAMP)
    hours = F.sequence(
        F.floor((event_seconds - overlap) / HOUR), F.floor(event_seconds / HOUR)
    )
    df = df.withColumn("_hour", F.explode(hours))
    df = repartition_by_key(df, [CELL, "_hour"], size * (HOUR + overlap) // HOUR)
    # Spark's built-in sliding windows would lose the partitioning and trigger another shuffle.
    start = F.unix_seconds("window.start") - F.col("_back")
    bounds = {"start": start, "end": start + LIVE_WINDOW}
    window = F.struct(
        *(F.timestamp_seconds(bound).alias(field) for field, bound in bounds.items())
    )
    return (
        assign_windows(df, LIVE_SLIDE, None, lateness)
        .withColumn("_back", F.explode(F.lit(list(range(0, LIVE_WINDOW, LIVE_SLIDE)))))
        .filter(F.floor((start - _EVENT_TIME_OFFSET) / HOUR) == F.col("_hour"))
        .withColumn("window", window)
    )


def filter_finished_windows(windows: DataFrame, now: datetime) -> DataFrame:
    return windows.filter(F.col("window_end") <= timestamp_literal(now))


def kpi_windows(
    measurements: DataFrame,
    seconds: int = KPI_WINDOW,
    anomaly_above: float | None = None,
    lateness: str = KPI_WATERMARK_DELAY,
) -> DataFrame:
    """Compute dashboard KPIs for load, devices and throughput per cell, market and window.

    ``anomaly_flag`` is set when the p95 load exceeds ``anomaly_above``, if provided. The percentile
    is exact and is computed by merging counts per distinct value rather than individual rows.
    """
    valid_df = measurements.filter(all_not_null(CELL, "market", COLLECTION_TIMESTAMP))
    p95 = F.expr(f"percentile_disc(0.95) WITHIN GROUP (ORDER BY {LOAD})").cast("float")
    return aggregate_windows(
        assign_windows(valid_df, seconds, None, lateness),
        [CELL, "market"],
        dl_prb_util_mean=F.avg(LOAD).cast("float"),
        dl_prb_util_max=F.max(LOAD),
        dl_prb_util_p95=p95,
        active_ue_count_max=F.max(DEVICES),
        dl_throughput_mean=F.avg(THROUGHPUT).cast("float"),
        anomaly_flag=F.coalesce(p95 > F.lit(anomaly_above), F.lit(False)),
    )
