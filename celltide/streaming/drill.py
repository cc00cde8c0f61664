"""Readiness drill that checks whether an uplink surge raises an alert and the alert then clears."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltide.functions.clock import timestamp_literal
from celltide.jobs.events import Drill, insert_test_event
from celltide.ml import meltdown
from celltide.plans.network import VENUE_ID, with_venue
from celltide.schemas import CELL
from celltide.streaming.alerts import ALERT_RAISE_THRESHOLD
from celltide.streaming.runner import StreamRunner, run_concurrently
from celltide.streaming.scoring import start_meltdown_scoring
from celltide.streaming.windows import start_live_windows


def run_drill(
    runner: StreamRunner,
    baseline_df: DataFrame,
    messages_df: DataFrame,
    drill: Drill,
    now: datetime,
) -> None:
    """Train on ``baseline_df``, insert the test event, then run the window and scoring streams."""
    meltdown.train(baseline_df, runner.warehouse)
    insert_test_event(runner.warehouse, drill, now)
    run_concurrently(
        lambda: start_live_windows(runner, messages_df),
        lambda: start_meltdown_scoring(runner, messages_df, runner.warehouse),
    )


def build_surge_report(
    scores_df: DataFrame, topology_df: DataFrame, drill: Drill, now: datetime
) -> DataFrame:
    """Return one row per cell and run of consecutive surge windows, whether or not it alerted.

    Each cell has one window every five minutes however often it reports, so there is no key skew.
    """
    window_end = F.col("window_end")
    is_surging = F.col("uplink") >= ALERT_RAISE_THRESHOLD
    lookahead_window = (
        Window.partitionBy(CELL)
        .orderBy(window_end.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def find_next_time(condition: Column) -> Column:
        return F.min(F.when(condition, window_end)).over(lookahead_window)

    is_low_risk = F.col("probability") <= meltdown.ALERT_ABOVE
    windows_df = scores_df.filter(F.isnotnull("uplink")).withColumns(
        {
            "recovered_at": find_next_time(~is_surging),
            "calm_at": find_next_time(is_low_risk),
        }
    )
    during_drill = window_end.between(
        timestamp_literal(now - drill.running_for),
        timestamp_literal(now + drill.remaining),
    )
    aggregations = {
        "peak_uplink": F.max("uplink"),
        "surge_windows": F.count("*"),
        "event_windows": F.count_if(F.col("active_event_flag") == 1),
        "drill_windows": F.count_if(during_drill & (F.col(VENUE_ID) == drill.venue_id)),
        "scored_windows": F.count("probability"),
        "alert_windows": F.count_if("alert"),
        "alerted_at": F.min(F.when(F.col("alert"), window_end)),
        "cleared_at": F.min(F.when(F.col("alert"), F.col("calm_at"))),
    }
    return (
        with_venue(windows_df.filter(is_surging), topology_df, "left", "window_end")
        .groupBy(CELL, "recovered_at")
        .agg(
            F.min(window_end).alias("surge_start"),
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        .select(CELL, "surge_start", "recovered_at", *aggregations)
    )
