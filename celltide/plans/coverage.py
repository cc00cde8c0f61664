"""Reporting completeness, reporting gaps and outages per cell."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltide.functions.clock import QUARTER_HOUR, minutes_between, timestamp_literal
from celltide.operators.layout import repartition_if_small
from celltide.operators.ordered import with_running_aggregates
from celltide.operators.quality import all_not_null
from celltide.operators.timeseries import periods_between
from celltide.plans.history import SLOT, slot_index, slot_start
from celltide.schemas import CELL, LOAD, COLLECTION_TIMESTAMP
from celltide.storage.scratch import materialize


def build_reporting_grid(
    history: DataFrame, topology: DataFrame, start_ts: datetime, end_ts: datetime
) -> DataFrame:
    """Return one row per inventory cell and 15-minute slot in the range, flagging missing reports."""
    slots = F.explode(periods_between(start_ts, end_ts, QUARTER_HOUR))
    grid = repartition_if_small(topology.select(CELL, "market")).withColumn(SLOT, slots)
    history_in_range = history.filter(
        slot_index().between(
            slot_index(timestamp_literal(start_ts)),
            slot_index(timestamp_literal(end_ts)),
        )
    )
    slot_stats = history_in_range.groupBy(CELL, slot_index()).agg(
        F.count("*").alias("samples"), F.avg(LOAD).alias("mean_load")
    )
    return grid.join(slot_stats, [CELL, SLOT], "left").select(
        CELL,
        slot_start(),
        "market",
        F.coalesce("samples", F.lit(0)).alias("samples"),
        F.isnull("samples").alias("is_missing"),
        "mean_load",
    )


def find_reporting_gaps(history: DataFrame) -> DataFrame:
    """Find runs of missing 15-minute slots between consecutive reports of the same cell."""
    reported_slots = (
        history.filter(all_not_null(CELL, COLLECTION_TIMESTAMP))
        .select(CELL, slot_index())
        .distinct()
    )
    next_reported_slot = F.col("resumed")
    first_missing_slot = F.col(SLOT) + 1
    return (
        reported_slots.withColumn(
            "resumed", F.lead(SLOT).over(Window.partitionBy(CELL).orderBy(SLOT))
        )
        .filter(next_reported_slot > first_missing_slot)
        .select(
            CELL,
            slot_start(first_missing_slot).alias("gap_start"),
            slot_start(next_reported_slot).alias("gap_end"),
            (next_reported_slot - first_missing_slot).alias("missing_slots"),
        )
    )


def find_outages(history: DataFrame) -> DataFrame:
    """Return one row per outage incident, with its start and recovery timestamps.

    Reports are first grouped by their cell's most recent outage timestamp, giving one row per
    outage timestamp. Timestamps that share the same next healthy report form one incident.
    """
    reports = history.select(CELL, COLLECTION_TIMESTAMP, "is_outage").dropna()
    last_outage_agg = {
        "down_at": (F.max, F.when(F.col("is_outage"), F.col(COLLECTION_TIMESTAMP)))
    }
    outage_timestamps = (
        with_running_aggregates(
            reports, CELL, [COLLECTION_TIMESTAMP, F.desc("is_outage")], last_outage_agg
        )
        .filter(F.isnotnull("down_at"))
        .groupBy(CELL, "down_at")
        .agg(F.min(F.nullif(COLLECTION_TIMESTAMP, "down_at")).alias("up_at"))
    )
    recovery_agg = {"recovered_at": (F.min, F.col("up_at"))}
    duration = minutes_between(F.col("first_down"), F.col("recovered_at")).alias(
        "outage_minutes"
    )
    return (
        with_running_aggregates(
            materialize(outage_timestamps, "down-times"),
            CELL,
            [F.desc("down_at")],
            recovery_agg,
        )
        .groupBy(CELL, "recovered_at")
        .agg(
            F.min("down_at").alias("first_down"),
            F.max("down_at").alias("last_down"),
            F.count("*").alias("down_reports"),
        )
        .select(
            CELL, "first_down", "last_down", "down_reports", "recovered_at", duration
        )
    )
