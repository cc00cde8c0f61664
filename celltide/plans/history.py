"""Shared filters and views of the fact table."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import QUARTER_HOUR, period_index, period_start
from celltide.functions.radio import round_to_nearest_ten
from celltide.operators.quality import all_not_null
from celltide.operators.ranking import max_row_per_key
from celltide.operators.skew import repartition_by_day, repartition_by_key
from celltide.operators.timeseries import value_periods_ago
from celltide.schemas import CELL, COLLECTION_DATE, DEVICES, LOAD, COLLECTION_TIMESTAMP

GRAIN = [CELL, COLLECTION_TIMESTAMP]
SLOT = "slot"  # Index of a clock-aligned 15-minute interval.
SLOT_LOAD = "slot_load"


def filter_by_collection_date(
    history: DataFrame, day: date, days_before: int = 0
) -> DataFrame:
    """Return the rows for ``day`` and the preceding ``days_before`` days, with partition pruning."""
    return history.filter(
        F.col(COLLECTION_DATE).between(day - timedelta(days=days_before), day)
    )


def exclude_outages(history: DataFrame) -> DataFrame:
    """Drop rows with null keys, and outages, whose zero traffic does not reflect demand."""
    return history.filter(
        ~F.col("is_outage") & all_not_null(CELL, COLLECTION_TIMESTAMP)
    )


def select_columns_through(history: DataFrame, last_column: str) -> DataFrame:
    """Select the leading columns up to and including ``last_column``.

    Ties on cell and timestamp are broken by comparing columns from left to right. A job that needs
    no columns after ``last_column`` gets the same order without reading or sorting the rest.
    """
    return history.select(history.columns[: history.columns.index(last_column) + 1])


def slot_index(time: Column | str = COLLECTION_TIMESTAMP) -> Column:
    return period_index(time, QUARTER_HOUR).alias(SLOT)


def slot_start(slot: Column | None = None) -> Column:
    return period_start(F.col(SLOT) if slot is None else slot, QUARTER_HOUR).alias(
        "slot_start"
    )


def slot_loads(history: DataFrame, row_count: int | None = None) -> DataFrame:
    """Compute the mean load per cell and 15-minute slot, excluding outages.

    A cell has at most 96 output rows per day however often it reports, so there are no hot keys.
    ``row_count`` is the number of rows in ``history``, if already known.
    """
    # Filter null slots up front. Otherwise a join would add the null check to one side only,
    # preventing both sides from reusing the same shuffle.
    valid_df = (
        exclude_outages(history)
        .withColumn(SLOT, slot_index())
        .filter(all_not_null(LOAD, SLOT))
    )
    row_count = history.count() if row_count is None else row_count
    valid_df = repartition_by_key(
        valid_df.select(CELL, SLOT, LOAD), [CELL, SLOT], row_count
    )
    return valid_df.groupBy(CELL, SLOT).agg(F.avg(LOAD).alias(SLOT_LOAD))


def build_slot_series(history: DataFrame) -> DataFrame:
    """Return :func:`slot_loads` in small partitions by cell, for lag and lead lookups."""
    row_count = history.count()
    return repartition_by_key(slot_loads(history, row_count), [CELL], row_count)


def lag_slot_load(seconds: int) -> Column:
    """Return the cell's load exactly ``seconds`` earlier (later, if negative).

    Applies to the output of :func:`slot_loads`.
    """
    num_slots, remainder = divmod(seconds, QUARTER_HOUR)
    if remainder:
        raise ValueError(f"{seconds} seconds are no whole number of quarter hours")
    return value_periods_ago(SLOT_LOAD, CELL, SLOT, num_slots)


def get_latest_versions(history: DataFrame) -> DataFrame:
    """Return the most recently loaded row per cell and timestamp, with a ``versions`` count.

    The output is partitioned by day, so it can be written without another shuffle.
    """
    partitioned_df = repartition_by_day(
        history.filter(all_not_null(*GRAIN)),
        CELL,
        COLLECTION_TIMESTAMP,
        history.count(),
    )
    return max_row_per_key(
        partitioned_df, ["_task", *GRAIN], ["load_ts"], "versions"
    ).drop("_task")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the last record to arrive per cell and timestamp, with its arrival as ``load_ts``."""
    valid_df = records.filter(all_not_null(*GRAIN))
    latest_df = max_row_per_key(valid_df, GRAIN, ["arrived_at", "message_id"])
    return latest_df.withColumnRenamed("arrived_at", "load_ts").drop("message_id")


def mask_device_counts(history: DataFrame) -> DataFrame:
    """Round device counts to the nearest ten so users cannot be traced in low-traffic cells."""
    return history.withColumn(DEVICES, round_to_nearest_ten(F.col(DEVICES)))
