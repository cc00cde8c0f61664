"""Table maintenance jobs: compaction, deduplication and corrections."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import epoch_seconds
from celltide.operators.joins import join_dimension
from celltide.operators.layout import create_literal_df
from celltide.operators.quality import all_not_null
from celltide.plans.history import GRAIN, get_latest_records, get_latest_versions
from celltide.plans.windows import live_windows
from celltide.schemas import (
    CELL,
    DATE,
    COLLECTION_DATE,
    DEVICES,
    HISTORY,
    LATEST_HISTORY,
    LIVE_WINDOWS,
    COLLECTION_TIMESTAMP,
    TableSpec,
)
from celltide.sources.json_records import parse_json_records
from celltide.storage.scratch import materialize, materialize_and_measure
from celltide.storage.table import Table
from celltide.storage.warehouse import Warehouse

ROWS_PER_FILE = 8_000_000  # About 128 MB of fact rows.

# Synthetic window values that should trigger any congestion rule or model.
SPIKE_VALUES = {
    "rolling_ul_utilization_pct": 98.75,
    "rolling_dl_throughput_mbps": 4.5,
    "rolling_active_ue_count": 46_500.0,
}
SPIKE_DURATION = timedelta(minutes=5)


def compact_history(
    history_df: DataFrame, warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the fact table by date and market, and return statistics for each partition."""
    table = warehouse.table(HISTORY)
    table.replace(history_df, rows_per_file)
    compacted_df = table.read().withColumn("file", F.col("_metadata.file_name"))
    return compacted_df.groupBy(*HISTORY.partition_by).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(CELL).alias("cells"),
        F.sum(DEVICES).alias("device_total"),
        F.max("load_ts").alias("last_load_ts"),
        F.count_distinct("file").alias("file_count"),
    )


def compact_in_place(
    warehouse: Warehouse,
    spec: TableSpec,
    day: date | None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact the files written by streaming micro-batches, for a whole table or a single day.

    No stream that writes to the affected data may be running or awaiting restart after a crash.
    """
    date_columns = [
        name for name in spec.partition_by if spec.schema[name].dataType == DATE
    ]
    if day and not date_columns:
        raise ValueError(f"{spec.name} is not partitioned by day")
    warehouse.table(spec).compact(
        rows_per_file, F.col(date_columns[0]) == day if day else None
    )


def rebuild_live_windows(history_df: DataFrame, warehouse: Warehouse) -> None:
    """Recompute the live windows table from the fact table, including late-arriving readings."""
    warehouse.table(LIVE_WINDOWS).replace(
        live_windows(history_df, size=history_df.count())
    )


def deduplicate_history(history_df: DataFrame, warehouse: Warehouse) -> None:
    """Write the latest fact row for each cell and timestamp to ``pm_history_latest``."""
    warehouse.table(LATEST_HISTORY).replace(
        get_latest_versions(history_df), keep_layout=True
    )


def merge_corrections(messages_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the JSON feed into the fact table, keyed by cell and timestamp.

    Returns the merged keys with a ``merge_action`` of ``updated`` or ``inserted``.
    """
    table = warehouse.table(HISTORY)
    records_df = parse_json_records(messages_df, keep=["arrived_at", "message_id"])
    event_seconds = epoch_seconds(COLLECTION_TIMESTAMP)
    latest_df, time_range = materialize_and_measure(
        get_latest_records(records_df),
        "corrections",
        first=F.min(event_seconds),
        last=F.max(event_seconds),
    )
    existing_df = table.read_span(time_range.first, time_range.last).select(
        *GRAIN, COLLECTION_DATE
    )
    matched_df = materialize(
        existing_df.join(latest_df, GRAIN, "left_semi").distinct(), "matches"
    )
    table.upsert(latest_df, GRAIN, matched_df)
    updated_df = matched_df.select(
        *GRAIN, F.lit("updated").alias("merge_action")
    ).distinct()
    return (
        latest_df.select(GRAIN)
        .join(updated_df, GRAIN, "left")
        .fillna({"merge_action": "inserted"})
    )


def with_merge_actions(history_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Add each row's ``merge_action`` from :func:`merge_corrections`, defaulting to ``kept``.

    Only rows whose timestamp falls on a date with an action are joined; the rest skip the shuffle.
    """
    epoch_day = F.unix_date(F.col(COLLECTION_TIMESTAMP).cast("date"))
    affected_days = [
        row[0] for row in actions_df.select(epoch_day).distinct().collect()
    ]
    is_affected = F.coalesce(epoch_day.isin(affected_days), F.lit(False))
    joined_df = join_dimension(
        history_df.filter(is_affected), actions_df, GRAIN, "left", salt_by="load_ts"
    )
    combined_df = joined_df.unionByName(
        history_df.filter(~is_affected), allowMissingColumns=True
    )
    return combined_df.fillna({"merge_action": "kept"})


def override_live_cell(
    warehouse: Warehouse,
    cell_id: str,
    now: datetime,
    values: Mapping[str, float] = SPIKE_VALUES,
) -> None:
    """Replace all of a cell's live windows with one synthetic window starting at ``now``."""
    window = {
        CELL: cell_id,
        "window_start": now,
        "window_end": now + SPIKE_DURATION,
        **values,
    }
    spike_df = create_literal_df(warehouse.spark, LIVE_WINDOWS.schema, [window])
    table = warehouse.table(LIVE_WINDOWS)
    table.delete_where(F.col(CELL) == cell_id)
    table.append(spike_df.withColumn("window_date", F.col("window_start").cast("date")))


def append_valid_rows(table: Table, df: DataFrame) -> DataFrame:
    """Append rows with no nulls in the table's required columns, and return the rejected rows."""
    is_valid = all_not_null(*table.spec.required)
    table.append(df.filter(is_valid))
    return df.filter(~is_valid)
