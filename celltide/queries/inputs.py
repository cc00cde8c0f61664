"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame

from celltide.operators.layout import repartition_if_small
from celltide.plans.windows import live_windows
from celltide.schemas import COUNTER_FILES, LIVE_WINDOWS, TOWER_MESSAGES, TableSpec
from celltide.sources.tower_csv import parse_timestamped_readings
from celltide.storage.warehouse import TableSource, Warehouse


def counter_files(tables: TableSource) -> DataFrame:
    return repartition_if_small(tables.read(COUNTER_FILES))


def load_timestamped_readings(tables: TableSource) -> DataFrame:
    """Load the recorded tower readings that have a timestamp, keeping ``arrived_at``."""
    return parse_timestamped_readings(
        repartition_if_small(tables.read(TOWER_MESSAGES)), keep=["arrived_at"]
    )


def load_live_windows(tables: TableSource, table_name: str) -> DataFrame:
    """Load or compute live windows from the table named ``table_name``.

    Windows computed from ``tower_messages`` include every reading. ``live_windows`` is the stored
    stream output, which excludes late readings and windows that are still open.
    """
    if table_name not in (TOWER_MESSAGES.name, LIVE_WINDOWS.name):
        raise ValueError(
            f"windows come from {TOWER_MESSAGES.name} or {LIVE_WINDOWS.name}"
        )
    use_stored = table_name == LIVE_WINDOWS.name
    return (
        tables.read(LIVE_WINDOWS)
        if use_stored
        else live_windows(load_timestamped_readings(tables))
    )


def copy_to_scratch_warehouse(tables: TableSource, *specs: TableSpec) -> Warehouse:
    """Copy the given tables to a new scratch warehouse, for jobs that modify them in place."""
    warehouse = Warehouse.scratch(tables.spark)
    for spec in specs:
        warehouse.table(spec).replace(tables.read(spec))
    return warehouse
