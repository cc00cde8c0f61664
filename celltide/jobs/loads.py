"""Jobs that load the inventory, neighbor lists and calendar from exported files."""

import logging

from pyspark.sql import DataFrame

from celltide.operators.layout import repartition_if_small
from celltide.plans.neighbors import LINK_KEY, NEIGHBORS_PER_CELL, find_nearest_cells
from celltide.schemas import CALENDAR, UNREADABLE_FILES, TableSpec
from celltide.sinks.csv_files import export_csv
from celltide.sources.exports import (
    parse_csv_files,
    parse_json_files,
    read_csv_folder,
    find_unreadable_json_files,
)
from celltide.storage.scratch import materialize
from celltide.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_csv_folder(folder: str, warehouse: Warehouse, spec: TableSpec) -> None:
    """Create or replace a table, such as the topology, from a folder of CSV exports."""
    warehouse.table(spec).replace(read_csv_folder(warehouse.spark, folder, spec.schema))


def load_csv_table(files_df: DataFrame, warehouse: Warehouse, spec: TableSpec) -> None:
    """Create or replace a table from CSV exports stored in a DataFrame of files."""
    warehouse.table(spec).replace(
        parse_csv_files(repartition_if_small(files_df), spec.schema)
    )


def load_calendar(files_df: DataFrame, warehouse: Warehouse) -> None:
    """Create or replace the calendar from JSON exports.

    Corrupt files do not fail the load; they are recorded in the ``unreadable_files`` table.
    """
    warehouse.table(CALENDAR).replace(
        parse_json_files(repartition_if_small(files_df), CALENDAR.schema)
    )
    error_table = warehouse.table(UNREADABLE_FILES)
    error_table.replace(find_unreadable_json_files(files_df))
    if skipped_count := error_table.read().count():
        logger.warning(
            "Skipped %d unreadable event files, listed in %s",
            skipped_count,
            error_table.name,
        )


def derive_neighbor_lists(
    topology_df: DataFrame, folder: str, num_neighbors: int = NEIGHBORS_PER_CELL
) -> DataFrame:
    """Export each cell's nearest neighbors to ``folder/neighbors`` as input for the neighbor load.

    Returns the links with their ranks and distances.
    """
    links_df = materialize(
        find_nearest_cells(topology_df, num_neighbors), "nearest-cells"
    )
    export_csv(links_df.select(LINK_KEY), folder, "neighbors")
    return links_df
