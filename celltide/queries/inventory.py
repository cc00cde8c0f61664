"""Queries for loading the cell inventory and reconciling it with the measurements."""

from pyspark.sql import DataFrame, SparkSession

from celltide.jobs.loads import load_csv_table
from celltide.operators.layout import repartition_if_small
from celltide.plans import inventory
from celltide.plans.calendar import EVENT_ID
from celltide.plans.history import GRAIN
from celltide.plans.neighbors import LINK_KEY
from celltide.schemas import (
    CALENDAR,
    CELL,
    EXPORT_FILES,
    HISTORY,
    NEIGHBORS,
    TOPOLOGY,
    TableSpec,
)
from celltide.sources.exports import infer_csv_types
from celltide.sources.files import filter_by_folders
from celltide.storage.warehouse import TableSource, Warehouse, open_tables


def load_topology(spark: SparkSession, source: str) -> DataFrame:
    """Load the typed cell inventory from its CSV exports."""
    return _load_csv(open_tables(spark, source), "topology", TOPOLOGY)


def load_neighbors(spark: SparkSession, source: str) -> DataFrame:
    """Load the directed neighbor lists from their CSV exports as is."""
    return _load_csv(open_tables(spark, source), "neighbors", NEIGHBORS)


def csv_schema_inference(spark: SparkSession, source: str) -> DataFrame:
    """Return the inferred type of each exported CSV column and the values that determine it."""
    files_df = open_tables(spark, source).read(EXPORT_FILES)
    return infer_csv_types(
        repartition_if_small(filter_by_folders(files_df, "topology", "neighbors"))
    )


def load_check_report(spark: SparkSession, source: str) -> DataFrame:
    """Count rows, missing keys and duplicate keys in the inventory, calendar and fact tables."""
    tables = open_tables(spark, source)
    table_keys = (
        (TOPOLOGY, [CELL]),
        (NEIGHBORS, LINK_KEY),
        (CALENDAR, [EVENT_ID]),
        (HISTORY, GRAIN),
    )
    return inventory.build_key_report(
        {spec.name: (tables.read(spec), key_cols) for spec, key_cols in table_keys}
    )


def topology_market_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarize sectors, sites, venue cells and technologies per market."""
    return inventory.profile_markets(open_tables(spark, source).read(TOPOLOGY))


def venue_directory(spark: SparkSession, source: str) -> DataFrame:
    """List the venues served by the network with their cells, capacity and booked events."""
    tables = open_tables(spark, source)
    return inventory.summarize_venues(tables.read(TOPOLOGY), tables.read(CALENDAR))


def orphan_and_silent_cells(spark: SparkSession, source: str) -> DataFrame:
    """Find reporting cells missing from the inventory, and inventory cells with no measurements."""
    tables = open_tables(spark, source)
    return inventory.find_unmatched_cells(tables.read(HISTORY), tables.read(TOPOLOGY))


def topology_drift_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find stored controller, market and technology values that differ from the inventory."""
    tables = open_tables(spark, source)
    return inventory.find_attribute_drift(tables.read(HISTORY), tables.read(TOPOLOGY))


def _load_csv(tables: TableSource, folder: str, spec: TableSpec) -> DataFrame:
    warehouse = Warehouse.scratch(tables.spark)
    load_csv_table(
        filter_by_folders(tables.read(EXPORT_FILES), folder), warehouse, spec
    )
    return warehouse.read(spec)
