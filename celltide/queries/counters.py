"""Queries for curating and auditing raw counter files and for exporting measurements."""

from pyspark.sql import DataFrame, SparkSession

from celltide.jobs import exports
from celltide.jobs.curation import curate_files
from celltide.jobs.rebuild import rebuild_from_files, summarize_rebuild
from celltide.plans import capacity, feed_audits
from celltide.plans.network import Network
from celltide.queries.inputs import counter_files
from celltide.schemas import CORE_PROBES, HISTORY, QUARANTINE, TOPOLOGY
from celltide.sinks.counter_xml import export_counter_files
from celltide.sources.counter_xml import parse_counter_files
from celltide.storage.scratch import new_scratch_path
from celltide.storage.warehouse import TableSource, Warehouse, open_tables


def curate_counters(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw XML records that pass validation, as stored in the fact table."""
    return (
        _build_curated_warehouse(open_tables(spark, source))
        .read(HISTORY)
        .drop("load_ts")
    )


def quarantine_counters(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw XML records that fail validation, each with its first failed rule."""
    return _build_curated_warehouse(open_tables(spark, source)).read(QUARANTINE)


def rebuild_from_raw_counters(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the fact table and feature store, and summarize the result per cell and date."""
    tables = open_tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    rebuild_from_files(counter_files(tables), Network.read(tables), warehouse)
    return summarize_rebuild(warehouse)


def counter_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Count raw records per day, market and validation outcome."""
    tables = open_tables(spark, source)
    records = parse_counter_files(counter_files(tables))
    return feed_audits.build_quality_scorecard(records, tables.read(TOPOLOGY))


def counter_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report each file's size, record count and time range, and flag truncated or duplicate files."""
    return feed_audits.audit_counter_files(counter_files(open_tables(spark, source)))


def radio_quality_by_band(spark: SparkSession, source: str) -> DataFrame:
    """Report voice sessions, handover success and signal quality by market, band and saturation."""
    tables = open_tables(spark, source)
    return capacity.summarize_radio_quality(
        parse_counter_files(counter_files(tables)), tables.read(TOPOLOGY)
    )


def export_counter_xml(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Export the fact table as one gzip XML file per cell and month, and return the manifest."""
    history = open_tables(spark, source).read(HISTORY)
    return export_counter_files(
        history, folder or new_scratch_path(spark, "counter-export")
    )


def counter_export_reconciliation(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Check per cell and month that the exported XML files exactly match the stored rows.

    If no ``folder`` of existing exports is given, the fact table is first exported to scratch space.
    """
    history = open_tables(spark, source).read(HISTORY)
    if folder is None:
        folder = new_scratch_path(spark, "counter-export")
        export_counter_files(history, folder)
    return exports.reconcile_counter_export(history, folder)


def export_core_probes_monthly(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Export the core-network probes to monthly gzip CSV folders and read them back."""
    folder = folder or new_scratch_path(spark, "probe-export")
    exports.export_probes(open_tables(spark, source).read(CORE_PROBES), folder)
    return exports.read_exported_probes(spark, folder)


def _build_curated_warehouse(tables: TableSource) -> Warehouse:
    warehouse = Warehouse.scratch(tables.spark)
    curate_files(counter_files(tables), tables.read(TOPOLOGY), warehouse)
    return warehouse
