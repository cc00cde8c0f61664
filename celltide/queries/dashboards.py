"""Queries for daily KPIs, the nightly pipeline and capacity reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from celltide.jobs.events import OUTBOX_FOLDER
from celltide.jobs.kpis import add_kpi_day
from celltide.jobs.nightly import summarize_nightly_run, run_nightly_pipeline
from celltide.plans import capacity, dashboards
from celltide.plans.core_network import summarize_daily_node_health
from celltide.plans.windows import kpi_windows
from celltide.queries.defaults import RUN_DATE
from celltide.queries.inputs import copy_to_scratch_warehouse
from celltide.schemas import CALENDAR, CORE_PROBES, HISTORY, KPI_WINDOWS, TOPOLOGY
from celltide.sinks.messages import folder_sink
from celltide.storage.warehouse import Warehouse, open_tables


def daily_kpi_windows(
    spark: SparkSession, source: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the five-minute KPIs per cell and market that the nightly job writes for ``day``."""
    warehouse = Warehouse.scratch(spark)
    add_kpi_day(open_tables(spark, source).read(HISTORY), warehouse, day)
    return warehouse.read_or_empty(KPI_WINDOWS).drop("window_date", "run_date")


def nightly_run(spark: SparkSession, source: str, day: date = RUN_DATE) -> DataFrame:
    """Run the nightly event, feature and KPI jobs and summarize their output per cell."""
    tables = open_tables(spark, source)
    warehouse = copy_to_scratch_warehouse(tables, CALENDAR)
    run_nightly_pipeline(
        tables, warehouse, day, folder_sink(warehouse.path(OUTBOX_FOLDER))
    )
    return summarize_nightly_run(warehouse, day)


def top_kpi_windows(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten busiest and the ten most recent five-minute windows in the full history."""
    return dashboards.rank_top_windows(
        kpi_windows(open_tables(spark, source).read(HISTORY))
    )


def late_kpi_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Find the KPI windows that need restating because rows were loaded after the nightly run."""
    return dashboards.find_restated_windows(open_tables(spark, source).read(HISTORY))


def network_kpi_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up daily load, availability, outages and saturation by site, cluster, market and network."""
    tables = open_tables(spark, source)
    return dashboards.build_network_rollup(tables.read(HISTORY), tables.read(TOPOLOGY))


def approx_load_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of load per market and day."""
    return dashboards.estimate_load_percentiles(
        open_tables(spark, source).read(HISTORY)
    )


def approx_saturated_cells(spark: SparkSession, source: str) -> DataFrame:
    """Estimate counts of reporting, saturated and failed cells per market, daily and overall."""
    return dashboards.estimate_distinct_cells(open_tables(spark, source).read(HISTORY))


def cell_busy_hour(spark: SparkSession, source: str) -> DataFrame:
    """Find each cell's daily busy hour and the share of its rated throughput used in that hour."""
    tables = open_tables(spark, source)
    return capacity.find_busy_hours(tables.read(HISTORY), tables.read(TOPOLOGY))


def expected_load_deviation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the ratio of each measurement's load to the planned load for its location and time."""
    tables = open_tables(spark, source)
    return capacity.compare_load_to_plan(tables.read(HISTORY), tables.read(TOPOLOGY))


def core_node_daily_health(spark: SparkSession, source: str) -> DataFrame:
    """Summarize daily load, packet loss, latency and reporting completeness per core node."""
    return summarize_daily_node_health(open_tables(spark, source).read(CORE_PROBES))
