"""Queries for maintaining the fact table and detecting gaps and inconsistencies in it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from celltide.jobs import maintenance
from celltide.operators.layout import repartition_if_small
from celltide.operators.quality import profile_nulls
from celltide.plans import coverage
from celltide.plans.feed_audits import compare_status_rules
from celltide.plans.history import mask_device_counts
from celltide.queries.defaults import FIRST_SLOT, LAST_SLOT, RELAXED_COLUMNS
from celltide.queries.inputs import copy_to_scratch_warehouse
from celltide.schemas import (
    HISTORY,
    JSON_MESSAGES,
    LATEST_HISTORY,
    MEASUREMENT_SCHEMA,
    STRICT_HISTORY,
    TOPOLOGY,
)
from celltide.storage.scratch import materialize
from celltide.storage.warehouse import Warehouse, open_tables


def compact_history_layout(
    spark: SparkSession, source: str, rows_per_file: int = maintenance.ROWS_PER_FILE
) -> DataFrame:
    """Compact the fact table by date and market, and count rows, cells and files per partition."""
    history_df = open_tables(spark, source).read(HISTORY)
    return maintenance.compact_history(
        history_df, Warehouse.scratch(spark), rows_per_file
    )


def history_keep_latest(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the fact table, keeping the latest stored record per cell and timestamp."""
    warehouse = Warehouse.scratch(spark)
    maintenance.deduplicate_history(open_tables(spark, source).read(HISTORY), warehouse)
    return warehouse.read(LATEST_HISTORY)


def merge_feed_into_history(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the JSON feed into the fact table and label each row kept, updated or inserted."""
    tables = open_tables(spark, source)
    warehouse = copy_to_scratch_warehouse(tables, HISTORY)
    actions_df = maintenance.merge_corrections(
        repartition_if_small(tables.read(JSON_MESSAGES)), warehouse
    )
    actions_df = materialize(actions_df, "merge-actions")
    labeled_df = maintenance.with_merge_actions(warehouse.read(HISTORY), actions_df)
    return labeled_df.select(*MEASUREMENT_SCHEMA.names, "merge_action").fillna(
        {"merge_action": "kept"}
    )


def relax_curated_constraints(
    spark: SparkSession, source: str, relaxed: Sequence[str] = RELAXED_COLUMNS
) -> DataFrame:
    """Relax NOT NULL constraints on a strict fact table, then append the valid history rows.

    Return one row per column: whether it is required before and after the change, its stored
    value and null counts, and its null count among the rejected rows.
    """
    table = Warehouse.scratch(spark).table(STRICT_HISTORY).create()
    before_df = table.describe().selectExpr(
        "column_name", "ordinal", "required AS required_before"
    )
    table.relax(relaxed)
    after_df = table.describe().selectExpr("column_name", "required AS required_after")
    rejected_df = maintenance.append_valid_rows(
        table, open_tables(spark, source).read(HISTORY)
    )
    stored_counts_df = profile_nulls(table.read()).toDF(
        "column_name", "stored_values", "stored_nulls"
    )
    rejected_counts_df = profile_nulls(rejected_df).selectExpr(
        "column_name", "nulls AS refused_nulls"
    )
    return (
        before_df.join(after_df, "column_name")
        .join(stored_counts_df, "column_name")
        .join(rejected_counts_df, "column_name")
    )


def mask_user_counts(spark: SparkSession, source: str) -> DataFrame:
    """Mask the fact table for publication by rounding device counts to the nearest ten."""
    return mask_device_counts(open_tables(spark, source).read(HISTORY))


def status_rule_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare outage and saturation counts per market and day across the three status rules."""
    return compare_status_rules(open_tables(spark, source).read(HISTORY))


def dense_reporting_grid(
    spark: SparkSession,
    source: str,
    first: datetime = FIRST_SLOT,
    last: datetime = LAST_SLOT,
) -> DataFrame:
    """Return one row per inventory cell and 15-minute slot, whether or not the cell reported."""
    tables = open_tables(spark, source)
    return coverage.build_reporting_grid(
        tables.read(HISTORY), tables.read(TOPOLOGY), first, last
    )


def reporting_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find the intervals in which a cell reported no measurements."""
    return coverage.find_reporting_gaps(open_tables(spark, source).read(HISTORY))


def outage_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return the start time and observed recovery time of each cell outage."""
    return coverage.find_outages(open_tables(spark, source).read(HISTORY))
