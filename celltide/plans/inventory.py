"""Cell inventory profiling and reconciliation against the fact table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.operators.joins import join_dimension
from celltide.operators.quality import profile_keys
from celltide.plans.calendar import EVENT_ID
from celltide.plans.network import VENUE_ID
from celltide.schemas import CELL, COLLECTION_TIMESTAMP

# Maps each denormalized fact-table column to its source column in the inventory.
DENORMALIZED_ATTRIBUTES = {
    "enb_id": "enb_id",
    "market": "market",
    "technology": "carrier_technology",
}


def build_key_report(tables: Mapping[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Report row and key counts for ``tables``, a mapping of name to (DataFrame, key columns)."""
    profiles = (
        profile_keys(df, key_columns).select(F.lit(name).alias("table_name"), "*")
        for name, (df, key_columns) in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def profile_markets(topology: DataFrame) -> DataFrame:
    return topology.groupBy("market").agg(
        F.count("*").alias("cell_sectors"),
        F.count_distinct("site_id").alias("sites"),
        F.count("special_venue_id").alias("venue_cells"),
        F.count_distinct("carrier_technology").alias("tech_types"),
    )


def summarize_venues(topology: DataFrame, calendar: DataFrame) -> DataFrame:
    """Summarize cells, sites, capacity and booked events for each venue the network serves."""
    venue_stats = (
        topology.filter(F.isnotnull("special_venue_id"))
        .groupBy(F.col("special_venue_id").alias(VENUE_ID))
        .agg(
            F.count("*").alias("cells"),
            F.count_distinct("site_id").alias("sites"),
            F.sum("max_dl_capacity_mbps").alias("capacity_mbps"),
        )
    )
    event_counts = calendar.groupBy(VENUE_ID).agg(
        F.count_distinct(EVENT_ID).alias("booked_events")
    )
    return venue_stats.join(event_counts, VENUE_ID, "left").fillna({"booked_events": 0})


def find_unmatched_cells(history: DataFrame, topology: DataFrame) -> DataFrame:
    """Find cells that are only in the fact table (``orphan``) or the inventory (``silent``)."""
    reporting_cells = (
        history.filter(F.isnotnull(CELL))
        .groupBy(CELL)
        .agg(*_occurrence_aggregates("history_rows"))
    )
    inventory_cells = topology.select(CELL, "market", F.lit(True).alias("listed"))
    finding = F.when(F.isnull("listed"), "orphan").when(
        F.isnull("history_rows"), "silent"
    )
    return (
        reporting_cells.join(inventory_cells, CELL, "full")
        .select(
            CELL,
            finding.alias("finding"),
            "market",
            "history_rows",
            "first_seen",
            "last_seen",
        )
        .filter(F.isnotnull("finding"))
        .fillna({"history_rows": 0})
    )


def find_attribute_drift(history: DataFrame, topology: DataFrame) -> DataFrame:
    """Find each cell's stored attribute values that differ from the inventory, with time ranges."""
    variants = history.groupBy(CELL, *DENORMALIZED_ATTRIBUTES).agg(
        *_occurrence_aggregates("row_count")
    )
    inventory = topology.select(
        CELL, F.struct(*DENORMALIZED_ATTRIBUTES.values()).alias("listed")
    )
    comparisons = (
        F.struct(
            F.lit(fact_column).alias("attribute"),
            F.col(fact_column).alias("stored_value"),
            F.col("listed")[inventory_column].alias("topology_value"),
        )
        for fact_column, inventory_column in DENORMALIZED_ATTRIBUTES.items()
    )
    return (
        join_dimension(variants, inventory, [CELL], salt_by=None)
        .select("*", F.inline(F.array(*comparisons)))
        .filter(~F.equal_null("stored_value", "topology_value"))
        .groupBy(CELL, "attribute", "stored_value", "topology_value")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _occurrence_aggregates(count_alias: str) -> list[Column]:
    return [
        F.count("*").alias(count_alias),
        F.min(COLLECTION_TIMESTAMP).alias("first_seen"),
        F.max(COLLECTION_TIMESTAMP).alias("last_seen"),
    ]
