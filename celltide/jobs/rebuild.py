"""Full rebuild of the warehouse from the raw counter files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.jobs.curation import curate_files
from celltide.jobs.features import backfill_events, build_feature_store
from celltide.plans.network import Network
from celltide.schemas import CELL, COLLECTION_DATE, FEATURES, HISTORY, QUARANTINE
from celltide.storage.warehouse import Warehouse


def rebuild_from_files(
    files_df: DataFrame, network: Network, warehouse: Warehouse
) -> None:
    """Reset the tables, curate all files, build the feature store and backfill events."""
    for spec in (HISTORY, QUARANTINE):
        warehouse.table(spec).create().truncate()
    warehouse.table(FEATURES).drop()
    curate_files(files_df, network.topology, warehouse)
    build_feature_store(warehouse.read(HISTORY), network, warehouse)
    backfill_events(network.topology, network.calendar, warehouse)


def summarize_rebuild(warehouse: Warehouse) -> DataFrame:
    """Summarize the curated rows and the feature rows derived from them, per cell and date."""
    curated_df = warehouse.read(HISTORY).select(
        CELL, COLLECTION_DATE, F.lit(True).alias("curated")
    )
    return (
        curated_df.unionByName(warehouse.read(FEATURES), allowMissingColumns=True)
        .groupBy(CELL, COLLECTION_DATE)
        .agg(
            F.count("curated").alias("curated_rows"),
            F.count_if(F.isnull("curated")).alias("feature_rows"),
            F.count_if(F.col("active_event_flag") == 1).alias("event_rows"),
            F.avg("prb_lag_1").alias("mean_lag_1"),
            F.avg("prb_roll_mean_24hr").alias("mean_roll_24hr"),
            F.avg("neighbor_avg_prb_util_t1").alias("mean_neighbor_load"),
        )
    )
