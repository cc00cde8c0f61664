"""Capacity planning reports on cell utilization and its effect on radio quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.radio import planned_load, status_flags
from celltide.operators.joins import join_dimension
from celltide.operators.ranking import top_n_per_key
from celltide.plans.history import exclude_outages
from celltide.plans.network import with_topology
from celltide.schemas import AVAILABILITY, CELL, LOAD, THROUGHPUT, COLLECTION_TIMESTAMP


def compare_load_to_plan(history: DataFrame, topology: DataFrame) -> DataFrame:
    """Compare each measurement with the planned load for its venue type, hour and weekday."""
    expected_load = planned_load(
        F.col("venue_type"), F.col(COLLECTION_TIMESTAMP)
    ).alias("expected_load")
    return (
        with_topology(exclude_outages(history), topology, "venue_type", how="inner")
        .select(CELL, COLLECTION_TIMESTAMP, "venue_type", LOAD, expected_load)
        .withColumn("load_ratio", F.col(LOAD) / F.col("expected_load"))
    )


def find_busy_hours(history: DataFrame, topology: DataFrame) -> DataFrame:
    """Return each cell's daily busy hour, with its throughput as a share of rated capacity."""
    hourly_stats = (
        exclude_outages(history)
        .filter(F.isnotnull(LOAD))
        .groupBy(
            CELL,
            F.col(COLLECTION_TIMESTAMP).cast("date").alias("busy_date"),
            F.hour(COLLECTION_TIMESTAMP).alias("busy_hour"),
        )
        .agg(
            F.avg(LOAD).alias("busy_load"),
            F.count("*").alias("samples"),
            F.avg(THROUGHPUT).alias("busy_throughput_mbps"),
        )
    )
    busy_hours = top_n_per_key(
        hourly_stats, [CELL, "busy_date"], [F.desc("busy_load"), "busy_hour"], 1, "rank"
    )
    rated_capacity = topology.select(CELL, "max_dl_capacity_mbps")
    capacity_share = F.try_divide("busy_throughput_mbps", "max_dl_capacity_mbps").alias(
        "capacity_share"
    )
    with_capacity = join_dimension(
        busy_hours, rated_capacity, [CELL], "left", salt_by=None
    )
    return with_capacity.select(*hourly_stats.columns, capacity_share)


def summarize_radio_quality(records: DataFrame, topology: DataFrame) -> DataFrame:
    """Average the radio-quality counters by market, band and saturation status.

    The fact table does not store these counters, so this uses raw records with 100% availability.
    """
    healthy_records = records.filter(
        (F.col(AVAILABILITY) == 100) & F.col(LOAD).between(0, 100)
    )
    is_saturated = status_flags("batch")["is_saturated"].alias("is_saturated")
    return (
        with_topology(healthy_records, topology, "market", "carrier_band", how="inner")
        .groupBy("market", "carrier_band", is_saturated)
        .agg(
            F.count("*").alias("records"),
            F.avg("volte_sessions_active").alias("mean_volte_sessions"),
            F.avg("handover_success_rate").alias("mean_handover_success"),
            F.avg("cqi_mean").alias("mean_cqi"),
            F.avg("sinr_mean_db").alias("mean_sinr_db"),
        )
    )
