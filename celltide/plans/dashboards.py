"""Summaries of the fact table for dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import DAY, HOUR, add_seconds, floor_time
from celltide.operators.joins import join_dimension
from celltide.operators.quality import all_not_null
from celltide.operators.ranking import top_n
from celltide.operators.skew import repartition_by_key
from celltide.plans.windows import KPI_WINDOW
from celltide.schemas import (
    AVAILABILITY,
    CELL,
    COLLECTION_DATE,
    LOAD,
    COLLECTION_TIMESTAMP,
)

NIGHTLY_RUN_HOUR = 2


def rank_top_windows(kpis: DataFrame, limit: int = 10) -> DataFrame:
    """Return two ranked lists of KPI windows: the ``busiest`` and the ``latest``."""
    output_cols = [
        CELL,
        "market",
        "window_start",
        "dl_prb_util_mean",
        "dl_prb_util_max",
    ]
    output_cols.append("active_ue_count_max")
    latest_first = [F.desc("window_start"), CELL, "market"]

    def build_ranking(list_name: str, order_by: list[Column | str]) -> DataFrame:
        top_windows = top_n(kpis.select(output_cols), order_by, limit, "list_rank")
        return top_windows.select(
            F.lit(list_name).alias("list_name"), "list_rank", *output_cols
        )

    busiest = build_ranking(
        "busiest", [F.desc_nulls_last("dl_prb_util_mean"), *latest_first]
    )
    return busiest.unionByName(build_ranking("latest", latest_first))


def find_restated_windows(
    history: DataFrame, run_hour: int = NIGHTLY_RUN_HOUR
) -> DataFrame:
    """Return published and restated load for KPI windows with rows loaded after the nightly run."""
    nightly_run_ts = add_seconds(
        F.col(COLLECTION_DATE).cast("timestamp_ntz"), DAY + run_hour * HOUR
    )
    is_late = F.col("load_ts") > nightly_run_ts
    key_cols = [COLLECTION_DATE, CELL, "market", "window_start"]
    measurements = history.filter(
        all_not_null(CELL, "market", COLLECTION_DATE, COLLECTION_TIMESTAMP)
    ).withColumn("window_start", floor_time(COLLECTION_TIMESTAMP, KPI_WINDOW))
    measurements = repartition_by_key(
        measurements.select(*key_cols, LOAD, "load_ts"), key_cols, history.count()
    )
    windows = measurements.groupBy(key_cols).agg(
        F.count_if(~is_late).alias("on_time_rows"),
        F.count_if(is_late).alias("late_rows"),
        F.avg(F.when(~is_late, F.col(LOAD))).alias("published_mean"),
        F.avg(LOAD).alias("restated_mean"),
        F.max(LOAD).alias("restated_max"),
    )
    return windows.filter(F.col("late_rows") > 0)


def build_network_rollup(history: DataFrame, topology: DataFrame) -> DataFrame:
    """Roll up daily metrics at the site, cluster, market and network levels.

    Rows are pre-aggregated to one per cell and day before the inventory join and the four grouping
    sets, so a plain row count gives the number of distinct cells.
    """
    hierarchy = ["market", "cluster", "site_id"]
    daily_cell_stats = (
        history.filter(all_not_null(COLLECTION_DATE, CELL))
        .groupBy(COLLECTION_DATE, CELL)
        .agg(
            F.count("*").alias("samples"),
            F.sum(LOAD).alias("load_sum"),
            F.count(LOAD).alias("load_count"),
            F.max(LOAD).alias("peak_load"),
            F.sum(AVAILABILITY).alias("availability_sum"),
            F.count(AVAILABILITY).alias("availability_count"),
            F.count_if("is_outage").alias("outage_rows"),
            F.count_if("is_saturated").alias("saturated_rows"),
        )
    )
    enriched = join_dimension(
        daily_cell_stats, topology.select(CELL, *hierarchy), [CELL], salt_by=None
    )
    kpi_level = (
        F.when(F.grouping("market") == 1, "network")
        .when(F.grouping("cluster") == 1, "market")
        .when(F.grouping("site_id") == 1, "cluster")
        .otherwise("site")
    )
    metrics = {
        "samples": F.sum("samples"),
        "cells": F.count("*"),
        "mean_load": F.try_divide(F.sum("load_sum"), F.sum("load_count")),
        "peak_load": F.max("peak_load"),
        "mean_availability": F.try_divide(
            F.sum("availability_sum"), F.sum("availability_count")
        ),
        "outage_rows": F.sum("outage_rows"),
        "saturated_rows": F.sum("saturated_rows"),
    }
    grouping_sets = [
        [COLLECTION_DATE, *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    return (
        enriched.groupingSets(grouping_sets, COLLECTION_DATE, *hierarchy)
        .agg(
            kpi_level.alias("kpi_level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select(COLLECTION_DATE, "kpi_level", *hierarchy, *metrics)
    )


def estimate_load_percentiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of load per market and day.

    Each estimate is an observed value of its group, with a rank error of at most
    ``samples / accuracy``.
    """
    quantiles = {"load_p50": 0.5, "load_p95": 0.95, "load_p99": 0.99}
    estimates = F.percentile_approx(LOAD, list(quantiles.values()), accuracy)
    return (
        history.filter(all_not_null("market", COLLECTION_DATE, LOAD))
        .groupBy("market", COLLECTION_DATE)
        .agg(
            F.count("*").alias("samples"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def estimate_distinct_cells(
    history: DataFrame, log2_sketch_size: int = 14
) -> DataFrame:
    """Estimate distinct reporting, saturated and outage cells per market and day.

    A null date marks the total across all days. Theta sketches are exact up to their size and
    within about one percent beyond it. The daily sketches are merged for the total, so the table
    is scanned once.
    """
    conditions = {
        "reporting_cells": F.lit(True),
        "saturated_cells": F.col("is_saturated"),
        "outage_cells": F.col("is_outage"),
    }
    daily_sketches = (
        history.filter(all_not_null(CELL, "market", COLLECTION_DATE))
        .groupBy("market", COLLECTION_DATE)
        .agg(
            F.count("*").alias("samples"),
            *(
                F.theta_sketch_agg(
                    F.when(condition, F.xxhash64(CELL)), log2_sketch_size
                ).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    return (
        daily_sketches.withColumn(
            COLLECTION_DATE, F.explode(F.array(COLLECTION_DATE, F.lit(None)))
        )
        .groupBy("market", COLLECTION_DATE)
        .agg(
            F.sum("samples").alias("samples"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, log2_sketch_size)
                ).alias(name)
                for name in conditions
            ),
        )
    )
