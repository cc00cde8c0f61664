"""Queries for the feature store and time-based variants of its lag and rolling features."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.jobs.features import add_feature_day, backfill_events, build_feature_store
from celltide.ml.datasets import market_extract
from celltide.plans import features
from celltide.plans.feature_drift import compute_incremental_drift
from celltide.plans.history import (
    select_columns_through,
    filter_by_collection_date,
    exclude_outages,
)
from celltide.plans.network import Network
from celltide.queries.defaults import MARKET, RUN_DATE
from celltide.schemas import (
    CALENDAR,
    CELL,
    FEATURES,
    HISTORY,
    LOAD,
    NEIGHBORS,
    COLLECTION_TIMESTAMP,
    TOPOLOGY,
)
from celltide.storage.warehouse import Warehouse, open_tables


def feature_store_build(spark: SparkSession, source: str) -> DataFrame:
    """Build the full feature store: temporal, lag, rolling, neighbor and next-event features."""
    tables = open_tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    build_feature_store(tables.read(HISTORY), Network.read(tables), warehouse)
    return warehouse.read(FEATURES)


def feature_store_daily_increment(
    spark: SparkSession, source: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the feature rows the nightly job adds for ``day``, using an eight-day lookback."""
    tables = open_tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    add_feature_day(tables.read(HISTORY), Network.read(tables), warehouse, day)
    return filter_by_collection_date(warehouse.read(FEATURES), day)


def feature_store_event_backfill(spark: SparkSession, source: str) -> DataFrame:
    """Backfill the active-event columns in place on a table of cell loads and return it."""
    tables = open_tables(spark, source)
    warehouse = _write_features_by_market(
        exclude_outages(tables.read(HISTORY)).select(
            CELL, COLLECTION_TIMESTAMP, "market", LOAD
        )
    )
    backfill_events(tables.read(TOPOLOGY), tables.read(CALENDAR), warehouse)
    return warehouse.read(FEATURES)


def feature_increment_drift(
    spark: SparkSession, source: str, day: date = RUN_DATE
) -> DataFrame:
    """Measure a day's drift from late-arriving data and the short lookback, per cell and feature."""
    tables = open_tables(spark, source)
    return compute_incremental_drift(tables.read(HISTORY), tables.read(NEIGHBORS), day)


def market_feature_extract(
    spark: SparkSession,
    source: str,
    market: str = MARKET,
    tier: str = features.CONFIDENCE_TIER,
    stored: bool = False,
) -> DataFrame:
    """Read one market's lag and rolling features from a feature table partitioned by market.

    If ``stored`` is true, use the source's existing feature store. Otherwise, build one first.
    """
    if stored:
        return market_extract(open_tables(spark, source).read(FEATURES), market, tier)
    history_df = select_columns_through(
        exclude_outages(open_tables(spark, source).read(HISTORY)), LOAD
    )
    lagged_df = features.with_load_history(history_df)
    features_df = lagged_df.withColumn(
        "confidence_tier", F.lit(features.CONFIDENCE_TIER)
    )
    return market_extract(
        _write_features_by_market(features_df).read(FEATURES), market, tier
    )


def time_true_lags(spark: SparkSession, source: str) -> DataFrame:
    """Return each cell's load per 15-minute slot with exact time lags of 15 minutes to 7 days."""
    return features.compute_time_based_lags(open_tables(spark, source).read(HISTORY))


def time_true_rolling_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute each cell's load mean and standard deviation over trailing 1h and 24h time windows."""
    return features.compute_time_based_rolling_stats(
        open_tables(spark, source).read(HISTORY)
    )


def _write_features_by_market(rows: DataFrame) -> Warehouse:
    """Return a scratch warehouse with ``rows`` as its feature table, partitioned by market.

    The table has only the columns of ``rows``.
    """
    warehouse = Warehouse.scratch(rows.sparkSession)
    spec = replace(FEATURES, schema=rows.schema, partition_by=("market",)).requiring([])
    warehouse.table(spec).replace(rows)
    return warehouse
