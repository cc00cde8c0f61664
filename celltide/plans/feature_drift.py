"""Measure the drift between a day's incremental nightly features and a full rebuild."""

from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltide.functions.clock import timestamp_literal
from celltide.operators.joins import join_dimension
from celltide.operators.skew import find_hot_keys, repartition_by_key
from celltide.plans.features import LOAD_FEATURES, LOOK_BACK_DAYS, build_load_features
from celltide.plans.history import GRAIN, filter_by_collection_date, exclude_outages
from celltide.schemas import CELL, COLLECTION_TIMESTAMP
from celltide.storage.scratch import materialize

NIGHTLY_RUN_TIME = time(2)
TOLERANCE = 0.001
# The (old, new) feature versions for each comparison.
COMPARISONS = {
    "late_loads": ("nightly", "rerun"),
    "look_back": ("rerun", "full"),
    "total": ("nightly", "full"),
}


def compute_incremental_drift(
    history: DataFrame, neighbors: DataFrame, day: date
) -> DataFrame:
    """Count the day's missing and changed rows per comparison, cell and feature.

    ``nightly`` uses the lookback data loaded by the time of the nightly run, ``rerun`` uses all
    data in the lookback window, and ``full`` uses the entire history.
    """
    comparison_structs = (
        F.struct(
            F.lit(name).alias("comparison"),
            F.col(old).alias("old"),
            F.col(new).alias("new"),
        )
        for name, (old, new) in COMPARISONS.items()
    )
    version_pairs = _align_feature_versions(history, neighbors, day).select(
        CELL, F.inline(F.array(*comparison_structs))
    )
    feature_names = F.lit(list(LOAD_FEATURES))
    exploded = version_pairs.select(
        "*", F.posexplode(feature_names).alias("n", "feature_name")
    )
    old = F.col("old")[F.col("n")]
    new = F.col("new")[F.col("n")]
    is_paired = F.isnotnull("old")
    abs_diff = F.when(F.abs(old - new) > TOLERANCE, F.abs(old - new))
    return exploded.groupBy("comparison", CELL, "feature_name").agg(
        F.count_if(is_paired).alias("paired_rows"),
        F.count_if(~is_paired).alias("missing_rows"),
        F.count_if(is_paired & (old.isNull() != new.isNull())).alias("null_changes"),
        F.count(abs_diff).alias("value_changes"),
        F.max(abs_diff).alias("max_change"),
        F.avg(abs_diff).alias("mean_change"),
    )


def _align_feature_versions(
    history: DataFrame, neighbors: DataFrame, day: date
) -> DataFrame:
    """Return the day's rows with one feature array per version, null if the version lacks the row.

    Duplicate rows are matched across versions in the order used to compute their lags.
    """
    min_ts, max_ts = (
        exclude_outages(filter_by_collection_date(history, day))
        .agg(F.min(COLLECTION_TIMESTAMP), F.max(COLLECTION_TIMESTAMP))
        .first()
    )
    history_to_date = (
        history.filter(F.col(COLLECTION_TIMESTAMP) <= timestamp_literal(max_ts))
        if max_ts
        else history.limit(0)
    )
    lookback_rows = filter_by_collection_date(history_to_date, day, LOOK_BACK_DAYS)
    is_on_time = F.col("load_ts") <= timestamp_literal(
        datetime.combine(day + timedelta(days=1), NIGHTLY_RUN_TIME)
    )
    inputs = {
        "nightly": lookback_rows.filter(is_on_time),
        "rerun": lookback_rows,
        "full": history_to_date,
    }

    versions = (
        filter_by_collection_date(
            build_load_features(df, neighbors, "position", min_ts), day
        ).select(
            F.lit(name).alias("version"),
            *GRAIN,
            F.struct(*history.drop(*GRAIN).columns).alias("row"),
            "position",
            F.array(*LOAD_FEATURES).alias("features"),
        )
        for name, df in inputs.items()
    )
    numbered = _with_first_position(
        materialize(reduce(DataFrame.union, versions), "versions")
    )
    return (
        numbered.groupBy(*GRAIN, "row", F.col("position") - F.col("first"))
        .agg(
            *(
                F.max(F.when(F.col("version") == name, F.col("features"))).alias(name)
                for name in inputs
            )
        )
        .select(CELL, *inputs)
    )


def _with_first_position(versions: DataFrame) -> DataFrame:
    """Add ``first``, the position of each row's first occurrence within its version.

    Unless a (cell, timestamp) key is too large for one task, this shares a shuffle with the
    aggregation that matches rows across versions.
    """
    key_cols = [*GRAIN, "version", "row"]
    row_count = versions.count()
    if find_hot_keys(versions, F.xxhash64(*GRAIN), row_count):
        first_positions = versions.groupBy(key_cols).agg(
            F.min("position").alias("first")
        )
        return join_dimension(versions, first_positions, key_cols, salt_by="position")
    first_position = F.min("position").over(Window.partitionBy(key_cols))
    return repartition_by_key(versions, GRAIN, row_count).withColumn(
        "first", first_position
    )
