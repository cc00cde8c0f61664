"""Partition sizing and hot key detection for keeping tasks small and balanced."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from celltide.functions.clock import DAY, QUARTER_HOUR, epoch_seconds, period_index
from celltide.functions.numeric import deterministic_uniform

BLOCK_ROWS_CONFIG_KEY = "spark.celltide.blockRows"
DEFAULT_BLOCK_ROWS = 100_000
TASK_ROWS_CONFIG_KEY = "spark.celltide.taskRows"
DEFAULT_TASK_ROWS = 500_000
# Capped because each batch rescans the source.
MAX_WRITE_BATCHES = 6


def get_block_rows(df: DataFrame) -> int:
    """Return the number of rows per key that a single task can always handle."""
    return int(df.sparkSession.conf.get(BLOCK_ROWS_CONFIG_KEY, str(DEFAULT_BLOCK_ROWS)))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_max_task_rows(df: DataFrame) -> int:
    """Return the target maximum number of rows per task."""
    return int(df.sparkSession.conf.get(TASK_ROWS_CONFIG_KEY, str(DEFAULT_TASK_ROWS)))


def estimate_num_partitions(df: DataFrame, num_rows: int) -> int:
    """Estimate the partition count needed to sort or group ``num_rows`` rows in memory.

    The result is either 1 or a multiple of the number of cores.
    """
    required = num_rows / get_max_task_rows(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(required / cores) * cores if required > 1 else 1


def repartition_by_key(
    df: DataFrame, key_cols: Sequence[str], num_rows: int
) -> DataFrame:
    """Hash-partition about ``num_rows`` rows by ``key_cols``, keeping partition size bounded.

    Downstream aggregations and windows whose keys include ``key_cols`` need no further shuffle. An
    input that fits in one task is returned unchanged.
    """
    num_partitions = estimate_num_partitions(df, num_rows)
    return df.repartition(num_partitions, *key_cols) if num_partitions > 1 else df


def repartition_by_range(
    df: DataFrame, key_cols: Sequence[Column | str], num_rows: int
) -> DataFrame:
    """Like :func:`repartition_by_key`, but range-partition, and do so even for small inputs."""
    num_partitions = estimate_num_partitions(df, num_rows)
    return (
        df.repartitionByRange(num_partitions, *key_cols)
        if num_partitions > 1
        else df.repartitionByRange(*key_cols)
    )


def repartition_by_day(
    df: DataFrame, key: str, time: str, num_rows: int, like: DataFrame | None = None
) -> DataFrame:
    """Repartition so that each partition holds few days, adding the partitioning key as ``_task``.

    Rows with the same ``key`` and ``time`` are co-located. A hot day is spread across partitions in
    proportion to its share of the rows in ``df``, or in ``like`` if given.
    """
    num_partitions = estimate_num_partitions(df, num_rows)
    day = F.zeroifnull(period_index(time, DAY))
    if num_partitions == 1:
        return df.withColumn("_task", day).repartition("_task")
    position = deterministic_uniform(0, "day", day)
    if hot_days := find_hot_keys(df if like is None else like, day, num_rows):
        shares = list(hot_days.values())
        offset, share = (
            F.map_from_arrays(F.lit(list(hot_days)).cast("array<long>"), F.lit(values))[
                day
            ]
            for values in (list(accumulate(shares[:-1], initial=0.0)), shares)
        )
        # A key that reports every 15 minutes stays in one partition per day, which compresses best.
        salt = deterministic_uniform(
            0, "part", key, F.pmod(epoch_seconds(time), F.lit(QUARTER_HOUR))
        )
        position = F.coalesce(offset + share * salt, position)
    return df.withColumn(
        "_task", (position * num_partitions).cast("int")
    ).repartitionById(num_partitions, "_task")


def build_batch_filters(
    df: DataFrame, batch_key: Column, num_rows: int
) -> list[Column]:
    """Return filters that split ``num_rows`` rows into batches by the integer ``batch_key``.

    Batches are sized to keep the cluster busy. If they are written sequentially, only one batch
    needs its shuffle files at a time.
    """
    task_waves = (
        estimate_num_partitions(df, num_rows)
        // df.sparkSession.sparkContext.defaultParallelism
    )
    num_batches = min(task_waves // 2, MAX_WRITE_BATCHES)
    if num_batches < 2:
        return [F.lit(True)]
    return [
        F.pmod(F.zeroifnull(batch_key), F.lit(num_batches)) == batch
        for batch in range(num_batches)
    ]


def find_hot_keys(
    df: DataFrame, key: Column | str, num_rows: int = 0
) -> dict[object, float]:
    """Return a mapping from each hot key to its share of all rows.

    A key is hot if it has more rows than both one block and half an average shuffle partition. The
    second condition limits the number of hot keys to less than twice the partition count.
    ``num_rows`` should match the value passed to :func:`repartition_by_key`, if that is used.
    """
    max_hot_keys = 2 * max(
        get_shuffle_partitions(df), estimate_num_partitions(df, num_rows)
    )
    observation = Observation()
    counts = df.groupBy(key).count().observe(observation, F.sum("count").alias("rows"))
    candidates = counts.filter(F.col("count") > get_block_rows(df))
    top_keys = candidates.orderBy(F.desc("count")).limit(max_hot_keys).collect()
    if not top_keys:
        return {}
    total_rows = observation.get["rows"]
    return {
        value: count / total_rows
        for value, count in top_keys
        if count * max_hot_keys > total_rows
    }
