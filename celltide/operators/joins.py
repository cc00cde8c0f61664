"""Skew-aware joins from a fact table to a smaller table whose size is not known in advance."""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltide.operators.skew import (
    find_hot_keys,
    repartition_by_day,
    get_shuffle_partitions,
)

# Salt buckets are hashed to tasks, so many small buckets are needed to balance the load.
SALTS_PER_TASK = 32
# The hot keys of a stream are not known in advance, so every key is salted.
STREAM_SALT_BUCKETS = 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table comes from its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimate_size_bytes(df) <= int(number) * 1024 ** ("", *"kmgtp").index(unit)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    *,
    salt_by: str | None,
    condition: Column | None = None,
    heavy: Mapping[object, float] | None = None,
) -> DataFrame:
    """Inner or left join ``facts`` to ``dimension`` on ``join_keys``, handling skew in ``facts``.

    A dimension within the broadcast threshold is broadcast, so ``facts`` is not shuffled.
    Otherwise, dimension rows for hot keys are replicated and the matching facts are salted by the
    ``salt_by`` column. Pass ``None`` if no key can be hot. ``facts`` may be a stream. To skip a
    count, pass an existing ``find_hot_keys`` result for the first join key as ``heavy``.

    The size check relies on file statistics, so a dimension produced by a join or an explode
    should be materialized first.
    """
    if fits_broadcast(dimension):
        dimension = F.broadcast(dimension)
    elif (
        salt_by
        and (num_buckets := _plan_salt_buckets(facts, join_keys, heavy)) is not None
    ):
        # Include the source partition ID so that large runs of identical rows are also split.
        facts = facts.withColumn(
            "_salt", F.pmod(F.hash(salt_by, F.spark_partition_id()), num_buckets)
        )
        dimension = dimension.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        join_keys = [*join_keys, "_salt"]

    key_aliases = {name: f"_dimension_{name}" for name in join_keys}
    conditions = [F.col(name) == F.col(alias) for name, alias in key_aliases.items()]
    if condition is not None:
        conditions.append(condition)
    joined = facts.join(dimension.withColumnsRenamed(key_aliases), conditions, how)
    return joined.drop("_salt", *key_aliases.values())


def join_by_day(
    facts: DataFrame, lookups: Sequence[DataFrame], key: str, time: str, num_rows: int
) -> DataFrame:
    """Left join ``num_rows`` stored facts to lookups that are unique on ``key`` and ``time``.

    All inputs share a single shuffle into partitions that each hold few days, so the result can be
    written to a day-partitioned table without another shuffle. Lookups must have no null key or
    time.
    """
    hot_keys = find_hot_keys(facts, key, num_rows)
    is_hot = F.col(key).isin(list(hot_keys)) | F.isnull(key)
    if hot_keys and find_hot_keys(
        facts.filter(is_hot), F.xxhash64(key, time), num_rows
    ):
        # A hot (key, time) pair must be split across tasks, which a window cannot do.
        for lookup in lookups:
            facts = join_dimension(facts, lookup, [key, time], "left", salt_by=time)
        with_day = facts.withColumn("_day", F.col(time).cast("date"))
        return with_day.hint("rebalance", "_day").drop("_day")

    unioned = facts.withColumn("_is_fact", F.lit(True))
    for lookup in lookups:
        unioned = unioned.unionByName(lookup, allowMissingColumns=True)
    window_keys = ["_task", key, time]
    lookup_cols = unioned.columns[len(facts.columns) + 1 :]
    return (
        repartition_by_day(unioned, key, time, num_rows, like=facts)
        .withColumns(
            {
                name: F.max(name).over(Window.partitionBy(window_keys))
                for name in lookup_cols
            }
        )
        .filter("_is_fact")
        .drop("_task", "_is_fact")
    )


def salt_buckets_per_key(
    df: DataFrame, key: Column, heavy: Mapping[object, float]
) -> Column:
    """Return each key's salt bucket count: proportional to its share if in ``heavy``, else 1."""
    total_buckets = SALTS_PER_TASK * get_shuffle_partitions(df)
    bucket_counts = [math.ceil(share * total_buckets) for share in heavy.values()]
    buckets_by_key = F.map_from_arrays(F.lit(list(heavy)), F.lit(bucket_counts))
    return F.when(key.isin(*heavy), buckets_by_key[key]).otherwise(1)


def _plan_salt_buckets(
    facts: DataFrame, join_keys: list[str], heavy: Mapping[object, float] | None
) -> Column | None:
    """Return the salt bucket count for each key of ``facts``, or None if no key needs salting."""
    if facts.isStreaming:
        return F.lit(STREAM_SALT_BUCKETS)
    key_expr = F.col(join_keys[0])
    if heavy is None:
        key_expr = F.xxhash64(*join_keys)
        heavy = find_hot_keys(facts, key_expr)
    return salt_buckets_per_key(facts, key_expr, heavy) if heavy else None
