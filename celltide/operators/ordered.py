"""Per-key window functions that stay parallel under key skew.

``Window.partitionBy(key)`` sorts all rows of a key in one task. These operators detect hot keys
first and use that plain window for all other keys. Hot keys are range-partitioned, sorted and
split into blocks, and each block receives just enough preceding context to give the same result.
Keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from celltide.operators.skew import (
    get_block_rows,
    find_hot_keys,
    repartition_by_range,
    repartition_by_key,
)
from celltide.storage.scratch import materialize

Ordering = Sequence[Column | str]
# An aggregate function that can merge its own partial results (F.sum, F.min or F.max) and its input.
RunningAggregate = tuple[Callable[[Column | str], Column], Column]


def with_lookback_columns(
    df: DataFrame,
    key: str,
    order_by: Ordering,
    add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
    lookback: int,
    position_col: str | None = None,
    hot_keys: Mapping[object, float] | None = None,
    num_rows: int = 0,
) -> DataFrame:
    """Add window columns, such as lags, that depend on at most ``lookback`` preceding rows.

    ``add_columns`` receives the DataFrame and the window to use. ``position_col`` names an optional
    column for the 1-based row number within each key. Pass ``hot_keys`` if they are already known.
    ``num_rows`` is the approximate row count, used to keep each task's sort small.
    """

    def apply_window(
        df: DataFrame, window: WindowSpec, *precomputed_cols: str
    ) -> DataFrame:
        position = F.coalesce(*precomputed_cols, F.row_number().over(window)).cast(
            "long"
        )
        return add_columns(
            df.withColumn(position_col, position) if position_col else df, window
        )

    if hot_keys is None:
        hot_keys = find_hot_keys(df, key, num_rows)
    if not hot_keys:
        return apply_window(
            repartition_by_key(df, [key], num_rows),
            Window.partitionBy(key).orderBy(*order_by),
        )

    is_hot = F.col(key).isin(*hot_keys)
    block_size = max(get_block_rows(df), lookback)
    own_block = F.floor(F.col("_position") / block_size)
    last_dependent_block = F.floor((F.col("_position") + lookback) / block_size)
    numbered = _with_row_positions(
        df.filter(is_hot), key, order_by, int(num_rows * sum(hot_keys.values()))
    )
    overlapping = numbered.withColumn(
        "_block", F.explode(F.sequence(own_block, last_dependent_block))
    )
    blocks = df.filter(~is_hot).unionByName(overlapping, allowMissingColumns=True)
    blocks = repartition_by_key(blocks, [key, "_block"], num_rows)
    window = Window.partitionBy(key, "_block").orderBy("_position", *order_by)
    return (
        apply_window(blocks, window, "_position")
        .filter(F.col("_block").eqNullSafe(own_block))
        .drop("_block", "_position")
    )


def with_running_aggregates(
    df: DataFrame,
    key: str,
    order_by: Ordering,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add named running ``aggregates`` over each key's rows, up to and including the current row."""

    def build_running_columns(
        window: WindowSpec, frame_end: int = Window.currentRow
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: agg_fn(name).over(frame) for name, (agg_fn, _) in aggregates.items()
        }

    hot_keys = find_hot_keys(df, key)
    df = df.withColumns({name: value for name, (_, value) in aggregates.items()})
    if not hot_keys:
        return df.withColumns(
            build_running_columns(Window.partitionBy(key).orderBy(*order_by))
        )

    is_hot = F.col(key).isin(*hot_keys)
    ranges = _range_partition_and_sort(df.filter(is_hot), key, order_by).drop("_serial")
    # Prepend a seed row to each range that carries the aggregates of all preceding ranges.
    seed_rows = (
        ranges.groupBy(key, "_range")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(
            build_running_columns(
                Window.partitionBy(key).orderBy("_range"), frame_end=-1
            )
        )
        .withColumn("_stand_in", F.lit(True))
    )
    window = Window.partitionBy(key, "_range").orderBy(
        F.desc_nulls_last("_stand_in"), *order_by
    )
    return (
        df.filter(~is_hot)
        .unionByName(ranges, allowMissingColumns=True)
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(build_running_columns(window))
        .filter(F.col("_stand_in").isNull())
        .drop("_range", "_stand_in")
    )


def _range_partition_and_sort(
    df: DataFrame, key: str, order_by: Ordering, num_rows: int = 0
) -> DataFrame:
    """Sort globally, adding the partition ID ``_range`` and a per-partition sequence ``_serial``.

    The source partition ID breaks ties, so even large runs of identical rows can be split.
    Range bounds are sampled, so the result is materialized before anything depends on them.
    """
    with_source = df.withColumn("_source", F.spark_partition_id())
    ranges = (
        repartition_by_range(with_source, [key, *order_by, "_source"], num_rows)
        .sortWithinPartitions(key, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    return materialize(ranges.drop("_source"), "sorted-ranges")


def _with_row_positions(
    df: DataFrame, key: str, order_by: Ordering, num_rows: int
) -> DataFrame:
    ranges = _range_partition_and_sort(df, key, order_by, num_rows)
    rows_before = F.sum("_rows").over(
        Window.partitionBy(key).orderBy("_range")
    ) - F.col("_rows")
    offsets = (
        ranges.groupBy(key, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(key, "_range", (rows_before - F.col("_first") + 1).alias("_shift"))
    )
    # Safe to broadcast: at most one row per shuffle partition plus one per hot key.
    joined = ranges.join(F.broadcast(offsets), [key, "_range"])
    return joined.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias("_position")
    )
