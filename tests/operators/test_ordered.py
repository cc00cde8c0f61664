import random
import statistics
from functools import partial

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from celltide.operators.ordered import with_lookback_columns, with_running_aggregates
from celltide.operators.rolling import with_rolling_stats
from celltide.operators.skew import BLOCK_ROWS_CONFIG_KEY, find_hot_keys
from tests.support import make_df, collect_sorted


@pytest.fixture(scope="module")
def series(spark):
    """Return a skewed time series where one key has most rows, many of them exact duplicates."""
    rng = random.Random(1)
    keys = ["hot"] * 150 + ["warm"] * 40 + ["a", "a", "b"]
    rows = [(key, rng.randrange(50), rng.choice([None, 1, 2, 30])) for key in keys]
    return make_df(
        spark, "key string, time int, value int", rows + [("hot", 20, 2)] * 60
    )


def test_find_hot_keys_returns_only_keys_that_would_cause_stragglers(series, configure):
    assert find_hot_keys(series, "key") == {}
    configure(BLOCK_ROWS_CONFIG_KEY, 1)
    assert find_hot_keys(series, "key") == {"hot": 210 / 253, "warm": 40 / 253}
    assert find_hot_keys(series.filter("time < 0"), "key") == {}


def test_lookback_columns_match_native_window(series, any_size):
    def add_lookback_columns(df, window):
        recent_sum = F.sum("value").over(window.rowsBetween(-3, -1))
        return df.withColumns(
            {"far": F.lag("value", 7).over(window), "recent": recent_sum}
        )

    native_window = Window.partitionBy("key").orderBy("time", "value")
    expected = add_lookback_columns(
        series.withColumn("place", F.row_number().over(native_window)), native_window
    )
    actual = with_lookback_columns(
        series, "key", ["time", "value"], add_lookback_columns, 7, "place"
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_hot_key_window_is_bounded_by_block_size_plus_lookback(series, configure):
    def add_row_number(df, window):
        return df.withColumn("seen", F.row_number().over(window))

    configure(BLOCK_ROWS_CONFIG_KEY, 10)
    numbered_df = with_lookback_columns(series, "key", ["time"], add_row_number, 3)
    assert numbered_df.agg(F.max("seen")).first()[0] == 10 + 3


def test_running_aggregates_match_native_window(series, any_size):
    order_by = [F.desc("time"), "value"]
    native_window = (
        Window.partitionBy("key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected = series.select(
        "*", F.sum("value").over(native_window), F.min("value").over(native_window)
    )
    aggregates = {"total": (F.sum, F.col("value")), "least": (F.min, F.col("value"))}
    assert collect_sorted(
        with_running_aggregates(series, "key", order_by, aggregates)
    ) == collect_sorted(expected)


def test_rolling_stats_are_numerically_stable_for_constant_and_extreme_values(spark):
    rng = random.Random(2)
    loads = [None, *(rng.uniform(0, 100) for _ in range(30)), None, 3e38, 1e-9]
    loads += [*[99.37] * 200, 99.38, *[99.37] * 100, *[None] * 5, -1.0]
    loads = [load and float(np.float32(load)) for load in loads]
    df = make_df(spark, "place int, load float", list(enumerate(loads)))
    window = Window.partitionBy(F.isnull("place")).orderBy("place")
    strict_approx = partial(pytest.approx, rel=1e-12, abs=0)
    window_sizes = {"short": 4, "long": 96}
    for row in with_rolling_stats(df, window, "load", "roll", window_sizes).collect():
        for name, size in window_sizes.items():
            preceding = [
                load for load in loads[: row.place][-size:] if load is not None
            ]
            mean = strict_approx(statistics.fmean(preceding)) if preceding else None
            stddev = (
                strict_approx(statistics.stdev(preceding))
                if len(preceding) > 1
                else None
            )
            assert (row[f"roll_mean_{name}"], row[f"roll_std_{name}"]) == (mean, stddev)
