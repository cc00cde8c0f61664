"""Small numeric expressions shared by features and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-6


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero floating-point error, such as the result of sin(pi), with zero."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to a range. Preserves nulls, unlike ``greatest`` and ``least``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def deterministic_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed, salt and row key.

    ``rand`` depends on a row's position in its partition, so a task retry or a different cluster
    size would sample different rows. Different salts give independent draws.
    """
    hashed = F.xxhash64(F.lit(seed), F.lit(salt), *key_cols)
    return F.shiftrightunsigned(hashed, 11) / float(2**53)
