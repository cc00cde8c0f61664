"""Row-level data quality checks and profiling."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return a condition that is true when none of ``columns`` is null."""
    return reduce(and_, map(F.isnotnull, columns), F.lit(True))


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose failure condition is true, or null if none is.

    Splitting on this column classifies every row as either valid or invalid. Filtering on a
    condition and on its negation would drop the rows for which the condition is null.
    """
    return F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def assert_rows(df: DataFrame, condition: Column, error_message: str) -> DataFrame:
    """Return ``df`` unchanged, failing the job at the first row that violates ``condition``."""
    return df.filter(F.assert_true(condition, error_message).isNull())


def profile_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return one row with counts of total rows, null-key rows, distinct keys and duplicates."""
    has_key = all_not_null(*key_cols)
    row_count = F.col("count")
    return (
        df.groupBy(key_cols)
        .count()
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(~has_key, row_count)).alias("null_key_rows"),
            F.count_if(has_key).alias("distinct_keys"),
            F.sum(F.when(has_key, row_count - 1)).alias("repeated_key_rows"),
        )
        .fillna(0)
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count non-null ``values`` and ``nulls`` per ``column_name`` in a single pass."""
    counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("values"),
            F.count_if(F.isnull(name)).alias("nulls"),
        )
        for name in df.columns
    )
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
