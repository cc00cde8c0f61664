"""Top-N selection, overall or per key, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank_col``. Each task sends only its top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_key(
    df: DataFrame,
    key_cols: list[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key with a 1-based ``rank_col``.

    Spark also applies the ``row_number`` limit before the shuffle, so a hot key contributes at
    most ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def max_row_per_key(
    df: DataFrame,
    key_cols: list[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. ``count_col`` names an optional column for the key's row count.
    """
    other_cols = [
        name for name in df.columns if name not in key_cols and name not in order_by
    ]
    grouped = df.groupBy(key_cols).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_best"),
        F.count("*").alias("_rows"),
    )
    extra_cols = [F.col("_rows").alias(count_col)] if count_col else []
    return grouped.select(*key_cols, "_best.*", "_rows").select(
        *df.columns, *extra_cols
    )
