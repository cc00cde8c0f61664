"""Rolling mean and standard deviation over preceding rows.

Spark recomputes a sliding window frame for every row, and ``stddev`` divides at each update.
Plain sums cost less than half as much, but would lose a small variance to rounding. Squares are
therefore split into high and low parts, each with few enough bits to be summed exactly.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from celltide.functions.numeric import snap_to_zero


def with_rolling_stats(
    df: DataFrame,
    window: WindowSpec,
    value_col: str,
    prefix: str,
    window_sizes: Mapping[str, int],
) -> DataFrame:
    """Add ``<prefix>_mean_<name>`` and ``<prefix>_std_<name>`` for each named window size.

    Each is computed on the 32-bit float ``value_col`` over that many preceding rows, ignoring nulls.
    """
    square = f"(double({value_col}) * {value_col})"
    terms = {
        "n": f"double({value_col} IS NOT NULL)",
        "total": f"coalesce({value_col}, 0D)",
        "high": f"coalesce({_high_bits_sql(square)}, 0D)",
        "low": f"coalesce({square} - {_high_bits_sql(square)}, 0D)",
    }
    sums, statistics = {}, []
    for name, size in window_sizes.items():
        frame = window.rowsBetween(-size, -1)
        sums |= {f"_{term}_{name}": F.sum(f"_{term}").over(frame) for term in terms}
        n, total, high, low = (f"_{term}_{name}" for term in terms)
        statistics += [
            snap_to_zero(F.try_divide(total, n)).alias(f"{prefix}_mean_{name}"),
            snap_to_zero(F.expr(_stddev_sql(n, total, high, low))).alias(
                f"{prefix}_std_{name}"
            ),
        ]
    return (
        df.withColumns({f"_{term}": F.expr(sql) for term, sql in terms.items()})
        .withColumns(sums)
        .select(*df.columns, *statistics)
    )


def _high_bits_sql(expr: str) -> str:
    """Return SQL for the 26 most significant bits of a double, using Veltkamp splitting."""
    scaled = f"({expr} * {2**27 + 1}D)"
    return f"({scaled} - ({scaled} - {expr}))"


def _stddev_sql(n: str, total: str, high: str, low: str) -> str:
    """Return SQL for the sample standard deviation, from ``n * sum_of_squares - total ** 2``.

    Terms of similar magnitude are subtracted first to limit rounding error.
    """
    total_high = _high_bits_sql(total)
    total_low = f"({total} - {total_high})"
    numerator = f"({n} * {high} - {total_high} * {total_high}) + ({n} * {low} - {total_low} * ({total_high} + {total}))"
    return f"if({n} > 1, sqrt(greatest({numerator}, 0D) / ({n} * ({n} - 1))), NULL)"
