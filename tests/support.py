"""Helpers for building test data and comparing results."""

from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celltide.schemas import CALENDAR, HISTORY, MESSAGE_SCHEMA, TOPOLOGY

T0 = datetime(2025, 11, 2)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``T0``, midnight on the test data's date."""
    return T0 + timedelta(minutes=minutes, **timedelta_kwargs)


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_measurement(
    cell: str | None, time: datetime | None, load: float | None, **overrides
) -> dict:
    return {
        "cell_id": cell,
        "collection_timestamp": time,
        "collection_date": time and time.date(),
        "market": "North",
        "dl_prb_utilization_pct": load,
        "is_outage": False,
        "load_ts": T0,
        **overrides,
    }


def make_history_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, HISTORY.schema, list(rows))


def make_topology_df(spark: SparkSession, **venue_by_cell: str | None) -> DataFrame:
    cells = [
        {"cell_id": cell, "market": "North", "special_venue_id": venue}
        for cell, venue in venue_by_cell.items()
    ]
    return make_df(spark, TOPOLOGY.schema, cells)


def make_event(
    event_id, venue, start, end, surge=None, attendance=None, **overrides
) -> dict:
    return {
        "event_id": event_id,
        "venue_id": venue,
        "event_start_ts": start,
        "event_end_ts": end,
        "surge_multiplier_estimate": surge,
        "expected_attendance": attendance,
        **overrides,
    }


def make_calendar_df(spark: SparkSession, *events: dict) -> DataFrame:
    return make_df(spark, CALENDAR.schema, list(events))


def make_reading_line(
    cell: str, time: datetime, uplink: float, load: float = 50
) -> str:
    """Return one CSV line of a tower payload in the standard column layout."""
    return f"{cell},{time.isoformat()},LTE,{load},{uplink},100,20,10,100"


def make_messages_df(spark: SparkSession, *payloads: str | bytes | None) -> DataFrame:
    encoded = (p.encode() if isinstance(p, str) else p for p in payloads)
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [(index, at(index), p) for index, p in enumerate(encoded)],
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sort_rows(rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def list_data_files(location: str) -> set[Path]:
    """Recursively list the Parquet files in a local directory."""
    return set(Path(location.removeprefix("file:")).rglob("*.parquet"))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order.

    Floats are compared with a tolerance because they can vary with summation order.
    """
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-7,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [column for column in table.columns if column.type != pa.float64()]
    quantized_cols = [
        pc.floor(pc.add(pc.multiply(column, 1e5), 0.137))
        for column in table.columns
        if column.type == pa.float64()
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact_cols + quantized_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
