"""Network dimension tables and helpers for joining them to measurements."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.operators.joins import fits_broadcast, join_dimension
from celltide.schemas import CALENDAR, CELL, NEIGHBORS, COLLECTION_TIMESTAMP, TOPOLOGY
from celltide.storage.scratch import materialize
from celltide.storage.warehouse import TableSource

VENUE_ID = "venue_id"


@dataclass(frozen=True)
class Network:
    """The cell inventory, neighbor lists and venue event calendar."""

    topology: DataFrame
    neighbors: DataFrame
    calendar: DataFrame

    @classmethod
    def read(cls, tables: TableSource) -> "Network":
        return cls(*map(tables.read, (TOPOLOGY, NEIGHBORS, CALENDAR)))


def with_topology(
    measurements: DataFrame,
    topology: DataFrame,
    *column_names: str,
    how: str = "left",
    **aliases: str
) -> DataFrame:
    """Join inventory columns by cell, keeping their names or aliasing as ``new_name="column"``."""
    selected_columns = [
        *column_names,
        *(F.col(source).alias(name) for name, source in aliases.items()),
    ]
    return join_dimension(
        measurements,
        topology.select(CELL, *selected_columns),
        [CELL],
        how,
        salt_by=COLLECTION_TIMESTAMP,
    )


def with_venue(
    df: DataFrame,
    topology: DataFrame,
    how: str = "inner",
    time: str = COLLECTION_TIMESTAMP,
) -> DataFrame:
    """Add the ``venue_id`` that each row's cell serves, dropping unmatched rows by default."""
    return join_dimension(df, _get_venue_cells(topology), [CELL], how, salt_by=time)


def get_venue_cell_timestamps(
    df: DataFrame, topology: DataFrame, time: str = COLLECTION_TIMESTAMP
) -> DataFrame:
    """Return the distinct (cell, timestamp) pairs of venue cells, with their ``venue_id``."""
    cell_timestamps = with_venue(
        df.select(CELL, time).dropna(), topology, time=time
    ).distinct()
    return materialize(cell_timestamps, "venue-moments")


def with_venue_lookup(
    df: DataFrame,
    topology: DataFrame | None,
    calendar: DataFrame,
    time: str,
    lookup_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Enrich ``df`` with the calendar columns that ``lookup_fn`` finds by ``venue_id`` and time.

    Small tables are broadcast. With large tables every step requires a shuffle, so the lookup runs
    only on the distinct timestamps of venue cells and is joined back to the wide rows once.
    Rows from :func:`get_venue_cell_timestamps` already have a ``venue_id`` and need no ``topology``.
    """
    if topology is None:
        return lookup_fn(df)
    if venues_fit_broadcast(topology, calendar):
        return lookup_fn(with_venue(df, topology, "left", time)).drop(VENUE_ID)
    lookup_df = lookup_fn(get_venue_cell_timestamps(df, topology, time)).drop(VENUE_ID)
    return df.join(lookup_df, [CELL, time], "left")


def venues_fit_broadcast(topology: DataFrame, calendar: DataFrame) -> bool:
    return fits_broadcast(_get_venue_cells(topology)) and fits_broadcast(calendar)


def _get_venue_cells(topology: DataFrame) -> DataFrame:
    return topology.select(CELL, F.col("special_venue_id").alias(VENUE_ID)).filter(
        F.isnotnull(VENUE_ID)
    )
