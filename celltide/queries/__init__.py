"""Entry points for every job and report, each callable as ``query(spark, source)``.

``source`` is a folder of Parquet tables or a warehouse name, and is never modified. A query that
wraps a job runs it against a new warehouse in the shared scratch space and returns the output, so
it is safe to use as a dry run. For queries that can be expressed in plain SQL, ``sql/`` contains
an equivalent DuckDB statement under the same name.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from celltide.queries import (
    counters,
    dashboards,
    events,
    features,
    history,
    inventory,
    live,
    models,
    neighbors,
    streams,
)

_QUERY_MODULES = (
    inventory,
    counters,
    history,
    features,
    events,
    dashboards,
    neighbors,
    live,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
