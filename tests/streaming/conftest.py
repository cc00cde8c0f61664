from collections.abc import Callable
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from celltide import Warehouse
from celltide.schemas import MESSAGE_SCHEMA
from celltide.sources.streams import read_parquet_stream
from celltide.storage.table import Table
from celltide.streaming.runner import StreamRunner
from tests.support import make_messages_df


@pytest.fixture
def runner(warehouse: Warehouse) -> StreamRunner:
    return StreamRunner(warehouse, drain=True)


@pytest.fixture
def deliver(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a function that appends payloads to one input directory and reads it as a stream."""

    def append_payloads(*payloads: str | None) -> DataFrame:
        if payloads:
            make_messages_df(spark, *payloads).write.mode("append").parquet(
                str(tmp_path / "inbox")
            )
        return read_parquet_stream(spark, str(tmp_path / "inbox"), MESSAGE_SCHEMA)

    return append_payloads


@pytest.fixture
def crash_after_writing(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[], AbstractContextManager]:
    """Return a context manager that fails a stream after its write, before the checkpoint commit."""
    original_append = Table.append

    def append_and_fail(*args: object) -> None:
        original_append(*args)
        raise OSError("power cut")

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patch:
            patch.setattr(Table, "append", append_and_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                yield

    return inject_failure
