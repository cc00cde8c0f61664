"""Tests for the options passed to Spark's Kafka connector. Addresses are fake; no broker is needed."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from celltide.cli.endpoints import OPTION_PREFIX, create_event_sink, read_message_stream

KAFKA_RECORD_SCHEMA = "partition int, offset long, timestamp timestamp, value binary"
CONNECTION_OPTIONS = {
    "kafka.bootstrap.servers": "a:9092",
    "kafka.security.protocol": "SSL",
}


@pytest.fixture
def given(spark, configure, monkeypatch):
    """Capture the format and options of a stream read or batch write without executing it."""
    configure(f"{OPTION_PREFIX}kafka.security.protocol", "SSL")
    captured = {}
    for builder in (DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(
            builder, "format", lambda self, name: captured.update(format=name) or self
        )
        monkeypatch.setattr(
            builder, "options", lambda self, **options: captured.update(options) or self
        )
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda self: spark.createDataFrame([], KAFKA_RECORD_SCHEMA),
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: captured.update(sent=self._df.columns)
    )
    return captured


@pytest.mark.parametrize(
    ("settings", "start", "fail"),
    [("", "earliest", "true"), ("?start=latest&expired=skip", "latest", "false")],
)
def test_source_sets_starting_offsets_and_fail_on_data_loss(
    spark, given, settings, start, fail
):
    messages_df = read_message_stream(spark, f"kafka://a:9092/towers{settings}")
    assert messages_df.columns == ["message_id", "arrived_at", "payload"]
    offset_options = {"startingOffsets": start, "failOnDataLoss": fail}
    assert given == {
        "format": "kafka",
        "subscribe": "towers",
        **CONNECTION_OPTIONS,
        **offset_options,
    }


@pytest.mark.parametrize(
    "address",
    ["kafka://a/t?start=soon", "kafka://a/t?strat=latest", "/inbox?start=latest"],
)
def test_invalid_source_settings_are_rejected(spark, address):
    with pytest.raises(ValueError, match="earliest"):
        read_message_stream(spark, address)


def test_sink_writes_only_value_column(spark, warehouse, given):
    sink = create_event_sink(warehouse, "kafka://a:9092/events")
    sink(spark.sql("SELECT '{}' AS value, 1 AS other"), "batch")
    assert given == {
        "format": "kafka",
        "topic": "events",
        "sent": ["value"],
        **CONNECTION_OPTIONS,
    }
