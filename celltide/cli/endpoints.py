"""Where messages come from and go to: ``kafka://host:port,host:port/topic`` or a folder.

A source may end in ``?start=latest&expired=skip``. By default a new stream starts at ``earliest``,
and messages that expired before they were read make it ``fail``.

Security and other Kafka options stay off the command line. They are read from the Spark settings
that start with ``spark.celltide.kafkaOption.``, which a properties file can hold.
"""

from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from celltide.jobs.events import OUTBOX_FOLDER
from celltide.schemas import MESSAGE_SCHEMA
from celltide.sinks.messages import MessageSink, folder_sink, kafka_sink
from celltide.sources.streams import Subscription, read_kafka, read_parquet_stream
from celltide.storage.warehouse import Warehouse

KAFKA_SCHEME = "kafka://"
OPTION_PREFIX = "spark.celltide.kafkaOption."


def read_message_stream(spark: SparkSession, address: str) -> DataFrame:
    """Read a Kafka topic or a folder of Parquet message files as a stream."""
    address, _, query = address.partition("?")
    subscription = _parse_subscription(query)
    if address.startswith(KAFKA_SCHEME):
        return read_kafka(
            spark, *parse_kafka_address(address), subscription, get_kafka_options(spark)
        )
    if subscription.start != "earliest":
        raise ValueError("a folder of messages is always read from its earliest file")
    ignore_missing = str(subscription.tolerate_expired)
    return read_parquet_stream(
        spark, address, MESSAGE_SCHEMA, ignoreMissingFiles=ignore_missing
    )


def create_event_sink(warehouse: Warehouse, address: str | None) -> MessageSink:
    """Create a Kafka or folder sink, defaulting to the warehouse's outbox folder."""
    address = address or warehouse.path(OUTBOX_FOLDER)
    if address.startswith(KAFKA_SCHEME):
        return kafka_sink(
            *parse_kafka_address(address), options=get_kafka_options(warehouse.spark)
        )
    return folder_sink(address)


def parse_kafka_address(address: str) -> tuple[str, str]:
    servers, _, topic = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, not {address}")
    return servers, topic


def get_kafka_options(spark: SparkSession) -> dict[str, str]:
    return {
        name.removeprefix(OPTION_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(OPTION_PREFIX)
    }


def _parse_subscription(query: str) -> Subscription:
    params = dict(parse_qsl(query, strict_parsing=True))
    start = params.pop("start", "earliest")
    expired = params.pop("expired", "fail")
    if params or expired not in ("fail", "skip"):
        raise ValueError(
            f"expected start=earliest|latest and expired=fail|skip, not {query}"
        )
    return Subscription(start, tolerate_expired=expired == "skip")
