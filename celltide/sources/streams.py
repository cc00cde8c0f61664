"""Streaming sources: Kafka in production and Parquet files for replays."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltide.functions.clock import from_instant

_OFFSET_BITS = 48


@dataclass(frozen=True)
class Subscription:
    """Starting offsets for a new stream, and whether it may skip messages that expired unread.

    A stream with an existing checkpoint resumes from it and ignores ``start``.
    """

    start: str = "earliest"
    tolerate_expired: bool = False

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"a stream starts at earliest or latest, not at {self.start!r}"
            )


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    subscription: Subscription = Subscription(),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic as a message stream. Requires Spark's Kafka connector on the classpath.

    Pass security settings and rate limits such as ``maxOffsetsPerTrigger`` in ``options``.
    """
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": subscription.start,
        "failOnDataLoss": "false" if subscription.tolerate_expired else "true",
        **(options or {}),
    }
    return kafka_records_to_messages(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to ``message_id`` (partition and offset), ``arrived_at`` and ``payload``."""
    message_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records_df.select(
        message_id.alias("message_id"),
        from_instant("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # The streaming file source requires a directory unless the path is a glob pattern.
    pattern = f"{parent or '.'}/{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(pattern)
