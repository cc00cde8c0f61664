"""Publish rows as JSON messages and archive them by day."""

import uuid
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.storage.filesystem import Folder

# Takes messages in a string column named ``value``, and a batch name (constant or per-row column).
MessageSink = Callable[[DataFrame, str | Column], None]

# Spark's default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def kafka_sink(
    servers: str, topic: str, options: Mapping[str, str] | None = None
) -> MessageSink:
    """Create a Kafka sink with at-least-once delivery. Requires Spark's Kafka connector."""
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        **(options or {}),
    }

    def send(messages_df: DataFrame, batch_name: str | Column) -> None:
        messages_df.select("value").write.format("kafka").options(
            **kafka_options
        ).save()

    return send


def folder_sink(output_dir: str) -> MessageSink:
    """Create a sink that writes each batch as text to its own partition, overwriting on retry."""

    def send(messages_df: DataFrame, batch_name: str | Column) -> None:
        writer = messages_df.select(
            "value", F.lit(batch_name).alias("batch")
        ).write.mode("overwrite")
        writer.partitionBy("batch").option("partitionOverwriteMode", "dynamic").text(
            output_dir
        )

    return send


def read_sent_messages(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Read each ``message`` written by a :func:`folder_sink`, with its ``batch`` name."""
    schema = "message string, batch string"
    if not Folder(spark, sink_dir).exists():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).text(sink_dir)


def to_json_messages(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialize each row to JSON in ``value``, keeping ``passthrough_cols`` out of the payload."""
    payload = F.struct(*(name for name in df.columns if name not in passthrough_cols))
    return df.select(F.to_json(payload, JSON_OPTIONS).alias("value"), *passthrough_cols)


def archive_day(df: DataFrame, archive_dir: str, day: date) -> None:
    """Overwrite ``archive_dir/yyyy/MM/dd`` with ``df`` as JSON."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(
        f"{archive_dir}/{day:%Y/%m/%d}"
    )


def archive_days(df: DataFrame, archive_dir: str, date_col: str, database: str) -> None:
    """Archive every date in ``date_col`` like :func:`archive_day`, in a single write.

    Spark names partition directories ``column=value`` unless the catalog specifies their
    locations, so an external table is registered in ``database`` for the duration of the write.
    """
    spark = df.sparkSession
    temp_table = f"{database}.archive_{uuid.uuid4().hex}"
    days = [value for (value,) in df.select(date_col).distinct().collect()]
    if not days:
        return
    reordered_df = df.select(*df.drop(date_col).columns, date_col)
    options = {"partitionOverwriteMode": "dynamic", **JSON_OPTIONS}
    options_sql = ", ".join(f'{name} "{value}"' for name, value in options.items())
    root = Folder(spark, archive_dir).qualified()
    spark.sql(
        f"CREATE TABLE {temp_table} ({reordered_df.schema.toDDL()}) USING json OPTIONS ({options_sql}) "
        f"PARTITIONED BY ({date_col}) LOCATION ?",
        [root],
    )
    try:
        partitions_sql = " ".join(
            f"PARTITION ({date_col} = '{value}') LOCATION ?" for value in days
        )
        spark.sql(
            f"ALTER TABLE {temp_table} ADD {partitions_sql}",
            [f"{root}/{d:%Y/%m/%d}" for d in days],
        )
        reordered_df.hint("rebalance", date_col).write.insertInto(
            temp_table, overwrite=True
        )
    finally:
        spark.sql(f"DROP TABLE {temp_table}")
