"""Replay recorded input as streams, to backfill data or simulate a restart."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import timestamp_literal
from celltide.operators.layout import repartition_if_small
from celltide.schemas import TableSpec
from celltide.sources.streams import read_parquet_stream
from celltide.storage.scratch import new_scratch_path
from celltide.storage.warehouse import TableSource


def replay_as_stream(source: TableSource, spec: TableSpec) -> DataFrame:
    """Read a recorded table as a stream with all rows available from the start."""
    return repartition_if_small(source.stream(spec), size_like=source.read(spec))


def replay_with_pause(
    recorded_df: DataFrame, pause_at: datetime
) -> Iterator[DataFrame]:
    """Yield the same stream twice: with the rows that arrived before ``pause_at``, then with all rows."""
    spark = recorded_df.sparkSession
    landing_path = new_scratch_path(spark, "inbox")
    before_pause = F.col("arrived_at") < timestamp_literal(pause_at)
    for batch_df in (
        recorded_df.filter(before_pause),
        recorded_df.filter(~before_pause),
    ):
        batch_df.write.mode("append").parquet(landing_path)
        yield repartition_if_small(
            read_parquet_stream(spark, landing_path, recorded_df.schema),
            size_like=recorded_df,
        )
