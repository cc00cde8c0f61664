"""Run checkpointed streaming queries with exactly-once writes."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from celltide.operators.layout import conform_to_schema
from celltide.schemas import TableSpec
from celltide.storage.filesystem import Folder
from celltide.storage.scratch import temporary_intermediates
from celltide.storage.warehouse import Warehouse

TRIGGER_SECONDS = 30
_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a failure it is replayed with the same rows, number and load id."""

    rows: DataFrame
    number: int
    load_id: str


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that write to a warehouse and checkpoint there by stream name.

    With ``drain``, a query processes all available data and then terminates. Otherwise it runs
    indefinitely, triggering a micro-batch every ``trigger_seconds``.
    """

    warehouse: Warehouse
    trigger_seconds: int = TRIGGER_SECONDS
    drain: bool = False

    def progress_folder(self, name: str) -> str:
        """Return the checkpoint location that holds a stream's offsets and state."""
        return self.warehouse.path("stream_progress", name)

    def count_run(self, name: str) -> int:
        """Record a new run in the stream's checkpoint directory and return its run number."""
        runs_dir = Folder(self.warehouse.spark, f"{self.progress_folder(name)}/runs")
        run_number = runs_dir.count("run-*") + 1
        runs_dir.write(f"run-{run_number}", b"")
        return run_number

    def start(
        self,
        name: str,
        df: DataFrame,
        write_batch: Callable[[MicroBatch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query id is stored in the checkpoint, so a fresh checkpoint gets a new one.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with temporary_intermediates(batch_df.sparkSession):
                write_batch(
                    MicroBatch(batch_df, batch_id, f"{name}-{query_id}/{batch_id}")
                )

        return (
            self._writer(name, df).outputMode(mode).foreachBatch(process_batch).start()
        )

    def append(self, name: str, df: DataFrame, spec: TableSpec) -> StreamingQuery:
        """Append each row to a table exactly once.

        Tables written only by this stream use Spark's file sink. That sink would hide files from
        other writers, so if ``spec.takes_loads`` is set, each micro-batch is appended under its
        own load id instead.
        """
        table = self.warehouse.table(spec).create()
        if spec.takes_loads:
            return self.start(
                name, df, lambda batch: table.append(batch.rows, batch.load_id)
            )
        writer = self._writer(name, conform_to_schema(df, spec.schema))
        return writer.partitionBy(*spec.partition_by).toTable(table.name, "parquet")

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        interval_trigger = {"processingTime": f"{self.trigger_seconds} seconds"}
        writer = df.writeStream.trigger(
            **({"availableNow": True} if self.drain else interval_trigger)
        )
        return writer.option("checkpointLocation", self.progress_folder(name))


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def run_concurrently(*start_fns: Callable[[], StreamingQuery]) -> None:
    """Start the queries and await termination. If one fails to start, stop the others."""
    queries = []
    with ExitStack() as stack:
        for start_query in start_fns:
            queries.append(start_query())
            stack.callback(queries[-1].stop)
        await_all(*queries)
