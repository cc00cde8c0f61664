"""Streaming ingestion of measurements, rejected records and counter files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celltide.functions.clock import utc_now
from celltide.jobs.curation import store_records
from celltide.operators.layout import cached
from celltide.plans.curation import (
    curate_readings,
    summarize_file_outcomes,
    validate_records,
)
from celltide.plans.windows import with_event_time
from celltide.schemas import (
    COLLECTION_DATE,
    DISTINCT_READINGS,
    FILE_LEDGER,
    HISTORY,
    JSON_MESSAGES,
    REJECTS,
    COLLECTION_TIMESTAMP,
    TOWER_MESSAGES,
)
from celltide.sources.counter_xml import parse_counter_files
from celltide.sources.json_records import validate_json_messages
from celltide.sources.tower_csv import (
    parse_readings,
    parse_timestamped_readings,
    find_rejected_tower_lines,
)
from celltide.streaming.runner import MicroBatch, StreamRunner

DEDUP_WATERMARK_DELAY = "24 hours"


def start_json_ingest(runner: StreamRunner, messages_df: DataFrame) -> StreamingQuery:
    """Append valid JSON records to the fact table as is, and invalid ones to the rejects table."""
    history_table = runner.warehouse.table(HISTORY).create()
    rejects_table = runner.warehouse.table(REJECTS).create()

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as validated_df:
            valid_df = validated_df.filter(F.isnull("reason")).withColumn(
                "load_ts", utc_now()
            )
            history_table.append(valid_df, batch.load_id)
            rejects_table.append(_select_json_rejects(validated_df), batch.load_id)

    return runner.start(
        "json_ingest", validate_json_messages(messages_df), process_batch
    )


def start_tower_archive(
    runner: StreamRunner, messages_df: DataFrame, topology_df: DataFrame
) -> StreamingQuery:
    """Enrich and flag every tower reading and append it to the fact table, regardless of lateness."""
    history_table = runner.warehouse.table(HISTORY).create()

    def process_batch(batch: MicroBatch) -> None:
        # Join per micro-batch, since a streaming plan cannot count rows to detect skewed cells.
        curated_df = curate_readings(batch.rows, topology_df)
        history_table.append(curated_df.withColumn("load_ts", utc_now()), batch.load_id)

    return runner.start("tower_archive", parse_readings(messages_df), process_batch)


def start_json_rejects(runner: StreamRunner, messages_df: DataFrame) -> StreamingQuery:
    """Store only a JSON feed's rejects. Not needed with :func:`start_json_ingest`, which stores them too."""
    return runner.append(
        "json_rejects",
        _select_json_rejects(validate_json_messages(messages_df)),
        REJECTS,
    )


def start_tower_rejects(runner: StreamRunner, messages_df: DataFrame) -> StreamingQuery:
    """Append tower messages and lines that the other streams cannot parse to the rejects table."""
    rejects_df = find_rejected_tower_lines(messages_df).withColumn(
        "source_name", F.lit(TOWER_MESSAGES.name)
    )
    return runner.append("tower_rejects", rejects_df, REJECTS)


def start_reading_dedup(
    runner: StreamRunner,
    messages_df: DataFrame,
    watermark_delay: str = DEDUP_WATERMARK_DELAY,
) -> StreamingQuery:
    """Deduplicate timestamped readings on all columns and append the result.

    A reading stays in state until one timestamped ``watermark_delay`` later is seen. Readings older
    than the watermark are dropped, as they can no longer be distinguished from replays.
    """
    deduplicated_df = with_event_time(
        parse_timestamped_readings(messages_df), watermark_delay
    ).dropDuplicates()
    output_df = deduplicated_df.withColumn(
        COLLECTION_DATE, F.col(COLLECTION_TIMESTAMP).cast("date")
    )
    return runner.append("reading_dedup", output_df, DISTINCT_READINGS)


def start_counter_load(
    runner: StreamRunner, files_df: DataFrame, topology_df: DataFrame
) -> StreamingQuery:
    """Curate each counter file once on arrival and record it in the ledger with the run number.

    The ledger is written last, so any file it lists has been fully written to both output tables.
    """
    ledger_table = runner.warehouse.table(FILE_LEDGER).create()
    query_name = "counter_load"
    run_number = runner.count_run(query_name)

    def process_batch(batch: MicroBatch) -> None:
        with cached(parse_counter_files(batch.rows, keep=["file_path"])) as records_df:
            validated_df = validate_records(records_df, topology_df)
            store_records(validated_df, runner.warehouse, batch.load_id)
            outcomes_df = summarize_file_outcomes(batch.rows, validated_df)
            ledger_table.append(
                outcomes_df.withColumn("run_number", F.lit(run_number)), batch.load_id
            )

    return runner.start(query_name, files_df, process_batch)


def _select_json_rejects(validated_df: DataFrame) -> DataFrame:
    source_cols = {"source_name": F.lit(JSON_MESSAGES.name), "line_number": F.lit(0)}
    return validated_df.filter(F.isnotnull("reason")).withColumns(source_cols)
