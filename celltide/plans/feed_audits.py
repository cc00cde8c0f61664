"""Feed quality audits: corrupt files, invalid records, late readings and status flag mismatches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltide.functions.clock import MINUTE, add_seconds, period_index
from celltide.functions.numeric import clamp
from celltide.functions.radio import RULE_SETS, status_flags
from celltide.operators.joins import join_dimension
from celltide.operators.ordered import with_running_aggregates
from celltide.operators.quality import first_failed_rule
from celltide.plans.curation import quality_rules
from celltide.plans.network import with_topology
from celltide.plans.windows import LIVE_SLIDE, LIVE_WINDOW
from celltide.schemas import CELL, COLLECTION_DATE, READING_SCHEMA, COLLECTION_TIMESTAMP
from celltide.sources.counter_xml import is_complete_document, parse_counter_files
from celltide.storage.scratch import materialize


def build_quality_scorecard(records: DataFrame, topology: DataFrame) -> DataFrame:
    """Count records per day, market and validation outcome, with each outcome's share."""
    outcome = F.coalesce(first_failed_rule(quality_rules()), F.lit("clean"))
    counts = (
        with_topology(records, topology, "market")
        .groupBy(
            F.col(COLLECTION_TIMESTAMP).cast("date").alias(COLLECTION_DATE),
            "market",
            outcome.alias("outcome"),
        )
        .agg(F.count("*").alias("records"))
    )
    total_records = F.sum("records").over(Window.partitionBy(COLLECTION_DATE, "market"))
    return counts.withColumn("share", F.col("records") / total_records)


def audit_counter_files(files: DataFrame) -> DataFrame:
    """Report each file's size, record count and time range, and flag truncated or duplicate files.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    file_metadata = files.select(
        "file_path",
        "arrived_at",
        F.octet_length("file_text").cast("long").alias("size_bytes"),
        is_complete_document(F.col("file_text")).alias("is_complete"),
        F.unhex(F.sha2("file_text", 256)).alias("digest"),
    )
    file_metadata = materialize(file_metadata, "file-facts")
    originals = (
        file_metadata.groupBy("digest")
        .agg(
            F.min(F.struct("arrived_at", "file_path")).alias("first"),
            F.count("*").alias("sent"),
        )
        .filter(F.col("sent") > 1)
        .select("digest", F.col("first.file_path").alias("original"))
    )
    record_stats = (
        parse_counter_files(files, keep=["file_path"])
        .groupBy("file_path")
        .agg(
            F.count("*").alias("records"),
            F.min(COLLECTION_TIMESTAMP).alias("first_time"),
            F.max(COLLECTION_TIMESTAMP).alias("last_time"),
        )
    )
    return (
        file_metadata.join(record_stats, "file_path", "left")
        .join(originals, "digest", "left")
        .select(
            "file_path",
            F.substring_index("file_path", "/", 1).alias("month_folder"),
            "size_bytes",
            F.coalesce("records", F.lit(0)).alias("records"),
            "first_time",
            "last_time",
            "is_complete",
            F.nullif("original", "file_path").alias("copy_of"),
        )
    )


def audit_payload_layouts(readings: DataFrame) -> DataFrame:
    """Report cell and reading counts and schema drift for each tower payload ``layout``.

    ``moved_fields`` counts the expected fields that a positional parser would misread.
    """
    expected_fields = F.lit(READING_SCHEMA.names)
    moved_flags = (
        (~F.array_position("layout", name).isin(0, position)).cast("int")
        for position, name in enumerate(READING_SCHEMA.names, start=1)
    )
    counts_by_cell = readings.groupBy("layout", CELL).count()
    layouts = counts_by_cell.groupBy("layout").agg(
        F.count("*").alias("cells"), F.sum("count").alias("readings")
    )
    return layouts.select(
        F.array_join("layout", ",").alias("layout"),
        "cells",
        "readings",
        F.array_join(F.array_except(expected_fields, "layout"), ",").alias(
            "missing_fields"
        ),
        F.array_join(F.array_except("layout", expected_fields), ",").alias(
            "extra_fields"
        ),
        sum(moved_flags).alias("moved_fields"),
    )


def audit_late_readings(
    readings: DataFrame,
    delays_minutes: Sequence[int] = (1, 10),
    trigger_seconds: int = 30,
) -> DataFrame:
    """Count the late readings that the live windows would drop, per cell and watermark delay.

    ``readings`` are grouped by ``arrived_at`` into micro-batches of ``trigger_seconds``. Each
    batch's watermark is the maximum event time of all earlier batches minus the delay.
    """
    batch = period_index("arrived_at", trigger_seconds).alias("batch")
    readings = materialize(
        readings.select(CELL, COLLECTION_TIMESTAMP, batch), "readings"
    )
    # Each batch emits two rows: its max event time, which takes effect in the next batch, and a
    # null placeholder that picks up the running max of the earlier batches.
    update_row = F.struct((F.col("batch") + 1).alias("batch"), F.col("newest"))
    placeholder_row = F.struct("batch", F.lit(None).alias("newest"))
    batch_markers = (
        readings.groupBy("batch")
        .agg(F.max(COLLECTION_TIMESTAMP).alias("newest"))
        .select(F.inline(F.array(update_row, placeholder_row)))
        .withColumn("delay_minutes", F.explode(F.lit(list(delays_minutes))))
    )
    running_max = {"seen": (F.max, F.col("newest"))}
    watermark = add_seconds(F.col("seen"), -MINUTE * F.col("delay_minutes"))
    watermarks = (
        with_running_aggregates(
            batch_markers, "delay_minutes", ["batch", F.isnull("newest")], running_max
        )
        .filter(F.isnull("newest"))
        .select("batch", "delay_minutes", watermark.alias("watermark"))
    )

    windows_per_reading = LIVE_WINDOW // LIVE_SLIDE
    slides_behind = period_index("watermark", LIVE_SLIDE) - period_index(
        COLLECTION_TIMESTAMP, LIVE_SLIDE
    )
    missed_windows = F.coalesce(clamp(slides_behind, 0, windows_per_reading), F.lit(0))
    return (
        join_dimension(
            readings,
            materialize(watermarks, "watermarks"),
            ["batch"],
            salt_by=COLLECTION_TIMESTAMP,
        )
        .groupBy(CELL, "delay_minutes")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col(COLLECTION_TIMESTAMP) < F.col("watermark")).alias(
                "late_readings"
            ),
            F.sum(missed_windows).alias("missed_windows"),
            F.count_if(missed_windows == windows_per_reading).alias("lost_readings"),
        )
    )


def compare_status_rules(history: DataFrame) -> DataFrame:
    """Count flagged rows and mismatches with the stored flags per market, day and rule set."""

    def count_flags(rule_set: str) -> Column:
        outage, saturated = status_flags(rule_set).values()
        is_mismatch = (outage != F.col("is_outage")) | (
            saturated != F.col("is_saturated")
        )
        return F.struct(
            F.lit(rule_set).alias("rule_set"),
            F.count("*").alias("total_rows"),
            F.count_if(outage).alias("outage_rows"),
            F.count_if(saturated).alias("saturated_rows"),
            F.count_if(outage.isNull() | saturated.isNull()).alias("undecided_rows"),
            F.count_if(is_mismatch).alias("overturned_rows"),
        )

    flag_counts = F.array(*map(count_flags, RULE_SETS)).alias("tallies")
    group_keys = ["market", COLLECTION_DATE]
    return (
        history.groupBy(group_keys)
        .agg(flag_counts)
        .select(*group_keys, F.inline("tallies"))
    )
