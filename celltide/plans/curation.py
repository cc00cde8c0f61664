"""Validate and enrich parsed records and readings into curated and quarantined rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import utc_now
from celltide.functions.radio import controller_id, is_cell_id, status_flags
from celltide.operators.quality import first_failed_rule
from celltide.plans.network import with_topology
from celltide.schemas import (
    AVAILABILITY,
    CELL,
    COLLECTION_DATE,
    LOAD,
    COLLECTION_TIMESTAMP,
)

# The reason stored in the quarantine table for each quality rule.
FAILURE_REASONS = {
    "null_cell": "CRITICAL: Null cell_id",
    "bad_cell": "FORMAT: Invalid cell_id structure",
    "load_range": "ANOMALY: PRB utilization out of logical bounds",
    "availability_range": "ANOMALY: Availability out of logical bounds",
    "missing_metric": "NULL: missing metric",
}


def quality_rules() -> dict[str, Column]:
    """Return the data quality failure conditions for counter records, most severe first."""
    return {
        "null_cell": F.isnull(CELL),
        "bad_cell": ~is_cell_id(F.col(CELL)),
        "load_range": ~F.col(LOAD).between(0, 100),
        "availability_range": ~F.col(AVAILABILITY).between(0, 100),
        "missing_metric": F.isnull(LOAD) | F.isnull(AVAILABILITY),
    }


def validate_records(records: DataFrame, topology: DataFrame) -> DataFrame:
    """Enrich counter records and add ``dq_failure_reason``, which is null for valid records.

    The result contains the columns of both the fact table and the quarantine table.
    """
    failure_conditions = {
        FAILURE_REASONS[rule]: condition for rule, condition in quality_rules().items()
    }
    enriched = with_topology(
        records,
        topology,
        "market",
        technology="carrier_technology",
        frequency_band="carrier_band",
        inventory_cell_id=CELL,
    )
    return enriched.withColumns(
        {
            "enb_id": controller_id(F.col(CELL)),
            COLLECTION_DATE: F.col(COLLECTION_TIMESTAMP).cast("date"),
            **status_flags("batch"),
            "dq_failure_reason": first_failed_rule(failure_conditions),
            "load_ts": utc_now(),
        }
    ).withColumn("dq_passed", F.isnull("dq_failure_reason"))


def summarize_file_outcomes(
    files: DataFrame, validated_records: DataFrame
) -> DataFrame:
    """Count curated, quarantined and unknown-cell rows per file, including files with no records."""
    dq_passed = F.col("dq_passed")
    counts = validated_records.groupBy("file_path").agg(
        F.count_if(dq_passed).alias("curated_rows"),
        F.count_if(~dq_passed).alias("quarantined_rows"),
        F.count_if(dq_passed & F.isnull("inventory_cell_id")).alias(
            "unknown_cell_rows"
        ),
    )
    return (
        files.select("file_path").distinct().join(counts, "file_path", "left").fillna(0)
    )


def curate_readings(readings: DataFrame, topology: DataFrame) -> DataFrame:
    """Convert tower readings to measurements, keeping all rows; ``dq_passed`` flags non-null load."""
    return with_topology(readings, topology, "enb_id", "market").withColumns(
        {
            COLLECTION_DATE: F.col(COLLECTION_TIMESTAMP).cast("date"),
            **status_flags("stream"),
            "dq_passed": F.isnotnull(LOAD),
        }
    )
