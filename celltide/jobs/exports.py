"""Export data to partners and reconcile the exports against the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.functions.clock import month_label
from celltide.functions.parsing import read_text
from celltide.operators.quality import all_not_null
from celltide.schemas import (
    CELL,
    CORE_PROBES,
    COUNTERS_SCHEMA,
    STRING,
    COLLECTION_TIMESTAMP,
    TIMESTAMP,
    extend,
)
from celltide.sinks.csv_files import export_monthly_csv, list_exported_months
from celltide.sources.counter_xml import parse_counter_files, read_exported_counters
from celltide.sources.files import read_csv


def export_probes(probes: DataFrame, folder: str, incremental: bool = False) -> None:
    """Write core-network probes as gzip CSV, partitioned by the month of the parsed timestamp."""
    export_monthly_csv(
        probes, read_text(F.col(COLLECTION_TIMESTAMP), TIMESTAMP), folder, incremental
    )


def read_exported_probes(spark: SparkSession, folder: str) -> DataFrame:
    df = read_csv(spark, folder, extend(CORE_PROBES.schema, month=STRING))
    return df.filter(F.col("month").isin(list_exported_months(spark, folder)))


def reconcile_counter_export(measurements: DataFrame, folder: str) -> DataFrame:
    """Check, per cell and month, that the exchange files in ``folder`` match the stored rows.

    The two sides are compared by row count and sum of row hashes, so neither record order nor
    file size matters.
    """
    compare_cols = [
        CELL,
        COLLECTION_TIMESTAMP,
        *(name for name in COUNTERS_SCHEMA.names if name in measurements.columns),
    ]
    exported_df = parse_counter_files(
        read_exported_counters(measurements.sparkSession, folder)
    )
    stored_df = measurements.filter(all_not_null(CELL, COLLECTION_TIMESTAMP))
    # F.hash skips nulls, so include each column's null indicator in the checksum.
    checksum = F.hash(*compare_cols, *map(F.isnull, compare_cols)).cast("long")
    side = F.col("side")
    month = F.trunc(F.col(COLLECTION_TIMESTAMP).cast("date"), "month").alias("month")
    return (
        stored_df.select(*compare_cols, F.lit(1).alias("side"))
        .unionByName(exported_df.select(*compare_cols, F.lit(-1).alias("side")))
        .groupBy(CELL, month)
        .agg(
            F.count_if(side == 1).alias("stored_records"),
            F.count_if(side == -1).alias("exported_records"),
            ((F.sum(side) == 0) & (F.sum(side * checksum) == 0)).alias("is_identical"),
        )
        .withColumn("month", month_label(F.col("month")))
    )
