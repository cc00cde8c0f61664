"""CSV exports that round-trip losslessly."""

import logging

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from celltide.functions.clock import month_label
from celltide.operators.layout import repartition_for_write
from celltide.storage.filesystem import Folder

logger = logging.getLogger(__name__)

UNKNOWN_MONTH = "unknown"
MONTH_MANIFEST_FILE = "_months.txt"


def export_csv(df: DataFrame, output_dir: str, name: str) -> None:
    """Write CSV files with headers to ``output_dir/name``, which must not already exist."""
    _csv_writer(repartition_for_write(df, [])).save(f"{output_dir}/{name}")


def export_monthly_csv(
    df: DataFrame, time: Column, output_dir: str, incremental: bool = False
) -> None:
    """Write gzipped CSV files partitioned by the month of ``time``, as ``month=yyyy-MM``.

    Rows with a null timestamp go to ``month=unknown``. Partitions present in ``df`` are
    overwritten. The ``_months.txt`` manifest lists only those months or, if ``incremental``, also
    the previously exported ones. Partitions no longer in the manifest trigger a warning but are
    not deleted.
    """
    with_month_df = df.withColumn(
        "month", F.coalesce(month_label(time), F.lit(UNKNOWN_MONTH))
    )
    observation = Observation()
    output_df = repartition_for_write(with_month_df, ["month"]).observe(
        observation, F.collect_set("month").alias("to")
    )
    (
        _csv_writer(output_df)
        .partitionBy("month")
        .options(compression="gzip", partitionOverwriteMode="dynamic")
        .mode("overwrite")
        .save(output_dir)
    )
    spark = df.sparkSession
    months = {
        *observation.get["to"],
        *(list_exported_months(spark, output_dir) if incremental else ()),
    }
    export_folder = Folder(spark, output_dir)
    export_folder.write(
        MONTH_MANIFEST_FILE, "\n".join(sorted(months)).encode(), replace=True
    )
    if stale_count := export_folder.count("month=*") - len(months):
        logger.warning(
            "%d month folders in %s are no longer part of the export",
            stale_count,
            output_dir,
        )


def list_exported_months(spark: SparkSession, export_dir: str) -> list[str]:
    """Return the months listed in the export manifest in ``export_dir``."""
    export_folder = Folder(spark, export_dir)
    return (
        export_folder.read(MONTH_MANIFEST_FILE).decode().split()
        if export_folder.exists(MONTH_MANIFEST_FILE)
        else []
    )


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
