"""Curate raw counter files into the fact and quarantine tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.operators.layout import cached
from celltide.plans.curation import validate_records
from celltide.schemas import HISTORY, QUARANTINE
from celltide.sources.counter_xml import parse_counter_files
from celltide.storage.warehouse import Warehouse


def curate_files(
    files: DataFrame,
    topology: DataFrame,
    warehouse: Warehouse,
    load_id: str | None = None,
) -> None:
    """Parse the files once and append each record to either the fact or the quarantine table.

    With a ``load_id``, the job is idempotent.
    """
    with cached(parse_counter_files(files)) as records:
        store_records(validate_records(records, topology), warehouse, load_id)


def store_records(
    validated_df: DataFrame, warehouse: Warehouse, load_id: str | None = None
) -> None:
    """Append valid records to the fact table and quarantine the rest with their failure reason."""
    is_valid = F.col("dq_passed")
    warehouse.table(HISTORY).create().append(validated_df.filter(is_valid), load_id)
    warehouse.table(QUARANTINE).create().append(validated_df.filter(~is_valid), load_id)
