"""Parse messages that each contain one measurement as a JSON object."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.parsing import decode_payload
from celltide.functions.strict_json import parse_object, get_object_fields, read_field
from celltide.operators.layout import with_columns_evaluated_once
from celltide.operators.quality import first_failed_rule
from celltide.schemas import MEASUREMENT_SCHEMA


def validate_json_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each message into a measurement, setting ``reason`` and ``raw_text`` for rejects.

    A payload must be a single well-formed JSON object. A field that is missing, unparseable or of
    the wrong JSON type becomes null without affecting the other fields.
    """
    payload = F.col("payload")
    record = get_object_fields(F.col("parsed"))
    parsed = parse_object(
        F.try_validate_utf8(payload.cast("string")), MEASUREMENT_SCHEMA.names
    )
    is_empty = F.coalesce(F.length(payload) == 0, F.lit(True))
    return with_columns_evaluated_once(messages_df, parsed=parsed).select(
        "message_id",
        "arrived_at",
        *(read_field(record, field) for field in MEASUREMENT_SCHEMA),
        first_failed_rule(
            {"empty": is_empty, "not_json_object": record.isNull()}
        ).alias("reason"),
        F.when(record.isNull() & ~is_empty, decode_payload(payload)).alias("raw_text"),
    )


def parse_json_records(messages_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse valid messages into measurements. ``keep`` lists message columns to pass through."""
    valid_df = validate_json_messages(messages_df).filter(F.isnull("reason"))
    return valid_df.select(*keep, *MEASUREMENT_SCHEMA.names)
