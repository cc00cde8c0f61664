"""Parse tower messages, each of which contains a small CSV payload.

Firmware versions differ in which fields they send and in what order, so values are mapped to
columns using each payload's header. Mapping by position would silently misalign them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.parsing import decode_payload, read_text, split_lines
from celltide.operators.layout import with_columns_evaluated_once
from celltide.operators.quality import first_failed_rule
from celltide.schemas import CELL, READING_SCHEMA, COLLECTION_TIMESTAMP


def parse_readings(messages_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each line that has a cell ID and the field count of its payload's layout into a row.

    Missing, empty and unparseable values are null. ``keep`` lists columns of ``messages_df`` to
    pass through, and may include ``layout`` to get the field names the reading was sent with.
    """
    return (
        _split_data_lines(messages_df)
        .filter(_reject_reason().isNull())
        .select(
            *keep,
            *(
                read_text(F.get("fields", F.col("positions")[index]), f.dataType).alias(
                    f.name
                )
                for index, f in enumerate(READING_SCHEMA)
            ),
        )
    )


def parse_timestamped_readings(
    messages_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse readings and drop those without a valid timestamp."""
    return parse_readings(messages_df, keep).filter(F.isnotnull(COLLECTION_TIMESTAMP))


def find_rejected_tower_lines(messages_df: DataFrame) -> DataFrame:
    """Return empty messages and malformed data lines, each with its rejection reason."""
    validated_df = _split_data_lines(messages_df).select(
        "message_id",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("line_number"),
        _reject_reason().alias("reason"),
        F.col("line").alias("raw_text"),
    )
    return validated_df.filter(F.isnotnull("reason"))


def _split_data_lines(messages_df: DataFrame) -> DataFrame:
    """Split each non-blank, non-header line into ``fields``. An empty message yields one null line.

    The ``layout`` and the ``positions`` of the standard fields in it are computed once per message.
    """
    text = F.nullif(decode_payload(F.col("payload")), F.lit(""))
    first_line = F.col("lines")[0]
    layout = F.when(_is_header(first_line), F.split(first_line, ",")).otherwise(
        F.lit(READING_SCHEMA.names)
    )
    positions = F.array(
        *(F.array_position("layout", name) - 1 for name in READING_SCHEMA.names)
    )
    lines_df = (
        messages_df.withColumn("lines", split_lines(text))
        .withColumn("layout", layout)
        .withColumn("positions", positions.cast("array<int>"))
        .select("*", F.posexplode_outer("lines").alias("index", "line"))
    )
    line = F.col("line")
    data_lines_df = lines_df.filter(line.isNull() | ((line != "") & ~_is_header(line)))
    return with_columns_evaluated_once(data_lines_df, fields=F.split(line, ","))


def _is_header(line: Column) -> Column:
    return F.substring_index(line, ",", 1) == CELL


def _reject_reason() -> Column:
    return first_failed_rule(
        {
            "empty": F.isnull("line"),
            "field_count": F.size("fields") != F.size("layout"),
            "no_cell_id": F.col("fields")[0] == "",
        }
    )
