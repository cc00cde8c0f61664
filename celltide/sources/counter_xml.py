"""Parse raw radio counters from measurement-exchange XML (3GPP TS 32.435).

The text is split into records before parsing, so a truncated file still yields all of its
complete records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.functions.parsing import read_text
from celltide.operators.layout import with_columns_evaluated_once
from celltide.operators.quality import assert_rows
from celltide.schemas import CELL, COUNTERS_SCHEMA, COLLECTION_TIMESTAMP, TIMESTAMP
from celltide.sources.files import read_text_files

FILE_PATTERN = "*.{xml,xml.gz}"
CELL_MARKER = "CellID="

# This feed stores each record's timestamp in its suspectFlag element.
_RECORD_SCHEMA = "_measObjLdn string, measResults string, suspectFlag string"
_RECORD_START_TAG = "<measValue"
_RECORD_END_PATTERN = r"</measValue\s*>"
# Matches a comment (possibly truncated) or a CDATA section, inside which no comment can start.
_COMMENT_PATTERN = r"(?s)(<!\[CDATA\[.*?]]>)|<!--.*?(?:-->|\z)"
# The patterns below match from just after _RECORD_START_TAG, which the text is split on.
_ATTRIBUTES_PATTERN = r"""(?:\s++[^\s=<>/]++\s*+=\s*+(?:"[^<"]*+"|'[^<']*+'))*+\s*+"""
_RECORD_PATTERN = rf"(?s)\A{_ATTRIBUTES_PATTERN}(?:/>|>.*?{_RECORD_END_PATTERN})"
# Fast path: a record in the standard layout with no entities, which needs no XML parser.
_SIMPLE_RECORD_PATTERN = (
    r'\A measObjLdn="[\w=]*+">\s*+'
    r"<measResults>[-0-9. NIL]*+</measResults>\s*+"
    rf"<suspectFlag>[-0-9T:. ]*+</suspectFlag>\s*+{_RECORD_END_PATTERN}"
)


def read_counter_folder(
    spark: SparkSession, input_dir: str, streaming: bool = False
) -> DataFrame:
    """Read each XML file under ``input_dir`` as one row, since a comment may span many records."""
    return read_text_files(spark, input_dir, FILE_PATTERN, streaming=streaming)


def read_exported_counters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read comment-free XML files of any size, such as our exports, one record at a time."""
    fragments_df = read_text_files(
        spark, input_dir, FILE_PATTERN, wholetext="false", lineSep=_RECORD_START_TAG
    )
    validated_df = assert_rows(
        fragments_df,
        ~F.col("file_text").contains("<!--"),
        f"a file in {input_dir} has comments",
    )
    return validated_df.withColumn(
        "file_text", F.concat(F.lit(_RECORD_START_TAG), "file_text")
    )


def parse_counter_files(files_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each record into a row with its cell ID, timestamp and ten counters.

    Unparseable values are null. The cell ID is null if ``measObjLdn`` is missing, and empty if
    that attribute lacks the cell marker. Records inside XML comments are ignored. ``keep`` lists
    columns of ``files_df`` to pass through.
    """
    text = F.col("file_text")
    text = F.when(
        text.contains("<!--"), F.regexp_replace(text, _COMMENT_PATTERN, "$1")
    ).otherwise(text)
    fragments_df = files_df.select(
        *keep, F.posexplode(F.split(text, _RECORD_START_TAG)).alias("nth", "piece")
    )
    parsed_df = with_columns_evaluated_once(
        fragments_df.filter(F.col("nth") > 0), record=_parse_record(F.col("piece"))
    )
    records_df = with_columns_evaluated_once(
        parsed_df.filter(F.isnotnull("record")),
        tokens=F.split("record.measResults", " "),
    )
    return records_df.select(
        *keep,
        F.regexp_extract("record._measObjLdn", f"(?s){CELL_MARKER}(.*)", 1).alias(CELL),
        read_text(F.col("record.suspectFlag"), TIMESTAMP).alias(COLLECTION_TIMESTAMP),
        *(
            read_text(F.get("tokens", position), counter.dataType).alias(counter.name)
            for position, counter in enumerate(COUNTERS_SCHEMA)
        ),
    )


def is_complete_document(text: Column) -> Column:
    """Check whether ``text`` ends with the closing root tag, ignoring trailing whitespace."""
    return text.rlike(r"</measCollecFile>\s*+\z")


def _parse_record(fragment: Column) -> Column:
    """Parse the record at the start of ``fragment``, or return null if it is incomplete."""

    def extract_value(delimiter: str, occurrence: int, after: str) -> Column:
        return F.substring_index(
            F.substring_index(fragment, delimiter, occurrence), after, -1
        )

    simple_record = F.struct(
        extract_value('"', 2, after='"').alias("_measObjLdn"),
        extract_value("</", 1, after=">").alias("measResults"),
        extract_value("</", 2, after=">").alias("suspectFlag"),
    )
    xml = F.concat(
        F.lit(_RECORD_START_TAG), F.regexp_extract(fragment, _RECORD_PATTERN, 0)
    )
    parsed_record = F.from_xml(
        xml, _RECORD_SCHEMA, {"ignoreSurroundingSpaces": "false"}
    )
    return F.when(fragment.rlike(_SIMPLE_RECORD_PATTERN), simple_record).when(
        fragment.rlike(_RECORD_PATTERN), parsed_record
    )
