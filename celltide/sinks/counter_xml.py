"""Export measurements as XML exchange files for partners, in the format that curation reads."""

import logging

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.functions.clock import epoch_micros, format_iso_timestamp, month_label
from celltide.operators.quality import all_not_null
from celltide.schemas import CELL, COUNTERS_SCHEMA, COLLECTION_TIMESTAMP
from celltide.sinks.gzip_files import write_gzip_files
from celltide.sources.counter_xml import CELL_MARKER
from celltide.storage.scratch import materialize_and_measure

logger = logging.getLogger(__name__)

MISSING_COUNTER = "NIL"

# XML templates, with %s placeholders for the cell ID, timestamps and counters.
_XML_HEADER = (
    '<?xml version="1.0" encoding="utf-8"?>\n'
    "<measCollecFile><fileHeader><measData>"
    '<managedElement localDn="MeContext=%s" />'
    '<measInfo><jobId>quarter_hour</jobId><granPeriod duration="PT900S" endTime="%s" />'
    + "".join(
        f'<measType p="{p}">{name}</measType>'
        for p, name in enumerate(COUNTERS_SCHEMA.names, 1)
    )
    + "\n"
)
_RECORD_TEMPLATE = (
    f'<measValue measObjLdn="{CELL_MARKER}%s">'
    "<measResults>%s</measResults><suspectFlag>%s</suspectFlag></measValue>\n"
)
_XML_FOOTER = "</measInfo></measData></fileHeader></measCollecFile>\n"
# Characters that must be escaped in attribute values. The ampersand must come first.
_XML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
_MAX_TIME_SENTINEL = 2**62


def export_counter_files(
    measurements_df: DataFrame, output_dir: str, filesystem: FileSystem | None = None
) -> DataFrame:
    """Write ``yyyy-MM/<cell>-<month>.xml.gz`` for each cell and month, sorted by timestamp.

    Rows with a null cell ID or timestamp are dropped. Returns a manifest with one row per file.
    Other files in ``output_dir`` are left untouched. See :func:`write_gzip_files` for
    ``filesystem``.
    """
    month = F.trunc(F.col(COLLECTION_TIMESTAMP).cast("date"), "month")
    valid_df = measurements_df.filter(
        all_not_null(CELL, COLLECTION_TIMESTAMP)
    ).withColumn("month", month)
    manifest_df = valid_df.groupBy(CELL, "month").agg(
        F.count("*").alias("record_count"),
        F.min(COLLECTION_TIMESTAMP).alias("first_time"),
        F.max(COLLECTION_TIMESTAMP).alias("last_time"),
    )
    manifest_df, metrics = materialize_and_measure(
        manifest_df, "manifest", records=F.sum("record_count")
    )

    position = F.col("position")
    cell_id = _escape_xml(F.col(CELL))
    counters = F.concat_ws(
        " ", *(_format_counter(valid_df, name) for name in COUNTERS_SCHEMA.names)
    )
    xml_text = (
        F.when(
            position == -_MAX_TIME_SENTINEL,
            _fill_template(
                _XML_HEADER, cell_id, format_iso_timestamp(F.col("last_time"))
            ),
        )
        .when(position == _MAX_TIME_SENTINEL, _XML_FOOTER)
        .otherwise(
            _fill_template(
                _RECORD_TEMPLATE,
                cell_id,
                counters,
                format_iso_timestamp(F.col(COLLECTION_TIMESTAMP)),
            )
        )
    )
    header_footer_positions = F.explode(
        F.lit([-_MAX_TIME_SENTINEL, _MAX_TIME_SENTINEL])
    )
    lines_df = valid_df.withColumn(
        "position", epoch_micros(F.col(COLLECTION_TIMESTAMP))
    ).unionByName(
        manifest_df.withColumn("position", header_footer_positions),
        allowMissingColumns=True,
    )
    write_gzip_files(
        lines_df,
        output_dir,
        [CELL, "month"],
        _file_path(),
        "position",
        xml_text,
        filesystem,
    )
    logger.info("Exported %d records to %s", metrics.records or 0, output_dir)
    return manifest_df.withColumn("month", month_label(F.col("month")))


def _file_path() -> Column:
    # Encode the cell ID to prevent path traversal and file names that Spark treats as hidden.
    encoded_id = F.replace(F.url_encode(CELL), F.lit("."), F.lit("%2E"))
    encoded_id = F.replace(encoded_id, F.lit("_"), F.lit("%5F"))
    month = month_label(F.col("month"))
    return _fill_template("%s/%s-%s.xml.gz", month, encoded_id, month)


def _fill_template(template: str, *values: Column) -> Column:
    """Format string columns like ``format_string``, without reparsing the template for each row."""
    prefix, *literals = map(F.lit, template.split("%s"))
    return F.concat(
        prefix, *(part for pair in zip(values, literals, strict=True) for part in pair)
    )


def _format_counter(df: DataFrame, name: str) -> Column:
    placeholder = F.lit(MISSING_COUNTER)
    return (
        F.coalesce(F.col(name).cast("string"), placeholder)
        if name in df.columns
        else placeholder
    )


def _escape_xml(text: Column) -> Column:
    for character, entity in _XML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
