"""Strict parsing of raw text: invalid values become null.

Spark's casts alone are too lenient for counters. They trim whitespace and accept ``nan``, ``1d``
or a bare year, which would let malformed values through as measurements.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from celltide.functions.numeric import finite_or_null
from celltide.schemas import DATE, DOUBLE, FLOAT, INT, LONG, STRING, TIMESTAMP

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_PATTERNS_BY_TYPE = {
    INT: _INTEGER_PATTERN,
    LONG: _INTEGER_PATTERN,
    FLOAT: _NUMBER_PATTERN,
    DOUBLE: _NUMBER_PATTERN,
    DATE: _DATE_PATTERN,
    TIMESTAMP: _TIMESTAMP_PATTERN,
}


def matches_type_format(text: Column, data_type: DataType) -> Column:
    """Check whether ``text`` fully matches the format of a numeric, date or timestamp type."""
    return text.rlike(rf"\A{_PATTERNS_BY_TYPE[data_type]}\z")


def read_text(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is empty or invalid."""
    if data_type == STRING:
        return F.nullif(text, F.lit(""))
    value = text.try_cast(data_type)
    return F.when(
        matches_type_format(text, data_type),
        finite_or_null(value) if data_type in (FLOAT, DOUBLE) else value,
    )


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF line endings."""
    return F.split(text, r"\r?\n")


def split_csv(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Unlike ``from_csv``, needs no fixed column count."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(r'("(?:[^"]++|"")*+"|[^,]*+),'), 1
    )

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.transform(fields, unquote)


def decode_payload(payload: Column) -> Column:
    """Decode message bytes as UTF-8; invalid bytes become the replacement character."""
    return F.make_valid_utf8(payload.cast(STRING))
