"""Strict JSON parsing: a type mismatch nulls the field, and malformed JSON nulls the whole value.

``from_json`` alone is too lenient for that. It reads ``7`` and ``"7"`` as the same string and
ignores trailing content after the first value. Every string, including keys, is therefore prefixed
before parsing. All fields are then read as strings in one pass, and the prefix distinguishes JSON
strings from other tokens. An unprefixed sentinel, which no input can forge, is appended to detect
trailing content.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from celltide.functions.parsing import read_text
from celltide.schemas import BOOLEAN, DATE, STRING, TIMESTAMP

_KEY_PREFIX = "_"
_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse ``text`` as one object with the named fields."""
    return _parse(text, _object_schema(field_names), '{"end":"end"}')


def parse_array(text: Column) -> Column:
    """Parse ``text`` as one array, whose elements can be passed to :func:`parse_element_fields`."""
    return _parse(text, "array<string>", '["end"]')


def get_object_fields(parsed: Column) -> Column:
    """Return the fields from :func:`parse_object`; null unless the input was one valid object."""
    return _first_value(parsed, F.get(parsed["values"], 1)["end"])


def get_array_elements(parsed: Column) -> Column:
    """Return the elements from :func:`parse_array`; null unless the input was one valid array."""
    return _first_value(parsed, F.get(F.get(parsed["values"], 1), 0))


def parse_element_fields(element: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields of an array element that is an object."""
    return F.from_json(element, _object_schema(field_names))


def read_field(
    fields: Column, field: StructField, quoted_numbers: bool = False
) -> Column:
    """Extract one typed field; null if it is missing, invalid or of the wrong JSON type."""
    token = fields[_KEY_PREFIX + field.name]
    data_type = field.dataType
    string_value = F.when(token.startswith(_KEY_PREFIX), F.substr(token, F.lit(2)))
    if data_type == STRING:
        value = string_value
    elif data_type == BOOLEAN:
        value = F.when(token.isin("true", "false"), token == "true")
    elif data_type in (DATE, TIMESTAMP):
        value = read_text(string_value, data_type)
    else:
        value = read_text(
            F.coalesce(string_value, token) if quoted_numbers else token, data_type
        )
    return value.alias(field.name)


def _object_schema(field_names: Sequence[str]) -> str:
    return f"struct<{''.join(f'{_KEY_PREFIX}{name} string, ' for name in field_names)}end string>"


def _parse(text: Column, value_type: str, sentinel: str) -> Column:
    prefixed = F.regexp_replace(text, _STRING_PATTERN, f'"{_KEY_PREFIX}$1')
    wrapped = F.concat(F.lit('{"values":['), prefixed, F.lit(f",{sentinel}]}}"))
    return F.from_json(
        wrapped, f"values array<{value_type}>, corrupt string", _JSON_OPTIONS
    )


def _first_value(parsed: Column, sentinel: Column) -> Column:
    return F.when(parsed["corrupt"].isNull() & (sentinel == "end"), parsed["values"][0])
