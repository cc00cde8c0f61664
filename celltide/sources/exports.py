"""Readers for planning system exports: CSV inventories and JSON event lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from celltide.functions.parsing import (
    matches_type_format,
    read_text,
    split_csv,
    split_lines,
)
from celltide.functions.strict_json import (
    parse_element_fields,
    parse_array,
    get_array_elements,
    read_field,
)
from celltide.operators.layout import with_columns_evaluated_once
from celltide.schemas import DOUBLE, INT, STRING, columns

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_csv_folder(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read a directory of CSV files of any size, returning one typed row per non-empty data line.

    Empty, missing and unparseable fields are null, and extra fields are ignored. The job fails if
    a header does not match the schema, since values would end up in the wrong columns.
    """
    string_schema = columns(**dict.fromkeys(schema.names, STRING))
    raw_df = spark.read.csv(
        input_dir, string_schema, header=True, enforceSchema=False, escape='"'
    )
    return raw_df.select(
        *(read_text(F.col(f.name), f.dataType).alias(f.name) for f in schema)
    )


def parse_csv_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse small CSV files that have been packed into a table, like :func:`read_csv_folder`.

    Fields are mapped to columns using each file's own header.
    """

    def parse_field(field: StructField) -> Column:
        text = F.get("fields", (F.array_position("names", field.name) - 1).cast("int"))
        return read_text(text, field.dataType).alias(field.name)

    return (
        _split_csv_lines(files_df).filter("is_data").select(*map(parse_field, schema))
    )


def infer_csv_types(files_df: DataFrame) -> DataFrame:
    """Count values by type and infer a type for each column of each top-level directory.

    Unlike Spark's schema inference, this also counts the non-numeric values that cause an
    otherwise numeric column to be inferred as a string.
    """
    values_df = _split_csv_lines(files_df).select(
        F.substring_index("file_path", "/", 1).alias("folder"),
        F.posexplode("names").alias("position", "column_name"),
        "fields",
        "is_data",
    )
    text = read_text(F.get("fields", F.col("position")), STRING)
    is_integer = read_text(text, INT).isNotNull()
    is_numeric = matches_type_format(text, DOUBLE)
    type_conditions = {
        "null_values": text.isNull(),
        "whole_values": is_integer,
        "decimal_values": is_numeric & ~is_integer,
        "text_values": ~is_numeric,
    }
    inferred_type = (
        F.when(F.col("text_values") > 0, "string")
        .when(F.col("decimal_values") > 0, "double")
        .when(F.col("whole_values") > 0, "int")
        .otherwise("string")
    )
    return (
        values_df.groupBy("folder", "column_name")
        .agg(
            *(
                F.count_if(F.col("is_data") & condition).alias(name)
                for name, condition in type_conditions.items()
            )
        )
        .select(
            "folder",
            "column_name",
            inferred_type.alias("inferred_type"),
            *type_conditions,
        )
    )


def parse_json_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse files that contain a single well-formed JSON array into one typed row per object.

    Numbers may be quoted. Missing and unparseable fields are null, and extra fields are ignored.
    """
    elements_df = _with_json_elements(files_df).select(
        F.explode("elements").alias("element")
    )
    objects_df = with_columns_evaluated_once(
        elements_df.filter(F.col("element").startswith("{")),
        fields=parse_element_fields(F.col("element"), schema.names),
    )
    return objects_df.select(
        *(read_field(F.col("fields"), f, quoted_numbers=True) for f in schema)
    )


def find_unreadable_json_files(files_df: DataFrame) -> DataFrame:
    """Return the paths of the files that :func:`parse_json_files` cannot parse."""
    return (
        _with_json_elements(files_df).filter(F.isnull("elements")).select("file_path")
    )


def _file_text_without_bom() -> Column:
    return F.regexp_replace("file_text", rf"\A{_BYTE_ORDER_MARK}", "")


def _with_json_elements(files_df: DataFrame) -> DataFrame:
    parsed_df = with_columns_evaluated_once(
        files_df, parsed=parse_array(_file_text_without_bom())
    )
    return parsed_df.withColumn("elements", get_array_elements(F.col("parsed")))


def _split_csv_lines(files_df: DataFrame) -> DataFrame:
    """Split each non-empty line into ``fields``, with an ``is_data`` flag and header ``names``."""
    lines_df = (
        files_df.select(
            "file_path", split_lines(_file_text_without_bom()).alias("lines")
        )
        .withColumn("names", split_csv(F.col("lines")[0]))
        .select("file_path", "names", F.posexplode("lines").alias("number", "line"))
        .filter(F.col("line") != "")
        .withColumn("is_data", F.col("number") > 0)
    )
    return with_columns_evaluated_once(lines_df, fields=split_csv(F.col("line")))
