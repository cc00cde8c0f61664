"""Helpers for encoding partition values and building SQL partition clauses."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from celltide.schemas import STRING, TableSpec

_EMPTY_STRING_PLACEHOLDER = "__EMPTY_TEXT__"


def encode_empty_partition_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace empty partition strings with a placeholder, since Spark would store them as null."""
    return _replace_partition_values(df, spec, "", _EMPTY_STRING_PLACEHOLDER)


def decode_empty_partition_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    return _replace_partition_values(df, spec, _EMPTY_STRING_PLACEHOLDER, "")


def get_partition_values(df: DataFrame, spec: TableSpec) -> set[tuple]:
    """Return the distinct partition values of stored table rows, encoded as in the catalog."""
    if not df.inputFiles():
        return set()
    return set(
        encode_empty_partition_values(df, spec)
        .select(*spec.partition_by)
        .distinct()
        .collect()
    )


def build_partition_clauses(
    spec: TableSpec, partitions: Iterable[Sequence]
) -> tuple[list[str], dict]:
    """Return a parameterized ``PARTITION`` clause for each partition, and the values to bind."""
    partition_specs, params = [], {}
    for index, partition in enumerate(partitions):
        markers = {name: f"{name}_{index}" for name in spec.partition_by}
        partition_specs.append(
            ", ".join(f"{name} = :{marker}" for name, marker in markers.items())
        )
        params.update(zip(markers.values(), partition, strict=True))
    return [f"PARTITION ({assignments})" for assignments in partition_specs], params


def _replace_partition_values(
    df: DataFrame, spec: TableSpec, old: str, new: str
) -> DataFrame:
    string_cols = [
        name for name in spec.partition_by if spec.schema[name].dataType == STRING
    ]
    return df.replace(old, new, string_cols) if string_cols else df
