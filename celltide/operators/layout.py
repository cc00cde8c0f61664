"""DataFrame helpers for controlling schema, partitioning and output file layout."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltide.functions.clock import timestamp_literal
from celltide.operators.joins import estimate_size_bytes, join_dimension
from celltide.storage.scratch import materialize

# Input size per core below which a scan may have too few splits to keep the cluster busy.
_BYTES_PER_CORE = 32 * 2**20


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, in order, and cast them to its types."""
    return rows.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from one or a few literal rows. Omitted columns are null."""

    def to_literal(value: object) -> Column:
        return timestamp_literal(value) if isinstance(value, datetime) else F.lit(value)

    structs = [
        F.struct(
            *(
                to_literal(row.get(f.name)).cast(f.dataType).alias(f.name)
                for f in schema
            )
        )
        for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_literal_df(spark, schema, [{}]).limit(0)


def with_columns_evaluated_once(rows: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, evaluating each only once per row.

    With a plain projection, predicate pushdown inlines the expression into every filter that uses
    it. Wrapping the expressions in a generator prevents this.
    """
    values = F.struct(*(value.alias(name) for name, value in expressions.items()))
    return rows.select("*", F.inline(F.array(values)))


def repartition_if_small(
    rows: DataFrame, size_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before expensive parsing.

    Large inputs are not shuffled. A stream has no size estimate, so pass ``size_like`` as a proxy.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows if size_like is None else size_like)
    return rows.repartition(cores) if size_bytes < cores * _BYTES_PER_CORE else rows


def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], rows_per_file: int | None = None
) -> DataFrame:
    """Repartition so that a write produces few files per partition and splits large partitions.

    Adaptive query execution picks the file size unless ``rows_per_file`` is given. In that case,
    rows are counted per partition first, and each gets at most as many files as that size requires.
    """
    if rows_per_file is None:
        return rows.hint("rebalance", *partition_by)
    # Join on a hash so that partitions with a null value still match their file count.
    keyed = rows.withColumn(
        "_folder", F.xxhash64(*partition_by, *map(F.isnull, partition_by))
    )
    file_counts = keyed.groupBy("_folder").agg(
        F.ceil(F.count("*") / rows_per_file).alias("_files")
    )
    salted = keyed.withColumn(
        "_draw", F.xxhash64(F.spark_partition_id(), *rows.columns)
    )
    return (
        join_dimension(
            salted,
            materialize(file_counts, "file-counts"),
            ["_folder"],
            salt_by="_draw",
        )
        .repartition("_folder", F.pmod("_draw", "_files"))
        .select(rows.columns)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is retained, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
