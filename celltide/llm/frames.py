"""DataFrame steps that several corpus operators share."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celltide.llm.arrays import slice_by_bytes
from celltide.operators.joins import join_dimension
from celltide.operators.skew import get_block_rows, find_hot_keys
from celltide.storage.scratch import materialize, materialize_and_measure

Columns = Mapping[str, object]

# Text that a task works on at a time. Its arrays take some tens of bytes per byte of it.
SLICE_BYTES = 2 * 2**20
DOC_KEY_SCHEMA = "doc_key struct<unnamed: boolean, doc_id: long, content: long>"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Once a result is stored, its shuffle files are not needed even if executors are lost.
_MATERIALIZE_CONFS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """The ``text`` column with null read as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def doc_key(content: Column | None = None) -> Column:
    """A key that finds a document again even if its id is null or used twice.

    It holds the id and a hash of ``content``, by default of the text. Keys order by id, nulls last.
    """
    content = F.xxhash64(text_or_empty() if content is None else content)
    fields = F.isnull("doc_id").alias("unnamed"), doc_id(), content.alias("content")
    return F.struct(*fields).alias("doc_key")


def fold_index(folds: int) -> Column:
    """A document's fold for held-out evaluation: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def select_documents(docs: DataFrame, chosen: DataFrame, key: Column) -> DataFrame:
    """One row of ``docs``, with all its columns, for each ``doc_key`` row of ``chosen``."""
    return (
        _deduplicate_by_key(docs, key)
        .join(chosen.select("doc_key"), "doc_key")
        .select("row.*")
    )


def repeat_documents(docs: DataFrame, chosen: DataFrame, key: Column) -> DataFrame:
    """Like :func:`select_documents`, but many tasks share a key that is chosen very often."""
    uses = store(
        chosen.select("doc_key", F.monotonically_increasing_id().alias("serial")),
        "uses",
    )
    if not find_hot_keys(uses, F.xxhash64("doc_key")):
        return select_documents(docs, uses, key)
    once = store(_deduplicate_by_key(docs, key), "distinct-rows")
    return join_dimension(uses, once, ["doc_key"], salt_by="serial").select("row.*")


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared folder, free their shuffle files and read them back."""
    with _temporarily_enable_confs(rows.sparkSession, _MATERIALIZE_CONFS):
        return materialize(rows, purpose)


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **measures: Column
) -> tuple[DataFrame, Row]:
    """Like :func:`store`, also returning aggregates taken while the rows are written."""
    with _temporarily_enable_confs(rows.sparkSession, _MATERIALIZE_CONFS):
        return materialize_and_measure(rows, purpose, **measures)


def arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def use_small_batches(spark: SparkSession) -> None:
    """Have Spark hand Python about a slice at a time, unless the session has chosen a size.

    A batch is held several times over outside the heap, and no task gains from a larger one.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Iterator[Columns]],
    columns: str,
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``mapInArrow`` over slices that hold about ``slice_bytes`` of the column ``sized_by``."""
    use_small_batches(rows.sparkSession)
    schema = arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_bytes(batch, batch[sized_by], slice_bytes):
                for result in work(part):
                    yield pa.RecordBatch.from_pydict(result, schema)

    run.__name__ = work.__name__
    return rows.mapInArrow(run, columns)


def top_k_rows(rows: DataFrame, merit: Column, size: int, *ties: str) -> DataFrame:
    """The ``size`` rows of highest ``merit``, which must be positive. ``rows`` are read twice.

    A plain top-k has every task send ``size`` rows to one place. Here a histogram on a logarithmic
    scale first tells the tasks which rows stand a chance.
    """
    band, seen = F.floor(8 * F.log2(merit)), 0
    for lowest, count in sorted(rows.groupBy(band).count().collect(), reverse=True):
        seen += count
        if seen >= size:
            rows = rows.where(band >= lowest)
            break
    return rows.orderBy(merit.desc(), *ties).limit(size)


def sample_by_id(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """At most ``size`` rows, drawn by a hash of ``doc_id`` so that every run draws the same."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11)
    return top_k_rows(rows, 1 / (draw + 1), size, *rows.columns)


def with_offset(
    rows: DataFrame,
    group: Sequence[str],
    block: Column,
    order: Sequence[str],
    size: str,
) -> DataFrame:
    """Add ``offset``, the sum of ``size`` over the earlier rows of the row's ``group``.

    ``block`` must not fall as ``order`` rises, and neither it nor ``group`` may be null. No task
    sees more than the rows of one block, or one total per block of a group.
    """
    rows = rows.withColumn("_block", block)
    place = [*group, "_block"]
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    in_earlier_blocks = F.sum("_size").over(
        earlier.partitionBy(*group).orderBy("_block")
    )
    in_own_block = F.sum(size).over(earlier.partitionBy(*place).orderBy(*order))
    blocks = rows.groupBy(place).agg(F.sum(size).alias("_size"))
    return (
        rows.join(blocks.select(*place, in_earlier_blocks.alias("_start")), place)
        .withColumn("offset", F.zeroifnull("_start") + F.zeroifnull(in_own_block))
        .drop("_block", "_start")
    )


def with_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add ``copy``, which tells equal rows apart: null for one, and from 1 up for the others.

    No column may be null. ``rows`` are read twice.
    """
    names = rows.columns
    if rows.groupBy(names).count().where(F.col("count") > 1).isEmpty():
        return rows.withColumn("copy", F.lit(None).cast("long"))
    rows = store(
        rows.withColumn("serial", F.monotonically_increasing_id()), "numbered-rows"
    )
    block = F.expr(f"serial div {get_block_rows(rows)}")
    counted = with_offset(
        rows.withColumn("one", F.lit(1)), names, block, ["serial"], "one"
    )
    return store(
        counted.select(*names, F.nullifzero("offset").alias("copy")), "copy-numbers"
    )


def _deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    details = F.to_json(F.struct("*").dropFields("text"))
    keyed = docs.select(key, details.alias("details"), F.struct("*").alias("row"))
    # Spark applies this top-1 before the shuffle too, and a join by key reuses the same shuffle.
    rank = F.row_number().over(Window.partitionBy("doc_key").orderBy("details"))
    return (
        keyed.withColumn("rank", rank)
        .where(F.col("rank") == 1)
        .select("doc_key", "row")
    )


@contextmanager
def _temporarily_enable_confs(
    spark: SparkSession, settings: Sequence[str]
) -> Iterator[None]:
    """Turn on those of the settings that the session has left at their default."""
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, "true")
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)
