"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from celltide.storage.filesystem import Folder

_cleanups: ContextVar[ExitStack] = ContextVar("cleanups")
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose tasks all share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="celltide-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results and scratch warehouses created in the block.

    DataFrames built inside the block must not be used after it exits.
    """
    with ExitStack() as stack:
        stack.callback(_cleanups.reset, _cleanups.set(stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Run ``callback`` when the enclosing :func:`temporary_intermediates` block, if any, exits."""
    _cleanups.get(ExitStack()).callback(callback)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each write in the block as soon as it finishes.

    Otherwise they remain until the next garbage collection and accumulate across steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def materialize(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage, prevents recomputation from changing values and gives the optimizer
    accurate size statistics. ``partition_by`` columns become directories and move to the end of
    the schema.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(
        path, mode="errorifexists", partitionBy=list(partition_by) or None
    )
    register_cleanup(lambda: Folder(spark, path).remove())
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = (), **metrics: Column
) -> tuple[DataFrame, Row]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    materialized_df = materialize(
        rows.observe(observation, *metric_exprs), prefix, partition_by
    )
    return materialized_df, Row(**observation.get)
