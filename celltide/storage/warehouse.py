"""Table sources: a writable warehouse and a read-only Parquet extract."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from celltide.operators.layout import create_empty_df
from celltide.schemas import TableSpec
from celltide.sources.streams import read_parquet_stream
from celltide.storage.filesystem import Folder
from celltide.storage.scratch import register_cleanup, new_scratch_path
from celltide.storage.table import Table

_DATABASE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_TABLE_DIR_GLOB = "*/data-*"


class Warehouse:
    """A database in the session catalog, along with its models and streaming checkpoints.

    A missing database is created at ``location``, or by default in Spark's warehouse directory.
    That directory must not already contain tables, or their streams would resume from existing
    checkpoints into new, empty tables.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not _DATABASE_NAME.fullmatch(database):
            raise ValueError(f"{database!r} is not a plain database name")
        self.spark = spark
        self.database = database
        if not spark.catalog.databaseExists(database):
            default_location = (
                f"{spark.conf.get('spark.sql.warehouse.dir')}/{database.lower()}.db"
            )
            if Folder(spark, str(location or default_location)).count(_TABLE_DIR_GLOB):
                raise RuntimeError(
                    f"{location or default_location} holds tables that this session's catalog does not know; "
                    "connect to the metastore that they were created in, or choose another folder"
                )
            location_clause, params = (
                ("LOCATION ?", [str(location)]) if location else ("", None)
            )
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} {location_clause}", params
            )
        self.root = unquote(spark.catalog.getDatabase(database).locationUri).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage for a trial run."""
        warehouse = cls(
            spark, f"trial_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )
        register_cleanup(Folder(spark, warehouse.root).remove)
        register_cleanup(
            lambda: spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
        )
        return warehouse

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.database, self.root, spec)

    def has(self, spec: TableSpec) -> bool:
        return self.table(spec).exists()

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(spec)
            if self.has(spec)
            else create_empty_df(self.spark, spec.schema)
        )

    def stream(self, spec: TableSpec) -> DataFrame:
        """Read an append-only table as a stream, starting from the beginning."""
        return self.spark.readStream.table(self.table(spec).name).select(
            spec.schema.names
        )

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root for non-table data."""
        return "/".join([self.root, *parts])


class Extract:
    """An externally supplied directory with one ``<name>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, directory: str):
        self.spark = spark
        self.folder = str(directory).rstrip("/")

    def has(self, spec: TableSpec) -> bool:
        return Folder(self.spark, self._path(spec)).exists()

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(self._path(spec))

    def stream(self, spec: TableSpec) -> DataFrame:
        return read_parquet_stream(self.spark, self._path(spec), spec.schema)

    def _path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"


TableSource = Warehouse | Extract


def open_tables(spark: SparkSession, source: str) -> TableSource:
    """Open ``source`` as a warehouse if it names a database, otherwise as an extract directory."""
    source = str(source)
    is_database = _DATABASE_NAME.fullmatch(source) and spark.catalog.databaseExists(
        source
    )
    return Warehouse(spark, source) if is_database else Extract(spark, source)
