"""A partitioned Parquet table in the session catalog that supports idempotent writes.

Parquet tables have no ``MERGE``, ``DELETE`` or ``REPLACE``, so these are implemented with joins,
partition overwrites and a table rename. Spark commits every file. Tables are external: dropping or
replacing one deletes no files, so in-flight reads can finish.

Concurrent appends are safe on tables partitioned by load ID. Any other operation must be the only
writer to the partitions it modifies.
"""

import json
import logging
import posixpath
import re
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from celltide.functions.clock import epoch_seconds
from celltide.operators.layout import (
    conform_to_schema,
    create_literal_df,
    repartition_for_write,
)
from celltide.operators.quality import all_not_null, assert_rows
from celltide.schemas import BOOLEAN, INT, LONG, STRING, TableSpec, columns, extend
from celltide.storage import partitions
from celltide.storage.filesystem import Folder

logger = logging.getLogger(__name__)

# Internal columns hidden from readers of a Table. LOAD_ID is the innermost partition column.
LOAD_ID, EPOCH_SECOND = "load_id", "epoch_second"
_NO_LOAD, _NO_TIME = "none", -(2**62)

# The catalog moves partition columns to the end and drops NOT NULL on Parquet tables, so the
# declared column order and constraints are stored as table properties.
_COLUMN_ORDER_PROPERTY = "celltide.columnOrder"
_REQUIRED_COLUMNS_PROPERTY = "celltide.requiredColumns"

_LOAD_ID_PATTERN = re.compile(r"[\w/-]+")
_DESCRIBE_SCHEMA = columns(
    column_name=STRING,
    ordinal=INT,
    data_type=STRING,
    required=BOOLEAN,
    is_partition=BOOLEAN,
)


class Table:
    """A warehouse table. ``declared_spec`` is applied whenever it is created or replaced."""

    def __init__(
        self, spark: SparkSession, database: str, root: str, declared_spec: TableSpec
    ):
        self.spark = spark
        self.declared = declared_spec
        self.name = f"{database}.{declared_spec.name}"
        self._home = f"{root}/{declared_spec.name}"
        self._draft = f"{self.name}__draft"
        self._previous = f"{self.name}__previous"

    # Reads

    def exists(self) -> bool:
        return any(map(self.spark.catalog.tableExists, (self.name, self._previous)))

    @property
    def spec(self) -> TableSpec:
        """The schema, constraints and partitioning currently recorded in the catalog."""
        details = self._details()
        stored_schema = self.spark.table(self._current()).schema
        properties = details.get("table_properties", {})
        partition_cols = details.get("partition_columns", [])
        column_order = dict.fromkeys(
            [
                *json.loads(properties.get(_COLUMN_ORDER_PROPERTY, "[]")),
                *stored_schema.names,
            ]
        )
        spec = TableSpec(
            self.declared.name,
            StructType(
                [
                    stored_schema[name]
                    for name in column_order
                    if name not in (LOAD_ID, EPOCH_SECOND)
                ]
            ),
            tuple(name for name in partition_cols if name != LOAD_ID),
            takes_loads=LOAD_ID in partition_cols,
            timed_by=self.declared.timed_by if EPOCH_SECOND in column_order else None,
        )
        return spec.requiring(
            json.loads(properties.get(_REQUIRED_COLUMNS_PROPERTY, "[]"))
        )

    @property
    def location(self) -> str:
        """The directory containing the current Parquet files."""
        return self._details()["location"]

    def read(self) -> DataFrame:
        """Return the current rows, including recent writes by other sessions and streams."""
        spec = self.spec
        return self._stored(spec).select(spec.schema.names)

    def read_span(self, start_second: int | None, end_second: int | None) -> DataFrame:
        """Return the rows within an inclusive range of epoch seconds, across all partitions.

        Parquet statistics cannot skip data on ``TIMESTAMP_NTZ`` columns, so the filter is also
        applied to the stored epoch second.
        """
        spec = self.spec
        df = self._stored(spec)
        if spec.timed_by:
            epoch_second = F.col(EPOCH_SECOND)
            # Manually inserted rows may have a null epoch second.
            df = df.filter(
                epoch_second.between(start_second, end_second) | epoch_second.isNull()
            )
        in_range = epoch_seconds(self.declared.timed_by).between(
            start_second, end_second
        )
        return df.filter(in_range).select(spec.schema.names)

    def describe(self) -> DataFrame:
        """Return one row per column with its position, type, and required and partition flags."""
        spec = self.spec
        rows = [
            {
                "column_name": field.name,
                "ordinal": ordinal,
                "data_type": field.dataType.simpleString(),
                "required": not field.nullable,
                "is_partition": field.name in spec.partition_by,
            }
            for ordinal, field in enumerate(spec.schema, start=1)
        ]
        return create_literal_df(self.spark, _DESCRIBE_SCHEMA, rows)

    def superseded_folders(self) -> list[str]:
        """List the table's data directories that the catalog no longer references.

        Replacements and compactions leave these behind. They can be deleted while no write is running.
        """
        if not Folder(self.spark, self._home).exists():
            return []
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        data_dirs = set(map(posixpath.dirname, reader.load(self._home).inputFiles()))
        catalog = self.spark.catalog
        for name in filter(
            catalog.tableExists, (self.name, self._draft, self._previous)
        ):
            catalog.refreshTable(name)
            data_dirs -= set(
                map(posixpath.dirname, self.spark.table(name).inputFiles())
            )
        return sorted(data_dirs)

    # DDL operations

    def create(self) -> "Table":
        """Create the table if it does not exist, and add any missing declared columns."""
        if not self.recover():
            self._create(self.name, self.declared)
            return self
        existing_cols = self.spark.table(self.name).columns
        if new_fields := [
            field for field in self.declared.schema if field.name not in existing_cols
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_format_columns_ddl(new_fields)})"
            )
        return self

    def recover(self) -> bool:
        """Roll back an interrupted replacement and return whether the table exists."""
        if self._current() != self.name:
            self.spark.sql(f"ALTER TABLE {self._previous} RENAME TO {self.name}")
        return self.exists()

    def truncate(self) -> None:
        """Remove all rows, preserving the schema, constraints and partitioning."""
        self._swap_in(self.spec)

    def drop(self) -> None:
        for name in (self._draft, self._previous, self.name):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def relax(self, column_names: Iterable[str]) -> list[str]:
        """Drop the NOT NULL constraint on the given columns. Return any names not in the schema."""
        spec, column_names = self.spec, list(column_names)
        unknown_cols = [name for name in column_names if name not in spec.schema.names]
        for name in unknown_cols:
            logger.warning("Cannot relax %s.%s: no such column", spec.name, name)
        required_json = json.dumps(
            [name for name in spec.required if name not in column_names]
        )
        statement = f"ALTER TABLE {self._current()} SET TBLPROPERTIES ('{_REQUIRED_COLUMNS_PROPERTY}' = ?)"
        self.spark.sql(statement, [required_json])
        return unknown_cols

    # DML operations

    def replace(
        self,
        rows: DataFrame,
        rows_per_file: int | None = None,
        keep_layout: bool = False,
        batch_filters: Sequence[Column] = (),
    ) -> None:
        """Create or replace the whole table. ``rows`` may be read from the table itself.

        Rows are written to a staging table, which is renamed only once it is complete. The old
        table remains available as ``<name>__previous``, and its NOT NULL constraints carry over.
        ``keep_layout`` skips the shuffle when each task already holds only a few table partitions.
        ``batch_filters`` split the write into sequential batches; each row must match exactly one.
        """
        spec = (
            self.declared.requiring(self.spec.required)
            if self.exists()
            else self.declared
        )
        batches = [rows.filter(condition) for condition in batch_filters] or [rows]
        prepare = (
            _conform_to_table
            if keep_layout
            else partial(_prepare_for_insert, rows_per_file=rows_per_file)
        )
        self._swap_in(spec, *(prepare(batch_df, spec) for batch_df in batches))

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append rows. With a ``load_id``, replace any rows previously written by that load.

        Each load overwrites its own partitions, so retries are idempotent, and its rows are the
        only record that it ran. IDs containing a slash denote small loads, such as micro-batches,
        whose IDs are discarded by :meth:`compact`.
        """
        spec = self.spec
        if load_id is None:
            load_df = rows.withColumn(LOAD_ID, F.lit(f"append/{uuid.uuid4().hex}"))
            _insert(
                _prepare_for_insert(load_df, spec),
                self._current(),
                overwrite=spec.takes_loads,
            )
        elif not spec.takes_loads:
            raise ValueError(f"{self.name} has no partitions for named loads")
        elif load_id == _NO_LOAD or not _LOAD_ID_PATTERN.fullmatch(load_id):
            raise ValueError(
                f"{load_id!r} is no load id: use letters, digits, -, _ and /"
            )
        else:
            load_df = rows.withColumn(LOAD_ID, F.lit(load_id))
            self.overwrite_partitions(F.col(LOAD_ID) == load_id, load_df)

    def overwrite_partitions(
        self,
        partition_filter: Column,
        rows: DataFrame,
        rows_per_file: int | None = None,
    ) -> None:
        """Overwrite the partitions matching ``partition_filter`` with ``rows``.

        ``partition_filter`` is a predicate on partition columns that every row must satisfy.
        """
        spec = self.spec
        physical_spec = _to_physical_spec(spec)
        existing_partitions = partitions.get_partition_values(
            self._stored(spec).filter(partition_filter), physical_spec
        )
        rows = assert_rows(
            rows,
            partition_filter,
            f"a row lies outside the replaced part of {spec.name}",
        )
        prepared_df = _prepare_for_insert(rows, spec, rows_per_file)
        observation = Observation()
        if existing_partitions:
            written_partitions = F.collect_set(
                F.struct(*physical_spec.partition_by)
            ).alias("to")
            prepared_df = prepared_df.observe(observation, written_partitions)
        _insert(prepared_df, self._current(), overwrite=True)
        # Dynamic partition overwrite does not clear partitions that receive no new rows.
        if existing_partitions and (
            stale_partitions := existing_partitions.difference(observation.get["to"])
        ):
            self._clear(spec, stale_partitions)

    def compact(
        self, rows_per_file: int, partition_filter: Column | None = None
    ) -> None:
        """Rewrite all partitions, or those matching ``partition_filter``, into fewer files.

        Small loads are merged, so do not compact micro-batches that a stream may still retry.
        """
        spec = self.spec
        df = self._stored(spec)
        if spec.takes_loads:
            load_id = F.col(LOAD_ID)
            df = df.withColumn(LOAD_ID, F.when(~load_id.contains("/"), load_id))
        if partition_filter is None:
            self.replace(df, rows_per_file)
        else:
            self.overwrite_partitions(
                partition_filter, df.filter(partition_filter), rows_per_file
            )

    def delete_where(self, condition: Column) -> None:
        """Delete the rows for which ``condition`` is true, rewriting only the affected partitions."""
        existing_df = self._stored(self.spec)
        partition_filter = self._scope_of(existing_df.filter(condition))
        self._rewrite(
            partition_filter,
            existing_df.filter(partition_filter & ~F.coalesce(condition, F.lit(False))),
        )

    def upsert(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        matched_df: DataFrame | None = None,
    ) -> None:
        """Replace all existing rows that share a key with ``rows``, and insert rows with new keys.

        Only the top-level partitions, such as dates, that lose or gain a row are rewritten. If the
        matching existing rows are already known, pass them as ``matched_df`` to avoid a scan.
        """
        spec, key_cols = self.spec, list(key_cols)
        existing_df = self._stored(spec)
        affected_df = rows = conform_to_schema(rows, spec.schema)
        if not set(spec.partition_by[:1]) <= set(key_cols):
            if matched_df is None:
                matched_df = existing_df.join(
                    rows.select(key_cols), key_cols, "left_semi"
                )
            affected_df = rows.unionByName(matched_df, allowMissingColumns=True)
        partition_filter = self._scope_of(affected_df)
        unchanged_df = existing_df.filter(partition_filter).join(
            rows.select(key_cols), key_cols, "left_anti"
        )
        self._rewrite(
            partition_filter, unchanged_df.unionByName(rows, allowMissingColumns=True)
        )

    def _stored(self, spec: TableSpec) -> DataFrame:
        table_name = self._current()
        self.spark.catalog.refreshTable(table_name)
        return partitions.decode_empty_partition_values(
            self.spark.table(table_name), spec
        )

    def _scope_of(self, rows: DataFrame) -> Column:
        """Build a predicate matching the top-level partitions that contain ``rows``."""
        partition_by = self.spec.partition_by
        if not partition_by:
            return F.lit(True)
        top_level_col = F.col(partition_by[0])
        values = {row[0] for row in rows.select(top_level_col).distinct().collect()}
        partition_filter = top_level_col.isin(sorted(values - {None}))
        return (
            partition_filter | top_level_col.isNull()
            if None in values
            else partition_filter
        )

    def _rewrite(self, partition_filter: Column, rows: DataFrame) -> None:
        spec = self.spec
        if spec.partition_by:
            self.overwrite_partitions(partition_filter, rows)
        else:
            self._swap_in(spec, _prepare_for_insert(rows, spec))

    # Catalog helpers

    def _current(self) -> str:
        """Return the active table name, which is the previous table between a swap's two renames."""
        table_exists = self.spark.catalog.tableExists
        return (
            self._previous
            if not table_exists(self.name) and table_exists(self._previous)
            else self.name
        )

    def _details(self) -> dict:
        description_df = self.spark.sql(f"DESCRIBE EXTENDED {self._current()} AS JSON")
        return json.loads(description_df.collect()[0][0])

    def _create(self, table_name: str, spec: TableSpec) -> None:
        physical_spec = _to_physical_spec(spec)
        partition_by = ", ".join(physical_spec.partition_by)
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({_format_columns_ddl(physical_spec.schema)})
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
            {f"PARTITIONED BY ({partition_by})" if partition_by else ""}
            LOCATION :location
            TBLPROPERTIES ('{_COLUMN_ORDER_PROPERTY}' = :names, '{_REQUIRED_COLUMNS_PROPERTY}' = :required)
            """,
            {
                "location": f"{self._home}/data-{uuid.uuid4().hex}",
                "names": json.dumps(spec.schema.names),
                "required": json.dumps(spec.required),
            },
        )

    def _swap_in(self, spec: TableSpec, *prepared_dfs: DataFrame) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._draft}")
        self._create(self._draft, spec)
        for df in prepared_dfs:
            _insert(df, self._draft)
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"DROP TABLE IF EXISTS {self._previous}")
            self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {self._previous}")
        self.spark.sql(f"ALTER TABLE {self._draft} RENAME TO {self.name}")

    def _clear(self, spec: TableSpec, stale_partitions: Collection[Sequence]) -> None:
        """Remove all rows from the given partitions."""
        physical_spec = _to_physical_spec(spec)
        table_name = self._current()
        if spec.takes_loads:
            # Load partitions are only ever overwritten, so leftover files cannot become visible again.
            clauses, params = partitions.build_partition_clauses(
                physical_spec, stale_partitions
            )
            self.spark.sql(
                f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(clauses)}", params
            )
            return
        nulls = ", ".join(
            "NULL"
            for name in physical_spec.schema.names
            if name not in spec.partition_by
        )
        for partition in stale_partitions:
            (clause,), params = partitions.build_partition_clauses(
                physical_spec, [partition]
            )
            self.spark.sql(
                f"INSERT OVERWRITE {table_name} {clause} SELECT {nulls} WHERE false",
                params,
            )


def _to_physical_spec(spec: TableSpec) -> TableSpec:
    """Extend ``spec`` with the internal columns stored alongside the declared ones."""
    if spec.timed_by:
        spec = replace(spec, schema=extend(spec.schema, **{EPOCH_SECOND: LONG}))
    if spec.takes_loads:
        schema = extend(spec.schema, **{LOAD_ID: STRING})
        spec = replace(spec, schema=schema, partition_by=(*spec.partition_by, LOAD_ID))
    return spec


def _format_columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )


def _prepare_for_insert(
    rows: DataFrame, spec: TableSpec, rows_per_file: int | None = None
) -> DataFrame:
    """Conform rows to the table and repartition them to avoid small files."""
    return repartition_for_write(
        _conform_to_table(rows, spec), spec.partition_by, rows_per_file
    )


def _conform_to_table(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform rows to the table's physical schema and enforce its NOT NULL constraints."""
    if spec.timed_by:
        epoch_second = F.ifnull(epoch_seconds(spec.timed_by), F.lit(_NO_TIME))
        rows = rows.withColumn(EPOCH_SECOND, epoch_second)
    if spec.takes_loads:
        load_id = F.col(LOAD_ID) if LOAD_ID in rows.columns else F.lit(None)
        rows = rows.withColumn(LOAD_ID, F.ifnull(load_id, F.lit(_NO_LOAD)))
    physical_spec = _to_physical_spec(spec)
    data_fields = [
        field
        for field in physical_spec.schema
        if field.name not in physical_spec.partition_by
    ]
    rows = conform_to_schema(
        rows,
        StructType(
            data_fields + [physical_spec.schema[n] for n in physical_spec.partition_by]
        ),
    )
    if spec.required:
        error_message = (
            f"{spec.name} requires a value in each of {', '.join(spec.required)}"
        )
        rows = assert_rows(rows, all_not_null(*spec.required), error_message)
    return partitions.encode_empty_partition_values(rows, spec)


def _insert(prepared_df: DataFrame, table_name: str, overwrite: bool = False) -> None:
    # A stream writes through its own session, which may have stale metadata for a replaced table.
    prepared_df.sparkSession.catalog.refreshTable(table_name)
    prepared_df.write.insertInto(table_name, overwrite)
