import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from celltide import Warehouse
from celltide.schemas import DATE, INT, STRING, TableSpec, columns, extend
from tests.support import list_data_files, make_df, sort_rows, collect_sorted

SPEC = TableSpec("things", columns(day=DATE, id=INT, place=STRING), ("day", "place"))
LOADABLE_SPEC = replace(SPEC, name="loaded_things", takes_loads=True)
MONDAY = date(2025, 11, 3)
TUESDAY = date(2025, 11, 4)
ROWS = [(MONDAY, 1, "a"), (MONDAY, 2, None), (TUESDAY, 3, "a"), (None, None, "")]
EDGE_CASE_PARTITION_VALUES = [
    None,
    "",
    "St. Anne's",
    "st. anne's ",
    "a/b=c%20+",
    "007",
    "${x}",
]


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SPEC.schema, list(records))


@pytest.fixture
def table(warehouse, rows):
    seeded_table = warehouse.table(SPEC)
    seeded_table.replace(rows(*ROWS))
    return seeded_table


@pytest.fixture
def loaded(warehouse, rows):
    seeded_table = warehouse.table(LOADABLE_SPEC)
    seeded_table.replace(rows(*ROWS))
    return seeded_table


@pytest.mark.parametrize(
    ("spec", "load_id"),
    [(SPEC, None), (LOADABLE_SPEC, None), (LOADABLE_SPEC, "load-1")],
)
def test_edge_case_partition_values_round_trip_and_can_be_deleted(
    warehouse, rows, spec, load_id
):
    edge_case_rows = [
        (day, 1, place)
        for day in (MONDAY, None)
        for place in EDGE_CASE_PARTITION_VALUES
    ]
    warehouse.table(spec).create().append(rows(*edge_case_rows), load_id)
    assert collect_sorted(warehouse.read(spec)) == sort_rows(edge_case_rows)
    warehouse.table(spec).delete_where(F.isnull("day"))
    assert collect_sorted(warehouse.read(spec)) == sort_rows(
        edge_case_rows[: len(EDGE_CASE_PARTITION_VALUES)]
    )


def test_other_sessions_can_query_table_by_name(spark, table):
    result_df = spark.newSession().sql(f"SELECT id FROM {table.name} WHERE place = 'a'")
    assert collect_sorted(result_df) == [(1,), (3,)]


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().withColumn("id", F.col("id") * 10))
    assert collect_sorted(table.read(), "id") == [(None,), (10,), (20,), (30,)]


def test_failed_replace_preserves_existing_rows(table):
    with pytest.raises(SparkRuntimeException, match="broken"):
        table.replace(
            table.read().filter(F.assert_true(F.col("id") < 3, "broken").isNull())
        )
    assert collect_sorted(table.read()) == sort_rows(ROWS)


@pytest.mark.parametrize(
    "step",
    ["DROP.*draft", "CREATE", "DROP.*previous", "RENAME TO.*previous", "draft RENAME"],
)
def test_replace_interrupted_at_any_step_keeps_existing_rows_readable(
    spark, warehouse, table, rows, monkeypatch, step
):
    original_sql = spark.sql

    def fail_at_step(statement, *args):
        if re.search(step, statement):
            raise OSError("power cut")
        return original_sql(statement, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(spark, "sql", fail_at_step)
        table.replace(rows(ROWS[0]))
    assert warehouse.has(SPEC) and collect_sorted(
        warehouse.read_or_empty(SPEC)
    ) == sort_rows(ROWS)
    table.replace(rows(ROWS[0]))
    assert collect_sorted(spark.table(table.name), "id") == [(1,)]


def test_append_with_load_id_is_idempotent_after_failure(loaded, rows):
    new_rows = [(MONDAY, 7, "a"), (TUESDAY, 8, "b")]
    with pytest.raises(SparkRuntimeException, match="broken"):
        loaded.append(
            rows(*new_rows).filter(F.assert_true(F.col("id") < 8, "broken").isNull()),
            "x",
        )
    loaded.append(rows(new_rows[0], (TUESDAY, 8, "misplaced")), "x")
    for _ in range(2):
        loaded.append(rows(*new_rows), "x")
        assert collect_sorted(loaded.read()) == sort_rows(ROWS + new_rows)


def test_load_id_can_be_reused_after_truncate_or_drop(loaded, rows):
    for clear_table in (loaded.truncate, loaded.drop):
        loaded.append(rows(*ROWS), "x")
        clear_table()
        loaded.create().append(rows(*ROWS), "x")
        assert collect_sorted(loaded.read()) == sort_rows(ROWS)


def test_compaction_merges_small_loads_and_keeps_named_loads_idempotent(loaded, rows):
    for i, load_id in enumerate(["stream/0", "stream/1", None, "x"]):
        loaded.append(rows((MONDAY, 10 + i, "a")), load_id)
    rows_before_compaction = collect_sorted(loaded.read())
    loaded.compact(100, F.col("day") == MONDAY)
    loaded.append(rows((MONDAY, 13, "a")), "x")
    assert collect_sorted(loaded.read()) == rows_before_compaction
    assert (
        len(loaded.read().filter(f"day = '{MONDAY}' AND place = 'a'").inputFiles()) == 2
    )
    assert len(loaded.superseded_folders()) == 3


def test_only_unreferenced_folders_are_reported_as_superseded(warehouse, rows):
    table = warehouse.table(replace(SPEC, partition_by=()))
    locations = []
    assert table.superseded_folders() == []
    for _ in range(3):
        table.replace(rows(*ROWS))
        locations.append(table.location)
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        Path(locations[0]).name
    ]


def test_warehouse_rejects_existing_root_missing_from_catalog(spark, warehouse, table):
    with pytest.raises(RuntimeError, match="catalog does not know"):
        Warehouse(spark, "reopened", warehouse.root)
    assert collect_sorted(table.read()) == sort_rows(ROWS)


def test_append_rejects_path_traversal_in_load_id(loaded, rows):
    with pytest.raises(ValueError, match="load id"):
        loaded.append(rows(*ROWS), "../..")


def test_overwrite_clears_matching_partitions_without_new_rows(table, rows):
    table.overwrite_partitions(F.col("day") == MONDAY, rows((MONDAY, 9, "b")))
    assert collect_sorted(table.read()) == sort_rows([(MONDAY, 9, "b"), *ROWS[2:]])
    table.overwrite_partitions(F.col("day") == MONDAY, rows())
    assert collect_sorted(table.read()) == sort_rows(ROWS[2:])


def test_overwrite_rejects_rows_outside_partition_predicate(table, rows):
    with pytest.raises(SparkRuntimeException, match="outside the replaced part"):
        table.overwrite_partitions(F.col("day") == MONDAY, rows((TUESDAY, 9, "a")))
    assert collect_sorted(table.read()) == sort_rows(ROWS)


@pytest.mark.parametrize("partition_by", [SPEC.partition_by, ()])
def test_delete_keeps_rows_where_predicate_is_null(warehouse, rows, partition_by):
    table = warehouse.table(replace(SPEC, partition_by=partition_by))
    table.replace(rows(*ROWS, (None, 5, "b")))
    for _ in range(2):
        table.delete_where(F.col("id") > 1)
        assert collect_sorted(table.read()) == sort_rows([ROWS[0], ROWS[3]])


def test_upsert_moves_row_across_partitions_without_rewriting_other_days(table, rows):
    untouched_files = {
        path
        for path in list_data_files(table.location)
        if f"day={TUESDAY}" in path.parts
    }
    for _ in range(2):
        table.upsert(rows((None, 2, "b"), (MONDAY, 4, "a")), ["id"])
        expected = [ROWS[0], *ROWS[2:], (None, 2, "b"), (MONDAY, 4, "a")]
        assert collect_sorted(table.read()) == sort_rows(expected)
    assert untouched_files and untouched_files <= list_data_files(table.location)


def test_relaxed_not_null_constraints_persist_and_others_are_enforced(
    spark, warehouse, rows
):
    strict_spec = SPEC.requiring(["id", "place"])
    assert warehouse.table(strict_spec).create().relax(["typo", "place"]) == ["typo"]
    table = Warehouse(spark, warehouse.database).table(strict_spec).create()
    table.replace(rows((MONDAY, 1, None)))
    with pytest.raises(SparkRuntimeException, match="requires a value in each of id"):
        table.append(rows((MONDAY, None, "a")))
    assert collect_sorted(table.describe(), "ordinal", "column_name", "required") == [
        (1, "day", False),
        (2, "id", True),
        (3, "place", False),
    ]


def test_schema_evolution_adds_columns_as_null_for_existing_rows(warehouse, table):
    evolved_table = warehouse.table(
        replace(SPEC, schema=extend(SPEC.schema, note=STRING))
    ).create()
    assert collect_sorted(evolved_table.read()) == sort_rows(
        (*row, None) for row in ROWS
    )


def test_truncate_and_drop_do_not_delete_data_files(table):
    location = table.location
    files = list_data_files(location)
    table.truncate()
    assert table.read().isEmpty() and table.spec == SPEC
    table.drop()
    assert not table.recover()
    assert list_data_files(location) == files
