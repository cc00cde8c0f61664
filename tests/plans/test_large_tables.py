"""Tests for jobs on tables too large for one task, simulated with a low rows-per-task limit."""

import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from celltide.jobs.maintenance import with_merge_actions
from celltide.operators.joins import join_by_day
from celltide.operators.skew import BLOCK_ROWS_CONFIG_KEY, TASK_ROWS_CONFIG_KEY
from celltide.plans.windows import live_windows
from celltide.queries import all_queries
from celltide.queries.statements import load_sql_statement
from celltide.schemas import EVENT_FEATURES, NEIGHBORS
from tests import support
from tests.support import (
    at,
    make_df,
    make_measurement,
    get_physical_plan,
    collect_sorted,
)

ROWS, TASK_ROWS = 900, 50


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Write synthetic tables for three cells that report every 15 minutes, one also in between."""
    rows = [
        make_measurement(
            cell,
            at(15 * slot),
            slot * step % 97,
            load_ts=at(15 * slot + slot % 7 * 300),
        )
        for cell, step in (("A", 3), ("B", 5), ("C", 7))
        for slot in range(-100, 100)
    ]
    rows += [
        make_measurement("A", at(seconds=7.5 * step), step % 89) for step in range(280)
    ]
    links = [("A", "B"), ("A", "C"), ("B", "A"), ("C", "C")]
    tables = {
        "pm_history": support.make_history_df(spark, *rows, *rows[90:110]),
        "cell_neighbors": make_df(spark, NEIGHBORS.schema, links),
        "topology": support.make_topology_df(spark, A="arena", B=None, C=None),
        "events_calendar": support.make_calendar_df(
            spark, support.make_event("match", "arena", at(15), at(45), 2.0, 100)
        ),
    }
    source_dir = tmp_path_factory.mktemp("tables")
    for name, df in tables.items():
        pq.write_table(df.toArrow(), source_dir / f"{name}.parquet")
    return str(source_dir)


@pytest.fixture
def plans(source, configure, monkeypatch):
    """Capture each write's physical plan, with small tasks, one skewed cell and auto-broadcast off."""
    configure(TASK_ROWS_CONFIG_KEY, TASK_ROWS)
    configure(BLOCK_ROWS_CONFIG_KEY, 300)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    captured_plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            captured_plans.append(get_physical_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    for method_name in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            with_plan_capture(getattr(DataFrameWriter, method_name)),
        )
    return captured_plans


def get_verified_plan(spark, source, query_name):
    """Assert that a query matches its reference SQL in DuckDB, and return its physical plan."""
    result_df = all_queries()[query_name](spark, source)
    plan = get_physical_plan(result_df)
    expected = (
        support.connect_duckdb(source)
        .sql(load_sql_statement(query_name))
        .to_arrow_table()
    )
    support.assert_same_rows(result_df.toArrow(), expected)
    return plan


def get_shuffle_task_counts(plan):
    """Return the number of tasks after each shuffle, starting with the last shuffle."""
    return [
        int(num_tasks)
        for num_tasks in re.findall(r"Exchange \w+\(.*, (\d+)\), [A-Z]", plan)
    ]


def test_features_are_written_in_batches_with_one_shuffle_each(
    spark, source, plans, configure
):
    num_cores = spark.sparkContext.defaultParallelism
    configure(TASK_ROWS_CONFIG_KEY, ROWS // (4 * num_cores))
    get_verified_plan(spark, source, "feature_store_build")
    for plan in plans[-2:]:
        (num_tasks,) = get_shuffle_task_counts(plan)
        assert num_tasks >= 4 * num_cores
        assert re.search("Filter .*pmod", plan.partition("Exchange ")[2])


def test_join_by_day_preserves_skewed_and_null_keys(spark, any_size):
    rows = [("a", at(0))] * 40 + [("a", at(days=1)), ("b", None), (None, at(0))]
    fact_df = make_df(spark, "key string, time timestamp_ntz", rows)
    lookup_df = make_df(
        spark, "key string, time timestamp_ntz, x int", [(k, at(0), 1) for k in "ab"]
    )
    joined_df = join_by_day(fact_df, [lookup_df], "key", "time", len(rows))
    assert collect_sorted(joined_df) == collect_sorted(
        fact_df.join(lookup_df, ["key", "time"], "left")
    )


def test_rolling_stats_shuffle_non_skewed_cells_once(spark, source, plans, configure):
    get_verified_plan(spark, source, "time_true_rolling_stats")
    configure(BLOCK_ROWS_CONFIG_KEY, ROWS)
    (num_tasks,) = get_shuffle_task_counts(
        get_verified_plan(spark, source, "time_true_rolling_stats")
    )
    assert num_tasks >= ROWS / TASK_ROWS


def test_backfill_shuffles_stored_rows_once(spark, source, plans):
    get_verified_plan(spark, source, "feature_store_event_backfill")
    (num_tasks,) = get_shuffle_task_counts(plans[-1])
    assert num_tasks >= ROWS / TASK_ROWS


def test_replayed_windows_are_aggregated_only_in_small_post_shuffle_tasks(
    spark, source, plans
):
    plan = get_verified_plan(spark, source, "rolling_windows_replay")
    (num_tasks,) = get_shuffle_task_counts(plan)
    assert num_tasks >= 3 * ROWS / TASK_ROWS
    assert "Aggregate" not in plan.partition("Exchange ")[2]


def test_readings_are_expanded_into_windows_after_shuffle(
    spark, source, plans, configure
):
    configure("spark.sql.adaptive.enabled", False)
    windows_df = all_queries()["rolling_windows_replay"](spark, source)
    assert sum(window.readings for window in windows_df.collect()) == 3 * ROWS
    plan_node = windows_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() < 1.5 * ROWS


def test_windows_spanning_hour_boundaries_keep_edge_case_readings(spark, configure):
    configure(TASK_ROWS_CONFIG_KEY, TASK_ROWS)
    # Synthetic readings around midnight, a daylight saving transition and the Unix epoch.
    hour_boundaries = (
        at(0),
        at(hours=2),
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23),
    )
    offsets_seconds = (-601, -600, -1e-6, 0, 0, 300, 599.999999, 600)
    rows = [
        make_measurement(
            cell, boundary + timedelta(seconds=offset), 1, active_ue_count=i % 3 or None
        )
        for cell in ("A", "", None)
        for boundary in hour_boundaries
        for i, offset in enumerate(offsets_seconds)
    ]
    history_df = support.make_history_df(spark, *rows, make_measurement("A", None, 1))
    windows_df = live_windows(history_df, size=ROWS)
    assert collect_sorted(windows_df) == collect_sorted(live_windows(history_df))
    assert sum(n for (n,) in collect_sorted(windows_df, "readings")) == 3 * 2 * len(
        hour_boundaries
    ) * len(offsets_seconds)
    assert collect_sorted(live_windows(support.make_history_df(spark), size=ROWS)) == []


def test_feature_versions_are_paired_in_one_shuffle(spark, source, plans, configure):
    configure(BLOCK_ROWS_CONFIG_KEY, ROWS)
    drift_df = all_queries()["feature_increment_drift"](spark, source)
    _, num_pairing_tasks = get_shuffle_task_counts(get_physical_plan(drift_df))
    assert num_pairing_tasks >= ROWS / TASK_ROWS
    lookback_df = drift_df.filter("comparison = 'look_back'")
    counts = collect_sorted(
        lookback_df, "cell_id", "paired_rows", "missing_rows", "value_changes"
    )
    assert set(counts) == {("A", 96 + 280 + 10, 0, 0), ("B", 96, 0, 0), ("C", 96, 0, 0)}


def test_merge_actions_skip_join_for_days_without_corrections(spark, plans):
    timestamps = (None, at(days=-1), at(0), at(15))
    history_df = support.make_history_df(
        spark, *(make_measurement("A", ts, 1) for ts in timestamps)
    )
    schema = "cell_id string, collection_timestamp timestamp_ntz, merge_action string"
    result_df = with_merge_actions(
        history_df, make_df(spark, schema, [("A", at(0), "updated")])
    )
    assert "Union" in get_physical_plan(result_df).partition("Join")[0]
    actual = collect_sorted(result_df, "collection_timestamp", "merge_action")
    assert actual == list(
        zip(timestamps, ("kept", "kept", "updated", "kept"), strict=True)
    )


def test_restated_windows_are_aggregated_only_in_small_post_shuffle_tasks(
    spark, source, plans
):
    plan = get_verified_plan(spark, source, "late_kpi_restatement")
    (num_tasks,) = get_shuffle_task_counts(plan)
    assert num_tasks >= ROWS / TASK_ROWS
    assert "Aggregate" not in plan.partition("Exchange ")[2]


def test_history_is_deduplicated_and_written_in_one_shuffle(spark, source, plans):
    get_verified_plan(spark, source, "history_keep_latest")
    (num_tasks,) = get_shuffle_task_counts(plans[-1])
    assert num_tasks >= ROWS / TASK_ROWS


def test_slots_are_averaged_and_lagged_in_small_tasks(spark, source, plans):
    assert (
        min(get_shuffle_task_counts(get_verified_plan(spark, source, "time_true_lags")))
        >= ROWS / TASK_ROWS
    )


def test_saturation_scores_are_computed_in_small_tasks(spark, source, plans):
    get_verified_plan(spark, source, "saturation_score_auc")
    _, num_cell_tasks, num_slot_tasks = get_shuffle_task_counts(plans[0])
    assert min(num_cell_tasks, num_slot_tasks) >= ROWS / TASK_ROWS
