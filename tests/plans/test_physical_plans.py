"""Physical plan tests for the main cost drivers on a large cluster: file scans and shuffles."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from celltide import Extract
from celltide.plans.coverage import build_reporting_grid
from celltide.plans.event_effects import with_active_events, with_hours_to_next_event
from celltide.plans.features import build_features, with_load_history
from celltide.plans.history import (
    filter_by_collection_date,
    exclude_outages,
    slot_loads,
)
from celltide.plans.network import Network
from celltide.plans.windows import kpi_windows, live_windows
from celltide.queries.live import cell_live_status
from celltide.schemas import COUNTER_FILES, HISTORY, JSON_MESSAGES, TOPOLOGY
from celltide.sources.counter_xml import parse_counter_files
from celltide.sources.json_records import parse_json_records
from tests.support import at, make_history_df, make_measurement, get_physical_plan


@pytest.fixture
def data(spark, tables):
    return Extract(spark, tables)


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_date_and_market_filters_prune_partitions(spark, warehouse):
    rows = [
        make_measurement("A", at(days=day), 1, market=m)
        for day in range(3)
        for m in ("N", "S")
    ]
    warehouse.table(HISTORY).replace(make_history_df(spark, *rows))
    history_df = warehouse.read(HISTORY)
    assert len(history_df.inputFiles()) == 6
    assert (
        len(filter_by_collection_date(history_df, date(2025, 11, 3)).inputFiles()) == 2
    )
    assert len(history_df.filter(F.col("market") == "S").inputFiles()) == 3


def test_slot_loads_prune_columns_and_push_down_filters(data):
    plan = get_physical_plan(slot_loads(data.read(HISTORY)))
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 4
    assert (
        "IsNotNull(dl_prb_utilization_pct)"
        in re.search(r"PushedFilters: \[.*?\]", plan)[0]
    )


def test_lags_and_window_frames_share_one_shuffle_and_one_sort(data):
    lagged_df = with_load_history(exclude_outages(data.read(HISTORY)))
    assert count_shuffles(lagged_df) == 1
    assert get_physical_plan(lagged_df).count("Sort [") == 1


@pytest.mark.parametrize("windows", [kpi_windows, live_windows])
def test_windows_are_partially_aggregated_before_single_shuffle(data, windows):
    aggregated_df = windows(data.read(HISTORY))
    assert count_shuffles(aggregated_df) == 1
    assert "partial_avg" in get_physical_plan(aggregated_df).partition("Exchange ")[2]


@pytest.mark.parametrize("look_up", [with_active_events, with_hours_to_next_event])
def test_small_calendar_lookup_does_not_shuffle_measurements(data, look_up):
    network = Network.read(data)
    assert (
        count_shuffles(look_up(data.read(HISTORY), network.topology, network.calendar))
        == 0
    )


def test_features_require_no_broadcast_cross_join_or_python_udf(data, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(build_features(data.read(HISTORY), Network.read(data)))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Arrow", plan)


def test_json_and_xml_are_parsed_once_despite_downstream_filters(data):
    records_df = parse_json_records(data.read(JSON_MESSAGES))
    assert get_physical_plan(kpi_windows(records_df)).count("from_json(") == 1
    counters_df = parse_counter_files(data.read(COUNTER_FILES)).dropna()
    assert get_physical_plan(counters_df).count("from_xml(") == 1


@pytest.mark.parametrize("broadcast_bytes", [2**24, -1])
def test_feature_build_sorts_once_and_scans_fact_table_twice(
    data, configure, monkeypatch, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    history_df, plans = data.read(HISTORY), []

    def capture_plans(target_class, method_name, get_df):
        original_method = getattr(target_class, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(target_class, method_name, wrapper)

    capture_plans(type(history_df), "collect", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    plans.append(get_physical_plan(build_features(history_df, Network.read(data))))
    assert "".join(plans).count("pm_history.parquet") == 2
    assert len(re.findall(r"Sort \[.*load_ts", "".join(plans))) == 1


def test_time_range_filter_is_pushed_down_to_scan(spark, warehouse):
    table = warehouse.table(HISTORY)
    table.replace(
        make_history_df(
            spark, make_measurement("A", at(0), 1), make_measurement("A", None, 1)
        )
    )
    empty_df = table.read_span(0, 10)
    assert empty_df.collect() == []
    scan = empty_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 0


def test_reporting_grid_filters_time_range_before_aggregation(data):
    plan = get_physical_plan(
        build_reporting_grid(data.read(HISTORY), data.read(TOPOLOGY), at(0), at(60))
    )
    assert re.search(r"Filter .* >= \d+.* <= \d+", plan.partition("partial_avg")[2])


def test_cell_filter_is_applied_before_window_aggregation(spark, tables):
    plan = get_physical_plan(cell_live_status(spark, tables, "CELL000007"))
    assert "CELL000007" in plan.partition("partial_avg")[2].partition("FileScan")[0]
