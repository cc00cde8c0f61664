from celltide.plans import calendar, coverage, neighbors
from celltide.plans.history import get_latest_versions
from celltide.plans.windows import kpi_windows
from celltide.schemas import CELL, LOAD, NEIGHBORS, UPLINK
from tests.support import (
    at,
    make_calendar_df,
    make_event,
    make_df,
    make_history_df,
    make_measurement,
    collect_sorted,
)


def test_p95_uses_nearest_rank(spark):
    row_counts = {"A": 1, "B": 19, "C": 20, "D": 21, "E": 60, "F": 100}
    rows = [
        make_measurement(cell, at(4), i + 1)
        for cell, count in row_counts.items()
        for i in range(count)
    ]
    kpis_df = kpi_windows(
        make_history_df(spark, *rows, make_measurement("G", at(5), None)),
        anomaly_above=57,
    )
    assert collect_sorted(
        kpis_df, CELL, "window_start", "dl_prb_util_p95", "anomaly_flag"
    ) == [
        ("A", at(0), 1, False),
        ("B", at(0), 19, False),
        ("C", at(0), 19, False),
        ("D", at(0), 20, False),
        ("E", at(0), 57, False),
        ("F", at(0), 95, True),
        ("G", at(5), None, False),
    ]


def test_latest_version_takes_all_columns_from_one_row(spark):
    history_df = make_history_df(
        spark,
        make_measurement("A", at(0), 99, load_ts=at(1), ul_prb_utilization_pct=99),
        make_measurement("A", at(0), None, load_ts=at(2), ul_prb_utilization_pct=50),
        *[make_measurement("A", at(0), 5, load_ts=at(2))] * 2,
        make_measurement("A", None, 1),
    )
    assert collect_sorted(
        get_latest_versions(history_df), LOAD, UPLINK, "versions"
    ) == [(5, None, 4)]


def test_outage_spans_reporting_gaps_until_cell_recovers(spark, any_size):
    outage_states = [
        (0, False),
        (15, True),
        (15, False),
        (30, None),
        (90, True),
        (105.5, False),
    ]
    outage_states += [(120, False), (135, True), (150, True)]
    history_df = make_history_df(
        spark,
        *(make_measurement("A", at(m), 1, is_outage=flag) for m, flag in outage_states),
    )
    assert collect_sorted(coverage.find_outages(history_df)) == [
        ("A", at(15), at(90), 2, at(105.5), 90.5),
        ("A", at(135), at(150), 2, None, None),
    ]
    assert collect_sorted(coverage.find_reporting_gaps(history_df)) == [
        ("A", at(45), at(90), 3)
    ]


def test_adjacent_and_nested_bookings_are_reported_once_as_overlaps(spark):
    events_df = make_calendar_df(
        spark,
        *[make_event("b", "V", at(0), at(60))] * 2,
        make_event("a", "V", at(60), at(90)),
        make_event("a", "V", at(70), at(80)),
        make_event("c", "V", at(0), at(10)),
        make_event("d", "V", at(50), at(40)),
        make_event("e", "v", at(0), at(60)),
    )
    selected_columns = ("event_id_a", "event_id_b", "overlap_start", "overlap_end")
    assert collect_sorted(
        calendar.find_overlapping_bookings(events_df), *selected_columns
    ) == [
        ("a", "b", at(60), at(60)),
        ("b", "c", at(0), at(10)),
    ]


def test_correlation_is_null_for_neighbor_with_constant_load(spark):
    loads_by_cell = {"A": [5, 1, 2, 3], "falling": [9, 8, 7, 0], "flat": [0.1] * 4}
    rows = [
        make_measurement(cell, at(15 * i), load)
        for cell in loads_by_cell
        for i, load in enumerate(loads_by_cell[cell])
    ]
    links_df = make_df(
        spark,
        NEIGHBORS.schema,
        [("A", neighbor) for neighbor in (*loads_by_cell, "silent")],
    )
    actual = collect_sorted(
        neighbors.compute_lagged_correlation(make_history_df(spark, *rows), links_df)
    )
    assert [
        (neighbor, num_points, corr and round(corr, 9))
        for _, neighbor, num_points, corr in actual
    ] == [
        ("falling", 3, -1),
        ("flat", 3, None),
        ("silent", 0, None),
    ]
