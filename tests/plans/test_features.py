import math
from datetime import date

import pytest

from celltide.plans.event_effects import with_active_events
from celltide.plans.features import (
    build_daily_features,
    build_features,
    compute_time_based_lags,
)
from celltide.plans.history import filter_by_collection_date
from celltide.plans.network import Network
from celltide.schemas import CELL, LOAD, NEIGHBORS, COLLECTION_TIMESTAMP
from tests.support import (
    at,
    make_calendar_df,
    make_event,
    make_df,
    make_history_df,
    make_measurement,
    make_topology_df,
    collect_sorted,
)

NEIGHBOR_FEATURES = ("neighbor_avg_prb_util_t1", "neighbor_max_prb_util_t1")


@pytest.fixture
def network(spark):
    links = [
        ("A", "B"),
        ("A", "B"),
        ("A", "C"),
        ("A", None),
        ("B", "ghost"),
        ("C", "C"),
    ]
    return Network(
        make_topology_df(spark, A="arena", B=None, C="unbooked"),
        make_df(spark, NEIGHBORS.schema, links),
        make_calendar_df(
            spark,
            *[make_event("match", "arena", at(15, seconds=0.5), at(45), 0.5, 2**31 - 1)]
            * 2,
            make_event("fair", "arena", at(45), at(60), None, 10),
            make_event("nowhere", None, at(0), at(60), 9.0, 10),
        ),
    )


def test_features_skip_outages_and_do_not_duplicate_rows(spark, network, any_size):
    history_df = make_history_df(
        spark,
        *(
            make_measurement(cell, at(0), load)
            for cell, load in (("A", 10), ("B", 20), ("C", 60))
        ),
        make_measurement("A", at(10), 0, is_outage=True),
        make_measurement("A", at(12), 0, is_outage=None),
        *(make_measurement("A", at(15), load) for load in (40, None)),
        *(make_measurement("B", at(15), load) for load in (70, 10)),
        make_measurement("C", at(15), 5),
        make_measurement("C", at(17), 6),
        make_measurement("A", at(45), 1),
        make_measurement(None, at(0), 1),
    )
    selected_columns = (
        CELL,
        COLLECTION_TIMESTAMP,
        LOAD,
        "prb_lag_1",
        "prb_roll_mean_1hr",
        *NEIGHBOR_FEATURES,
        "hours_to_next_event",
    )
    assert collect_sorted(build_features(history_df, network), *selected_columns) == [
        ("A", at(0), 10, None, None, None, None, 0.25),
        ("A", at(15), None, 10, 10, 30, 60, 0.5),
        ("A", at(15), 40, None, 10, 30, 60, 0.5),
        ("A", at(45), 1, 40, 25, None, None, -1),
        ("B", at(0), 20, None, None, None, None, -1),
        ("B", at(15), 10, 20, 20, None, None, -1),
        ("B", at(15), 70, 10, 15, None, None, -1),
        ("C", at(0), 60, None, None, None, None, -1),
        ("C", at(15), 5, 60, 60, 60, 60, -1),
        ("C", at(17), 6, 5, 32.5, 5, 5, -1),
    ]


def test_cyclical_time_features_start_week_on_sunday(spark, network):
    sunday_morning_df = make_history_df(spark, make_measurement("A", at(hours=6.5), 1))
    row = build_features(sunday_morning_df, network).first()
    assert (row.hour_sin, row.hour_cos) == (1, 0)
    assert row.dow_sin == pytest.approx(math.sin(math.tau / 7))


def test_daily_build_matches_full_build_for_same_day(spark, network, any_size):
    day = date(2025, 11, 2)
    regular_rows = [
        make_measurement(cell, at(15 * slot), (slot * step) % 97)
        for cell, step in (("A", 3), ("B", 5))
        for slot in range(-700, 110)
    ]
    mispartitioned_rows = (
        make_measurement("A", at(hours=hours), 1, collection_date=day)
        for hours in (-3, 24)
    )
    history_df = make_history_df(spark, *regular_rows, *mispartitioned_rows)
    history_as_of_day_df = filter_by_collection_date(history_df, day, days_before=365)
    full_build_df = filter_by_collection_date(
        build_features(history_as_of_day_df, network), day
    )
    daily_rows = collect_sorted(
        build_daily_features(history_df, network, day), *full_build_df.columns
    )
    assert daily_rows == collect_sorted(full_build_df)
    assert len(daily_rows) == 2 * 96 + 2


def test_overlapping_events_are_merged_and_deduplicated(spark, network):
    history_df = make_history_df(
        spark, *(make_measurement("A", at(minutes), 1) for minutes in (15, 30, 45, 60))
    )
    enriched_df = with_active_events(
        history_df.select(CELL, COLLECTION_TIMESTAMP),
        network.topology,
        network.calendar,
    )
    assert collect_sorted(enriched_df) == [
        ("A", at(15), 0, 1.0, 0),
        ("A", at(30), 1, 0.5, 2**31 - 1),
        ("A", at(45), 1, 0.5, 2**31 + 9),
        ("A", at(60), 1, 1.0, 10),
    ]
    assert collect_sorted(
        with_active_events(enriched_df, network.topology, network.calendar)
    ) == collect_sorted(enriched_df)


def test_time_based_lags_are_null_for_missing_slots(spark):
    load_by_minute = {0: 10, 5: 20, 30: 40, 60: 50}
    history_df = make_history_df(
        spark,
        *(make_measurement("A", at(m), load) for m, load in load_by_minute.items()),
    )
    assert collect_sorted(
        compute_time_based_lags(history_df), "slot_start", "lag_15m", "lag_1h"
    ) == [
        (at(0), None, None),
        (at(30), None, None),
        (at(60), None, 15),
    ]
