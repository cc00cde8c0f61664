"""End-to-end query tests on small synthetic inputs, checked against hand-computed results."""

import json
import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from celltide.jobs.events import Drill
from celltide.plans.windows import ROLLING_UPLINK
from celltide.queries import all_queries
from celltide.schemas import (
    CELL,
    MELTDOWN_SCORES,
    READING_SCHEMA,
    THROUGHPUT,
    COLLECTION_TIMESTAMP,
    get_table_spec,
)
from celltide.streaming.drill import build_surge_report
from tests.support import (
    at,
    make_event,
    make_df,
    make_measurement,
    make_reading_line,
    make_topology_df,
    collect_sorted,
)

SUNDAY = date(2025, 11, 2)
ARENA_TOPOLOGY_ROWS = [{CELL: "A", "special_venue_id": "arena", "market": "North"}]


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query by name.

    List-valued keyword arguments are written as input tables; the rest are query parameters.
    """

    def run_query(query_name, **kwargs):
        for table_name in [
            name for name, value in kwargs.items() if isinstance(value, list)
        ]:
            table = pa.Table.from_pylist(
                kwargs.pop(table_name),
                to_arrow_schema(get_table_spec(table_name).schema),
            )
            pq.write_table(table, tmp_path / f"{table_name}.parquet")
        return all_queries()[query_name](spark, str(tmp_path), **kwargs)

    return run_query


def make_timed_messages(*timed_payloads):
    """Build message rows from ``(arrival minute, payload)`` pairs."""
    return [
        {
            "message_id": message_id,
            "arrived_at": at(minute),
            "payload": payload.encode(),
        }
        for message_id, (minute, payload) in enumerate(timed_payloads)
    ]


def make_neighbor_rows(*pairs):
    return [{CELL: cell, "neighbor_cell_id": neighbor} for cell, neighbor in pairs]


def make_load_measurements(minute, **load_by_cell):
    return [
        make_measurement(cell, at(minute), load) for cell, load in load_by_cell.items()
    ]


def test_lateness_is_measured_against_earlier_batches_only(ask):
    first_batch = [
        (0, make_reading_line("A", at(31), 1)),
        (0.4, make_reading_line("B", at(0), 1)),
    ]
    second_batch = [
        (0.5, make_reading_line("B", at(minute), 1)) for minute in (30, 29, 15)
    ]
    assert collect_sorted(
        ask(
            "late_reading_audit",
            tower_messages=make_timed_messages(*first_batch, *second_batch),
        )
    ) == [
        ("A", 1, 1, 0, 0, 0),
        ("A", 10, 1, 0, 0, 0),
        ("B", 1, 4, 2, 1 + 3, 1),
        ("B", 10, 4, 1, 1, 0),
    ]


def test_rows_loaded_after_2am_cutoff_restate_kpi_windows(ask):
    on_time_ts = at(days=1, hours=2)
    late_ts = at(days=1, hours=2, microseconds=1)
    history = [
        make_measurement("A", at(0), 10, load_ts=on_time_ts),
        make_measurement("A", at(4), 30, load_ts=late_ts),
        make_measurement("A", at(5), None, load_ts=late_ts),
        make_measurement("A", at(10), 50, load_ts=on_time_ts),
        make_measurement("A", at(0), 99, load_ts=late_ts, market=None),
    ]
    assert collect_sorted(ask("late_kpi_restatement", pm_history=history)) == [
        (SUNDAY, "A", "North", at(0), 1, 1, 10, 20, 30),
        (SUNDAY, "A", "North", at(5), 0, 1, None, None, None),
    ]


def test_rollup_distinguishes_null_cluster_from_market_subtotal(ask):
    cluster_by_cell = {"A": "centre", "B": None}
    topology = [
        {CELL: cell, "market": "M", "cluster": cluster, "site_id": "S"}
        for cell, cluster in cluster_by_cell.items()
    ]
    history = [
        *make_load_measurements(0, A=10, B=60, unknown=99),
        make_measurement("A", at(15), 20, is_outage=True),
    ]
    result_df = ask("network_kpi_rollup", pm_history=history, topology=topology)
    columns = "kpi_level", "cluster", "samples", "cells", "mean_load", "outage_rows"
    assert collect_sorted(result_df, *columns) == [
        ("cluster", None, 1, 1, 60, 0),
        ("cluster", "centre", 2, 1, 15, 1),
        ("market", None, 3, 2, 30, 1),
        ("network", None, 3, 2, 30, 1),
        ("site", None, 1, 1, 60, 0),
        ("site", "centre", 2, 1, 15, 1),
    ]


def test_busy_hour_breaks_ties_by_earliest_hour(ask):
    history = [
        make_measurement("A", at(60), 40, **{THROUGHPUT: 50}),
        make_measurement("A", at(119), 60),
        make_measurement("A", at(120), 50),
        make_measurement("A", at(180), 99, is_outage=True),
        make_measurement("B", at(0), 1, **{THROUGHPUT: 5}),
    ]
    topology = [
        {CELL: "A", "max_dl_capacity_mbps": 200},
        {CELL: "B", "max_dl_capacity_mbps": 0},
    ]
    assert collect_sorted(
        ask("cell_busy_hour", pm_history=history, topology=topology)
    ) == [
        ("A", SUNDAY, 1, 50, 2, 50, 0.25),
        ("B", SUNDAY, 0, 1, 1, 5, None),
    ]


def test_expected_load_depends_on_venue_type_hour_and_weekday(ask):
    topology = [{CELL: "A", "venue_type": "Urban"}, {CELL: "B", "venue_type": "urban"}]
    history = [
        make_measurement("A", at(hours=14, days=2), 90),
        make_measurement("B", at(hours=4), None),
    ]
    result_df = ask("expected_load_deviation", pm_history=history, topology=topology)
    assert collect_sorted(result_df, CELL, "expected_load", "load_ratio") == [
        ("A", 45, 2),
        ("B", 4.75, None),
    ]


def test_top_windows_break_ties_by_time_then_cell(ask):
    history = [
        *make_load_measurements(0, A=50, B=50),
        *make_load_measurements(5, C=50),
        *make_load_measurements(10, D=None),
    ]
    ranked_rows = collect_sorted(
        ask("top_kpi_windows", pm_history=history), "list_name", "list_rank", CELL
    )
    assert "".join(cell for _, _, cell in ranked_rows) == "CABD" + "DCAB"


def test_dense_grid_covers_only_full_slots_overlapping_time_range(ask):
    load_by_minute = {-1: 99, 0: 10, 14: 20, 44: None, 45: 99}
    history = [
        make_measurement("A", at(minute), load)
        for minute, load in load_by_minute.items()
    ]
    time_range = {"first": at(5), "last": at(30)}
    result_df = ask(
        "dense_reporting_grid",
        pm_history=history,
        topology=ARENA_TOPOLOGY_ROWS,
        **time_range,
    )
    assert collect_sorted(result_df.drop(CELL, "market")) == [
        (at(0), 2, False, 15),
        (at(15), 0, True, None),
        (at(30), 1, False, None),
    ]


def test_offload_selects_least_loaded_listed_neighbor(ask):
    history = [
        *make_load_measurements(0, A=80, B=20, C=20, D=80, E=1),
        *make_load_measurements(15, F=1),
    ]
    neighbors = make_neighbor_rows(
        "AA", "AC", "AC", "AB", "AD", "AF", "EA", ("A", None)
    )
    assert collect_sorted(
        ask("offload_candidates", pm_history=history, cell_neighbors=neighbors)
    ) == [
        ("A", at(0), 80, 3, 2, "B", 20),
        ("D", at(0), 80, 0, 0, None, None),
    ]


def test_uncongested_cell_splits_congestion_clusters(ask):
    history = [
        *make_load_measurements(0, A=80, B=90, C=79, D=99),
        *make_load_measurements(15, B=80, C=80, D=80),
    ]
    neighbors = make_neighbor_rows("BA", "BC", "DC", "DD")
    result_df = ask("congestion_clusters", pm_history=history, cell_neighbors=neighbors)
    clusters = collect_sorted(
        result_df, "slot_start", CELL, "cluster_id", "cluster_size"
    )
    assert [f"{cell}{cluster_id}{size}" for _, cell, cluster_id, size in clusters] == (
        ["AA2", "BA2", "DD1"] + ["BB3", "CB3", "DB3"]
    )


def test_neighbor_audit_handles_links_across_antimeridian(ask):
    longitude_by_cell = {"A": 179.5, "B": -179.5, "C": None}
    topology = [
        {CELL: cell, "latitude": 0, "longitude": lon}
        for cell, lon in longitude_by_cell.items()
    ]
    neighbors = make_neighbor_rows("AA", "AB", "AB", "AC", "CA", "AX", (None, "A"))
    assert collect_sorted(
        ask("neighbor_list_audit", topology=topology, cell_neighbors=neighbors)
    ) == [
        ("A", "A", 1, True, True, True, 0),
        ("A", "B", 2, False, True, False, pytest.approx(6371 * math.pi / 180)),
        ("A", "C", 1, False, True, True, None),
        ("A", "X", 1, False, False, False, None),
        ("C", "A", 1, False, True, True, None),
    ]


def test_event_impact_uses_previous_day_as_baseline(ask):
    calendar = [
        make_event("match", "arena", at(0), at(30), surge) for surge in (2, 3, None)
    ]
    calendar += [
        make_event("away", "field", at(0), at(30)),
        make_event("reversed", "arena", at(1), at(0)),
    ]
    load_by_minute = {0: 80, 30: 40, 31: 99, -24 * 60: 20}
    history = [
        make_measurement("A", at(minute), load)
        for minute, load in load_by_minute.items()
    ]
    tables = {
        "pm_history": history,
        "topology": ARENA_TOPOLOGY_ROWS,
        "events_calendar": calendar,
    }
    result_df = ask("event_load_impact", **tables)
    assert collect_sorted(
        result_df.drop("venue_id", "event_start_ts", "event_end_ts")
    ) == [
        ("away", None, 0, 0, None, None, None, None),
        ("match", 3, 2, 1, 60, 80, 20, 3),
    ]


def test_hour_offsets_from_event_start_are_floored(ask):
    calendar = [
        make_event(event_id, "arena", at(0), None)
        for event_id in ("match", "match", "fair")
    ]
    load_by_minute = {-721: 99, -720: 1, -1: 2, 0: 3, 59: 5, 720: 99}
    history = [
        make_measurement("A", at(minute), load)
        for minute, load in load_by_minute.items()
    ]
    tables = {
        "pm_history": history,
        "topology": ARENA_TOPOLOGY_ROWS,
        "events_calendar": calendar,
    }
    result_df = ask("event_aligned_load_profile", **tables)
    rows = collect_sorted(result_df, "hour_offset", "pairs", "event_count", "mean_load")
    assert rows == [(-12, 2, 2, 1), (-1, 2, 2, 2), (0, 4, 2, 4)]


def test_zero_surge_is_overridden_by_positive_surge_but_not_by_null(ask):
    calendar = [
        make_event(event_id, "arena", at(0), at(30), 0)
        for event_id in ("zero 2", "zero 1")
    ]
    calendar += [
        make_event("real", "arena", at(15), at(15), 2),
        make_event("blank", "arena", at(0), at(60)),
    ]
    history = [make_measurement("A", at(minute), 1) for minute in (0, 15, 30, 45)]
    result_df = ask(
        "zero_surge_probe",
        pm_history=history,
        topology=ARENA_TOPOLOGY_ROWS,
        events_calendar=calendar,
    )
    assert collect_sorted(result_df, COLLECTION_TIMESTAMP, "event_id") == [
        (at(0), "zero 1"),
        (at(30), "zero 1"),
    ]


@pytest.fixture
def evening():
    surge_by_event_name = {"b": 2, "a": 2, None: 2, "weak": 1, "unrated": None}
    return {
        "tower_messages": make_timed_messages(
            (99, make_reading_line("A", at(0), 10)),
            (5, make_reading_line("A", at(5), 30)),
        ),
        "topology": ARENA_TOPOLOGY_ROWS,
        "events_calendar": [
            make_event("e", "arena", at(5), at(10), surge, event_name=name)
            for name, surge in surge_by_event_name.items()
        ],
        # Queries must not read the live table just because it exists.
        "live_windows": [],
    }


def test_request_lookup_includes_window_ending_at_request_time(ask, evening):
    cell_minute_pairs = [("A", 4), ("A", 5), ("A", 10), ("A", 600), (None, 10)]
    requests = [
        {"request_id": n, CELL: c, "requested_at": at(m)}
        for n, (c, m) in enumerate(cell_minute_pairs)
    ]
    result_df = ask("request_context_lookup", score_requests=requests, **evening)
    assert collect_sorted(
        result_df, "request_id", "window_start", ROLLING_UPLINK, "event_name"
    ) == [
        (0, None, None, None),
        (1, at(-10), 10, "a"),
        (2, at(-5), 20, "a"),
        (3, at(5), 30, None),
        (4, None, None, None),
    ]


def test_live_status_returns_rows_for_known_and_unknown_cells(ask, evening):
    known_cell_df = ask("cell_live_status", cell_id="A", now=at(10), **evening)
    columns = (
        "recency",
        "window_start",
        ROLLING_UPLINK,
        "special_venue_id",
        "event_name",
    )
    assert collect_sorted(known_cell_df, *columns) == [
        (1, at(-5), 20, "arena", "a"),
        (2, at(-10), 10, "arena", "a"),
    ]
    assert collect_sorted(ask("cell_live_status", cell_id="a", now=at(10))) == [
        ("a", 0, *[None] * 7)
    ]


def test_file_audit_ignores_xml_comments_and_truncated_records(ask):
    def make_record(timestamp):
        return f"<measValue><suspectFlag>{timestamp}</suspectFlag></measValue>"

    comment = f"<!-- {make_record(at(-9))}{make_record(at(99))} -->"
    body = make_record(at(5)) + comment + make_record("é") + make_record(at(0))
    full_xml = f"<measCollecFile>{body}</measCollecFile>\n"
    truncated_xml = full_xml[: full_xml.index(" -->")]
    files_by_path = {
        "m/b": (0, full_xml),
        "m/c": (0, full_xml),
        "m/a": (1, full_xml),
        "n/cut": (0, truncated_xml),
    }
    files = [
        {"file_path": p, "arrived_at": at(m), "file_text": t}
        for p, (m, t) in files_by_path.items()
    ]
    assert collect_sorted(ask("counter_file_audit", counter_files=files)) == [
        ("m/a", "m", len(full_xml) + 1, 3, at(0), at(5), True, "m/b"),
        ("m/b", "m", len(full_xml) + 1, 3, at(0), at(5), True, None),
        ("m/c", "m", len(full_xml) + 1, 3, at(0), at(5), True, "m/b"),
        ("n/cut", "n", len(truncated_xml), 1, at(5), at(5), False, None),
    ]


def test_topology_drift_uses_null_safe_comparison(ask):
    history = [
        make_measurement("A", ts, 1, market=None) for ts in (at(0), at(15), None)
    ]
    history += [
        make_measurement("A", None, 1, technology="lte"),
        make_measurement("X", at(0), 1, enb_id="E"),
    ]
    assert collect_sorted(
        ask("topology_drift_audit", pm_history=history, topology=ARENA_TOPOLOGY_ROWS)
    ) == [
        ("A", "market", None, "North", 3, at(0), at(15)),
        ("A", "technology", "lte", None, 1, None, None),
    ]


def test_layout_audit_compares_headers_with_standard_schema(ask):
    custom_header = f"cell_id,firmware,{COLLECTION_TIMESTAMP},technology"
    messages = make_timed_messages(
        (0, make_reading_line("A", at(0), 1)),
        (0, f"{custom_header}\nA,1,,\nB,1,,\nB,1,,\ncut,1"),
    )
    assert collect_sorted(ask("tower_layout_audit", tower_messages=messages)) == [
        (",".join(READING_SCHEMA.names), 1, 1, "", "", 0),
        (custom_header, 2, 3, ",".join(READING_SCHEMA.names[3:]), "firmware", 2),
    ]


def test_node_health_uses_nearest_rank_p95_and_keeps_unparseable_timestamps(ask):
    timestamps = [at(minute % 20).isoformat() for minute in range(100)] + ["soon", None]
    probes = [
        {"node_id": "n", COLLECTION_TIMESTAMP: ts, "average_latency_ms": n + 1}
        for n, ts in enumerate(timestamps)
    ]
    result_df = ask("core_node_daily_health", core_probes=probes)
    rows = collect_sorted(
        result_df, "probe_date", "probes", "reported_slots", "p95_latency_ms"
    )
    assert rows == [(None, 2, 0, 102), (SUNDAY, 100, 2, 95)]


def test_feature_drift_reports_late_loads_and_lookback_separately(ask):
    history = [
        make_measurement("A", at(days=-9), 5),
        *[make_measurement("A", at(0), 10)] * 2,
        make_measurement("A", at(15), 40, load_ts=at(days=1, hours=2, seconds=1)),
        make_measurement("A", at(30), 70, load_ts=at(days=1, hours=2)),
    ]
    result_df = ask(
        "feature_increment_drift",
        pm_history=history,
        cell_neighbors=make_neighbor_rows("AA"),
    )
    rows = collect_sorted(result_df.drop(CELL))
    assert len(rows) == 3 * 11
    assert [row for row in rows if row[1] == "prb_lag_1"] == [
        ("late_loads", "prb_lag_1", 3, 1, 0, 1, 30, 30),
        ("look_back", "prb_lag_1", 4, 0, 1, 0, None, None),
        ("total", "prb_lag_1", 3, 1, 1, 1, 30, 30),
    ]
    assert ("look_back", "neighbor_avg_prb_util_t1", 4, 0, 0, 2, 2.5, 2.5) in rows


def test_day_close_includes_streamed_data_in_features_and_kpis(ask):
    record = make_measurement("A", at(0), 20)
    feed_event = make_event("fair", "arena", str(at(15)), str(at(20)), feed_date=SUNDAY)
    result_df = ask(
        "streamed_day_close",
        day=SUNDAY,
        pm_history=make_load_measurements(-15, A=10),
        pm_messages=make_timed_messages(
            (0, json.dumps(record, default=str)), (0, "{}")
        ),
        tower_messages=make_timed_messages(
            (0, make_reading_line("A", at(15), 1, load=60))
        ),
        topology=ARENA_TOPOLOGY_ROWS,
        cell_neighbors=make_neighbor_rows("AA"),
        events_calendar=[],
        event_feed=[feed_event],
    )
    assert collect_sorted(result_df) == [
        (None, 1, 0, 0, 0, None, None, None, None, 0, None),
        ("A", 3, 2, 2, 1, 15, None, 12.5, 15, 2, 60),
    ]


def test_surge_spans_gaps_and_alert_can_clear_after_surge_ends(spark):
    metrics_by_minute = {
        0: (90, None),
        5: (None, None),
        30: (99, 0.9),
        35: (89, 0.6),
        40: (95, 0.5),
    }
    scores = [
        {
            CELL: "A",
            "window_end": at(m),
            "uplink": u,
            "probability": p,
            "alert": (p or 0) > 0.5,
        }
        for m, (u, p) in metrics_by_minute.items()
    ]
    scores = make_df(spark, MELTDOWN_SCORES.schema, scores)
    topology = make_topology_df(spark, A="arena")
    assert collect_sorted(
        build_surge_report(scores, topology, Drill(venue_id="arena"), now=at(90))
    ) == [
        ("A", at(0), at(35), 99, 2, 0, 1, 1, 1, at(30), at(40)),
        ("A", at(40), None, 95, 1, 0, 1, 1, 0, None, None),
    ]
