"""Restart and crash recovery tests for the streaming jobs. All payloads are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from celltide import schemas
from celltide.schemas import (
    CELL,
    HISTORY,
    LIVE_WINDOWS,
    LOAD,
    COLLECTION_TIMESTAMP,
    UPLINK,
)
from celltide.sources.streams import read_parquet_stream
from celltide.streaming import alerts, events, ingest, windows
from celltide.streaming.replay import replay_with_pause
from celltide.streaming.runner import StreamRunner, await_all
from tests.support import (
    at,
    make_calendar_df,
    make_event,
    make_df,
    make_reading_line,
    make_topology_df,
    collect_sorted,
)


def make_json_record(minutes, load):
    return json.dumps(
        {
            CELL: "A",
            "market": "North",
            COLLECTION_TIMESTAMP: at(minutes).isoformat(),
            LOAD: load,
        }
    )


def test_json_ingest_is_exactly_once_after_crash(runner, deliver, crash_after_writing):
    with crash_after_writing():
        await_all(
            ingest.start_json_ingest(
                runner,
                deliver(make_json_record(0, 1), make_json_record(0, 1), "{", "{}"),
            )
        )
    await_all(ingest.start_json_ingest(runner, deliver(make_json_record(15, 2), None)))
    assert collect_sorted(runner.warehouse.read(HISTORY), LOAD) == [
        (None,),
        (1,),
        (1,),
        (2,),
    ]
    rejects_df = runner.warehouse.read(schemas.REJECTS)
    assert collect_sorted(rejects_df, "reason", "raw_text") == [
        ("empty", None),
        ("not_json_object", "{"),
    ]


def test_concurrent_streams_write_to_same_fact_table(spark, runner, deliver):
    messages_df = deliver(
        make_json_record(0, 1), make_reading_line("B", at(0), uplink=5, load=90)
    )
    await_all(
        ingest.start_json_ingest(runner, messages_df),
        ingest.start_tower_archive(
            runner, messages_df, make_topology_df(spark, B=None)
        ),
    )
    stored_rows = collect_sorted(
        runner.warehouse.read(HISTORY), CELL, "market", "is_saturated"
    )
    assert stored_rows == [("A", "North", None), ("B", "North", True)]


def test_open_windows_survive_restart_and_closed_windows_drop_late_data(
    runner, deliver, crash_after_writing
):
    with crash_after_writing():
        first_batch_df = deliver(
            make_reading_line("A", at(0), 10), make_reading_line("A", at(6), 20)
        )
        await_all(windows.start_live_windows(runner, first_batch_df))
    await_all(windows.start_live_windows(runner, deliver()))
    second_batch_df = deliver(
        make_reading_line("A", at(1), 60), make_reading_line("B", at(16), 1)
    )
    await_all(windows.start_live_windows(runner, second_batch_df))
    live_windows_df = runner.warehouse.read(LIVE_WINDOWS)
    assert collect_sorted(
        live_windows_df, CELL, "window_end", "readings", "rolling_ul_utilization_pct"
    ) == [
        ("A", at(5), 1, 10),
        ("A", at(10), 3, 30),
        ("A", at(15), 3, 30),
    ]


def test_kpi_window_is_finalized_after_restart(runner, deliver):
    await_all(
        windows.start_kpi_windows(
            runner, deliver(make_json_record(0, 10), make_json_record(14, 1))
        )
    )
    await_all(
        windows.start_kpi_windows(
            runner, deliver(make_json_record(4, 90), make_json_record(15, 1))
        )
    )
    kpis_df = runner.warehouse.read(schemas.KPI_WINDOWS)
    assert collect_sorted(
        kpis_df, "window_start", "dl_prb_util_mean", "anomaly_flag"
    ) == [(at(0), 50, True)]


def test_dedup_drops_duplicates_across_restart_and_keeps_corrections(runner, deliver):
    original = make_reading_line("A", at(0), 10)
    corrected = make_reading_line("A", at(0), 11)
    await_all(ingest.start_reading_dedup(runner, deliver(original, original)))
    await_all(ingest.start_reading_dedup(runner, deliver(f"{original}\r\n", corrected)))
    assert collect_sorted(runner.warehouse.read(schemas.DISTINCT_READINGS), UPLINK) == [
        (10,),
        (11,),
    ]


def test_alert_state_survives_restarts_and_replays(
    runner, deliver, crash_after_writing, any_size
):
    uplinks = [50, 90, 70, 95, 65, 89, 20, 99, 66, 91, 10, 92]
    payloads = [
        make_reading_line("A", at(5 * step), uplink)
        for step, uplink in enumerate(uplinks)
    ]
    await_all(alerts.start_uplink_alerts(runner, deliver(*reversed(payloads[:9]))))
    with crash_after_writing():
        await_all(alerts.start_uplink_alerts(runner, deliver(*payloads)))
    await_all(alerts.start_uplink_alerts(runner, deliver()))
    assert collect_sorted(
        runner.warehouse.read(schemas.ALERT_TRANSITIONS).drop(CELL)
    ) == [
        (at(5), "alert", 90, 1),
        (at(20), "recovery", 65, 1),
        (at(35), "alert", 99, 2),
        (at(50), "recovery", 10, 2),
        (at(55), "alert", 92, 3),
    ]


def test_event_load_upserts_one_row_per_window(spark, runner, deliver, any_size):
    topology_df = make_topology_df(spark, A="arena", B=None)
    duplicate_events = (make_event("match", "arena", at(0), at(end)) for end in (5, 60))
    calendar_df = make_calendar_df(spark, *duplicate_events)
    for payloads in (
        [
            make_reading_line("A", at(0), 10),
            make_reading_line("A", at(5), 5),
            make_reading_line("B", at(0), 99),
        ],
        [make_reading_line("A", at(4), 30), make_reading_line("A", at(-1), 99)],
    ):
        await_all(
            events.start_event_load(
                runner, deliver(*payloads), topology_df, calendar_df
            )
        )
    event_load_df = runner.warehouse.read(schemas.EVENT_LOAD)
    assert collect_sorted(event_load_df, "window_start", "readings", "mean_uplink") == [
        (at(0), 2, 20),
        (at(5), 1, 5),
    ]


def test_speed_layer_stops_when_either_stream_fails(spark, warehouse, deliver):
    failing_topology_df = spark.range(1).select(
        F.lit("A").alias(CELL),
        F.lit("North").alias("market"),
        F.raise_error("inventory unreadable").cast("string").alias("enb_id"),
    )
    long_running_runner = StreamRunner(warehouse, trigger_seconds=1)
    with pytest.raises(StreamingQueryException, match="inventory unreadable"):
        windows.run_speed_layer(
            long_running_runner,
            deliver(make_reading_line("A", at(0), 1)),
            failing_topology_df,
        )
    assert not spark.streams.active


def test_readings_with_clock_reset_to_epoch_are_not_dropped_as_late(runner, deliver):
    timestamps = datetime(1969, 12, 31, 16), datetime(1970, 1, 1), at(0)
    messages_df = deliver(*(make_reading_line("A", ts, 1) for ts in timestamps))
    await_all(ingest.start_reading_dedup(runner, messages_df))
    await_all(windows.start_live_windows(runner, messages_df))
    assert collect_sorted(
        runner.warehouse.read(schemas.DISTINCT_READINGS), COLLECTION_TIMESTAMP
    ) == [(ts,) for ts in timestamps]
    window_starts = [
        start
        for (start,) in collect_sorted(
            runner.warehouse.read(LIVE_WINDOWS), "window_start"
        )
    ]
    assert len(window_starts) == 6 and window_starts[2::3] == list(timestamps[:2])


def test_alerts_accept_late_readings_only_within_allowed_lateness(runner, deliver):
    too_late_reading = make_reading_line("A", at(-5), 99)
    first_batch = [
        make_reading_line("A", at(0), 10),
        make_reading_line("A", at(10), 10),
    ]
    for payloads in (
        first_batch,
        [
            make_reading_line("A", at(5), 95),
            too_late_reading,
            make_reading_line("A", at(20), 99),
        ],
    ):
        await_all(
            alerts.start_uplink_alerts(runner, deliver(*payloads), lateness_seconds=600)
        )
    transitions_df = runner.warehouse.read(schemas.ALERT_TRANSITIONS)
    assert collect_sorted(transitions_df, "changed_at", "transition") == [
        (at(5), "alert"),
        (at(10), "recovery"),
    ]
    rejects_df = runner.warehouse.read(schemas.REJECTS)
    assert collect_sorted(rejects_df, "reason", "raw_text") == [
        (alerts.LATE_REJECT_REASON, too_late_reading)
    ]


def test_tower_rejects_are_written_exactly_once_after_crash(
    runner, deliver, crash_after_writing
):
    with crash_after_writing():
        await_all(ingest.start_tower_rejects(runner, deliver("a,b", "a,b")))
    await_all(ingest.start_tower_rejects(runner, deliver(None)))
    reasons = collect_sorted(runner.warehouse.read(schemas.REJECTS), "reason")
    assert reasons == [("empty",), ("field_count",), ("field_count",)]


def test_calendar_updates_resume_without_reprocessing_merged_batches(
    spark, runner, tmp_path
):
    def ingest_event(day, event_id, attendance):
        row = make_event(
            event_id,
            "arena",
            None,
            None,
            None,
            attendance,
            feed_date=date(2025, 11, day),
        )
        make_df(spark, schemas.EVENT_FEED.schema, [row]).write.mode("append").parquet(
            str(tmp_path)
        )
        feed_df = read_parquet_stream(spark, str(tmp_path), schemas.EVENT_FEED.schema)
        await_all(events.start_calendar_updates(runner, feed_df))

    ingest_event(1, "withdrawn", 5)
    runner.warehouse.table(schemas.CALENDAR).truncate()
    ingest_event(2, "fair", 10)
    ingest_event(3, "fair", 20)
    calendar_df = runner.warehouse.read(schemas.CALENDAR)
    assert collect_sorted(calendar_df, "event_id", "expected_attendance") == [
        ("fair", 20)
    ]


def test_run_with_no_files_increments_run_number(spark, runner):
    counter_files_df = make_df(
        spark, schemas.COUNTER_FILES.schema, [("a.xml", at(5), "<measCollecFile/>")]
    )
    for stream_df in replay_with_pause(counter_files_df, at(0)):
        await_all(
            ingest.start_counter_load(
                runner, stream_df, make_topology_df(spark, A=None)
            )
        )
    assert collect_sorted(runner.warehouse.read(schemas.FILE_LEDGER), "run_number") == [
        (2,)
    ]
