"""Tests for job failures, retries and idempotent reruns."""

import json
from datetime import date
from pathlib import Path

import pytest

from celltide import schemas
from celltide.jobs import maintenance, nightly
from celltide.jobs.events import (
    ARCHIVE_FOLDER,
    ingest_event_day,
    merge_into_calendar,
    publish_feed,
    get_typed_batch,
)
from celltide.jobs.kpis import add_kpi_day
from celltide.plans.calendar import cast_event_feed
from celltide.schemas import (
    CALENDAR,
    CELL,
    EVENT_FEED,
    FEATURES,
    HISTORY,
    KPI_WINDOWS,
    LOAD,
    COLLECTION_TIMESTAMP,
)
from celltide.sinks.messages import folder_sink
from tests.support import (
    at,
    make_calendar_df,
    make_event,
    make_df,
    make_history_df,
    make_measurement,
    make_messages_df,
    make_topology_df,
    collect_sorted,
)

SUNDAY = date(2025, 11, 2)
MONDAY = date(2025, 11, 3)


def make_feed_event(day, event_id, attendance, venue="arena"):
    time_range = "2025-11-02T00:00:00", "2025-11-02 00:10:00"
    return make_event(event_id, venue, *time_range, 2.0, attendance, feed_date=day)


EVENT_FEED_ROWS = [
    *[make_feed_event(SUNDAY, "known", 100, venue="elsewhere")] * 2,
    make_feed_event(SUNDAY, "new", 2**40),
    make_feed_event(SUNDAY, "disputed", 1),
    make_feed_event(SUNDAY, "disputed", 2),
    make_feed_event(SUNDAY, None, 1),
    make_feed_event(MONDAY, "new", 7, venue="elsewhere"),
    make_feed_event(MONDAY, "known", None),
    make_feed_event(MONDAY, "disputed", 3, venue=None),
]


def discard(messages, batch_name):
    """No-op sink for tests that don't check the published messages."""


@pytest.fixture
def stocked(spark, warehouse):
    history_df = make_history_df(
        spark,
        make_measurement("A", at(0), 10),
        make_measurement("A", at(15), 20),
        make_measurement("A", at(days=1), 30, collection_date=SUNDAY),
        make_measurement("A", at(15, days=1), 40),
    )
    warehouse.table(HISTORY).replace(history_df)
    warehouse.table(schemas.TOPOLOGY).replace(make_topology_df(spark, A="arena"))
    warehouse.table(schemas.NEIGHBORS).create()
    warehouse.table(CALENDAR).replace(
        make_calendar_df(spark, make_event("known", "arena", at(15), at(20)))
    )
    warehouse.table(EVENT_FEED).replace(
        make_df(spark, EVENT_FEED.schema, EVENT_FEED_ROWS)
    )
    return warehouse


def test_daily_events_job_archives_publishes_rejects_and_merges(stocked):
    published = {}

    def sink(messages, batch_name):
        published[batch_name] = [
            json.loads(message.value) for message in messages.collect()
        ]

    for _ in range(2):
        ingest_event_day(stocked.read(EVENT_FEED), stocked, SUNDAY, sink)
    archive_dir = Path(stocked.path(ARCHIVE_FOLDER, "2025/11/02").removeprefix("file:"))
    lines = [
        line
        for path in archive_dir.glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == published["2025-11-02"]
    assert len(lines) == 6
    assert collect_sorted(
        stocked.read(CALENDAR), "event_id", "venue_id", "expected_attendance"
    ) == [
        ("known", "arena", 100),
        ("new", "arena", None),
    ]
    assert collect_sorted(
        stocked.read(schemas.REJECTED_EVENTS), "event_id", "refusal"
    ) == [
        (None, "no_event_id"),
        *[("disputed", "conflicting_rows")] * 2,
    ]


def test_backfill_merge_matches_incremental_daily_merges(stocked):
    feed_df = stocked.read(EVENT_FEED)
    original_calendar_df = stocked.read(CALENDAR)
    for day in (SUNDAY, MONDAY):
        merge_into_calendar(get_typed_batch(feed_df, day), stocked)
    incremental_rows = collect_sorted(stocked.read(CALENDAR))
    stocked.table(CALENDAR).replace(original_calendar_df)
    merge_into_calendar(cast_event_feed(feed_df), stocked)
    assert collect_sorted(stocked.read(CALENDAR)) == incremental_rows


def test_kpi_rerun_overwrites_only_its_own_windows(stocked):
    add_kpi_day(stocked.read(HISTORY), stocked, date(2020, 1, 1))
    assert not stocked.has(KPI_WINDOWS)
    for day in (SUNDAY, MONDAY, MONDAY, SUNDAY):
        add_kpi_day(stocked.read(HISTORY), stocked, day)
    assert collect_sorted(stocked.read(KPI_WINDOWS), "dl_prb_util_max") == [
        (10,),
        (20,),
        (30,),
        (40,),
    ]


def test_nightly_pipeline_retries_task_that_fails_after_writing(stocked, monkeypatch):
    attempts = []

    def flaky_add_kpi_day(*args):
        attempts.append(add_kpi_day(*args))
        if len(attempts) < 3:
            raise OSError("executor lost")

    monkeypatch.setattr(nightly, "add_kpi_day", flaky_add_kpi_day)
    nightly.run_nightly_pipeline(
        stocked, stocked, SUNDAY, discard, retry_delay_seconds=0
    )
    summary_df = nightly.summarize_nightly_run(stocked, SUNDAY)
    columns = ("feature_rows", "event_rows", "attendance_total", "kpi_windows")
    assert collect_sorted(summary_df, *columns) == [(3, 1, 100, 3)]


def test_nightly_pipeline_aborts_when_events_task_exhausts_retries(stocked):
    attempts = []

    def failing_sink(messages, batch_name):
        attempts.append(batch_name)
        raise OSError("broker down")

    with pytest.raises(OSError, match="broker down"):
        nightly.run_nightly_pipeline(
            stocked, stocked, SUNDAY, failing_sink, retry_delay_seconds=0
        )
    assert len(attempts) == 3
    assert not stocked.has(FEATURES) and not stocked.has(KPI_WINDOWS)


def test_latest_correction_is_upserted_across_partitions(spark, stocked):
    def make_correction(timestamp, load):
        return json.dumps(
            {
                CELL: "A",
                COLLECTION_TIMESTAMP: timestamp.isoformat(),
                LOAD: load,
                "market": "South",
            }
        )

    last_ts = at(15, days=1)
    messages = make_messages_df(
        spark,
        make_correction(last_ts, 2),
        make_correction(last_ts, 1),
        make_correction(at(5), 3),
    )
    actions_df = maintenance.merge_corrections(messages, stocked)
    assert collect_sorted(actions_df) == [
        ("A", at(5), "inserted"),
        ("A", last_ts, "updated"),
    ]
    maintenance.merge_corrections(messages, stocked)
    assert collect_sorted(stocked.read(HISTORY), LOAD) == [
        (1,),
        (3,),
        (10,),
        (20,),
        (30,),
    ]


def test_corrections_match_rows_in_wrong_or_null_date_partitions(spark, warehouse):
    dates = {"A": date(2020, 1, 1), "B": None}
    existing_rows = (
        make_measurement(cell, at(0), 1, collection_date=day)
        for cell, day in dates.items()
    )
    warehouse.table(HISTORY).replace(
        make_history_df(spark, *existing_rows, make_measurement("C", None, 1))
    )
    payloads = (
        json.dumps({CELL: cell, COLLECTION_TIMESTAMP: at(0).isoformat(), LOAD: 2})
        for cell in dates
    )
    maintenance.merge_corrections(make_messages_df(spark, *payloads), warehouse)
    assert collect_sorted(warehouse.read(HISTORY), CELL, LOAD) == [
        ("A", 2),
        ("B", 2),
        ("C", 1),
    ]


def test_publish_job_count_is_independent_of_date_count(spark, warehouse):
    outbox_sink = folder_sink(warehouse.path("outbox"))

    def count_publish_jobs(num_days):
        feed_rows = [
            make_feed_event(date(2025, 11, day), "fair", num_days)
            for day in range(1, num_days + 1)
        ]
        job_group = f"{warehouse.database}-{num_days}"
        spark.sparkContext.setJobGroup(job_group, "publishing")
        publish_feed(
            make_df(spark, EVENT_FEED.schema, feed_rows), warehouse, outbox_sink
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_publish_jobs(2) == count_publish_jobs(12)
    archive_dir = Path(warehouse.path(ARCHIVE_FOLDER).removeprefix("file:"))
    archived = [
        (
            str(path.parent.relative_to(archive_dir)),
            json.loads(line)["expected_attendance"],
        )
        for path in sorted(archive_dir.rglob("*.json"))
        for line in path.read_text().splitlines()
    ]
    assert archived == [(f"2025/11/{day:02}", 12) for day in range(1, 13)]
