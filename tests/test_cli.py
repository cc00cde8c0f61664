"""End-to-end CLI tests, from the initial warehouse load to a live alert."""

import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from celltide import Warehouse, schemas
from celltide.cli import build_parser, main
from celltide.cli.endpoints import OPTION_PREFIX, get_kafka_options, parse_kafka_address
from celltide.schemas import CELL, HISTORY, LOAD, COLLECTION_TIMESTAMP, TOPOLOGY
from tests.support import (
    at,
    make_df,
    make_messages_df,
    make_reading_line,
    collect_sorted,
)

DATABASE = "walkthrough"
STADIUM, STREET = "CELL1", "CELL2"


def make_counter_file(cell):
    """Return a gzipped counter file with one synthetic day of low traffic.

    The last record has an out-of-range load.
    """
    loads = [20 + slot % 30 for slot in range(95)] + [140]
    records = "".join(
        f'<measValue measObjLdn="CellID={cell}"><measResults>{load} {load / 2} 1 1 1 1 1 1 1 100'
        f"</measResults><suspectFlag>{at(15 * slot, days=-1)}</suspectFlag></measValue>"
        for slot, load in enumerate(loads)
    )
    return gzip.compress(f"<measCollecFile>{records}</measCollecFile>".encode())


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> Path:
    landing_dir = tmp_path_factory.mktemp("landing")
    csv_lines = [",".join(TOPOLOGY.schema.names)]
    csv_lines += [
        f"S,CELL{n},E,North,47.{n},8,,,,,,,{'arena' * (n == 1)}," for n in range(1, 9)
    ]
    content_by_path = {
        "topology/cells.csv": "\n".join(csv_lines).encode(),
        "events/season.json": json.dumps(
            [{"event_id": "undated", "venue_id": "arena"}]
        ).encode(),
        **{
            f"counters/2025-11/{n}.xml.gz": make_counter_file(f"CELL{n}")
            for n in range(1, 10)
        },
    }
    for path, content in content_by_path.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(content)
    return landing_dir


@pytest.fixture(scope="module")
def run(spark):
    return lambda *args: main(["--warehouse", DATABASE, *map(str, args)], spark)


@pytest.fixture(scope="module")
def site(spark, run, landing) -> Warehouse:
    run("load-topology", landing / "topology")
    run("derive-neighbors", "--export-to", landing, "--count", 2)
    run("load-neighbors", landing / "neighbors")
    run("load-events", landing / "events")
    run("curate", landing / "counters")
    run("rebuild", landing / "counters")
    return Warehouse(spark, DATABASE)


def test_rebuild_starts_from_empty_tables(spark, site):
    expected_counts = {
        "cell_neighbors": 16,
        "dq_quarantine": 9,
        "feature_store": 9 * 95,
    }
    assert {
        name: spark.table(f"{DATABASE}.{name}").count() for name in expected_counts
    } == expected_counts


def test_derive_neighbors_is_idempotent(run, site):
    rows_before = collect_sorted(site.read(schemas.NEIGHBORS))
    run("derive-neighbors", "--count", 2)
    assert collect_sorted(site.read(schemas.NEIGHBORS)) == rows_before


def test_market_extract_reads_stored_features(spark, run, site, tmp_path):
    options = "--market", "North", "--stored"
    run("query", "market-feature-extract", *options, "--output", tmp_path / "x")
    assert spark.read.parquet(str(tmp_path / "x")).count() == 8 * 95


def test_dry_run_does_not_leak_temporary_database(spark, run, site):
    count_before = spark.sql("SHOW DATABASES").count()
    run("query", "inject-event")
    assert spark.sql("SHOW DATABASES").count() == count_before


def test_drill_raises_alert_that_clears_on_recovery(spark, run, site, tmp_path):
    def stream_readings(minutes, uplink_fn):
        payloads = [
            make_reading_line(STADIUM, at(m), uplink_fn(m), load=uplink_fn(m))
            for m in minutes
        ]
        payloads += [make_reading_line(STREET, at(m), 10, load=30) for m in minutes]
        make_messages_df(spark, *payloads).write.mode("append").parquet(str(tmp_path))
        run("stream", "meltdown-scoring", tmp_path, "--drain")

    run("train-meltdown")
    run("inject-event", "arena", "--now", "2025-11-02T03:00+02:00")
    stream_readings(range(0, 60, 5), lambda minute: 45 + minute / 2)
    stream_readings(
        range(60, 180, 5), lambda minute: 45 + minute / 2 if minute < 105 else 5
    )
    scores = collect_sorted(
        site.read(schemas.MELTDOWN_SCORES), CELL, "window_end", "alert"
    )
    alert_flags = {
        (cell, window_end): is_alert for cell, window_end, is_alert in scores
    }
    assert (
        alert_flags[STADIUM, at(100)]
        and not alert_flags[STADIUM, at(120)]
        and not alert_flags[STREET, at(100)]
    )

    run("stream", "speed-layer", tmp_path, "--drain")
    run("score-meltdown", "--now", at(100))
    alert_rows = collect_sorted(site.read(schemas.MELTDOWN_ALERTS), CELL, "alert")
    assert [cell for cell, is_alert in alert_rows if is_alert] == [STADIUM]
    run("score-meltdown", "--now", at(days=30))
    assert site.read(schemas.MELTDOWN_ALERTS).count() == 9


def test_injected_spike_appears_in_live_report(spark, run, site, tmp_path):
    run("refill-live-windows")
    run("inject-event", "arena", "--event-name", "Rehearsal", "--now", at(days=5))
    run("inject-spike", STADIUM, "--now", at(days=5))
    options = "--now", at(5, days=5), "--windows-from", "live_windows"
    run("query", "live-event-report", *options, "--output", tmp_path / "report")
    report_df = spark.read.parquet(str(tmp_path / "report"))
    rows = collect_sorted(report_df, CELL, "event_name", "rolling_ul_utilization_pct")
    assert rows == [(STADIUM, "Rehearsal", 98.75)]


def test_landing_files_are_loaded_once_then_compacted(
    spark, warehouse, landing, tmp_path
):
    def run_cli(*args):
        main(["--warehouse", warehouse.database, *map(str, args)], spark)

    run_cli("load-topology", landing / "topology")
    (tmp_path / "idle.xml").write_text("<measCollecFile/>")
    for cell in (STADIUM, STREET):
        (tmp_path / f"{cell}.xml.gz").write_bytes(make_counter_file(cell))
        run_cli("stream", "counter-files", tmp_path, "--drain")
    assert collect_sorted(warehouse.read(schemas.FILE_LEDGER)) == [
        ("CELL1.xml.gz", 1, 95, 1, 0),
        ("CELL2.xml.gz", 2, 95, 1, 0),
        ("idle.xml", 1, 0, 0, 0),
    ]
    rows_before = collect_sorted(
        warehouse.read(HISTORY), CELL, COLLECTION_TIMESTAMP, LOAD
    )
    run_cli("compact", "--day", "2025-11-01")
    assert (
        collect_sorted(warehouse.read(HISTORY), CELL, COLLECTION_TIMESTAMP, LOAD)
        == rows_before
    )
    assert len(warehouse.read(HISTORY).inputFiles()) == 1
    assert len(warehouse.table(HISTORY).superseded_folders()) == 2


def test_nightly_job_runs_on_imported_tables(spark, run, site, tmp_path):
    feed_rows = [
        {"event_id": "fair", "venue_id": "arena", "feed_date": date(2025, 11, 1)}
    ]
    feed_df = make_df(spark, schemas.EVENT_FEED.schema, feed_rows)
    feed_df.write.parquet(str(tmp_path / "event_feed.parquet"))
    run("import-table", "event_feed", tmp_path)
    run("query", "events-stream-upsert", "--output", tmp_path / "trial")
    assert ("fair",) not in collect_sorted(site.read(schemas.CALENDAR), "event_id")

    run("nightly", "2025-11-01")
    dry_run_df = spark.read.parquet(str(tmp_path / "trial"))
    assert collect_sorted(site.read(schemas.CALENDAR)) == collect_sorted(dry_run_df)
    assert site.read(schemas.FEATURES).count() == 9 * 95
    assert site.read(schemas.KPI_WINDOWS).count() == 8 * 95


def test_relax_logs_unknown_columns_and_describes_table(run, site, capsys, caplog):
    run("relax", "live_windows", "window_end", "typo")
    assert "live_windows.typo" in caplog.text
    assert "window_end" in capsys.readouterr().out
    assert site.table(schemas.LIVE_WINDOWS).spec.required == [CELL, "window_start"]


def test_unknown_table_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["describe", "pm_histroy"])
    assert "pm_history" in capsys.readouterr().err


def test_parses_kafka_addresses_and_options(spark, configure):
    configure(f"{OPTION_PREFIX}kafka.security.protocol", "SASL_SSL")
    assert get_kafka_options(spark) == {"kafka.security.protocol": "SASL_SSL"}
    assert parse_kafka_address("kafka://a:9092,b:9092/towers") == (
        "a:9092,b:9092",
        "towers",
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        parse_kafka_address("kafka://a:9092")
