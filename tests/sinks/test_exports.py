import gzip
from xml.etree import ElementTree

from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from celltide.jobs.exports import (
    export_probes,
    read_exported_probes,
    reconcile_counter_export,
)
from celltide.schemas import (
    CELL,
    CORE_PROBES,
    DEVICES,
    LOAD,
    COLLECTION_TIMESTAMP,
    UPLINK,
)
from celltide.sinks.counter_xml import export_counter_files
from celltide.sources.counter_xml import parse_counter_files, read_counter_folder
from tests.support import at, make_df, make_history_df, make_measurement, collect_sorted

# Synthetic ID with characters that need escaping in file names and XML.
UNSAFE_CELL_ID = '../_a <&">\té'


def test_counter_files_round_trip(spark, tmp_path):
    history_df = make_history_df(
        spark,
        make_measurement("A", at(0, microseconds=1), 0.1, active_ue_count=7),
        make_measurement("A", at(days=-5), None),
        *[make_measurement(UNSAFE_CELL_ID, at(90), 1e-10)] * 2,
    )
    for _ in range(2):
        manifest_df = export_counter_files(history_df, str(tmp_path / "out going"))
    assert collect_sorted(manifest_df, CELL, "month", "record_count") == [
        (UNSAFE_CELL_ID, "2025-11", 2),
        ("A", "2025-10", 1),
        ("A", "2025-11", 1),
    ]
    records_df = parse_counter_files(
        read_counter_folder(spark, str(tmp_path / "out going"))
    )
    assert collect_sorted(
        records_df, CELL, COLLECTION_TIMESTAMP, LOAD, DEVICES
    ) == collect_sorted(history_df, CELL, COLLECTION_TIMESTAMP, LOAD, DEVICES)


def test_multi_task_export_writes_one_document_in_timestamp_order(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    timestamps = [at(i * 37 % 200) for i in range(200)] + [at(50)] * 60
    export_counter_files(
        make_history_df(spark, *(make_measurement("A", ts, 1) for ts in timestamps)),
        str(tmp_path),
    )
    (path,) = (tmp_path / "2025-11").iterdir()
    document = ElementTree.fromstring(gzip.decompress(path.read_bytes()))
    written_timestamps = [element.text for element in document.iter("suspectFlag")]
    assert written_timestamps == [ts.isoformat() for ts in sorted(timestamps)]
    assert len(document.findall(".//measType")) == 10
    assert document.find(".//granPeriod").get("endTime") == written_timestamps[-1]


def test_reconciliation_detects_changed_missing_and_extra_records(spark, tmp_path):
    matching_row, changed_row, extra_row = (
        make_measurement(c, at(0), 5) for c in ("same", "shifted", "surplus")
    )
    export_counter_files(
        make_history_df(spark, matching_row, changed_row, extra_row), str(tmp_path)
    )
    history_df = make_history_df(
        spark,
        matching_row,
        changed_row | {LOAD: None, UPLINK: 5},
        matching_row | {CELL: "missing"},
    )
    assert collect_sorted(
        reconcile_counter_export(history_df, str(tmp_path)).drop("month")
    ) == [
        ("missing", 1, 0, False),
        ("same", 1, 1, True),
        ("shifted", 1, 1, False),
        ("surplus", 0, 1, False),
    ]


def test_probe_export_round_trips_and_is_idempotent(spark, tmp_path):
    regions = [None, "", ' a, "b" \\', "two\nlines\r\n", "Åland", "null"]
    timestamps = [
        "2025-10-31 23:45:00",
        "2025-11-01T00:00:00.5",
        "2025-13-01 00:00:00",
        None,
    ]
    rows = [
        {
            "node_id": "n",
            "region": region,
            COLLECTION_TIMESTAMP: ts,
            "average_latency_ms": -1e-7,
        }
        for region in regions
        for ts in timestamps
    ]
    probes_df = make_df(spark, CORE_PROBES.schema, rows)
    for _ in range(2):
        export_probes(probes_df, str(tmp_path))
    exported_df = read_exported_probes(spark, str(tmp_path))
    assert collect_sorted(exported_df.drop("month")) == collect_sorted(probes_df)
    partition_dirs = {path.parent.name for path in tmp_path.glob("*/*.csv.gz")}
    assert partition_dirs == {"month=2025-10", "month=2025-11", "month=unknown"}


def test_corrected_timestamp_replaces_old_partition_unless_incremental(spark, tmp_path):
    def export_and_get_months(timestamp, **export_options):
        export_probes(
            make_df(spark, CORE_PROBES.schema, [{COLLECTION_TIMESTAMP: timestamp}]),
            str(tmp_path),
            **export_options,
        )
        return [
            month
            for (month,) in collect_sorted(
                read_exported_probes(spark, str(tmp_path)), "month"
            )
        ]

    assert export_and_get_months("yesterday") == ["unknown"]
    assert export_and_get_months("2025-11-01 00:00:00") == ["2025-11"]
    assert export_and_get_months("2025-12-01 00:00:00", incremental=True) == [
        "2025-11",
        "2025-12",
    ]


def test_counter_files_are_written_to_provided_filesystem(spark, tmp_path):
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    export_counter_files(
        make_history_df(spark, make_measurement("A", at(0), 1)),
        "bucket/out",
        filesystem,
    )
    written_paths = [
        str(path.relative_to(tmp_path))
        for path in tmp_path.rglob("*")
        if path.is_file()
    ]
    assert written_paths == ["bucket/out/2025-11/A-2025-11.xml.gz"]
