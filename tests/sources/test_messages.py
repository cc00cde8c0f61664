"""Tests for message parsing. Payloads are synthetic, and many are intentionally malformed."""

from datetime import UTC

from celltide.schemas import CELL, DEVICES, LOAD, COLLECTION_TIMESTAMP, UPLINK
from celltide.sources.json_records import parse_json_records, validate_json_messages
from celltide.sources.streams import kafka_records_to_messages
from celltide.sources.tower_csv import parse_readings, find_rejected_tower_lines
from tests.support import at, make_df, make_messages_df, collect_sorted


def test_json_type_mismatch_nulls_only_affected_field(spark):
    expected_by_payload = {
        f' {{"{CELL}": "7", "{LOAD}": 5e1, "{DEVICES}": 3, "is_outage": false}}\n': (
            ("7", 50, 3, False)
        ),
        f'{{"{CELL}": 7, "{LOAD}": "50", "{DEVICES}": 3.0, "is_outage": "true"}}': (
            None,
        )
        * 4,
        f'{{"{LOAD}": {{"{DEVICES}": [1]}}, "{CELL}": "", "is_outage": true}}': (
            ("", None, None, True)
        ),
        f'{{"x": "\\\\", "{CELL}": "_a\\": \\"b", "{DEVICES}": 2147483648}}': (
            ('_a": "b', None, None, None)
        ),
        '{"CELL_ID": "a", "end": "end", "corrupt": "no"}': (None,) * 4,
        "{}": (None,) * 4,
    }
    records_df = parse_json_records(
        make_messages_df(spark, *expected_by_payload), keep=["message_id"]
    )
    actual = collect_sorted(records_df, "message_id", CELL, LOAD, DEVICES, "is_outage")
    assert [row[1:] for row in actual] == list(expected_by_payload.values())


def test_payload_must_be_single_well_formed_json_object(spark):
    invalid_payloads = [
        '{"cell_id": "a"',
        '{"cell_id": "a',
        '{"cell_id": "a\\q"}',
        '{"cell_id": "a"} x',
        '{"cell_id": "a"}{}',
        '{},{"end":"end"}',
        '{},{"end":"end"}]}',
        '[{"cell_id": "a"}]',
        "{'cell_id': 'a'}",
        '{"availability_pct": NaN}',
        '""',
        "null",
        "7",
        " ",
    ]
    validated_df = validate_json_messages(
        make_messages_df(spark, None, "", b'{"a": "\xff"}', *invalid_payloads)
    )
    assert [
        row[1:]
        for row in collect_sorted(validated_df, "message_id", "reason", "raw_text")
    ] == [
        ("empty", None),
        ("empty", None),
        *(("not_json_object", text) for text in ['{"a": "�"}', *invalid_payloads]),
    ]


def test_tower_csv_columns_are_mapped_by_per_payload_header(spark):
    timestamp = "2025-11-02T00:05:00"
    messages_df = make_messages_df(
        spark,
        f"A,{timestamp},LTE,1,2,3,4,5,6\n",
        f"{CELL},{UPLINK},{COLLECTION_TIMESTAMP}\r\nB,20,{timestamp}.5\r\n\r\n{CELL},x\r\nC, 7,soon",
    )
    assert collect_sorted(
        parse_readings(messages_df), CELL, COLLECTION_TIMESTAMP, LOAD, UPLINK
    ) == [
        ("A", at(5), 1, 2),
        ("B", at(5, seconds=0.5), None, 20),
        ("C", None, None, None),
    ]


def test_invalid_tower_lines_are_rejected_with_line_number(spark):
    messages_df = make_messages_df(
        spark, None, "", f"{CELL},{UPLINK}\n\nA,1\nA\r\n,2\n", "\n"
    )
    assert collect_sorted(find_rejected_tower_lines(messages_df)) == [
        (0, 0, "empty", None),
        (1, 0, "empty", None),
        (2, 4, "field_count", "A"),
        (2, 5, "no_cell_id", ",2"),
    ]


def test_kafka_message_ids_are_unique_across_partitions(spark):
    sent_at = at(90).replace(tzinfo=UTC)
    records = [(0, 5, sent_at, b"a"), (1, 5, sent_at, b"b")]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    messages_df = kafka_records_to_messages(make_df(spark, schema, records))
    assert collect_sorted(messages_df) == [(5, at(90), b"a"), (2**48 + 5, at(90), b"b")]
