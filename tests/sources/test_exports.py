import pytest
from py4j.protocol import Py4JJavaError

from celltide.schemas import EXPORT_FILES, FLOAT, INT, STRING, columns
from celltide.sources import exports
from celltide.sources.files import read_text_files
from tests.support import make_df, sort_rows, collect_sorted

SCHEMA = columns(name=STRING, size=INT, height=FLOAT)

# Synthetic exports, intentionally malformed.
CSV = '"name",size,height\r\n"a,""b""",1,2e1\r\n\r\n Ünï ,n/a,\r\nshort\r\n"",3,4,surplus\r\n'
CSV_ROWS = [
    ('a,"b"', 1, 20),
    (" Ünï ", None, None),
    ("short", None, None),
    (None, 3, 4),
]
JSON_FILES = {
    "good.json": '[\n{"name": "a\\"\\n\\u00e9", "size": "7", "height": 2, "x": {"size": 1}},\n'
    '{"name": 5, "size": 7.5, "height": "tall"}, {}, null, 3, "{}"]',
    "empty.json": "[]",
    "cut.json": '[{"name": "lost"}, {"name": "lo',
    "trailing.json": '[{"name": "lost"}],["end"]',
    "object.json": '{"name": "lost"}',
}


def test_csv_parses_identically_from_folder_and_file_table(spark, tmp_path):
    (tmp_path / "cells.csv").write_bytes(CSV.encode("utf-8-sig"))
    parsed_df = exports.parse_csv_files(read_text_files(spark, str(tmp_path)), SCHEMA)
    assert collect_sorted(parsed_df) == sort_rows(CSV_ROWS)
    assert collect_sorted(
        exports.read_csv_folder(spark, str(tmp_path), SCHEMA)
    ) == sort_rows(CSV_ROWS)


def test_reordered_csv_header_is_mapped_by_name_or_rejected(spark, tmp_path):
    (tmp_path / "cells.csv").write_text("height,size,name\n1,2,a\n")
    parsed_df = exports.parse_csv_files(read_text_files(spark, str(tmp_path)), SCHEMA)
    assert collect_sorted(parsed_df) == [("a", 2, 1)]
    with pytest.raises(Py4JJavaError, match="does not conform"):
        exports.read_csv_folder(spark, str(tmp_path), SCHEMA).collect()


def test_single_nonconforming_value_widens_inferred_type(spark):
    text_by_path = {
        "used/1.csv": "a,b,c,d\n1,1,1\n2,2147483648,n/a,\n",
        "unused/1.csv": "e\n",
    }
    files_df = make_df(spark, EXPORT_FILES.schema, list(text_by_path.items()))
    assert collect_sorted(exports.infer_csv_types(files_df).drop("folder")) == [
        ("a", "int", 0, 2, 0, 0),
        ("b", "double", 0, 1, 1, 0),
        ("c", "string", 0, 1, 0, 1),
        ("d", "string", 2, 0, 0, 0),
        ("e", "string", 0, 0, 0, 0),
    ]


def test_json_files_are_fully_parsed_or_reported_as_unreadable(spark):
    files_df = make_df(spark, EXPORT_FILES.schema, list(JSON_FILES.items()))
    null_row = (None, None, None)
    assert collect_sorted(exports.parse_json_files(files_df, SCHEMA)) == [
        null_row,
        null_row,
        ('a"\né', 7, 2),
    ]
    unreadable_paths = [
        path for (path,) in collect_sorted(exports.find_unreadable_json_files(files_df))
    ]
    assert unreadable_paths == ["cut.json", "object.json", "trailing.json"]
