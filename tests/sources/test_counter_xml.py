import gzip

from celltide.sources.counter_xml import parse_counter_files, read_counter_folder
from tests.support import at, make_df, sort_rows, collect_sorted

COUNTERS_XML = "<measResults>1.5 2 3 4 5 6 7 8 9 100</measResults>"
TIMESTAMP_XML = "<suspectFlag>2025-11-02T00:15:00</suspectFlag>"
SELECTED_COLUMNS = (
    "cell_id",
    "collection_timestamp",
    "dl_prb_utilization_pct",
    "availability_pct",
)

# Synthetic XML records with irregular formatting, mapped to their expected parsed rows.
EXPECTED_BY_RECORD = {
    f'<measValue measObjLdn="CellID=C1">{COUNTERS_XML}{TIMESTAMP_XML}</measValue>': (
        "C1",
        at(15),
        1.5,
        100,
    ),
    f"<measValue x='>' measObjLdn='Site=1,CellID=a&amp;CellID=b'>\n {TIMESTAMP_XML}\n {COUNTERS_XML}\n"
    "</measValue >": ("a&CellID=b", at(15), 1.5, 100),
    f'<measValue measObjLdn="Site=1">{COUNTERS_XML}</measValue>': ("", None, 1.5, 100),
    f"<measValue>{TIMESTAMP_XML}</measValue>": (None, at(15), None, None),
    '<measValue measObjLdn="CellID=C2"/>': ("C2", None, None, None),
    '<measValue measObjLdn="CellID=C3"><measResults> 1 2 3 4 5 6 7 8 9 10</measResults>'
    "<suspectFlag>true</suspectFlag></measValue>": ("C3", None, None, 9),
}
BODY_XML = f"<!-- {''.join(EXPECTED_BY_RECORD)} --><note><![CDATA[<!--]]></note>{''.join(EXPECTED_BY_RECORD)}"
TRUNCATED_XML = (
    f'<measInfo><measValues>{BODY_XML}<measValue measObjLdn="CellID=C9">{TIMESTAMP_XML}'
)


def test_parses_complete_records_from_irregular_and_truncated_xml(spark):
    files_df = make_df(
        spark, "file_text string", [(TRUNCATED_XML,), ("",), ("<measCollecFile/>",)]
    )
    assert collect_sorted(
        parse_counter_files(files_df), *SELECTED_COLUMNS
    ) == sort_rows(EXPECTED_BY_RECORD.values())


def test_reads_plain_and_gzip_files_from_month_folders(spark, tmp_path):
    month_dir = tmp_path / "raw files" / "2025-11"
    month_dir.mkdir(parents=True)
    (month_dir / "a+b c.xml").write_text(TRUNCATED_XML)
    (month_dir / "packed.xml.gz").write_bytes(gzip.compress(TRUNCATED_XML.encode()))
    (month_dir / "notes.txt").write_text(TRUNCATED_XML)
    records_df = parse_counter_files(
        read_counter_folder(spark, str(month_dir.parent)), keep=["file_path"]
    )
    assert collect_sorted(records_df, "file_path", *SELECTED_COLUMNS) == sort_rows(
        (f"2025-11/{file_name}", *record)
        for file_name in ("a+b c.xml", "packed.xml.gz")
        for record in EXPECTED_BY_RECORD.values()
    )
