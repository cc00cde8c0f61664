from celltide.jobs.curation import curate_files
from celltide.schemas import HISTORY, QUARANTINE
from tests.support import make_df, make_topology_df, collect_sorted


def make_xml_record(minute, load):
    return (
        f'<measValue measObjLdn="CellID=CELL1"><measResults>{load} 1 1 1 1 1 1 1 1 100'
        f"</measResults><suspectFlag>2025-11-02T00:{minute:02d}:00</suspectFlag></measValue>"
    )


def test_each_file_is_read_once_for_history_and_quarantine(spark, warehouse, any_size):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    xml_text = "".join(
        make_xml_record(minute, 50 if minute else 101) for minute in range(20)
    )
    files_df = make_df(
        spark, "file_path string, file_text string", [("a.xml", xml_text)]
    )
    instrumented_df = files_df.mapInArrow(count_reads, files_df.schema)
    curate_files(instrumented_df, make_topology_df(spark, CELL1=None), warehouse)

    assert read_count.value == 1
    assert (
        collect_sorted(warehouse.read(HISTORY), "cell_id", "market")
        == [("CELL1", "North")] * 19
    )
    assert collect_sorted(warehouse.read(QUARANTINE), "cell_id") == [("CELL1",)]
