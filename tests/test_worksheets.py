"""Tests for the worksheet data source. All workbooks, valid or corrupt, are synthetic."""

import tracemalloc

import pytest
from pyspark.sql import DataFrameWriter

from feedmill.plans.scans_in_place import scan_worksheet_cells
from feedmill.sinks.outputs import find_latest_outputs
from feedmill.sources import worksheets
from feedmill.sources.worksheets import WorksheetSource, read_worksheets
from tests import made_up

ROW_XML_TEMPLATE = "<row><c><v>{}</v></c></row>"


@pytest.fixture
def folder(tmp_path):
    """Create a directory with a six-sheet workbook, one with a corrupt second sheet, and non-workbook files."""
    (tmp_path / "in/_dark").mkdir(parents=True)
    sheets = ([["head"], ["N/A"], [None, f"tab {sheet_no}"]] for sheet_no in range(6))
    corrupt_parts = made_up.build_workbook_parts(
        [ROW_XML_TEMPLATE.format(1) * 2, ROW_XML_TEMPLATE.format(2) * 2 + "<row>"]
    )
    files = {
        "_dark/six.xlsx": made_up.build_workbook(*sheets),
        "broken.xlsx": made_up.build_zip(corrupt_parts),
    }
    for name, payload in (files | {"empty.xlsx": b"", "other.csv": b"a"}).items():
        (tmp_path / "in" / name).write_bytes(payload)
    return str(tmp_path / "in")


def test_reads_all_sheets_and_quarantines_entire_corrupt_workbook(
    spark, folder, tmp_path
):
    cells_df = scan_worksheet_cells(spark, folder, out_dir=str(tmp_path / "out"))
    assert sorted(cells_df.collect()) == [
        ("_dark/six.xlsx", n, 1, 1, f"tab {n}") for n in range(6)
    ]
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/out/run-000001/scan/outcome=set_aside"
    )
    assert sorted(row.file_name for row in quarantined_df.collect()) == [
        "broken.xlsx",
        "empty.xlsx",
    ]


def test_reads_only_selected_sheets(spark, folder):
    rows_df = read_worksheets(spark, folder, tabs=[0, 5])
    assert {row.file_name for row in rows_df.filter("fault IS NOT NULL").collect()} == {
        "empty.xlsx"
    }
    partitions_df = rows_df.selectExpr("spark_partition_id()", "sheet_no").distinct()
    assert sorted(partitions_df.collect()) == [(0, 0), (1, 5)]


@pytest.mark.parametrize(
    ("test", "tabs"), [("= 5", [5]), ("IN (4, 2)", [2, 4]), ("< 2", [0, 1])]
)
def test_sheet_filter_is_pushed_down(spark, folder, test, tabs):
    session = spark.newSession()
    session.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    rows_df = read_worksheets(session, folder).filter(f"sheet_no {test} AND row_no = 1")
    partitions_df = rows_df.selectExpr("spark_partition_id()", "sheet_no").distinct()
    assert sorted(partitions_df.collect()) == list(enumerate(tabs))


def test_chunked_reads_bound_task_memory(tmp_path, monkeypatch):
    monkeypatch.setattr(worksheets, "CHUNK_BYTES", 2**16)
    parts = made_up.build_workbook_parts([ROW_XML_TEMPLATE.format("7" * 200) * 50_000])
    (tmp_path / "large.xlsx").write_bytes(made_up.build_zip(parts))
    source = WorksheetSource({"path": str(tmp_path), "tabs": "[0]"})
    reader = source.reader(source.schema())
    tracemalloc.start()
    row_count = sum(len(batch) for batch in reader.read(*reader.partitions()))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert row_count == 50_000 and peak_bytes < 2**20


def test_cells_are_written_without_being_sorted_by_outcome(
    spark, folder, tmp_path, monkeypatch
):
    partitioned_row_counts = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, *columns):
        partitioned_row_counts.append(writer._df.count())
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    assert (
        scan_worksheet_cells(spark, folder, out_dir=str(tmp_path / "out")).count() == 6
    )
    assert partitioned_row_counts == [2]
    assert list(find_latest_outputs(spark, str(tmp_path / "out"))) == ["scan"]
