"""Scan files directly from storage with Spark data sources instead of as binary payloads.

A `listing` has the `match_files` columns plus each file's `path`, as reported by
`_metadata.file_path` (null for an empty file). The returned rows and the output table match those
of the corresponding job in `scans`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedmill import layouts
from feedmill.functions import cells
from feedmill.functions.sql import columns
from feedmill.operators.lookup import join_lookup, union_all
from feedmill.plans import scans
from feedmill.sinks.folders import scratch
from feedmill.sinks.outputs import RunOutputs
from feedmill.sources.in_place import read_rows_in_place
from feedmill.sources.locations import Location
from feedmill.sources.native_xml import read_xml_records
from feedmill.sources.worksheets import read_worksheets
from feedmill.spec import Feed, Format, Layout, Sheet, index_sheets


def scan_delimited_cells(
    listing: DataFrame, location: Location, out_dir: str | None = None
) -> DataFrame:
    """Read the cells of delimited feeds of any size."""
    with scratch(listing.sparkSession) as stage:
        rows = read_rows_in_place(
            _with_placeholder_payload(listing), scans.DELIMITED, stage, location
        )
        return scans.write_cells(rows, out_dir)


def scan_dealer_lines(
    listing: DataFrame, location: Location, out_dir: str | None = None
) -> DataFrame:
    """Parse the fields of fixed-width dealer lists of any size."""
    layout = replace(layouts.DEALER, feeds=(scans.DEALER_LINES,))
    with scratch(listing.sparkSession) as stage:
        rows = read_rows_in_place(
            _with_placeholder_payload(listing), [layout], stage, location
        )
        return scans.write_fields(rows, layout, out_dir)


def scan_xml_records(
    listing: DataFrame,
    location: Location,
    sheet: Sheet,
    streamed: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse the fields of an XML `sheet` without a Python worker; see `native_xml`."""
    layout = Layout(sheet.model, (Feed(Format.XML, (sheet,)),))
    with scratch(listing.sparkSession) as stage:
        rows = read_xml_records(
            listing, location, *index_sheets([layout]), stage, streamed
        )
        return scans.write_fields(rows, layout, out_dir)


def scan_worksheet_cells(
    spark: SparkSession,
    folder: str,
    tabs: list[int] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Read the cell values of the workbooks in `folder` by `file_name`, skipping header rows.

    The entire workbook is quarantined if any of the selected `tabs` is corrupt.
    """
    with scratch(spark) as stage:
        rows = stage(read_worksheets(spark, folder, tabs))
        corrupt_files = rows.select("file_name", "fault").dropna().distinct()
        valid_rows = join_lookup(rows, corrupt_files, ["file_name"], "left_anti")
        exploded = valid_rows.selectExpr("*", "posexplode(cells) AS (col_no, cell)")
        is_data_cell = f"row_no > 0 AND {cells.is_present('cell')}"
        output_columns = ("file_name", "sheet_no", "row_no", "col_no", "cell")
        data_cells = exploded.filter(is_data_cell).select(*output_columns, "fault")
        quarantined = union_all(
            [
                data_cells.limit(0),
                corrupt_files.select("*", *columns(outcome="'set_aside'")),
            ]
        )
        written = RunOutputs(spark, out_dir).write_split(
            "scan", "outcome", "read", data_cells, quarantined
        )
        return written.filter("outcome = 'read'").select(*output_columns)


def _with_placeholder_payload(listing: DataFrame) -> DataFrame:
    return listing.select("*", *columns(payload="IF(path IS NULL, X'', NULL)"))
