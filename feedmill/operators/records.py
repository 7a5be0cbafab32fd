"""Validate and count rows from landed files using each sheet's field definitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feedmill.functions import cells
from feedmill.functions.sql import (
    Sql,
    array,
    case_when,
    columns,
    evaluate_once,
    literal,
    struct,
)
from feedmill.functions.subtrees import subtree_json
from feedmill.operators.mapping import CellSource
from feedmill.operators.reports import count_aggregates
from feedmill.operators.validation import first_failure, format_reject_message
from feedmill.sources.sheets import read_rows, xml_cell, get_xml_cells
from feedmill.spec import Field, Format, Layout, IndexedSheet, Span, index_sheets

IS_ACCEPTED = "is_record AND failure IS NULL"


def get_cell_source(indexed_sheet: IndexedSheet) -> CellSource:
    """Return the `CellSource` that maps a sheet's fields to cells in the `read_rows` output."""
    if reader := indexed_sheet.sheet.reader:
        return CellSource(_locate_cell, reader.missing_words)
    if indexed_sheet.format is not Format.XML:
        return CellSource(
            _locate_cell,
            is_normalised=indexed_sheet.format is not Format.FIXED_WIDTH,
            has_serial_dates=indexed_sheet.format is Format.WORKBOOK,
        )

    def locate_xml_cell(field: Field) -> Sql:
        path, separator = xml_cell(field)
        cell = f"get(values, {get_xml_cells(indexed_sheet).index((path, separator))})"
        return subtree_json(cell) if separator is None else cell

    return CellSource(locate_xml_cell, cells.XML_NULL_VALUES, is_normalised=True)


def _locate_cell(field: Field) -> Sql:
    match field.origin:
        case Span(start, length):
            return f"substring(get(values, 0), {start + 1}, {length})"
        case int(position):
            return f"get(values, {position})"
        case header_name:
            return (
                f"get(values, int(array_position(header, {literal(header_name)})) - 1)"
            )


def dispatch_by_sheet(
    sheets: Sequence[IndexedSheet], build_expr: Callable[[IndexedSheet], Sql]
) -> Sql:
    """Build a CASE expression that selects each sheet's expression by `sheet_id`."""
    return case_when(
        (f"sheet_id = {sheet.sheet_id}", build_expr(sheet)) for sheet in sheets
    )


def read_validated_rows(files_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Read files with `read_rows` and add the first validation `failure` of each rejected record."""
    return with_failure(read_rows(files_df, layouts), layouts)


def with_failure(df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    failure = dispatch_by_sheet(
        index_sheets(layouts),
        lambda s: first_failure(s.sheet.fields, get_cell_source(s)),
    )
    return df.select(
        "*", *columns(failure=evaluate_once(f"IF(is_record, {failure}, NULL)"))
    )


def build_reject_log(validated_df: DataFrame) -> DataFrame:
    """Return rejected records with their location, error message for the sender, and raw cells."""
    return validated_df.filter("failure IS NOT NULL").select(
        "file_id",
        "sheet_no",
        "row_no",
        "market_id",
        "model",
        "failure.field_name",
        *columns(message=format_reject_message("sheet_no", "row_no", "failure.reason")),
        "cells",
    )


def sheet_counts(sheets: Sequence[IndexedSheet]) -> Sql:
    """Build an aggregate over a file's rows with `model`, `total`, `passed` and `failed` per sheet."""

    def build_sheet_report(sheet: IndexedSheet) -> Sql:
        is_in_sheet = f"sheet_id = {sheet.sheet_id}"
        counts = count_aggregates(
            "failure IS NULL", is_counted=f"{is_in_sheet} AND is_record"
        )
        report = struct({"model": literal(sheet.sheet.model), **counts})
        return f"IF(bool_or({is_in_sheet}), {report}, NULL)"

    return f"array_compact({array(map(build_sheet_report, sheets))})"
