"""Parse landed files into sheets, rows and cells according to their market's layout.

All formats are parsed in a single pass, and each file is handled by one task. The input has one
row per file, with `payload`, `primary_model`, `feed_no` and the market's `field_sep`, `quote_mark`
and `encodings` (optional if all text is UTF-8). All other columns are passed through.
"""

import json
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedmill.functions import cells
from feedmill.functions.sql import (
    Sql,
    any_of,
    case_when,
    columns,
    evaluate_once,
    is_in,
    literal,
)
from feedmill.sources import binary, text
from feedmill.sources.readers import apply_custom_readers
from feedmill.spec import (
    Field,
    Format,
    Layout,
    IndexedSheet,
    CustomReader,
    iter_leaf_fields,
    index_sheets,
)

CHUNK_ROWS = 4096

TEXT_FORMATS = (Format.DELIMITED, Format.FIXED_WIDTH)

# Error message reported for an unreadable file, by format.
CORRUPT_FILE_MESSAGES = {
    Format.DELIMITED: "no encoding fits, or the text ends inside quotes",
    Format.FIXED_WIDTH: "no encoding fits",
    Format.WORKBOOK: "not a well-formed workbook",
    Format.XML: "not well-formed XML",
}


def read_sheets(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return one row per sheet in each file's layout, or a single row if the file has no layout.

    Adds `sheet_id`, `sheet_no`, `model`, `required_width`, `header`, `data_rows` and:

    * `shape`: `unreadable`, `absent`, `empty`, `narrow` or `ok`;
    * `fault`: the reason the whole file must be quarantined, or null.
    """
    return (
        _read_sheet_chunks(files, index_sheets(layouts))
        .filter("first_row = 0")
        .drop("grid")
    )


def read_rows(
    files: DataFrame, layouts: Sequence[Layout], **sheet_exprs: Sql
) -> DataFrame:
    """Return every row of each sheet, along with the columns from `read_sheets`. Adds:

    * `row_no`: starts at 1 for data rows. Every sheet has a header row 0, even if it is empty or
      unreadable, so that it can be reported;
    * `cells`: the raw cells, and `values`: the same cells with missing values set to null. A
      fixed-width line remains a single unmodified cell, from which its fields are sliced later;
    * `is_record`: true for data rows, unless the file has a `fault` or the sheet is `narrow`;
    * the `sheet_exprs` columns, which are computed once from the header rather than per row.
    """
    indexed_sheets = index_sheets(layouts)
    chunks = _read_sheet_chunks(files, indexed_sheets).select(
        "*", *columns(**sheet_exprs)
    )
    return with_cells(explode_rows(chunks), {sheet.format for sheet in indexed_sheets})


def read_feed_rows(
    files: DataFrame, formats: Collection[Format], **sheet_exprs: Sql
) -> DataFrame:
    """Like `read_rows`, but take each file's reader settings from its `feed` column.

    `feed` holds a `format` (one of `formats`), the `request` for `binary.unpack_files`, and
    `sheets`. Each sheet has at least `slot`, `sheet_no` and `required_width`, and its fields are
    expanded into columns.
    """
    chunks = explode_sheets(_open_files(files, formats), formats).select(
        "*", *columns(**sheet_exprs)
    )
    return with_cells(explode_rows(chunks), formats)


def with_cells(rows: DataFrame, formats: Collection[Format]) -> DataFrame:
    """Replace the `row` column with `cells`, `values` and `is_record` (see `read_rows`)."""
    rows = rows.selectExpr(
        "* EXCEPT (row)", f"{_split_row_expr('row', formats)} AS cells"
    )
    values = case_when(
        [
            (_is_format(Format.XML), _normalise_cells_expr(cells.XML_NULL_VALUES)),
            (is_in("format", [Format.FIXED_WIDTH, Format.CUSTOM]), "cells"),
        ],
        otherwise=_normalise_cells_expr(cells.NULL_VALUES),
    )
    return rows.selectExpr(
        "* EXCEPT (format)",
        f"{values} AS values",
        "fault IS NULL AND shape = 'ok' AND row_no > 0 AS is_record",
    )


def explode_rows(sheets: DataFrame) -> DataFrame:
    """Explode each `grid` into one `row` per element, with `row_no` starting at `first_row`.

    A file must be opened by a single task, so its rows are rebalanced in chunks. This lets a very
    large file be split, validated and written with the same parallelism as many small files.
    """
    chunk_starts = f"sequence(1, greatest(size(grid), 1), {CHUNK_ROWS})"
    chunks_expr = f"transform({chunk_starts}, at -> slice(grid, at, {CHUNK_ROWS}))"
    chunks = sheets.selectExpr(
        "* EXCEPT (grid)", f"posexplode_outer({chunks_expr}) AS (part, chunk)"
    )
    rows = chunks.hint(
        "rebalance", "file_id", "sheet_no", "first_row", "part"
    ).selectExpr("* EXCEPT (chunk)", "posexplode_outer(chunk) AS (at, row)")
    row_no = f"first_row + part * {CHUNK_ROWS}L + coalesce(at, 0) AS row_no"
    return rows.selectExpr("* EXCEPT (first_row, part, at)", row_no)


def filter_by_format(
    files: DataFrame, layouts: Sequence[Layout], formats: Sequence[Format]
) -> DataFrame:
    """Return the files whose layout expects them in one of `formats`."""
    return files.filter(
        expects_any_sheet(s for s in index_sheets(layouts) if s.format in formats)
    )


def expects_any_sheet(placed: Iterable[IndexedSheet]) -> Sql:
    """Build a predicate matching files that are expected to contain any of the given sheets."""
    return any_of(dict.fromkeys(map(_expects_sheet, placed)))


def get_xml_cells(placed: IndexedSheet) -> list[tuple[str, str | None]]:
    """Return the distinct `xml_cell` pairs that make up a row of an XML sheet."""
    source_fields = (
        field for field in iter_leaf_fields(placed.sheet.fields) if not field.constant
    )
    return list(dict.fromkeys(map(xml_cell, source_fields)))


def xml_cell(field: Field) -> tuple[str, str | None]:
    """Return a field's path and joiner. Raw elements have no joiner, as their text isn't joined."""
    is_subtree = field.raw and not {"@", "#"} & set(field.origin)
    return field.origin, None if is_subtree else field.joiner


def with_feed(files: DataFrame, placed: Sequence[IndexedSheet]) -> DataFrame:
    """Add the `feed` column (see `read_feed_rows`), null for files matching no sheet in `placed`.

    A file with several readers gets one row per reader, each holding that reader's sheets.
    """
    return _with_feed_reader_overrides(files, placed).select(
        "*", *columns(feed=_feed_settings_expr(placed))
    )


def _read_sheet_chunks(files: DataFrame, placed: Sequence[IndexedSheet]) -> DataFrame:
    """Return the `read_sheets` columns per chunk, plus a `grid` of rows starting at `first_row`."""
    formats = {s.format for s in placed}
    readers = {s.sheet.reader for s in placed} - {None}
    return explode_sheets(
        _open_files(with_feed(files, placed), formats, readers), formats
    )


def explode_sheets(chunks: DataFrame, formats: Collection[Format]) -> DataFrame:
    """Explode each file chunk into one row per sheet it belongs to, and add sheet metadata."""
    chunk_sheets = "IF(asked IS NULL, feed.sheets, slice(feed.sheets, asked + 1, 1))"
    sheets = chunks.selectExpr(
        "*", f"{_fault_expr(formats)} AS fault", f"inline_outer({chunk_sheets})"
    )
    row_count = "get(sizes, slot)"
    header = f"coalesce({_split_row_expr('head', formats)}, array())"
    sheets_with_counts = sheets.selectExpr(
        "*",
        f"IF({row_count} IS NULL, NULL, {header}) AS header",
        f"IF({row_count} IS NULL, NULL, greatest({row_count} - 1, 0L)) AS data_rows",
    )
    has_header = is_in("format", [Format.DELIMITED, Format.WORKBOOK])
    shape = case_when(
        [
            ("sizes IS NULL", "'unreadable'"),
            ("data_rows IS NULL", "'absent'"),
            ("data_rows = 0", "'empty'"),
            (f"{has_header} AND size(header) < required_width", "'narrow'"),
        ],
        otherwise="'ok'",
    )
    drop_cols = "payload, feed, sizes, asked, head, slot"
    return sheets_with_counts.selectExpr(f"* EXCEPT ({drop_cols})", f"{shape} AS shape")


def _open_files(
    files: DataFrame,
    formats: Collection[Format],
    readers: Collection[CustomReader] = (),
) -> DataFrame:
    """Parse files and add the chunk fields (see `binary.unpack_files`), with `rows` renamed to
    `grid`. A text file is a single chunk in which each line is still one unsplit cell.
    """
    files = files.select("*", "feed.format")
    if Format.DELIMITED in formats:
        files = text.with_dialect(files)
    content = text.decode_utf8()
    text_formats = [fmt for fmt in TEXT_FORMATS if fmt in formats]
    if text_formats and "encodings" in files.columns:
        binary.limit_arrow_batch_size(files.sparkSession)
        files = files.select("*", text.transcode_payload(is_in("format", text_formats)))
        content = text.decode_text()
    split_exprs = {
        Format.DELIMITED: text.records(content),
        Format.FIXED_WIDTH: text.split_lines(content),
    }
    lines = case_when(
        ((_is_format(fmt), split_exprs[fmt]) for fmt in text_formats),
        "CAST(NULL AS ARRAY<STRING>)",
    )
    fields = {
        "sizes": "IF(lines IS NULL, NULL, array(bigint(size(lines))))",
        "asked": "int(NULL)",
        "head": "nullif(slice(lines, 1, 1), array())",
        "first_row": "0L",
        "rows": "transform(lines, line -> array(line))",
    }
    is_custom = _is_format(Format.CUSTOM)
    if readers:
        files = apply_custom_readers(
            readers, files, f"IF({is_custom}, feed.request, NULL)"
        )
        fields = {
            field: f"coalesce(reader_chunk.{field}, {fallback})"
            for field, fallback in fields.items()
        }
    if Format.WORKBOOK in formats or Format.XML in formats:
        files = binary.unpack_files(files, f"IF({is_custom}, '', feed.request)")
        fields = {
            field: f"coalesce(chunk.{field}, {fallback})"
            for field, fallback in fields.items()
        }
    with_lines = files.select("*", *columns(lines=evaluate_once(lines)))
    chunks = with_lines.select("*", *columns(**fields)).withColumnRenamed(
        "rows", "grid"
    )
    return chunks.drop("transcoded", "chunk", "reader_chunk", "lines")


def _with_feed_reader_overrides(
    files: DataFrame, placed: Sequence[IndexedSheet]
) -> DataFrame:
    """Override market-level reader settings with feed-level ones."""
    for setting in sorted(
        {setting for sheet in placed for setting in sheet.feed.reader}
    ):
        overriding_sheets = (sheet for sheet in placed if setting in sheet.feed.reader)
        branches = (
            (_expects_sheet(sheet), literal(sheet.feed.reader[setting]))
            for sheet in overriding_sheets
        )
        files = files.withColumn(setting, expr(case_when(branches, otherwise=setting)))
    return files


def _feed_settings_expr(placed: Sequence[IndexedSheet]) -> Sql:
    """Map each file to a literal of its feed settings, or null if its market has no such feed."""
    feeds = {}
    for s in placed:
        feeds.setdefault(_expects_sheet(s), {}).setdefault(s.sheet.reader, []).append(s)
    settings = {
        condition: [*map(_build_feed_settings, by_reader.values())]
        for condition, by_reader in feeds.items()
    }
    if all(len(configs) == 1 for configs in settings.values()):
        return case_when(
            (condition, literal(config)) for condition, (config,) in settings.items()
        )
    return f"explode_outer({case_when((condition, literal(configs)) for condition, configs in settings.items())})"


def _build_feed_settings(sheets: Sequence[IndexedSheet]) -> dict:
    return {
        "format": sheets[0].format,
        "request": _build_unpack_request(sheets),
        "sheets": [
            {
                "sheet_id": s.sheet_id,
                "slot": s.slot,
                "sheet_no": s.sheet.tab,
                "model": s.sheet.model,
                "required_width": s.sheet.required_width,
            }
            for s in sheets
        ],
    }


def _build_unpack_request(sheets: Sequence[IndexedSheet]) -> str:
    """Build the JSON request for `binary.unpack_files` or a custom reader. Return an empty string
    if Spark can parse the file natively."""
    match sheets[0].format:
        case Format.WORKBOOK:
            return json.dumps({"tabs": [s.slot for s in sheets]})
        case Format.CUSTOM:
            tabs = [s.sheet.tab for s in sheets]
            return json.dumps(
                {"parser_type": sheets[0].sheet.reader.parser_type, "tabs": tabs}
            )
        case Format.XML:
            paths = [{"path": s.sheet.path, "cells": get_xml_cells(s)} for s in sheets]
            return json.dumps({"paths": paths})
        case _:
            return ""


def _expects_sheet(placed: IndexedSheet) -> Sql:
    matches_layout = f"primary_model = {literal(placed.layout.name)}"
    return (
        f"({matches_layout} AND feed_no = {placed.feed_no})"
        if placed.layout.is_set
        else matches_layout
    )


def _is_format(file_format: Format) -> Sql:
    return f"format = {literal(file_format)}"


def _split_row_expr(row: Sql, formats: Collection[Format]) -> Sql:
    if Format.DELIMITED not in formats:
        return row
    return f"IF({_is_format(Format.DELIMITED)}, {text.split_cells(f'get({row}, 0)')}, {row})"


def _normalise_cells_expr(null_values: Sequence[str]) -> Sql:
    return f"transform(cells, cell -> {cells.text('cell', null_values)})"


def _fault_expr(formats: Collection[Format]) -> Sql:
    reasons = {
        fmt: literal(reason) for fmt, reason in CORRUPT_FILE_MESSAGES.items()
    } | {Format.CUSTOM: "error"}
    corrupt_reason = case_when(
        (_is_format(fmt), reasons[fmt]) for fmt in sorted(formats)
    )
    checks = [
        ("feed IS NULL", "'the market has no layout for this file'"),
        ("length(payload) = 0", "'no bytes'"),
        ("sizes IS NULL", corrupt_reason),
    ]
    if Format.WORKBOOK in formats:
        is_workbook = _is_format(Format.WORKBOOK)
        slots = "feed.sheets.slot"
        checks += [
            (
                f"{is_workbook} AND size(sizes) <= array_max({slots})",
                "'a sheet is absent'",
            ),
            (
                f"{is_workbook} AND array_min({slots}) = 0 AND get(sizes, 0) < 2",
                "'no data rows'",
            ),
        ]
    return case_when(checks)
