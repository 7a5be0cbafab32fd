"""Builders for test input tables and files. All data, including corrupt data, is synthetic."""

import io
import json
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.sources.tables import SCHEMAS

START = datetime(2024, 3, 10, 1, 30)
DEALER_FEEDS = ["dealers.txt", "updates.csv", "services.xml"]
EXTENSIONS = {
    "person": "xlsx",
    "car": "xlsx",
    "automobile": "txt",
    "jpcar": "csv",
    "books": "xml",
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Missing columns are null; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        arrow_table = pa.Table.from_pylist(tables.get(table, []), schema)
        pq.write_table(arrow_table, folder / f"{table}.parquet")
    return str(folder)


def market(
    market_id: int, model: str, brand: str = "acme", country: str = "de", **settings
) -> dict:
    patterns = (
        DEALER_FEEDS
        if model == "dealer"
        else [rf"feed_.*\.{EXTENSIONS.get(model, 'dat')}"]
    )
    return {
        "market_id": market_id,
        "brand": brand,
        "country": country,
        "live_folder": f"{brand}/{country}/feeds/upload/",
        "dark_folder": f"{brand}/{country}/_darkfeeds/upload/",
        "primary_model": model,
        "feeds": [
            {"file_pattern": p, "is_optional": p == "services.xml" or None}
            for p in patterns
        ],
        "brands": [brand],
        "owner_name": brand,
    } | settings


def make_landed_file(
    file_id: int, name: str, content: str | bytes, minute: float | None = None
) -> dict:
    """Build a `feed_files` row for a file in the default market's live folder."""
    return {
        "file_id": file_id,
        "folder": "acme/de/feeds/upload/",
        "file_name": name,
        "landed_at": START + timedelta(minutes=file_id if minute is None else minute),
        "payload": content.encode() if isinstance(content, str) else content,
    }


def message(notice_id: int, key: object, *extra_records: object) -> dict:
    event_json = json.dumps(
        {"Records": [{"s3": {"object": {"key": key}}}, *extra_records]}
    )
    return {"notice_id": notice_id, "received_at": START, "event_json": event_json}


def build_zip(parts: dict[str, str]) -> bytes:
    payload = io.BytesIO()
    with zipfile.ZipFile(payload, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return payload.getvalue()


def build_workbook_parts(
    sheet_data: list[str], shared_strings: str = ""
) -> dict[str, str]:
    """Build the XML parts of an XLSX workbook, numbering worksheet files in reverse tab order."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet_ids = range(len(sheet_data), 0, -1)
    tabs = "".join(
        f'<sheet name="Tab{n}" sheetId="{n}" r:id="r{n}"/>' for n in sheet_ids
    )
    targets = {
        f"r{n}": ("worksheet", f"/xl/worksheets/sheet{n}.xml") for n in sheet_ids
    }
    targets["strings"] = ("sharedStrings", "sharedStrings.xml")
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    sheets = (
        f"<worksheet {xmlns}><sheetData>{rows}</sheetData></worksheet>"
        for rows in sheet_data
    )
    return {
        "xl/workbook.xml": f'<workbook {xmlns} xmlns:r="{rels_ns}"><sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "xl/sharedStrings.xml": f"<sst {xmlns}>{shared_strings}</sst>",
        **{f"xl/worksheets/sheet{n}.xml": sheet for n, sheet in zip(sheet_ids, sheets)},
    }


def build_workbook(*sheets: list[list[str | None]]) -> bytes:
    """Build an XLSX workbook with inline strings, omitting None cells and empty rows."""

    def render_cell(row_no: int, column: int, text: str) -> str:
        address = f"{chr(ord('A') + column)}{row_no}"
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    def render_row(row_no: int, texts: list[str | None]) -> str:
        cells = (
            render_cell(row_no, i, text)
            for i, text in enumerate(texts)
            if text is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>' if texts else ""

    sheet_data = [
        "".join(render_row(*numbered_row) for numbered_row in enumerate(sheet, 1))
        for sheet in sheets
    ]
    return build_zip(build_workbook_parts(sheet_data))
