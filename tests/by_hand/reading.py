"""Reference parsers for cell values and for delimited, XLSX and XML files."""

import io
import json
import math
import re
import zipfile
from collections import defaultdict
from xml.etree import ElementTree

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
NULL_TOKENS = ["NaN", "nan", "NA", "N/A", "NULL", "null", "#N/A"]


def value(cell, words=NULL_TOKENS):
    return None if cell is None or cell in words or not cell.strip(WHITESPACE) else cell


def number(cell):
    text = (cell or "").strip(WHITESPACE)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def is_digits(cell):
    return bool(re.fullmatch("[+-]?[0-9]+", cell.strip(WHITESPACE)))


def integer(cell):
    if number(cell) is None:
        return None
    parsed = int(cell.strip(WHITESPACE)) if is_digits(cell) else int(number(cell))
    return parsed if -(2**63) <= parsed < 2**63 else None


def joined(values):
    return None if values is None else ",".join(v for v in values if v is not None)


def decode(payload, encodings):
    for encoding in [*filter(None, encodings or []), "utf-8"] if payload else []:
        try:
            return encoding, payload.decode(encoding).removeprefix("\ufeff")
        except (LookupError, UnicodeDecodeError):
            pass
    return None, None


def parse_delimited(text, separator=",", quote='"'):
    """Parse text into rows of cells character by character; return None on an unclosed quote."""
    rows = []
    row = [""]
    state = "start"
    line_start = 0
    for pos, char in enumerate(text):
        if state == "quoted":
            state = "closed" if char == quote else state
            row[-1] += "" if char == quote else char
        elif char == quote and state in ("start", "closed"):
            row[-1] += quote if state == "closed" else ""
            state = "quoted"
        elif char == separator:
            row, state = [*row, ""], "start"
        elif char == "\n":
            rows += [row] if text[line_start:pos] not in ("", "\r") else []
            row, state, line_start = [""], "start", pos + 1
        elif text[pos : pos + 2] != "\r\n":
            row[-1] += char
            state = "plain"
    return None if state == "quoted" else rows + ([row] if text[line_start:] else [])


def parse_workbook(payload):
    """Return each sheet's header and non-empty rows, or None if the workbook is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    except (zipfile.BadZipFile, ElementTree.ParseError):
        return None
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    grids = []
    for sheet in parts["xl/workbook.xml"].iterfind(".//{*}sheet"):
        (rel_id,) = (text for key, text in sheet.items() if key.endswith("}id"))
        rows = defaultdict(dict, {1: {}})
        for cell in parts["xl/" + targets[rel_id].removeprefix("/xl/")].iterfind(
            ".//{*}c"
        ):
            text = "".join(cell.itertext())
            if text := shared_strings[int(text)] if cell.get("t") == "s" else text:
                rows[int(cell.get("r")[1:])][ord(cell.get("r")[0]) - ord("A")] = text
        grid = [
            row
            for i, row in sorted(rows.items())
            if i == 1 or any(map(value, row.values()))
        ]
        grids.append(
            [[row.get(col) for col in range(max(row, default=-1) + 1)] for row in grid]
        )
    return grids


def xml_records(payload, root_tag, row_tag):
    try:
        root = ElementTree.fromstring(payload)
    except ElementTree.ParseError:
        return None
    return root.findall(row_tag) if root.tag == root_tag else []


def xml_cell(element, path, sep=", "):
    texts = (
        [element.get("id")]
        if path == "@id"
        else [e.text for e in element.findall(path)]
    )
    return value(
        sep.join(filter(None, ((t or "").strip(WHITESPACE) for t in texts))),
        NULL_TOKENS[:2],
    )


def xml_value(element):
    """Convert an XML element to its JSON equivalent: a string, a dict or None."""
    text = "".join(
        [element.text or "", *(child.tail or "" for child in element)]
    ).strip(WHITESPACE)
    members = {f"@{name}": attr_value for name, attr_value in element.items()}
    for child in element:
        tag_values = [xml_value(sibling) for sibling in element.findall(child.tag)]
        members[child.tag] = tag_values if len(tag_values) > 1 else tag_values[0]
    return members | ({"#text": text} if text else {}) if members else text or None


def compact_json(tree):
    return tree and json.dumps(tree, ensure_ascii=False, separators=(",", ":"))


def service_rows(payload):
    dealers = xml_records(payload, "network", "dealer")
    return dealers and [
        [
            xml_cell(dealer, "@id"),
            xml_cell(service, "code"),
            xml_cell(service, "title"),
            dealer_no,
        ]
        for dealer_no, dealer in enumerate(dealers, 1)
        for service in dealer.findall("services/service")
    ]
