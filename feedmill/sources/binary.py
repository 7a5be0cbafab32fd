"""Binary file operations that Spark lacks: encoding detection, unzipping, and strict XML parsing.

These run on the executors, one file at a time, and return only raw text; cell values are
interpreted in Spark SQL. Unreadable files produce null.
"""

import io
import json
import posixpath
import re
import sys
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from string import ascii_uppercase
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from feedmill.functions.cells import NULL_VALUES, WHITESPACE
from feedmill.functions.sql import Sql, columns

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Row = list[str | None]
Grid = list[Row]
# An iterator of (is_header, row) pairs.
Worksheet = Iterator[tuple[bool, Row]]

_DECODED_ARROW_TYPE = pa.struct([("encoding", pa.string()), ("text", pa.string())])
_CHUNK_ARROW_TYPE = pa.struct(
    [
        ("sizes", pa.list_(pa.int64())),
        ("asked", pa.int32()),
        ("head", pa.list_(pa.string())),
        ("first_row", pa.int64()),
        ("rows", pa.list_(pa.list_(pa.string()))),
    ]
)
CHUNK_TYPE = from_arrow_type(_CHUNK_ARROW_TYPE)
# Soft limit: the row that crosses this size is the last one in its chunk.
CHUNK_BYTES = 4 * 2**20
# Cells take many times their raw size as Python objects, so small chunks are flushed early.
_OUTPUT_BATCH_BYTES = 2**18
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
READ_ERRORS = (
    ElementTree.ParseError,
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_MAX_COLUMNS = 16_384
_XML_PORTION = 2**18
_DECLARED_ENCODING = re.compile(rb"""<\?xml[^>]*encoding\s*=\s*["']([\w.-]+)""")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    By default a worker receives up to 10,000 files per batch. The setting is left on the session
    because Spark only reads it at query execution time.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES)


def decode_payload(payload: Column, encodings: Column) -> Column:
    """Return `struct<encoding, text>` using the first of `encodings` that decodes every byte."""

    @arrow_udf(from_arrow_type(_DECODED_ARROW_TYPE))
    def decode(payloads: pa.Array, choices: pa.Array) -> pa.Array:
        return _decode_all(payloads, choices)

    return decode(payload, encodings)


def misfits(payload: Column, encodings: Column) -> Column:
    """Return a bitmask with bit i set if encoding i cannot decode `payload`; 0 for null input."""

    @arrow_udf("bigint")
    def check_encodings(payloads: pa.Array, choices: pa.Array) -> pa.Array:
        failure_masks = [0] * len(payloads)
        for row in pc.indices_nonzero(payloads.is_valid()).to_pylist():
            payload, candidates = payloads[row].as_py(), choices[row].as_py()
            failure_masks[row] = sum(
                1 << i
                for i, encoding in enumerate(candidates)
                if not _decode(payload, [encoding])
            )
        return pa.array(failure_masks, pa.int64())

    return check_encodings(payload, encodings)


def unpack_files(files: DataFrame, request: Sql) -> DataFrame:
    """Explode each workbook or XML file into one row per sheet `chunk`, with a null `payload`.

    A small file can expand to far more text than fits in a Spark row, so its rows are emitted in
    size-bounded chunks. Each chunk holds the row counts of all the file's sheets (`sizes`), its
    sheet's index in the request (`asked`), that sheet's first row (`head`), and its own `rows`
    starting at `first_row`. Every requested sheet gets a chunk, with null `rows` if it is missing.

    `request` is JSON. Unreadable files and files with an empty request pass through unchanged.

    * `{"tabs": [0, 2]}`, or null for all tabs, reads an XLSX workbook. Trailing empty cells are
      trimmed, row 1 is always emitted even if absent, and later empty rows are skipped.
    * `{"paths": [{"path": record path, "cells": [[cell path, joiner], ...]}, ...]}` reads XML: an
      empty header row, then one row per element. A record path is a dot-separated element path from
      the root. A cell path is relative to the record, or to an ancestor if it starts with `^name`.
      It may end in `@attribute`, or in `#` for the element's position in the file. With a null
      joiner, the cell holds the flattened subtrees at that path (see `subtree_json`).
    """
    limit_arrow_batch_size(files.sparkSession)
    chunk_field = StructField("chunk", CHUNK_TYPE)
    requests_df = files.select("*", *columns(chunk=request))
    return requests_df.mapInArrow(
        _unpack_batches, StructType([*files.schema, chunk_field])
    )


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_indices, chunks, buffered_bytes = [], [], 0
        for file_index, request in enumerate(batch["chunk"].to_pylist()):
            for chunk, chunk_bytes in _read_file_chunks(
                batch["payload"][file_index], request
            ):
                if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                    yield _with_chunks(batch, file_indices, chunks)
                    file_indices, chunks, buffered_bytes = [], [], 0
                file_indices.append(file_index)
                chunks.append(chunk)
                buffered_bytes += chunk_bytes
        yield _with_chunks(batch, file_indices, chunks)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def _with_chunks(
    files: pa.RecordBatch, file_indices: list[int], chunks: list
) -> pa.RecordBatch:
    passthrough_indices = pa.array(
        [None if chunk else i for i, chunk in zip(file_indices, chunks)], pa.int64()
    )
    overrides = {
        "payload": files["payload"].take(passthrough_indices),
        "chunk": pa.array(chunks, _CHUNK_ARROW_TYPE),
    }
    names = files.schema.names
    return pa.record_batch(
        {
            n: overrides[n] if n in overrides else files[n].take(file_indices)
            for n in names
        }
    )


def _read_file_chunks(
    payload: pa.BinaryScalar, request: str | None
) -> Iterator[tuple[tuple | None, int]]:
    """Iterate over a file's (chunk, size) pairs. Shared strings are not copied until output."""
    options = json.loads(request or "{}")
    grids = _read(payload.as_py(), options) if options else None
    return (
        iter([(None, 0)]) if grids is None else chunk_grids(grids, options.get("tabs"))
    )


def chunk_grids(
    grids: list[Grid], tabs: list[int] | None = None
) -> Iterator[tuple[tuple, int]]:
    """Yield (chunk, size) pairs for the sheets selected by `tabs`, or for all sheets by default."""
    row_counts = [len(grid) for grid in grids]
    for request_index, sheet_index in enumerate(tabs or range(len(grids))):
        if sheet_index >= len(grids):
            yield (row_counts, request_index, None, 0, None), 0
            continue
        grid, start, chunk_bytes = grids[sheet_index], 0, 0
        for end, row in enumerate(grid, 1):
            chunk_bytes += estimate_row_bytes(row)
            if chunk_bytes >= CHUNK_BYTES or end == len(grid):
                yield (
                    row_counts,
                    request_index,
                    grid[0],
                    start,
                    grid[start:end],
                ), chunk_bytes
                start, chunk_bytes = end, 0


def estimate_row_bytes(row: Row) -> int:
    return 4 * (len(row) + 1) + sum(map(len, filter(None, row)))


def _read(payload: bytes | None, options: dict) -> list[Grid] | None:
    try:
        if "paths" in options:
            return _read_xml(payload or b"", options["paths"])
        return list(map(_worksheet_to_grid, open_workbook(io.BytesIO(payload or b""))))
    except READ_ERRORS:
        return None


def _decode_all(payloads: pa.Array, choices: pa.Array) -> pa.Array:
    """Decode the non-null payloads. Most files need no decoding and arrive as null. Thousands of
    nulls fit in a batch regardless of its byte limit, so they must use minimal memory.
    """
    decoded = [None] * len(payloads)
    for row in pc.indices_nonzero(payloads.is_valid()).to_pylist():
        decoded[row] = _decode(payloads[row].as_py(), choices[row].as_py())
    return pa.array(decoded, _DECODED_ARROW_TYPE)


def _decode(payload: bytes | None, encodings: list[str]) -> tuple[str, bytes] | None:
    for encoding in encodings if payload else ():
        try:
            return encoding, payload.decode(encoding).encode()
        except (LookupError, ValueError):
            continue
    return None


def open_workbook(file: IO[bytes]) -> list[Worksheet]:
    """Return the worksheets in tab order. Each is decompressed lazily as it is read."""
    archive = zipfile.ZipFile(file)

    def open_part(target: str) -> IO[bytes]:
        return archive.open(
            posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        )

    def read_worksheet(tab: Element) -> Worksheet:
        yield from _parse_worksheet(
            open_part(targets[_get_attribute(tab, "id")]), shared, namespace
        )

    workbook = ElementTree.parse(open_part("workbook.xml")).getroot()
    namespace = workbook.tag.removesuffix("workbook")
    targets, shared = {}, []
    for relationship in ElementTree.parse(
        open_part("_rels/workbook.xml.rels")
    ).getroot():
        targets[relationship.attrib["Id"]] = target = relationship.attrib["Target"]
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared = [
                _parse_string_item(item, namespace)
                for item in _iter_elements(open_part(target), f"{namespace}si")
            ]
    return list(
        map(read_worksheet, workbook.iterfind(f"{namespace}sheets/{namespace}sheet"))
    )


def _worksheet_to_grid(worksheet: Worksheet) -> Grid:
    grid: Grid = [[]]
    for is_header, cells in worksheet:
        if is_header:
            grid[0] = cells
        else:
            grid.append(cells)
    return grid


def _iter_elements(xml: IO[bytes], tag: str) -> Iterator[Element]:
    """Iterate over the elements matching `tag`. Small parts are parsed in one pass, because
    streaming is slower and leaves objects that only the cyclic garbage collector can free.
    """
    prefix = xml.read(_XML_PORTION)
    if len(prefix) < _XML_PORTION:
        return ElementTree.fromstring(prefix).iter(tag)
    xml.seek(0)
    return _stream_elements(xml, tag)


def _stream_elements(xml: IO[bytes], tag: str) -> Iterator[Element]:
    """Stream the elements matching `tag` without holding the whole tree in memory."""
    builder = ElementTree.TreeBuilder()
    document = parent = builder.start("document", {})
    for _, element in ElementTree.iterparse(
        xml, parser=ElementTree.XMLParser(target=builder)
    ):
        if element.tag == tag:
            yield element
            if element not in parent:
                parent = next(node for node in document.iter() if element in node)
            parent.remove(element)


def _parse_worksheet(xml: IO[bytes], shared: list[str], namespace: str) -> Worksheet:
    cell_tag = f"{namespace}c"
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    row_no = 0
    for row in _iter_elements(xml, f"{namespace}row"):
        row_no = int(row.get("r", row_no + 1))
        cells, column = [], -1
        for cell in row.findall(cell_tag):
            address = cell.get("r")
            column = _parse_column_index(address) if address else column + 1
            inline = cell.find(inline_tag)
            value = (
                cell.findtext(value_tag)
                if inline is None
                else _parse_string_item(inline, namespace)
            )
            if value := shared[int(value)] if value and cell.get("t") == "s" else value:
                cells += [None] * (column - len(cells))
                cells.append(value)
        if row_no == 1 or any(map(_has_value, cells)):
            yield row_no == 1, cells


def _has_value(cell: str | None) -> bool:
    return bool(cell and cell not in NULL_VALUES and cell.strip(WHITESPACE))


def _parse_string_item(item: Element, namespace: str) -> str:
    """Return the text of a plain or rich text string, excluding Japanese phonetic hints."""
    text = item.findtext(f"{namespace}t", "")
    for run in item.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return text


def _parse_column_index(address: str) -> int:
    """Return the zero-based column index of a cell address, e.g. 0 for `A7` and 26 for `AA7`."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ascii_uppercase.index(letter) + 1
    if number > _MAX_COLUMNS:
        raise ValueError(f"no worksheet has a cell {address}")
    return number - 1


def _get_attribute(element: Element, local_name: str) -> str:
    namespaced_values = (
        value for key, value in element.items() if key.endswith("}" + local_name)
    )
    return element.get(local_name) or next(namespaced_values, "")


def _read_xml(payload: bytes, paths: list[dict]) -> list[Grid]:
    sheets = [
        (spec["path"].split("."), spec["cells"], [[]], Counter()) for spec in paths
    ]
    levels = min(
        _count_splittable_levels(steps, cells) for steps, cells, _, _ in sheets
    )
    for document in _iter_xml_fragments(payload, levels):
        for element in document.iter():
            element.tag = element.tag.rpartition("}")[2]
        for steps, cells, grid, seen in sheets:
            grid += _extract_xml_records(document, steps, cells, seen)
    return [grid for _, _, grid, _ in sheets]


def _count_splittable_levels(steps: list[str], cells: list[list[str]]) -> int:
    """Count the leading ancestors, from the root, of which a record needs at most attributes."""
    ancestor_matches = (re.match(r"\^([^.]+)\.[^@]", path) for path, _ in cells)
    return min(
        [
            len(steps) - 1,
            *(steps.index(match[1]) for match in ancestor_matches if match),
        ]
    )


def _iter_xml_fragments(payload: bytes, levels: int) -> Iterator[Element]:
    """Parse incrementally and yield fragments of completed records, to avoid a full-file tree."""
    # Decode first: the XML parser does not support non-Unicode multi-byte encodings.
    encoding_match = _DECLARED_ENCODING.match(payload)
    text = payload.decode(encoding_match[1].decode()) if encoding_match else payload
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    for start in range(0, len(text), _XML_PORTION):
        if start:
            yield _detach_completed_children(document, levels)
        parser.feed(text[start : start + _XML_PORTION])
    parser.close()
    yield document


def _detach_completed_children(element: Element, levels: int) -> Element:
    """Move all but the last (possibly incomplete) child to a copy, recursing `levels` deep."""
    copy = Element(element.tag, element.attrib)
    copy.extend(element[:-1])
    del element[:-1]
    copy.extend(
        [
            _detach_completed_children(last_child, levels - 1)
            for last_child in element
            if levels
        ]
    )
    return copy


def _extract_xml_records(
    document: Element, steps: list[str], cells: list[list[str]], seen: Counter
) -> Grid:
    """Extract one row per record, tracking its ancestor chain as (element, position) pairs."""
    chains = [[(document, 0)]]
    for depth, step in enumerate(steps):
        matches = (
            (chain, child) for chain in chains for child in chain[-1][0].findall(step)
        )
        chains = [
            [*chain, (child, position)]
            for position, (chain, child) in enumerate(matches, seen[depth] + 1)
        ]
        seen[depth] += len(chains)
    cell_specs = []
    for path, joiner in cells:
        first, *rest = path.split(".")
        from_ancestor = first.startswith("^")
        depth = steps.index(first[1:]) + 1 if from_ancestor else -1
        cell_specs.append((depth, rest if from_ancestor else [first, *rest], joiner))
    return [
        [
            _extract_xml_cell(*chain[depth], path, joiner)
            for depth, path, joiner in cell_specs
        ]
        for chain in chains
    ]


def _extract_xml_cell(
    element: Element, position: int, path: list[str], joiner: str | None
) -> str:
    nodes = [element]
    for step in filter(None, path):
        if step == "#":
            return str(position)
        if step.startswith("@"):
            texts = [_get_attribute(node, step[1:]) for node in nodes]
            break
        nodes = [child for node in nodes for child in node.findall(step)]
    else:
        if joiner is None:
            return json.dumps(
                [entry for node in nodes for entry in _flatten_element(node)]
            )
        texts = ["".join(node.itertext()) for node in nodes]
    return joiner.join(filter(None, [text.strip(WHITESPACE) for text in texts]))


def _flatten_element(top: Element) -> Iterator[tuple[str, int, str | None]]:
    for element in top.iter():
        text = "".join(filter(None, [element.text, *(child.tail for child in element)]))
        yield element.tag, len(element.attrib) + len(element), text.strip(
            WHITESPACE
        ) or None
        yield from (
            ("@" + key.rpartition("}")[2], 0, value) for key, value in element.items()
        )
