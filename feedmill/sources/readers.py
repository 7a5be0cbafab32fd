"""Custom readers for user-defined file formats, selected by `parserType` in a parser config.

A reader only converts bytes into rows of strings. These go through the same validation, casting,
metadata and write steps as any other sheet. Built-in parsers and custom readers can share a file.
"""

import json
from collections.abc import Iterable, Sequence
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, udtf

from feedmill.functions.cells import NULL_VALUES
from feedmill.functions.sql import Sql, columns
from feedmill.sources.binary import CHUNK_TYPE, chunk_grids
from feedmill.spec import PARSER_TYPES, CustomReader, ReadSheet

_READER_REGISTRY: dict[str, CustomReader] = {}


def register_reader(
    parser_type: str, read: ReadSheet, null_values: Sequence[str] = NULL_VALUES
) -> CustomReader:
    """Register `read(payload, sheet_no)` for use by any config loaded after this call.

    The function runs on the executors and returns the header followed by the data rows of the
    sheet with that `index`. Each cell is a string or None. If it raises, the file is quarantined
    with the error as the reason.
    """
    if parser_type in PARSER_TYPES:
        raise ValueError(f"{parser_type} is a built-in parser type")
    _READER_REGISTRY[parser_type] = CustomReader(parser_type, read, tuple(null_values))
    return _READER_REGISTRY[parser_type]


def get_registered_readers() -> dict[str, CustomReader]:
    return dict(_READER_REGISTRY)


def apply_custom_readers(
    readers: Iterable[CustomReader], files: DataFrame, request: Sql
) -> DataFrame:
    """Lateral join each file to a UDTF that parses its payload and emits either one row per
    `reader_chunk` of its sheets (see `binary.unpack_files`) or the reader's `error`.

    `request` is JSON containing `parser_type` and `tabs`. Files with a null request pass through.
    """
    read_fn_by_type = {reader.parser_type: reader.read for reader in readers}

    def stringify_row(row: Iterable) -> list[str | None]:
        return [None if cell is None else str(cell) for cell in row]

    @udtf(
        returnType=f"reader_chunk {CHUNK_TYPE.simpleString()}, error STRING",
        useArrow=True,
    )
    class CustomReaderUDTF:
        def eval(self, payload: bytes | None, request: str | None):
            if request is None:
                yield None, None
                return
            parser_type, tabs = itemgetter("parser_type", "tabs")(json.loads(request))
            read = read_fn_by_type[parser_type]
            try:
                grids = [list(map(stringify_row, read(payload, tab))) for tab in tabs]
            # User code can raise anything. Fail only this file rather than the whole load.
            except Exception as error:
                yield None, f"the reader {parser_type} failed: {error!r:.200}"
            else:
                for chunk, _ in chunk_grids([grid or [[]] for grid in grids]):
                    yield chunk, None

    udtf_inputs = columns(
        _request=request, _bytes=f"IF({request} IS NULL, NULL, payload)"
    )
    chunks = CustomReaderUDTF(col("_bytes").outer(), col("_request").outer())
    unparsed_payload = "IF(reader_chunk.sizes IS NULL, payload, NULL) AS payload"
    parsed_files = files.select("*", *udtf_inputs).lateralJoin(chunks)
    return parsed_files.selectExpr(
        "* EXCEPT (_request, _bytes, payload)", unparsed_payload
    )
