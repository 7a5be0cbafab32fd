"""Serialize WARC 1.1 (ISO 28500) records and read WARC files into a DataFrame."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import DataFrame

from feedmill.llm.batches import flat_map_rows
from feedmill.llm.storage import repartition_by_file, open_unzipped, read_up_to

_RECORD_SCHEMA = """path STRING, record_type STRING, record_id STRING, url STRING, date STRING,
    refers_to STRING, payload_digest STRING, headers MAP<STRING, STRING>, http_headers STRING,
    payload BINARY"""

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_SHA1_BASE32 = re.compile(r"sha1:[A-Z2-7]{32}")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its headers (including the blank line) and raw payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = match.end() if (match := _END_OF_HEADERS.search(block)) else len(block)
    return block[:end], block[end:]


def gzip_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so readers can seek directly to it."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = (
        f"{field}: {value.replace('\r', '%0D')}\r\n"
        for field, value in all_headers.items()
    )
    header_bytes = f"WARC/1.1\r\n{''.join(lines)}\r\n".encode()
    return gzip.compress(header_bytes + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def read_warc(files: DataFrame) -> DataFrame:
    """Read the plain or gzipped WARC files listed in the `path` column, one row per record.

    `headers` maps all lowercased field names to their values; common fields also get their own
    columns. HTTP response blocks are split into `http_headers` and `payload`. Each file is streamed
    by a single task, which fails on a truncated record or SHA-1 block digest mismatch. Null and
    duplicate paths are skipped and other columns are ignored. Empty input produces empty output.
    """

    def read_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            with open_unzipped(row["path"]) as stream:
                for headers, block in _parse_records(stream, row["path"]):
                    yield row | _describe(headers, block)

    return flat_map_rows(repartition_by_file(files), read_partition, _RECORD_SCHEMA)


def _parse_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{path}: no record starts at byte {stream.tell() - len(line)}"
            )
        headers, field = {}, ""
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t" and field:
                headers[field] += " " + line.strip()
            else:
                field, _, value = line.partition(":")
                headers[field := field.lower()] = value.strip()
        block = read_up_to(stream, length := int(headers["content-length"]))
        expected_digest = headers.get("warc-block-digest", "")
        if len(block) < length or (
            _SHA1_BASE32.fullmatch(expected_digest) and expected_digest != digest(block)
        ):
            raise ValueError(
                f"{path}: record {headers.get('warc-record-id')} is damaged"
            )
        yield headers, block


def _describe(headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = split_http(block) if is_http else (b"", block)
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": headers.get("warc-payload-digest"),
        "headers": headers,
        "http_headers": http_headers.decode("latin-1"),
        "payload": payload,
    }
