"""Reader for ARC files (versions 1 and 2), the web archive format that preceded WARC.

Each record is a header line followed by content of the declared length. A file starts with a
`filedesc:` record, whose content gives the version and therefore the fields of subsequent headers.
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from typing import BinaryIO

from feedmill.llm.storage import open_unzipped, read_up_to

# Header fields by version. Old crawlers left spaces in URLs and content types.
_HEADER_PREFIX = r"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}) (?P<content_type>.*?)"
_V2_FIELDS = r"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<file>\S+)"
_LENGTH = r"(?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    b"1": re.compile(f"{_HEADER_PREFIX} {_LENGTH}", re.ASCII),
    b"2": re.compile(f"{_HEADER_PREFIX} {_V2_FIELDS} {_LENGTH}", re.ASCII),
}
_MAX_LINE_BYTES = 2**24


@dataclass(frozen=True)
class ArcRecord:
    """A record, or a read error (`fault`), at byte offset `position` in the decompressed file."""

    position: int
    header: dict[str, str] = field(default_factory=dict)
    content: bytes = b""
    fault: str | None = None

    @property
    def describes_file(self) -> bool:
        return self.header.get("url", "").startswith("filedesc:")

    @property
    def timestamp(self) -> str:
        """The archive date as an ISO 8601 string in UTC."""
        return _iso_date(self.header["date"])


def read_arc_records(path: str) -> Iterator[ArcRecord]:
    """Yield records from an uncompressed or gzipped ARC file.

    Corrupt data is reported inline as a record with `fault` set. After a malformed header, parsing
    resumes at the next valid one. A truncated record or decompression error ends the read.
    """
    with open_unzipped(path) as stream:
        try:
            yield from _parse_records(stream)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield ArcRecord(stream.tell(), fault="broken compression")


def _parse_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    version, in_sync = None, True
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        position = stream.tell() - len(line)
        header = _parse_header(line, version)
        if header:
            record = ArcRecord(
                position, header, read_up_to(stream, int(header["length"]))
            )
            if len(record.content) < int(header["length"]):
                record = ArcRecord(
                    position, header, fault="shorter than its declared length"
                )
            elif record.describes_file:
                version = record.content.partition(b" ")[0]
            yield record
        elif in_sync:
            yield ArcRecord(position, fault="not a header line")
        in_sync = bool(header)


def _parse_header(line: bytes, version: bytes | None) -> dict[str, str] | None:
    text = line.decode(errors="replace")
    versions = (
        (b"2", b"1")
        if text.startswith("filedesc:")
        else {version} & _HEADER_PATTERNS.keys()
    )
    for candidate in versions:
        if (match := _HEADER_PATTERNS[candidate].fullmatch(text)) and _iso_date(
            match["date"]
        ):
            return match.groupdict()
    return None


def _iso_date(digits: str) -> str | None:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}").isoformat() + "Z"
    except ValueError:
        return None
