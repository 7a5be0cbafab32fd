"""Convert legacy ARC archives to WARC, deduplicating payloads.

Archives are read twice, and their payloads are never shuffled. The first pass lists digests, which
Spark uses to select the original record for each payload. The second converts each ARC file to a
WARC file, writing the duplicates as revisit records.
"""

import hashlib
import ipaddress
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from feedmill.functions.sql import Sql, columns
from feedmill.llm.arc import ArcRecord, read_arc_records
from feedmill.llm.batches import flat_map_rows
from feedmill.llm.storage import (
    new_file,
    repartition_by_file,
    require_path_absent,
    workspace,
)
from feedmill.llm.warc import digest, split_http, gzip_record
from feedmill.operators.lookup import join_lookup, union_all

_CAPTURE_SCHEMA = """path STRING, position BIGINT, record_type STRING, record_id STRING, url STRING,
    date STRING, http_headers STRING, payload_digest STRING, payload_bytes BIGINT, fault STRING"""
_MANIFEST_SCHEMA = (
    "path STRING, source STRING, records BIGINT, revisits BIGINT, faults BIGINT"
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# ARC version 2 fields with no WARC equivalent, mapped to the extension headers that preserve them.
_EXTENSION_HEADERS = {
    "status": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}


def convert_archives(
    archives: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    priority: Sql = "date",
) -> DataFrame:
    """Convert each ARC file in the `path` column to a `.warc.gz` file in a new `output_dir`.

    File descriptions become `warcinfo` records, HTTP and DNS captures become `response`, and all
    others become `resource`. Record ids are derived from the capture's location and content, so
    retries write identical bytes. HTTP responses with identical payloads of at least
    `min_revisit_bytes` are deduplicated: the one with the lowest `priority` keeps its payload and
    the rest become `revisit` records. `priority` is a SQL expression over the output of
    `list_captures`; nulls sort last, and ties are broken by path and position.

    Return one `(path, source, records, revisits, faults)` row per file, also written to `manifest`.
    Corrupt records are skipped and listed in `faults`. Files are streamed, so only one record must
    fit in memory. Null and duplicate paths are skipped, other columns are ignored, and empty input
    produces no WARC files.
    """
    spark = archives.sparkSession
    require_path_absent(spark, output_dir)

    def convert_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for path, revisits in groupby(rows, itemgetter("path")):
            yield _convert_file(path, revisits, output_dir)

    with workspace(spark) as stage:
        paths = stage(archives.select("path").dropna().distinct())
        captures = stage(list_captures(paths))
        faults = captures.filter("fault IS NOT NULL").select(
            "path", "position", "url", "fault"
        )
        faults.write.parquet(f"{output_dir}/faults")
        # Sort each file's revisits by position, followed by a sentinel row with a null position.
        work_items = union_all(
            [_find_revisits(captures, min_revisit_bytes, priority), paths]
        )
        partitioned = work_items.repartition(max(paths.count(), 1), "path")
        ordered = partitioned.sortWithinPartitions(
            "path", work_items["position"].asc_nulls_last()
        )
        flat_map_rows(ordered, convert_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{output_dir}/manifest"
        )
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{output_dir}/manifest")


def list_captures(archives: DataFrame) -> DataFrame:
    """Return one metadata row (no payload) per record or `fault` in the ARC files in `path`."""

    def read_metadata(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            for record in read_arc_records(row["path"]):
                location = row | {
                    "position": record.position,
                    "url": record.header.get("url"),
                }
                if record.fault:
                    yield location | {"fault": record.fault}
                    continue
                headers, http_headers = _to_warc_headers(record, row["path"])
                yield location | {
                    "record_type": headers["WARC-Type"],
                    "record_id": headers["WARC-Record-ID"],
                    "url": headers.get("WARC-Target-URI"),
                    "date": headers["WARC-Date"],
                    "http_headers": http_headers.decode("latin-1"),
                    "payload_digest": headers.get("WARC-Payload-Digest"),
                    "payload_bytes": len(record.content) - len(http_headers),
                }

    return flat_map_rows(repartition_by_file(archives), read_metadata, _CAPTURE_SCHEMA)


def _find_revisits(captures: DataFrame, min_bytes: int, priority: Sql) -> DataFrame:
    """Return each revisit's `(path, position)` with its original's `(record_id, url, date)`."""
    rank = f"struct(({priority}) IS NULL, {priority}, path, position) AS rank"
    responses = captures.filter(f"http_headers <> '' AND payload_bytes >= {min_bytes}")
    keys = ["payload_digest", "payload_bytes"]
    aggregates = columns(
        original=f"min(struct({rank}, record_id, url, date))", copies="count(*)"
    )
    duplicates = responses.groupBy(*keys).agg(*aggregates).filter("copies > 1")
    originals = duplicates.select(
        *keys, "original.record_id", "original.url", "original.date"
    )
    locations = responses.selectExpr(*keys, "path", "position", "record_id AS own_id")
    revisits = join_lookup(locations, originals, keys, "inner").filter(
        "own_id <> record_id"
    )
    return revisits.drop(*keys, "own_id")


def _convert_file(source: str, revisits: Iterator[dict], output_dir: str) -> dict:
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    filename = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    counts = {"records": 0, "revisits": 0, "faults": 0}
    next_revisit = next(revisits)
    with new_file(f"{output_dir}/{filename}") as file:
        for record in read_arc_records(source):
            counts["faults" if record.fault else "records"] += 1
            if record.fault:
                continue
            (headers, http_headers), block = (
                _to_warc_headers(record, source),
                record.content,
            )
            if record.describes_file:
                headers["WARC-Filename"] = filename
            if record.position == next_revisit["position"]:
                headers, block = headers | _revisit_headers(next_revisit), http_headers
                counts["revisits"], next_revisit = counts["revisits"] + 1, next(
                    revisits
                )
            file.write(gzip_record(headers, block))
    return {"path": f"{output_dir}/{filename}", "source": source} | counts


def _to_warc_headers(record: ArcRecord, path: str) -> tuple[dict[str, str], bytes]:
    """Return an ARC record's WARC headers and raw HTTP response headers (empty if it has none)."""
    url = record.header["url"].replace(" ", "%20")
    scheme = url.partition(":")[0].lower()
    is_http = scheme in ("http", "https")
    http_headers, payload = (
        split_http(record.content) if is_http else (b"", record.content)
    )
    payload_digest = digest(payload)
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{path} {record.position} {url} {payload_digest}"
    )
    common_headers = {
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": record.timestamp,
    }
    if record.describes_file:
        return {
            "WARC-Type": "warcinfo",
            **common_headers,
            "Content-Type": "text/plain",
        }, b""
    declared_type = record.header["content_type"]
    content_type = declared_type if "/" in declared_type else "application/octet-stream"
    headers = {
        "WARC-Type": "response" if http_headers or scheme == "dns" else "resource",
        **common_headers,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": (
            "application/http; msgtype=response" if http_headers else content_type
        ),
    }
    if _is_ip_address(record.header["ip"]):
        headers["WARC-IP-Address"] = record.header["ip"]
    present = (key for key in _EXTENSION_HEADERS if record.header.get(key, "-") != "-")
    return (
        headers | {_EXTENSION_HEADERS[key]: record.header[key] for key in present},
        http_headers,
    )


def _revisit_headers(original: dict) -> dict[str, str]:
    return {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }


def _is_ip_address(text: str) -> bool:
    try:
        return not ipaddress.ip_address(text).is_unspecified
    except ValueError:
        return False
