"""Tests for ARC-to-WARC conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from feedmill.llm.arc import read_arc_records
from feedmill.llm.conversion import convert_archives
from feedmill.llm.warc import read_warc, gzip_record
from tests.llm.support import create_df, with_conflicting_columns

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that resembles both ARC and WARC record headers.
HEADER_LIKE_CONTENT = b"\nhttp://fake.example/ 0.0.0.0 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n\xff\x00"


def build_arc_record(fields: str, content: bytes) -> bytes:
    return f"{fields} {len(content)}\n".encode() + content + b"\n"


ARC_V1_RECORDS = [
    build_arc_record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain", b"1 0 Example\nURL\n"
    ),
    build_arc_record(
        "http://a.example/late 192.0.2.1 19991104142103 text/html",
        HTTP_HEADERS + b"abc",
    ),
    build_arc_record(
        "http://a.example/a b 192.0.2.1 199611041421 text/html; charset=x",
        HTTP_HEADERS + HEADER_LIKE_CONTENT,
    ),
    build_arc_record(
        "dns:a.example 192.0.2.53 19961104142100 text/dns",
        b"a.example. 60 IN A 192.0.2.1",
    ),
    build_arc_record("ftp://a.example/file - 19961104142109 no-type", b"abc"),
]
ARC_V2_RECORDS = [
    build_arc_record(
        "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
        b"2 0 Ex\n",
    ),
    build_arc_record(
        "http://b.example/ 192.0.2.2 19970101000000 text/html 200 9f - 99 two",
        HTTP_HEADERS + b"abc",
    ),
    build_arc_record(
        "http://b.example/x 0.0.0.0 19970101000001 text/html 302 - /y 199 two.arc",
        HTTP_HEADERS,
    ),
]


def write_archive(directory: Path, name: str, records: list[bytes]) -> str:
    encode = gzip.compress if name.endswith(".gz") else bytes
    (directory / name).write_bytes(b"".join(map(encode, records)))
    return str(directory / name)


def create_paths_df(spark, *paths):
    return with_conflicting_columns(
        create_df(spark, "path STRING", zip(paths)), "position", "url"
    )


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(harsh_spark, tmp_path):
    v1_path = write_archive(tmp_path, "one.arc", ARC_V1_RECORDS)
    v2_path = write_archive(tmp_path, "two.arc.gz", ARC_V2_RECORDS)
    files_df = convert_archives(
        create_paths_df(harsh_spark, v1_path, v2_path, v1_path, None),
        str(tmp_path / "out"),
    )
    assert sorted(row[1:] for row in files_df.collect()) == [
        (v1_path, 5, 1, 0),
        (v2_path, 3, 0, 0),
    ]
    records = read_warc(files_df).collect()
    assert len({row.record_id for row in records}) == 8
    warcinfo_payloads = [
        row.payload for row in records if row.record_type == "warcinfo"
    ]
    assert sorted(payload[:3] for payload in warcinfo_payloads) == [b"1 0", b"2 0"]
    by_url = {row.url: row for row in records if row.url}
    assert {
        url: (row.record_type, row.date, row.payload) for url, row in by_url.items()
    } == {
        "http://a.example/late": ("revisit", "1999-11-04T14:21:03Z", b""),
        "http://a.example/a%20b": (
            "response",
            "1996-11-04T14:21:00Z",
            HEADER_LIKE_CONTENT,
        ),
        "dns:a.example": (
            "response",
            "1996-11-04T14:21:00Z",
            b"a.example. 60 IN A 192.0.2.1",
        ),
        "ftp://a.example/file": ("resource", "1996-11-04T14:21:09Z", b"abc"),
        "http://b.example/": ("response", "1997-01-01T00:00:00Z", b"abc"),
        "http://b.example/x": ("response", "1997-01-01T00:00:01Z", b""),
    }
    revisit = by_url["http://a.example/late"]
    original = by_url["http://b.example/"]
    sha1_of_abc = "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    assert revisit.payload_digest == original.payload_digest == sha1_of_abc
    assert (revisit.refers_to, revisit.http_headers) == (
        original.record_id,
        HTTP_HEADERS.decode(),
    )
    assert revisit.headers["warc-refers-to-date"] == original.date
    assert original.headers["warc-ip-address"] == "192.0.2.2"
    assert by_url["http://b.example/x"].headers["arc-location"] == "/y"


def test_conversion_is_deterministic_and_does_not_overwrite_output(spark, tmp_path):
    archives_df = create_paths_df(
        spark,
        write_archive(
            tmp_path, "joined.arc", ARC_V1_RECORDS + ARC_V2_RECORDS + ARC_V2_RECORDS
        ),
    )
    first, second = (
        convert_archives(archives_df, str(tmp_path / out_dir), 1).first()
        for out_dir in "ab"
    )
    assert (first.records, first.revisits) == (11, 2)
    assert Path(first.path).read_bytes() == Path(second.path).read_bytes()
    with pytest.raises(FileExistsError):
        convert_archives(archives_df, str(tmp_path / "a"))


def test_reports_corrupt_records_and_converts_valid_records(spark, tmp_path):
    invalid_date_record = build_arc_record(
        "http://a.example/ 0.0.0.0 19961304000000 text/html", b"one\ntwo"
    )
    large_record = build_arc_record(
        "http://a.example/ 0.0.0.0 19961104000000 text/html",
        HTTP_HEADERS + HEADER_LIKE_CONTENT * 50_000,
    )
    truncated_record = (
        b"http://a.example/cut 0.0.0.0 19961104000000 text/html 999999999999\nshort"
    )
    path = write_archive(
        tmp_path,
        "damaged.arc",
        [ARC_V1_RECORDS[0], invalid_date_record, large_record, truncated_record],
    )
    files_df = convert_archives(create_paths_df(spark, path), str(tmp_path / "out"))
    assert (
        read_warc(files_df).filter("record_type = 'response'").first().payload
        == HEADER_LIKE_CONTENT * 50_000
    )
    faults = (
        spark.read.parquet(str(tmp_path / "out/faults")).orderBy("position").collect()
    )
    assert [row.fault for row in faults] == [
        "not a header line",
        "shorter than its declared length",
    ]
    assert faults[0].position == len(ARC_V1_RECORDS[0])


def test_reports_faults_for_unknown_version_and_truncated_gzip(tmp_path):
    unknown_version_path = write_archive(
        tmp_path,
        "new.arc",
        [ARC_V1_RECORDS[0].replace(b"\n1 0", b"\n3 0"), ARC_V1_RECORDS[1]],
    )
    assert [record.fault for record in read_arc_records(unknown_version_path)] == [
        None,
        "not a header line",
    ]
    truncated_path = Path(write_archive(tmp_path, "cut.arc.gz", ARC_V1_RECORDS[:2]))
    truncated_path.write_bytes(truncated_path.read_bytes()[:-30])
    assert [record.fault for record in read_arc_records(str(truncated_path))] == [
        None,
        "broken compression",
    ]
    assert list(read_arc_records(write_archive(tmp_path, "empty.arc", []))) == []


def test_modified_warc_block_fails_digest_validation(spark, tmp_path):
    content = gzip.decompress(gzip_record({"WARC-Type": "resource"}, b"as sent"))
    (tmp_path / "a.warc").write_bytes(content.replace(b"as sent", b"changed"))
    with pytest.raises(PythonException, match="damaged"):
        read_warc(create_paths_df(spark, str(tmp_path / "a.warc"))).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        read_warc(
            convert_archives(create_paths_df(spark), str(tmp_path / "out"))
        ).collect()
        == []
    )
