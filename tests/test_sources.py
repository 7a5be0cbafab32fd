"""Tests for the file readers. All files, valid or corrupt, are synthetic."""

import csv
import io
import os
import random
from datetime import datetime

import pytest

from feedmill.operators.mapping import map_fields
from feedmill.operators.records import get_cell_source
from feedmill.sources import binary
from feedmill.sources.landing import read_landing
from feedmill.sources.sheets import read_rows
from feedmill.spec import Feed, Field, Format, Layout, Sheet, Span, index_sheets
from tests import made_up
from tests.by_hand.reading import parse_delimited
from tests.frames import collect_dicts, create_df

FILES_SCHEMA = """file_id BIGINT, payload BINARY, primary_model STRING, feed_no INT, field_sep STRING,
    quote_mark STRING, encodings ARRAY<STRING>"""


def make_layout(file_format, *fields, **sheet_options):
    return Layout("m", (Feed(file_format, (Sheet("m", fields, **sheet_options),)),))


def read_payload_rows(spark, layout, payloads, **settings):
    files = [
        {"file_id": n, "payload": payload, "primary_model": "m"} | settings
        for n, payload in enumerate(payloads)
    ]
    return read_rows(create_df(spark, FILES_SCHEMA, files), [layout])


def grids(spark, file_format, payloads, **settings):
    """Return each file's rows, including the header, or None for an unreadable file."""
    rows_by_file = [[] for _ in payloads]
    rows_df = read_payload_rows(spark, make_layout(file_format), payloads, **settings)
    for row in collect_dicts(
        rows_df.select("file_id", "row_no", "shape", "cells"), "file_id", "row_no"
    ):
        if row["shape"] == "unreadable":
            rows_by_file[row["file_id"]] = None
        elif row["cells"] is not None:
            rows_by_file[row["file_id"]].append(row["cells"])
    return rows_by_file


def records(spark, layout, payload):
    (indexed_sheet,) = index_sheets([layout])
    records_df = read_payload_rows(spark, layout, [payload]).filter("is_record")
    mapped_df = map_fields(
        records_df,
        indexed_sheet.sheet.fields,
        "row_no",
        source=get_cell_source(indexed_sheet),
    )
    return [tuple(row.values())[1:] for row in collect_dicts(mapped_df, "row_no")]


@pytest.mark.parametrize("marks", [',"', "\t'", "\\]", "^-", "EQ", "&[", " $", "🚗«"])
def test_delimited_parsing_matches_reference_parser_on_random_text(spark, marks):
    rng = random.Random(marks)
    alphabet = [*marks * 2, "a", "é", "\n", "\r\n", "\r", "\x00", " "]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 14))) for _ in range(400)]
    payloads = [text.encode() for text in texts]
    rows_by_file = grids(
        spark, Format.DELIMITED, payloads, field_sep=marks[0], quote_mark=marks[1]
    )
    assert dict(zip(texts, rows_by_file)) == {
        text: parse_delimited(text, *marks) for text in texts
    }


@pytest.mark.parametrize("marks", ['""', '\n"', ",\n", "\r\x00"])
def test_invalid_delimiter_or_quote_does_not_fail_job(spark, marks):
    payloads = [b'a,"b"\r\n""\n,"\x00']
    rows_by_file = grids(
        spark, Format.DELIMITED, payloads, field_sep=marks[0], quote_mark=marks[1]
    )
    assert len(rows_by_file) == 1


def test_csv_writer_output_round_trips(spark):
    rows = [
        ["h"],
        ['say "hi"', "a,b", "two\r\nlines", " ", "\\"],
        ["", ""],
        ['"\n,' * 100_000],
    ]
    rows += [["x"] * 50_000, *([str(n), "a,b"] for n in range(20_000))]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert grids(spark, Format.DELIMITED, [buffer.getvalue().encode("utf-8-sig")]) == [
        rows
    ]


def test_encodings_are_tried_in_order_with_strict_decoding(spark):
    # The UTF-8 bytes of the euro sign are also valid Shift_JIS, unlike those of the car emoji.
    payloads = [
        "カナ".encode("shift_jis"),
        "€".encode(),
        "🚗".encode(),
        b"\xff\xfd",
        b"",
    ]
    encodings = [None, "no-such-encoding", "hex", "us-ascii", "shift_jis"]
    rows_by_file = grids(spark, Format.DELIMITED, payloads, encodings=encodings)
    assert rows_by_file == [[["カナ"]], [["竄ｬ"]], [["🚗"]], None, None]


def test_fixed_width_counts_code_points_and_keeps_padding(spark):
    fields = [Field("a", source=Span(0, 3)), Field("b", source=Span(3, 3))]
    layout = make_layout(Format.FIXED_WIDTH, *fields)
    text = 'header\r\n🚗 ,"x surplus\r\n\r\n   y\nz'
    assert records(spark, layout, text.encode()) == [
        ("🚗 ,", '"x '),
        (None, "y"),
        ("z", None),
    ]


def test_reads_workbook_strings_numbers_and_sparse_cells(spark):
    shared_strings_xml = """<si><t>plain</t></si>
        <si><r><t>fat </t></r><r><t>run</t></r><rPh><t>hint</t></rPh></si>"""
    rows_xml = """<row r="2"><c r="B2" t="s"><v>1</v></c><c><f>1+1</f><v>2.50</v></c></row>
        <row><c r="A3" t="inlineStr"><is><t>N/A</t></is></c><c r="B3"/></row>
        <row r="9"><c r="AB9" t="s"><v>0</v></c></row>"""
    payload = made_up.build_zip(
        made_up.build_workbook_parts([rows_xml, ""], shared_strings_xml)
    )
    expected = [[], [None, "fat run", "2.50"], [None] * 27 + ["plain"]]
    assert grids(spark, Format.WORKBOOK, [payload]) == [expected]


def test_small_workbooks_that_expand_to_gigabytes_are_read_in_chunks(spark):
    rows_xml = '<row><c t="s"><v>0</v></c></row>' * 1100
    workbook = made_up.build_zip(
        made_up.build_workbook_parts([rows_xml], f"<si><t>{'x' * 20_000}</t></si>")
    )
    files_df = create_df(
        spark, "file_id INT, payload BINARY", [(n, workbook) for n in range(100)]
    ).coalesce(1)
    chunks_df = binary.unpack_files(files_df, """'{"tabs": null}'""")
    chunk_stats = (
        chunks_df.selectExpr("size(chunk.rows) AS n")
        .selectExpr("sum(n)", "max(n)")
        .first()
    )
    assert chunk_stats == (110_000, binary.CHUNK_BYTES // 20_000 + 1)


@pytest.mark.parametrize("file_format", [Format.WORKBOOK, Format.XML])
def test_rows_are_numbered_across_chunks(spark, monkeypatch, file_format):
    monkeypatch.setattr(binary, "CHUNK_BYTES", 50)
    monkeypatch.setattr(binary, "_XML_PORTION", 37)
    numbers = [str(n) for n in range(1, 60)]
    if file_format is Format.WORKBOOK:
        sources, payload = [0, 1], made_up.build_workbook(
            [["h"], *([n, n] for n in numbers)]
        )
    else:
        elements = "".join(f"<b><c><d>{n}</d></c></b><other/>" for n in numbers)
        sources, payload = ["d", "^b.#"], f"<a>{elements}</a>".encode()
    fields = (Field(f"f{n}", source=source) for n, source in enumerate(sources))
    actual = records(spark, make_layout(file_format, *fields, path="a.b.c"), payload)
    assert actual == [(n, n) for n in numbers]


def test_corrupt_workbooks_do_not_fail_job(spark):
    parts = made_up.build_workbook_parts(
        ['<row><c t="s"><v>0</v></c></row>'], "<si><t>a</t></si>"
    )
    valid_payload = made_up.build_zip(parts)
    corrupt_payloads = [
        made_up.build_zip({k: v for k, v in parts.items() if k != missing_part})
        for missing_part in parts
    ]
    corrupt_payloads += [
        made_up.build_zip(parts | {truncated_part: parts[truncated_part][:-3]})
        for truncated_part in parts
    ]
    corrupt_payloads += [
        made_up.build_zip(parts | {"xl/sharedStrings.xml": "<sst/>"}),
        valid_payload[:-30],
        b"text",
    ]
    assert grids(spark, Format.WORKBOOK, corrupt_payloads) == [None] * len(
        corrupt_payloads
    )
    bit_flipped_payloads = [
        valid_payload[:i] + bytes([valid_payload[i] ^ 6]) + valid_payload[i + 1 :]
        for i in range(len(valid_payload))
    ]
    assert all(
        rows in (None, [["a"]])
        for rows in grids(spark, Format.WORKBOOK, bit_flipped_payloads)
    )


def test_xml_paths_resolve_attributes_repeated_elements_and_ancestors(spark):
    sources = ["@id", "tag", "^shelf.@id", "^shelf.#", "^shelf.label", "absent.step"]
    fields = (Field(f"f{n}", source=source) for n, source in enumerate(sources))
    layout = make_layout(Format.XML, *fields, path="shop.shelf.item")
    text = """<?xml version="1.0" encoding="Shift_JIS"?>
        <shop xmlns="urn:made-up"><shelf/><item id="outside"/>
          <shelf id="s"><label>カナ</label><!-- <item/> -->
            <item id=" 1 "><tag> a&amp;b </tag><tag/><tag><![CDATA[<c>]]></tag></item>
            <item><tag>N/A</tag><item id="too deep"/></item>
          </shelf></shop>"""
    assert records(spark, layout, text.encode("shift_jis")) == [
        ("1", "a&b, <c>", "s", "2", "カナ", None),
        (None, "N/A", "s", "2", "カナ", None),
    ]


def test_xml_rejects_xxe_and_billion_laughs_attacks(spark):
    nested_entities = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(9)
    )
    attacks = [
        '<!DOCTYPE a [<!ENTITY e SYSTEM "file:///etc/hostname">]><a>&e;</a>',
        f'<!DOCTYPE a [<!ENTITY e0 "ha">{nested_entities}]><a>&e9;</a>',
    ]
    layout = make_layout(Format.XML, Field("b"), path="a")
    rows_df = read_payload_rows(spark, layout, [attack.encode() for attack in attacks])
    assert [row["fault"] for row in collect_dicts(rows_df.select("fault"))] == [
        "not well-formed XML"
    ] * 2


def test_landing_area_listing_includes_dark_feed_folders(harsh_spark, tmp_path):
    keys = ["a b/de/feeds/upload/x 1.csv", "a b/de/_darkfeeds/upload/y.csv"]
    for key in [*keys, "a b/de/feeds/upload/working/z.csv", "a b/de/notes.txt"]:
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_text(key)
        os.utime(tmp_path / key, (86_400, 86_400))
    files = collect_dicts(read_landing(harsh_spark, str(tmp_path)), "file_name")
    assert [file["folder"] + file["file_name"] for file in files] == keys
    assert [file["payload"].decode() for file in files] == keys
    assert {file["landed_at"] for file in files} == {datetime(1970, 1, 2)}


def test_landing_area_without_upload_folder_is_empty(spark, tmp_path):
    (tmp_path / "acme/de").mkdir(parents=True)
    for root in (tmp_path, tmp_path / "absent"):
        assert (
            read_landing(spark, str(root)).select("file_id", "payload").collect() == []
        )
