"""Tests for the native XML source and subtree-to-JSON conversion. All input files are synthetic."""

import json
import random
from xml.etree import ElementTree

import pytest

from feedmill.operators.mapping import map_fields
from feedmill.operators.records import get_cell_source
from feedmill.sources.native_xml import read_xml_records
from feedmill.sources.sheets import read_rows
from feedmill.spec import Feed, Field, Format, Layout, Sheet, index_sheets
from tests.by_hand.reading import compact_json, xml_value
from tests.frames import create_df, write_payload_files, get_executed_plan

FIELDS = (
    Field("shelf", source="^s.@id"),
    Field("t"),
    Field("deep", source="a.b", joiner="|"),
)


def build_xml_layout(*fields, path="r.s.i"):
    return Layout("m", (Feed(Format.XML, (Sheet("m", fields, path=path),)),))


def group_records_by_file(df, layout, num_files):
    """Return each file's records in row order, or None for a file with a read error."""
    source = get_cell_source(*index_sheets([layout]))
    filtered_df = df.filter("row_no > 0 OR fault IS NOT NULL")
    typed_df = map_fields(
        filtered_df,
        layout.sheets[0].fields,
        "file_id",
        "row_no",
        "fault",
        source=source,
    )
    records_by_file = [[] for _ in range(num_files)]
    for file_id, row_no, error, *values in typed_df.orderBy("row_no").collect():
        assert error or row_no == len(records_by_file[file_id]) + 1
        records_by_file[file_id] = (
            None if error else [*records_by_file[file_id], tuple(values)]
        )
    return records_by_file


def read_with_strict_parser(spark, layout, payloads):
    rows = [(file_id, payload, "m") for file_id, payload in enumerate(payloads)]
    files_df = create_df(
        spark, "file_id BIGINT, payload BINARY, primary_model STRING", rows
    )
    return group_records_by_file(read_rows(files_df, [layout]), layout, len(payloads))


def read_with_native_parser(spark, folder, stage, layout, payloads, streamed=False):
    def assert_native_and_stage(df):
        assert "Python" not in get_executed_plan(
            df
        ) and "Arrow" not in get_executed_plan(df)
        return stage(df)

    files_df, (indexed_sheet,) = write_payload_files(
        spark, folder, payloads
    ), index_sheets([layout])
    records_df = read_xml_records(
        files_df, str(folder), indexed_sheet, assert_native_and_stage, streamed
    )
    return group_records_by_file(
        assert_native_and_stage(records_df), layout, len(payloads)
    )


@pytest.mark.parametrize("streamed", [False, True])
def test_native_parser_matches_strict_parser(spark, tmp_path, stage, streamed):
    items = """<i><t k="v"> é &amp; <![CDATA[<x>]]><!-- no --> y\u3000</t><t/><t>007</t></i><i/>
        <!-- <i><t>hidden</t></i> --><i><a><b>1</b><b>2</b></a><a/><a><b>3</b></a><t>NaN</t></i>
        <i><other><t>deeper</t></other><t>N/A</t></i>"""
    text = f'<r><s id=" 7 ">{items}</s><s/><s><i><t>null</t></i></s></r>'
    documents = (
        f'<?xml version="1.0" encoding="{enc}"?>{text}'
        for enc in ("ISO-8859-1", "UTF-16")
    )
    payloads = [doc.encode(doc.split('"')[3], "xmlcharrefreplace") for doc in documents]
    payloads += [doc.encode() for doc in (text, text[:-9], "<r/>", "", "a,b\n1,2")]
    payloads += [b"\x81\xff", text.encode("latin-1", "replace")]
    layout = build_xml_layout(*FIELDS)
    expected = read_with_strict_parser(spark, layout, payloads)
    assert (
        read_with_native_parser(
            spark, tmp_path / "in", stage, layout, payloads, streamed
        )
        == expected
    )
    assert [rows and len(rows) for rows in expected] == [
        5,
        5,
        5,
        None,
        [],
        None,
        None,
        None,
        None,
    ]


def test_known_differences_between_native_and_strict_parsers(spark, tmp_path, stage):
    def wrap_record(content):
        return f"<r><s><i>{content}</i></s></r>"

    differences = {
        wrap_record("<T>case</T>"): ([(None,)], [("case",)]),
        '<!DOCTYPE r [<!ENTITY e "own">]>'
        + wrap_record("<t>&e;</t>"): ([("own",)], None),
        wrap_record("<t>a<b>bold</b></t>"): ([("abold",)], [("a",)]),
        wrap_record("<t>x</t>") + "<": (None, [("x",)]),
        f"<outer>{wrap_record('<t>deep</t>')}</outer>": ([], [("deep",)]),
    }
    layout = build_xml_layout(Field("t"))
    payloads = [text.encode() for text in differences]
    native_records = read_with_native_parser(
        spark, tmp_path / "in", stage, layout, payloads
    )
    assert list(
        zip(read_with_strict_parser(spark, layout, payloads), native_records)
    ) == list(differences.values())


def test_streamed_read_does_not_check_ancestor_path(spark, tmp_path, stage):
    payloads = [b"<r><s><i><t>1</t></i></s><old><i><t>2</t></i></old></r>"]
    results = (
        read_with_native_parser(
            spark,
            tmp_path / str(streamed),
            stage,
            build_xml_layout(Field("t")),
            payloads,
            streamed,
        )
        for streamed in (False, True)
    )
    assert list(results) == [[[("1",)]], [[("1",), ("2",)]]]


def test_raw_field_preserves_nesting_attributes_and_repeated_elements(spark):
    record = """<i id=" 7 " e=""> a<p x="1"><n>é "q" \\</n></p><!-- no --><v>1</v>b <v/>
        <q>NaN</q><none/></i>"""
    raw_fields = [
        Field(f"f{i}", source=src, raw=True)
        for i, src in enumerate([".", "p", "v", "q"])
    ]
    raw_fields += [Field(name, raw=True) for name in ("none", "absent", "@id")]
    ((row,),) = read_with_strict_parser(
        spark, build_xml_layout(*raw_fields, path="r.i"), [f"<r>{record}</r>".encode()]
    )
    publisher_json = '{"@x":"1","n":"é \\"q\\" \\\\"}'
    assert row[1:] == (publisher_json, '["1",null]', '"NaN"', None, None, "7")
    assert list(json.loads(row[0]).items()) == [
        *[
            ("@id", " 7 "),
            ("@e", ""),
            ("p", json.loads(publisher_json)),
            ("v", ["1", None]),
        ],
        *[("q", "NaN"), ("none", None), ("#text", "ab")],
    ]


def test_random_subtrees_match_recursive_json_conversion(spark):
    rng = random.Random(0)
    texts = ["", " ", "x", "a&#9;b&#13;&#10;", "🚗/", "<![CDATA[<&]]>", "null"]

    def generate_element(tag, depth):
        attributes = "".join(
            f' {name}="v"' for name in rng.sample("zyx", rng.choice([0, 0, 2]))
        )
        children = (
            generate_element(rng.choice("cab"), depth - 1)
            for _ in range(rng.randint(0, depth))
        )
        return (
            f"<{tag}{attributes}>{rng.choice(texts).join(['', *children, ''])}</{tag}>"
        )

    text = f"<r>{''.join(generate_element('i', 4) for _ in range(200))}</r>"
    layout = build_xml_layout(Field("f", source=".", raw=True), path="r.i")
    (rows,) = read_with_strict_parser(spark, layout, [text.encode()])
    assert rows == [
        (compact_json(xml_value(element)),) for element in ElementTree.fromstring(text)
    ]
