import json
from datetime import datetime

import pytest

from feedmill.functions import cells, dates, paths
from feedmill.functions.json_text import (
    as_string,
    get_json_path,
    parse_json_object,
    parse_json_value,
)
from feedmill.functions.sql import literal, name


def evaluate_expression(spark, expression, inputs):
    """Evaluate `expression` with `inputs` in column `cell` and map each input to its result."""
    df = spark.range(1, numPartitions=1).selectExpr(
        f"explode({literal(list(inputs))}) AS cell"
    )
    values = df.selectExpr(expression).toArrow().column(0).to_pylist()
    return dict(zip(inputs, values))


CASES = {
    "text": (
        cells.text("cell"),
        dict.fromkeys(
            [None, "", "\t", "\xa0\u3000", "\x85", "NaN", "nan", "N/A", "#N/A", "null"]
        )
        | {
            word: word
            for word in ["NAN", " NA", "NA\n", "None", "0", "\u200b", "\x1c", "é"]
        },
    ),
    "xml text": (
        cells.text("cell", cells.XML_NULL_VALUES),
        {"nan": None, "N/A": "N/A"},
    ),
    "number": (
        cells.number("cell"),
        {
            ".5": 0.5,
            "5.": 5.0,
            "+7": 7.0,
            "2.5E2": 250.0,
            "\u30001.5 ": 1.5,
            "-12.25": -12.25,
        }
        | dict.fromkeys(
            ["1,6", "12d", "1.5f", "0x1F", "Infinity", "1e999", ".", "", "１"]
        ),
    ),
    "integer": (
        cells.parse_integer("cell"),
        {
            "12.7": 12,
            "-12.7": -12,
            "1e3": 1000,
            "007": 7,
            "9007199254740993": 9007199254740993,
        }
        | {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
        | dict.fromkeys(
            [str(2**63), f"{2**63}.0", str(-(2**63) - 1), "1e30", "1,200", "12d"]
        ),
    ),
    "exact integer": (
        cells.parse_strict_integer("cell"),
        {" +007": 7, "2010.0": None, "1e3": None},
    ),
    "locale": (
        cells.number(cells.normalize_number("cell", decimal=",", grouping=".")),
        {"1.234,5": 1234.5, "-14.450": -14450.0, "1,0,0": None},
    ),
    "boolean": (
        cells.parse_boolean("cell"),
        {
            "X": True,
            "Yes": True,
            "n": False,
            "t": None,
            " yes": None,
            "yeſ": None,
            None: None,
        },
    ),
    "affixes": (
        cells.strip_affixes("cell", "ID.", ".kg$"),
        {
            "ID.7.kg$": "7",
            "IDx7": "IDx7",
            "ID.ID.7": "ID.7",
            "ID.kg$": "kg$",
            "7.kg$\n": "7.kg$\n",
        },
    ),
    "second token": (
        cells.token("cell", "|", 1),
        {"a|b|c": "b", "a||c": "", "a": None},
    ),
    "last token": (
        cells.token("cell", "\\E", -1),
        {"a\\Eb": "b", "a\\E": "", "a": "a"},
    ),
    "iso": (
        dates.parse_iso_datetime("cell"),
        {
            "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
            "0001-01-01": datetime(1, 1, 1),
        }
        | dict.fromkeys(
            ["2023-02-29", "0000-01-01", "2024-1-1", "2024-01-01 24:00:00"]
        ),
    ),
    "pattern": (
        dates.parse_datetime("cell", "d MMM yyyy 'at' H:mm"),
        {"10 Mar 2024 at 2:30": datetime(2024, 3, 10, 2, 30)}
        | dict.fromkeys(["31 Feb 2024 at 2:30", "010 Mar 2024 at 2:30", "10 Mar 2024"]),
    ),
    "formatted": (
        dates.format_datetime(dates.parse_iso_datetime("cell"), "yyyy-MM-dd HH:mm"),
        {
            "2024-03-10 02:30:59": "2024-03-10 02:30",
            "0001-01-01": "0001-01-01 00:00",
            "x": None,
        },
    ),
    "weekday": (
        dates.weekday_name(cells.parse_integer("cell"), "'es'"),
        {"0": "Lunes", "2.9": "Miércoles", "7": None, "-1": None, str(2**32): None},
    ),
    "channel": (
        paths.channel("cell"),
        {"a/b/_darkfeeds/": "dark", "dark/b/c/": "live", "a": "live"},
    ),
    "routing id": (
        paths.extract_routing_id("cell"),
        {"f_m_fr_R1.v_2": "R1", "f_m_fr_.x": "", "f.a_b_c_d": None},
    ),
}


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
@pytest.mark.parametrize("case", CASES)
def test_expression(request, session, case):
    expression, expected = CASES[case]
    assert (
        evaluate_expression(request.getfixturevalue(session), expression, expected)
        == expected
    )


def test_whitespace_only_values_are_null_and_padding_is_trimmed(spark):
    assert set(
        evaluate_expression(spark, cells.text("cell"), cells.WHITESPACE).values()
    ) == {None}
    padded = [f"{space}1{space}" for space in cells.WHITESPACE]
    assert set(
        evaluate_expression(spark, cells.parse_integer("cell"), padded).values()
    ) == {1}


def test_very_long_malformed_number_parses_to_null(spark):
    assert list(
        evaluate_expression(
            spark, cells.parse_integer("cell"), ["1" * 500_000 + "x"]
        ).values()
    ) == [None]


def test_literal_and_identifier_quoting_prevents_sql_injection(spark):
    malicious_value = "'); -- ` \\' ${spark.app.name} \\u0041 \x00\n🚗"
    row = (
        spark.range(1)
        .selectExpr(f"{literal(malicious_value)} AS {name('a`b.c')}")
        .first()
    )
    assert row.asDict() == {"a`b.c": malicious_value}


def test_partially_valid_json_parses_to_null(spark):
    valid = json.dumps({"a": "x", "b": [{"c": 1}]})
    # Synthetic malformed variants include every possible truncation and trailing content.
    malformed = [valid[:end] for end in range(len(valid))] + [
        valid + "}",
        valid * 2,
        "{'a': 'x'}",
    ]
    malformed += [
        valid + suffix for suffix in (',"x":1', ",1", ',{"_end":1}', ",1]", "]}")
    ]
    typed = parse_json_object("cell", "a STRING")
    untyped = parse_json_value("cell")
    for field in (f"{typed}.a", as_string(get_json_path(untyped, "a"))):
        assert evaluate_expression(spark, field, [valid, *malformed]) == {
            valid: "x"
        } | dict.fromkeys(malformed)


def test_duplicate_json_keys_resolve_to_last_value(spark):
    cases = {
        '{"a": "x", "a": "y"}': "y",
        '{"a": "x", "\\u0061" : "y", "b": {"a": "z"}}': "y",
        '{"b": [{"n": 1, "n": 2, "n": 3}, {"n": "}{\\"n\\":"}], "a": "a"}': "a",
        '{"a": "x", "a": "y"': None,
        '{"a": "x", "a": "y"}}': None,
    }
    assert (
        evaluate_expression(
            spark, as_string(get_json_path(parse_json_value("cell"), "a")), list(cases)
        )
        == cases
    )


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    parsed = evaluate_expression(
        spark, parse_json_object("cell", "n BIGINT, a STRING"), ['{"n": "?", "a": "x"}']
    )
    assert list(parsed.values()) == [{"n": None, "a": "x"}]
