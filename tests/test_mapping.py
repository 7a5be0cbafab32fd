import pytest

from feedmill.operators import validation
from feedmill.operators.mapping import map_fields
from feedmill.spec import Field, GroupList, NestedField, Sheet, Type, ZippedList
from tests.frames import collect_dicts, create_df


def _list_field(target, field_type=Type.TEXT, **options):
    return Field(
        target,
        field_type,
        source=options.pop("source", target),
        separator=";",
        **options
    )


PAIRS = ZippedList("out", (_list_field("a"), _list_field("b", Type.INTEGER)))

CASES = {
    "constant beats the cell": (
        Field("out", Type.INTEGER, "a", constant="5"),
        ("1", None),
        5,
    ),
    "default fills a blank": (Field("out", source="a", default="x"), (" ", None), "x"),
    "default is no fallback for a failed cast": (
        Field("out", Type.INTEGER, "a", default="1"),
        ("abc", None),
        None,
    ),
    "token before affixes": (
        _list_field("out", source="a", token=1, prefix="#"),
        ("#a;#b", None),
        "b",
    ),
    "no token out of a missing cell": (
        Field("out", source="a", separator="/", token=0),
        ("N/A", None),
        None,
    ),
    "raw is not cleaned": (
        Field("out", source="a", prefix="x", raw=True),
        ("x{", None),
        "x{",
    ),
    "list keeps padding and repeats": (
        _list_field("out", source="a", is_list=True),
        ("a; b;;a", None),
        ["a", " b", "a"],
    ),
    "list of a blank cell is empty": (
        _list_field("out", source="a", is_list=True),
        ("NA", None),
        [],
    ),
    "distinct list compares cast values": (
        _list_field("out", Type.INTEGER, source="a", is_list=True, distinct=True),
        ("2;1;2.0;x", None),
        [2, 1, None],
    ),
    "list without a separator": (
        Field("out", source="a", is_list=True),
        ("a;b", None),
        ["a;b"],
    ),
    "object exists without values": (
        NestedField("out", (Field("a"),)),
        ("", None),
        {"a": None},
    ),
    "zip cuts longer lists": (PAIRS, ("x", "1;2"), [{"a": "x", "b": 1}]),
    "a gap in a zip shifts nothing": (
        PAIRS,
        ("x;;y;z", "1;;;3"),
        [{"a": "x", "b": 1}, {"a": "y", "b": None}, {"a": "z", "b": 3}],
    ),
    "zip takes its length from the first filled cell": (
        PAIRS,
        (None, "1"),
        [{"a": None, "b": 1}],
    ),
    "a constant keeps no zipped element alive": (
        ZippedList("out", (Field("kind", constant="k"), _list_field("a"))),
        ("x;", None),
        [{"kind": "k", "a": "x"}],
    ),
    "blank groups stay": (
        GroupList("out", ((Field("v", source="a"),), (Field("v", source="b"),))),
        ("x", None),
        [{"v": "x"}, {"v": None}],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_field_mapping(spark, case):
    field, cells, expected = CASES[case]
    df = create_df(spark, "a STRING, b STRING", [cells])
    assert collect_dicts(map_fields(df, [field])) == [{"out": expected}]


def test_reports_first_failure_ordered_by_field_then_check(spark):
    fields = [
        Field("a", mandatory=True, min_length=3, pattern="[0-9]+"),
        NestedField("inner", (Field("b", Type.INTEGER, mandatory=True),)),
    ]
    rows = [(None, None), ("x", None), ("12a", None), ("123\n", "1")]
    rows += [("123", ""), ("123", "prose")]
    df = create_df(
        spark, "n INT, a STRING, b STRING", [(n, *row) for n, row in enumerate(rows)]
    )
    rejected = collect_dicts(validation.get_rejected_rows(df, fields), "n")
    assert [(row["field_name"], row["failed_check"]) for row in rejected] == [
        ("a", "mandatory"),
        ("a", "length"),
        ("a", "regex"),
        ("a", "regex"),
        ("b", "mandatory"),
    ]
    assert collect_dicts(validation.get_accepted_records(df, fields)) == [
        {"a": "123", "inner": {"b": None}}
    ]


def test_fields_without_checks_accept_all_rows(spark):
    df = create_df(spark, "a STRING", [(None,)])
    assert validation.get_accepted_records(df, [Field("a", pattern="")]).count() == 1
    assert validation.get_rejected_rows(df, [Field("a", pattern="")]).count() == 0


def test_required_width_counts_distinct_mandatory_columns_without_defaults():
    fields = (
        Field("a", source=0, mandatory=True),
        Field("same_cell", source=0, mandatory=True),
        Field("defaulted", source=1, mandatory=True, default="x"),
        NestedField(
            "inner", (Field("b", source=2, mandatory=True), Field("optional", source=3))
        ),
    )
    assert Sheet("model", fields).required_width == 2
