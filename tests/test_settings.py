"""Tests for markets defined entirely by configuration files."""

import json
import os
from datetime import datetime

import pytest

from feedmill.__main__ import main
from feedmill.jobs import JOBS
from feedmill.plans.catalogue import dispatch_notifications
from feedmill.plans.onboarding import load_configured_feed
from feedmill.settings.markets import read_settings
from feedmill.settings.values import EXAMPLE_SETTINGS, SettingsError
from feedmill.sinks.warehouse import Warehouse
from tests import made_up
from tests.frames import collect_dicts
from tests.runs import OutputTables, assert_same_rows


def field(target, index, **settings):
    return {"target": target, "source": {"index": index}} | settings


def make_parser_config(*fields, kind="csv", **sheet_options):
    return {"parserType": kind, "sheets": [{"fields": list(fields)} | sheet_options]}


def feed(pattern, config, models=("a.b.Shop",), **settings):
    parsers = [{"type": model, "config": config} for model in models]
    return {"filePattern": pattern, "parserConfigurations": parsers} | settings


def write_settings(folder, parsers, **overrides):
    market = {
        "name": "Shop",
        "feedPathPrefix": "acme/de/feeds/upload/,acme/de/_darkfeeds/upload/",
        "brands": ["acme"],
        "owner": "acme",
        "country": "de",
        "requiredFeeds": [feed(".*", "shop.json")],
    }
    files = {"markets/shops.json": {"configurations": [market | overrides]}}
    for path, content in (
        files | {f"parsers/{name}": p for name, p in parsers.items()}
    ).items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(json.dumps(content))
    return str(folder)


VALID_PARSER = make_parser_config(field("a", 0))

INVALID_SETTINGS_CASES = {
    "shop.json: parserType must be one of": (
        make_parser_config(field("a", 0), kind="pdf"),
        {},
    ),
    "sheet 0: 'target' is missing": (make_parser_config({"source": {"index": 0}}), {}),
    "needs a source": (
        make_parser_config({"target": "a", "validations": {"mandatory": True}}),
        {},
    ),
    "field a: -1 is no number from 0": (make_parser_config(field("a", -1)), {}),
    "field a: 'length' is missing": (
        make_parser_config(field("a", 0), kind="fixed"),
        {},
    ),
    "field a: valueType must be one of": (
        make_parser_config(field("a", 0, valueType="money")),
        {},
    ),
    "unknown key mandatroy": (
        make_parser_config(field("a", 0, validations={"mandatroy": True})),
        {},
    ),
    "the target a comes twice": (make_parser_config(field("a", 0), field("A", 1)), {}),
    "the date directive %j": (
        make_parser_config(field("a", 0, separators={"pattern": "%j"})),
        {},
    ),
    "is no dotted path": (
        make_parser_config(field("a", "b[1]"), kind="xml", index="r.s"),
        {},
    ),
    "no such ancestor": (
        make_parser_config(field("a", "^t.@id"), kind="xml", index="r.s"),
        {},
    ),
    "take one character": (VALID_PARSER | {"separator": "||"}, {}),
    "absent.json: no such parser file": (
        VALID_PARSER,
        {"requiredFeeds": [feed(".*", "absent.json")]},
    ),
    "no feed delivers the model boat": (VALID_PARSER, {"name": "Boat"}),
    "must end in a slash": (VALID_PARSER, {"feedPathPrefix": "acme/de/feeds/upload"}),
    "shop.a has another type": (
        VALID_PARSER
        | {
            "sheets": [
                {"fields": [field("a", 0, valueType=t)]} for t in ("text", "number")
            ]
        },
        {},
    ),
    "cannot name a model": (VALID_PARSER, {"name": "../up"}),
    "the model shop has no field b": (VALID_PARSER, {"mergeKeys": {"Shop": ["b"]}}),
    "must compare size with a text": (
        VALID_PARSER,
        {"lifecycles": [{"query": '{"size": 1}'}]},
    ),
    "the model shop has no field size": (
        VALID_PARSER,
        {"lifecycles": [{"query": '{"size": "1"}'}]},
    ),
    "Shop must be one of first": (VALID_PARSER, {"mergePolicy": {"Shop": "best"}}),
    "a rule cannot set lang": (
        VALID_PARSER,
        {"afterMerge": [{"model": "Shop", "set": {"lang": "a"}}]},
    ),
    "regexp": (make_parser_config(field("a", 0, validations={"regex": "("})), {}),
    "pattern": (
        make_parser_config(
            field("a", 0, valueType="datetime", separators={"pattern": "bb"})
        ),
        {},
    ),
    "cannot be resolved": (VALID_PARSER, {"derived": {"Shop": {"c": "a || b"}}}),
    "a file pattern is missing or invalid": (
        VALID_PARSER,
        {"requiredFeeds": [feed("*", "shop.json")]},
    ),
    "outside its scope": (
        VALID_PARSER,
        {"lifecycles": [{"query": '{"owner": "other"}'}]},
    ),
}


@pytest.mark.parametrize("fault", INVALID_SETTINGS_CASES)
def test_invalid_settings_are_rejected_before_loading(
    spark, small_tables, tmp_path, fault
):
    parser_config, overrides = INVALID_SETTINGS_CASES[fault]
    config_dir = write_settings(
        tmp_path / "config", {"shop.json": parser_config}, **overrides
    )
    with pytest.raises(SettingsError, match=fault):
        load_configured_feed(spark, small_tables, str(tmp_path / "out"), config_dir)
    assert not (tmp_path / "out").exists()


def test_all_invalid_files_are_reported_together(tmp_path):
    config_dir = write_settings(tmp_path, {})
    (tmp_path / "markets" / "cut.json").write_text('{"configurations": [')
    with pytest.raises(SettingsError) as exc_info:
        read_settings(config_dir)
    assert [error.split(":")[0] for error in exc_info.value.faults] == [
        "cut.json",
        "shops[0]",
    ]


def test_reports_one_error_per_invalid_market(spark, small_tables, tmp_path):
    config_dir = write_settings(
        tmp_path, {"shop.json": VALID_PARSER}, requiredFeeds=[feed("*", "shop.json")]
    )
    template_path = tmp_path / "markets/shops.json"
    for i in range(29):
        template_path.with_stem(f"m{i}").write_text(
            template_path.read_text().replace("/de/", f"/{i}/")
        )
    with pytest.raises(SettingsError) as exc_info:
        load_configured_feed(spark, small_tables, str(tmp_path / "out"), config_dir)
    assert len(exc_info.value.faults) == 30


def load_and_collect_documents(
    spark, folder, parsers, files, stored_docs=(), **settings
):
    """Run a load and return a DataFrame of `(collection_name, stored_id, doc_json)`."""
    config_dir = write_settings(folder / "config", parsers, **settings)
    landed_files = [made_up.make_landed_file(i, *file) for i, file in enumerate(files)]
    default_scope = {"channel": "live", "brands": ["acme"], "country": "de"}
    stored_docs = [
        default_scope | {"stored_id": str(i)} | document
        for i, document in enumerate(stored_docs)
    ]
    data = made_up.write_tables(
        folder / "data", feed_files=landed_files, stored_docs=stored_docs
    )
    documents_df = load_configured_feed(spark, data, str(folder / "out"), config_dir)
    return documents_df.select("collection_name", "stored_id", "doc_json")


def test_partial_schema_uses_model_types_and_preserves_other_markets(spark, tmp_path):
    # The second JSON document is intentionally truncated.
    texts = [
        '{"person_id": "1", "first_name": "Bo", "nickname": "B"}',
        '{"person_id": "2", "a',
    ]
    stored_docs = [
        {"collection_name": "person", "country": "jp", "doc_json": text}
        for text in texts
    ]
    settings = {"name": "Person", "requiredFeeds": [feed(".*", "p.json", ["Person"])]}
    parsers = {"p.json": make_parser_config(field("age", 0))}
    files = [("any", "age\n7.5")]
    expected = [
        ("person", "0", texts[0]),
        ("person", "1", texts[1]),
        ("person", None, '{"age":7}'),
    ]
    assert_same_rows(
        load_and_collect_documents(
            spark, tmp_path, parsers, files, stored_docs, **settings
        ),
        expected,
    )
    typed_df = Warehouse(spark, str(tmp_path / "out")).read("collections/person")
    assert_same_rows(
        typed_df.select("first_name", "age"), [("Bo", None), (None, None), (None, 7)]
    )


def test_each_model_has_its_own_lifecycle(spark, tmp_path):
    lifecycles = [
        {"clazz": "Shop", "query": '{"a": "temporary", "country": "de"}'},
        {"clazz": "Stall", "query": '{"a": "temporary"}', "predicate": "or"},
    ]
    stored_docs = [
        {
            "collection_name": model,
            "country": country,
            "doc_json": json.dumps({"a": kind}),
        }
        for model in ("shop", "stall")
        for country in ("de", "jp")
        for kind in ("temporary", "lasting")
    ]
    settings = {
        "lifecycles": lifecycles,
        "requiredFeeds": [feed(".*", "s", ["Shop", "Stall"])],
    }
    files = [("earlier", "a\ntemporary\nold"), ("later", "a\nnew")]
    documents_df = load_and_collect_documents(
        spark, tmp_path, {"s": VALID_PARSER}, files, stored_docs, **settings
    )
    retained_df = documents_df.selectExpr(
        "collection_name", "coalesce(stored_id, doc_json)"
    )
    old_json, new_json = '{"a":"old"}', '{"a":"new"}'
    expected = {"shop": ["1", "2", "3", old_json, new_json], "stall": ["7", new_json]}
    assert_same_rows(
        retained_df,
        [(model, id_or_json) for model in expected for id_or_json in expected[model]],
    )


@pytest.mark.parametrize(
    ("policy", "merged"),
    [
        ("first", '{"id":"1","a":"old","b":"old","c":"old"}'),
        ("last", '{"id":"1","a":"new","b":"old","c":"old"}'),
        ("last_even_null", '{"id":"1","a":"new","c":"old"}'),
    ],
)
def test_applies_merge_policy_with_pre_and_post_merge_rules(
    spark, tmp_path, policy, merged
):
    fields = [
        field(target, index) for index, target in enumerate(["id", "a", "b", "c"])
    ]
    parsers = {
        "base.json": make_parser_config(*fields),
        "update.json": make_parser_config(*fields[:3]),
    }
    settings = {
        "requiredFeeds": [feed("base", "base.json"), feed("update", "update.json")],
        "mergeKeys": {"Shop": ["id"]},
        "mergePolicy": {"Shop": policy},
        "beforeMerge": [{"model": "Shop", "set": {"id": "trim(id)"}}],
        "afterMerge": [{"model": "Shop", "keep": "c IS NOT NULL AND country = 'de'"}],
    }
    files = [("base", "h\n1,old,old,old"), ("update", "h\n 1 ,new,\n2,new,new")]
    assert_same_rows(
        load_and_collect_documents(spark, tmp_path, parsers, files, **settings),
        [("shop", None, merged)],
    )


def test_parses_excel_serial_dates(spark, tmp_path):
    parsers = {
        "h.json": make_parser_config(field("start_date", 0), kind="xlsx", index=0)
    }
    workbook = made_up.build_workbook([["h"], ["45361.104166"], ["2024-02-29"], ["60"]])
    settings = {"name": "Hours", "requiredFeeds": [feed(".*", "h.json", ["Hours"])]}
    load_and_collect_documents(
        spark, tmp_path, parsers, [("any", workbook)], **settings
    )
    hours = collect_dicts(
        Warehouse(spark, str(tmp_path / "out")).read("collections/hours"), "row_no"
    )
    expected = [datetime(2024, 3, 10, 2, 30), datetime(2024, 2, 29), None]
    assert [period["start_date"] for period in hours] == expected


def test_routing_rules_and_their_databases_come_from_settings(spark, tmp_path):
    rules = [
        {"pattern": p, "job": f"job {p}", "database": f"base {p}"} for p in ("a", "b$")
    ]
    (tmp_path / "routing.json").write_text(json.dumps({"rules": rules}))
    messages = [made_up.message(i, key) for i, key in enumerate(["ab", "ba", "c"])]
    data = made_up.write_tables(tmp_path / "data", notifications=messages)
    dispatch_notifications(spark, data, str(tmp_path / "out"), tmp_path)
    launches_df = (
        OutputTables(spark, str(tmp_path / "out"))
        .read("dispatch")
        .filter("outcome = 'launch'")
    )
    expected = [(0, "job b$", "base b$"), (1, "job a", "base a")]
    assert_same_rows(launches_df.select("notice_id", "job", "database_name"), expected)


def test_markets_with_identical_feeds_share_layout_and_load_together(spark, tmp_path):
    config_dir = write_settings(tmp_path / "config", {"shop.json": VALID_PARSER})
    template_path = tmp_path / "config/markets/shops.json"
    countries = ["de", "fr", "jp"]
    for country in countries[1:]:
        market_json = template_path.read_text().replace("/de/", f"/{country}/")
        template_path.with_stem(country).write_text(
            market_json.replace('"de"', f'"{country}"')
        )
    assert len({market.layout.name for market in read_settings(config_dir)}) == 1
    files = [
        made_up.make_landed_file(i, "any", "a\n1")
        | {"folder": f"acme/{country}/feeds/upload/"}
        for i, country in enumerate(countries)
    ]
    data = made_up.write_tables(tmp_path / "data", feed_files=files)
    documents_df = load_configured_feed(spark, data, str(tmp_path / "out"), config_dir)
    assert [
        document["country"] for document in collect_dicts(documents_df, "file_id")
    ] == countries


def test_market_specific_parser_overrides_shared_parser(tmp_path):
    parsers = {
        "shop.json": VALID_PARSER,
        "acme/de/shop.json": make_parser_config(field("b", 0)),
    }
    config_dir = write_settings(tmp_path, parsers)
    (market,) = read_settings(config_dir)
    assert market.layout.sheets[0].fields[0].target == "b"


def test_cli_loads_xlsx_csv_and_xml_from_landing_area(spark, tmp_path):
    shop_id = field("id", "0", valueType="integer", validations={"mandatory": "true"})
    join_keys = [field("id", 0, processing={"removePrefix": "S-"})]
    tags = field("tags", 3, type="list", separators={"list": "|"})
    tags["validation"] = {"isAllowDuplicates": False}
    opened = field(
        "opened", 2, valueType="datetime", separators={"pattern": "%d.%m.%Y"}
    )
    sheets = [
        {
            "index": 0,
            "priority": 0,
            "fields": [shop_id, field("country", 1), opened, tags],
        },
        {
            "index": 1,
            "join": {"joinBy": join_keys},
            "fields": [field("country", 1), field("note", 2)],
        },
    ]
    rent = field(
        "rent", 1, valueType="number", separators={"decimal": ",", "group": "."}
    )
    clerk_id = field("id", "@id")
    staff_join = {
        "joinBy": [field("id", "^shop.@id")],
        "targetListPath": "people.staff",
    }
    parsers = {
        "base.json": {"parserType": "xlsx", "sheets": sheets},
        "rents.json": make_parser_config(shop_id, rent, tags, {"target": "unsent"})
        | {"separator": ";"},
        "staff.json": make_parser_config(
            clerk_id, kind="xmlpath", index="all.shop.*.clerk", join=staff_join
        ),
    }
    feeds = [
        feed("base.xlsx", "base.json"),
        feed("rents.csv", "rents.json", encoding="utf-8, iso-8859-1"),
        feed("staff.xml", "staff.json", isOptional=True),
    ]
    settings = {"requiredFeeds": feeds, "mergeKeys": {"Shop": ["id"]}, "prefix": "N-"}
    config_dir = write_settings(tmp_path / "config", parsers, **settings)
    files = {
        "staff.xml": b'<all><shop id="1"><clerk id="b"/><clerk id="a"/></shop></all>',
        "base.xlsx": made_up.build_workbook(
            [["id"], ["1", None, "5.1.2020", "x|y|x"], [None, "rejected"]],
            [["id"], ["S-1.0", "Austria", "corner"], ["S-2", "Nowhere"]],
        ),
        "rents.csv": "id;rent\n1;1.200,5;;größer".encode("iso-8859-1"),
    }
    upload_dir = tmp_path / "landing" / "acme/de/_darkfeeds/upload"
    upload_dir.mkdir(parents=True)
    for mtime, (name, payload) in enumerate(files.items(), start=1):
        (upload_dir / name).write_bytes(payload)
        os.utime(upload_dir / name, (mtime, mtime))

    out_dir = str(tmp_path / "out")
    main(
        [
            "load",
            "--config",
            config_dir,
            "--landing",
            str(tmp_path / "landing"),
            "--out",
            out_dir,
        ]
    )

    warehouse = Warehouse(spark, out_dir)
    (shop,) = collect_dicts(warehouse.read("collections/shop"))
    expected = {
        "channel": "dark",
        "country": "de",
        "id": 1,
        "source_country": "Austria",
        "note": "corner",
        "opened": datetime(2020, 1, 5),
        "rent": 1200.5,
        "unsent": None,
        "tags": ["x", "y", "größer"],
        "people": {"staff": [{"id": "b"}, {"id": "a"}]},
    }
    assert {key: shop[key] for key in expected} == expected
    assert shop["doc_id"].startswith("de_acme_N-shop:")
    assert (warehouse.read("rejects").count(), warehouse.read("orphans").count()) == (
        1,
        1,
    )


def test_placeholders_without_known_markets_are_rejected(spark, tmp_path):
    path_args = ["--landing", str(tmp_path), "--out", str(tmp_path / "out")]
    with pytest.raises(SystemExit, match="placeholders"):
        main(["load", "--config", str(EXAMPLE_SETTINGS), *path_args])


def test_cli_list_run_and_show_commands(spark, small_tables, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(["run", "date_gaps", "--data", small_tables, "--out", str(tmp_path)])
    main(["show", "date_gaps", "--out", str(tmp_path)])
    assert capsys.readouterr().out.count("gap_seconds") == 2
