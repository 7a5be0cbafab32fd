"""Tests for externally registered custom readers. All formats and files are synthetic."""

import json

import pytest

from feedmill.plans.onboarding import load_configured_feed
from feedmill.settings.values import SettingsError
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources.readers import register_reader
from tests import made_up


def field(target, index, **settings):
    return {"target": target, "source": {"index": index}, **settings}


def write_parser_settings(folder, **parsers):
    """Write settings for a market with one feed read by all `parsers`, keyed by model name."""
    entries = [{"type": model, "config": f"{model}.json"} for model in parsers]
    market = {
        "name": next(iter(parsers)),
        "feedPathPrefix": "acme/de/feeds/upload/",
        **{"brands": ["acme"], "owner": "acme", "country": "de"},
        "requiredFeeds": [{"filePattern": ".*", "parserConfigurations": entries}],
    }
    files = {f"parsers/{model}.json": parser for model, parser in parsers.items()}
    for name, content in (
        files | {"markets/de.json": {"configurations": [market]}}
    ).items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(json.dumps(content))
    return folder


def load(spark, folder, contents, **parsers):
    files = [
        made_up.make_landed_file(file_id, "feed", content)
        for file_id, content in enumerate(contents, 1)
    ]
    data_dir = made_up.write_tables(folder / "in", feed_files=files)
    out_dir = str(folder / "out")
    documents_df = load_configured_feed(
        spark, data_dir, out_dir, write_parser_settings(folder, **parsers)
    )
    result_df = documents_df.select("doc_id", "country", "doc_json")
    return sorted(result_df.collect()), Warehouse(spark, out_dir)


def test_custom_reader_rows_are_validated_cast_enriched_and_stored(spark, tmp_path):
    register_reader(
        "tables", lambda payload, sheet_no: [["id"], *json.loads(payload)[sheet_no]]
    )
    fields = [field("size", 0, valueType="integer", validations={"mandatory": True})]
    parser = {
        "parserType": "tables",
        "sheets": [{"index": n, "fields": fields} for n in (2, 0)],
    }
    contents = [
        "[[[1]], [], []]",
        '[[[2.5], ["N/A"]], [[9]], [["3"], [null]]]',
        "[[[4]]]",
        "",
    ]
    documents, warehouse = load(spark, tmp_path, contents, shoe=parser)
    assert documents == [
        ("de_acme_shoe:2:0:1", "de", '{"size":3}'),
        ("de_acme_shoe:2:1:1", "de", '{"size":2}'),
    ]
    assert sorted(row.message for row in warehouse.read("rejects").collect()) == [
        f"sheet: {sheet_no}, Item: 2, error: Field 'size' cannot be NULL."
        for sheet_no in (0, 2)
    ]
    assert dict(
        warehouse.read("ledger").select("file_id", "reason").dropna().collect()
    ) == {
        3: "the reader tables failed: IndexError('list index out of range')",
        4: "no bytes",
    }


def test_file_loads_one_model_per_parser_and_is_rejected_if_any_parser_fails(
    spark, tmp_path
):
    register_reader(
        "trailer", lambda payload, _: [["total"], [int(payload.split()[-1])]]
    )
    sheets = [{"fields": [field("text", 0)]}]
    parsers = {"line": "csv", "total": "trailer"}
    parsers = {
        model: {"parserType": parser_type, "sheets": sheets}
        for model, parser_type in parsers.items()
    }
    documents, warehouse = load(
        spark, tmp_path, ["h\n7", "h\nno total", 'h\n"open\n8'], **parsers
    )
    assert [row.doc_id for row in documents] == ["de_acme_line:1:0:1", "total:1:1:1"]
    outcomes = dict(warehouse.read("ledger").select("file_id", "outcome").collect())
    assert outcomes == {1: "processed", 2: "rejected", 3: "rejected"}
    report_df = warehouse.read("report").select("file_id", "model", "passed")
    assert sorted(report_df.collect()) == [(1, "line", 1), (1, "total", 1)]


def test_rejects_unregistered_parser_types_and_builtin_overrides(spark, tmp_path):
    with pytest.raises(SettingsError, match="parserType must be one of csv"):
        load(spark, tmp_path, [], shoe={"parserType": "unknown", "sheets": []})
    with pytest.raises(ValueError, match="built-in"):
        register_reader("csv", lambda payload, sheet_no: [])
