"""Edge case tests that run individual jobs on minimal synthetic input, one rule per test."""

import pytest

from feedmill.operators.rules import MarketRules
from feedmill.plans import (
    audits,
    catalogue,
    combining,
    documents,
    imports,
    joining,
    onboarding,
)
from tests.made_up import make_landed_file, market, message, write_tables
from tests.runs import OutputTables, assert_same_rows


@pytest.mark.parametrize(
    ("job", "table", "members"),
    [
        (combining.group_rows, "car_groups", "listings"),
        (imports.load_mapping_tables, "mapping_documents", "mapping_table"),
        (joining.join_group_members, "groups", "dealers"),
    ],
)
def test_group_spanning_multiple_blocks_is_written_as_one_record(
    spark, tmp_path, job, table, members
):
    ids = list(range(0, 250_000, 10))
    fields = dict.fromkeys(["group_id", "dealer_id", "dealer_name"], "1")
    row = fields | {
        "market_id": 1,
        "feed_no": 1,
        "object_key": "a/b/feed_map_de_r.xlsx",
    }
    rows = [row | {"row_id": row_id} for row_id in reversed(ids)]
    tables = dict.fromkeys(["car_rows", "mapping_rows", "dealer_rows"], rows)
    job(
        spark,
        write_tables(tmp_path, group_rows=rows[:1], **tables),
        str(tmp_path / "out"),
    )
    output_df = OutputTables(spark, str(tmp_path / "out")).read(table)
    assert output_df.select(f"{members}.row_id").collect() == [(ids,)]


def test_object_key_must_be_string_in_first_record_of_valid_json(spark, tmp_path):
    messages = [
        message(1, "key", 5),
        message(2, {"a": "b/c/d"}),
        message(3, 7),
        message(4, "key"),
    ]
    messages[-1]["event_json"] += ',"x":1'
    dispatched_df = catalogue.dispatch_notifications(
        spark, write_tables(tmp_path, notifications=messages)
    )
    expected = [(1, "key"), (2, None), (3, None), (4, None)]
    assert_same_rows(dispatched_df.select("notice_id", "object_key"), expected)


def test_volume_check_compares_header_only_file_with_last_loaded_delivery(
    spark, tmp_path
):
    def build_dealer_feed(count):
        return "header" + "".join(
            f"\n{dealer_id:<12}Name" for dealer_id in range(count)
        )

    contents = [
        build_dealer_feed(10),
        "id,name",
        build_dealer_feed(1),
        build_dealer_feed(0),
        "id,name\n1,Name",
    ]
    names = [
        "updates.csv" if text.startswith("id") else "dealers.txt" for text in contents
    ]
    files = [
        make_landed_file(file_id, *file)
        for file_id, file in enumerate(zip(names, contents))
    ]
    data_dir = write_tables(tmp_path, feed_files=files, markets=[market(1, "dealer")])
    expected = [(2, "dealer", 1, 0, 1, 10), (3, "dealer", 1, 0, 0, 10)]
    assert_same_rows(audits.check_delivery_volume(spark, data_dir), expected)


def test_rules_can_read_metadata_ids_and_custom_columns_after_merge(spark, tmp_path):
    def add_label(tables):
        return tables | {
            "person": tables["person"].selectExpr("*", "upper(country) AS label")
        }

    def filter_german_rows(tables):
        is_german = "label = 'DE' AND country = 'de' AND doc_id LIKE 'de_acme_%'"
        return tables | {"person": tables["person"].filter(is_german)}

    person = dict.fromkeys(["person_id", "first_name", "last_name"], "x") | {
        "feed_no": 1
    }
    data_dir = write_tables(
        tmp_path,
        markets=[market(1, "person"), market(2, "person", country="jp")],
        person_rows=[person | {"row_id": i, "market_id": i} for i in (1, 2)],
    )
    rules = MarketRules(
        "true", before_merge=[add_label], after_merge=[filter_german_rows]
    )
    result_df = documents.apply_custom_rules(spark, data_dir, [rules])
    assert_same_rows(result_df.select("row_id", "country"), [(1, "de")])


def test_duplicate_json_keys_are_tolerated_in_notifications_and_configs(
    spark, tmp_path
):
    record = '{"eventName": 1, "eventName": 2, "s3": {"object": {"key": "b/c/feeds/upload/x_y"}}}'
    notification = message(1, None) | {
        "event_json": f'{{"Records": [{record}, {{"n": 1, "n": 2}}]}}'
    }
    config_json = '{"parserType": "csv", "sheets": [{"skip":1, "skip":1, "fields": [{"target": "age"}]}]}'
    config = {
        "config_id": 1,
        "market_id": 1,
        "feed_no": 1,
        "model": "person",
        "config_json": config_json,
    }
    data_dir = write_tables(
        tmp_path, notifications=[notification], parser_configs=[config]
    )
    dispatched_df = catalogue.dispatch_notifications(spark, data_dir).select(
        "notice_id", "brand", "job"
    )
    assert dispatched_df.collect() == [(1, "b", "feeds")]
    assert onboarding.check_parser_configs(spark, data_dir).collect() == []
