"""Tests for the tables that jobs write to their output folder, in addition to their results."""

import json
from collections import Counter
from pathlib import Path

import pytest

from feedmill.operators.reports import COUNT_COLUMNS
from feedmill.plans.inputs import open_document_store
from feedmill.sources.tables import CELL_COLUMNS
from tests.by_hand.jobs import by_hand
from tests.by_hand.reading import integer, value
from tests.frames import collect_dicts
from tests.runs import assert_same_rows


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize(
        ("dataset", "job"), [("awkward", job) for job in jobs]
    )


@pytest.fixture
def written(runs, dataset, job):
    return runs.written(dataset, job)


@pytest.fixture
def result(runs, dataset, job):
    return runs.result(dataset, job).to_pylist()


@pytest.fixture
def hand(runs, dataset):
    return by_hand(runs.datasets[dataset].folder)


def column(warehouse, name, *tables):
    rows = (
        row
        for table in tables
        for row in collect_dicts(warehouse.read(table).select(name))
    )
    return sorted(row[name] for row in rows if row[name] is not None)


@parametrize_jobs("load_all_markets")
def test_main_load_writes_ledger_report_and_quarantine(written, hand):
    ledger_columns = ("file_id", "market_id", "delivery_id", "outcome", "archive_key")
    assert_same_rows(written.read("ledger").select(*ledger_columns), hand.feed_ledger())
    report_columns = (
        "file_id",
        "model",
        "market_id",
        "channel",
        "import_date",
        *COUNT_COLUMNS,
    )
    assert_same_rows(written.read("report").select(*report_columns), hand.load_report())
    assert_same_rows(written.read("rejects").drop("cells"), hand.load_reject_log())
    assert (
        written.read("ledger")
        .filter("outcome = 'rejected' AND reason IS NULL")
        .isEmpty()
    )


@parametrize_jobs("load_all_markets")
def test_collections_are_typed_partitioned_by_channel_and_have_unique_ids(written):
    collections = [
        table for table in written.tables if table.startswith("collections/")
    ]
    doc_ids = column(written, "doc_id", *collections)
    assert len(collections) == 8 and len(doc_ids) == len(set(doc_ids))
    dealers_df = written.read("collections/dealer")
    assert dict(dealers_df.dtypes)["dealer_id"] == "bigint"
    assert (
        dict(dealers_df.dtypes)["services"] == "array<struct<code:string,title:string>>"
    )
    partitions = {Path(file).parent.parent.name for file in dealers_df.inputFiles()}
    assert partitions == {"channel=live", "channel=dark"}


@parametrize_jobs(
    *("load_all_markets", "load_resume_history", "load_notified_files", "feed_ledger"),
    *("stream_feed_sets", "stream_dealer_loads", "stream_announced_loads"),
)
def test_rerun_commits_no_new_version(runs, dataset, job, written):
    assert_same_rows(runs.run(dataset, job), runs.result(dataset, job))
    assert runs.written(dataset, job).version == written.version


@parametrize_jobs("load_csv_folder", "join_nest_list")
def test_rerun_leaves_tables_unchanged(runs, dataset, job, written):
    runs.run(dataset, job)
    for table in written.tables:
        assert_same_rows(runs.written(dataset, job).read(table), written.read(table))


@parametrize_jobs("feed_ledger")
def test_each_delivery_has_one_log(written, hand):
    logs_df = written.read("delivery_logs").select("delivery_id", "files.file_id")
    expected = [
        (d[-1].file_id, sorted(file.file_id for file in d)) for d in hand.deliveries
    ]
    assert_same_rows(logs_df, expected)


@parametrize_jobs("cast_loss_audit")
def test_each_value_lost_in_cast_has_a_warning(written, result):
    assert (
        written.read("warnings").distinct().count()
        == sum(row["lost"] for row in result)
        > 0
    )


@parametrize_jobs("dispatch_notifications")
def test_dispatch_launches_routed_messages_and_quarantines_those_without_a_key(
    written, result
):
    outcomes = Counter(column(written, "outcome", "dispatch"))
    assert outcomes["launch"] == sum(row["job"] is not None for row in result)
    assert outcomes["set_aside"] == sum(row["object_key"] is None for row in result)


@parametrize_jobs("stream_dispatch")
def test_each_launch_is_written_once(written, result):
    launched_ids = column(written, "notice_id", "launches")
    assert (
        len(launched_ids)
        == len(set(launched_ids))
        == sum(row["launches"] for row in result)
    )


@parametrize_jobs("quarantine_rows")
def test_every_person_row_is_written_to_exactly_one_output(written, hand):
    expected = sorted(row.row_id for row in hand.table("person_rows"))
    assert column(written, "row_id", "accepted", "quarantine") == expected


@parametrize_jobs("stream_parse_report")
def test_every_non_empty_streamed_row_is_written_to_exactly_one_output(written, hand):
    rows = map(vars, hand.table("car_rows"))
    non_empty_ids = [
        r["row_id"] for r in rows if any(value(r[c]) for c in CELL_COLUMNS["car_rows"])
    ]
    assert column(written, "row_id", "accepted", "rejected") == sorted(non_empty_ids)


@parametrize_jobs("export_documents")
def test_exported_json_lines_match_documents(written, result):
    texts = (
        path.read_text("utf-8")
        for path in Path(written.root).glob("*/dealer_export/*.json")
    )
    lines = [line for text in texts for line in text.split("\n") if line]
    assert sorted(lines) == sorted(row["document"] for row in result)
    assert all("address" in json.loads(line) for line in lines)


@parametrize_jobs("build_person_documents")
def test_person_export_round_trips(written):
    persons_df = written.read("persons")
    exported_df = written.spark.read.json(
        written.folders["person_export"], persons_df.schema
    )
    assert_same_rows(exported_df, persons_df)


@parametrize_jobs("map_value_list", "map_zipped_structs", "map_list_child_struct")
def test_arrays_are_empty_rather_than_null(written):
    dealers_df = written.read("dealers")
    for name in (
        name for name, dtype in dealers_df.dtypes if dtype.startswith("array")
    ):
        arrays = [row[name] for row in collect_dicts(dealers_df.select(name))]
        assert [] in arrays and None not in arrays


@parametrize_jobs("replace_scope")
def test_every_stored_person_is_retained_or_backed_up(written, hand):
    stored_ids = [
        d.stored_id for d in hand.table("stored_docs") if d.collection_name == "person"
    ]
    assert column(written, "stored_id", "collections/person", "displaced") == sorted(
        stored_ids
    )
    assert set(column(written, "channel", "displaced")) == {"live"}


@parametrize_jobs("delete_where")
def test_every_stored_document_is_retained_or_in_deleted_table(written, hand):
    stored_ids = sorted(document.stored_id for document in hand.table("stored_docs"))
    assert column(written, "stored_id", "stored_docs", "deleted") == stored_ids


@parametrize_jobs("update_where")
def test_update_changes_only_soft_delete_flags_and_is_idempotent(
    runs, dataset, job, written, hand
):
    flags = {
        row["stored_id"]: row["soft_del"]
        for row in runs.result(dataset, job).to_pylist()
    }
    stored_docs = hand.table("stored_docs")
    expected = [
        vars(d) | {"soft_del": flags.get(d.stored_id, d.soft_del)} for d in stored_docs
    ]
    store = open_document_store(written.spark, hand.folder, written.root)
    documents_df = store.documents().select(*expected[0])
    assert_same_rows(documents_df, [tuple(row.values()) for row in expected])
    assert not any(runs.run(dataset, job).column("changed").to_pylist())


@parametrize_jobs("upsert_by_key")
def test_upsert_is_idempotent(runs, dataset, job, written):
    runs.run(dataset, job)
    table = "collections/person"
    assert_same_rows(runs.written(dataset, job).read(table), written.read(table))


@parametrize_jobs("restore_scope")
def test_failed_markets_are_reported_and_leave_no_documents(written):
    failed_ids = set(column(written, "market_id", "failed_loads"))
    assert failed_ids and not failed_ids & set(
        column(written, "market_id", "collections/person")
    )


@parametrize_jobs(
    "load_all_markets",
    "replace_scope",
    "append_collection",
    "upsert_by_key",
    "restore_scope",
)
def test_stored_document_text_is_preserved_verbatim(written, hand):
    original = {
        document.stored_id: document.doc_json for document in hand.table("stored_docs")
    }
    docs_df = open_document_store(written.spark, hand.folder, written.root).documents()
    actual = dict(
        docs_df.filter("stored_id IS NOT NULL")
        .select("stored_id", "doc_json")
        .collect()
    )
    assert actual.items() <= original.items() and {"", "[]"} <= set(actual.values())


@pytest.mark.parametrize(
    ("dataset", "job", "table"),
    [("awkward", "delete_where", "deleted")]
    + [("awkward", job, "displaced") for job in ("replace_scope", "restore_scope")],
)
def test_rerun_preserves_previous_backups(runs, dataset, job, table, written):
    backup = written.read(table).toArrow()
    runs.run(dataset, job)
    assert runs.written(dataset, job).folders[table] != written.folders[table]
    assert_same_rows(backup, written.read(table))
    assert backup.num_rows


@parametrize_jobs(
    *(
        "append_collection",
        "replace_scope",
        "upsert_by_key",
        "update_where",
        "delete_where",
    ),
    *(
        "restore_scope",
        "load_report",
        "group_rows",
        "load_inferred_folders",
    ),
)
def test_simple_batch_jobs_write_unversioned_parquet_folders(written):
    assert written.folders and not written.version
    assert all(
        written.spark.read.parquet(folder).columns
        for folder in written.folders.values()
    )


@parametrize_jobs("load_inferred_folders")
def test_inferred_types_are_preserved_and_skipped_files_are_quarantined(written, hand):
    explode_expr = (
        "explode(CAST(document AS MAP<STRING, VARIANT>)) AS (column_name, value)"
    )
    values_df = written.read("documents").selectExpr("folder", explode_expr)
    types_df = values_df.selectExpr(
        "folder", "column_name", "lower(schema_of_variant(value))"
    ).distinct()
    assert_same_rows(types_df, [row[:3] for row in hand.scan_csv_inferred() if row[-1]])
    assert {row[2] for row in types_df.collect()} == {
        "bigint",
        "double",
        "boolean",
        "string",
    }
    loaded, quarantined = (
        column(written, "file_id", table) for table in ("documents", "set_aside")
    )
    assert quarantined and set(loaded).isdisjoint(quarantined)


@parametrize_jobs("stream_announced_loads")
def test_every_message_and_file_is_announced_or_quarantined(written, hand):
    for table, key in (("notifications", "notice_id"), ("feed_files", "file_id")):
        input_ids = {getattr(row, key) for row in hand.table(table)}
        assert column(written, key, "arrivals") == sorted(input_ids)
        assert set(column(written, key, "announcements", "set_aside")) == input_ids


@parametrize_jobs("join_nest_list")
def test_rejected_children_are_quarantined(written, hand):
    rows = (row for row in hand.table("household_rows") if row.sheet_no == 1)
    rejected_ids = [
        row.row_id for row in rows if not (value(row.person_id) and value(row.detail))
    ]
    assert column(written, "row_id", "rejected_children") == sorted(rejected_ids) != []


@parametrize_jobs("build_person_documents")
def test_rejected_rows_and_orphaned_children_are_quarantined(written, hand):
    people = hand.table("person_rows")
    children = hand.table("household_rows")
    valid_people = [
        p for p in people if all(map(value, (p.person_id, p.first_name, p.last_name)))
    ]
    parent_keys = {(row.market_id, row.person_id) for row in valid_people}
    invalid_rows = [row for row in people if row not in valid_people]
    matched = [
        c
        for c in children
        if value(c.detail) and (c.market_id, c.person_id) in parent_keys
    ]
    invalid_rows += [child for child in children if child not in matched]
    assert column(written, "row_id", "quarantine") == sorted(
        row.row_id for row in invalid_rows
    )


@parametrize_jobs("stream_upsert_by_key")
def test_streamed_rows_without_a_name_or_key_are_quarantined(written, hand):
    def is_valid(row):
        return (
            value(row.dealer_name)
            and value(row.site_id)
            and integer(row.dealer_id) is not None
        )

    invalid_ids = [row.row_id for row in hand.table("dealer_rows") if not is_valid(row)]
    assert column(written, "row_id", "quarantine") == sorted(invalid_ids) != []


@parametrize_jobs("stream_dealer_loads")
def test_streaming_load_output_matches_batch_load(runs, dataset, written):
    batch_output = runs.written(dataset, "load_dealer_sets")
    for table in ("collections/dealer", "rejects", "orphans"):
        expected_df = batch_output.read(table)
        assert_same_rows(written.read(table).select(*expected_df.columns), expected_df)
    ledger_df = batch_output.read("ledger")
    assert_same_rows(written.read("set_files").select(*ledger_df.columns), ledger_df)


@parametrize_jobs("load_notified_files")
def test_every_message_is_launched_or_quarantined(written, hand):
    notice_ids = sorted({message.notice_id for message in hand.table("notifications")})
    assert column(written, "notice_id", "launches", "set_aside") == notice_ids
