"""Tests for maintenance jobs run in sequence against the same document store."""

import json

import pytest

from feedmill.plans import loads, maintenance
from feedmill.plans.inputs import open_document_store
from feedmill.sinks.store import DocumentStore
from feedmill.statements import render_job_sql
from tests import made_up
from tests.frames import collect_dicts, create_df
from tests.runs import query_duckdb, assert_same_rows


def test_update_and_delete_apply_to_existing_typed_collection(spark, tmp_path):
    metadata = {"channel": "live", "brands": ["acme"], "country": "de"}
    base_doc = metadata | {
        "collection_name": "dealer",
        "doc_json": '{"dealer_name": "Stored"}',
    }
    data_dir = made_up.write_tables(
        tmp_path / "data",
        markets=[made_up.market(1, "dealer")],
        stored_docs=[
            base_doc | {"stored_id": "own"},
            base_doc | {"stored_id": "far", "country": "jp"},
        ],
        dealer_rows=[{"market_id": 1, "dealer_id": "1", "dealer_name": "Coming"}],
    )
    output_dir = str(tmp_path / "out")
    store = open_document_store(spark, data_dir, output_dir)
    schema = """doc_id STRING, dealer_name STRING, channel STRING, brands ARRAY<STRING>,
        country STRING"""
    loaded_df = create_df(
        spark, schema, [metadata | {"doc_id": "loaded", "dealer_name": "Loaded"}]
    )
    store.warehouse.commit(store.change("dealer", loaded_df))

    updated_df = maintenance.update_where(spark, data_dir, output_dir).select(
        "stored_id", "changed"
    )
    assert_same_rows(updated_df, [("own", True), ("loaded", True), ("far", False)])
    deleted = collect_dicts(
        maintenance.delete_where(spark, data_dir, output_dir), "stored_id"
    )
    assert [json.loads(row["doc_json"])["dealer_name"] for row in deleted] == [
        "Loaded",
        "Stored",
    ]
    remaining_df = open_document_store(spark, data_dir, output_dir).documents()
    assert_same_rows(remaining_df.select("doc_id", "soft_del"), [("far", None)])


def test_load_starts_from_post_maintenance_state(spark, tmp_path):
    base_doc = {
        "channel": "live",
        "collection_name": "jpcar",
        "country": "de",
        "doc_json": "{}",
    }
    data_dir = made_up.write_tables(
        tmp_path / "data",
        markets=[made_up.market(1, "jpcar"), made_up.market(2, "jpcar", brand="bolt")],
        stored_docs=[
            base_doc | {"stored_id": flag, "soft_del": flag, "brands": ["bolt"]}
            for flag in "01"
        ],
        feed_files=[made_up.make_landed_file(5, "feed_1.csv", "h,h\nmake,model")],
    )
    maintenance.delete_where(spark, data_dir, str(tmp_path / "out"))
    cars_df = loads.load_jpcar_csvs(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(cars_df.select("stored_id", "file_id"), [("0", None), (None, 5)])


def test_interrupted_rollback_completes_on_next_run(
    spark, small_tables, tmp_path, monkeypatch
):
    def fail_save(*args):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(DocumentStore, "save", fail_save)
        maintenance.restore_scope(spark, small_tables, str(tmp_path))
    result_df = maintenance.restore_scope(spark, small_tables, str(tmp_path))
    assert_same_rows(
        result_df, query_duckdb(small_tables, render_job_sql(maintenance.restore_scope))
    )
    assert not result_df.filter("origin = 'restored'").isEmpty()
