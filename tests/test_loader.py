"""Tests for incremental loads across runs or micro-batches, and for market-specific rules."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name, lit

from feedmill import layouts
from feedmill.loader import Loader
from feedmill.operators.rules import MarketRules
from feedmill.plans.loads import load_resume_history
from feedmill.sinks.folders import scratch
from feedmill.sinks.store import DocumentStore
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources.tables import empty_table
from feedmill.statements import render_job_sql
from feedmill.streaming.backfill import backfill
from feedmill.streaming.dealer_sets import DealerSetLoader
from feedmill.streaming.files import start_ingest, start_watch
from feedmill.streaming.messages import stream_dispatch
from feedmill.streaming.rows import start_parse_report, stream_parse_report
from tests.frames import create_df
from tests.made_up import (
    make_landed_file,
    market,
    build_workbook_parts,
    write_tables,
    build_zip,
)
from tests.runs import query_duckdb, assert_same_rows

SERVICES_XML = """<network>
    <dealer id="1"><services><service><code>wash</code></service></services></dealer>
    <dealer id="9"><services><service><code>tyres</code></service></services></dealer></network>"""
DEALER_FILES = [
    make_landed_file(1, "services.xml", SERVICES_XML),
    make_landed_file(2, "dealers.txt", f"header\n{1:<12}Old name\n{2:<12}"),
    make_landed_file(3, "updates.csv", "id,name\n1,New name"),
    make_landed_file(4, "updates.csv", "id,name\n1,Too late"),
]


def make_loader(spark, warehouse_dir, layout, markets=None, **options):
    store = DocumentStore(
        Warehouse(spark, str(warehouse_dir)), empty_table(spark, "stored_docs")
    )
    market_rows = markets or [market(1, layout.name)]
    return Loader(store, create_df(spark, "markets", market_rows), [layout], **options)


def assert_dealer_set_is_loaded(warehouse):
    dealers_df = warehouse.read("collections/dealer").select(
        "dealer_name", "services.code"
    )
    assert_same_rows(dealers_df, [("New name", ["wash"])])
    ledger_df = warehouse.read("ledger").select("file_id", "outcome", "delivery_id")
    assert_same_rows(
        ledger_df, [*((n, "processed", 3) for n in (1, 2, 3)), (4, "waiting", None)]
    )
    assert_same_rows(warehouse.read("rejects").select("file_id", "row_no"), [(2, 2)])
    assert_same_rows(
        warehouse.read("orphans").select("row_no", "reason"), [(2, "no_parent")]
    )
    assert_same_rows(
        warehouse.read("report").select("file_id"), [(1,), (2,), (3,), (4,)]
    )


def test_later_run_completes_file_set_and_rerun_is_idempotent(spark, tmp_path):
    for file_count in (2, 4, 4):
        files_df = create_df(spark, "feed_files", DEALER_FILES[:file_count])
        make_loader(spark, tmp_path, layouts.DEALER).load(files_df)
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.version == 2
    assert_dealer_set_is_loaded(warehouse)


def test_stream_retains_pending_file_payloads_across_batches(spark, tmp_path):
    def start_query(files, warehouse, name):
        return start_ingest(
            files, make_loader(spark, warehouse.root, layouts.DEALER), name=name
        )

    data_dir = write_tables(tmp_path / "data", feed_files=DEALER_FILES)
    output_dir = str(tmp_path / "out")
    warehouse = backfill(
        data_dir,
        "feed_files",
        Warehouse(spark, output_dir),
        start_query,
        "ingest",
        "file_id",
        2,
    )
    assert warehouse.version == 2
    assert_dealer_set_is_loaded(warehouse)
    assert_same_rows(warehouse.read("held_files").select("file_id"), [(4,)])


def test_backfill_reads_source_in_place_in_bounded_batches(spark, tmp_path):
    rows = [
        {"row_id": n, "market_id": 1, "feed_no": 1, "color": "red"} for n in range(30)
    ]
    create_df(spark, "car_rows", rows).repartition(3).write.parquet(
        f"{tmp_path}/car_rows.parquet"
    )
    target = Warehouse(spark, str(tmp_path / "out"))
    warehouse = backfill(
        str(tmp_path), "car_rows", target, start_parse_report, "r", "row_id", 1, 1
    )
    assert (warehouse.version, warehouse.read("parse_report").first().total) == (3, 30)
    written_dirs = {
        path.relative_to(warehouse.root).parts[0]
        for path in tmp_path.glob("out/**/*.parquet")
    }
    assert written_dirs == set(warehouse.tables)


def test_watch_reloads_overwritten_file_and_rejects_empty_file(spark, tmp_path):
    feed_path = tmp_path / "landing" / "acme/de/feeds/upload/feed_a b.csv"
    feed_path.parent.mkdir(parents=True)
    uploads = [
        ("maker,model\nA,one", "one"),
        ("maker,model\nA,two", "two"),
        ("", "two"),
    ]
    for mtime, (content, expected) in [*enumerate(uploads, 1), (3, uploads[-1])]:
        feed_path.write_text(content)
        os.utime(feed_path, (mtime, mtime))
        loader = make_loader(spark, tmp_path / "out", layouts.JPCAR)
        query = start_watch(
            f"{tmp_path}/landing", loader.store.warehouse, loader.batch_changes
        )
        query.awaitTermination()
        assert_same_rows(
            loader.store.collection("jpcar").select("model_name"), [(expected,)]
        )
    ledger_df = loader.store.warehouse.read("ledger").select("outcome", "reason")
    assert_same_rows(
        ledger_df, [("processed", None), ("processed", None), ("rejected", "no bytes")]
    )
    assert loader.store.warehouse.version == 3


def test_late_invalid_file_rolls_back_streamed_set_and_restores_stored_dealers(
    spark, tmp_path
):
    metadata = {
        "channel": "live",
        "collection_name": "dealer",
        "brands": ["acme"],
        "country": "de",
    }
    document = metadata | {"stored_id": "s", "doc_json": '{"dealer_name": "Stored"}'}
    stored_df = create_df(spark, "stored_docs", [document])
    markets = [market(1, "dealer")]
    warehouse = Warehouse(spark, str(tmp_path))
    loader = DealerSetLoader(warehouse, create_df(spark, "markets", markets), stored_df)
    late_files = [
        make_landed_file(5, "services.xml", "", minute=1.5),
        make_landed_file(6, "services.xml", "<network/>", 1.6),
    ]
    steps = [
        (DEALER_FILES, "New name", 1),
        (late_files[:1], "Stored", 0),
        (late_files, "New name", 0),
    ]
    for files, expected_name, orphan_count in steps:
        with scratch(spark) as stage:
            warehouse.commit(
                loader.batch_changes(create_df(spark, "feed_files", files), stage)
            )
        assert_same_rows(
            warehouse.read("collections/dealer").select("dealer_name"),
            [(expected_name,)],
        )
        assert warehouse.read("orphans").count() == orphan_count


def test_second_load_rewrites_only_partitions_in_scope(spark, tmp_path):
    markets = [
        market(1, "jpcar", lifecycle_owner="far", lifecycle_join="or"),
        market(2, "jpcar", country="jp", owner_name="far"),
        market(3, "jpcar", country="us"),
    ]
    files = [
        make_landed_file(n, "feed_a.csv", f"maker,model\nA,{n}")
        | {"folder": f"acme/{country}/feeds/upload/"}
        for n, country in enumerate(["de", "jp", "us", "de"])
    ]
    paths_by_run = []
    for file_count in (3, 4):
        loader = make_loader(spark, tmp_path, layouts.JPCAR, markets)
        loader.load(create_df(spark, "feed_files", files[:file_count]))
        cars_df = loader.store.collection("jpcar")
        paths_by_run.append(
            dict(cars_df.select("country", input_file_name()).collect())
        )
    assert_same_rows(
        cars_df.select("country", "model_name"), [("de", "3"), ("us", "2")]
    )
    assert (
        paths_by_run[0]["us"] == paths_by_run[1]["us"]
        and paths_by_run[0]["de"] != paths_by_run[1]["de"]
    )


def test_header_with_empty_shared_strings_has_too_few_columns_and_deletes_nothing(
    spark, tmp_path
):
    def build_row_xml(*indices):
        return (
            "<row>"
            + "".join(f'<c t="s"><v>{index}</v></c>' for index in indices)
            + "</row>"
        )

    headers = [build_row_xml(0, 0, 0, 0), build_row_xml(0, 1, 1, 1)]
    shared_strings = "<si><t>h</t></si><si><t/></si>"
    workbooks = [
        build_zip(
            build_workbook_parts([header + build_row_xml(*[0] * 5)], shared_strings)
        )
        for header in headers
    ]
    loader = make_loader(spark, tmp_path, layouts.CAR)
    loader.load(
        create_df(
            spark,
            "feed_files",
            [
                make_landed_file(n, "feed_a.xlsx", workbook)
                for n, workbook in enumerate(workbooks)
            ],
        )
    )
    assert_same_rows(loader.store.collection("car").select("file_id"), [(0,)])


def test_late_malformed_and_fully_rejected_files_do_not_overwrite_data(spark, tmp_path):
    current_file = make_landed_file(
        1, "feed_a.csv", "maker,model\nA,current", minute=50
    )
    other_files = [
        make_landed_file(2, "feed_b.csv", "maker,model\nA,late", minute=10),
        make_landed_file(
            3, "feed_c.csv", 'maker,model\nA,good\nA,"never closed', minute=60
        ),
        make_landed_file(4, "feed_d.csv", "maker,model\nA,N/A", minute=70),
    ]
    for files in ([current_file], [current_file, *other_files]):
        loader = make_loader(spark, tmp_path, layouts.JPCAR)
        loader.load(create_df(spark, "feed_files", files))
    assert_same_rows(
        loader.store.collection("jpcar").select("model_name"), [("current",)]
    )
    rejected_df = loader.store.warehouse.read("ledger").filter("outcome = 'rejected'")
    assert_same_rows(rejected_df.select("file_id"), [(3,)])


@pytest.mark.parametrize("minutes", [(0, 0, 0), (0, 5, 5), (0, 0.001, 0.002)])
def test_backlog_loads_in_two_runs_with_equal_or_close_timestamps(
    spark, tmp_path, minutes
):
    contents = {n: "maker,model" + "\nA,B" * n for n in (1, 2, 3)}
    files = [
        make_landed_file(n, "feed_a.csv", contents[n], minute)
        for n, minute in zip(contents, minutes)
    ]
    data_dir = write_tables(
        tmp_path / "data", feed_files=files, markets=[market(1, "jpcar")]
    )
    history_df = load_resume_history(spark, data_dir, str(tmp_path / "out"))
    counts_df = history_df.select("file_id", "docs_deleted", "docs_inserted")
    assert_same_rows(counts_df, [(1, 0, 1), (2, 1, 2), (3, 2, 3)])
    assert Warehouse(spark, str(tmp_path / "out")).version == 2


def test_rules_apply_per_market_and_fully_filtered_delivery_deletes_nothing(
    spark, tmp_path
):
    def drop_vans(tables):
        return {"jpcar": tables["jpcar"].filter("model_name <> 'van'")}

    def add_maker_table(tables):
        return tables | {"maker": tables["jpcar"].withColumn("model_name", lit("any"))}

    rules = [
        MarketRules(
            "country = 'de'", before_merge=[drop_vans], after_merge=[add_maker_table]
        )
    ]
    markets = [market(1, "jpcar"), market(2, "jpcar", country="jp")]
    files = [
        make_landed_file(1, "feed_a.csv", "maker,model\nA,car\nA,van"),
        make_landed_file(2, "feed_b.csv", "maker,model\nA,van"),
        make_landed_file(3, "feed_c.csv", "maker,model\nA,van")
        | {"folder": "acme/jp/feeds/upload/"},
    ]
    loader = make_loader(spark, tmp_path, layouts.JPCAR, markets, rules=rules)
    loader.load(create_df(spark, "feed_files", files))
    expected_by_collection = {
        "jpcar": [("de", "car"), ("jp", "van")],
        "maker": [("de", "any")],
    }
    for name, expected in expected_by_collection.items():
        assert_same_rows(
            loader.store.collection(name).select("country", "model_name"), expected
        )


@pytest.mark.parametrize(
    ("job", "commits_first"),
    [(stream_dispatch, True), (stream_dispatch, False), (stream_parse_report, True)],
)
def test_batch_is_applied_exactly_once_despite_crash_before_or_after_commit(
    spark, small_tables, tmp_path, monkeypatch, job, commits_first
):
    original_commit = Warehouse.commit

    def fail_after_first_batch(warehouse, changes, batch=None):
        is_first_batch = warehouse.version == 0
        if is_first_batch or commits_first:
            original_commit(warehouse, changes, batch)
        if not is_first_batch:
            raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Warehouse, "commit", fail_after_first_batch)
        job(spark, small_tables, str(tmp_path))
    resumed_df = job(spark, small_tables, str(tmp_path))
    assert_same_rows(resumed_df, query_duckdb(small_tables, render_job_sql(job)))
    assert Warehouse(spark, str(tmp_path)).version == 3
