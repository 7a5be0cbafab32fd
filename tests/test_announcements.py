"""Tests for the notification-driven streaming load. All messages and files are synthetic."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from feedmill.sinks.store import DocumentStore
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources.landing import fetch_payloads
from feedmill.sources.tables import SCHEMAS, empty_table
from feedmill.streaming.announcements import AnnouncedFileLoader
from tests import made_up
from tests.frames import create_df

FOLDER = "acme/de/feeds/upload/"


class LandingHarness:
    """Landing area with notification and file streams. Each `run` restarts from persisted state."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.fetched = []
        (root / "landing" / FOLDER).mkdir(parents=True)

    def run(self, messages=(), files=()):
        """Append `(notice_id, name, hour)` and `(file_id, name, hour)` rows, then run the load."""
        rows_by_table = {
            "notifications": [
                made_up.message(notice_id, name and f"{FOLDER}feed_{name}.csv")
                | {"received_at": made_up.START + timedelta(hours=hour)}
                for notice_id, name, hour in messages
            ],
            "feed_files": [
                made_up.make_landed_file(file_id, f"feed_{name}.csv", "", 60 * hour)
                for file_id, name, hour in files
            ],
        }
        for _, name, _ in files:
            (self.root / "landing" / FOLDER / f"feed_{name}.csv").write_text(
                f"h,h\nmake,{name}"
            )
        for table, rows in rows_by_table.items():
            create_df(self.spark, table, rows).write.parquet(
                f"{self.root}/{table}", "append"
            )
        read_stream = self.spark.readStream.load
        streams = (
            read_stream(f"{self.root}/{table}", "parquet", SCHEMAS[table])
            for table in rows_by_table
        )
        query = self.loads().start(*streams)
        query.awaitTermination()
        return query

    def loads(self):
        markets_df = create_df(self.spark, "markets", [made_up.market(1, "jpcar")])
        warehouse = Warehouse(self.spark, f"{self.root}/out")
        stored_docs_df = empty_table(self.spark, "stored_docs")
        return AnnouncedFileLoader(warehouse, markets_df, stored_docs_df, self._fetch)

    def written(self, table, *exprs):
        return sorted(self.loads().warehouse.read(table).selectExpr(*exprs).collect())

    def _fetch(self, listing_df):
        self.fetched.append(sorted(row.file_id for row in listing_df.collect()))
        return fetch_payloads(listing_df, f"{self.root}/landing")


def test_stream_join_handles_out_of_order_events_late_data_and_crash_recovery(
    harsh_spark, tmp_path, monkeypatch
):
    harness = LandingHarness(harsh_spark, tmp_path)
    original_commit = Warehouse.commit
    initial_messages = [
        (1, "a", 1),
        (1, "a", 1),
        (2, None, 1),
        (3, "never", 2),
        (4, "c", 3),
        (5, "d", 125),
    ]
    query = harness.run(
        [*initial_messages, (6, "e", 124.01)], [(1, "a", 0), (2, "b", 1), (5, "e", 100)]
    )
    assert query.recentProgress[0].stateOperators[0].operatorName == "symmetricHashJoin"

    def commit_then_fail(warehouse, *args, **kwargs):
        original_commit(warehouse, *args, **kwargs)
        raise OSError("the machine is lost before Spark notes the batch as done")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "commit", commit_then_fail)
        harness.run([(1, "a", 1), (7, "b", 25)], [(3, "c", 2), (4, "d", 101)])
    harness.run()
    harness.loads().close()

    assert harness.fetched == [[1], [2, 3, 4]]
    assert harness.written("announcements", "notice_id", "file_id") == [
        (1, 1),
        (4, 3),
        (5, 4),
        (7, 2),
    ]
    assert harness.written("ledger", "file_id", "outcome") == [
        (file_id, "processed") for file_id in range(1, 5)
    ]
    assert harness.written("set_aside", "reason", "coalesce(notice_id, -file_id)") == [
        *[
            ("late", -3),
            ("late", 7),
            ("no key", 2),
            ("unannounced", -5),
            ("unannounced", -2),
        ],
        *[("unmatched", 3), ("unmatched", 4), ("unmatched", 6)],
    ]
    loader = harness.loads()
    cars_df = DocumentStore(loader.warehouse, loader.stored_docs).collection("jpcar")
    assert cars_df.select("model_name").collect() == [("d",)]


def test_fetch_payloads_reads_only_listed_keys_under_root(spark, tmp_path):
    (tmp_path / "in/a").mkdir(parents=True)
    for name in ("in/a/here", "outside"):
        (tmp_path / name).write_text("text")
    listing = [(1, "a/", "here"), (2, "a/", "gone"), (3, "../", "outside")]
    files_df = fetch_payloads(create_df(spark, "feed_files", listing), f"{tmp_path}/in")
    assert [row.payload for row in sorted(files_df.collect())] == [b"text", b"", b""]


def test_announced_files_are_loaded_with_adaptive_execution(
    spark, tmp_path, monkeypatch
):
    aqe_settings = []

    def capture_aqe_setting(_, listing, stage):
        aqe_settings.append(listing.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return {}

    monkeypatch.setattr(AnnouncedFileLoader, "_load", capture_aqe_setting)
    LandingHarness(spark, tmp_path).run(messages=[(1, "a", 2)], files=[(1, "a", 1)])
    assert aqe_settings == ["true"]
