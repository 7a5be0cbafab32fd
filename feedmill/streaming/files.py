"""Streaming jobs that ingest landed files on arrival or buffer them until their set is complete."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmill import layouts
from feedmill.functions.dates import seconds_since_year_one
from feedmill.functions.sql import literal
from feedmill.loader import Loader
from feedmill.operators.deliveries import (
    SET_LISTING_COLUMNS,
    assign_file_set_deliveries,
)
from feedmill.operators.matching import match_files
from feedmill.sinks.folders import StagingArea
from feedmill.sinks.store import DocumentStore
from feedmill.sinks.warehouse import TableChange, Warehouse
from feedmill.sources.landing import LARGE_FILE_BYTES, UPLOAD_FOLDERS, read_landing
from feedmill.sources.tables import read_table
from feedmill.streaming.backfill import DEFAULT_NUM_SLICES, backfill
from feedmill.streaming.batches import BatchChanges, start_stream

# Limit on listed files per micro-batch, for jobs where batch order matters.
_MAX_FILES_PER_BATCH = 50_000_000


def start_ingest(
    files: DataFrame, loader: Loader, interval: str | None = None, name: str = "ingest"
) -> StreamingQuery:
    """Start ingesting `files` into the loader's store. A late file never supersedes a newer one."""
    return start_stream(
        files, loader.store.warehouse, name, loader.batch_changes, interval
    )


def start_watch(
    root: str,
    warehouse: Warehouse,
    compute_changes: BatchChanges,
    interval: str | None = None,
    folders: str = UPLOAD_FOLDERS,
) -> StreamingQuery:
    """Poll the landing area under `root`, once or every `interval`.

    The files are passed to `compute_changes`, a loader's `batch_changes`. Spark's file source reads
    each path only once and skips empty files, so the stream serves only as a trigger and the ledger
    determines which files are new. A file re-sent under the same name counts as new.
    """
    spark = warehouse.spark
    trigger_stream = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)

    def poll_landing(_: DataFrame, stage: StagingArea) -> Mapping[str, TableChange]:
        return compute_changes(
            read_landing(spark, root, folders, LARGE_FILE_BYTES), stage
        )

    return start_stream(trigger_stream, warehouse, "watch", poll_landing, interval)


def stream_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the single-file feeds in listing order and return the final documents."""
    markets = read_table(spark, data_dir, "markets")
    stored_docs = read_table(spark, data_dir, "stored_docs")

    def start_query(
        files: DataFrame, warehouse: Warehouse, name: str
    ) -> StreamingQuery:
        loader = Loader(
            DocumentStore(warehouse, stored_docs), markets, layouts.SINGLE_FILE_LAYOUTS
        )
        return start_ingest(files, loader, name=name)

    target = Warehouse(spark, out_dir)
    warehouse = backfill(
        data_dir, "feed_files", target, start_query, "ingest", along="file_id"
    )
    documents = DocumentStore(warehouse, stored_docs).documents()
    lineage_cols = ("collection_name", "stored_id", "file_id", "row_no")
    return documents.select(*lineage_cols, "channel", "owner_name", "country", "lang")


def start_feed_sets(
    listing: DataFrame,
    warehouse: Warehouse,
    markets: DataFrame,
    interval: str | None = None,
    name: str = "feed_sets",
) -> StreamingQuery:
    """Maintain `feed_sets`, which lists the files of dealer markets partitioned by `state`.

    The `waiting` partition holds the stream's state: the batch operator reprocesses those files
    together with new arrivals. Unlike a stateful function, this avoids sending all files of a
    skewed market to one task.
    """

    def compute_changes(batch: DataFrame, stage: StagingArea) -> dict[str, TableChange]:
        is_dealer = f"primary_model = {literal(layouts.DEALER.name)}"
        files = (
            match_files(batch, markets).filter(is_dealer).select(*SET_LISTING_COLUMNS)
        )
        existing_files = warehouse.find("feed_sets")
        waiting_files = None
        if existing_files is not None:
            waiting_files = existing_files.filter("state = 'waiting'").select(
                "state", *SET_LISTING_COLUMNS
            )
            files = files.unionByName(waiting_files.drop("state"))
        assigned_files = assign_file_set_deliveries(files, stage)
        return {
            "feed_sets": TableChange(
                assigned_files, remove=waiting_files, partition_by=["state"]
            )
        }

    return start_stream(
        listing.drop("payload"), warehouse, name, compute_changes, interval
    )


def stream_feed_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the file listing in landing order and return the outcome of each dealer file."""
    warehouse = backfill(
        data_dir,
        "feed_files",
        Warehouse(spark, out_dir),
        partial(start_feed_sets, markets=read_table(spark, data_dir, "markets")),
        "feed_sets",
        along=seconds_since_year_one("landed_at"),
        slices=DEFAULT_NUM_SLICES
        + read_table(spark, data_dir, "feed_files").count() // _MAX_FILES_PER_BATCH,
        batch_bytes=None,
    )
    return warehouse.read("feed_sets").selectExpr(
        "file_id",
        "market_id",
        "channel",
        "feed_no",
        "state AS outcome",
        "delivery_id AS set_id",
        "delivered_at AS released_at",
    )
