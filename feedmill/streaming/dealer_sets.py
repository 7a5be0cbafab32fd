"""Incrementally load dealer file sets whose files may arrive out of order.

A late file can change every later set in its market and invalidate completed loads. Each file is
therefore parsed once and its records are persisted. Each micro-batch recomputes the sets of the
affected markets from their file listing, determines which document groups should now be visible,
and writes only the difference.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions.sql import columns, is_in
from feedmill.layouts import DEALER
from feedmill.loader import Loader
from feedmill.models import get_document_ddl
from feedmill.operators import ledger
from feedmill.operators.assembly import assemble_documents
from feedmill.operators.lookup import join_lookup, union_all
from feedmill.operators.records import IS_ACCEPTED, build_reject_log
from feedmill.operators.succession import DOCUMENT_GROUP_KEYS, find_superseded_groups
from feedmill.plans.loads import list_dealers
from feedmill.sinks.buckets import with_bucket
from feedmill.sinks.folders import StagingArea
from feedmill.sinks.replacement import get_loads_from_sheets
from feedmill.sinks.store import DocumentStore, parse_json_documents
from feedmill.sinks.warehouse import TableChange, Warehouse, overwrite_with
from feedmill.sources.tables import read_table
from feedmill.streaming.backfill import backfill
from feedmill.streaming.batches import start_stream

_MARKET_CHANNEL_KEYS = ("bucket", "market_id", "channel")


class DealerSetLoader:
    """Maintains the dealer collection in `warehouse`, on top of `stored_docs`, and these tables:

    * `set_files`: every dealer file with its current set and outcome;
    * `records`, `rejects`: the accepted and quarantined records of all files;
    * `orphans`: the services with no matching dealer in their set;
    * `visible_lots`: the document groups not superseded by a later set.
    """

    def __init__(
        self, warehouse: Warehouse, markets: DataFrame, stored_docs: DataFrame
    ):
        self._warehouse = warehouse
        self._store = DocumentStore(warehouse, stored_docs)
        self._loader = Loader(self._store, markets, [DEALER])
        self._originals = parse_json_documents(
            stored_docs, "dealer", get_document_ddl("dealer")
        )

    def batch_changes(
        self, batch: DataFrame, stage: StagingArea, listing: DataFrame | None = None
    ) -> dict[str, TableChange]:
        """Return the table changes for the new files in `batch`, limited to `listing` if given."""
        existing_files = self._warehouse.find("set_files")
        if existing_files is not None:
            backlog = self._loader.backlog(batch if listing is None else listing)
            new_files = backlog.join(existing_files, "file_id", "left_anti")
            listing = stage(new_files.select(*batch.drop("payload").columns))
            if listing.isEmpty():
                return {}
        rows, file_metadata = self._loader.open(batch, stage, listing)
        file_metadata = stage(with_bucket(self._warehouse, file_metadata, "market_id"))
        accepted = with_bucket(self._warehouse, rows.filter(IS_ACCEPTED), "market_id")
        records = accepted.drop("file", "cells")
        affected_keys = file_metadata.select(*_MARKET_CHANNEL_KEYS).distinct()

        if existing_files is not None:
            affected_files = join_lookup(
                existing_files, affected_keys, _MARKET_CHANNEL_KEYS, "left_semi"
            )
            file_metadata = file_metadata.unionByName(
                affected_files.select(*file_metadata.columns)
            )
        outcomes = stage(
            ledger.resolve_file_outcomes(
                file_metadata, ledger.is_in_file_set([DEALER]), stage
            )
        )
        set_files_change = TableChange(outcomes, affected_keys, partition_by=["bucket"])
        before = outcomes.limit(0) if existing_files is None else existing_files
        return {
            **self._rebuild(
                before, set_files_change.applied_to(before), records, stage
            ),
            "set_files": set_files_change,
            "records": TableChange(records, partition_by=["bucket"]),
            "rejects": TableChange(build_reject_log(rows)),
        }

    def _rebuild(
        self,
        before: DataFrame,
        after: DataFrame,
        new_records: DataFrame,
        stage: StagingArea,
    ) -> dict[str, TableChange]:
        """Return the table changes implied by `set_files` going from `before` to `after`.

        Document groups that are no longer visible or whose set changed are removed, and newly
        visible or rebuilt groups are added.
        """
        before, after = (
            files.filter("outcome = 'processed'") for files in (before, after)
        )
        memberships = union_all(
            files.select("delivery_id", "file_id") for files in (before, after)
        )
        membership_diff = (
            memberships.groupBy("delivery_id", "file_id").count().filter("count = 1")
        )
        changed_sets = stage(membership_diff.select("delivery_id").distinct())

        loads = get_loads_from_sheets(["dealer"], after)
        original_docs = self._originals.select(
            "*", *columns(collection_name="'dealer'")
        )
        groups = (
            original_docs.select(*DOCUMENT_GROUP_KEYS)
            .unionByName(loads.select(*DOCUMENT_GROUP_KEYS))
            .distinct()
        )
        current_groups = join_lookup(
            groups,
            find_superseded_groups(groups, loads),
            DOCUMENT_GROUP_KEYS,
            "left_anti",
        )
        visible = stage(current_groups.drop("collection_name"))
        if (prev_visible := self._warehouse.find("visible_lots")) is None:
            prev_visible = stage(
                self._store.collection("dealer").select(*visible.columns).distinct()
            )
        unchanged = prev_visible.join(changed_sets, "delivery_id", "left_anti").select(
            *visible.columns
        )
        retained = unchanged.intersect(visible)
        groups_to_add = stage(visible.subtract(retained))
        groups_to_remove = prev_visible.subtract(retained)

        sets_to_rebuild = changed_sets.union(groups_to_add.select("delivery_id"))
        source_files = stage(after.join(sets_to_rebuild, "delivery_id", "left_semi"))
        rebuilt_docs, orphans = self._assemble(source_files, new_records)
        documents = union_all([self._originals, rebuilt_docs])
        prev_set_files = before.join(changed_sets, "delivery_id", "left_semi")
        stale_orphan_keys = prev_set_files.unionByName(source_files).select(
            "bucket", "file_id"
        )
        docs_to_add = join_lookup(
            documents, groups_to_add, groups_to_add.columns, "left_semi"
        )
        return {
            **self._store.change("dealer", docs_to_add, groups_to_remove),
            "orphans": TableChange(orphans, stale_orphan_keys, partition_by=["bucket"]),
            "visible_lots": overwrite_with(visible),
        }

    def _assemble(
        self, files: DataFrame, new_records: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the dealer documents and orphan records for the sets in `files`."""
        buckets = [bucket for (bucket,) in files.select("bucket").distinct().collect()]
        records = new_records.unionByName(
            self._warehouse.find("records", new_records.limit(0))
        )
        bucket_records = records.filter(is_in("bucket", buckets))
        documents, orphans = assemble_documents(
            bucket_records, files, self._loader.markets, [DEALER]
        )
        return documents["dealer"], with_bucket(self._warehouse, orphans, "market_id")


def start_dealer_loads(
    files: DataFrame,
    warehouse: Warehouse,
    markets: DataFrame,
    stored_docs: DataFrame,
    interval: str | None = None,
    name: str = "dealer_loads",
) -> StreamingQuery:
    """Start a query that updates the dealers in `warehouse` from a stream of landed files."""
    loader = DealerSetLoader(warehouse, markets, stored_docs)
    return start_stream(files, warehouse, name, loader.batch_changes, interval)


def stream_dealer_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the dealer files in listing order and return the final dealers."""
    markets, stored_docs = (
        read_table(spark, data_dir, table) for table in ("markets", "stored_docs")
    )
    start_query = partial(start_dealer_loads, markets=markets, stored_docs=stored_docs)
    target = Warehouse(spark, out_dir)
    warehouse = backfill(
        data_dir, "feed_files", target, start_query, "dealer_loads", along="file_id"
    )
    return list_dealers(DocumentStore(warehouse, stored_docs).collection("dealer"))
