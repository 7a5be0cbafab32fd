"""Event-driven ingestion: each object-created message triggers the load of one file."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedmill import layouts
from feedmill.functions import paths
from feedmill.functions.sql import case_when, columns, literal, struct
from feedmill.loader import Loader
from feedmill.operators.lookup import join_lookup, prefilter_by_key, union_all
from feedmill.operators.matching import route_objects, with_object_key
from feedmill.operators.ordering import with_previous_value
from feedmill.operators.rowsets import split
from feedmill.plans.inputs import open_document_store, read_file_listing
from feedmill.settings.routing import read_routing
from feedmill.settings.values import EXAMPLE_SETTINGS
from feedmill.sinks.folders import StagingArea, scratch
from feedmill.sinks.store import DocumentStore
from feedmill.sinks.warehouse import TableChange, Warehouse, overwrite_with
from feedmill.sources.payloads import with_payloads
from feedmill.sources.sheets import read_sheets
from feedmill.sources.tables import read_table

_LOADING_JOB = literal("feeds")


def load_notified_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str | Path = EXAMPLE_SETTINGS,
) -> DataFrame:
    """Route each message, load the file at its object key as of its arrival, and record the status.

    Files are loaded in message order, and only the first message for a file triggers a load. Files
    that belong to a set are validated but left to `load_dealer_sets`. In addition to the standard
    load tables, writes `launches`, and `set_aside` for messages with no key or no routing rule.
    """
    store = open_document_store(spark, data_dir, out_dir)
    notifications = with_object_key(
        read_table(spark, data_dir, "notifications").distinct()
    )
    previous_launches = store.warehouse.find("launches")
    with scratch(spark) as stage:
        messages = stage(route_objects(notifications, read_routing(config_dir)))
        routed, unrouted = split(messages, "job IS NOT NULL")
        pending = (
            routed
            if previous_launches is None
            else routed.join(previous_launches, "notice_id", "left_anti")
        )
        if previous_launches is None or not pending.isEmpty():
            launches = _build_launch_report(
                pending, _load_claimed_files(pending, data_dir, store, stage)
            )
            reason = columns(reason="IF(object_key IS NULL, 'no key', 'no rule')")
            quarantined = unrouted.select(
                "notice_id", "received_at", "event_json", *reason
            )
            store.warehouse.commit(
                {
                    "launches": TableChange(launches),
                    "set_aside": overwrite_with(quarantined),
                }
            )
    return store.warehouse.read("launches").select(
        "notice_id",
        "job",
        "database_name",
        "file_id",
        "status",
        "docs_deleted",
        "docs_inserted",
    )


def _load_claimed_files(
    messages: DataFrame, data_dir: str, store: DocumentStore, stage: StagingArea
) -> DataFrame:
    """Load the files matched to `messages` and return the `status` of each triggering message."""
    spark = messages.sparkSession
    warehouse = store.warehouse
    files, markets = (
        read_table(spark, data_dir, table) for table in ("feed_files", "markets")
    )
    matches = _match_files_to_messages(messages, files, stage)
    new_matches = matches.join(
        warehouse.find("launches", matches.limit(0)), "file_id", "left_anti"
    )
    matched_files = stage(
        read_file_listing(spark, data_dir).join(new_matches, "file_id")
    )
    set_files, single_files = split(
        matched_files, f"primary_model = {literal(layouts.DEALER.name)}"
    )
    loader = Loader(
        store,
        markets,
        layouts.SINGLE_FILE_LAYOUTS,
        takes_strays=True,
        counts_deleted=True,
    )
    loader.load(
        files, listing=single_files.select(*files.drop("payload").columns, "launch")
    )
    return union_all(
        [
            _get_load_outcomes(single_files, warehouse),
            _get_file_set_outcomes(set_files, files),
        ]
    )


def _match_files_to_messages(
    messages: DataFrame, files: DataFrame, stage: StagingArea
) -> DataFrame:
    """As-of join messages to files by key; return each `file_id` with its first message as `launch`."""
    file_events = files.selectExpr(
        f"{paths.FILE_KEY_EXPR} AS object_key", "landed_at AS at", "file_id"
    )
    load_requests = messages.filter(f"job = {_LOADING_JOB}").withColumnRenamed(
        "received_at", "at"
    )
    events = union_all(
        [file_events, load_requests.select("object_key", "at", "notice_id")]
    )
    # File events have a null `notice_id`, so they sort before messages with the same timestamp.
    order_by = ["at", "notice_id", "file_id"]
    with_latest_file = with_previous_value(
        events, ["object_key"], order_by, "file_id", stage
    )
    matched = with_latest_file.filter(
        "notice_id IS NOT NULL AND previous_value IS NOT NULL"
    )
    first_message = columns(launch=f"min({struct({'at': 'at', 'id': 'notice_id'})})")
    return matched.groupBy(*columns(file_id="previous_value")).agg(*first_message)


def _get_load_outcomes(matched_files: DataFrame, warehouse: Warehouse) -> DataFrame:
    totals = columns(docs_deleted="sum(docs_deleted)", docs_inserted="sum(records)")
    doc_counts = (
        warehouse.read("loads").groupBy(*columns(notice_id="delivery_id")).agg(*totals)
    )
    ledger_entries = warehouse.read("ledger").select("file_id", "outcome", "reason")
    status = "IF(outcome = 'processed', 'loaded', 'rejected') AS status"
    file_outcomes = matched_files.join(ledger_entries, "file_id", "left")
    message_outcomes = file_outcomes.selectExpr(
        "launch.id AS notice_id", "file_id", status, "reason"
    )
    return message_outcomes.join(doc_counts, "notice_id", "left")


def _get_file_set_outcomes(matched_files: DataFrame, files: DataFrame) -> DataFrame:
    payloads = with_payloads(
        matched_files, prefilter_by_key(files, matched_files.select("file_id"))
    )
    status = "IF(fault IS NULL, 'set_file', 'rejected') AS status"
    sheets = read_sheets(payloads, [layouts.DEALER])
    return sheets.selectExpr(
        "launch.id AS notice_id", "file_id", status, "fault AS reason"
    )


def _build_launch_report(messages: DataFrame, outcomes: DataFrame) -> DataFrame:
    with_outcomes = join_lookup(messages.drop("event_json"), outcomes, ["notice_id"])
    status = case_when(
        [(f"job <> {_LOADING_JOB}", "'other_job'")], "coalesce(status, 'no_file')"
    )
    report = with_outcomes.fillna(0, ["docs_deleted", "docs_inserted"])
    return report.selectExpr("* EXCEPT (status)", f"{status} AS status")
