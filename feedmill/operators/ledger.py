"""Track the outcome of each landed file in a ledger, which also drives incremental processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmill.functions.dates import format_datetime
from feedmill.functions.sql import (
    Sql,
    case_when,
    columns,
    is_in,
    literal,
    struct_of_columns,
)
from feedmill.operators.deliveries import (
    DELIVERY_ORDER,
    SET_LISTING_COLUMNS,
    assign_file_set_deliveries,
    assign_single_file_deliveries,
)
from feedmill.operators.lookup import prefilter_by_key
from feedmill.operators.rowsets import split
from feedmill.sinks.folders import StagingArea
from feedmill.sinks.warehouse import TableChange
from feedmill.sources.payloads import with_payloads
from feedmill.spec import Layout

_LEDGER_COLUMNS = (
    "file_id",
    "folder",
    "file_name",
    "landed_at",
    "market_id",
    "channel",
    *DELIVERY_ORDER,
    "outcome",
    "reason",
    "archive_key",
)

# Columns required by `resolve_file_outcomes`.
FILE_COLUMNS = (
    *SET_LISTING_COLUMNS,
    "primary_model",
    "folder",
    "file_name",
    "is_new",
    "fault",
)


def find_unprocessed_files(files: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Return files that are absent from the ledger (`is_new`) or still recorded as waiting."""
    if ledger is None:
        return files.selectExpr("*", "true AS is_new")
    with_outcome = files.join(ledger.select("file_id", "outcome"), "file_id", "left")
    unprocessed = with_outcome.filter("outcome IS NULL OR outcome = 'waiting'")
    return unprocessed.selectExpr("*", "outcome IS NULL AS is_new").drop("outcome")


def get_pending_files(
    listing: DataFrame, files: DataFrame, ledger: DataFrame | None
) -> DataFrame | None:
    """Return the unprocessed files in `listing` with their payloads from `files`.

    Return None if a ledger exists and there are no new files.
    """
    unprocessed = find_unprocessed_files(listing, ledger)
    if ledger is not None:
        has_new_files, min_landed_at = unprocessed.selectExpr(
            "bool_or(is_new)", "string(min(landed_at))"
        ).first()
        if not has_new_files:
            return None
        # Predicate pushdown skips older files. If a long-waiting file holds the cutoff back, the
        # key prefilter drops most of the extra rows.
        recent_files = files.filter(
            f"landed_at >= TIMESTAMP_NTZ {literal(min_landed_at)}"
        )
        files = prefilter_by_key(recent_files, unprocessed.select("file_id"))
    return with_payloads(unprocessed, files)


def is_in_file_set(layouts: Sequence[Layout]) -> Sql | None:
    """Build a predicate for files that belong to a set, or return None if no layout uses sets."""
    set_layout_names = [layout.name for layout in layouts if layout.is_set]
    return is_in("primary_model", set_layout_names) if set_layout_names else None


def resolve_file_outcomes(
    files: DataFrame, set_predicate: Sql | None, stage: StagingArea
) -> DataFrame:
    """Add each file's delivery columns, `outcome`, `reason` and `archive_key`, given its `fault`.

    A fault in any released file of a set rejects the whole set.
    """
    reason = "IF(market_id IS NULL, 'no market takes this file', fault)"
    set_files, single_files = split(files, set_predicate or "false")
    with_reason = assign_single_file_deliveries(single_files).select(
        "*", *columns(reason=reason)
    )
    if set_predicate:
        # Give each file without a delivery its own window partition to avoid skew on the null key.
        set_has_error = (
            "count(fault) OVER (PARTITION BY coalesce(delivery_id, file_id)) > 0"
        )
        set_reason = f"coalesce(fault, IF({set_has_error}, 'another file of its set is bad', NULL))"
        set_deliveries = assign_file_set_deliveries(set_files, stage).select(
            "*", *columns(reason=set_reason)
        )
        with_reason = with_reason.unionByName(set_deliveries)
    is_unreleased = "state <> 'released'"
    outcome = case_when(
        [(is_unreleased, "state"), ("reason IS NULL", "'processed'")], "'rejected'"
    )
    timestamp = format_datetime(
        "coalesce(delivered_at, landed_at)", "yyyyMMddHHmmssSSS"
    )
    archive_key = f"IF({is_unreleased}, NULL, concat(folder, {outcome}, '/', {timestamp}, '-', file_name))"
    return with_reason.select("*", *columns(outcome=outcome, archive_key=archive_key))


def entries(file_outcomes: DataFrame, some_may_wait: bool = True) -> TableChange:
    """Build the change that upserts files into the ledger, replacing their `waiting` entries."""
    stale_entries = file_outcomes.filter("NOT is_new").selectExpr(
        "file_id", "'waiting' AS outcome"
    )
    new_entries = file_outcomes.selectExpr(*_LEDGER_COLUMNS)
    return TableChange(
        new_entries,
        remove=stale_entries if some_may_wait else None,
        partition_by=["outcome"],
    )


def delivery_logs(ledger: DataFrame) -> DataFrame:
    """Return one row per delivery with its outcome and files (one per feed)."""
    files = f"sort_array(collect_list({struct_of_columns(['file_id', 'archive_key', 'reason'])}))"
    delivered = ledger.filter("delivery_id IS NOT NULL")
    return delivered.groupBy(*DELIVERY_ORDER, "market_id", "channel", "outcome").agg(
        *columns(files=files)
    )
