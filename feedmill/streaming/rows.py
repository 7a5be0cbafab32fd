"""Streaming jobs for sheet rows, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmill import layouts
from feedmill.functions import cells
from feedmill.functions.sql import all_of, columns
from feedmill.layouts import FEED_ORDER, SITE_KEY
from feedmill.operators import reports, validation
from feedmill.operators.mapping import field_value, map_fields
from feedmill.operators.rowsets import split
from feedmill.sinks.folders import StagingArea
from feedmill.sinks.keyed import upsert
from feedmill.sinks.warehouse import TableChange, Warehouse, overwrite_with
from feedmill.sources.tables import CELL_COLUMNS
from feedmill.streaming.backfill import backfill
from feedmill.streaming.batches import start_stream


def start_site_upserts(
    rows: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    name: str = "site_upserts",
) -> StreamingQuery:
    """Upsert each site's latest row by feed order into `dealer_sites`; quarantine invalid rows."""
    fields = [*layouts.SITE_FIELDS, *layouts.CONTACT_FIELDS]
    has_key = all_of(
        f"{field_value(f)} IS NOT NULL" for f in fields if f.target in SITE_KEY
    )
    reason = f"coalesce(({validation.first_failure(fields)}).reason, 'The row has no site key.')"

    def compute_changes(batch: DataFrame, stage: StagingArea) -> dict[str, TableChange]:
        valid_rows, invalid_rows = split(
            batch, f"{validation.is_accepted(fields)} AND {has_key}"
        )
        sites = map_fields(valid_rows, fields, "row_id", "market_id", "feed_no")
        return {
            **upsert(warehouse, "dealer_sites", sites, SITE_KEY, FEED_ORDER, stage),
            "quarantine": TableChange(
                invalid_rows.select("*", *columns(reason=reason))
            ),
        }

    return start_stream(rows, warehouse, name, compute_changes, interval)


def stream_upsert_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the dealer sheets and return the upserted table of sites."""
    target = Warehouse(spark, out_dir)
    warehouse = backfill(
        data_dir, "dealer_rows", target, start_site_upserts, "site_upserts", "row_id"
    )
    return warehouse.read("dealer_sites").drop("bucket")


def start_parse_report(
    rows: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    name: str = "parse_report",
) -> StreamingQuery:
    """Split used-car rows into `accepted` and `rejected`, with running totals in `parse_report`."""
    fields = layouts.USED_CAR_FIELDS
    feed_keys = ("market_id", "feed_no")
    count_exprs = reports.count_aggregates(validation.is_accepted(fields))
    count_exprs["failed_on_maker"] = (
        f"count_if({cells.is_missing('manufacturer_name')})"
    )

    def compute_changes(batch: DataFrame, stage: StagingArea) -> dict[str, TableChange]:
        batch_counts = batch.groupBy(*feed_keys).agg(*columns(**count_exprs))
        all_counts = batch_counts.unionByName(
            warehouse.find("parse_report", batch_counts.limit(0))
        )
        accepted = validation.get_accepted_records(
            batch, fields, "row_id", *feed_keys, "sheet_no"
        )
        return {
            "accepted": TableChange(accepted),
            "rejected": TableChange(validation.get_rejected_rows(batch, fields)),
            "parse_report": overwrite_with(
                all_counts.groupBy(*feed_keys).agg(
                    *columns(**reports.sum_counts(count_exprs))
                )
            ),
        }

    non_blank_rows = validation.drop_blank_rows(rows, CELL_COLUMNS["car_rows"])
    return start_stream(non_blank_rows, warehouse, name, compute_changes, interval)


def stream_parse_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the used-car sheets and return the final report per market and feed."""
    target = Warehouse(spark, out_dir)
    warehouse = backfill(
        data_dir, "car_rows", target, start_parse_report, "parse_report", "row_id"
    )
    return warehouse.read("parse_report")
