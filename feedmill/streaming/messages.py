"""Streaming dispatch of object-created messages to jobs."""

from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions.sql import columns, literal
from feedmill.operators.matching import route_objects, with_object_key
from feedmill.settings.routing import read_routing
from feedmill.settings.values import EXAMPLE_SETTINGS
from feedmill.sinks.folders import StagingArea
from feedmill.sinks.warehouse import TableChange, Warehouse, overwrite_with
from feedmill.spec import RoutingRule
from feedmill.streaming.backfill import backfill
from feedmill.streaming.batches import start_stream

_TARGET_COLUMNS = ("job", "brand", "country", "channel")


def start_dispatch(
    messages: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[RoutingRule],
    interval: str | None = None,
    name: str = "dispatch",
) -> StreamingQuery:
    """Append one row to `launches` per routed message and update `launch_counts`.

    A message may be redelivered at any time. Messages are deduplicated against `launches` itself,
    so the stream is stateless and needs no watermark.
    """
    keyed = with_object_key(messages).drop("event_json")

    def compute_changes(batch: DataFrame, stage: StagingArea) -> dict[str, TableChange]:
        launches = stage(
            _find_unlaunched_messages(batch.distinct(), warehouse.find("launches"))
        )
        batch_counts = launches.select(
            *_TARGET_COLUMNS,
            *columns(launches="1L", first_at="received_at", last_at="received_at"),
        )
        all_counts = batch_counts.unionByName(
            warehouse.find("launch_counts", batch_counts.limit(0))
        )
        totals = all_counts.groupBy(*_TARGET_COLUMNS).agg(
            *columns(
                launches="sum(launches)",
                first_at="min(first_at)",
                last_at="max(last_at)",
            )
        )
        return {
            "launches": TableChange(launches),
            "launch_counts": overwrite_with(totals),
        }

    routed = route_objects(keyed, rules).filter("job IS NOT NULL")
    return start_stream(routed, warehouse, name, compute_changes, interval)


def stream_dispatch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str | Path = EXAMPLE_SETTINGS,
) -> DataFrame:
    """Stream the messages and return the launch counts per job, brand, country and channel."""
    start_query = partial(start_dispatch, rules=read_routing(config_dir))
    target = Warehouse(spark, out_dir)
    warehouse = backfill(
        data_dir, "notifications", target, start_query, "dispatch", along="notice_id"
    )
    return warehouse.read("launch_counts")


def _find_unlaunched_messages(
    messages: DataFrame, launches: DataFrame | None
) -> DataFrame:
    """Return the messages that are not yet in `launches`.

    Filtering on their ID range lets the scan skip most earlier batches.
    """
    if launches is None:
        return messages
    min_id, max_id = map(
        literal, messages.selectExpr("min(notice_id)", "max(notice_id)").first()
    )
    launches_in_range = launches.filter(f"notice_id BETWEEN {min_id} AND {max_id}")
    return messages.join(launches_in_range, "notice_id", "left_anti")
