"""Upserts for keyed tables, where a newer row fully replaces the existing row for its key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmill.functions.sql import columns, is_in, struct_of_columns
from feedmill.operators.rowsets import last_per_key
from feedmill.sinks.buckets import with_bucket
from feedmill.sinks.folders import StagingArea
from feedmill.sinks.warehouse import TableChange, Warehouse


def upsert(
    warehouse: Warehouse,
    table: str,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    stage: StagingArea,
) -> dict[str, TableChange]:
    """Build the change that upserts the latest row per key, ranked by `order_by`, into `table`.

    Rows no newer than the stored row are ignored, so late-arriving and duplicate rows are safe.
    The table is partitioned by a hash bucket of its first key; only affected buckets are read.
    """
    latest_df = with_bucket(warehouse, last_per_key(source_df, keys, order_by), keys[0])
    target_df = warehouse.find(table)
    if target_df is None:
        return {table: TableChange(latest_df, partition_by=["bucket"])}
    buckets = [bucket for (bucket,) in latest_df.select("bucket").distinct().collect()]
    versions_df = target_df.filter(is_in("bucket", buckets)).select(
        *keys, *columns(_stored=struct_of_columns(order_by))
    )
    joined_df = latest_df.join(versions_df, list(keys), "left")
    upserts_df = stage(
        joined_df.filter(
            f"_stored IS NULL OR _stored < {struct_of_columns(order_by)}"
        ).drop("_stored")
    )
    return {table: TableChange(upserts_df, remove=upserts_df.select("bucket", *keys))}
