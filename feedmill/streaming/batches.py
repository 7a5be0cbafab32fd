"""Commit a stream's micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedmill.sinks.folders import StagingArea, scratch
from feedmill.sinks.warehouse import TableChange, Warehouse

BatchChanges = Callable[[DataFrame, StagingArea], Mapping[str, TableChange]]


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    compute_changes: BatchChanges,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the result of `compute_changes` for each micro-batch.

    The query triggers every `interval`. Without one, it processes all available data and stops.

    Spark may replay a batch after a crash. The batch ID is committed together with the changes, so
    replays can be detected. A replayed batch is written to the noop sink, because a stateful query
    must consume the batch in order to save its state.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if warehouse.has_batch(name, batch_id):
            batch.write.save(format="noop", mode="append")
            return
        with scratch(warehouse.spark) as stage:
            if changes := compute_changes(batch, stage):
                warehouse.commit(changes, batch=(name, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")
