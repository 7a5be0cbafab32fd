"""Backfill by replaying a stored table as a stream, oldest slice first."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions.sql import Sql, all_of
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources.tables import read_table

BATCH_BYTES = 64 * 2**30
DEFAULT_NUM_SLICES = 3


def backfill(
    data_dir: str,
    table: str,
    warehouse: Warehouse,
    start_query: Callable[..., StreamingQuery],
    name: str,
    along: Sql,
    slices: int = DEFAULT_NUM_SLICES,
    batch_bytes: int | None = BATCH_BYTES,
) -> Warehouse:
    """Run a streaming query to completion for each slice of `table` and return the warehouse.

    Each query is started with `start_query(stream, warehouse, name=...)`. Slices are ranges of the
    integer expression `along`. Their filters are pushed down to the scan, so no data is copied.
    Within a slice, a micro-batch reads whole files up to `batch_bytes`. Each slice has its own
    query and checkpoint, so an interrupted backfill resumes where it stopped.
    """
    spark = warehouse.spark
    df = read_table(warehouse.spark, data_dir, table)
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    # Use a glob pattern so the path can be either a single file or a directory.
    pattern = f"{data_dir}/{{{table}.parquet}}"
    stream = spark.readStream.load(pattern, "parquet", df.schema, **options)
    for slice_no, predicate in enumerate(
        _get_slice_predicates(warehouse, name, df, along, slices)
    ):
        reopened = Warehouse(spark, warehouse.root)
        start_query(
            stream.filter(predicate), reopened, name=f"{name}-{slice_no}"
        ).awaitTermination()
    return Warehouse(spark, warehouse.root)


@dataclass(frozen=True)
class ReplayStream:
    """Replays `rows` into one stream a slice at a time, for queries whose state spans slices.

    The slices are copied to a warehouse directory, so `rows` should be narrow.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    along: Sql
    slices: int = DEFAULT_NUM_SLICES

    @property
    def _folder(self) -> str:
        return f"{self.warehouse.root}/replayed/{self.name}"

    def stream(self) -> DataFrame:
        pattern = f"{self._folder}/slice-*"
        options = {"maxBytesPerTrigger": BATCH_BYTES}
        return self.warehouse.spark.readStream.load(
            pattern, "parquet", self.rows.schema, **options
        )

    def slice_by_slice(self) -> Iterator[int]:
        """Write each slice atomically, unless an earlier run already did, and yield its index."""
        fs = self.warehouse.files
        predicates = _get_slice_predicates(
            self.warehouse, self.name, self.rows, self.along, self.slices
        )
        for slice_no, predicate in zip_longest(
            range(self.slices), predicates, fillvalue="false"
        ):
            if not fs.exists(slice_dir := f"{self._folder}/slice-{slice_no}"):
                with fs.temporary_folder(self._folder) as temp_dir:
                    self.rows.filter(predicate).write.parquet(temp_dir)
                    fs.move(temp_dir, slice_dir)
            yield slice_no


def _get_slice_predicates(
    warehouse: Warehouse, name: str, df: DataFrame, along: Sql, max_slices: int
) -> list[Sql]:
    """Return predicates that split `df` into ranges of roughly equal size, stable across runs."""

    def compute_boundaries() -> str:
        quantiles = ", ".join(f"{i} / {max_slices}" for i in range(1, max_slices + 1))
        (boundaries,) = df.selectExpr(
            f"percentile_approx({along}, array({quantiles}))"
        ).first()
        return json.dumps(sorted(set(boundaries or ()))[:-1])

    boundaries = json.loads(
        warehouse.files.settled(f"{warehouse.root}/_slices/{name}", compute_boundaries)
    )
    return [
        all_of(
            f"{along} {op} {bound}"
            for op, bound in zip((">", "<="), bounds)
            if bound is not None
        )
        for bounds in pairwise([None, *boundaries, None])
    ]
