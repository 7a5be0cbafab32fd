"""Run a large step in batches so that only one batch's intermediate files are on disk at a time."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions.sql import Sql
from feedmill.llm.storage import workspace
from feedmill.operators.lookup import union_all
from feedmill.sinks.folders import StagingArea


class HashShard(NamedTuple):
    """One of `total` shards of a hash-partitioned dataset."""

    number: int
    total: int

    def has(self, key: Sql) -> Sql:
        return f"pmod(xxhash64('share', {key}), {self.total}) = {self.number}"


class ShardPlanner(NamedTuple):
    """Splits work into shards that each use up to roughly `most_bytes` for intermediate files."""

    spark: SparkSession
    most_bytes: int

    def shares(self, df: DataFrame, row_bytes: Sql) -> list[HashShard]:
        """Return enough shards to fit the disk budget, given `row_bytes` of disk per row of `df`."""
        num_shards = 1 + sum_of(df, row_bytes) // self.most_bytes
        return [HashShard(index, num_shards) for index in range(num_shards)]

    def run[Part](
        self,
        transform: Callable[[Part, StagingArea], DataFrame],
        batches: Iterable[Part],
        stage: StagingArea,
    ) -> DataFrame:
        """Apply `transform` to each batch, write the results to `stage` and return their union.
        The temporary staging area passed to `transform` is cleaned up before the next batch starts.
        """

        def process_batch(batch: Part) -> DataFrame:
            with workspace(self.spark) as scratch:
                return stage(transform(batch, scratch))

        return union_all(map(process_batch, batches))


def sum_of(df: DataFrame, expr: Sql) -> int:
    return df.selectExpr(f"coalesce(sum({expr}), 0)").first()[0]
