"""Distributed sums over datasets too large for a single task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.functions.sql import Sql, columns


def with_prefix_sum(
    df: DataFrame, key: str, sort_hash: Sql, weight: Sql, into: str
) -> DataFrame:
    """Add `into`, the exclusive prefix sum of `weight` per non-null `key`, ordered by `sort_hash`.

    `sort_hash` is a 64-bit hash. Its leading bits split each group into more blocks than there are
    shuffle partitions. Blocks are summed in parallel and only their totals are combined. The
    number of blocks does not affect the result.
    """
    block_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    )
    hashed = df.select("*", *columns(_draw=sort_hash, _weight=f"bigint({weight})"))
    with_block = hashed.select(
        "*", *columns(_block=f"shiftright(_draw, {64 - block_bits})")
    )
    totals = with_block.groupBy(key, "_block").agg(*columns(_total="sum(_weight)"))
    block_offset = f"sum(_total) OVER (PARTITION BY {key} ORDER BY _block) - _total"
    offsets = totals.select(key, "_block", *columns(_skipped=block_offset))
    window_spec = (
        f"PARTITION BY {key}, _block ORDER BY _draw, _weight ROWS UNBOUNDED PRECEDING"
    )
    prefix_sum = columns(
        **{into: f"_skipped + sum(_weight) OVER ({window_spec}) - _weight"}
    )
    return with_block.join(offsets, [key, "_block"]).select(*df.columns, *prefix_sum)


def sum_batch_counts(
    df: DataFrame, count_batch: Callable[[pa.RecordBatch], np.ndarray], n_bins: int
) -> np.ndarray:
    """Apply `count_batch` to each batch and sum the arrays of `n_bins` counts element-wise."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(count_batch, batches), np.zeros(n_bins, np.int64))
        yield pa.record_batch({"cell": np.flatnonzero(sums), "count": sums[sums != 0]})

    partial_counts = df.mapInArrow(sum_partition, "cell BIGINT, count BIGINT")
    bin_indices, values = partial_counts.groupBy("cell").sum("count").toArrow().columns
    sums = np.zeros(n_bins, np.int64)
    sums[bin_indices.to_numpy()] = values.to_numpy()
    return sums
