"""Utilities for processing Arrow text batches with NumPy in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.functions.sql import Sql, name
from feedmill.llm.corpus import other_columns

CHUNK_BYTES = 2**20


def with_computed_columns(
    df: DataFrame,
    text_expr: Sql,
    compute: Callable[[pa.Array], Mapping[str, Iterable]],
    ddl: str,
) -> DataFrame:
    """Add the columns declared in `ddl` by applying `compute` to chunks of non-null texts."""
    return_type = StructType.fromDDL(ddl)
    schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts):
                yield pa.record_batch(
                    compute(texts[chunk]), schema=schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    passthrough_cols = map(name, other_columns(df, *return_type.names))
    return df.select(*passthrough_cols, inline(array(compute_udf(expr(text_expr)))))


def flat_map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], ddl: str
) -> DataFrame:
    """Stream each partition's rows through `func` and emit the output in size-bounded batches."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            size += sum(
                len(cell) if isinstance(cell, bytes | str) else 8
                for cell in row.values()
            )
            if size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(map_batches, ddl)


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    return chunk_by_size(pc.binary_length(texts).to_numpy(), limit)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices; each may exceed `limit` by less than the size of its last item."""
    return find_equal_runs(sizes_to_offsets(sizes)[:-1] // limit)


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = (np.flatnonzero(np.diff(values)) + 1).tolist()
    return (
        [slice(*run) for run in pairwise([0, *boundaries, len(values)])]
        if len(values)
        else []
    )


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a non-null string or binary array, and its offsets."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting `data` at `offsets` (in items, not bytes)."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
