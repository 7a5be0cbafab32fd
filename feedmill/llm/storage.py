"""Storage for intermediate results and output files that survives executor loss."""

import gzip
import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from feedmill.sinks.folders import FileSystem, StagingArea, new_folder, shared_folder

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_READ_BYTES = 2**20


class CorpusStage(StagingArea):
    """A `StagingArea` for corpus-scale data. Uses stronger compression and small Arrow batches,
    and has Spark clean up a result's shuffle files as soon as it is written."""

    def __call__(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        spark = rows.sparkSession
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with _temporary_conf(spark, _STAGING_CONF):
            rows.write.option("parquet.compression.codec.zstd.level", "1").parquet(
                path, partitionBy=list(partition_by) or None, compression="zstd"
            )
        return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[StagingArea]:
    """Yield a temporary staging area under `spark.checkpoint.dir` that is deleted on exit."""
    shared_dir = shared_folder(spark)
    with FileSystem(spark, shared_dir).temporary_folder(shared_dir) as temp_dir:
        yield CorpusStage(temp_dir)


def checkpoint_result(rows: DataFrame) -> DataFrame:
    """Materialize `rows` under `spark.checkpoint.dir`. The files are kept, as the result reads them."""
    return CorpusStage(new_folder(rows.sparkSession))(rows)


def require_path_absent(spark: SparkSession, path: str) -> None:
    if FileSystem(spark, path).exists(path):
        raise FileExistsError(path)


def open_file(path: str) -> pa.NativeFile:
    """Open an absolute path or a `file:`, `hdfs:`, `s3:` or `gs:` URI from within a task."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def open_unzipped(path: str) -> Iterator[BinaryIO]:
    """Open a file as a stream, decompressing it if it starts with the gzip magic bytes."""
    with io.BufferedReader(open_file(path), _READ_BYTES) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so an incorrect `length` cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition the distinct non-null `path`s by file count, so a small list still runs in parallel."""
    paths = files.select("path").dropna().distinct()
    return paths.repartition(max(paths.count(), 1))


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a task can safely run twice."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


@contextmanager
def _temporary_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(path).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        "s3" + path.removeprefix("s3a") if scheme == "s3a" else path
    )
