"""Working directories on storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_FILE_SYSTEM_LOCK = RLock()


class FileSystem:
    """A thin wrapper around the Hadoop file system of `root`, for small-file operations."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._storage = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._storage.exists(self._path(path))

    def last_name(self, pattern: str) -> str | None:
        """Return the file name of the last glob match in sort order, or None if nothing matches."""
        statuses = self._storage.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._storage.globStatus(self._path(pattern)) or []
        return sorted(str(status.getPath()) for status in statuses)

    def subfolders(self, folder: str, depth: int) -> list[str]:
        """List the partition directories `depth` levels below `folder` as relative paths."""
        paths = self.matches(escape_glob(folder) + "/*=*" * depth)
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def modified_millis(self, path: str) -> int:
        return self._storage.getFileStatus(self._path(path)).getModificationTime()

    def read(self, path: str) -> str:
        stream = self._storage.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._storage.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def settled(self, path: str, default_factory: Callable[[], str]) -> str:
        """Read a file, creating it first if it is missing, so later runs see the same value."""
        with _FILE_SYSTEM_LOCK:
            if not self.exists(path):
                self.create(path, default_factory())
        return self.read(path)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`. Raises `FileExistsError` if `target` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        if not self._storage.exists(destination.getParent()):
            self._storage.mkdirs(destination.getParent())
        if not self._storage.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a unique directory path under `parent_dir` and delete the directory on exit."""
        temp_dir = f"{parent_dir}/scratch-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._storage.delete(self._path(temp_dir), True)


def shared_folder(spark: SparkSession) -> str:
    """Return feedmill's directory under `spark.checkpoint.dir` (optional only in local mode)."""
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _get_local_temp_dir()
    return f"{base_dir.rstrip('/')}/feedmill"


def new_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/run-{uuid.uuid4().hex}"


class StagingArea:
    """Materializes intermediate results as Parquet and reads them back.

    Unlike a cache, the copy survives executor loss, truncates lineage, allows column pruning,
    and gives Spark accurate size statistics, so it is broadcast exactly when it is small enough.
    """

    def __init__(self, folder: str):
        self._folder = folder

    def __call__(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        return self.handed_to(rows.sparkSession, rows, *partition_by)

    def handed_to(
        self, spark: SparkSession, rows: DataFrame, *partition_by: str
    ) -> DataFrame:
        """Stage `rows` and read them back in `spark`, whose config then applies downstream."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
        return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[StagingArea]:
    """Yield a temporary `StagingArea` whose data is deleted on exit."""
    parent_dir = shared_folder(spark)
    with FileSystem(spark, parent_dir).temporary_folder(parent_dir) as temp_dir:
        yield StagingArea(temp_dir)


def materialize_result(rows: DataFrame) -> DataFrame:
    """Materialize a job's result so it stays readable after its `scratch` inputs are deleted."""
    return StagingArea(new_folder(rows.sparkSession))(rows)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle."""
    if len(actions) <= 1:
        return [action() for action in actions]
    run_action = inheritable_thread_target(spark)(lambda action: action())
    with ThreadPoolExecutor(len(actions)) as pool:
        return list(pool.map(run_action, actions))


@cache
def _get_local_temp_dir() -> str:
    return f"file://{tempfile.mkdtemp(prefix='feedmill-')}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
