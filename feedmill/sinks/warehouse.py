"""Table storage with atomic multi-table commits for batch loads and streams.

Spark writes each change to a new `<table>/write=<id>/` directory. A small manifest in `_commits/`
then lists the current partition directories. Nothing is overwritten or deleted, so a failed job
leaves the previous state intact and is safe to rerun. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from feedmill.functions.sql import name
from feedmill.operators.rowsets import apply_row_changes
from feedmill.sinks.folders import FileSystem, run_concurrently, new_folder
from feedmill.sources.tables import empty_dataframe

# Spark's partition directory name for a null or empty value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableChange:
    """The changes that a commit applies to a single table.

    Attributes:
        add: Rows to append.
        remove: Delete keys. Existing rows that match on all of these columns are deleted. Only the
            partitions selected by these columns are read and rewritten.
        replace: Whether to delete all existing rows.
        partition_by: Partition columns, used only when the table is created or replaced.
    """

    add: DataFrame | None = None
    remove: DataFrame | None = None
    replace: bool = False
    partition_by: Sequence[str] = ()

    def applied_to(self, df: DataFrame) -> DataFrame:
        return apply_row_changes(df, self.add, self.remove)


def overwrite_with(df: DataFrame, *partition_by: str) -> TableChange:
    """Build a change that overwrites a table with `df`."""
    return TableChange(df, replace=True, partition_by=partition_by)


@dataclass(frozen=True)
class _TableMetadata:
    """A table's manifest entry. `paths` are partition directories relative to the table root."""

    paths: list[str]
    schema: dict
    partition_by: list[str]


class Warehouse:
    """The tables under `root` (by default a new shared directory), as of the latest commit.

    Attributes:
        version: The number of commits so far.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_folder(spark)
        self.files = FileSystem(spark, self.root)
        latest_commit = self.files.last_name(f"{self.root}/_commits/*.json")
        manifest = (
            json.loads(self.files.read(f"{self.root}/_commits/{latest_commit}"))
            if latest_commit
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self._batches: dict[str, int] = manifest.get("batches", {})
        self._tables = {
            table: _TableMetadata(**entry)
            for table, entry in manifest.get("tables", {}).items()
        }

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def has_batch(self, stream: str, batch_id: int) -> bool:
        return batch_id <= self._batches.get(stream, -1)

    def read(self, table: str) -> DataFrame:
        return self._rows(table, self._tables[table].paths)

    def find(self, table: str, default: DataFrame | None = None) -> DataFrame | None:
        """Read the table, or return `default` if it has never been written."""
        return self.read(table) if table in self._tables else default

    def commit(
        self, changes: Mapping[str, TableChange], batch: tuple[str, int] | None = None
    ) -> None:
        """Write all changes, then commit them atomically along with the streaming `batch` ID."""
        writes = [
            partial(self._write, table, change) for table, change in changes.items()
        ]
        tables = self._tables | dict(zip(changes, run_concurrently(self.spark, writes)))
        version = self.version + 1
        batches = self._batches | dict([batch] if batch else [])
        manifest = {"version": version, "batches": batches, "tables": tables}
        path = f"{self.root}/_commits/{version:012}.json"
        self.files.create(path, json.dumps(manifest, default=asdict))
        self.version, self._batches, self._tables = version, batches, tables

    def _write(self, table: str, change: TableChange) -> _TableMetadata:
        existing = None if change.replace else self._tables.get(table)
        df = change.add
        retained_paths = []
        table_spec = existing or change
        if existing:
            if change.add is not None:
                _require_same_types(
                    table, StructType.fromJson(existing.schema), change.add.schema
                )
            rewrite_paths = (
                []
                if change.remove is None
                else _find_matching_partitions(existing, change.remove)
            )
            retained_paths = sorted(set(existing.paths) - set(rewrite_paths))
            df = change.applied_to(self._rows(table, rewrite_paths))
        write_dir = f"write={self.version + 1}-{uuid.uuid4().hex[:12]}"
        target_path = f"{self.root}/{table}/{write_dir}"
        depth = len(table_spec.partition_by)
        # Rebalance nested partitions, or each task would write a small file to every partition.
        output_df = df.hint("rebalance", *table_spec.partition_by) if depth > 1 else df
        output_df.write.partitionBy(*table_spec.partition_by).parquet(target_path)
        partitions = self.files.subfolders(target_path, depth) if depth else [""]
        paths = [
            *retained_paths,
            *(f"{write_dir}/{partition}" for partition in partitions),
        ]
        return _TableMetadata(
            paths, df.schema.jsonValue(), list(table_spec.partition_by)
        )

    def _rows(self, table: str, paths: Sequence[str]) -> DataFrame:
        metadata = self._tables[table]
        table_dir = f"{self.root}/{table}"
        if not paths:
            return empty_dataframe(self.spark, json.dumps(metadata.schema))
        schema = StructType.fromJson(metadata.schema)
        full_paths = [f"{table_dir}/{path}" for path in paths]
        df = self.spark.read.load(full_paths, "parquet", schema, basePath=table_dir)
        return df.selectExpr(*map(name, schema.names))


def _find_matching_partitions(table: _TableMetadata, df: DataFrame) -> list[str]:
    """Return the partition paths that match any row on the partition columns present in `df`."""
    key_columns = [column for column in table.partition_by if column in df.columns]
    partition_keys = {
        tuple(_NULL_PARTITION if value in (None, "") else str(value) for value in row)
        for row in df.select(*key_columns).distinct().collect()
    }

    def parse_partition_key(path: str) -> tuple[str, ...]:
        values = dict(
            map(unquote, segment.split("=")) for segment in path.split("/") if segment
        )
        return tuple(values[column] for column in key_columns)

    return [path for path in table.paths if parse_partition_key(path) in partition_keys]


def _require_same_types(path: str, old: DataType, new: DataType) -> None:
    """Reject type changes, which make existing files unreadable. Fields may be added or dropped."""
    if isinstance(old, StructType) and isinstance(new, StructType):
        for field in set(old.names) & set(new.names):
            _require_same_types(
                f"{path}.{field}", old[field].dataType, new[field].dataType
            )
    elif isinstance(old, ArrayType) and isinstance(new, ArrayType):
        _require_same_types(path, old.elementType, new.elementType)
    elif old.simpleString() != new.simpleString():
        raise TypeError(
            f"{path} is stored as {old.simpleString()}, not {new.simpleString()}"
        )
