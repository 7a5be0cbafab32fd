"""Write-once output tables, each in a new directory that any Spark reader can open."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions.sql import name
from feedmill.sinks.folders import FileSystem, run_concurrently, escape_glob, new_folder

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class RunOutputs:
    """Writes a job run's tables to `<root>/run-<number>/<table>`, leaving earlier runs untouched.

    `root` defaults to a new directory on shared storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = root.rstrip("/") if root else new_folder(spark)
        self._spark = spark
        self._files = FileSystem(spark, root)
        last_run = (
            self._files.last_name(f"{escape_glob(root)}/run-{'[0-9]' * 6}") or "run-0"
        )
        self.folder = f"{root}/run-{int(last_run.removeprefix('run-')) + 1:06}"

    def write(
        self,
        table: str,
        df: DataFrame,
        *partition_by: str,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Write `df` to `table` and read it back."""
        path = f"{self.folder}/{table}"
        df.write.save(path, file_format, partitionBy=list(partition_by) or None)
        if partition_by and self._files.last_name(f"{escape_glob(path)}/*=*") is None:
            # An empty partitioned write has no data files, so add one to preserve the schema.
            df.limit(0).write.save(path, file_format, mode="append")
        return self._read_back(path, df, file_format)

    def write_split(
        self,
        table: str,
        column: str,
        value: str,
        bulk_df: DataFrame,
        remaining_df: DataFrame,
    ) -> DataFrame:
        """Like `write` partitioned by `column`, but skip the partition sort for `bulk_df`.

        `bulk_df` omits `column` and is written directly to the partition `value`, which must
        need no path escaping and must not occur in `remaining_df`.
        """
        path = f"{self.folder}/{table}"
        bulk_df.write.option(_SUCCESS_MARKER_CONF, "false").parquet(
            f"{path}/{column}={value}"
        )
        remaining_df.write.parquet(path, mode="append", partitionBy=column)
        return self._read_back(path, remaining_df, "parquet")

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        writes = [partial(self.write, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self._spark, writes)))

    def _read_back(
        self, path: str, template_df: DataFrame, file_format: str
    ) -> DataFrame:
        written_df = self._spark.read.load(
            escape_glob(path), file_format, template_df.schema
        )
        return written_df.selectExpr(*map(name, template_df.columns))


def find_latest_outputs(spark: SparkSession, root: str) -> dict[str, str]:
    """Map each table under `root` to the directory of its latest successful write."""
    fs = FileSystem(spark, root)
    run_glob = f"{escape_glob(root)}/run-*"
    markers = (
        marker
        for table_glob in ("*", "*/*")
        for marker in fs.matches(f"{run_glob}/{table_glob}/_SUCCESS")
    )
    table_dirs = (marker.removesuffix("/_SUCCESS") for marker in markers)
    return {path.rpartition("/run-")[2].partition("/")[2]: path for path in table_dirs}


def read_output(spark: SparkSession, table_dir: str) -> DataFrame:
    is_json = FileSystem(spark, table_dir).last_name(f"{escape_glob(table_dir)}/*.json")
    return spark.read.load(escape_glob(table_dir), "json" if is_json else "parquet")
