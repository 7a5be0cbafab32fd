"""Helpers to run jobs concurrently, at most once per dataset, and compare their results."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from feedmill.jobs import JOBS, writes_output
from feedmill.sinks.outputs import find_latest_outputs, read_output
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str
    is_watched: bool = False


@dataclass(frozen=True)
class WritePlan:
    """Physical plan of a DataFrame written by a job, in simple and formatted explain modes."""

    text: str
    details: str

    @classmethod
    def of(cls, df: DataFrame) -> "WritePlan":
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        execution = df._jdf.queryExecution()
        text = explain(execution, "simple")
        return cls(text, explain(execution, "formatted") if "payload" in text else "")

    @property
    def payload_exchanges(self) -> list[str]:
        """The first partitioning key of each shuffle that includes the file payload column."""
        return re.findall(
            r"\) Exchange\nInput.*payload#.*\nArguments: \w+\((\w+)", self.details
        )


class OutputTables:
    """Current tables in an output directory, both warehouse-committed and written directly."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._warehouse = Warehouse(spark, root)
        self.folders = find_latest_outputs(spark, root)
        self.version = self._warehouse.version
        self.tables = sorted({*self._warehouse.tables, *self.folders})

    def read(self, table: str) -> DataFrame:
        if table in self.folders:
            return read_output(self.spark, self.folders[table])
        return self._warehouse.read(table)


class JobRunner:
    def __init__(self, datasets: dict[str, Dataset], out_root: Path):
        self.datasets = datasets
        self._out_root = out_root
        self._pool = ThreadPoolExecutor(4)
        self._started: dict[tuple[str, str], Future] = {}
        self._plans = defaultdict(list)
        self._patch = pytest.MonkeyPatch()

    def __enter__(self):
        original_init = DataFrameWriter.__init__

        def init_with_plan_capture(writer, df):
            if run_label := df.sparkSession.sparkContext.getLocalProperty(
                "watched.run"
            ):
                self._plans[run_label].append(WritePlan.of(df))
            original_init(writer, df)

        self._patch.setattr(DataFrameWriter, "__init__", init_with_plan_capture)
        return self

    def __exit__(self, *failure):
        self._pool.shutdown(cancel_futures=True)
        self._patch.undo()

    def start(self, dataset: str, job: str) -> Future:
        if (dataset, job) not in self._started:
            self._started[dataset, job] = self._pool.submit(self.run, dataset, job)
        return self._started[dataset, job]

    def run(self, dataset: str, job: str) -> pa.Table:
        """Run the job synchronously, reusing the output directory of any earlier run."""
        source = self.datasets[dataset]
        job_kwargs = (
            {"out_dir": self._out_dir(dataset, job)} if writes_output(JOBS[job]) else {}
        )
        run_label = f"{dataset} {job}" if source.is_watched else None
        source.spark.sparkContext.setLocalProperty("watched.run", run_label)
        try:
            return JOBS[job](source.spark, source.folder, **job_kwargs).toArrow()
        finally:
            source.spark.sparkContext.setLocalProperty("watched.run", None)

    def result(self, dataset: str, job: str) -> pa.Table:
        return self.start(dataset, job).result()

    def written(self, dataset: str, job: str) -> OutputTables:
        self.result(dataset, job)
        return OutputTables(self.datasets[dataset].spark, self._out_dir(dataset, job))

    def write_plans(self, dataset: str, job: str) -> list[WritePlan]:
        self.result(dataset, job)
        plans = self._plans[f"{dataset} {job}"]
        assert plans or not writes_output(JOBS[job])
        return plans

    def _out_dir(self, dataset: str, job: str) -> str:
        return str(self._out_root / dataset / job)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def collect_rows(result: pa.Table | DataFrame | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return list(result)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(map(repr, collect_rows(rows))) for rows in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts)
    missing = sorted(expected_counts - actual_counts)
    if extra or missing:
        samples = [f"surplus {row:.400}" for row in extra[:3]]
        samples += [f"lacking {row:.400}" for row in missing[:3]]
        raise AssertionError(
            "\n".join([f"{len(extra)} surplus, {len(missing)} lacking", *samples])
        )
