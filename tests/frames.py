"""Helpers for building and inspecting small DataFrames in tests."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.sources.tables import SCHEMAS


def create_df(spark: SparkSession, schema: str, rows: list[tuple | dict]) -> DataFrame:
    """Create a DataFrame. `schema` is DDL or an input table name; dict rows may omit columns."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_dicts(df: DataFrame, *sort_by: str) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[column] for column in sort_by]
    )


def write_payload_files(
    spark: SparkSession, folder: Path, payloads: list[bytes]
) -> DataFrame:
    """Write the payloads to files numbered from 0 and return their `file_id` and `path`."""
    folder.mkdir(exist_ok=True)
    for file_id, payload in enumerate(payloads):
        (folder / f"file {file_id}").write_bytes(payload)
    files_df = spark.read.load(str(folder), "binaryFile").selectExpr(
        "bigint(substring_index(path, ' ', -1)) AS file_id",
        "_metadata.file_path AS path",
    )
    return spark.range(len(payloads)).toDF("file_id").join(files_df, "file_id", "left")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
