"""Synthetic corpora and shared helpers for the operator tests."""

import os
import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul ΣΑΣ Straße café",
    "no break　wide\x1cgroup\x85next \x00 null",
    "日本語の文章には空白がありません。それでも読めます。",
    "😀 😀 😀 👩‍👩‍👧 # $ % & | < > *",
    "line\r\nline\r\n\r\nline\n",
    "x" * 30_000,
]


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id BIGINT, text STRING", enumerate(texts))


def write_documents(spark: SparkSession, folder: Path, rows: Iterable[tuple]) -> str:
    """Write `(doc_id, text)` rows as the `documents` table in `folder`; return the folder path."""
    docs_df = create_df(spark, "doc_id BIGINT, text STRING", rows)
    extra_columns = (
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "length(text) AS n_chars",
    )
    docs_df.selectExpr("*", *extra_columns).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column with the literal value 'mine' for each name."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_sample_data_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, num_words: int) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int = 1) -> str:
    """Return `text` with random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[pos : pos + num_deleted] = prose(rng, num_inserted).split()
    return " ".join(words)


def reference_components(
    items: Sequence[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each item to the first item in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return {item: items[label] for item, label in zip(items, labels)}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
