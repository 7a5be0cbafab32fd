"""Corpus table schemas and the conventions shared by all corpus operators.

Null text is treated as an empty string. Ids may be null or duplicated, so a document is identified
by the composite key of its id and text. Operators pass unknown columns through unchanged, unless an
output column of the same name replaces them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.functions.sql import name

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

TEXT = "coalesce(text, '')"

# Struct equality treats null fields as equal, so this is a null-safe join key.
DOCUMENT_KEY = f"named_struct('doc_id', doc_id, 'text_hash', xxhash64({TEXT}))"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, selecting and casting the columns declared in `TABLES`."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return df.select(
        *(col(column).cast(dtype) for column, dtype in TABLES[table].items())
    )


def other_columns(df: DataFrame, *new_cols: str) -> list[str]:
    """Return the columns of `df` that are not replaced by `new_cols` (case-insensitive)."""
    excluded = {column.lower() for column in new_cols}
    return [column for column in df.columns if column.lower() not in excluded]


def alias_passthrough_columns(
    df: DataFrame, *new_cols: str
) -> tuple[list[Column], list[Column]]:
    """Return two projections: one aliases passthrough columns to avoid name collisions inside
    operators, and the other restores their original names."""
    aliases = {
        f"_carried_{i}": column for i, column in enumerate(other_columns(df, *new_cols))
    }
    aliased_cols = [col(name(column)).alias(alias) for alias, column in aliases.items()]
    return aliased_cols, [col(alias).alias(column) for alias, column in aliases.items()]
