"""Profile raw string columns for completeness, cardinality and inferred data type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmill.functions import cells
from feedmill.functions.sql import Sql, array, case_when, columns, literal, name, struct

# 2^14 HyperLogLog registers give a 0.8% standard error and use at most 16 kB per group and column.
_SKETCH_BITS = 14


def profile(
    df: DataFrame, keys: Sequence[str], cell_columns: Sequence[str]
) -> DataFrame:
    """Compute statistics per group and column in one pass that shuffles only counts and sketches."""
    text_df = df.select(
        *keys, *columns(**{c: cells.text(name(c)) for c in cell_columns})
    )
    profiles = array(_column_stats(column) for column in cell_columns)
    summary_df = text_df.groupBy(*keys).agg(*columns(profiles=profiles))
    return summary_df.selectExpr(*keys, "inline(profiles)")


def _column_stats(column: str) -> Sql:
    value = name(column)
    return struct(
        {
            "column_name": literal(column),
            "row_count": "count(*)",
            "missing_count": f"count(*) - count({value})",
            "min_length": f"min(length({value}))",
            "max_length": f"max(length({value}))",
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({value}, {_SKETCH_BITS}))",
        }
    )


def infer_types(df: DataFrame, keys: Sequence[str], **aggregates: Sql) -> DataFrame:
    """Return each group's `value_count` and the narrowest `inferred_type` that fits every `cell`."""
    integer_bit = 1
    double_bit = 2
    boolean_bit = 4
    string_bit = 8
    type_bit = case_when(
        [
            (cells.is_missing("cell"), "NULL"),
            (f"{cells.parse_strict_integer('cell')} IS NOT NULL", literal(integer_bit)),
            (f"{cells.number('cell')} IS NOT NULL", literal(double_bit)),
            (cells.is_in_ignore_case("cell", "true", "false"), literal(boolean_bit)),
        ],
        otherwise=literal(string_bit),
    )
    inferred_type = case_when(
        [
            (f"bit_or(kind) = {integer_bit}", "'bigint'"),
            (f"bit_or(kind) <= {integer_bit | double_bit}", "'double'"),
            (f"bit_or(kind) = {boolean_bit}", "'boolean'"),
        ],
        otherwise="'string'",
    )
    grouped = df.select("*", *columns(kind=type_bit)).groupBy(*keys)
    return grouped.agg(
        *columns(inferred_type=inferred_type, **aggregates, value_count="count(kind)")
    )
