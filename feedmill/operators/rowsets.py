"""Deduplicate rows by key, filter them against another table, or split them by a condition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmill.functions.sql import Sql, columns, struct_of_columns
from feedmill.operators.lookup import join_lookup, union_all


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Sql
) -> DataFrame:
    """Return the first full row per key, with optional aggregates over all rows for that key.

    Uses an aggregation rather than a window, so each task shuffles one row per key regardless of
    the number of duplicates. Key comparison is null-safe.
    """
    return _deduplicate_by_key(df, keys, order, "min_by", aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Sql
) -> DataFrame:
    """Return the last full row per key. See `first_per_key` for details."""
    return _deduplicate_by_key(df, keys, order, "max_by", aggregates)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: str,
    aggregates: dict[str, Sql],
) -> DataFrame:
    row_struct = struct_of_columns(
        column for column in df.columns if column not in keys
    )
    deduplicated_df = df.groupBy(*keys).agg(
        *columns(
            _row=f"{agg_func}({row_struct}, {struct_of_columns(order)})", **aggregates
        )
    )
    return deduplicated_df.select(*keys, "_row.*", *aggregates)


def exclude_matching_rows(
    df: DataFrame, exclusions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows that match `exclusions_df` on `keys`. Unlike `subtract`, this does not deduplicate."""
    return join_lookup(df, exclusions_df.select(*keys).distinct(), keys, "left_anti")


def apply_row_changes(
    df: DataFrame, inserts_df: DataFrame | None, deletes_df: DataFrame | None
) -> DataFrame:
    """Drop rows that match `deletes_df` on all of its columns, then append `inserts_df`."""
    if deletes_df is not None:
        df = join_lookup(df, deletes_df, deletes_df.columns, "left_anti")
    return df if inserts_df is None else union_all([df, inserts_df])


def filter_matching_rows(df: DataFrame, filter_df: DataFrame) -> DataFrame:
    """Keep rows that match `filter_df` on all of its columns. Nulls never match."""
    return join_lookup(
        df, filter_df.dropna().distinct(), filter_df.columns, "left_semi"
    )


def split(df: DataFrame, condition: Sql) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows where `condition` is true and rows where it is false or null."""
    return df.filter(condition), df.filter(f"NOT (({condition}) <=> true)")
