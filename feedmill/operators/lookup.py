"""Lookup join and related helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from feedmill.functions.sql import Sql, all_of, columns, literal, name

# Number of prefilter hash buckets. This bounds the broadcast size regardless of data volume.
PREFILTER_HASHES = 2**20


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    label: str = "",
) -> DataFrame:
    """Join `df` to `lookup_df` with null-safe equality, keeping one copy of the join keys.

    Adaptive query execution splits a skewed key in `df` only if neither of the join's shuffles is
    shared. A plain join shares them with any preceding or following aggregation on the same keys;
    the null-safe comparison prevents that. Give consecutive lookups on the same keys a distinct
    `label` each so that they do not share shuffles either.

    No join hint is set: Spark broadcasts `lookup_df` if it is small enough. To prevent null keys
    from matching, filter `lookup_df` with `drop_null_keys`.
    """
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    renamed = lookup_df.toDF(
        *(aliases.get(column, column) for column in lookup_df.columns)
    )
    key_pairs = [(name(key), alias) for key, alias in aliases.items()]
    if label:
        key_pairs.append(
            tuple(f"IF({side} IS NULL, '', {literal(label)})" for side in key_pairs[0])
        )
    condition = all_of(f"{left} <=> {right}" for left, right in key_pairs)
    joined = df.join(renamed, expr(condition), how)
    return (
        joined if how in ("left_semi", "left_anti") else joined.drop(*aliases.values())
    )


def prefilter_by_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most rows whose key is not in the single-column `keys_df`, without shuffling `df`.

    This saves a subsequent exact join from shuffling wide rows that cannot match. Hash collisions
    can leave false positives.
    """
    (key_column,) = keys_df.columns
    hash_bucket = columns(
        _sieve=f"pmod(xxhash64(string({name(key_column)})), {PREFILTER_HASHES})"
    )
    key_buckets = broadcast(keys_df.select(*hash_bucket).distinct())
    return (
        df.select("*", *hash_bucket)
        .join(key_buckets, "_sieve", "left_semi")
        .drop("_sieve")
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(has_key(keys))


def has_key(keys: Sequence[str]) -> Sql:
    return all_of(f"{name(key)} IS NOT NULL" for key in keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
