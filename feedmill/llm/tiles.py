"""Build connected components from candidate buckets without enumerating pairs within a group."""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from feedmill.functions.sql import Sql, columns
from feedmill.llm.portions import sum_of
from feedmill.operators.clusters import find_connected_components
from feedmill.operators.lookup import join_lookup
from feedmill.sinks.folders import StagingArea

# Approximate number of a bucket's rows on each side of the comparison in one task.
TILE_ROWS = 4096
# Rows are replicated for every tile. Tiles are enlarged when their count would exceed this limit,
# so that replication grows linearly with the row count rather than quadratically.
MAX_TILES = 1024

_TILE_JOIN_CONDITION = (
    "bucket = other_bucket AND _row = other__row AND _column = other__column"
)


def with_other_prefix(df: DataFrame) -> DataFrame:
    """Prefix every column name with `other_`, for the right side of a self-join."""
    return df.toDF(*(f"other_{column}" for column in df.columns))


def pairs_across_groups(
    members: DataFrame,
    key: str,
    match_condition: Sql,
    stage: StagingArea,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return matching pairs of `members` that share a `bucket` but not a `group`, once per bucket.

    Every such pair has a row outside the bucket's largest group, so that group is never self-joined.
    A skewed bucket is split into tiles by a hash of `key`, and the tiles are spread across tasks.
    """
    minority_rows, all_rows = _tile_join_sides(members, key, stage, tile_rows)
    dedup_condition = "(other_group = _main OR other_group < group)"
    pairs = minority_rows.join(
        with_other_prefix(all_rows),
        expr(f"{_TILE_JOIN_CONDITION} AND {dedup_condition} AND {match_condition}"),
    )
    return pairs.select(*members.columns, *with_other_prefix(members).columns)


def find_cross_group_members(
    members: DataFrame,
    key: str,
    match_condition: Sql,
    stage: StagingArea,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the `members` that appear in `pairs_across_groups`, without materializing the pairs."""
    minority_rows, all_rows = _tile_join_sides(members, key, stage, tile_rows)
    join_condition = expr(
        f"{_TILE_JOIN_CONDITION} AND group <> other_group AND {match_condition}"
    )
    minority_matches = minority_rows.join(
        with_other_prefix(all_rows), join_condition, "left_semi"
    )
    main_matches = all_rows.filter("group = _main").join(
        with_other_prefix(minority_rows), join_condition, "left_semi"
    )
    return minority_matches.unionByName(main_matches).select(members.columns).distinct()


def merge_groups(groups: DataFrame, edges: DataFrame, stage: StagingArea) -> DataFrame:
    """Relabel each `group` in `groups` with the minimum group in its connected component, as
    defined by `edges` (`group`, `other_group`)."""
    endpoints = columns(
        node="greatest(group, other_group)", root="least(group, other_group)"
    )
    roots = find_connected_components(stage(edges.select(*endpoints).distinct()), stage)
    joined = join_lookup(groups, roots.withColumnRenamed("node", "group"), ["group"])
    return stage(joined.withColumn("group", coalesce("root", "group")).drop("root"))


def _tile_join_sides(
    members: DataFrame, key: str, stage: StagingArea, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the tiled join: members outside their bucket's `_main` group, replicated
    across one tile `_row`, and all members of those buckets, replicated across one tile `_column`.
    """
    members = stage(members)
    size_aggs = columns(
        _main="max_by(group, struct(count, group))",
        _outside="sum(count) - max(count)",
        _all="sum(count)",
    )
    bucket_stats = (
        members.groupBy("bucket", "group").count().groupBy("bucket").agg(*size_aggs)
    )
    buckets = stage(bucket_stats.filter("_outside > 0"))
    tile_size = max(
        tile_rows, isqrt(int(sum_of(buckets, "double(_outside) * _all")) // MAX_TILES)
    )
    grid_shape = columns(
        _rows=f"ceil(_outside / {tile_size})", _columns=f"ceil(_all / {tile_size})"
    )
    candidates = stage(
        join_lookup(
            members, buckets.select("bucket", "_main", *grid_shape), ["bucket"], "inner"
        )
    )

    def assign_tiles(df: DataFrame, salt_axis: str, explode_axis: str) -> DataFrame:
        salt_expr = f"pmod(xxhash64({key}), {salt_axis}s)"
        explode_expr = f"explode(sequence(0L, {explode_axis}s - 1))"
        return df.select(
            "*", *columns(**{salt_axis: salt_expr, explode_axis: explode_expr})
        ).hint("merge")

    return assign_tiles(
        candidates.filter("group <> _main"), "_row", "_column"
    ), assign_tiles(candidates, "_column", "_row")
