"""Row numbering and ordered lists within groups, without sorting a whole group in one task.

A window partitioned by market would send all of a large market's rows to a single task. Instead,
each group is split into blocks by sort order, the blocks are processed in parallel, and only one
summary row per block is combined across blocks. An `order` is a list of sort columns ending in a
row number. That number must be unique among rows that tie on the other columns, so that no block
exceeds `BLOCK_ROWS` rows. To sort by anything else, such as a timestamp, first assign a row number
using `with_sequence_id`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmill.functions.sql import Sql, columns, name, struct_of_columns, struct
from feedmill.operators.lookup import join_lookup
from feedmill.sinks.folders import StagingArea

BLOCK_ROWS = 65_536


def block_key(order: Sequence[str]) -> Sql:
    """Build a struct that identifies a row's block and sorts in the same order as the rows."""
    *leading_columns, row_number = order
    key_fields = {column: name(column) for column in leading_columns}
    block_start = f"{name(row_number)} - pmod({name(row_number)}, {BLOCK_ROWS})"
    return struct(key_fields | {row_number: block_start})


def collect_sorted(value: Sql, order: Sql) -> Sql:
    """Build an aggregate expression that collects a group's values, sorted by `order`."""
    return f"sort_array(collect_list({struct({'at': order, 'value': value})})).value"


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    into: str = "pos",
    weight: Sql = "1",
) -> DataFrame:
    """Add each row's 1-based position within its group.

    A row spans `weight` positions and is assigned the first. Key comparison is null-safe.
    """
    blocked_df = _with_block(rows, keys, order)
    running_window = (
        f"PARTITION BY _block ORDER BY {name(order[-1])} ROWS UNBOUNDED PRECEDING"
    )
    local_offsets_df = blocked_df.select(
        "*", *columns(_local=f"sum({weight}) OVER ({running_window}) - ({weight})")
    )
    # Most groups have a single block, which needs no offset.
    block_offsets_df = _compute_block_offsets(blocked_df, order, weight).filter(
        "_skipped > 0"
    )
    position = columns(**{into: "coalesce(_skipped, 0) + _local + 1"})
    return local_offsets_df.join(block_offsets_df, "_block", "left").select(
        *rows.columns, *position
    )


def with_sequence_id(
    rows: DataFrame, order: Sequence[str], stage: StagingArea
) -> DataFrame:
    """Add `_seq`, an ID that increases with any `order` and has gaps only between partitions.

    The IDs depend on sampled range boundaries, so they are staged to keep them stable across reads.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(sorted_df.selectExpr("*", "monotonically_increasing_id() AS _seq"))


def with_next_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Sql,
    stage: StagingArea,
) -> DataFrame:
    """Add `next_value`: the first non-null `value` in the group's following rows, or null."""
    return _with_nearest_value(
        with_sequence_id(rows, [*keys, *order], stage),
        keys,
        value,
        "DESC",
        "next_value",
    )


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Sql,
    stage: StagingArea,
) -> DataFrame:
    """Add `previous_value`: the last non-null `value` in the group's preceding rows."""
    sequenced_df = with_sequence_id(rows, [*keys, *order], stage)
    return _with_nearest_value(sequenced_df, keys, value, "ASC", "previous_value")


def collect_ordered_lists(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Sql, into: str
) -> DataFrame:
    """Return one row per group with its values in order, for results that must be a single array.

    Blocks are collected and sorted in parallel, so a group's final task only concatenates them.
    The array must fit in one row.
    """
    grouped = rows.groupBy(*keys, *columns(_block=block_key(order)))
    block_lists_df = grouped.agg(*columns(_part=collect_sorted(value, name(order[-1]))))
    return block_lists_df.groupBy(*keys).agg(
        *columns(**{into: f"flatten({collect_sorted('_part', '_block')})"})
    )


def collect_group_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    into: str,
    page_rows: int | None = None,
) -> DataFrame:
    """Return one record per group, regardless of size, with `group_size` and its ordered rows.

    If a group may exceed the record size limit (2 GB), set `page_rows` to get one record per page
    instead. `first_pos` is the 1-based position of a record's first row within its group.
    """
    row_struct = struct_of_columns(
        column for column in rows.columns if column not in keys
    )
    if page_rows is None:
        page_metadata = columns(
            group_size=f"bigint(size({name(into)}))", first_pos="1L"
        )
        return collect_ordered_lists(rows, keys, order, row_struct, into).select(
            *keys, *page_metadata, into
        )
    numbered_df = number_rows(rows, keys, order, into="_pos")
    grouped = numbered_df.groupBy(
        *keys, *columns(first_pos=f"_pos - (_pos - 1) % {page_rows}")
    )
    group_sizes_df = rows.groupBy(*keys).agg(*columns(group_size="count(*)"))
    pages_df = join_lookup(
        grouped.agg(*columns(**{into: collect_sorted(row_struct, "_pos")})),
        group_sizes_df,
        keys,
    )
    return pages_df.select(*keys, "group_size", "first_pos", into)


def _with_nearest_value(
    rows: DataFrame, keys: Sequence[str], value: Sql, direction: str, into: str
) -> DataFrame:
    """Add the last non-null `value` preceding each row when its group is sorted in `direction`."""
    blocked_df = _with_block(rows, keys, ["_seq"])
    agg_func = "max_by" if direction == "ASC" else "min_by"
    window_suffix = f"{direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    in_block_value = (
        f"last({value}, true) OVER (PARTITION BY _block ORDER BY _seq {window_suffix})"
    )
    prior_block_value = f"last(_edge, true) OVER (PARTITION BY _block.keys ORDER BY _block.at {window_suffix})"
    boundary_agg = columns(
        _edge=f"{agg_func}({value}, IF({value} IS NULL, NULL, _seq))"
    )
    boundaries_df = (
        blocked_df.groupBy("_block")
        .agg(*boundary_agg)
        .select("_block", *columns(_beyond=prior_block_value))
    )
    joined_df = blocked_df.select("*", *columns(_within=in_block_value)).join(
        boundaries_df, "_block"
    )
    nearest_value = columns(**{into: "coalesce(_within, _beyond)"})
    return joined_df.select(*rows.drop("_seq").columns, *nearest_value)


def _with_block(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return rows.select(
        "*",
        *columns(
            _block=struct({"keys": struct_of_columns(keys), "at": block_key(order)})
        ),
    )


def _compute_block_offsets(
    blocked_df: DataFrame, order: Sequence[str], weight: Sql
) -> DataFrame:
    """Compute each block's offset: the total weight of the preceding blocks in its group.

    Sparse row numbers can produce one block per row, so blocks are first aggregated into larger
    ranges called zones. Neither a zone nor the list of zones exceeds 2 ** 24 entries.
    """
    *leading_fields, block_start = (f"_block.at.{name(column)}" for column in order)
    zone_key = struct(
        {
            f"part{i}": expr
            for i, expr in enumerate([*leading_fields, f"{block_start} DIV {2**40}"])
        }
    )
    block_sizes_df = blocked_df.groupBy("_block").agg(*columns(_size=f"sum({weight})"))
    zoned_df = block_sizes_df.select(
        "*", *columns(_zone=struct({"keys": "_block.keys", "at": zone_key}))
    )
    zone_offset = (
        "sum(_total) OVER (PARTITION BY _zone.keys ORDER BY _zone.at) - _total"
    )
    zone_totals_df = zoned_df.groupBy("_zone").agg(*columns(_total="sum(_size)"))
    joined_df = zoned_df.join(
        zone_totals_df.select("_zone", *columns(_earlier=zone_offset)), "_zone"
    )
    offset_in_zone = "sum(_size) OVER (PARTITION BY _zone ORDER BY _block.at) - _size"
    return joined_df.select("_block", *columns(_skipped=f"_earlier + {offset_in_zone}"))
