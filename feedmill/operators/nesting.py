"""Attach rows from child sheets to their parent records.

Children are aggregated to one row per key before the join, so duplicate keys never cause fan-out.
Every matching parent receives the children, parents without children are retained, and a join key
containing a null never matches.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from feedmill.functions.sql import (
    Sql,
    case_when,
    columns,
    name,
    struct_of_columns,
    struct,
)
from feedmill.operators.lookup import has_key, drop_null_keys, join_lookup, union_all
from feedmill.operators.merging import MergePolicy, merge_records
from feedmill.operators.ordering import (
    collect_group_rows,
    number_rows,
    collect_ordered_lists,
)

# Maximum number of right-side rows per key that one task joins to a left-side row.
JOIN_PAGE_ROWS = 10_000


def attach_list(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    element: Sql,
    path: str,
) -> DataFrame:
    """Append one `element` per child, in order, to the array at a dotted `path`."""
    lists_df = collect_ordered_lists(
        drop_null_keys(children, keys), keys, order, element, "_child"
    )
    return _set_nested_field(
        join_lookup(parents, lists_df, keys, label=path),
        path,
        lambda existing: f"coalesce(concat({existing}, _child), _child, {existing})",
    )


def attach_object(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    path: str,
) -> DataFrame:
    """Merge children into the struct at a dotted `path`, keeping each field's last non-null value."""
    merged_df = merge_records(
        drop_null_keys(children, keys),
        keys,
        order,
        dict.fromkeys(fields, MergePolicy.LAST),
    )
    structs_df = merged_df.select(*keys, *columns(_child=struct_of_columns(fields)))
    existing_fields = _get_fields_at_path(parents.schema, path.split("."))

    def merge_struct(existing: Sql) -> Sql:
        field_exprs = {field: f"{existing}.{name(field)}" for field in existing_fields}
        for field in fields:
            field_exprs[field] = (
                f"coalesce(_child.{name(field)}, {field_exprs.get(field, 'NULL')})"
            )
        return f"IF(_child IS NULL AND {existing} IS NULL, NULL, {struct(field_exprs)})"

    return _set_nested_field(
        join_lookup(parents, structs_df, keys, label=path), path, merge_struct
    )


def attach_last_object(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    path: str,
) -> DataFrame:
    """Replace the struct at a dotted `path` with the last child, including its null fields."""
    last_child = f"max_by({struct_of_columns(fields)}, {struct_of_columns(order)})"
    structs_df = (
        drop_null_keys(children, keys).groupBy(*keys).agg(*columns(_child=last_child))
    )
    joined_df = join_lookup(parents, structs_df, keys, label=path)
    return _set_nested_field(
        joined_df, path, lambda existing: f"coalesce(_child, {existing})"
    )


def fill_from_children(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    policy: MergePolicy = MergePolicy.FIRST,
) -> DataFrame:
    """Fill null fields with the first or last non-null child value and add `filled_count`."""
    merged_df = merge_records(
        drop_null_keys(children, keys), keys, order, dict.fromkeys(fields, policy)
    )
    joined_df = join_lookup(
        parents,
        merged_df.select(*keys, *columns(_child=struct_of_columns(fields))),
        keys,
    )
    parent_exprs = {
        field: name(field) if field in parents.columns else "NULL" for field in fields
    }
    updates = {
        field: f"coalesce({parent_exprs[field]}, _child.{name(field)})"
        for field in fields
    }
    updates["filled_count"] = " + ".join(
        f"int({parent_exprs[field]} IS NULL AND _child.{name(field)} IS NOT NULL)"
        for field in fields
    )
    return joined_df.withColumns({c: F.expr(expr) for c, expr in updates.items()}).drop(
        "_child"
    )


def find_orphans(
    children: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    is_accepted: Sql = "true",
) -> DataFrame:
    """Return the child rows that have no accepted parent.

    Adds `orphan_reason`, one of `missing_key`, `no_parent` or `parent_rejected`.
    """
    parent_keys_df = (
        drop_null_keys(parents, keys)
        .groupBy(*keys)
        .agg(*columns(_takes=f"bool_or({is_accepted})"))
    )
    reason = case_when(
        [
            (f"NOT {has_key(keys)}", "'missing_key'"),
            ("_takes IS NULL", "'no_parent'"),
            ("NOT _takes", "'parent_rejected'"),
        ]
    )
    orphans_df = join_lookup(children, parent_keys_df, keys).filter(
        "NOT _takes <=> true"
    )
    return orphans_df.select("*", *columns(orphan_reason=reason)).drop("_takes")


def attach_rows(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    into: str,
    page_rows: int | None = None,
) -> DataFrame:
    """Join parents to their children from `collect_group_rows`, one row per page if `page_rows` is set.

    Parents without children are unioned in separately, because adaptive query execution (AQE) can
    split a skewed key on either side of an inner join, but only on the left side of a left join.
    """
    keyed_children_df = drop_null_keys(children, keys)
    pages_df = collect_group_rows(keyed_children_df, keys, order, into, page_rows)
    unmatched_parents_df = join_lookup(
        parents, keyed_children_df.select(*keys).distinct(), keys, "left_anti"
    )
    return union_all(
        [join_lookup(parents, pages_df, keys, "inner"), unmatched_parents_df]
    )


def left_join_in_order(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    within: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
) -> DataFrame:
    """Left join and add a 1-based `pos` per `within` group, by `left_order` then `right_order`.

    Positions are computed on the two inputs to avoid sorting the larger join result. To handle
    skew, each key's right-side rows are split into pages and each left-side row is replicated to
    every page, which spreads a hot key across many tasks.
    """
    match_counts_df = (
        drop_null_keys(right_df, keys).groupBy(*keys).agg(*columns(_matches="count(*)"))
    )
    fan_out = "coalesce(_matches, 1)"
    numbered_left_df = number_rows(
        join_lookup(left_df, match_counts_df, keys),
        within,
        left_order,
        "_start",
        weight=fan_out,
    )
    numbered_right_df = number_rows(
        drop_null_keys(right_df, keys), keys, right_order, "_rank"
    )
    joined_df = join_lookup(
        numbered_left_df.select(
            "*", *columns(_page=f"explode(sequence(1L, {_page_number(fan_out)}))")
        ),
        numbered_right_df.select("*", *columns(_page=_page_number("_rank"))),
        [*keys, "_page"],
    )
    result_df = joined_df.select("*", *columns(pos="_start + coalesce(_rank, 1) - 1"))
    return result_df.drop("_matches", "_page", "_start", "_rank")


def _set_nested_field(
    joined_df: DataFrame, path: str, merge_fn: Callable[[Sql], Sql]
) -> DataFrame:
    """Move `_child` to `path`, merging with any existing value and creating missing parent structs."""

    def rebuild_field(
        current: Sql | None, data_type: DataType | None, steps: Sequence[str]
    ) -> Sql:
        if not steps:
            return merge_fn(current) if current else "_child"
        field_types = {field.name: field.dataType for field in data_type or ()}
        field_exprs = {field: f"{current}.{name(field)}" for field in field_types}
        field_exprs[steps[0]] = rebuild_field(
            field_exprs.get(steps[0]), field_types.get(steps[0]), steps[1:]
        )
        return f"IF(_child IS NULL AND {current or 'NULL'} IS NULL, NULL, {struct(field_exprs)})"

    column, *nested_path = path.split(".")
    if column in joined_df.columns:
        expr = rebuild_field(
            name(column), joined_df.schema[column].dataType, nested_path
        )
    else:
        expr = rebuild_field(None, None, nested_path)
    return joined_df.withColumn(column, F.expr(expr)).drop("_child")


def _get_fields_at_path(data_type: StructType, steps: Sequence[str]) -> list[str]:
    """Return the field names of the struct at a path, or an empty list if the path is missing."""
    for step in steps:
        if step not in data_type.names:
            return []
        data_type = data_type[step].dataType
    return data_type.names


def _page_number(position: Sql) -> Sql:
    """Return the 1-based page number for a 1-based position."""
    return f"(({position} - 1) DIV {JOIN_PAGE_ROWS} + 1)"
