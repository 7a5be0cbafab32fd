"""Merge records with the same key into a single record, field by field."""

from collections.abc import Mapping, Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from feedmill.functions.sql import Sql, columns, name, struct_of_columns, struct
from feedmill.operators.lookup import drop_null_keys, join_lookup
from feedmill.operators.ordering import block_key, collect_sorted


class MergePolicy(StrEnum):
    """Determines which record supplies the value of a scalar field.

    With `FIRST`, `LAST` and `LAST_EVEN_NULL`, structs are merged field by field and arrays are
    concatenated. `FIRST_RECORD` takes the entire column value from the first record.
    """

    FIRST = "first"
    LAST = "last"
    LAST_EVEN_NULL = "last_even_null"
    FIRST_RECORD = "first_record"


CONFIGURABLE_POLICIES = (
    MergePolicy.FIRST,
    MergePolicy.LAST,
    MergePolicy.LAST_EVEN_NULL,
)


def merge_records(
    records: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    policies: Mapping[str, MergePolicy],
) -> DataFrame:
    """Return one row per key with the merged columns in `policies` and a `source_rows` count.

    Scalars are partially aggregated before the shuffle. That does not shrink arrays, so when
    arrays are concatenated, each key's blocks (see `ordering`) are merged in parallel first.
    This is safe because merging is associative.
    """
    schema = records.schema

    def build_merge_exprs(sort_key: Sql) -> dict[str, Sql]:
        return {
            column: _merge_expr(name(column), schema[column].dataType, sort_key, policy)
            for column, policy in policies.items()
        }

    if not any(
        _should_concatenate(schema[c].dataType, policy)
        for c, policy in policies.items()
    ):
        return records.groupBy(*keys).agg(
            *columns(
                **build_merge_exprs(struct_of_columns(order_by)), source_rows="count(*)"
            )
        )
    blocks = records.groupBy(*keys, *columns(_block=block_key(order_by)))
    merged_blocks = blocks.agg(
        *columns(**build_merge_exprs(name(order_by[-1])), source_rows="count(*)")
    )
    return merged_blocks.groupBy(*keys).agg(
        *columns(**build_merge_exprs("_block"), source_rows="sum(source_rows)")
    )


def merge_feeds(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_base: Sql,
    fields: Sequence[str],
    policy: MergePolicy = MergePolicy.LAST,
) -> DataFrame:
    """Upsert rows from later feeds into the base feed, merging `fields` according to `policy`.

    Base rows remain separate records, even with duplicate keys. Any other row is merged into the
    earliest record with its key, or creates a new record. Keys containing a null never match.
    All remaining columns come from the first row of each record.
    """
    earliest = _earliest_per_key(df, keys, order_by)
    return _merge_onto_base(
        df, earliest, keys, order_by, is_base, dict.fromkeys(fields, policy)
    )


def merge_onto_first_feed(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    group_keys: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Merge like `merge_feeds`, using each group's first feed with a non-null key as the base.

    `order_by` must start with the feed column, and `group_keys` must be a subset of `keys`.
    """
    earliest = _earliest_per_key(df, keys, order_by)
    feed = name(order_by[0])
    first_feeds = earliest.groupBy(*group_keys).agg(
        *columns(_first_feed=f"min(_earliest.{feed})")
    )
    with_first_feed = join_lookup(earliest, first_feeds, group_keys)
    field_policies = dict.fromkeys(fields, MergePolicy.LAST)
    return _merge_onto_base(
        df, with_first_feed, keys, order_by, f"{feed} = _first_feed", field_policies
    )


def _earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return (
        drop_null_keys(df, keys)
        .groupBy(*keys)
        .agg(*columns(_earliest=f"min({struct_of_columns(order_by)})"))
    )


def _merge_onto_base(
    df: DataFrame,
    earliest: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_base: Sql,
    field_policies: Mapping[str, MergePolicy],
) -> DataFrame:
    record_key = (
        f"IF({is_base} OR _earliest IS NULL, {struct_of_columns(order_by)}, _earliest)"
    )
    with_record_key = join_lookup(df, earliest, keys).select(
        "*", *columns(_record=record_key)
    )
    policies = {
        column: field_policies.get(column, MergePolicy.FIRST_RECORD)
        for column in df.columns
        if column not in keys
    }
    return merge_records(with_record_key, [*keys, "_record"], order_by, policies).drop(
        "_record"
    )


def _merge_expr(
    value: Sql, data_type: DataType, sort_key: Sql, policy: MergePolicy
) -> Sql:
    if policy is MergePolicy.FIRST_RECORD:
        return f"min_by({value}, {sort_key})"
    if isinstance(data_type, StructType):
        fields = {
            field.name: _merge_expr(
                f"{value}.{name(field.name)}", field.dataType, sort_key, policy
            )
            for field in data_type
        }
        return f"IF(count({value}) > 0, {struct(fields)}, NULL)"
    if isinstance(data_type, ArrayType):
        return f"IF(count({value}) > 0, flatten(array_compact({collect_sorted(value, sort_key)})), NULL)"
    if policy is MergePolicy.LAST_EVEN_NULL:
        return f"max_by({value}, {sort_key})"
    agg_function = "min_by" if policy is MergePolicy.FIRST else "max_by"
    return f"{agg_function}({value}, IF({value} IS NULL, NULL, {sort_key}))"


def _should_concatenate(data_type: DataType, policy: MergePolicy) -> bool:
    if isinstance(data_type, StructType):
        return any(_should_concatenate(field.dataType, policy) for field in data_type)
    return isinstance(data_type, ArrayType) and policy is not MergePolicy.FIRST_RECORD
