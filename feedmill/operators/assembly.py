"""Assemble each delivery's valid records into documents according to the layouts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedmill.functions.sql import columns, is_in, literal, name, struct_of_columns
from feedmill.operators import nesting
from feedmill.operators.deliveries import DELIVERY_ORDER, assign_single_file_deliveries
from feedmill.operators.lookup import union_all
from feedmill.operators.mapping import field_values
from feedmill.operators.merging import MergePolicy, merge_feeds
from feedmill.operators.records import get_cell_source
from feedmill.operators.rules import (
    MarketRules,
    Tables,
    document_id,
    run_rules,
    union_by_model,
)
from feedmill.operators.scopes import METADATA_COLUMNS
from feedmill.spec import AttachMode, Field, Layout, IndexedSheet, Sheet, index_sheets

# Columns that every document inherits from its file's delivery.
DELIVERY_COLUMNS = ("channel", *METADATA_COLUMNS, "market_id", *DELIVERY_ORDER)

_RECORD_ORDER = ("sheet_rank", "row_no")


def assemble_documents(
    records: DataFrame,
    processed_files: DataFrame,
    markets: DataFrame,
    layouts: Sequence[Layout],
    rules: Sequence[MarketRules] = (),
) -> tuple[Tables, DataFrame | None]:
    """Return documents by collection and orphaned child records (None without child tables).

    `records` are the valid rows from `read_validated_rows`, with their market's metadata columns
    and `id_prefix`. Records from a file set are used only if their file is in `processed_files`.
    """
    indexed_sheets = index_sheets(layouts)
    layout_tables, orphans = [], []
    for layout in layouts:
        sheets = [sheet for sheet in indexed_sheets if sheet.layout is layout]
        if layout.is_set:
            delivered = records.join(
                processed_files.select("file_id", *DELIVERY_ORDER), "file_id"
            )
        else:
            delivered = assign_single_file_deliveries(records)
        typed = union_by_model(
            [{s.sheet.model: _map_sheet_records(delivered, s)} for s in sheets]
        )
        tables = run_rules(
            typed, markets, rules, partial(_assemble_layout, layout, sheets)
        )
        orphans += [
            tables.pop(child) for child in _get_child_sheets(sheets) if child in tables
        ]
        layout_tables.append(tables)
    return union_by_model(layout_tables), union_all(orphans) if orphans else None


def _map_sheet_records(records: DataFrame, indexed_sheet: IndexedSheet) -> DataFrame:
    model = indexed_sheet.sheet.model
    rank = literal(indexed_sheet.rank)
    prefix = "id_prefix" if model == indexed_sheet.layout.primary_model else "NULL"
    return records.filter(f"sheet_id = {indexed_sheet.sheet_id}").select(
        *columns(
            doc_id=document_id(prefix, literal(model), ["file_id", rank, "row_no"])
        ),
        *DELIVERY_COLUMNS,
        "file_id",
        "row_no",
        *columns(
            sheet_rank=rank,
            **field_values(indexed_sheet.sheet.fields, get_cell_source(indexed_sheet)),
        ),
    )


def _fields(records: DataFrame) -> list[str]:
    lineage_columns = {"doc_id", "file_id", *DELIVERY_COLUMNS, *_RECORD_ORDER}
    return [column for column in records.columns if column not in lineage_columns]


def _get_child_sheets(sheets: Sequence[IndexedSheet]) -> dict[str, Sheet]:
    return {s.sheet.model: s.sheet for s in sheets if s.sheet.join}


def _assemble_layout(
    layout: Layout, sheets: Sequence[IndexedSheet], tables: Tables
) -> Tables:
    """Merge feeds, attach children and derive fields. Child tables retain only their orphans."""
    tables = dict(tables)
    for rule in layout.before_merge:
        tables = rule(tables)
    for model, keys in layout.merge_keys.items():
        model_sheets = [s for s in sheets if s.sheet.model == model]
        policy = MergePolicy(layout.merge_policies.get(model, MergePolicy.LAST))
        tables[model] = _merge_model_feeds(tables[model], keys, model_sheets, policy)
    for child, sheet in _get_child_sheets(sheets).items():
        parent = sheet.join.parent
        tables[parent], tables[child] = _attach_children(
            tables[parent], tables[child], sheet
        )
    for model, fields in layout.derived.items():
        tables[model] = tables[model].select("*", *columns(**fields))
    for rule in layout.after_merge:
        tables = rule(tables)
    return {model: df.drop("sheet_rank") for model, df in tables.items()}


def _merge_model_feeds(
    df: DataFrame,
    keys: Sequence[str],
    sheets: Sequence[IndexedSheet],
    policy: MergePolicy,
) -> DataFrame:
    base_ranks = [s.rank for s in sheets if s.feed_no == sheets[0].feed_no]
    wrapped = {}
    if policy is MergePolicy.LAST_EVEN_NULL:
        # A null may overwrite a value only if its sheet defines the field. Wrap the values from
        # those sheets in a map so that the merge treats them as non-null.
        policy = MergePolicy.LAST
        scalars = {s.rank: _get_scalar_targets(s.sheet) - {*keys} for s in sheets}
        for field in set().union(*scalars.values()):
            has_field = is_in(
                "sheet_rank", [rank for rank in scalars if field in scalars[rank]]
            )
            wrapped[field] = expr(f"IF({has_field}, map(0, {name(field)}), NULL)")
    merge_args = (
        ["delivery_id", *keys],
        _RECORD_ORDER,
        is_in("sheet_rank", base_ranks),
        _fields(df),
    )
    merged = merge_feeds(df.withColumns(wrapped), *merge_args, policy)
    return merged.withColumns({field: merged[field][0] for field in wrapped}).select(
        *df.columns
    )


def _get_scalar_targets(sheet: Sheet) -> set[str]:
    return {
        field.target
        for field in sheet.fields
        if isinstance(field, Field) and not field.is_list
    }


def _attach_children(
    parents: DataFrame, children: DataFrame, sheet: Sheet
) -> tuple[DataFrame, DataFrame]:
    join, targets = sheet.join, _fields(children)
    key_aliases = [f"_join_{position}" for position in range(len(join.keys))]
    parents = parents.select(
        "*", *columns(**dict(zip(key_aliases, map(name, join.keys))))
    )
    children = children.select(
        "*", *columns(**dict(zip(key_aliases, map(name, join.keys.values()))))
    )
    fields = [target for target in targets if target not in join.keys.values()]
    join_keys = ["delivery_id", *key_aliases]
    join_args = (parents, children, join_keys, _RECORD_ORDER)
    match join.attach:
        case AttachMode.LIST:
            attached = nesting.attach_list(
                *join_args, struct_of_columns(fields), join.path
            )
        case AttachMode.OBJECT:
            attached = nesting.attach_object(*join_args, fields, join.path)
        case AttachMode.LAST_OBJECT:
            attached = nesting.attach_last_object(*join_args, fields, join.path)
        case AttachMode.FILL:
            attached = nesting.fill_from_children(*join_args, fields).drop(
                "filled_count"
            )
    orphans = nesting.find_orphans(children, parents, join_keys).select(
        "file_id",
        "row_no",
        "market_id",
        *columns(
            model=literal(sheet.model),
            reason="orphan_reason",
            record=f"to_json({struct_of_columns(targets)})",
        ),
    )
    return attached.drop(*key_aliases), orphans
