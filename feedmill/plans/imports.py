"""Jobs for files that need no market configuration: import folders and mapping sheets."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions import cells, paths
from feedmill.functions.sql import Sql, columns, literal, struct
from feedmill.operators.inferred import (
    explode_document_values,
    infer_column_types,
    with_typed_document,
)
from feedmill.operators.lookup import has_key
from feedmill.operators.mapping import field_values
from feedmill.operators.ordering import collect_group_rows
from feedmill.operators.profiling import infer_types
from feedmill.operators.records import get_cell_source
from feedmill.operators.rowsets import split
from feedmill.sinks.folders import scratch
from feedmill.sinks.keyed import upsert
from feedmill.sinks.outputs import RunOutputs
from feedmill.sinks.warehouse import Warehouse, overwrite_with
from feedmill.sources.sheets import read_rows
from feedmill.sources.tables import read_table
from feedmill.spec import Feed, Field, Format, Layout, Sheet, Type, index_sheets

_ITEM_FIELDS = (
    Field("item_id"),
    Field("item_name"),
    Field("quantity", Type.INTEGER),
    Field("price", Type.NUMBER),
)
_IMPORT_LAYOUT = Layout(
    "item", (Feed(Format.DELIMITED, (Sheet("item", _ITEM_FIELDS),)),)
)

# Each distinct column name in a file's header, with the index of its first occurrence.
_FIRST_HEADER_POSITION = struct(
    {"column_name": "heading", "at": "int(array_position(header, heading)) - 1"}
)
_NAMED_COLUMNS = (
    f"transform(array_distinct(header), heading -> {_FIRST_HEADER_POSITION})"
)

_MAPPING_DOCUMENT_KEYS = ("routing_id", "brand", "locale", "lang")


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each import folder from all rows of all its files."""
    exploded = _read_import_rows(spark, data_dir, named=_NAMED_COLUMNS).selectExpr(
        "*", "inline(named)"
    )
    cell = "IF(row_no > 0, get(cells, at), NULL)"
    return infer_types(
        exploded.select("folder", "column_name", "row_no", *columns(cell=cell)),
        ["folder", "column_name"],
        file_count="count_if(row_no = 0)",
    )


def load_inferred_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load import folders as typed documents, inferring each folder's schema from its values.

    Writes the schemas to `columns`, the `documents` as variants, and unreadable files to
    `set_aside`. Returns the values read back from the output, one row per document and column.
    """
    cell_values = "transform(named.at, at -> IF(row_no > 0, get(values, at), NULL))"
    cells_by_name = f"map_from_arrays(named.column_name, {cell_values})"
    raw_rows = _read_import_rows(spark, data_dir, named=_NAMED_COLUMNS)
    outputs = RunOutputs(spark, out_dir)
    group_key = ["folder"]
    with scratch(spark) as stage:
        rows = raw_rows.select(
            *group_key,
            "file_id",
            "row_no",
            "fault",
            *columns(named_cells=cells_by_name),
        )
        readable, unreadable = split(stage(rows), "fault IS NULL")
        outputs.write("set_aside", unreadable.select(*group_key, "file_id", "fault"))
        schemas = outputs.write("columns", infer_column_types(readable, group_key))
        typed_rows = with_typed_document(
            readable.filter("row_no > 0").drop("fault"), schemas, group_key
        )
        return explode_document_values(
            outputs.write("documents", typed_rows), schemas, group_key
        )


def load_csv_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert import file rows into `items`, keeping the latest row per folder and item id.

    Unreadable files and rows without a key are written to `set_aside`.
    """
    source = get_cell_source(*index_sheets([_IMPORT_LAYOUT]))
    field_exprs = field_values(_ITEM_FIELDS, source)
    field_exprs["in_stock"] = cells.parse_boolean(
        source.cell(Field("in_stock")), ["true"], ["false"]
    )
    rows = _read_import_rows(spark, data_dir).filter("row_no > 0 OR fault IS NOT NULL")
    order_by = ("landed_at", "file_id", "row_no")
    raw_cells = f"IF({field_exprs['item_id']} IS NULL, cells, NULL)"
    warehouse = Warehouse(spark, out_dir)
    with scratch(spark) as stage:
        typed_rows = stage(
            rows.select(
                "folder", *order_by, "fault", *columns(**field_exprs, cells=raw_cells)
            )
        )
        items, rejected = split(typed_rows, "item_id IS NOT NULL")
        reason = columns(reason="coalesce(fault, 'no item_id')")
        rejects_overwrite = overwrite_with(
            rejected.select("folder", *order_by, *reason, "cells")
        )
        upsert_key = ["folder", "item_id"]
        changes = upsert(
            warehouse,
            "items",
            items.drop("fault", "cells"),
            upsert_key,
            order_by,
            stage,
        )
        warehouse.commit(changes | {"set_aside": rejects_overwrite})
    return warehouse.read("items").drop("landed_at", "bucket")


def load_mapping_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    page_rows: int | None = None,
) -> DataFrame:
    """Aggregate mapping sheets into one document per routing id, brand, locale and language.

    Writes `mapping_documents`, and `set_aside` for rows whose key cannot be parsed from the file
    path. Returns the documents' entries. A field is treated as PII unless its `pii_flag` is `no`.
    """
    file_name = paths.file_name("object_key")
    rows = read_table(spark, data_dir, "mapping_rows").select(
        "*",
        *columns(
            routing_id=f"lower({paths.extract_routing_id(file_name)})",
            brand=paths.brand("object_key"),
            locale=paths.country("object_key"),
            lang=paths.extract_language(file_name),
        ),
    )
    keyed_rows, rejected = split(rows, has_key(_MAPPING_DOCUMENT_KEYS))
    field_exprs = {
        "source_field": cells.text_or_empty("source_field"),
        "target_field": cells.text_or_empty("target_field"),
        "is_mandatory": cells.is_in_ignore_case("mandatory_flag", "yes"),
        "is_pii": f"NOT {cells.is_in_ignore_case('pii_flag', 'no')}",
        "is_sensitive": cells.is_in_ignore_case("sensitive_flag", "yes"),
        "is_hash": cells.is_in_ignore_case("hash_flag", "yes"),
    }
    entry_columns = columns(
        **field_exprs, value_pairs=cells.list_or_empty("value_pairs")
    )
    entries = keyed_rows.select(*_MAPPING_DOCUMENT_KEYS, "row_id", *entry_columns)
    documents = collect_group_rows(
        entries, _MAPPING_DOCUMENT_KEYS, ["row_id"], "mapping_table", page_rows
    )
    written = RunOutputs(spark, out_dir).write_all(
        mapping_documents=documents, set_aside=rejected
    )
    return (
        written["mapping_documents"]
        .selectExpr("*", "posexplode(mapping_table) AS (at, entry)")
        .selectExpr(
            "entry.row_id",
            *_MAPPING_DOCUMENT_KEYS,
            "first_pos + at AS pos",
            *(f"entry.{field}" for field in field_exprs),
            "bigint(size(entry.value_pairs)) AS pair_count",
        )
    )


def _read_import_rows(
    spark: SparkSession, data_dir: str, **per_sheet: Sql
) -> DataFrame:
    """Read import files as plain UTF-8 CSV. No encodings are set, so parsing stays in the JVM."""
    files = read_table(spark, data_dir, "feed_files").filter(
        paths.is_import_folder("folder")
    )
    settings = {
        "primary_model": _IMPORT_LAYOUT.name,
        "field_sep": ",",
        "quote_mark": '"',
    }
    setting_columns = columns(
        **{setting: literal(value) for setting, value in settings.items()}
    )
    return read_rows(files.select("*", *setting_columns), [_IMPORT_LAYOUT], **per_sheet)
