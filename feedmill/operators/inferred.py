"""Build typed documents from rows whose schema is inferred from the data.

Schemas are stored as table rows and documents as variants, so a single query plan handles any
number of groups with arbitrary columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmill.functions import cells
from feedmill.functions.sql import case_when, columns, literal
from feedmill.operators.lookup import join_lookup
from feedmill.operators.profiling import infer_types

# Maps each inferred type to its cell conversion expression and output column.
_TYPES = {
    "bigint": (cells.parse_strict_integer("_cell"), "long_value"),
    "double": (cells.number("_cell"), "double_value"),
    "boolean": (cells.is_in_ignore_case("_cell", "true"), "bool_value"),
    "string": ("_cell", "text_value"),
}


def infer_column_types(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `inferred_type` of each `column_name` per group, from the `named_cells` maps."""
    values = df.selectExpr(*keys, "explode(named_cells) AS (column_name, cell)")
    return infer_types(values, [*keys, "column_name"])


def with_typed_document(
    df: DataFrame, schemas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace `named_cells` with a variant `document` of its typed, non-null cells."""
    type_map = columns(
        _types="map_from_entries(collect_list(struct(column_name, inferred_type)))"
    )
    typed_cell = case_when(
        (f"_types[_name] = {literal(type_name)}", f"CAST({value} AS VARIANT)")
        for type_name, (value, _) in _TYPES.items()
    )
    non_null_cells = "map_filter(named_cells, (_name, _cell) -> _cell IS NOT NULL)"
    document = f"to_variant_object(transform_values({non_null_cells}, (_name, _cell) -> {typed_cell}))"
    with_schema = join_lookup(df, schemas.groupBy(*keys).agg(*type_map), keys, "inner")
    return with_schema.selectExpr(
        "* EXCEPT (named_cells, _types)", f"{document} AS document"
    )


def explode_document_values(
    documents: DataFrame, schemas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per document and schema column, with the value in the column for its type."""
    column_list = columns(_columns="collect_list(struct(column_name, inferred_type))")
    with_schema = join_lookup(
        documents, schemas.groupBy(*keys).agg(*column_list), keys, "inner"
    )
    members = "explode(array(CAST(document AS MAP<STRING, VARIANT>))) AS _members"
    values = {
        value_column: f"IF(inferred_type = '{type_name}', CAST(_members[column_name] AS {type_name}), NULL)"
        for type_name, (_, value_column) in _TYPES.items()
    }
    exploded = with_schema.selectExpr("*", members).selectExpr("*", "inline(_columns)")
    passthrough_columns = documents.drop("document").columns
    return exploded.select(
        *passthrough_columns, "column_name", "inferred_type", *columns(**values)
    )
