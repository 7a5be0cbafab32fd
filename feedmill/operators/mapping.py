"""Map raw cells to typed, nested records in a single projection, regardless of field count."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from feedmill.functions import cells, dates
from feedmill.functions.sql import Sql, any_of, array, columns, literal, name, struct
from feedmill.spec import (
    AnyField,
    Field,
    GroupList,
    NestedField,
    Type,
    ZippedList,
    iter_leaf_fields,
)


@dataclass(frozen=True)
class CellSource:
    """Defines how to read each field's cell from a row and which strings represent null.

    Attributes:
        is_normalised: Missing cells are already null, so only cleaned text needs to be rechecked.
        has_serial_dates: Datetimes may be stored as Excel serial numbers.
    """

    locate: Callable[[Field], Sql]
    missing_words: Sequence[str] = cells.NULL_VALUES
    is_normalised: bool = False
    has_serial_dates: bool = False

    def cell(self, field: Field) -> Sql:
        """Return the text to validate and cast: the field's constant, cell value or default."""
        return (
            self.text(field) if field.constant or field.default else self.locate(field)
        )

    def text(self, field: Field) -> Sql:
        """Return the same text as `cell`, with missing values normalised to null."""
        value = literal(field.constant) if field.constant else self.locate(field)
        if field.constant or not self.is_normalised:
            value = cells.text(value, self.missing_words)
        return (
            f"coalesce({value}, {literal(field.default)})" if field.default else value
        )


NAMED_COLUMNS = CellSource(lambda field: name(field.origin))


def map_fields(
    df: DataFrame,
    fields: Iterable[AnyField],
    *passthrough_columns: str,
    source: CellSource = NAMED_COLUMNS,
) -> DataFrame:
    """Select `passthrough_columns` and the typed fields for every row, including invalid rows."""
    return df.select(*passthrough_columns, *columns(**field_values(fields, source)))


def field_values(
    fields: Iterable[AnyField], source: CellSource = NAMED_COLUMNS
) -> dict[str, Sql]:
    return {field.target: field_value(field, source) for field in fields}


def field_value(field: AnyField, source: CellSource = NAMED_COLUMNS) -> Sql:
    match field:
        case NestedField():
            return struct(field_values(field.fields, source))
        case GroupList():
            return array(struct(field_values(group, source)) for group in field.groups)
        case ZippedList():
            return _zipped_list(field, source)
        case Field(raw=True):
            return source.text(field)
        case Field(is_list=True):
            return _value_list(field, source)
        case _:
            return _scalar_value(field, source)


def _cast(field: Field, cell: Sql, source: CellSource) -> Sql:
    match field.type:
        case Type.INTEGER:
            return cells.parse_integer(
                cells.normalize_number(cell, field.decimal, field.grouping)
            )
        case Type.NUMBER:
            return cells.number(
                cells.normalize_number(cell, field.decimal, field.grouping)
            )
        case Type.BOOLEAN:
            return cells.parse_boolean(cell)
        case Type.DATETIME if source.has_serial_dates:
            return f"coalesce({_parse_datetime(field, cell)}, {dates.parse_excel_datetime(cell)})"
        case Type.DATETIME:
            return _parse_datetime(field, cell)
        case _:
            return cells.text(cell, source.missing_words)


def _parse_datetime(field: Field, cell: Sql) -> Sql:
    pattern = field.date_pattern
    return (
        dates.parse_datetime(cell, pattern)
        if pattern
        else dates.parse_iso_datetime(cell)
    )


def _scalar_value(field: Field, source: CellSource) -> Sql:
    if not (field.separator or field.prefix or field.suffix):
        is_text = field.type is Type.TEXT
        return (
            source.text(field) if is_text else _cast(field, source.cell(field), source)
        )
    # Normalise missing cells to null first, or cleaning could extract a value such as `N` from `N/A`.
    cell = source.text(field)
    if field.separator and field.token is not None:
        cell = cells.token(cell, field.separator, field.token)
    elif field.separator:
        cell = f"replace({cell}, {literal(field.separator)}, ',')"
    return _cast(field, cells.strip_affixes(cell, field.prefix, field.suffix), source)


def _split_tokens(field: Field, source: CellSource) -> Sql:
    cell = cells.strip_affixes(source.text(field), field.prefix, field.suffix)
    if field.separator:
        return cells.list_or_empty(cells.tokens(cell, field.separator))
    return f"array_compact(array({cell}))"


def _value_list(field: Field, source: CellSource) -> Sql:
    is_present = cells.is_present("token", source.missing_words)
    values = f"filter({_split_tokens(field, source)}, token -> {is_present})"
    if field.type is not Type.TEXT:
        values = f"transform({values}, token -> {_cast(field, 'token', source)})"
    return f"array_distinct({values})" if field.distinct else values


def _zipped_list(zipped: ZippedList, source: CellSource) -> Sql:
    """Zip the fields' token arrays into an array of structs.

    The first non-empty array sets the length. Elements whose token values are all null are dropped.
    """
    token_arrays = [
        _split_tokens(leaf, source)
        for leaf in iter_leaf_fields(zipped.fields)
        if not leaf.constant
    ]
    length = f"coalesce({', '.join(f'nullif(size({tokens}), 0)' for tokens in token_arrays)}, 0)"
    aligned = f"slice(arrays_zip({', '.join(token_arrays)}), 1, {length})"
    tokens = (f"tokens.`{position}`" for position in range(len(token_arrays)))
    element = _zipped_element(zipped.fields, tokens, source)
    has_value = any_of(
        f"element.{path} IS NOT NULL" for path in _token_paths(zipped.fields)
    )
    return f"filter(transform({aligned}, tokens -> {element}), element -> {has_value})"


def _zipped_element(
    fields: Iterable[Field | NestedField], tokens: Iterator[Sql], source: CellSource
) -> Sql:
    values = {}
    for field in fields:
        if isinstance(field, NestedField):
            values[field.target] = _zipped_element(field.fields, tokens, source)
        elif field.constant:
            values[field.target] = _scalar_value(replace(field, separator=""), source)
        else:
            values[field.target] = _cast(field, next(tokens), source)
    return struct(values)


def _token_paths(fields: Iterable[Field | NestedField]) -> Iterator[Sql]:
    for field in fields:
        if isinstance(field, NestedField):
            yield from (
                f"{name(field.target)}.{path}" for path in _token_paths(field.fields)
            )
        elif not field.constant:
            yield name(field.target)
