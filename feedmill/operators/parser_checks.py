"""Validate parser configurations stored as JSON in a table of any size.

A configuration has a `parserType` and `sheets`. A sheet has `fields` and, for workbooks and XML, an
`index`. A field has a `target` in the model and optional `source`, `validations` and `processing`.
Null properties are treated as missing, and unknown properties are ignored.
"""

from pyspark.sql import DataFrame

from feedmill.functions.cells import matches
from feedmill.functions.json_text import (
    as_list,
    as_string,
    variant_type,
    get_json_path,
    parse_json_value,
)
from feedmill.functions.sql import (
    Sql,
    all_of,
    case_when,
    columns,
    evaluate_once,
    is_in,
    literal,
)
from feedmill.models import MODELS
from feedmill.operators.matching import regex_or_null
from feedmill.spec import PARSER_TYPES, Format

_FIELD_PARTS = ("source", "validations", "processing")


def validate_parser_configs(configs_df: DataFrame) -> DataFrame:
    """Validate each `config_json` against its `model`, returning a `fault` and `message` per error.

    A config-level error produces a single row with null positions. Otherwise, each invalid sheet
    produces a row with its 1-based `sheet_pos`, and each invalid field in the remaining sheets
    produces a row with its `field_pos`.
    """
    parsed_df = configs_df.select(
        "*", *columns(config=evaluate_once(parse_json_value("config_json")))
    )
    extracted_df = parsed_df.select(
        "*",
        *columns(
            format=parser_format("config"),
            sheets=as_list(get_json_path("config", "sheets")),
        ),
    )
    sheets_df = extracted_df.select(
        "*", *columns(of_config=_config_error())
    ).selectExpr(
        "* EXCEPT (config, sheets)",
        "posexplode_outer(IF(of_config IS NULL, sheets, NULL)) AS (sheet_at, sheet)",
    )
    field_lists_df = sheets_df.select(
        "*", *columns(fields=evaluate_once(as_list(get_json_path("sheet", "fields"))))
    )
    targets = (
        f"transform(fields, field -> {as_string(get_json_path('field', 'target'))})"
    )
    sheet_columns = columns(
        above=f"coalesce(of_config, {_sheet_error()})", targets=targets
    )
    fields_df = field_lists_df.select("*", *sheet_columns).selectExpr(
        "* EXCEPT (sheet, fields)",
        "posexplode_outer(IF(above IS NULL, fields, NULL)) AS (field_at, field)",
    )
    first_error = columns(found=evaluate_once(f"coalesce(above, {_field_error()})"))
    positions = columns(sheet_pos="sheet_at + 1", field_pos="field_at + 1")
    # Each property lookup requires a search, so extract the properties shared by many rules once.
    property_exprs = ", ".join(
        f"{get_json_path('field', prop)} AS _{prop}" for prop in _FIELD_PARTS
    )
    flattened_df = fields_df.selectExpr(
        "* EXCEPT (field)", f"inline(array(struct({property_exprs})))"
    )
    errors_df = flattened_df.select("*", *first_error).filter("found IS NOT NULL")
    return errors_df.select(*configs_df.columns, *positions, "found.*")


def parser_format(config: Sql) -> Sql:
    parser_type = as_string(get_json_path(config, "parserType"))
    return case_when(
        (f"{parser_type} = {literal(type_name)}", literal(fmt))
        for type_name, fmt in PARSER_TYPES.items()
    )


def as_count(value: Sql) -> Sql:
    """Cast an integer or digit string from 0 to 999999 to INT; any other variant becomes null."""
    text = f"try_cast({value} AS STRING)"
    is_count = f"{variant_type(value)} IN ('BIGINT', 'STRING') AND {matches(text, '0*[0-9]{1,6}')}"
    return f"IF({is_count}, try_cast({text} AS INT), NULL)"


def _config_error() -> Sql:
    return _first_violation(
        ("model", "there is no such model", is_in("model", MODELS)),
        (
            "json",
            "the text is not exactly one JSON object",
            _is_kind("config", "OBJECT"),
        ),
        (
            "parser_type",
            f"parserType is none of {', '.join(PARSER_TYPES)}",
            "format IS NOT NULL",
        ),
        ("sheets", "sheets is no list of at least one sheet", "array_size(sheets) > 0"),
    )


def _sheet_error() -> Sql:
    index = get_json_path("sheet", "index")
    has_valid_index = f"NOT {is_in('format', [Format.WORKBOOK, Format.XML])} OR {_is_valid_index(index)}"
    return _first_violation(
        ("sheet", "the sheet is no object", _is_kind("sheet", "OBJECT")),
        ("sheet", "index is no tab number or record path", has_valid_index),
        (
            "sheet",
            "priority is no count",
            _is_optional_count(get_json_path("sheet", "priority")),
        ),
        ("sheet", "fields is no list of at least one field", "array_size(fields) > 0"),
    )


def _field_error() -> Sql:
    def get_property(path: str) -> Sql:
        root, _, nested_path = path.partition(".")
        return get_json_path(f"_{root}", nested_path) if nested_path else f"_{root}"

    def has_optional_type(type_name: str, *paths: str) -> Sql:
        return all_of(_is_kind(get_property(path), type_name, "VOID") for path in paths)

    target = "targets[field_at]"
    regex = as_string(get_property("validations.regex"))
    is_known_target = case_when(
        (f"model = {literal(model)}", is_in(target, fields))
        for model, fields in MODELS.items()
    )
    is_mandatory = f"to_json({get_property('validations.mandatory')}) <=> 'true'"
    has_no_source = _is_kind(get_property("source"), "VOID")
    reads_no_cell = (
        f"{has_no_source} OR {as_string(get_property('source.value'))} <> ''"
    )
    is_fixed_width = f"format = {literal(Format.FIXED_WIDTH)}"
    has_valid_length = f"{reads_no_cell} OR NOT {is_fixed_width} OR {as_count(get_property('source.length'))} >= 0"
    regex_compiles = f"{regex} IS NULL OR {regex_or_null(regex)} IS NOT NULL"
    has_valid_regex = (
        f"{has_optional_type('STRING', 'validations.regex')} AND ({regex_compiles})"
    )
    has_valid_constants = has_optional_type(
        "STRING", "source.value", "source.defaultValue"
    )
    has_valid_affixes = has_optional_type(
        "STRING", "processing.removePrefix", "processing.removeSuffix"
    )
    return _first_violation(
        ("target", "target names no field of the model", is_known_target),
        (
            "target",
            "target comes twice",
            f"array_position(targets, {target}) > field_at",
        ),
        ("source", "source is no object", has_optional_type("OBJECT", "source")),
        (
            "source",
            "a mandatory field needs a source",
            f"NOT ({is_mandatory} AND {has_no_source})",
        ),
        ("source", "value or defaultValue is no string", has_valid_constants),
        (
            "source",
            "index names no cell",
            f"{reads_no_cell} OR {_is_valid_index(get_property('source.index'))}",
        ),
        ("source", "length is no count", has_valid_length),
        (
            "validations",
            "validations is no object",
            has_optional_type("OBJECT", "validations"),
        ),
        (
            "validations",
            "mandatory is no boolean",
            has_optional_type("BOOLEAN", "validations.mandatory"),
        ),
        (
            "validations",
            "length is no count",
            _is_optional_count(get_property("validations.length")),
        ),
        ("validations", "regex is no regular expression", has_valid_regex),
        (
            "processing",
            "processing is no object",
            has_optional_type("OBJECT", "processing"),
        ),
        ("processing", "removePrefix or removeSuffix is no string", has_valid_affixes),
    )


def _first_violation(*rules: tuple[str, str, Sql]) -> Sql:
    """Return the `fault` and `message` of the first rule whose condition is false or null."""
    return case_when(
        (
            f"NOT (({condition}) <=> true)",
            literal({"fault": error_code, "message": message}),
        )
        for error_code, message, condition in rules
    )


def _is_kind(value: Sql, *type_names: str) -> Sql:
    return is_in(variant_type(value), type_names)


def _is_optional_count(value: Sql) -> Sql:
    return f"{_is_kind(value, 'VOID')} OR {as_count(value)} >= 0"


def _is_valid_index(value: Sql) -> Sql:
    return f"IF(format = {literal(Format.XML)}, {as_string(value)} <> '', {as_count(value)} >= 0)"
