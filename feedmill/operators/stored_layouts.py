"""Parse files into records using layouts stored as table rows.

A `Layout` is compiled into the query plan, which suits a few layouts shared by many markets. Here
each file carries its own settings instead, so the plan is the same for any number of layouts.
A record is an array of typed values encoded as strings, in model field order. The `targets` bitmask
marks which of those fields its sheet provides.
"""

from pyspark.sql import DataFrame

from feedmill.functions import cells, dates
from feedmill.functions.json_text import (
    as_list,
    as_string,
    get_json_path,
    parse_json_value,
)
from feedmill.functions.sql import (
    Sql,
    case_when,
    columns,
    evaluate_once,
    let,
    literal,
    struct_of_columns,
    struct,
)
from feedmill.models import MODELS
from feedmill.operators.lookup import join_lookup
from feedmill.operators.matching import anchored_regex
from feedmill.operators.merging import MergePolicy
from feedmill.operators.parser_checks import as_count, parser_format
from feedmill.operators.rowsets import split
from feedmill.sources.sheets import read_feed_rows
from feedmill.spec import PARSER_TYPES, Format, Type

# Sort key that also uniquely identifies a record within a delivery.
RECORD_ORDER = ("feed_no", "priority", "sheet_pos", "row_no", "file_id")

_DEFAULT_PRIORITY = 10**6
_XML_PATH_REGEX = r"(?U)([\w-]+\.)*@?[\w-]+"
_MODEL_FIELD_NAMES = case_when(
    (f"model = {literal(model)}", literal(list(fields)))
    for model, fields in MODELS.items()
)
# Schema of a field entry in a valid configuration.
_FIELD_SCHEMA = """STRUCT<
    target: STRING,
    source: STRUCT<index: STRING, length: STRING, value: STRING, defaultValue: STRING>,
    validations: STRUCT<mandatory: BOOLEAN, length: INT, regex: STRING>,
    processing: STRUCT<removePrefix: STRING, removeSuffix: STRING>>"""


def build_feed_readers(configs: DataFrame) -> DataFrame:
    """Return one row per market, feed and set of reader options, with the `feed` for `read_feed_rows`.
    `configs` must be valid; those with the same format, separator and quote character share a reader.
    """
    parsed = configs.select(
        "*", *columns(config=evaluate_once(parse_json_value("config_json")))
    )
    reader_options = {
        "kind": parser_format("config"),
        "field_sep": as_string(get_json_path("config", "separator")),
        "quote_mark": as_string(get_json_path("config", "quoteMark")),
    }
    sheets = parsed.select("*", *columns(**reader_options)).selectExpr(
        "*", f"posexplode({as_list(get_json_path('config', 'sheets'))}) AS (at, sheet)"
    )
    index = get_json_path("sheet", "index")
    path = f"array_join(array_remove(split({as_string(index)}, '[.]'), '*'), '.')"
    fields = f"try_cast({get_json_path('sheet', 'fields')} AS ARRAY<{_FIELD_SCHEMA}>)"
    sheets = sheets.select("*", *columns(fields=evaluate_once(fields)))
    set_target_bit = f"bits | shiftleft(1L, {_field_index('target')})"
    sheet_settings = {
        "model": "model",
        "kind": "kind",
        "sheet_pos": "at + 1",
        "sheet_no": f"IF({_is_format(Format.WORKBOOK)}, {as_count(index)}, 0)",
        "priority": f"coalesce({as_count(get_json_path('sheet', 'priority'))}, {_DEFAULT_PRIORITY})",
        "path": _sanitise_xml_path(path),
        "fields": f"transform(fields, (field, field_at) -> {_field_settings()})",
        "field_order": f"transform({_MODEL_FIELD_NAMES}, own -> int(array_position(fields.target, own)) - 1)",
        "targets": f"aggregate(fields.target, 0L, (bits, target) -> {set_target_bit})",
    }
    with_settings = sheets.select("*", *columns(settings=struct(sheet_settings)))
    by_reader = with_settings.groupBy("market_id", "feed_no", *reader_options)
    readers = by_reader.agg(*columns(sheets="collect_list(settings)"))
    return readers.select(
        "*", *columns(feed=_build_feed_spec(list(sheet_settings)))
    ).drop("kind", "sheets")


def read_records(files: DataFrame) -> DataFrame:
    """Read files that have a reader, returning each row with its `record` and first `failed_field`."""
    substrings = "transform(fields, field -> substring(get(values, 0), field.position + 1, field.width))"
    fixed_width_cells = f"zip_with(fields, {substrings}, (field, cell) -> nvl({cells.text('cell')}, field.fallback))"
    indexed_cells = (
        "transform(fields, field -> nvl(get(values, field.position), field.fallback))"
    )
    texts = f"IF(is_record, IF({_is_format(Format.FIXED_WIDTH)}, {fixed_width_cells}, {indexed_cells}), NULL)"
    is_valid = """(text IS NOT NULL OR NOT field.mandatory)
        AND (field.min_length IS NULL OR length(text) >= field.min_length)
        AND (field.regex IS NULL OR regexp_instr(text, field.regex) > 0)"""
    failure = f"IF(NOT field.is_checked OR {is_valid}, NULL, field.target)"
    cleaned = let(
        "clean", _normalise_missing(_strip_affixes("text")), _typed_text("clean")
    )
    has_no_affix = "field.prefix IS NULL AND field.suffix IS NULL"
    typed = f"IF({has_no_affix}, {_typed_text('text')}, {cleaned})"
    values = f"zip_with(fields, texts, (field, text) -> {typed})"
    ordered = let("_values", values, "transform(field_order, at -> get(_values, at))")
    result_columns = columns(
        failed_field=f"get(array_compact(zip_with(fields, texts, (field, text) -> {failure})), 0)",
        record=f"IF(is_record, {ordered}, NULL)",
    )
    raw_rows = read_feed_rows(files, set(PARSER_TYPES.values()))
    rows = raw_rows.select("*", *columns(texts=evaluate_once(texts)))
    return rows.select("*", *result_columns).drop("texts", "fields", "field_order")


def merge_primary_records(records: DataFrame) -> DataFrame:
    """Merge records that have `merge_keys` and return `(delivery_id, model, place, record)`.

    All records from a delivery's first feed are kept. Any other record is merged into the earliest
    one with the same keys, provided none is null, and updates its fields according to `merge_policy`.
    """
    with_sort_key = records.select("*", *columns(place=struct_of_columns(RECORD_ORDER)))
    mergeable, passthrough = split(with_sort_key, "array_size(merge_keys) > 0")
    merge_key = (
        f"transform(merge_keys, target -> get(record, {_field_index('target')}))"
    )
    keyed = mergeable.select("*", *columns(key=merge_key))
    by_key = keyed.filter("forall(key, part -> part IS NOT NULL)").groupBy(
        "delivery_id", "key"
    )
    first_feeds = mergeable.groupBy("delivery_id").agg(
        *columns(first_feed="min(feed_no)")
    )
    matched = join_lookup(
        keyed, by_key.agg(*columns(earliest="min(place)")), ["delivery_id", "key"]
    )
    entries = join_lookup(matched, first_feeds, ["delivery_id"]).selectExpr(
        "*",
        "IF(feed_no = first_feed, place, coalesce(earliest, place)) AS origin",
        "posexplode(record) AS (target, value)",
    )
    entries = entries.filter("bit_get(targets, target) = 1")
    sort_key = f"IF(value IS NOT NULL OR merge_policy = {literal(MergePolicy.LAST_EVEN_NULL)}, place, NULL)"
    first, last = (
        f"{agg_func}(value, {sort_key})" for agg_func in ("min_by", "max_by")
    )
    merged_value = columns(
        value=f"IF(merge_policy = {literal(MergePolicy.FIRST)}, {first}, {last})"
    )
    by_field = entries.groupBy(
        "delivery_id", "model", "origin", "target", "merge_policy"
    )
    value_maps = (
        by_field.agg(*merged_value)
        .groupBy("delivery_id", "model", *columns(place="origin"))
        .agg(
            *columns(
                found="map_from_entries(collect_list(struct(target, value)))",
                last="max(target)",
            )
        )
    )
    record = columns(record="transform(sequence(0, last), target -> found[target])")
    merged = value_maps.select("delivery_id", "model", "place", *record)
    return merged.unionByName(passthrough.select(*merged.columns))


def typed_fields(model: str) -> dict[str, Sql]:
    """Return expressions that extract and cast each of a model's fields from `record`."""
    fields = enumerate(MODELS[model].items())
    return {
        field: f"CAST(get(record, {index}) AS {data_type})"
        for index, (field, data_type) in fields
    }


def _field_index(target: Sql) -> Sql:
    """Return the zero-based index of a field in a record of the row's `model`."""
    return f"int(array_position({_MODEL_FIELD_NAMES}, {target})) - 1"


def _field_settings() -> Sql:
    """Precompute the settings of a `field` before any file is read, to minimise per-cell work.

    A field uses the cell at its `position`, or its `fallback` if the position or cell is missing.
    """

    def get_setting(path: str) -> Sql:
        return f"nullif(field.{path}, '')"

    type_branches = (
        (
            f"model = {literal(model)} AND field.target = {literal(field)}",
            literal(data_type),
        )
        for model, fields in MODELS.items()
        for field, data_type in fields.items()
        if data_type is not Type.TEXT
    )
    position = (
        f"IF({_is_format(Format.XML)}, field_at, try_cast(field.source.index AS INT))"
    )
    has_source = "field.source IS NOT NULL"
    mandatory = "field.validations.mandatory <=> true"
    min_length = "field.validations.length"
    regex = get_setting("validations.regex")
    has_check = f"{mandatory} OR {min_length} IS NOT NULL OR {regex} IS NOT NULL"
    return struct(
        {
            "target": "field.target",
            "type": case_when(type_branches, otherwise=literal(Type.TEXT)),
            "fallback": _normalise_missing(
                f"nvl({get_setting('source.value')}, {get_setting('source.defaultValue')})"
            ),
            "position": f"IF({has_source} AND {get_setting('source.value')} IS NULL, {position}, NULL)",
            "width": "try_cast(field.source.length AS INT)",
            "path": f"IF({_is_format(Format.XML)}, {_sanitise_xml_path('field.source.index')}, NULL)",
            "is_checked": f"{has_source} AND ({has_check})",
            "mandatory": mandatory,
            "min_length": min_length,
            "regex": anchored_regex(regex),
            "prefix": get_setting("processing.removePrefix"),
            "suffix": get_setting("processing.removeSuffix"),
        }
    )


def _build_feed_spec(sheet_fields: list[str]) -> Sql:
    """Build the `feed` struct from a reader's `kind` and `sheets` columns."""
    paths = f"transform(sheet.fields, field -> array(field.path, {literal(cells.DEFAULT_JOIN_SEPARATOR)}))"
    xml_selectors = (
        f"transform(sheets, sheet -> {struct({'path': 'sheet.path', 'cells': paths})})"
    )
    requests = {
        Format.WORKBOOK: {"tabs": "sheets.sheet_no"},
        Format.XML: {"paths": xml_selectors},
    }
    request = case_when(
        (_is_format(file_format), f"to_json({struct(options)})")
        for file_format, options in requests.items()
    )
    sheet = {field: f"sheet.{field}" for field in sheet_fields} | {
        "slot": f"IF({_is_format(Format.XML)}, at, sheet.sheet_no)",
        "required_width": "size(filter(sheet.fields, field -> field.mandatory))",
    }
    sheets = f"transform(sheets, (sheet, at) -> {struct(sheet)})"
    return struct({"format": "kind", "request": request, "sheets": sheets})


def _sanitise_xml_path(path: Sql) -> Sql:
    """Replace an invalid XML path with one that matches nothing, so it is not read as a pattern."""
    return f"IF({cells.matches(path, _XML_PATH_REGEX)}, {path}, 'no element')"


def _is_format(file_format: Format) -> Sql:
    return f"kind = {literal(file_format)}"


def _normalise_missing(text: Sql) -> Sql:
    xml_text = cells.text("_text", cells.XML_NULL_VALUES)
    return let(
        "_text",
        text,
        f"IF({_is_format(Format.XML)}, {xml_text}, {cells.text('_text')})",
    )


def _strip_affixes(text: Sql) -> Sql:
    without_prefix = f"IF(startswith({text}, field.prefix), substr({text}, length(field.prefix) + 1), {text})"
    without_suffix = "left(_rest, length(_rest) - length(field.suffix))"
    return let(
        "_rest",
        without_prefix,
        f"IF(endswith(_rest, field.suffix), {without_suffix}, _rest)",
    )


def _typed_text(text: Sql) -> Sql:
    excel_datetime = (
        f"IF({_is_format(Format.WORKBOOK)}, {dates.parse_excel_datetime(text)}, NULL)"
    )
    casts = {
        Type.INTEGER: cells.parse_integer(text),
        Type.DATETIME: f"coalesce({dates.parse_iso_datetime(text)}, {excel_datetime})",
    }
    branches = (
        (f"field.type = {literal(data_type)}", f"string({cast_expr})")
        for data_type, cast_expr in casts.items()
    )
    return case_when(branches, otherwise=text)
