"""Read parser files, which define a feed's format, sheets and fields."""

import json
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from feedmill.functions.cells import DEFAULT_JOIN_SEPARATOR
from feedmill.models import MODELS
from feedmill.settings.values import (
    choice,
    column_name,
    parse_bool,
    validate_keys,
    located,
    model_name,
    require,
    parse_whole_number,
)
from feedmill.sources.readers import get_registered_readers
from feedmill.spec import (
    PARSER_TYPES,
    AnyField,
    AttachMode,
    Feed,
    Field,
    Format,
    GroupList,
    Join,
    NestedField,
    Sheet,
    Span,
    Type,
    ZippedList,
    iter_leaf_fields,
)

# Allowed values of `valueType`.
_TYPES = {member.name.lower(): member for member in Type}

# Allowed values of `attach`. A join without a target path uses `AttachMode.FILL` instead.
_ATTACHMENTS = {mode.value: mode for mode in AttachMode if mode is not AttachMode.FILL}

# Supported strptime directives and their Spark datetime pattern equivalents.
_STRPTIME_TO_SPARK = {
    "%Y": "yyyy",
    "%m": "MM",
    "%b": "MMM",
    "%B": "MMMM",
    "%d": "dd",
    "%H": "HH",
    "%I": "hh",
    "%p": "a",
    "%M": "mm",
    "%S": "ss",
    "%f": "SSSSSS",
}

# Keys allowed at each level. `skip` and `removeEmpty` are no-ops, since the header is
# always skipped and empty values are always removed.
_ALLOWED_KEYS = {
    "feed": "filePattern isOptional encoding parserConfigurations",
    "parser": "parserType separator quoteMark sheets",
    "sheet": "index priority skip fields join",
    "join": "joinBy targetListPath attach",
    "field": "target valueType type data_type fields source validations validation processing "
    "separators",
    "source": "index header length value defaultValue",
    "validations": "mandatory length regex",
    "validation": "isAllowDuplicates",
    "processing": "removePrefix removeSuffix removeEmpty",
    "separators": "list onlyItem decimal group pattern",
}

_XML_NAME = r"[^\W\d][\w-]*"
_RECORD_PATH = re.compile(rf"{_XML_NAME}(\.{_XML_NAME})*")
_CELL_PATH = re.compile(
    rf"(\^(?P<ancestor>{_XML_NAME})\.)?({_XML_NAME}\.)*(@?{_XML_NAME}|#)|\."
)

# Placeholder constant for a field that has no source.
_NO_VALUE = " "


def read_feed(settings: dict, search_dirs: Sequence[Path]) -> Feed:
    """Parse a `requiredFeeds` entry, using each parser file's first match in `search_dirs`."""
    validate_keys(settings, _ALLOWED_KEYS["feed"])
    configs = []
    for entry in settings["parserConfigurations"]:
        name = entry["config"]
        with located(name):
            path = next(
                (folder / name for folder in search_dirs if (folder / name).is_file()),
                None,
            )
            require(path, "no such parser file")
            configs.append(
                _parse_parser_config(
                    json.loads(path.read_text("utf-8")), model_name(entry["type"])
                )
            )
    sheets = tuple(sheet for config in configs for sheet in config.sheets)
    require(sheets, "a feed needs at least one sheet")
    configs = [
        config for config in configs if config.format is not Format.CUSTOM
    ] or configs
    file_format = configs[0].format
    reader_options = dict(configs[0].reader)
    is_consistent = all(
        (config.format, config.reader) == (file_format, reader_options)
        for config in configs
    )
    require(
        is_consistent,
        "the parsers of a feed must agree in format, separator and quote mark",
    )
    if encodings := settings.get("encoding"):
        reader_options["encodings"] = [
            encoding.strip() for encoding in encodings.split(",")
        ]
    return Feed(file_format, sheets, reader_options)


def _parse_parser_config(settings: dict, model: str) -> Feed:
    validate_keys(settings, _ALLOWED_KEYS["parser"])
    readers = get_registered_readers()
    formats = PARSER_TYPES | dict.fromkeys(readers, Format.CUSTOM)
    file_format = choice(settings, "parserType", formats)
    reader_options = {}
    if file_format is Format.DELIMITED:
        reader_options["field_sep"] = settings.get("separator") or ","
        reader_options["quote_mark"] = settings.get("quoteMark") or '"'
        require(
            {*map(len, reader_options.values())} == {1},
            "separator and quoteMark take one character",
        )
    sheets = []
    for position, entry in enumerate(settings["sheets"]):
        with located(f"sheet {position}"):
            sheet = _parse_sheet(entry, model, file_format)
            sheet = replace(sheet, reader=readers.get(settings["parserType"]))
            sheets.append(
                _parse_child_sheet(sheet, entry["join"], file_format)
                if "join" in entry
                else sheet
            )
    return Feed(file_format, tuple(sheets), reader_options)


def _parse_sheet(settings: dict, model: str, file_format: Format) -> Sheet:
    validate_keys(settings, _ALLOWED_KEYS["sheet"])
    sheet_index = (
        parse_whole_number(settings["index"]) if file_format is Format.WORKBOOK else 0
    )
    path = ""
    if file_format is Format.CUSTOM:
        sheet_index = parse_whole_number(settings.get("index", 0))
    if file_format is Format.XML:
        # Each path segment already matches all repeated elements, so wildcards are redundant.
        path = re.sub(r"\.?\*", "", settings["index"])
        require(_RECORD_PATH.fullmatch(path), f"{path!r} is no dotted path of elements")
    fields = _fields(settings["fields"], file_format, path)
    if not settings.get("join", {}).get("targetListPath"):
        fields = tuple(
            map(partial(_apply_model_type, model), fields, settings["fields"])
        )
    priority = settings.get("priority")
    return Sheet(
        model, fields, sheet_index, path, None if priority is None else int(priority)
    )


def _apply_model_type(model: str, field: AnyField, settings: dict) -> AnyField:
    """Apply the type a built-in model declares for the field, so it is the same in every market."""
    field = replace(field, target=column_name(field.target))
    expected_type = MODELS.get(model, {}).get(field.target.lower())
    if expected_type is None:
        return field
    is_scalar = isinstance(field, Field) and not field.is_list
    is_compatible = is_scalar and (
        field.type is expected_type or not (field.raw or "valueType" in settings)
    )
    require(
        is_compatible,
        f"{model}.{field.target} is always of the type {expected_type.name.lower()}",
    )
    return replace(field, type=expected_type)


def _parse_child_sheet(sheet: Sheet, settings: dict, file_format: Format) -> Sheet:
    """Make the sheet a child of its model. Sheets with the same join share one child model."""
    validate_keys(settings, _ALLOWED_KEYS["join"])
    join_keys = _fields(settings["joinBy"], file_format, sheet.path)
    child_keys = tuple(replace(key, target=f"parent_{key.target}") for key in join_keys)
    key_map = {
        column_name(key.target): child_key.target
        for key, child_key in zip(join_keys, child_keys)
    }
    join = Join(sheet.model, key_map, AttachMode.FILL)
    if path := settings.get("targetListPath"):
        root_field, dot, subpath = path.partition(".")
        attach_mode = choice(settings, "attach", _ATTACHMENTS, AttachMode.LIST)
        join = replace(
            join, attach=attach_mode, path=column_name(root_field) + dot + subpath
        )
    model = f"{sheet.model}.{join.path or join.attach}({', '.join(key_map)})"
    return replace(sheet, model=model, fields=child_keys + sheet.fields, join=join)


def _fields(
    entries: Iterable[dict], file_format: Format, path: str
) -> tuple[AnyField, ...]:
    fields = []
    for entry in entries:
        target = entry["target"]
        with located(f"field {target}"):
            fields.append(_parse_field(entry, file_format, path))
    require(fields, "there are no fields")
    ((target, count),) = Counter(field.target.lower() for field in fields).most_common(
        1
    )
    require(count == 1, f"the target {target} comes twice")
    return tuple(fields)


def _parse_field(settings: dict, file_format: Format, path: str) -> AnyField:
    validate_keys(settings, _ALLOWED_KEYS["field"])
    target = settings["target"]
    field_type = settings.get("type")
    require(field_type in (None, "object", "list"), "type must be one of object, list")
    if field_type == "object":
        return NestedField(target, _fields(settings["fields"], file_format, path))
    if field_type == "list" and settings.get("data_type") == "jsonarray":
        groups = tuple(
            _fields(group, file_format, path) for group in settings["fields"]
        )
        group_targets = {tuple(field.target for field in group) for group in groups}
        require(len(group_targets) == 1, "all groups must have the same targets")
        return GroupList(target, groups)
    if field_type == "list" and "fields" in settings:
        zipped = ZippedList(target, _fields(settings["fields"], file_format, path))
        require(
            not _contains_list(zipped.fields),
            "the elements of a list cannot hold lists",
        )
        require(
            not all(leaf.constant for leaf in iter_leaf_fields(zipped.fields)),
            "no field reads a cell",
        )
        return zipped
    return _parse_leaf_field(settings, file_format, path)


def _contains_list(fields: Iterable[AnyField]) -> bool:
    return any(
        (
            _contains_list(f.fields)
            if isinstance(f, NestedField)
            else not isinstance(f, Field) or f.is_list
        )
        for f in fields
    )


def _parse_leaf_field(settings: dict, file_format: Format, path: str) -> Field:
    source, validations, dedup_options, processing, separators = (
        validate_keys(settings.get(section, {}), _ALLOWED_KEYS[section])
        for section in (
            "source",
            "validations",
            "validation",
            "processing",
            "separators",
        )
    )
    raw_values = (source.get(key) for key in ("value", "defaultValue"))
    constant, default = ("" if value is None else str(value) for value in raw_values)
    if not constant and source.keys().isdisjoint({"index", "header"}):
        require(
            default or not parse_bool(validations, "mandatory"),
            "a mandatory field needs a source",
        )
        constant = _NO_VALUE
    return Field(
        settings["target"],
        choice(settings, "valueType", _TYPES, "text"),
        source=None if constant else _parse_source(source, file_format, path),
        constant=constant,
        default=default,
        mandatory=parse_bool(validations, "mandatory"),
        min_length=(
            parse_whole_number(validations["length"])
            if "length" in validations
            else None
        ),
        pattern=validations.get("regex", ""),
        prefix=processing.get("removePrefix", ""),
        suffix=processing.get("removeSuffix", ""),
        separator=separators.get("list", ""),
        token=int(separators["onlyItem"]) if "onlyItem" in separators else None,
        joiner=separators.get("list") or DEFAULT_JOIN_SEPARATOR,
        decimal=separators.get("decimal", ""),
        grouping=separators.get("group", ""),
        date_pattern=_to_spark_date_pattern(separators.get("pattern", "")),
        raw=settings.get("data_type") == "json",
        is_list=settings.get("type") == "list",
        distinct=not parse_bool(dedup_options, "isAllowDuplicates", default=True),
    )


def _parse_source(
    settings: dict, file_format: Format, record_path: str
) -> int | str | Span:
    if file_format is Format.XML:
        match = _CELL_PATH.fullmatch(str(settings["index"]))
        require(match, f"{settings['index']!r} is no dotted path")
        require(
            match["ancestor"] in (None, *record_path.split(".")), "no such ancestor"
        )
        return match[0]
    if file_format is Format.FIXED_WIDTH:
        return Span(
            parse_whole_number(settings["index"]),
            parse_whole_number(settings["length"]),
        )
    return (
        str(settings["header"])
        if "header" in settings
        else parse_whole_number(settings["index"])
    )


def _to_spark_date_pattern(pattern: str) -> str:
    """Convert a strptime pattern to a Spark datetime pattern. Spark patterns pass through."""
    has_adjacent_directives = re.search("%.%", pattern)

    def convert_token(match: re.Match) -> str:
        if not match[0].startswith("%"):
            return f"'{match[0]}'"
        require(
            match[0] in _STRPTIME_TO_SPARK,
            f"the date directive {match[0]} is not supported",
        )
        letters = _STRPTIME_TO_SPARK[match[0]]
        # A single pattern letter also accepts numbers without a leading zero.
        return (
            letters[0] if len(letters) == 2 and not has_adjacent_directives else letters
        )

    return (
        re.sub("%.?|[A-Za-z]+", convert_token, pattern) if "%" in pattern else pattern
    )
