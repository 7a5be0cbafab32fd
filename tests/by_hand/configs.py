"""Reference implementation of validation for JSON parser configs."""

import json
import re

from tests.by_hand.files import MODELS, get_model_fields, is_valid_pattern

TARGETS = {model: get_model_fields(model) for model in MODELS if model != "service"}
PARSER_TYPES = ["csv", "txt", "fixed", "xlsx", "xml", "xmlpath"]


def try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def is_count(value):
    return (
        type(value) in (int, str)
        and re.fullmatch("[0-9]+", str(value))
        and int(value) < 10**6
    )


def is_non_empty(value, expected_type):
    return isinstance(value, expected_type) and len(value) > 0


def has_optional_type(expected_type, settings, *keys):
    return all(isinstance(settings.get(key), expected_type | None) for key in keys)


def is_index(value, parser_type):
    return (
        is_non_empty(value, str) if parser_type.startswith("xml") else is_count(value)
    )


def find_config_faults(model, config_json):
    """Yield `(sheet_pos, field_pos, fault)` for each validation error in the config."""
    config = try_parse_json(config_json)
    if model not in TARGETS:
        yield None, None, "model"
    elif not isinstance(config, dict):
        yield None, None, "json"
    elif config.get("parserType") not in PARSER_TYPES:
        yield None, None, "parser_type"
    elif not is_non_empty(config.get("sheets"), list):
        yield None, None, "sheets"
    else:
        for sheet_pos, sheet in enumerate(config["sheets"], 1):
            if not is_valid_sheet(sheet, config["parserType"]):
                yield sheet_pos, None, "sheet"
                continue
            unmapped_targets = list(TARGETS[model])
            for field_pos, field in enumerate(sheet["fields"], 1):
                if fault := find_field_fault(
                    field, unmapped_targets, config["parserType"]
                ):
                    yield sheet_pos, field_pos, fault


def is_valid_sheet(sheet, parser_type):
    return (
        isinstance(sheet, dict)
        and (
            not parser_type.startswith("x") or is_index(sheet.get("index"), parser_type)
        )
        and (sheet.get("priority") is None or is_count(sheet["priority"]))
        and is_non_empty(sheet.get("fields"), list)
    )


def find_field_fault(field, unmapped_targets, parser_type):
    if not isinstance(field, dict) or field.get("target") not in unmapped_targets:
        return "target"
    unmapped_targets.remove(field["target"])
    validations, processing = (
        field.get(key) or {} for key in ("validations", "processing")
    )
    if field.get("source") is None:
        if isinstance(validations, dict) and validations.get("mandatory") is True:
            return "source"
    elif not is_valid_source(field["source"], parser_type):
        return "source"
    if not (
        has_optional_type(dict, field, "validations")
        and has_optional_type(bool, validations, "mandatory")
        and (validations.get("length") is None or is_count(validations["length"]))
        and (validations.get("regex") is None or is_valid_pattern(validations["regex"]))
    ):
        return "validations"
    if has_optional_type(dict, field, "processing") and has_optional_type(
        str, processing, "removePrefix", "removeSuffix"
    ):
        return None
    return "processing"


def is_valid_source(source, parser_type):
    if not isinstance(source, dict) or not has_optional_type(
        str, source, "value", "defaultValue"
    ):
        return False
    has_length = parser_type != "fixed" or is_count(source.get("length"))
    return source.get("value") or (
        is_index(source.get("index"), parser_type) and has_length
    )
