"""Parse the `configurations` of each `markets/*.json` file in a configuration directory.

Parser files referenced by a market are looked up in `parsers/<brand>/<country>/`, then in
`parsers/<brand>/`, then in `parsers/`.
"""

import json
from dataclasses import dataclass, replace
from itertools import chain
from pathlib import Path

from feedmill.models import MODELS
from feedmill.operators.merging import CONFIGURABLE_POLICIES
from feedmill.operators.rules import SqlRule
from feedmill.settings.parsers import read_feed
from feedmill.settings.values import (
    SettingsError,
    choice,
    collected,
    column_name,
    parse_bool,
    validate_keys,
    located,
    model_name,
    require,
)
from feedmill.spec import Field, Layout, Sheet, Type

_MARKET_KEYS = """id name feedPathPrefix brands owner country language multilanguage prefix
    lifecycles requiredFeeds mergeKeys mergePolicy derived beforeMerge afterMerge"""

_POLICIES = {policy.value: policy for policy in CONFIGURABLE_POLICIES}

# Maps field names in lifecycle queries to metadata columns.
_METADATA_COLUMN_MAP = {"owner": "owner_name", "country": "country", "language": "lang"}


@dataclass(frozen=True)
class ConfiguredMarket:
    """A market's layout and its column values for the `markets` table, excluding `market_id`.

    `position` is its priority within the config file: a landed file goes to the first match.
    `place` is the location of its configuration entry.
    """

    layout: Layout
    columns: dict[str, object]
    position: int
    place: str


def read_settings(config_dir: str | Path) -> list[ConfiguredMarket]:
    """Read all markets. Raises `SettingsError` with the first error of each invalid market."""
    root = Path(config_dir)
    markets, layouts, errors = [], [], []
    for path in sorted(root.glob("markets/*.json")):
        configurations = []
        with collected(errors), located(path.name):
            configurations = list(json.loads(path.read_text("utf-8"))["configurations"])
        for position, settings in enumerate(configurations):
            variant = f"{path.stem}[{position}]"
            with collected(errors), located(variant):
                parsed_layout = _parse_layout(
                    validate_keys(settings, _MARKET_KEYS), root / "parsers", variant
                )
                layout = _register_layout(parsed_layout, layouts)
                columns = _build_market_columns(settings, layout)
                markets.append(ConfiguredMarket(layout, columns, position, variant))
    if errors or not markets:
        raise SettingsError(errors or [f"{root}: no market is configured"])
    return markets


def _register_layout(layout: Layout, layouts: list[Layout]) -> Layout:
    """Register `layout` or reuse an equivalent, so query plans don't grow with the market count."""
    for existing in layouts:
        if replace(layout, variant=existing.variant) == existing:
            return existing
    field_types = {}
    for sheet in (
        sheet for candidate in (*layouts, layout) for sheet in candidate.sheets
    ):
        for field in (field for field in sheet.fields if isinstance(field, Field)):
            data_type = (field.type, field.is_list)
            types_match = (
                field_types.setdefault((sheet.model, field.target), data_type)
                == data_type
            )
            require(
                types_match, f"{sheet.model}.{field.target} has another type elsewhere"
            )
    layouts.append(layout)
    return layout


def _build_market_columns(settings: dict, layout: Layout) -> dict[str, object]:
    live_folder, _, dark_folder = settings["feedPathPrefix"].partition(",")
    for folder in (live_folder, dark_folder or live_folder):
        require(
            folder.endswith("/"), "the folders in feedPathPrefix must end in a slash"
        )
    return {
        "brand": settings["brands"][0],
        "country": settings["country"],
        "live_folder": live_folder,
        "dark_folder": dark_folder or None,
        "primary_model": layout.name,
        "feeds": [
            {
                "file_pattern": feed["filePattern"],
                "is_optional": parse_bool(feed, "isOptional"),
            }
            for feed in settings["requiredFeeds"]
        ],
        "brands": settings["brands"],
        "owner_name": settings["owner"],
        "lang": settings.get("language") or None,
        "multilanguage": parse_bool(settings, "multilanguage"),
        "extra_prefix": settings.get("prefix"),
    } | _parse_lifecycles(settings.get("lifecycles") or [], layout)


def _parse_lifecycles(entries: list[dict], layout: Layout) -> dict[str, object]:
    """Parse each model's lifecycle from the first entry whose `clazz` matches it or is unset."""
    lifecycles = {}
    for entry in entries:
        clazz = validate_keys(entry, "clazz query predicate").get("clazz")
        for model in (
            {model_name(clazz)} & {*layout.collections} if clazz else layout.collections
        ):
            if model not in lifecycles:
                lifecycles[model] = _parse_lifecycle(entry, model, layout)
    primary_lifecycle = lifecycles.get(layout.primary_model, {"terms": None})
    field, *values = primary_lifecycle["terms"] or [None]
    is_owner_only = field == "owner_name" and len(values) == 1
    return {
        "lifecycles": [
            lifecycles.get(model, {"model": model}) for model in layout.collections
        ],
        "lifecycle_owner": values[0] if is_owner_only else None,
        "lifecycle_join": primary_lifecycle["predicate"] if is_owner_only else None,
    }


def _parse_lifecycle(settings: dict, model: str, layout: Layout) -> dict[str, object]:
    query = json.loads(settings.get("query") or "{}")
    conditions = sorted(
        (_METADATA_COLUMN_MAP.get(field, field), value)
        for field, value in query.items()
    )
    for field, value in conditions:
        require(
            isinstance(value, str),
            f"a lifecycle query must compare {field} with a text",
        )
        if field not in _METADATA_COLUMN_MAP.values():
            data_type = (
                MODELS.get(model, {}).get(field)
                or _find_scalar_field(layout, model, field).type
            )
            require(
                data_type is Type.TEXT,
                f"a lifecycle query cannot compare {model}.{field}",
            )
    predicate = settings.get("predicate", "and").lower()
    require(predicate in ("and", "or"), "predicate must be one of and, or")
    return {
        "model": model,
        "terms": list(chain(*conditions)) or None,
        "predicate": predicate,
    }


def _parse_rules(entries: list[dict]) -> tuple[SqlRule, ...]:
    validated_entries = (validate_keys(entry, "model set keep") for entry in entries)
    return tuple(
        SqlRule(
            model_name(entry["model"]),
            dict(entry.get("set", {})),
            entry.get("keep", "true"),
        )
        for entry in validated_entries
    )


def _parse_layout(settings: dict, parsers_dir: Path, variant: str) -> Layout:
    brands = settings["brands"]
    require(brands and isinstance(brands, list), "brands must list at least one brand")
    search_dirs = [
        parsers_dir / brands[0] / settings["country"],
        parsers_dir / brands[0],
        parsers_dir,
    ]
    feeds = tuple(read_feed(feed, search_dirs) for feed in settings["requiredFeeds"])
    merge_keys = {
        model_name(model): tuple(map(column_name, keys))
        for model, keys in settings.get("mergeKeys", {}).items()
        if keys
    }
    derived = {
        model_name(model): dict(sql)
        for model, sql in settings.get("derived", {}).items()
    }
    policy_names = settings.get("mergePolicy", {})
    policies = {
        model_name(model): choice(policy_names, model, _POLICIES)
        for model in policy_names
    }
    pre_merge, post_merge = (
        _parse_rules(settings.get(phase, [])) for phase in ("beforeMerge", "afterMerge")
    )
    primary_model = model_name(settings["name"])
    layout = Layout(
        primary_model,
        feeds,
        merge_keys,
        derived,
        variant,
        policies,
        pre_merge,
        post_merge,
    )
    for rule in pre_merge + post_merge:
        for target in rule.values:
            require(column_name(target) == target, f"a rule cannot set {target}")
    for model in (
        primary_model,
        *merge_keys,
        *derived,
        *policies,
        *(r.model for r in pre_merge + post_merge),
    ):
        require(model in layout.collections, f"no feed delivers the model {model}")
    for model, keys in merge_keys.items():
        for key in keys:
            _find_scalar_field(layout, model, key)
    typed_feeds = (
        replace(f, sheets=tuple(_with_key_types(s, layout) for s in f.sheets))
        for f in feeds
    )
    return replace(layout, feeds=tuple(typed_feeds))


def _find_scalar_field(layout: Layout, model: str, target: str) -> Field:
    fields = (
        field
        for sheet in layout.sheets
        if sheet.model == model
        for field in sheet.fields
    )
    matching_field = next(
        (f for f in fields if isinstance(f, Field) and f.target == target), None
    )
    require(matching_field, f"the model {model} has no field {target}")
    return matching_field


def _with_key_types(sheet: Sheet, layout: Layout) -> Sheet:
    """Cast a child sheet's join keys to the types of the corresponding parent fields."""
    if not sheet.join:
        return sheet
    join_keys = sheet.join.keys.items()
    types = {
        child_key: _find_scalar_field(layout, sheet.join.parent, parent_key).type
        for parent_key, child_key in join_keys
    }
    fields = (
        replace(f, type=types[f.target]) if f.target in types else f
        for f in sheet.fields
    )
    return replace(sheet, fields=tuple(fields))
