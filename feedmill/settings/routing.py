"""Routing rules: `routing.json` in a configuration folder, with its list of `rules`."""

import json
from pathlib import Path

from feedmill.settings.values import EXAMPLE_SETTINGS, validate_keys, located, require
from feedmill.spec import RoutingRule


def read_routing(config_dir: str | Path = EXAMPLE_SETTINGS) -> list[RoutingRule]:
    """Read the routing rules in order. Raises `SettingsError` on the first invalid rule."""
    with located("routing.json"):
        entries = json.loads((Path(config_dir) / "routing.json").read_text("utf-8"))[
            "rules"
        ]
        return [_parse_rule(entry, position) for position, entry in enumerate(entries)]


def _parse_rule(settings: dict, position: int) -> RoutingRule:
    with located(f"rule {position}"):
        values = [
            validate_keys(settings, "pattern job database")[key]
            for key in RoutingRule._fields
        ]
        require(
            all(value and isinstance(value, str) for value in values),
            "a value is no text",
        )
        return RoutingRule(*values)
