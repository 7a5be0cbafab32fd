"""Validate individual settings and report errors with their location."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from feedmill.sinks.store import ENVELOPE_COLUMNS

EXAMPLE_SETTINGS = Path(__file__).parent.parent / "example_settings"

# Columns that the store or a load adds to a record.
_RESERVED_COLUMNS = {
    *ENVELOPE_COLUMNS,
    "bucket",
    "sheet_rank",
    "source_rows",
    "filled_count",
    "orphan_reason",
}


class SettingsError(ValueError):
    """Raised for invalid settings. `faults` lists each error with its location."""

    def __init__(self, faults: Sequence[str]):
        super().__init__("\n".join(faults))
        self.faults = list(faults)


@contextmanager
def located(where: str) -> Iterator[None]:
    """Re-raise validation errors in the block as a `SettingsError` prefixed with `where`."""
    try:
        yield
    except KeyError as error:
        raise SettingsError([f"{where}: {error} is missing"]) from error
    except (AttributeError, TypeError, ValueError) as error:
        raise SettingsError([f"{where}: {error}"]) from error


@contextmanager
def collected(faults: list[str]) -> Iterator[None]:
    """Suppress a `SettingsError` raised in the block and append its messages to `faults`."""
    try:
        yield
    except SettingsError as error:
        faults += error.faults


def require(condition: object, message: str) -> None:
    if not condition:
        raise ValueError(message)


def validate_keys(settings: dict, allowed_keys: str) -> dict:
    """Return `settings`, rejecting unknown keys so a typo cannot silently disable a validation."""
    unknown_keys = sorted(settings.keys() - set(allowed_keys.split()))
    require(not unknown_keys, f"unknown key {', '.join(unknown_keys)}")
    return settings


def choice(
    settings: dict, key: str, choices: dict, default: str | None = None
) -> object:
    value = settings.get(key, default)
    require(value in choices, f"{key} must be one of {', '.join(choices)}")
    return choices[value]


def parse_bool(settings: dict, key: str, default: bool = False) -> bool:
    value = str(settings.get(key, default)).lower()
    require(value in ("true", "false"), f"{key} must be true or false")
    return value == "true"


def parse_whole_number(value: object) -> int:
    require(re.fullmatch("[0-9]{1,9}", str(value)), f"{value!r} is no number from 0")
    return int(value)


def model_name(qualified_name: str) -> str:
    """Return a dotted type name's last segment, lowercased. It also names the collection folder."""
    name = qualified_name.rpartition(".")[2].lower()
    require(
        re.fullmatch(r"[a-z]\w*", name, re.ASCII),
        f"{qualified_name!r} cannot name a model",
    )
    return name


def column_name(target: str) -> str:
    """Validate a field name and prefix it if reserved, e.g. `country` -> `source_country`."""
    require(re.fullmatch(r"[^\W\d_]\w*", target), f"{target!r} cannot name a field")
    return f"source_{target}" if target.lower() in _RESERVED_COLUMNS else target
