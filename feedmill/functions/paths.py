"""SQL expressions for parsing landing paths: `<brand>/<country>/<area>/upload/<file name>`."""

from feedmill.functions.cells import token
from feedmill.functions.sql import Sql, literal

CHANNELS = ("live", "dark")

FILE_KEY_EXPR = "concat(folder, file_name)"


def brand(path: Sql) -> Sql:
    return token(path, "/", 0)


def country(path: Sql) -> Sql:
    return token(path, "/", 1)


def area(path: Sql) -> Sql:
    return token(path, "/", 2)


def channel(path: Sql) -> Sql:
    """Return `dark` for dark-launch areas, where markets test a feed, and `live` otherwise."""
    return f"IF(contains({area(path)}, 'dark'), 'dark', 'live')"


def explode_channels() -> Sql:
    """Return a generator expression that produces one row per channel."""
    return f"explode({literal(CHANNELS)})"


def is_import_folder(folder: Sql) -> Sql:
    """Check whether the folder is for CSV files with headers that need no market configuration."""
    return f"endswith({folder}, '/import/')"


def file_name(path: Sql) -> Sql:
    return token(path, "/", -1)


def extract_language(name: Sql) -> Sql:
    """Extract the language from a file name such as `feed_map_<language>_<routing id>.xlsx`."""
    return _name_token(name, 2)


def extract_routing_id(name: Sql) -> Sql:
    """Extract the target system's ID from a name like `feed_map_<language>_<routing id>.xlsx`."""
    return _name_token(name, 3)


def _name_token(name: Sql, index: int) -> Sql:
    return token(f"substring_index({name}, '.', 1)", "_", index)
