"""Helpers for quoting and building Spark SQL expressions.

Column logic is built as SQL strings because it is generated from settings: a layout of seventy
fields costs one JVM call per field instead of one per operator. Every identifier and value
that comes from settings must be escaped with `name` or `literal`.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

Sql = str

# The dollar sign is escaped because Spark substitutes ${variables} even inside quotes.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def name(identifier: str) -> Sql:
    """Quote a column or field name."""
    return "`" + identifier.replace("`", "``") + "`"


def literal(value: object) -> Sql:
    """Convert a Python value to a SQL literal; lists become arrays and dicts become structs."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, Mapping):
        return struct({key: literal(item) for key, item in value.items()})
    if isinstance(value, (list, tuple)):
        return array(map(literal, value))
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL constant for {value!r}")


def regex_quoted(text: str) -> str:
    """Escape `text` so that it matches literally in a Java regex."""
    return re.sub(r"([^A-Za-z0-9])", r"\\\1", text)


def array(items: Iterable[Sql]) -> Sql:
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, Sql]) -> Sql:
    pairs = ", ".join(f"{literal(field)}, {value}" for field, value in fields.items())
    return f"named_struct({pairs})"


def struct_of_columns(column_names: Iterable[str]) -> Sql:
    """Combine columns into a struct, which compares and sorts field by field."""
    return struct({column: name(column) for column in column_names})


def case_when(branches: Iterable[tuple[Sql, Sql]], otherwise: Sql = "NULL") -> Sql:
    """Build a CASE expression from ordered `(condition, value)` pairs."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def any_of(conditions: Iterable[Sql]) -> Sql:
    return f"({' OR '.join(conditions) or 'false'})"


def all_of(conditions: Iterable[Sql]) -> Sql:
    return f"({' AND '.join(conditions) or 'true'})"


def is_in(value: Sql, choices: Iterable[object]) -> Sql:
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def let(variable: str, value: Sql, body: Sql) -> Sql:
    """Bind `value` to `variable` within `body`, so that it is evaluated only once."""
    return f"transform(array({value}), {variable} -> {body})[0]"


def columns(**expressions: Sql) -> list[Column]:
    """Convert SQL expressions to aliased Columns for `select` or `agg`."""
    return [expr(f"{value} AS {name(alias)}") for alias, value in expressions.items()]


def evaluate_once(value: Sql) -> Sql:
    """Wrap `value` in a generator so downstream filters reuse it instead of recomputing it."""
    return f"explode(array({value}))"
