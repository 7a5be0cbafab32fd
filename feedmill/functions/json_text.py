"""Strict parsing of JSON in string columns.

Spark's parsers ignore trailing content after the first value. To detect it, the input is wrapped in
an array with its own hash appended as a sentinel. The sentinel is the second element only if the
input is exactly one value, and the input cannot spoof it by containing its own hash.
"""

from pyspark.sql.types import StructType

from feedmill.functions.sql import Sql, case_when, let, literal, name, struct

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Matches a string (with its trailing colon if it is a key), a brace, or the text between them.
_TOKEN = r"""(?s)"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"{}]++|."""
# Prefix for keys that are overridden by a later duplicate in the same object.
OVERRIDDEN_KEY_PREFIX = "(overridden) "


def parse_json_object(text: Sql, fields_ddl: str) -> Sql:
    """Parse a JSON object into a struct of `fields_ddl`; null if `text` is not valid JSON."""
    wrapped = (
        f"""concat('{{"items":[', {text}, ',{{"_end":', xxhash64({text}), '}}]}}')"""
    )
    schema = literal(f"items ARRAY<STRUCT<{fields_ddl}, _end BIGINT>>")
    is_single_value = f"size(_items) = 2 AND get(_items, 1)._end = xxhash64({text})"
    items = f"from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS}).items"
    parsed = struct(
        {
            field: f"_items[0].{name(field)}"
            for field in StructType.fromDDL(fields_ddl).names
        }
    )
    return let("_items", items, f"IF({is_single_value}, {parsed}, NULL)")


def parse_json_value(text: Sql) -> Sql:
    """Parse `text` into a variant; null if it is not valid JSON.

    If an object has duplicate keys, the last value is used.
    """
    fallback = let("_unique", _rename_duplicate_keys(text), _parse_variant("_unique"))
    return f"coalesce({_parse_variant(text)}, {fallback})"


def _parse_variant(text: Sql) -> Sql:
    pair = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    is_single_value = f"try_variant_get(_pair, '$[1]', 'bigint') = xxhash64({text})"
    return let(
        "_pair", pair, f"IF({is_single_value}, try_variant_get(_pair, '$[0]'), NULL)"
    )


def _rename_duplicate_keys(text: Sql) -> Sql:
    """Rename all but the last occurrence of each key, since variants reject duplicate keys.

    Scans the tokens in reverse, keeping a stack of the keys seen in each open object.
    """

    def build_state(seen_keys: Sql, token: Sql = "_token") -> Sql:
        return struct({"seen": seen_keys, "rest": f"{token} || _read.rest"})

    current_keys = "get(_read.seen, 0)"
    outer_keys = "slice(_read.seen, 2, size(_read.seen))"
    decoded_key = "string(try_parse_json(left(_token, length(_token) - 1)))"
    renamed_key = f"""concat('"{OVERRIDDEN_KEY_PREFIX}', length(_read.rest), '":')"""
    state_after_key = build_state(
        f"array(array_append({current_keys}, {decoded_key})) || {outer_keys}",
        f"IF(array_contains({current_keys}, {decoded_key}), {renamed_key}, _token)",
    )
    transitions = [
        ("_token = '}'", build_state("array(array()) || _read.seen")),
        ("_token = '{'", build_state(outer_keys)),
        ("""startswith(_token, '"') AND endswith(_token, ':')""", state_after_key),
    ]
    initial_state = struct({"seen": "array(array(string(NULL)), NULL)", "rest": "''"})
    tokens = f"reverse(regexp_extract_all({text}, {literal(_TOKEN)}, 0))"
    next_state = case_when(transitions, otherwise=build_state("_read.seen"))
    return f"aggregate({tokens}, {initial_state}, (_read, _token) -> {next_state}).rest"


def get_json_path(variant: Sql, path: str) -> Sql:
    """Extract the nested variant at a dotted `path`; null if the path does not exist."""
    return f"try_variant_get({variant}, {literal('$.' + path)})"


def variant_type(variant: Sql) -> Sql:
    """Return the top-level type (`OBJECT`, `ARRAY`, `STRING`, etc.); `VOID` if null or missing."""
    return f"coalesce(substring_index(schema_of_variant({variant}), '<', 1), 'VOID')"


def as_string(variant: Sql) -> Sql:
    """Return the variant's value if it is a string, otherwise null."""
    return (
        f"IF({variant_type(variant)} = 'STRING', try_cast({variant} AS STRING), NULL)"
    )


def as_list(variant: Sql) -> Sql:
    """Return the variant's elements if it is an array, otherwise null."""
    return f"try_cast({variant} AS ARRAY<VARIANT>)"
