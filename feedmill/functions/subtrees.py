"""Convert XML subtrees to compact JSON, preserving nesting, attributes and repeated elements.

An element with no attributes or children becomes its text, or null. Any other element becomes an
object with its attributes as `@name`, its children in order of first occurrence, and its own text
as `#text`. Only repeated child names become arrays. Values are never cast.
"""

from feedmill.functions.sql import Sql, let, struct


def subtree_json(nodes_json: Sql) -> Sql:
    """Convert flattened XML nodes to nested JSON.

    Returns an array for multiple root elements, and null for no elements or a single empty one.

    `nodes_json` is a JSON array with `[name, number of attributes and children, text]` for every
    element and attribute, in document order. Nodes are processed in reverse, so an element's
    attributes and children are already serialized and on top of the stack when it is reached.
    """
    child_count = "int(_node[1])"
    value = let(
        "_members",
        f"slice(_stack, 1, {child_count})",
        _element_json("_members", "_node[2]"),
    )
    entry = struct({"name": "_node[0]", "json": value})
    stack = f"""aggregate(
        reverse(from_json({nodes_json}, 'ARRAY<ARRAY<STRING>>')),
        from_json('[]', 'ARRAY<STRUCT<name: STRING, json: STRING>>'),
        (_stack, _node) -> concat(array({entry}), slice(_stack, {child_count} + 1, size(_stack))))"""
    return let(
        "_json",
        _single_or_array_json(f"{stack}.json"),
        "IF(_json IN ('null', '[]'), NULL, _json)",
    )


def _element_json(members: Sql, text: Sql) -> Sql:
    values_for_name = f"filter({members}, _member -> _member.name = _name).json"
    pair = (
        f"{_to_json_string('_name')} || ':' || {_single_or_array_json(values_for_name)}"
    )
    pairs = f"transform(array_distinct({members}.name), _name -> {pair})"
    object_json = f"""concat('{{', concat_ws(',', {pairs}, '"#text":' || {_to_json_string(text)}), '}}')"""
    return f"IF(size({members}) = 0, coalesce({_to_json_string(text)}, 'null'), {object_json})"


def _single_or_array_json(values: Sql) -> Sql:
    array_json = "concat('[', array_join(_values, ','), ']')"
    return let("_values", values, f"IF(size(_values) = 1, _values[0], {array_json})")


def _to_json_string(text: Sql) -> Sql:
    return f"to_json(CAST({text} AS VARIANT))"
