"""Match parsed documents against equality conditions on dotted field paths."""


def matches_all(document, conditions):
    return all(
        _matches(document, path, expected) for path, expected in conditions.items()
    )


def _matches(node, path, expected):
    for depth, key in enumerate(path.split(".")):
        if depth and isinstance(node, list) and node:
            node = node[0]
        node = node.get(key) if isinstance(node, dict) else None
    return type(node) is type(expected) and node == expected
