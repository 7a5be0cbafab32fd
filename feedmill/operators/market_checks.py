"""Detect market configuration errors that would lose files or corrupt the store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmill.functions import paths
from feedmill.functions.sql import array, case_when, columns, literal
from feedmill.operators.lookup import join_lookup
from feedmill.operators.matching import required_feeds, anchored_regex
from feedmill.operators.scopes import document_scope_keys, market_scope_keys
from feedmill.spec import Layout


def with_validation_errors(markets: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add `faults`, an array of validation error messages for each market."""
    routing_keys = ["live_folder", "_patterns"]
    with_patterns = markets.select(
        "*",
        *columns(
            _patterns="feeds.file_pattern",
            _regex=anchored_regex("get(feeds, 0).file_pattern"),
        ),
    )
    route_owners = with_patterns.groupBy(*routing_keys).agg(
        *columns(_owner="min(market_id)")
    )
    feed_count = case_when(
        (f"primary_model = {literal(layout.name)}", literal(len(layout.feeds)))
        for layout in layouts
    )
    checks = {
        "there is no layout for its model": f"{feed_count} IS NULL",
        "its layout has another number of feeds": f"{feed_count} <> size(feeds)",
        "a file pattern is missing or invalid": """
            exists(_patterns, pattern -> pattern IS NULL) OR size(feeds) = 1 AND _regex IS NULL""",
        "no feed is required": f"size({required_feeds()}) = 0",
        "a lower market takes all its live files": "_owner < market_id",
        "a folder belongs to the other channel": f"""
            {paths.channel("live_folder")} = 'dark'
            OR dark_folder IS NOT NULL AND {paths.channel("dark_folder")} = 'live'""",
        "separator or quote mark is not one character": """
            length(field_sep) <> 1 OR length(quote_mark) <> 1""",
        "its documents lie outside its scope, so reloads pile up": f"""
            NOT arrays_overlap({market_scope_keys()}, {document_scope_keys()})""",
    }
    errors = array(
        f"IF({condition}, {literal(message)}, NULL)"
        for message, condition in checks.items()
    )
    joined = join_lookup(with_patterns, route_owners, routing_keys)
    return joined.select(*markets.columns, *columns(faults=f"array_compact({errors})"))
