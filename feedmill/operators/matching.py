"""Route incoming objects to jobs and match files to markets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmill.functions import paths
from feedmill.functions.json_text import as_string, get_json_path, parse_json_value
from feedmill.functions.sql import (
    Sql,
    array,
    case_when,
    columns,
    evaluate_once,
    let,
    literal,
    struct_of_columns,
    struct,
)
from feedmill.operators.lookup import join_lookup
from feedmill.spec import RoutingRule

# Columns that each file inherits from its market. The first two break ties between matches.
_ROUTE_COLUMNS = (
    "market_id",
    "feed_no",
    "primary_model",
    "required_feeds",
    "encodings",
    "field_sep",
    "quote_mark",
)


def with_object_key(messages: DataFrame) -> DataFrame:
    """Add `object_key` from the first record in `event_json`, or null if it is not a string."""
    json_key = get_json_path(parse_json_value("event_json"), "Records[0].s3.object.key")
    key = evaluate_once(let("_key", json_key, as_string("_key")))
    return messages.select("*", *columns(object_key=key))


def parse_object_key(key: Sql) -> dict[str, Sql]:
    """Extract `brand`, `country` and `channel`; all are null if the key has no area segment."""
    extractors = {
        "brand": paths.brand,
        "country": paths.country,
        "channel": paths.channel,
    }
    return {
        column: f"IF({paths.area(key)} IS NULL, NULL, {extract(key)})"
        for column, extract in extractors.items()
    }


def route_objects(objects: DataFrame, rules: Sequence[RoutingRule]) -> DataFrame:
    """Add `brand`, `country`, `channel`, `job` and `database_name`, derived from `object_key`."""
    branches = [
        (
            f"object_key RLIKE {literal(rule.pattern)}",
            literal([rule.job, rule.database]),
        )
        for rule in rules
    ]
    target = case_when(reversed(branches), otherwise="array(string(NULL))")
    routed = objects.select(
        "*", *columns(**parse_object_key("object_key"), _target=target)
    )
    return routed.selectExpr(
        "* EXCEPT (_target)",
        "get(_target, 0) AS job",
        "get(_target, 1) AS database_name",
    )


def regex_or_null(pattern: Sql) -> Sql:
    """Return `pattern`, or null if it is an invalid regex that would make `RLIKE` raise."""
    return f"try_reflect('java.util.regex.Pattern', 'compile', {pattern})"


def anchored_regex(pattern: Sql) -> Sql:
    """Return `pattern` anchored at both ends, or null if it is invalid."""
    start, end = literal(r"\A(?:"), literal(r")\z")
    anchored = regex_or_null(f"concat({start}, {pattern}, {end})")
    return f"IF({pattern} IS NOT NULL AND {regex_or_null(pattern)} IS NOT NULL, {anchored}, NULL)"


def required_feeds() -> Sql:
    """Return the 1-based positions of a market's required feeds."""
    return "array_compact(transform(feeds, (feed, at) -> IF(feed.is_optional, NULL, at + 1)))"


def match_files(files: DataFrame, markets: DataFrame, *extra_columns: str) -> DataFrame:
    """Add each file's `channel`, `match_status`, `feed_no`, and its market's reader settings.

    If several markets match the file's folder and name, the lowest `market_id` is chosen.
    Single-feed markets require a full regex match; feeds in a set require the exact file name.
    Each file joins to one row holding its folder's distinct patterns, so it is never duplicated,
    and any `extra_columns` from its market are included without a second join.
    """
    route_columns = [*_ROUTE_COLUMNS, *extra_columns]
    with_channel = files.select("*", *columns(channel=paths.channel("folder")))
    # Force a sort-merge join. Spark would broadcast the routes based on the on-disk size of
    # `markets`, which is only a fraction of their actual size.
    routes = _routes_by_folder(markets, route_columns).hint("merge")
    joined = join_lookup(with_channel, routes, ["channel", "folder"])
    name_matches = (
        "feed.exact_name = file_name OR regexp_instr(file_name, feed.name_regex) > 0"
    )
    matched_route = evaluate_once(
        f"get(filter(_feeds, feed -> {name_matches}), 0).route"
    )
    status = case_when(
        [("_route IS NOT NULL", "'matched'"), ("_feeds IS NOT NULL", "'bad_name'")],
        otherwise="'unknown_folder'",
    )
    return joined.selectExpr("*", f"{matched_route} AS _route").selectExpr(
        "* EXCEPT (_feeds, _route)", "_route.*", f"{status} AS match_status"
    )


def _routes_by_folder(markets: DataFrame, route_columns: Sequence[str]) -> DataFrame:
    channel_folders = array(
        struct({"channel": literal(channel), "folder": f"{channel}_folder"})
        for channel in paths.CHANNELS
    )
    feeds = markets.selectExpr(
        "*",
        f"{required_feeds()} AS required_feeds",
        "posexplode_outer(feeds) AS (at, feed)",
    ).selectExpr(
        "*",
        "at + 1 AS feed_no",
        "IF(size(feeds) > 1, feed.file_pattern, NULL) AS exact_name",
        "IF(size(feeds) = 1, feed.file_pattern, NULL) AS name_pattern",
        f"inline({channel_folders})",
    )
    deduplicated_routes = (
        feeds.filter("folder IS NOT NULL")
        .groupBy("channel", "folder", "exact_name", "name_pattern")
        .agg(
            *columns(
                route=f"min_by({struct_of_columns(route_columns)}, {struct_of_columns(route_columns[:2])})"
            )
        )
        .select("*", *columns(name_regex=anchored_regex("name_pattern")))
    )
    candidates = f"array_sort(collect_list({struct_of_columns(['route', 'exact_name', 'name_regex'])}))"
    return deduplicated_routes.groupBy("channel", "folder").agg(
        *columns(_feeds=candidates)
    )
