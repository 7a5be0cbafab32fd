"""Catalogue and route landed files. These jobs read only names and timestamps, never file contents."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions import paths
from feedmill.functions.cells import joined
from feedmill.functions.sql import Sql, case_when, columns, literal
from feedmill.layouts import DEALER
from feedmill.operators.deliveries import (
    SET_LISTING_COLUMNS,
    assign_file_set_deliveries,
)
from feedmill.operators.lookup import union_all
from feedmill.operators.matching import required_feeds, route_objects, with_object_key
from feedmill.operators.routing import route_by_table
from feedmill.plans.inputs import read_file_listing
from feedmill.settings.routing import read_routing
from feedmill.settings.values import EXAMPLE_SETTINGS
from feedmill.sinks.folders import materialize_result, scratch
from feedmill.sinks.outputs import RunOutputs
from feedmill.sources.tables import read_table


def dispatch_notifications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str | Path = EXAMPLE_SETTINGS,
) -> DataFrame:
    """Convert object-created notifications into job launches, deduplicating redelivered messages.

    Writes `dispatch` in one pass, partitioned by `outcome`: `launch` holds the launch records,
    `set_aside` the messages with no object key, including their raw JSON, and `unrouted` the rest.
    """
    keyed = with_object_key(read_table(spark, data_dir, "notifications"))
    messages = keyed.select(
        "notice_id",
        "received_at",
        "object_key",
        *columns(unusable_json="IF(object_key IS NULL, event_json, NULL)"),
    ).distinct()
    outcome = case_when(
        [("object_key IS NULL", "'set_aside'"), ("job IS NULL", "'unrouted'")],
        otherwise="'launch'",
    )
    routed = route_objects(messages, read_routing(config_dir))
    with_outcome = routed.select("*", *columns(outcome=outcome))
    written = RunOutputs(spark, out_dir).write("dispatch", with_outcome, "outcome")
    return written.drop("received_at", "unusable_json", "database_name", "outcome")


def route_landed_files(
    spark: SparkSession, data_dir: str, config_dir: str | Path = EXAMPLE_SETTINGS
) -> DataFrame:
    """Route landed files directly, so their jobs can be relaunched when notifications are lost."""
    return route_objects(
        _list_landed_objects(spark, data_dir), read_routing(config_dir)
    )


def route_by_market_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route landed files using a rule table with one rule per market folder.

    A file is routed to the job for its market's model and the database for its channel. If markets
    share a folder, the rule with the lowest market id sorts last and therefore takes precedence.
    """
    unpivot_folders = (
        "stack(2, 'live', live_folder, 'dark', dark_folder) AS (channel, folder)"
    )
    folders = read_table(spark, data_dir, "markets").selectExpr("*", unpivot_folders)
    escaped_folder = (
        f"regexp_replace(folder, {literal(r'[^\w/ -]')}, {literal(r'\\$0')})"
    )
    rules = columns(
        rule_no="-2 * market_id - int(channel = 'dark')",
        pattern=f"concat('^', {escaped_folder}, {literal(r'[^/]+\z')})",
        job="'load_' || primary_model",
        database_name="channel",
    )
    with scratch(spark) as stage:
        routed = route_by_table(
            _list_landed_objects(spark, data_dir), folders.select(*rules), stage
        )
        return materialize_result(routed.drop("rule_no"))


def reconcile_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile notifications with landed files by object key; an `unannounced` file launched no job."""
    messages = with_object_key(read_table(spark, data_dir, "notifications"))
    notified = messages.filter("object_key IS NOT NULL").select(
        "object_key", "notice_id"
    )
    landed = _list_landed_objects(spark, data_dir)
    by_object_key = union_all([notified.distinct(), landed]).groupBy("object_key")
    status = case_when(
        [("files > messages", "'unannounced'"), ("files < messages", "'not_landed'")],
        "'balanced'",
    )
    return by_object_key.agg(
        *columns(messages="count(notice_id)", files="count(file_id)")
    ).select("*", *columns(status=status))


def feed_match_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each landed file to its market and feed, or report why it is unmatched."""
    return read_file_listing(spark, data_dir).select(
        "file_id", "channel", "market_id", "primary_model", "feed_no", "match_status"
    )


def parse_feed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the brand, country, language and routing id from each landed file's path."""
    return read_table(spark, data_dir, "feed_files").select(
        "file_id",
        *columns(
            brand=paths.brand("folder"),
            country=paths.country("folder"),
            lang=paths.extract_language("file_name"),
            routing_id=paths.extract_routing_id("file_name"),
        ),
    )


def feed_set_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report complete file sets, waiting feeds and missing feeds for each multi-file market and channel."""
    is_dealer = f"primary_model = {literal(DEALER.name)}"
    listing = (
        read_file_listing(spark, data_dir)
        .filter(is_dealer)
        .select(*SET_LISTING_COLUMNS)
    )
    aggregates = columns(
        sets="count_if(file_id = delivery_id)",
        last_ready_at="max(delivered_at)",
        waiting="collect_set(IF(state = 'waiting', feed_no, NULL))",
    )
    with scratch(spark) as stage:
        files = assign_file_set_deliveries(listing, stage)
        progress = materialize_result(
            files.groupBy("market_id", "channel").agg(*aggregates)
        )
    markets = read_table(spark, data_dir, "markets").filter(is_dealer)
    market_channels = markets.select(
        "market_id", "feeds", *columns(channel=paths.explode_channels())
    )
    waiting_feeds = "sort_array(coalesce(waiting, array()))"
    return market_channels.join(progress, ["market_id", "channel"], "left").select(
        "market_id",
        "channel",
        *columns(
            complete_sets="coalesce(sets, 0)",
            last_ready_at="last_ready_at",
            held=_file_patterns(waiting_feeds),
            lacking=_file_patterns(
                f"array_except({required_feeds()}, {waiting_feeds})"
            ),
        ),
    )


def _file_patterns(feed_numbers: Sql) -> Sql:
    return joined(
        f"transform({feed_numbers}, at -> element_at(feeds, at).file_pattern)", ","
    )


def _list_landed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "feed_files")
    return files.selectExpr("file_id", f"{paths.FILE_KEY_EXPR} AS object_key")
