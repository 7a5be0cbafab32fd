"""Read-only queries against the document store."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions import cells, paths
from feedmill.functions.sql import (
    array,
    case_when,
    columns,
    is_in,
    literal,
    struct_of_columns,
)
from feedmill.layouts import ALL_LAYOUTS, FEED_ORDER, PERSON_DETAILS, PERSON_KEY
from feedmill.operators import scopes
from feedmill.operators.lookup import join_lookup
from feedmill.operators.mapping import map_fields
from feedmill.operators.rowsets import first_per_key, last_per_key, filter_matching_rows
from feedmill.plans.inputs import (
    read_markets_to_load,
    read_persons,
    read_stored_persons,
)
from feedmill.sinks.store import parse_json_documents
from feedmill.sources.tables import read_table
from feedmill.spec import Field, Type


def count_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each market's next load would replace, and those also in another market's scope."""
    collection_keys = ["collection_name", "channel"]
    markets = read_table(spark, data_dir, "markets").select(
        "*", *columns(collection_name="primary_model", channel=paths.explode_channels())
    )
    stored = read_table(spark, data_dir, "stored_docs")
    groups = stored.groupBy(*collection_keys, *scopes.METADATA_COLUMNS).agg(
        *columns(in_scope="count(*)")
    )
    in_scope = scopes.find_groups_in_scope(
        groups,
        scopes.with_scope_keys(markets),
        collection_keys,
        lowest={"first_market": "market_id"},
        highest={"last_market": "market_id"},
    ).selectExpr("*", "IF(first_market < last_market, in_scope, 0) AS shared")
    totals = scopes.sum_by_market_scope(
        in_scope, markets, collection_keys, ["in_scope", "shared"]
    )
    return totals.drop("collection_name")


def audit_lifecycle_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which market's loads would replace each stored document.

    An `unclaimed` document is never deleted, and a `contested` one is in several markets' scopes.
    """
    target_collections = case_when(
        (f"primary_model = {literal(layout.name)}", literal(layout.collections))
        for layout in ALL_LAYOUTS
    )
    markets = scopes.with_scope_keys(read_table(spark, data_dir, "markets"))
    stored = read_table(spark, data_dir, "stored_docs")
    group_keys = ["collection_name", *scopes.METADATA_COLUMNS]
    in_scope = scopes.find_groups_in_scope(
        stored.select(*group_keys),
        markets.selectExpr("*", f"explode({target_collections}) AS collection_name"),
        ["collection_name"],
        lowest={"market_id": "market_id"},
        highest={"last_market": "market_id"},
    )
    status = case_when(
        [
            ("market_id IS NULL", "'unclaimed'"),
            ("market_id < last_market", "'contested'"),
        ],
        otherwise="'owned'",
    )
    return join_lookup(stored, in_scope, group_keys).select(
        "stored_id", "channel", "collection_name", "market_id", *columns(status=status)
    )


def find_matching_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored dealers that match a dealer row on id, city and first service."""
    lookup_keys = map_fields(
        read_table(spark, data_dir, "dealer_rows"),
        [
            Field("dealer_id", Type.INTEGER),
            Field("city"),
            Field("first_service", source="services", separator=";", token=0),
        ],
    )
    schema = "dealer_id BIGINT, city STRING, services ARRAY<STRUCT<code: STRING>>"
    dealers = parse_json_documents(
        read_table(spark, data_dir, "stored_docs"), "dealer", schema
    )
    candidates = dealers.selectExpr(
        "stored_id",
        "channel",
        "dealer_id",
        "city",
        "get(services, 0).code AS first_service",
    )
    return filter_matching_rows(candidates, lookup_keys)


def find_first(
    spark: SparkSession, data_dir: str, condition: str = "age >= 65"
) -> DataFrame:
    """Return the live-channel person with the lowest `stored_id` that matches `condition`."""
    matches = (
        read_stored_persons(spark, data_dir)
        .filter("channel = 'live'")
        .filter(condition)
    )
    projected = matches.select("stored_id", "country", "person_id", "full_name", "age")
    return projected.orderBy("stored_id").limit(1)


def preview_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which persons each market's delivery would add, remove or change in the store."""
    incoming = read_persons(spark, data_dir)
    markets = read_markets_to_load(spark, data_dir, incoming)
    latest = last_per_key(incoming, PERSON_KEY, FEED_ORDER)
    new = latest.join(
        read_table(spark, data_dir, "markets"), "market_id", "left_semi"
    ).select(*PERSON_KEY, "row_id", *columns(new=struct_of_columns(PERSON_DETAILS)))
    old = _live_persons_by_market(read_stored_persons(spark, data_dir), markets)
    changed_fields = array(
        f"IF(old.{field} <=> new.{field}, NULL, {literal(field)})"
        for field in PERSON_DETAILS
    )
    change_type = case_when(
        [("old IS NULL", "'added'"), ("new IS NULL", "'removed'")], "'changed'"
    )
    diff = new.join(old, list(PERSON_KEY), "full").filter("NOT old <=> new")
    return diff.select(
        *PERSON_KEY,
        *columns(
            change=change_type,
            changed_fields=f"IF({change_type} = 'changed', {cells.joined(changed_fields, ',')}, NULL)",
        ),
        "row_id",
        "stored_id",
    )


def _live_persons_by_market(stored: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the first live document per market and person, deduplicating before the join to markets."""
    market_scopes = scopes.explode_market_scope_keys(markets).select(
        "scope_key", "market_id"
    )
    live = stored.filter("channel = 'live' AND person_id IS NOT NULL")
    keyed_docs = scopes.explode_document_scope_keys(live).select(
        "scope_key",
        "person_id",
        "stored_id",
        *columns(old=struct_of_columns(PERSON_DETAILS)),
    )
    in_scope = filter_matching_rows(keyed_docs, market_scopes.select("scope_key"))
    deduplicated = first_per_key(in_scope, ["scope_key", "person_id"], ["stored_id"])
    by_market = join_lookup(deduplicated, market_scopes, ["scope_key"], "inner").drop(
        "scope_key"
    )
    return first_per_key(by_market, PERSON_KEY, ["stored_id"])


def compare_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persons that match or differ between channels, per owner and country, as a pre-release check."""
    person_keys = ("owner_name", "country", "person_id")
    documents = read_stored_persons(spark, data_dir).filter(
        f"person_id IS NOT NULL AND {is_in('channel', paths.CHANNELS)}"
    )
    versions = documents.groupBy(*person_keys, *PERSON_DETAILS).agg(
        *columns(live="bool_or(channel = 'live')", dark="bool_or(channel = 'dark')")
    )
    persons = versions.groupBy(*person_keys).agg(
        *columns(
            live="bool_or(live)", dark="bool_or(dark)", agree="bool_and(live AND dark)"
        )
    )
    return persons.groupBy("owner_name", "country").agg(
        *columns(
            live_only="count_if(NOT dark)",
            dark_only="count_if(NOT live)",
            same="count_if(agree)",
            different="count_if(live AND dark AND NOT agree)",
        )
    )
