"""Onboard new markets using only configuration files."""

import json
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from feedmill.functions import cells, dates
from feedmill.functions.sql import Sql, columns, literal
from feedmill.layouts import ALL_LAYOUTS
from feedmill.loader import Loader
from feedmill.operators.lookup import join_lookup, union_all
from feedmill.operators.market_checks import with_validation_errors
from feedmill.operators.parser_checks import validate_parser_configs
from feedmill.operators.rules import MarketRules
from feedmill.operators.scopes import LIFECYCLES_SCHEMA
from feedmill.plans.inputs import list_documents, open_document_store
from feedmill.settings.markets import ConfiguredMarket, read_settings
from feedmill.settings.values import EXAMPLE_SETTINGS, SettingsError
from feedmill.sinks.folders import new_folder
from feedmill.sinks.store import DocumentStore
from feedmill.sources.tables import SCHEMAS, read_table
from feedmill.spec import Layout, iter_leaf_fields

_HASH_BITS = 52


def check_market_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every market for settings that would lose its files or corrupt the store."""
    validated = with_validation_errors(
        read_table(spark, data_dir, "markets"), ALL_LAYOUTS
    )
    result_columns = columns(
        is_sound="size(faults) = 0", faults=cells.joined("faults", "; ")
    )
    return validated.select("market_id", "primary_model", *result_columns)


def check_parser_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all parser configuration errors with their sheet and field positions.

    For each market, feed and model, the configuration with the highest ID is active (`in_force`).
    """
    configs = read_table(spark, data_dir, "parser_configs")
    config_keys = ("market_id", "feed_no", "model")
    latest_ids = configs.groupBy(*config_keys).agg(*columns(latest="max(config_id)"))
    errors = join_lookup(validate_parser_configs(configs), latest_ids, config_keys)
    location_columns = ("config_id", "sheet_pos", "field_pos")
    return errors.selectExpr(
        *location_columns,
        *config_keys,
        "config_id = latest AS in_force",
        "fault",
        "message",
    )


def load_configured_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str | Path = EXAMPLE_SETTINGS,
    rules: Sequence[MarketRules] = (),
) -> DataFrame:
    """Validate the markets in `config_dir`, load their files and return their collections.

    The example settings define a stock-list market for every known brand and country.
    """
    store = open_document_store(spark, data_dir, out_dir)
    loader = build_configured_loader(
        store, config_dir, read_table(spark, data_dir, "markets"), rules
    )
    loader.load(read_table(spark, data_dir, "feed_files"))
    collection_names = [
        name for layout in loader.layouts for name in layout.collections
    ]
    return list_documents(store, collection_names)


def build_configured_loader(
    store: DocumentStore,
    config_dir: str | Path,
    known_markets: DataFrame,
    rules: Sequence[MarketRules] = (),
) -> Loader:
    """Build a loader for the configured markets.

    Raises `SettingsError` for invalid settings before any feed file is read.
    """
    market_configs = read_settings(config_dir)
    layouts = list(
        {market.layout.name: market.layout for market in market_configs}.values()
    )
    by_placeholders = groupby(
        sorted(market_configs, key=_find_placeholders), key=_find_placeholders
    )
    markets = union_all(
        _build_market_rows(list(group), known_markets) for _, group in by_placeholders
    )
    errors = [
        error for layout in layouts for error in _validate_plan(store, markets, layout)
    ]
    if errors := errors or _validate_markets(markets, known_markets, layouts):
        raise SettingsError(errors)
    return Loader(
        store, markets, layouts, rules, compared=_get_compared_fields(market_configs)
    )


def _validate_markets(
    markets: DataFrame, known_markets: DataFrame, layouts: Sequence[Layout]
) -> list[str]:
    """Return one message per validation error of each configured market.

    Placeholders can expand one configuration into any number of markets, so the message gives
    their count and the full list is written to a Parquet table.
    """
    validated = with_validation_errors(
        union_all([known_markets, markets]), layouts
    ).filter("place IS NOT NULL")
    errors = validated.selectExpr("place", "live_folder", "explode(faults) AS fault")
    aggregates = columns(folder="min(live_folder)", markets="count(*)")
    summary_rows = sorted(errors.groupBy("place", "fault").agg(*aggregates).collect())
    errors_path = f"{new_folder(markets.sparkSession)}/faults"
    if summary_rows:
        errors.write.parquet(errors_path)
    return [
        f"{location}: {folder}: {error}"
        + (f" ({count} markets, see {errors_path})" if count > 1 else "")
        for location, error, folder, count in summary_rows
    ]


def _get_compared_fields(
    market_configs: Sequence[ConfiguredMarket],
) -> dict[str, list[tuple[str, ...]]]:
    """Return the field sets that lifecycles compare, by model, excluding `owner_name` on its own."""
    fields_by_model = defaultdict(set)
    for lifecycle in (
        entry for market in market_configs for entry in market.columns["lifecycles"]
    ):
        fields_by_model[lifecycle["model"]].add(
            tuple((lifecycle.get("terms") or [])[::2])
        )
    return {
        model: sorted(field_sets - {(), ("owner_name",)})
        for model, field_sets in fields_by_model.items()
    }


def _find_placeholders(market: ConfiguredMarket) -> list[str]:
    market_json = json.dumps(market.columns)
    return [column for column in ("brand", "country") if f"{{{column}}}" in market_json]


def _build_market_rows(
    market_configs: Sequence[ConfiguredMarket], known_markets: DataFrame
) -> DataFrame:
    """Build one row per market and known combination of placeholder values.

    All `market_configs` must use the same placeholders. The high bits of `market_id` preserve the
    order within the config file and keep it above the IDs of known markets. The low bits are a
    hash, so the ID stays stable when markets are added.
    """
    placeholders = _find_placeholders(market_configs[0])
    placeholder_values = known_markets.sparkSession.range(1, numPartitions=1)
    if placeholders:
        placeholder_values = known_markets.select(*placeholders).distinct()
    templates = [
        market.columns
        | {"market_id": (market.position + 1) << _HASH_BITS, "place": market.place}
        for market in market_configs
    ]
    json_expr = literal(json.dumps(templates))
    for column in placeholders:
        json_expr = f"replace({json_expr}, '{{{column}}}', {_escape_json(column)})"
    schema = literal(
        f"ARRAY<STRUCT<{SCHEMAS['markets']}, lifecycles {LIFECYCLES_SCHEMA}, place STRING>>"
    )
    id_hash = f"pmod(xxhash64(live_folder, feeds, owner_name, lang), {2**_HASH_BITS})"
    return placeholder_values.selectExpr(
        f"inline(from_json({json_expr}, {schema}))"
    ).selectExpr(f"market_id + {id_hash} AS market_id", "* EXCEPT (market_id)")


def _escape_json(text: Sql) -> Sql:
    return f"""regexp_extract(to_json(array({text})), '(?s)"(.*)"', 1)"""


def _validate_plan(
    store: DocumentStore, markets: DataFrame, layout: Layout
) -> list[str]:
    """Return errors only Spark can detect: invalid patterns or derived fields, and type mismatches."""
    spark = markets.sparkSession
    fields = [
        field for sheet in layout.sheets for field in iter_leaf_fields(sheet.fields)
    ]
    pattern_checks = [
        cells.matches("''", field.pattern) for field in fields if field.pattern
    ]
    sample_timestamp = "TIMESTAMP_NTZ '2000-01-01'"
    pattern_checks += [
        dates.format_datetime(sample_timestamp, f.date_pattern)
        for f in fields
        if f.date_pattern
    ]
    try:
        if pattern_checks:
            spark.range(1, numPartitions=1).selectExpr(*pattern_checks).first()
        Loader(store, markets, [layout]).check_layouts()
    except PySparkException as error:
        return [f"{layout.variant}: {str(error).strip().splitlines()[0]}"]
    return []
