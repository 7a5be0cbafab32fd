"""Determine which documents a market owns and therefore replaces on load.

A document is in a market's scope if its `brands` contain the market's `brand`, its `country`
matches, and its `lang` matches unless the market has none. A `lifecycle_owner` adds a condition on
the document's `owner_name`, combined with OR if `lifecycle_join` is `or` and with AND otherwise. A
configured market may instead define a lifecycle per model, which can compare any of its fields.

Comparing every document with every market would require a nested loop join. Instead, both sides get
scope keys, `(brand, country, lang, terms)` with null as a wildcard, such that a document is in a
scope if and only if they share a key. Markets are aggregated to one row per key before the
equi-join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from feedmill.functions.sql import Sql, array, case_when, columns, literal, name, struct
from feedmill.operators.lookup import join_lookup

METADATA_COLUMNS = ("brands", "owner_name", "country", "lang")

LIFECYCLES_SCHEMA = (
    "ARRAY<STRUCT<model: STRING, terms: ARRAY<STRING>, predicate: STRING>>"
)

# The fields that one lifecycle compares, in sorted order.
ComparedFields = Sequence[str]


def _scope_key(brand_locale: Sequence[Sql] = ("NULL",) * 3, terms: Sql = "NULL") -> Sql:
    """Build a scope key struct. `terms` alternates the name and value of each compared field."""
    key_fields = {
        column: f"string({value})"
        for column, value in zip(_BRAND_LOCALE_COLUMNS, brand_locale)
    }
    return struct(key_fields | {"terms": f"CAST({terms} AS ARRAY<STRING>)"})


_BRAND_LOCALE_COLUMNS = ("brand", "country", "lang")
_OWNER_TERMS = "IF(lifecycle_owner IS NULL, NULL, array('owner_name', lifecycle_owner))"
_OWNER_BRAND_LOCALE_KEY = _scope_key(_BRAND_LOCALE_COLUMNS, _OWNER_TERMS)
_IS_UNION = "(lifecycle_owner IS NOT NULL AND lifecycle_join <=> 'or')"


def market_scope_keys(
    terms: Sql = _OWNER_TERMS, predicate: Sql = "lifecycle_join"
) -> Sql:
    """Build an array of the one or two scope keys for a row of `markets`."""
    union_keys = array([_scope_key(_BRAND_LOCALE_COLUMNS), _scope_key(terms=terms)])
    is_union = f"{terms} IS NOT NULL AND {predicate} = 'or'"
    return case_when(
        [(is_union, union_keys)],
        otherwise=array([_scope_key(_BRAND_LOCALE_COLUMNS, terms)]),
    )


def model_scopes() -> Sql:
    """Build the scope keys for each model from a market's `lifecycles` column."""
    keys = market_scope_keys("lifecycle.terms", "lifecycle.predicate")
    return f"transform(lifecycles, lifecycle -> struct(lifecycle.model AS model, {keys} AS keys))"


def document_scope_keys(compared: Sequence[ComparedFields] = ()) -> Sql:
    """Build all distinct scope keys that a document could match, from its metadata and fields."""
    all_terms = [
        array(
            expr
            for field in fields
            for expr in (literal(field), f"string({name(field)})")
        )
        for fields in [("owner_name",), *compared]
    ]
    keys_per_brand = array(
        _scope_key(("stamp", "country", lang), terms)
        for lang in ("NULL", "lang")
        for terms in ("NULL", *all_terms)
    )
    brands = "filter(coalesce(brands, array()), stamp -> stamp IS NOT NULL AND country IS NOT NULL)"
    all_brand_keys = f"flatten(transform({brands}, stamp -> {keys_per_brand}))"
    return f"array_union({all_brand_keys}, {array(_scope_key(terms=terms) for terms in all_terms)})"


def with_scope_keys(markets: DataFrame) -> DataFrame:
    return markets.select("*", *columns(scope_keys=market_scope_keys()))


def explode_market_scope_keys(loads_df: DataFrame) -> DataFrame:
    """Explode `scope_keys` into one row per `scope_key`."""
    return loads_df.select("*", *columns(scope_key="explode(scope_keys)"))


def explode_document_scope_keys(
    documents_df: DataFrame, compared: Sequence[ComparedFields] = ()
) -> DataFrame:
    """Return one row per `scope_key` derived from a document's metadata; each has at least one."""
    return documents_df.select(
        "*", *columns(scope_key=f"explode({document_scope_keys(compared)})")
    )


def find_groups_in_scope(
    groups_df: DataFrame,
    loads_df: DataFrame,
    within: Sequence[str] = (),
    lowest: Mapping[str, Sql] | None = None,
    highest: Mapping[str, Sql] | None = None,
    compared: Sequence[ComparedFields] = (),
) -> DataFrame:
    """Return the distinct rows of `groups_df` that are in the scope of at least one load.

    `groups_df` holds document metadata and any other grouping columns, but no document content,
    so the result is small and can be joined back to the documents. `loads_df` must have
    `scope_keys`. A load only matches groups with the same values in the `within` columns. `lowest`
    and `highest` add the min and max of expressions over each group's matching loads. If lifecycles
    compare more than the owner, `groups_df` must also include the `compared` fields.
    """
    aggregates = {column: ("min", expr) for column, expr in (lowest or {}).items()}
    aggregates |= {column: ("max", expr) for column, expr in (highest or {}).items()}
    aggregates["_claimed"] = ("max", "true")
    join_keys = [*within, "scope_key"]
    grouped = explode_market_scope_keys(loads_df).groupBy(*join_keys)
    load_scopes_df = grouped.agg(
        *columns(**{c: f"{func}({expr})" for c, (func, expr) in aggregates.items()})
    )
    # Spark's size estimates ignore growth from explode, so without the hint it may broadcast either side.
    join_inputs = (
        explode_document_scope_keys(groups_df.distinct(), compared),
        load_scopes_df.hint("merge"),
    )
    # A numeric hash as the first join key avoids most nested key comparisons during the sort.
    hashed_inputs = (
        df.select("*", *columns(_hash="xxhash64(scope_key)")) for df in join_inputs
    )
    matched_df = join_lookup(*hashed_inputs, ["_hash", *join_keys], "inner")
    final_aggregates = columns(
        **{c: f"{func}({name(c)})" for c, (func, _) in aggregates.items()}
    )
    return (
        matched_df.groupBy(*groups_df.columns).agg(*final_aggregates).drop("_claimed")
    )


def sum_by_market_scope(
    groups_df: DataFrame,
    markets: DataFrame,
    within: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Sum `metrics` over the in-scope groups for each `market_id` and `within` value in `markets`.

    Sums are pre-aggregated by scope key, so markets are never joined to individual documents. An OR
    scope uses inclusion-exclusion: the sum of both sides minus their overlap, itself a scope key.
    """
    join_keys = [*within, "scope_key"]
    grouped = explode_document_scope_keys(groups_df).groupBy(*join_keys)
    sums_df = grouped.agg(
        *columns(**{metric: f"sum({name(metric)})" for metric in metrics})
    )
    added_keys = f"transform({market_scope_keys()}, key -> {struct({'scope_key': 'key', 'sign': '1'})})"
    overlap = struct({"scope_key": _OWNER_BRAND_LOCALE_KEY, "sign": "-1"})
    subtracted_keys = f"IF({_IS_UNION}, array({overlap}), array())"
    signed_keys_df = markets.selectExpr(
        "market_id", *within, f"inline(concat({added_keys}, {subtracted_keys}))"
    )
    signed_sums = {
        metric: f"coalesce(sum(sign * {name(metric)}), 0)" for metric in metrics
    }
    return (
        join_lookup(signed_keys_df, sums_df, join_keys)
        .groupBy("market_id", *within)
        .agg(*columns(**signed_sums))
    )
