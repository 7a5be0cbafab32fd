"""Record linkage: find duplicate dealer records even when their keys differ."""

import string

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions import cells
from feedmill.functions.sql import Sql, columns
from feedmill.operators.clusters import find_cluster_roots
from feedmill.operators.lookup import join_lookup
from feedmill.operators.mapping import field_value
from feedmill.sinks.folders import materialize_result, scratch
from feedmill.sources.tables import read_table
from feedmill.spec import Field


def link_duplicate_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each market's dealer rows by shared site keys, email addresses and phone numbers.

    `cluster_id` is the lowest `row_id` in the cluster. Unmatched rows form singleton clusters.
    """
    dealers = read_table(spark, data_dir, "dealer_rows")
    links = dealers.select(
        *columns(realm="market_id", node="row_id", value=f"explode({_match_keys()})")
    )
    with scratch(spark) as stage:
        roots = materialize_result(find_cluster_roots(links, stage)).toDF(
            "row_id", "cluster_id"
        )
    duplicate_counts = roots.groupBy("cluster_id").agg(*columns(others="count(*)"))
    clustered = dealers.join(roots, "row_id", "left").selectExpr(
        "row_id", "market_id", "coalesce(cluster_id, row_id) AS cluster_id"
    )
    return join_lookup(clustered, duplicate_counts, ["cluster_id"]).selectExpr(
        *clustered.columns, "coalesce(others, 0) + 1 AS cluster_size"
    )


def _match_keys() -> Sql:
    """Build a row's match keys, prefixed by type so a phone number never matches an email address."""
    site_key = f"concat('site ', {cells.parse_integer('dealer_id')}, ' ', {cells.text('site_id')})"
    email = cells.trim_whitespace(cells.text("email"))
    lowercase_email = (
        f"translate({email}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    phones = field_value(Field("phones", separator=";", is_list=True))
    phone_keys = f"transform({phones}, phone -> concat('phone ', {cells.trim_whitespace('phone')}))"
    return f"array_union(array_compact(array({site_key}, concat('email ', {lowercase_email}))), {phone_keys})"
