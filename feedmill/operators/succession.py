"""Compute the net effect of a sequence of loads without applying them one by one.

Each load deletes the documents in its scope and then inserts its own. A document therefore remains
if and only if no later load has it in scope; otherwise the first such load deletes it. Neither
result depends on processing order, so late-arriving files are handled correctly.

Both are computed per document group: the documents that share a collection, channel, metadata and
delivery. Documents stored before any load have a null delivery, which sorts first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmill.functions.sql import columns, struct_of_columns
from feedmill.operators.deliveries import DELIVERY_ORDER
from feedmill.operators.lookup import union_all
from feedmill.operators.ordering import with_next_value
from feedmill.operators.scopes import (
    METADATA_COLUMNS,
    ComparedFields,
    find_groups_in_scope,
    explode_document_scope_keys,
    explode_market_scope_keys,
)
from feedmill.sinks.folders import StagingArea

_COLLECTION_KEYS = ("collection_name", "channel")
DOCUMENT_GROUP_KEYS = (*_COLLECTION_KEYS, *METADATA_COLUMNS, *DELIVERY_ORDER)
_DELIVERY_SORT_KEY = struct_of_columns(DELIVERY_ORDER)


def get_latest_load_per_scope(
    loads: DataFrame, previous_loads: DataFrame | None = None
) -> DataFrame:
    """Return the latest load per scope key, including `previous_loads` from an earlier call. This is
    the only state needed for late-arriving files, and it does not grow with the number of loads.
    """
    all_loads = loads if previous_loads is None else union_all([loads, previous_loads])
    by_scope = explode_market_scope_keys(all_loads).groupBy(
        *_COLLECTION_KEYS, "scope_key"
    )
    latest = by_scope.agg(*columns(turn=f"max({_DELIVERY_SORT_KEY})"))
    return latest.selectExpr(
        *_COLLECTION_KEYS, "array(scope_key) AS scope_keys", "turn.*"
    )


def find_superseded_groups(
    groups: DataFrame, loads: DataFrame, compared_fields: Sequence[ComparedFields] = ()
) -> DataFrame:
    """Return the distinct groups deleted by a later load. `groups` must include `DOCUMENT_GROUP_KEYS`."""
    in_scope = find_groups_in_scope(
        groups,
        loads,
        _COLLECTION_KEYS,
        highest={"last_load": _DELIVERY_SORT_KEY},
        compared=compared_fields,
    )
    return in_scope.filter(f"last_load > {_DELIVERY_SORT_KEY}").drop("last_load")


def with_deleted_counts(
    loads: DataFrame, stored: DataFrame, stage: StagingArea
) -> DataFrame:
    """Add `docs_deleted` to loads applied on top of `stored`, each inserting `records` documents."""
    groups = stored.groupBy(*DOCUMENT_GROUP_KEYS).agg(*columns(records="count(*)"))
    groups = groups.unionByName(loads.select(*groups.columns))
    deletions = explode_market_scope_keys(loads).select(
        *_COLLECTION_KEYS, *DELIVERY_ORDER, "scope_key"
    )
    # Deletions have null `records`, so a load's deletion sorts before its own inserts.
    with_next_deletion = with_next_value(
        union_all([explode_document_scope_keys(groups), deletions]),
        keys=[*_COLLECTION_KEYS, "scope_key"],
        order=[*DELIVERY_ORDER, "records"],
        value=f"IF(records IS NULL, {_DELIVERY_SORT_KEY}, NULL)",
        stage=stage,
    )
    by_group = with_next_deletion.filter(
        "records IS NOT NULL AND next_value IS NOT NULL"
    ).groupBy(*DOCUMENT_GROUP_KEYS)
    deleted = by_group.agg(
        *columns(deleter="min(next_value).delivery_id", docs="max(records)")
    )
    totals = deleted.groupBy("collection_name", *columns(delivery_id="deleter")).agg(
        *columns(docs_deleted="sum(docs)")
    )
    return loads.join(totals, ["collection_name", "delivery_id"], "left").fillna(
        0, "docs_deleted"
    )
