"""Apply loads from multiple deliveries to the store. Each replaces its scope in a collection."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from feedmill.functions.sql import columns, is_in, literal
from feedmill.operators.assembly import DELIVERY_COLUMNS
from feedmill.operators.lookup import join_lookup, union_all
from feedmill.operators.rules import Tables, union_with_label
from feedmill.operators.scopes import ComparedFields
from feedmill.operators.succession import (
    DOCUMENT_GROUP_KEYS,
    find_superseded_groups,
    get_latest_load_per_scope,
    with_deleted_counts,
)
from feedmill.sinks.folders import StagingArea, run_concurrently
from feedmill.sinks.store import DocumentStore
from feedmill.sinks.warehouse import TableChange, overwrite_with

_LOAD_COLUMNS = ("collection_name", *DELIVERY_COLUMNS, "scope_keys")
_MODEL_SCOPE_KEYS_SQL = """coalesce(
    get(filter(model_scopes, scope -> scope.model = collection_name), 0).keys, scope_keys)"""


def replace_scopes(
    store: DocumentStore,
    documents: Tables,
    loads_df: DataFrame,
    stage: StagingArea,
    lifecycle_fields: Mapping[str, Sequence[ComparedFields]],
    count_deleted: bool = False,
) -> dict[str, TableChange]:
    """Build the changes that replace each load's scope, deleting or skipping superseded documents.

    `lifecycle_fields` maps each model to the field sets its lifecycles compare besides the owner.
    """
    spark = store.warehouse.spark
    stored_df = store.documents().filter(is_in("collection_name", documents))
    latest_df = get_latest_load_per_scope(
        loads_df, store.warehouse.find("latest_loads")
    )
    metadata_groups_df = stored_df.select(*DOCUMENT_GROUP_KEYS).unionByName(
        loads_df.select(*DOCUMENT_GROUP_KEYS)
    )
    if field_scoped_collections := [
        name for name in documents if lifecycle_fields.get(name)
    ]:
        # Stage the latest loads, since each of these collections rereads them in its own query.
        latest_df = stage(latest_df)
    is_metadata_scoped = f"NOT {is_in('collection_name', field_scoped_collections)}"
    actions = [
        partial(
            stage,
            find_superseded_groups(
                metadata_groups_df.filter(is_metadata_scoped),
                latest_df.filter(is_metadata_scoped),
            ),
        ),
        (
            partial(with_deleted_counts, loads_df, stored_df, stage)
            if count_deleted
            else lambda: loads_df
        ),
        partial(store.prepared_for, documents, stage),
    ]
    metadata_superseded_df, history_df, prepared_store = run_concurrently(
        spark, actions
    )

    def build_replacement(
        name: str, incoming_df: DataFrame
    ) -> tuple[str, DataFrame, DataFrame]:
        collection_filter = f"collection_name = {literal(name)}"
        superseded_df = metadata_superseded_df.filter(collection_filter)
        if field_sets := lifecycle_fields.get(name):
            all_documents = {
                name: union_all(
                    [prepared_store.collection(name, like=incoming_df), incoming_df]
                )
            }
            groups_df = union_with_label(all_documents, "collection_name").select(
                *dict.fromkeys(chain(DOCUMENT_GROUP_KEYS, *field_sets))
            )
            superseded_df = stage(
                find_superseded_groups(
                    groups_df, latest_df.filter(collection_filter), field_sets
                )
            )
        # A join's sort is only fast on its first key, so lead with the high-cardinality owner
        # rather than the channel, which has just two values.
        other_keys = superseded_df.drop(
            "owner_name", "collection_name", "delivered_at"
        ).columns
        deletes_df = superseded_df.select("owner_name", *other_keys)
        return (
            name,
            join_lookup(incoming_df, deletes_df, deletes_df.columns, "left_anti"),
            deletes_df,
        )

    changes = {
        "loads": TableChange(history_df),
        "latest_loads": overwrite_with(latest_df),
    }
    for replacement in run_concurrently(
        spark, [partial(build_replacement, *item) for item in documents.items()]
    ):
        changes |= prepared_store.change(*replacement)
    return changes


def get_loads_from_sheets(
    collections: Sequence[str], processed_df: DataFrame
) -> DataFrame:
    """Return one load per delivery and collection with accepted records, from sheet counts only."""
    sheets_df = processed_df.selectExpr("*", "inline(sheets)")
    non_empty_df = sheets_df.filter(f"passed > 0 AND {is_in('model', collections)}")
    grouped_loads = _resolve_scope_keys(
        non_empty_df.withColumnRenamed("model", "collection_name")
    ).groupBy(*_LOAD_COLUMNS)
    return grouped_loads.agg(*columns(records="sum(passed)"))


def get_loads_from_documents(documents: Tables, processed_df: DataFrame) -> DataFrame:
    """Like `get_loads_from_sheets`, but count the documents remaining after merges and rules."""
    delivery_ids = {name: df.select("delivery_id") for name, df in documents.items()}
    grouped_documents = union_with_label(delivery_ids, "collection_name").groupBy(
        "collection_name", "delivery_id"
    )
    deliveries_df = processed_df.dropDuplicates(["delivery_id"])
    loads_df = grouped_documents.agg(*columns(records="count(*)")).join(
        deliveries_df, "delivery_id"
    )
    return _resolve_scope_keys(loads_df).select(*_LOAD_COLUMNS, "records")


def _resolve_scope_keys(loads_df: DataFrame) -> DataFrame:
    return loads_df.selectExpr(
        "* EXCEPT (scope_keys)", f"{_MODEL_SCOPE_KEYS_SQL} AS scope_keys"
    )
