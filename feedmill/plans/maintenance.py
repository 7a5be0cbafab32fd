"""Maintain the document store in `out_dir`: append, replace, upsert, soft-delete, purge, roll back.

Each job computes the new contents of a collection, saves the documents it removes, and then writes
the collection to a new directory. Updates are atomic per collection: a failed run leaves each one
either unchanged or fully updated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions.sql import Sql, case_when, columns, is_in, literal
from feedmill.layouts import FEED_ORDER, PERSON_DETAILS, PERSON_KEY
from feedmill.operators.lookup import join_lookup, union_all
from feedmill.operators.rowsets import apply_row_changes, last_per_key
from feedmill.operators.rules import add_market_metadata
from feedmill.operators.scopes import (
    METADATA_COLUMNS,
    find_groups_in_scope,
    with_scope_keys,
)
from feedmill.plans import inputs
from feedmill.sinks.folders import run_concurrently, scratch
from feedmill.sinks.outputs import RunOutputs
from feedmill.sinks.store import DocumentStore
from feedmill.sources.tables import read_table

_DOCUMENT_GROUP_KEYS = ("channel", *METADATA_COLUMNS)
_DOCUMENT_KEYS = ("channel", "country", "doc_id")
_IS_LIVE = "channel = 'live'"
_IS_LIVE_PERSON = f"{_IS_LIVE} AND collection_name = 'person'"


def append_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the person sheets to their three collections in the dark channel, deleting nothing.

    Returns the number of documents per channel, collection and country, before and after.
    """
    store, outputs = _open_store_and_outputs(spark, data_dir, out_dir)
    markets = read_table(spark, data_dir, "markets")
    tables = inputs.read_person_models(spark, data_dir)

    def append_documents(model: str) -> DataFrame:
        new_docs = _build_documents(tables[model], markets, model, "dark").drop(
            "feed_no"
        )
        return store.save(outputs, model, new_docs)

    run_concurrently(spark, [partial(append_documents, model) for model in tables])
    documents = store.documents().filter(is_in("collection_name", tables))
    return documents.groupBy("channel", "collection_name", "country").agg(
        *columns(
            docs_before="count(stored_id)",
            docs_added="count(row_id)",
            docs_after="count(*)",
        )
    )


def replace_scope(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the live persons of every market with accepted rows and return the live persons.

    The replaced documents are backed up to `displaced` before the deletion takes effect.
    """
    store, outputs = _open_store_and_outputs(spark, data_dir, out_dir)
    incoming = _read_incoming_persons(spark, data_dir).drop("feed_no")
    current = store.collection("person").filter(_IS_LIVE)
    loads = inputs.read_markets_to_load(
        spark, data_dir, inputs.read_persons(spark, data_dir)
    )
    with scratch(spark) as stage:
        target_groups = stage(
            find_groups_in_scope(
                store.documents().filter(_IS_LIVE_PERSON).select(*_DOCUMENT_GROUP_KEYS),
                loads,
            )
        )
        outputs.write(
            "displaced",
            join_lookup(current, target_groups, _DOCUMENT_GROUP_KEYS, "left_semi"),
        )
        live = store.save(outputs, "person", incoming, remove=target_groups).filter(
            _IS_LIVE
        )
    return live.select(
        "stored_id", "row_id", "person_id", *inputs.flat_metadata_columns()
    )


def upsert_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert live persons by owner, country and ID; the last row per key replaces all matches.

    Writes the applied rows to `upserts` first. Returns the live persons with the `action` taken.
    """
    store, outputs = _open_store_and_outputs(spark, data_dir, out_dir)
    business_keys = ["owner_name", "country", "person_id"]
    upsert_keys = ["channel", *business_keys]
    incoming = last_per_key(
        _read_incoming_persons(spark, data_dir), upsert_keys, FEED_ORDER
    ).drop("feed_no")
    existing_keys = (
        store.collection("person").filter(_IS_LIVE).select(*upsert_keys).distinct()
    )
    with_action = incoming.join(
        existing_keys.selectExpr("*", "'updated' AS action"), upsert_keys, "left"
    )
    upserts = outputs.write("upserts", with_action.fillna("inserted", "action"))
    live = store.save(
        outputs, "person", upserts.drop("action"), upserts.select(*upsert_keys)
    ).filter(_IS_LIVE)
    action = columns(action="coalesce(action, 'kept')")
    return live.join(upserts.select("doc_id", "action"), "doc_id", "left").select(
        "stored_id", "row_id", *action, *business_keys, *PERSON_DETAILS
    )


def update_where(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Soft-delete the live dealers that the dealer sheets are about to replace.

    Also writes and returns `marks`: each dealer's resulting `soft_del` flag and whether it changed.
    """
    store, outputs = _open_store_and_outputs(spark, data_dir, out_dir)
    dealers = store.documents().filter("collection_name = 'dealer'")
    loads = inputs.read_markets_to_load(
        spark, data_dir, inputs.read_dealer_sites(spark, data_dir)
    )
    group_keys = ["soft_del", *_DOCUMENT_GROUP_KEYS]
    with scratch(spark) as stage:
        target_groups = stage(
            find_groups_in_scope(
                dealers.filter(f"{_IS_LIVE} AND NOT soft_del <=> '1'").select(
                    *group_keys
                ),
                loads,
            )
        )
        flags = join_lookup(
            dealers, target_groups.selectExpr("*", "true AS due"), group_keys
        ).selectExpr(
            "doc_id AS stored_id",
            "channel",
            "IF(due, '1', soft_del) AS soft_del",
            "due <=> true AS changed",
        )
        flags = outputs.write("marks", flags)
        to_update = join_lookup(
            store.collection("dealer"), target_groups, group_keys, "left_semi"
        ).drop("soft_del")
        store.save(
            outputs,
            "dealer",
            to_update.select("*", *columns(soft_del="'1'")),
            remove=target_groups,
        )
    return flags


def delete_where(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Purge the soft-deleted documents owned by any market and return them.

    They are backed up to `deleted`, with the lowest owning `market_id`, before the deletion takes
    effect.
    """
    store, outputs = _open_store_and_outputs(spark, data_dir, out_dir)
    markets = read_table(spark, data_dir, "markets")
    market_scopes = with_scope_keys(markets).withColumnRenamed(
        "primary_model", "collection_name"
    )
    group_keys = ["collection_name", "soft_del", *METADATA_COLUMNS]
    soft_deleted = store.documents().filter("soft_del = '1'")
    owned_groups = find_groups_in_scope(
        soft_deleted.select(*group_keys),
        market_scopes,
        ["collection_name"],
        {"claimant": "market_id"},
    )
    with scratch(spark) as stage:
        target_groups = stage(owned_groups)
        deleted = outputs.write(
            "deleted", join_lookup(soft_deleted, target_groups, group_keys, "inner")
        )
        store.save_without(outputs, target_groups.select(*group_keys))
    return deleted.selectExpr(
        "doc_id AS stored_id",
        "channel",
        "collection_name",
        "claimant AS market_id",
        "doc_json",
    )


def restore_scope(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each market's first person feed, then roll back the loads with duplicate person IDs.

    Loads apply in `market_id` order. A failed load is fully reverted without affecting the others.
    Writes `displaced` and `failed_loads`, and returns the live persons with their `origin`.
    """
    store, outputs = _open_store_and_outputs(spark, data_dir, out_dir)
    incoming = (
        _read_incoming_persons(spark, data_dir).filter("feed_no = 1").drop("feed_no")
    )
    key_counts = (
        inputs.read_persons(spark, data_dir)
        .filter("feed_no = 1")
        .groupBy(*PERSON_KEY)
        .count()
    )
    load_statuses = key_counts.groupBy("market_id").agg(
        *columns(failed="max(count) > 1")
    )
    loads = with_scope_keys(read_table(spark, data_dir, "markets")).join(
        load_statuses, "market_id"
    )

    failed_loads = outputs.write(
        "failed_loads", loads.filter("failed").select("market_id")
    )
    superseded = outputs.write("displaced", _find_superseded(store, incoming, loads))
    inserted = apply_row_changes(
        incoming, None, superseded.filter("turn IS NOT NULL").select("doc_id")
    )
    deleted_keys = superseded.filter("turn IS NULL").select(*_DOCUMENT_KEYS)
    restore_candidates = apply_row_changes(
        superseded, None, failed_loads.selectExpr("market_id AS turn")
    )
    restored = restore_candidates.filter(f"NOT {_is_later_load('last_good_load')}")
    to_save = apply_row_changes(
        inserted, restored.drop("turn", "last_load", "last_good_load"), failed_loads
    )
    persons = store.save(outputs, "person", to_save, deleted_keys)

    restored_ids = restored.filter("turn IS NULL").selectExpr(
        "doc_id", "true AS restored"
    )
    origin = case_when(
        [("stored_id IS NULL", "'loaded'"), ("restored", "'restored'")], "'untouched'"
    )
    live = persons.filter(_IS_LIVE).join(restored_ids, "doc_id", "left")
    return live.select(
        "stored_id", "row_id", "person_id", "soft_del", *columns(origin=origin)
    )


def _open_store_and_outputs(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DocumentStore, RunOutputs]:
    store = inputs.open_document_store(spark, data_dir, out_dir)
    return store, RunOutputs(spark, store.warehouse.root)


def _find_superseded(
    store: DocumentStore, incoming: DataFrame, loads: DataFrame
) -> DataFrame:
    """Return the documents the loads delete, whether already stored or from an earlier load."""
    stored = store.collection("person").filter(_IS_LIVE)
    documents = union_all([stored, incoming.selectExpr("*", "market_id AS turn")])
    last_load_exprs = {
        "last_load": "market_id",
        "last_good_load": "IF(failed, NULL, market_id)",
    }
    metadata = (
        store.documents()
        .filter(_IS_LIVE_PERSON)
        .select(*METADATA_COLUMNS)
        .union(loads.select(*METADATA_COLUMNS))
    )
    in_scope = join_lookup(
        documents,
        find_groups_in_scope(metadata, loads, highest=last_load_exprs),
        METADATA_COLUMNS,
        "inner",
    )
    return in_scope.filter(_is_later_load("last_load"))


def _is_later_load(load_column: str) -> Sql:
    """Build a predicate that checks whether `load_column` holds a later load than the document's.

    Previously stored documents have a null `turn`, so any load counts as later.
    """
    return f"({load_column} IS NOT NULL AND (turn IS NULL OR turn < {load_column}))"


def _build_documents(
    records: DataFrame, markets: DataFrame, model: str, channel: str
) -> DataFrame:
    with_metadata = add_market_metadata(records, markets, literal(model)).drop(
        "id_prefix"
    )
    return with_metadata.select("*", *columns(channel=literal(channel)))


def _read_incoming_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    persons = inputs.with_full_name(inputs.read_persons(spark, data_dir))
    return _build_documents(
        persons, read_table(spark, data_dir, "markets"), "person", "live"
    )
