"""Input readers and helpers shared by several jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from feedmill import layouts
from feedmill.functions.cells import joined
from feedmill.functions.sql import columns, is_in
from feedmill.models import get_document_ddl
from feedmill.operators.lookup import prefilter_by_key
from feedmill.operators.mapping import map_fields
from feedmill.operators.matching import match_files
from feedmill.operators.rules import Tables
from feedmill.operators.scopes import with_scope_keys
from feedmill.operators.validation import get_accepted_records
from feedmill.sinks.store import DocumentStore, parse_json_documents
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources.payloads import filter_by_market_folders, with_payloads
from feedmill.sources.sheets import filter_by_format
from feedmill.sources.tables import read_table
from feedmill.spec import AnyField, Format, Layout


def read_market_files(
    spark: SparkSession,
    data_dir: str,
    *selected_layouts: Layout,
    formats: Sequence[Format] = (),
) -> DataFrame:
    """Read the landed files that match a market, with their payloads.

    If restricted to `selected_layouts`, or to some of their `formats`, files are filtered by path
    before any payloads are shuffled.
    """
    files = read_table(spark, data_dir, "feed_files")
    listing = read_file_listing(spark, data_dir)
    if formats:
        listing = filter_by_format(listing, selected_layouts, formats)
        return with_payloads(
            listing, prefilter_by_key(files, listing.select("file_id"))
        )
    market_filter = "market_id IS NOT NULL"
    if selected_layouts:
        market_filter = is_in(
            "primary_model", [layout.name for layout in selected_layouts]
        )
        files = filter_by_market_folders(
            files, read_table(spark, data_dir, "markets").filter(market_filter)
        )
    return with_payloads(listing.filter(market_filter), files)


def read_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all landed files without payloads, each with its matching market, if any."""
    files = read_table(spark, data_dir, "feed_files").drop("payload")
    return match_files(files, read_table(spark, data_dir, "markets"))


def open_document_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DocumentStore:
    return DocumentStore(
        Warehouse(spark, out_dir), read_table(spark, data_dir, "stored_docs")
    )


def read_markets_to_load(
    spark: SparkSession, data_dir: str, accepted: DataFrame
) -> DataFrame:
    """Read the markets that have a row in `accepted`, with their `scope_keys`."""
    markets = read_table(spark, data_dir, "markets")
    return with_scope_keys(
        markets.join(accepted.select("market_id").distinct(), "market_id")
    )


def read_stored_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_docs = read_table(spark, data_dir, "stored_docs")
    return parse_json_documents(stored_docs, "person", get_document_ddl("person"))


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted, typed rows of the person sheets."""
    rows = read_table(spark, data_dir, "person_rows")
    return get_accepted_records(
        rows, layouts.PERSON_FIELDS, "row_id", "market_id", "feed_no"
    )


def with_full_name(persons: DataFrame) -> DataFrame:
    return persons.select("*", *columns(full_name=layouts.FULL_NAME))


def read_household(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Read the accepted, typed rows of the `occupation` or `dependent` child sheet."""
    sheet = layouts.HOUSEHOLD_SHEETS[model]
    rows = read_table(spark, data_dir, "household_rows").filter(
        f"sheet_no = {sheet.tab}"
    )
    return get_accepted_records(rows, sheet.fields, "row_id", "market_id")


def read_person_models(spark: SparkSession, data_dir: str) -> Tables:
    """Read the `person`, `occupation` and `dependent` tables, keyed by model name."""
    child_tables = {
        model: read_household(spark, data_dir, model)
        for model in layouts.HOUSEHOLD_SHEETS
    }
    return {"person": with_full_name(read_persons(spark, data_dir)), **child_tables}


def read_dealer_sites(
    spark: SparkSession, data_dir: str, *extra_fields: AnyField
) -> DataFrame:
    """Read the accepted dealer rows with their typed key, name and any `extra_fields`."""
    rows = read_table(spark, data_dir, "dealer_rows")
    return get_accepted_records(
        rows, [*layouts.SITE_FIELDS, *extra_fields], "row_id", "market_id", "feed_no"
    )


def read_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "hours_rows")
    return map_fields(rows, layouts.HOURS_FIELDS, "row_id", "market_id")


def flat_metadata_columns() -> list[Column | str]:
    """Return the document metadata columns for flat output, with comma-separated brands."""
    return [*columns(brands=joined("brands", ",")), "owner_name", "country", "lang"]


def list_documents(store: DocumentStore, collections: Iterable[str]) -> DataFrame:
    """Return the documents in `collections` as one flat DataFrame, with their fields as JSON."""
    documents = store.documents().filter(is_in("collection_name", collections))
    id_columns = (
        "collection_name",
        "channel",
        "stored_id",
        "file_id",
        "row_no",
        "doc_id",
    )
    return documents.select(*id_columns, *flat_metadata_columns(), "doc_json")
