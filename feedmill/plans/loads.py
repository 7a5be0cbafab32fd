"""End-to-end load jobs for landed files. See `Loader` for the tables each writes to `out_dir`."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedmill import layouts
from feedmill.example_readers import read_reviews
from feedmill.functions.cells import XML_NULL_VALUES, joined
from feedmill.functions.dates import seconds_since_year_one
from feedmill.functions.sql import Sql, columns, literal, struct_of_columns
from feedmill.loader import Loader
from feedmill.operators.deliveries import LANDING_ORDER
from feedmill.operators.rules import union_with_label
from feedmill.plans.inputs import open_document_store, flat_metadata_columns
from feedmill.settings.parsers import read_feed
from feedmill.settings.values import EXAMPLE_SETTINGS
from feedmill.sinks.store import DocumentStore
from feedmill.sinks.warehouse import Warehouse
from feedmill.sources.readers import register_reader
from feedmill.sources.tables import empty_table, read_table
from feedmill.spec import Layout

_ID_COLUMNS = ("channel", "stored_id", "file_id", "row_no")


def load_person_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load three-sheet workbooks into the person, occupation and dependent collections.

    Each sheet replaces its market's documents in its own collection. Returns all final documents.
    """
    store = _load(spark, data_dir, out_dir, layouts.PERSON)
    collections = {
        name: store.collection(name) for name in ("person", "occupation", "dependent")
    }
    return union_with_label(collections, "collection_name").select(
        "collection_name",
        *_ID_COLUMNS,
        "doc_id",
        *flat_metadata_columns(),
        "person_id",
        "first_name",
        "last_name",
        "full_name",
        "gender",
        "source_country",
        "age",
        "occupation",
        "members",
    )


def load_automobile_texts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load text feeds of vehicle comments, allowing multiline cells, and return the collection."""
    return _load_collection(spark, data_dir, out_dir, layouts.AUTOMOBILE)


def load_car_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the first worksheet of each car listing workbook and return the collection."""
    return _load_collection(spark, data_dir, out_dir, layouts.CAR)


def load_jpcar_csvs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load used-car CSV feeds using each market's encodings and return the collection."""
    return _load_collection(spark, data_dir, out_dir, layouts.JPCAR)


def load_book_catalogs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load XML book catalogs and return the collection."""
    return _load_collection(spark, data_dir, out_dir, layouts.BOOKS)


def load_dealer_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load complete dealer file sets: a fixed-width list, delimited corrections and XML services.

    Returns the dealer collection, including each dealer's service codes.
    """
    return list_dealers(
        _load(spark, data_dir, out_dir, layouts.DEALER).collection("dealer")
    )


def load_custom_reader(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load book catalogs into a new store, using a custom reader alongside the XML parser.

    The parser extracts each file's books and the reader its reviews. Returns the final reviews.
    """
    register_reader("reviews", read_reviews, XML_NULL_VALUES)
    feed_config = {
        "parserConfigurations": [{"type": "review", "config": "review.json"}]
    }
    (books,), reviews = layouts.BOOKS.feeds, read_feed(
        feed_config, [EXAMPLE_SETTINGS / "parsers"]
    )
    layout = replace(
        layouts.BOOKS, feeds=(replace(books, sheets=books.sheets + reviews.sheets),)
    )
    store = DocumentStore(Warehouse(spark, out_dir), empty_table(spark, "stored_docs"))
    loader = Loader(store, read_table(spark, data_dir, "markets"), [layout])
    loader.load(read_table(spark, data_dir, "feed_files"))
    lineage_columns = ("file_id", "row_no", "channel")
    return store.collection("review").select(
        *lineage_columns, *flat_metadata_columns(), "book_id", "title", "stars"
    )


def list_collection(store: DocumentStore, layout: Layout) -> DataFrame:
    """Return the documents in the collection of a single-sheet `layout`."""
    (sheet,) = layout.sheets
    fields = (field.target for field in sheet.fields)
    return store.collection(sheet.model).select(
        *_ID_COLUMNS, "doc_id", *flat_metadata_columns(), *fields
    )


def list_dealers(dealers: DataFrame) -> DataFrame:
    service_codes = joined("nullif(array_compact(services.code), array())", ",")
    fields = (field.target for field in layouts.DEALER_LINE_FIELDS)
    return dealers.select(
        *_ID_COLUMNS,
        *flat_metadata_columns(),
        *fields,
        *columns(services=service_codes),
    )


def load_all_markets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all landed files across markets, formats and channels in one run.

    Returns the initial, retained and newly loaded document counts per channel, collection, owner
    and country.
    """
    store = open_document_store(spark, data_dir, out_dir)
    markets = read_table(spark, data_dir, "markets")
    loader = Loader(store, markets, layouts.ALL_LAYOUTS, takes_strays=True)
    loader.load(read_table(spark, data_dir, "feed_files"))
    group_keys = ("channel", "collection_name", "owner_name", "country")
    before = read_table(spark, data_dir, "stored_docs").selectExpr(
        *group_keys, "'before' AS kind"
    )
    after = store.documents().selectExpr(
        *group_keys, "IF(stored_id IS NULL, 'loaded', 'kept') AS kind"
    )
    counts = {
        f"docs_{kind}": f"count_if(kind = '{kind}')"
        for kind in ("before", "kept", "loaded")
    }
    return before.unionByName(after).groupBy(*group_keys).agg(*columns(**counts))


def load_resume_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the backlog of single-file feeds in two runs that share only the output directory.

    Each run commits its data and ledger entries atomically, so it can stop at any point and the
    next run resumes from the last commit. Returns the deleted and inserted counts per file, as if
    the files were applied sequentially.
    """
    partial_store = _load_backlog(spark, data_dir, out_dir, older_half_only=True)
    final_store = _load_backlog(
        spark, data_dir, partial_store.warehouse.root, older_half_only=False
    )
    return final_store.warehouse.read("loads").selectExpr(
        "delivery_id AS file_id",
        "collection_name",
        "market_id",
        "channel",
        "docs_deleted",
        "records AS docs_inserted",
    )


def _load_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None, older_half_only: bool
) -> DocumentStore:
    store = open_document_store(spark, data_dir, out_dir)
    markets = read_table(spark, data_dir, "markets")
    loader = Loader(store, markets, layouts.SINGLE_FILE_LAYOUTS, counts_deleted=True)
    files = read_table(spark, data_dir, "feed_files")
    if older_half_only:
        files = files.filter(_is_in_older_half(loader.backlog(files)))
    loader.load(files)
    return store


def _is_in_older_half(backlog: DataFrame) -> Sql:
    """Build a filter for files up to the approximate median landing time, excluding the last file."""
    landed_seconds = seconds_since_year_one("landed_at")
    median_seconds, last_file_id = backlog.selectExpr(
        f"percentile_approx({landed_seconds}, 0.5)",
        f"max({struct_of_columns(LANDING_ORDER)}).file_id",
    ).first()
    return f"{landed_seconds} <= {literal(median_seconds)} AND file_id <> {literal(last_file_id)}"


def _load(
    spark: SparkSession, data_dir: str, out_dir: str | None, layout: Layout
) -> DocumentStore:
    store = open_document_store(spark, data_dir, out_dir)
    loader = Loader(store, read_table(spark, data_dir, "markets"), [layout])
    loader.load(read_table(spark, data_dir, "feed_files"))
    return store


def _load_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None, layout: Layout
) -> DataFrame:
    return list_collection(_load(spark, data_dir, out_dir, layout), layout)
