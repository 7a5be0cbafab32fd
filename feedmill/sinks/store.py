"""Document store with one typed table per collection, partitioned by channel.

The store is bootstrapped from a table of JSON documents. A collection is read from that table until
its first write migrates it to a typed table. Migrated documents keep their raw JSON in `doc_json`,
so fields that are missing from the model are not lost.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from feedmill.functions.json_text import parse_json_object
from feedmill.functions.sql import (
    columns,
    evaluate_once,
    is_in,
    literal,
    struct_of_columns,
)
from feedmill.models import MODELS, get_document_ddl
from feedmill.operators.lookup import union_all
from feedmill.operators.rowsets import apply_row_changes
from feedmill.operators.scopes import METADATA_COLUMNS
from feedmill.sinks.buckets import with_bucket
from feedmill.sinks.folders import StagingArea
from feedmill.sinks.outputs import RunOutputs, find_latest_outputs, read_output
from feedmill.sinks.warehouse import TableChange, Warehouse, overwrite_with

_JSON_TABLE = "stored_docs"
_COLLECTIONS_PREFIX = "collections/"
_STORED_COLUMNS = ("stored_id", "channel", *METADATA_COLUMNS, "soft_del", "doc_json")

# Columns that only a load populates, with their defaults for JSON documents. A loaded document
# originates from either a file row or a sheet table row.
_LOAD_COLUMN_DEFAULTS = {
    "doc_id": "stored_id",
    "market_id": "bigint(NULL)",
    "delivered_at": "CAST(NULL AS TIMESTAMP_NTZ)",
    "delivery_id": "bigint(NULL)",
    "file_id": "bigint(NULL)",
    "row_no": "bigint(NULL)",
    "row_id": "bigint(NULL)",
}

# Columns that every collection has in addition to its model's fields.
ENVELOPE_COLUMNS = (*_STORED_COLUMNS, *_LOAD_COLUMN_DEFAULTS)


def parse_json_documents(
    json_documents: DataFrame, collection: str, schema_ddl: str
) -> DataFrame:
    """Parse a collection's JSON documents into `schema_ddl` columns, null where unparseable."""
    collection_df = json_documents.filter(f"collection_name = {literal(collection)}")
    body = evaluate_once(parse_json_object("doc_json", schema_ddl))
    return collection_df.select(
        *_STORED_COLUMNS, *columns(**_LOAD_COLUMN_DEFAULTS, _body=body)
    ).select(*ENVELOPE_COLUMNS, "_body.*")


class DocumentStore:
    """Reads and writes collections under the `warehouse` root, falling back to `stored_docs` JSON.

    `save` writes a collection to a plain directory. A load instead passes the result of `change` to
    `Warehouse.commit` together with its ledger, after which the warehouse manages the collection.
    """

    def __init__(self, warehouse: Warehouse, stored_docs: DataFrame):
        self.warehouse = warehouse
        latest_outputs = find_latest_outputs(warehouse.spark, warehouse.root)
        self._saved = {
            table: read_output(warehouse.spark, output_dir)
            for table, output_dir in latest_outputs.items()
            if table.startswith((_COLLECTIONS_PREFIX, _JSON_TABLE))
        }
        self._stored_docs = self._saved.get(_JSON_TABLE, stored_docs)

    def collection(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Return a collection's documents with its model's fields as columns. A collection with no
        built-in model takes its schema from `like` until it is first written."""
        if name in self._typed_names():
            table = _COLLECTIONS_PREFIX + name
            return self.warehouse.find(table, self._saved.get(table)).drop("bucket")
        if name in MODELS:
            return parse_json_documents(self._untyped(), name, get_document_ddl(name))
        model_schema = StructType(
            [field for field in like.schema if field.name not in ENVELOPE_COLUMNS]
        )
        return parse_json_documents(
            self._untyped(), name, model_schema.toNullable().toDDL()
        )

    def documents(self) -> DataFrame:
        """Return all documents as `collection_name` and `ENVELOPE_COLUMNS` (body in `doc_json`)."""
        untyped_df = self._untyped().select("*", *columns(**_LOAD_COLUMN_DEFAULTS))
        return union_all([untyped_df, *map(self._as_json, self._typed_names())])

    def prepared_for(self, names: Iterable[str], stage: StagingArea) -> "DocumentStore":
        """Return a store where the first writes to these collections share one JSON table scan."""
        untyped_names = sorted(set(names) - set(self._typed_names()))
        if len(untyped_names) < 2 or _JSON_TABLE in self._saved:
            return self
        filtered_df = self._stored_docs.filter(is_in("collection_name", untyped_names))
        return DocumentStore(self.warehouse, stage(filtered_df, "collection_name"))

    def change(
        self, name: str, add: DataFrame | None, remove: DataFrame | None = None
    ) -> dict[str, TableChange]:
        """Build the table change that deletes documents matching `remove` and appends `add`.

        If `remove` has `channel` and `country` columns, only the matching partitions are rewritten.
        """
        change = TableChange(self._placed(add), self._placed(remove))
        if _COLLECTIONS_PREFIX + name not in self.warehouse.tables:
            documents_df = change.applied_to(
                self._placed(self.collection(name, like=add))
            )
            change = overwrite_with(documents_df, "channel", "bucket")
        return {_COLLECTIONS_PREFIX + name: change}

    def save(
        self,
        outputs: RunOutputs,
        name: str,
        add: DataFrame | None,
        remove: DataFrame | None = None,
    ) -> DataFrame:
        """Delete documents matching `remove`, append `add`, and write and return the collection."""
        if (table := _COLLECTIONS_PREFIX + name) in self.warehouse.tables:
            self.warehouse.commit(self.change(name, add, remove))
        else:
            documents_df = apply_row_changes(
                self.collection(name, like=add), add, remove
            )
            self._saved[table] = outputs.write(table, documents_df, "channel")
        return self.collection(name)

    def save_without(self, outputs: RunOutputs, delete_keys: DataFrame) -> None:
        """Write all documents except those matching `delete_keys`, which has `collection_name`."""
        remaining_df = apply_row_changes(self._untyped(), None, delete_keys)
        self._stored_docs = outputs.write(_JSON_TABLE, remaining_df, "collection_name")
        for name in self._typed_names():
            collection_keys_df = delete_keys.filter(
                f"collection_name = {literal(name)}"
            ).drop("collection_name")
            if not collection_keys_df.isEmpty():
                self.save(outputs, name, None, collection_keys_df)

    def _placed(self, df: DataFrame | None) -> DataFrame | None:
        has_country = df is not None and "country" in df.columns
        return with_bucket(self.warehouse, df, "country") if has_country else df

    def _typed_names(self) -> list[str]:
        tables = sorted({*self.warehouse.tables, *self._saved})
        return [
            table.removeprefix(_COLLECTIONS_PREFIX)
            for table in tables
            if table.startswith(_COLLECTIONS_PREFIX)
        ]

    def _untyped(self) -> DataFrame:
        return self._stored_docs.filter(
            f"NOT {is_in('collection_name', self._typed_names())}"
        )

    def _as_json(self, name: str) -> DataFrame:
        documents_df = self.collection(name)
        model_struct = struct_of_columns(
            column for column in documents_df.columns if column not in ENVELOPE_COLUMNS
        )
        body = expr(f"coalesce(doc_json, to_json({model_struct}))")
        serialized_df = documents_df.withColumns(
            {"collection_name": lit(name), "doc_json": body}
        )
        return serialized_df.select("collection_name", *ENVELOPE_COLUMNS)
