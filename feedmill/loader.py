"""End-to-end load: ingest landed files, replace collections, and update reports and the ledger."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from feedmill.functions import paths
from feedmill.functions.sql import Sql, columns, is_in, struct_of_columns
from feedmill.operators import ledger
from feedmill.operators.assembly import assemble_documents
from feedmill.operators.deliveries import assign_single_file_deliveries
from feedmill.operators.lookup import prefilter_by_key, union_all
from feedmill.operators.matching import match_files
from feedmill.operators.records import (
    IS_ACCEPTED,
    read_validated_rows,
    build_reject_log,
    sheet_counts,
    with_failure,
)
from feedmill.operators.rules import ID_PREFIX, MarketRules
from feedmill.operators.scopes import (
    LIFECYCLES_SCHEMA,
    METADATA_COLUMNS,
    ComparedFields,
    market_scope_keys,
    model_scopes,
)
from feedmill.sinks.folders import StagingArea, scratch
from feedmill.sinks.replacement import (
    get_loads_from_documents,
    get_loads_from_sheets,
    replace_scopes,
)
from feedmill.sinks.store import DocumentStore
from feedmill.sinks.warehouse import TableChange, overwrite_with
from feedmill.sources.in_place import read_rows_in_place
from feedmill.sources.locations import Location
from feedmill.sources.payloads import filter_by_market_folders, with_payloads
from feedmill.sources.tables import empty_table
from feedmill.spec import Layout, index_sheets

# Columns that a file inherits from its market, and columns retained on each staged row.
_MARKET_COLUMNS = (*METADATA_COLUMNS, "id_prefix", "scope_keys", "model_scopes")
_FILE_COLUMNS = (
    "file_id",
    "landed_at",
    "is_new",
    "market_id",
    "channel",
    *METADATA_COLUMNS,
    "id_prefix",
)
_ROW_COLUMNS = (
    "sheet_id",
    "sheet_no",
    "model",
    "row_no",
    "is_record",
    "failure",
    "values",
)


@dataclass(frozen=True)
class Loader:
    """Loads files into `store` for the markets that use one of `layouts`.

    The result is equivalent to applying every delivery in order, even if single files arrive late.
    Files with a final outcome in the ledger are skipped. Each call updates all of these tables in
    a single commit:

    * `collections/<model>`: typed documents, by channel;
    * `rejects`, `orphans`: quarantined records, with the reason;
    * `report`: total, passed and failed record counts per file and sheet;
    * `loads`: each delivery that replaced a scope, and `latest_loads`: the latest one per scope;
    * `ledger`: all files by outcome; invalid files are recorded as `rejected`, with the reason.

    Attributes:
        rules: Market-specific business rules.
        takes_strays: Also reject files that match no market or none of `layouts`, instead of
            leaving them for another job.
        counts_deleted: Add `docs_deleted` to `loads`. Exact if calls follow landing order.
        compared: The field sets that the markets' `lifecycles` compare, keyed by model.
        location: Location of the text files that have a `path` instead of an inline payload,
            for when there are many of them.
    """

    store: DocumentStore
    markets: DataFrame
    layouts: Sequence[Layout]
    rules: Sequence[MarketRules] = ()
    takes_strays: bool = False
    counts_deleted: bool = False
    compared: Mapping[str, Sequence[ComparedFields]] = field(default_factory=dict)
    location: Location | None = None

    def load(self, files: DataFrame, listing: DataFrame | None = None) -> None:
        """Incrementally load `files`, which must still include those in incomplete file sets.

        If `listing` (rows of `files` without their payloads) is given, only those files are loaded.
        """
        with scratch(self.store.warehouse.spark) as stage:
            if parsed := self.open(files, stage, listing):
                rows, file_stats = parsed
                self.store.warehouse.commit(
                    self._changes(rows, self._settled(file_stats, stage), stage)
                )

    def batch_changes(
        self,
        batch_files: DataFrame,
        stage: StagingArea,
        listing: DataFrame | None = None,
    ) -> dict[str, TableChange]:
        """Return a micro-batch's table changes, saving waiting files in full for the next batch."""
        held_files = self.store.warehouse.find("held_files")
        if held_files is not None:
            batch_files = union_all(
                [batch_files, held_files.join(batch_files, "file_id", "left_anti")]
            )
        if not (parsed := self.open(batch_files, stage, listing)):
            return {}
        rows = parsed[0]
        outcomes = self._settled(parsed[1], stage)
        changes = self._changes(rows, outcomes, stage)
        if self._has_sets:
            waiting = outcomes.filter("outcome = 'waiting'").select("file_id")
            held_files = prefilter_by_key(batch_files, waiting).join(
                waiting, "file_id", "left_semi"
            )
            changes["held_files"] = overwrite_with(held_files)
        return changes

    def open(
        self, files: DataFrame, stage: StagingArea, listing: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame] | None:
        """Read each file with no final outcome in the ledger once, or return None if none is new.

        Returns the validated rows and a per-file summary of errors and counts. Rows include the
        metadata their documents need, so single-file deliveries avoid large joins.
        """
        matched_files = self._own_files(files if listing is None else listing)
        if listing is not None:
            files = prefilter_by_key(files, listing.select("file_id"))
        elif not self.takes_strays:
            files = filter_by_market_folders(
                files, self.markets.filter(self._is_own_market)
            )
        pending = ledger.get_pending_files(
            matched_files, files, self.store.warehouse.find("ledger")
        )
        if pending is None:
            return None
        indexed_sheets = index_sheets(self.layouts)
        header = (
            ["header"]
            if any(sheet.reads_by_heading for sheet in indexed_sheets)
            else []
        )
        launch = ["launch"] if "launch" in pending.columns else []
        file_struct = f"IF(row_no = 0, {struct_of_columns([*ledger.FILE_COLUMNS, *_MARKET_COLUMNS, *launch])}, NULL)"
        extra_columns = columns(
            cells="IF(failure IS NULL, NULL, cells)", file=file_struct
        )
        if "path" in pending.columns:
            raw_rows = read_rows_in_place(pending, self.layouts, stage, self.location)
            validated = with_failure(raw_rows, self.layouts)
        else:
            validated = read_validated_rows(pending, self.layouts)
        rows = stage(
            validated.select(
                *_FILE_COLUMNS, *launch, *_ROW_COLUMNS, *header, *extra_columns
            ),
            "sheet_id",
        )
        if any(entry.sheet.reader for entry in indexed_sheets):
            rows = _propagate_file_errors(rows)
        aggregations = columns(
            file="any_value(file, true)", sheets=sheet_counts(indexed_sheets)
        )
        return rows, rows.groupBy("file_id").agg(*aggregations).select(
            "file.*", "sheets"
        )

    def check_layouts(self) -> None:
        """Have Spark analyze the document assembly plan, which raises if a layout is invalid."""
        empty_files = empty_table(self.store.warehouse.spark, "feed_files")
        matched_files = with_payloads(self._own_files(empty_files), empty_files)
        rows = read_validated_rows(matched_files, self.layouts)
        assemble_documents(
            rows,
            assign_single_file_deliveries(matched_files),
            self.markets,
            self.layouts,
            self.rules,
        )

    def backlog(self, files: DataFrame) -> DataFrame:
        """Return the files handled by this loader that have no final outcome in the ledger."""
        return ledger.find_unprocessed_files(
            self._own_files(files), self.store.warehouse.find("ledger")
        )

    @property
    def _has_sets(self) -> bool:
        return any(layout.is_set for layout in self.layouts)

    @property
    def _is_own_market(self) -> Sql:
        return is_in("primary_model", [layout.name for layout in self.layouts])

    def _own_files(self, files: DataFrame) -> DataFrame:
        """Select the files handled by this loader by name, without reading their payloads."""
        markets = self.markets
        if "lifecycles" not in markets.columns:
            markets = markets.select(
                "*", *columns(lifecycles=f"CAST(NULL AS {LIFECYCLES_SCHEMA})")
            )
        scope_columns = columns(
            scope_keys=market_scope_keys(), model_scopes=model_scopes()
        )
        enriched_markets = markets.select(
            "*", *columns(id_prefix=ID_PREFIX), *scope_columns
        )
        matched = match_files(files.drop("payload"), enriched_markets, *_MARKET_COLUMNS)
        if self.takes_strays:
            return matched.filter(
                f"market_id IS NOT NULL OR NOT {paths.is_import_folder('folder')}"
            )
        return matched.filter(self._is_own_market)

    def _settled(self, file_stats: DataFrame, stage: StagingArea) -> DataFrame:
        in_file_set = ledger.is_in_file_set(self.layouts)
        return stage(
            ledger.resolve_file_outcomes(
                stage(file_stats) if in_file_set else file_stats, in_file_set, stage
            )
        )

    def _changes(
        self, rows: DataFrame, outcomes: DataFrame, stage: StagingArea
    ) -> dict[str, TableChange]:
        processed = outcomes.filter("outcome = 'processed'")
        records = rows.filter(IS_ACCEPTED)
        documents, orphans = assemble_documents(
            records, processed, self.markets, self.layouts, self.rules
        )
        has_rules = self.rules or any(
            layout.before_merge or layout.after_merge for layout in self.layouts
        )
        if has_rules or (
            self.counts_deleted and any(layout.merge_keys for layout in self.layouts)
        ):
            documents = {name: stage(df) for name, df in documents.items()}
            loads = get_loads_from_documents(documents, processed)
        else:
            loads = get_loads_from_sheets(list(documents), processed)

        report = outcomes.filter("is_new AND fault IS NULL").selectExpr(
            "file_id",
            "market_id",
            "channel",
            "date(landed_at) AS import_date",
            "inline(sheets)",
        )
        scope_changes = replace_scopes(
            self.store, documents, loads, stage, self.compared, self.counts_deleted
        )
        return {
            **scope_changes,
            "rejects": TableChange(build_reject_log(rows.filter("is_new"))),
            **({} if orphans is None else {"orphans": TableChange(orphans)}),
            "report": TableChange(report),
            "ledger": ledger.entries(outcomes, some_may_wait=self._has_sets),
        }


def _propagate_file_errors(rows: DataFrame) -> DataFrame:
    """Reject the entire file if any of its readers fails, dropping rows from its other readers."""
    error_rows = rows.filter("file.fault IS NOT NULL")
    return error_rows.unionByName(
        rows.join(error_rows.select("file_id"), "file_id", "left_anti")
    )
