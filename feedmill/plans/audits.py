"""Audits of all landed files, including those that were superseded or are still waiting."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions import cells, paths
from feedmill.functions.sql import (
    Sql,
    array,
    columns,
    literal,
    struct_of_columns,
    struct,
)
from feedmill.layouts import ALL_LAYOUTS
from feedmill.operators import ledger, records
from feedmill.operators.deliveries import LANDING_ORDER
from feedmill.operators.ordering import with_previous_value
from feedmill.operators.reports import count_aggregates
from feedmill.plans.inputs import read_file_listing, read_market_files
from feedmill.sinks.folders import StagingArea, materialize_result, scratch
from feedmill.sinks.outputs import RunOutputs
from feedmill.sinks.warehouse import TableChange, Warehouse
from feedmill.sources.sheets import filter_by_format, read_sheets
from feedmill.sources.tables import read_table
from feedmill.spec import (
    Field,
    Format,
    IndexedSheet,
    Type,
    iter_leaf_fields,
    index_sheets,
)

_FEED_SHEET_KEYS = ("market_id", "channel", "feed_no", "model")
_IS_IN_FILE_SET = ledger.is_in_file_set(ALL_LAYOUTS)


def feed_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record each feed file as processed, rejected, waiting or replaced, with its archive name.

    Writes `feed_ledger` and `delivery_logs`. A rerun only adds new files and resolves waiting
    ones. Loads maintain a separate `ledger` table, so this audit never marks a file as loaded.
    """
    warehouse = Warehouse(spark, out_dir)
    is_feed = f"NOT {paths.is_import_folder('folder')}"
    listing = read_file_listing(spark, data_dir)
    files = read_table(spark, data_dir, "feed_files")
    existing_entries = warehouse.find("feed_ledger")
    pending = ledger.get_pending_files(
        listing.filter(is_feed), files.filter(is_feed), existing_entries
    )
    if pending is not None:
        sheets = read_sheets(pending, ALL_LAYOUTS)
        with scratch(spark) as stage:
            parsed_files = stage(sheets.select(*ledger.FILE_COLUMNS).distinct())
            outcomes = stage(
                ledger.resolve_file_outcomes(parsed_files, _IS_IN_FILE_SET, stage)
            )
            logs = TableChange(ledger.delivery_logs(outcomes))
            warehouse.commit(
                {"feed_ledger": ledger.entries(outcomes), "delivery_logs": logs}
            )
    entries = warehouse.read("feed_ledger")
    return entries.select(
        "file_id", "market_id", "delivery_id", "outcome", "archive_key"
    )


def load_reject_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each rejected record with the message for its sender. Writes `rejects`, including raw cells."""
    validated = records.read_validated_rows(
        read_market_files(spark, data_dir), ALL_LAYOUTS
    )
    return (
        RunOutputs(spark, out_dir)
        .write("rejects", records.build_reject_log(validated))
        .drop("cells")
    )


def load_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count total, passed and failed records for each sheet of each usable file. Writes `report`."""
    validated = records.read_validated_rows(
        read_market_files(spark, data_dir), ALL_LAYOUTS
    )
    usable = validated.filter("fault IS NULL").selectExpr(
        "*", "date(landed_at) AS import_date"
    )
    by_sheet = usable.groupBy("file_id", "model", "market_id", "channel", "import_date")
    report = by_sheet.agg(
        *columns(**count_aggregates("failure IS NULL", is_counted="is_record"))
    )
    return RunOutputs(spark, out_dir).write("report", report)


def feed_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delimited files and worksheets that are unreadable, missing, empty or have too few columns."""
    return _read_sheets_with_headers(spark, data_dir).selectExpr(
        "file_id",
        "sheet_no",
        "required_width",
        "array_size(header) AS header_width",
        "data_rows",
        "shape",
    )


def detect_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sheets whose header differs from that of the same feed's previous file.

    Cells are mapped by position, so a moved column would silently load into the wrong field.
    """
    sheets = _read_sheets_with_headers(spark, data_dir)
    headers = sheets.selectExpr(*_FEED_SHEET_KEYS, *LANDING_ORDER, "header AS value")
    output_columns = columns(
        header="to_json(value)", previous_header="to_json(previous.value)"
    )
    with scratch(spark) as stage:
        with_previous = _with_previous_sheet(
            stage(headers).filter("value IS NOT NULL"), "true", stage
        )
        changed = with_previous.filter("value <> previous.value")
        return materialize_result(
            changed.select(
                "file_id", "model", "market_id", "previous_file_id", *output_columns
            )
        )


def check_delivery_volume(
    spark: SparkSession, data_dir: str, least_percent: int = 50
) -> DataFrame:
    """Find sheets whose accepted record count is below `least_percent` of the feed's last non-empty load.

    A load replaces its whole scope, so a truncated file would delete the missing records. Invalid
    files are skipped because the ledger reports them.
    """
    validated = records.read_validated_rows(
        read_market_files(spark, data_dir), ALL_LAYOUTS
    )
    by_file = validated.selectExpr("*", "true AS is_new").groupBy(*ledger.FILE_COLUMNS)
    files = by_file.agg(
        *columns(sheets=records.sheet_counts(index_sheets(ALL_LAYOUTS)))
    )
    output_columns = columns(passed="value", previous_passed="previous.value")
    with scratch(spark) as stage:
        usable = ledger.resolve_file_outcomes(
            stage(files), _IS_IN_FILE_SET, stage
        ).filter("fault IS NULL")
        sheets = usable.selectExpr(
            *_FEED_SHEET_KEYS[:-1], *LANDING_ORDER, "outcome", "inline(sheets)"
        )
        counts = stage(sheets.withColumnRenamed("passed", "value"))
        with_previous = _with_previous_sheet(
            counts, "outcome = 'processed' AND value > 0", stage
        )
        below_threshold = with_previous.filter(
            f"value * 100 < previous.value * {literal(least_percent)}"
        )
        return materialize_result(
            below_threshold.select(
                "file_id", "model", "market_id", "previous_file_id", *output_columns
            )
        )


def cast_loss_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the values in accepted records that an integer cast silently nulls or truncates.

    Writes `cast_losses`, and `warnings` with the file, row and text of each failed cast.
    """
    validated = records.read_validated_rows(
        read_market_files(spark, data_dir), ALL_LAYOUTS
    )
    sheets = [sheet for sheet in index_sheets(ALL_LAYOUTS) if _integer_fields(sheet)]
    integer_cells = f"IF({records.IS_ACCEPTED}, {records.dispatch_by_sheet(sheets, _integer_cells)}, NULL)"
    is_cast_failure = f"cell IS NOT NULL AND {cells.parse_integer('cell')} IS NULL"
    warning = f"IF({is_cast_failure}, {struct_of_columns(['file_id', 'sheet_no', 'row_no', 'cell'])}, NULL)"
    field_keys = ("market_id", "model", "field_name")
    # Only failed casts keep individual rows; all other values are aggregated before writing.
    counts = (
        validated.selectExpr("*", f"inline({integer_cells})")
        .groupBy(*field_keys, *columns(warning=warning))
        .agg(
            *columns(
                records="count(*)",
                present="count(cell)",
                truncated=f"count_if({cells.number('cell')} % 1 <> 0)",
            )
        )
    )
    totals = columns(
        records="sum(records)",
        present="sum(present)",
        lost="count(warning)",
        truncated="sum(truncated)",
    )
    with scratch(spark) as stage:
        staged = stage(counts)
        written = RunOutputs(spark, out_dir).write_all(
            warnings=staged.filter("warning IS NOT NULL").select(
                *field_keys, "warning.*"
            ),
            cast_losses=staged.groupBy(*field_keys).agg(*totals),
        )
    return written["cast_losses"]


def _read_sheets_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    header_formats = [Format.DELIMITED, Format.WORKBOOK]
    files = filter_by_format(
        read_market_files(spark, data_dir), ALL_LAYOUTS, header_formats
    )
    return read_sheets(files, ALL_LAYOUTS)


def _with_previous_sheet(
    sheets: DataFrame, is_baseline: Sql, stage: StagingArea
) -> DataFrame:
    """Add `previous`: the `file_id` and `value` of the feed's previous sheet matching `is_baseline`, if any."""
    baseline = f"IF({is_baseline}, {struct_of_columns(['file_id', 'value'])}, NULL)"
    with_previous = with_previous_value(
        sheets, _FEED_SHEET_KEYS, LANDING_ORDER, baseline, stage
    )
    return with_previous.select(
        "*",
        *columns(previous="previous_value", previous_file_id="previous_value.file_id"),
    )


def _integer_fields(placed: IndexedSheet) -> list[Field]:
    return [
        field
        for field in iter_leaf_fields(placed.sheet.fields)
        if field.type is Type.INTEGER
    ]


def _integer_cells(placed: IndexedSheet) -> Sql:
    source = records.get_cell_source(placed)
    return array(
        struct({"field_name": literal(field.target), "cell": source.text(field)})
        for field in _integer_fields(placed)
    )
